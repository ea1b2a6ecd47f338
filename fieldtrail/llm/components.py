"""Connected components of a link table, by repeatedly moving links to the smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.session import materialize


def star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them (or to the node, if that is smaller).

    With ``both_ways`` a node moves its larger neighbours, otherwise itself and
    its smaller ones. Minima are taken before the shuffle and joined back, so a
    node with very many neighbours is never gathered.
    """
    sides = links.union(links.select("small", "large")) if both_ways else links
    sides = sides.toDF("node", "other")
    least = sides.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    moved = sides.join(least, "node")
    if both_ways:
        moved = moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("large"), F.col("least").alias("small"))
    else:
        moved = moved.select(F.col("other").alias("large"), F.col("least").alias("small")).union(least.select("node", "least"))
    return moved.where("large > small").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: node, component.

    ``links`` has two columns of comparable ids; rows with nulls or equal ids
    link nothing. Nodes without a link don't come out. Each round is written to
    the shared checkpoint folder, and only a count and a checksum reach Spark's
    driver.
    """
    a, b = (F.col(c) for c in links.columns)
    links = materialize(links.where(a != b).select(F.greatest(a, b).alias("large"), F.least(a, b).alias("small")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("large", "small").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = materialize(star(star(links, True), False))
    members = links.select(F.col("large").alias("node"), F.col("small").alias("component"))
    return members.union(members.select("component", "component").distinct())
