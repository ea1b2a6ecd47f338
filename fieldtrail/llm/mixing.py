"""Mixing sources to target weights by Pareto order sampling.

Sources share the words of all documents by weight, at most ``most_copies``
times what a source holds. A source's documents are all taken as many whole
times as its target allows; the rest of the target is a sample. Each document
has odds of inclusion, its random odds are divided by them, and documents are
taken in that order until the rest is filled. Short documents teach little, so
their odds fall with their length.

A long document can't fill the end of a sample exactly, so the long ones are
chosen first: those within their odds as far as they fit, and others where the
short ones hold too few words for what is left. Few long documents fit, so it is
enough to choose from the first of the order, and from the first of each size as
many as could fit. Where the short ones end is found
from sums over narrow ranges of the order, so no source is ever sorted or
gathered in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtrail.session import materialize

RANGES = 1 << 15
LONG = 0.02  # of the sampled part; at most 1 / LONG long documents fit into it
LONG_SEEN = 200
SIZE_STEP = 1.05  # sizes that differ by less count as one when long documents are picked to choose from
FULL_ODDS = 50  # words from which a document's odds are no longer lowered
MOST_ROWS_SENT = 100_000


def word_count(text: Column) -> Column:
    """Words in a text: runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_copies: int) -> DataFrame:
    """Each source's share of all words, from one row per source: source, source_size, target.

    ``weights`` repeat over the sources in code point order, null last. A source
    whose share exceeds ``most_copies`` times its size gets exactly that, and the
    excess is shared again by weight. Sources are filled in the order of size
    over weight: the first that isn't full fixes the share of all later ones.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight)
    room = F.lit(most_copies) * F.col("source_size") / F.col("weight")
    fill = Window.orderBy(room, F.col("source").isNull(), "source")
    later = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything)
    full_before = F.coalesce(F.sum(F.lit(most_copies) * F.col("source_size")).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (total - full_before) / F.sum("weight").over(later)
    levels = weighed.withColumn("room", room).withColumn("level", level)
    reached = F.max(F.when(F.col("level") < F.col("room"), F.col("level"))).over(everything)
    target = F.least(F.lit(most_copies) * F.col("source_size").cast("double"), F.coalesce(reached * F.col("weight"), F.lit(float("inf"))))
    return levels.select("source", "source_size", target.alias("target"))


def choose_long(sizes: np.ndarray, drawn: np.ndarray, rest: float, short: float) -> np.ndarray:
    """Which long documents to take so that short ones, ``short`` words in all, can fill up to ``rest``.

    Documents come in their random order, and those within their odds are
    ``drawn``. If what is taken in order leaves too much or too little, one or two
    documents at a time are exchanged as long as that brings the words nearer.
    """
    taken, total = np.zeros(len(sizes), bool), 0
    for i in np.argsort(~drawn, kind="stable"):
        if total + sizes[i] <= rest and (drawn[i] or total + short < rest):
            taken[i], total = True, total + sizes[i]

    def miss(words):
        return np.maximum(np.maximum(words - rest, rest - short - words), 0)

    while len(sizes) and miss(total) > LONG / 2 * rest:
        change = np.where(taken, -sizes, sizes)
        changes = change[:, None] + change
        np.fill_diagonal(changes, change)
        one, other = np.unravel_index(miss(total + changes).argmin(), changes.shape)
        if miss(total + changes[one, other]) >= miss(total):
            break
        total += changes[one, other]
        taken[[one, other]] = ~taken[[one, other]]
    return taken


def beside(rows: DataFrame, sources: DataFrame, how: str = "left") -> DataFrame:
    """``rows`` with the columns of their source's row in a stored table; null is a source, too."""
    # A small table goes to every executor.
    sources = sources.withColumnRenamed("source", "same_source")
    few = sources.count() <= MOST_ROWS_SENT
    return rows.join(F.broadcast(sources) if few else sources, F.col("source").eqNullSafe(F.col("same_source")), how).drop("same_source")


def with_order(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds the source's targets, ``long``, and ``rank``, the place from 0 to 1 in the source's random order; null if none is sampled."""
    joined = beside(sized, targets)
    # Odds of inclusion, and the random odds divided by them; mapped to 0..1 so that it can be cut into ranges. Drawn documents come below 0.5.
    likely = F.greatest(F.coalesce("preference", F.lit(1.0)), F.lit(1e-9)) * F.least(F.col("size") / FULL_ODDS, F.lit(1.0))
    wanted = F.least(F.greatest(F.col("rest") / F.col("source_size") * likely, F.lit(1e-12)), F.lit(1 - 1e-12))
    uniform = (F.shiftrightunsigned("draw", 11).cast("double") + 0.5) / float(1 << 53)
    odds = (uniform / (1 - uniform)) / (wanted / (1 - wanted))
    return joined.withColumn("long", F.col("size") > LONG * F.col("rest")) \
        .withColumn("rank", F.when((F.col("size") > 0) & (F.col("rest") > 0), odds / (1 + odds)))


def sample_bounds(sized: DataFrame, weights: tuple[float, ...], most_copies: int) -> tuple[DataFrame, DataFrame]:
    """What decides each document's copies: one row per source, and the long documents taken.

    The first has source, source_size, target, whole, rest and cut, the last rank
    of the short documents taken; the second has source, draw and words.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, most_copies)
    targets = targets.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)) \
        .withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    targets = materialize(targets)
    ranked = with_order(sized, targets).where("rank is not null").withColumn("range", F.floor(F.col("rank") * RANGES).cast("int"))
    sums = materialize(ranked.where("not long").groupBy("source", "range").agg(F.sum("size").alias("words")))
    short = materialize(sums.groupBy("source").agg(F.sum("words").alias("short")))

    # A document of twice the rest or more never brings the words nearer.
    units = ranked.where("long").groupBy("source", "draw", "rest").agg(F.sum("size").alias("words"), F.min("rank").alias("rank")).where("words < 2 * rest")
    units = units.withColumn("sort", F.floor(F.log("words") / float(np.log(SIZE_STEP))))
    first = units.withColumn("place_in_sort", F.row_number().over(Window.partitionBy("source", "sort").orderBy("rank", "draw"))) \
        .withColumn("place", F.row_number().over(Window.partitionBy("source").orderBy("rank", "draw"))) \
        .where((F.col("place") <= LONG_SEEN) | (F.col("place_in_sort") <= F.col("rest") / F.col("words") + 1))

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        taken = choose_long(group["words"].to_numpy(), group["rank"].to_numpy() <= 0.5, group["rest"].iloc[0], group["short"].iloc[0])
        return group.loc[taken, ["source", "draw", "words"]]

    kind = sized.schema["source"].dataType.simpleString()
    picked = materialize(beside(first, short).fillna(0, ["short"]).groupBy("source").applyInPandas(choose, f"source {kind}, draw long, words long"))

    # Words up to each range, then document by document only inside the range where the rest runs out.
    filled = materialize(picked.groupBy("source").agg(F.sum("words").alias("filled")))
    left = materialize(beside(beside(targets.select("source", "rest"), filled), short)
                       .select("source", (F.col("rest") - F.coalesce("filled", F.lit(0))).alias("left"), "short"))
    upto = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    edges = materialize(beside(sums.withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0))), left)
                        .where((F.col("before") < F.col("left")) & (F.col("before") + F.col("words") >= F.col("left")))
                        .select("source", F.col("range").alias("edge"), "before", "left"))
    inside = beside(ranked.where("not long").select("source", "range", "rank", "size"), edges, "inner").where("range = edge") \
        .groupBy("source", "left", "before", "rank").agg(F.sum("size").alias("words"))
    order = Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    # The last document is taken if that brings the words nearer to the target.
    cuts = materialize(inside.withColumn("so_far", F.col("before") + F.coalesce(F.sum("words").over(order), F.lit(0)))
                       .where(F.col("so_far") + F.col("words") / 2 <= F.col("left")).groupBy("source").agg(F.max("rank").alias("last")))
    cut = F.when(F.col("left") >= F.col("short"), 1.0).otherwise(F.coalesce("last", F.col("edge") / F.lit(float(RANGES)) - 1e-18, F.lit(-1.0)))
    bounds = beside(beside(beside(targets, left), edges.select("source", "edge")), cuts)
    return materialize(bounds.select("source", "source_size", "target", "whole", "rest", cut.alias("cut"))), picked


def with_copies(sized: DataFrame, bounds: DataFrame, picked: DataFrame) -> DataFrame:
    """Adds source_size, target and ``copies``, how often each document is taken."""
    chosen = picked.select(F.col("source").alias("p_source"), F.col("draw").alias("p_draw"))
    chosen = F.broadcast(chosen) if picked.count() <= MOST_ROWS_SENT else chosen
    rows = with_order(sized, bounds).join(chosen, (F.col("draw") == F.col("p_draw")) & F.col("source").eqNullSafe(F.col("p_source")) & F.col("long"), "left")
    sampled = F.when(F.col("long"), F.col("p_draw").isNotNull()).otherwise(F.col("rank") <= F.col("cut"))
    copies = F.when(F.col("size") == 0, 0).otherwise(F.col("whole") + F.coalesce(sampled.cast("int"), F.lit(0)))
    return rows.withColumn("copies", copies.cast("int"))


def sampling_columns(preference: str | None, key: str, text: str, source: str, seed: int) -> list[Column]:
    """What the mix needs to know of a document: source, size, preference and draw, its random number."""
    return [F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
            F.col(preference).cast("double").alias("preference") if preference else F.lit(1.0).alias("preference"),
            F.xxhash64(F.lit(seed), F.col(key), F.col(source), F.length(text), F.when(F.col(key).isNull(), F.col(text))).alias("draw")]


def mix_sources(documents: DataFrame, *, weights: tuple[float, ...] = (1, 2, 3), most_copies: int = 3, seed: int = 17,
                preference: str | None = None, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per input row: key, size, source_size, target, taken, copies.
    ``taken`` is ``copies * size``, and ``copies`` is at most ``most_copies``. A
    source's taken words come within about a hundredth of the sampled part of its
    target, unless the source has few documents and they are long. The odds of being
    sampled are those of a document of ``FULL_ODDS`` words, lowered in proportion
    for shorter ones; ``preference`` names a column of positive numbers that scale them further. Null or empty texts have size
    0 and are taken 0 times. The random order hangs on the key, the text and
    ``seed`` alone, so reruns agree; equal rows share their fate. A null source is
    a source of its own. An empty table gives an empty result.
    """
    sized = materialize(documents.select(F.col(key).alias("key"), *sampling_columns(preference, key, text, source, seed)))
    taken = with_copies(sized, *sample_bounds(sized, weights, most_copies))
    return taken.select(F.col("key").alias(key), "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "copies")


def repeat_by_mix(documents: DataFrame, *, weights: tuple[float, ...] = (1, 2, 3), most_copies: int = 3, seed: int = 17,
                  preference: str | None = None, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Each document, with all its columns, as many times as ``mix_sources`` takes it.

    Documents without words are not taken. Every row is decided by itself, so
    rows may share a key or have none.
    """
    own = sampling_columns(preference, key, text, source, seed)
    bounds = sample_bounds(materialize(documents.select(*own)), weights, most_copies)
    rows = with_copies(documents.select(F.struct("*").alias("document"), *own), *bounds).where("copies > 0")
    return rows.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
