"""Exact search for the largest inner products by buckets of vector length.

Vectors are grouped by length, the longest first, and queries meet every bucket
in blocks. A first look at the longest bucket gives each query a score that its
result must reach. In a bucket that score becomes a local cosine threshold: how
near in direction a vector must be, were it as long as the bucket's longest. Above
one the bucket is skipped. A high threshold is tested on the query's largest
coordinates, a low one on the lengths alone; what remains is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtrail.llm.vector_blocks import BLOCK, BLOCK_ROWS, best_rows, pack, pad, read_vectors, unpack
from fieldtrail.session import materialize

QUERY_ROWS = 512
COORDINATES = 8
HIGH = 0.6


def bucket_scores(queries: np.ndarray, vectors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, vector row and product of all pairs that may reach the query's ``least`` score."""
    long_q, long_v = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    reach = long_q * long_v.max(initial=0)
    threshold = np.where(np.isfinite(least) & (reach > 0), least / np.where(reach > 0, reach, 1), -np.inf)
    slack = 1e-9
    threshold[np.isfinite(least) & (reach == 0) & (least > 0)] = np.inf
    pairs: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    plain = np.flatnonzero((threshold <= 1 + slack) & (threshold < HIGH))
    if len(plain):
        fits = long_v[None, :] * long_q[plain, None] * (1 + slack) >= least[plain, None]
        some = np.flatnonzero(fits.any(axis=0))
        scores = queries[plain] @ vectors[some].T
        row, column = np.nonzero(fits[:, some] & (scores >= least[plain, None]))
        pairs.append((plain[row], some[column], scores[row, column]))
    for q in np.flatnonzero((threshold <= 1 + slack) & (threshold >= HIGH)):
        top = np.argsort(-np.abs(queries[q]))[:COORDINATES]
        rest_q = np.sqrt(max(0.0, long_q[q] ** 2 - (queries[q, top] ** 2).sum()))
        part = vectors[:, top]
        rest_v = np.sqrt(np.maximum(0, long_v**2 - (part**2).sum(axis=1)))
        some = np.flatnonzero(part @ queries[q, top] + rest_q * rest_v >= least[q] - slack * (1 + abs(least[q])))
        scores = vectors[some] @ queries[q]
        ok = scores >= least[q]
        pairs.append((np.full(ok.sum(), q), some[ok], scores[ok]))
    return tuple(np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def search_products(vectors: DataFrame, *, count: int = 10, every: int = 100, scale: int = 1024, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` largest inner products of each query: query_id, rank, vec_id, score.

    Components are first turned into ``floor(scale * x)``. Queries are the rows
    whose key is divisible by ``every``, candidates all rows but the query's own;
    ties go to the smaller key. Vectors that are null, empty or hold a null or
    non-finite component take no part, nor do rows without a key; shorter vectors
    count as filled with zeros. Products are exact below 2**53. Equal rows that
    share a key stand for one.
    """
    spark = vectors.sparkSession

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good, rows = read_vectors(batch["vector"])
            rows = np.floor(scale * rows)
            yield pd.DataFrame({"id": batch["id"][good].to_numpy(np.int64), "length": np.linalg.norm(rows, axis=1), "vector": list(rows)})

    usable = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null and vector is not null")
    measured = materialize(usable.mapInPandas(measure, "id long, length double, vector array<double>"))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[at : at + BLOCK_ROWS]
                yield pd.DataFrame([pack(part["id"], read_vectors(part["vector"])[1]) | {"longest": part["length"].max()}])

    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = materialize(measured.repartitionByRange(ranges, F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
                          .mapInPandas(fill, f"{BLOCK}, longest double"))

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), QUERY_ROWS):
                part = batch.iloc[at : at + QUERY_ROWS]
                yield pd.DataFrame([{f"q_{k}": v for k, v in pack(part["id"], read_vectors(part["vector"])[1]).items()}])

    chosen = measured.where(F.col("id") % every == 0)
    queries = materialize(chosen.repartition(max(1, -(-chosen.count() // QUERY_ROWS)), "id").mapInPandas(gather, "q_ids binary, q_vectors binary, q_width int"))

    def compare(least_of):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    ids, rows = unpack(row.ids, row.vectors, row.width)
                    own_ids, own = unpack(row.q_ids, row.q_vectors, row.q_width)
                    width = max(row.width, row.q_width)
                    q, v, scores = bucket_scores(pad(own, width), pad(rows, width), least_of(row, len(own)))
                    other = own_ids[q] != ids[v]
                    found = pd.DataFrame({"query_id": own_ids[q], "vec_id": ids[v], "score": scores})[other].drop_duplicates()
                    yield best_rows(found["query_id"], found["vec_id"], found["score"].astype("int64"), count)

        return run

    found = "query_id long, vec_id long, score long"
    longest = buckets.orderBy(F.desc("longest")).limit(1)
    first = queries.crossJoin(F.broadcast(longest)).mapInPandas(compare(lambda row, n: np.full(n, -np.inf)), found)  # one bucket
    floors = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") >= count).drop("n")

    # Each block of queries takes along the scores to reach.
    spread = queries.withColumn("block", F.xxhash64("q_ids"))

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield pd.DataFrame({"block": row.block, "query_id": np.frombuffer(row.q_ids, np.int64)})

    reach = spread.select("block", "q_ids").mapInPandas(keys, "block long, query_id long").join(floors, "query_id") \
        .groupBy("block").agg(F.map_from_entries(F.collect_set(F.struct("query_id", "least"))).alias("reach"))
    ready = spread.join(reach, "block", "left").drop("block")

    def known(row, n: int) -> np.ndarray:
        reach = dict(row.reach or {})
        return np.array([reach.get(i, -np.inf) for i in np.frombuffer(row.q_ids, np.int64).tolist()], float)

    numbers = buckets.withColumn("bucket", F.monotonically_increasing_id())
    numbers = materialize(numbers)
    meets = ready.join(numbers.select("bucket"), F.lit(True)).repartition(ranges, "bucket").join(numbers, "bucket")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return meets.mapInPandas(compare(known), found).distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count) \
        .select("query_id", "rank", "vec_id", "score")
