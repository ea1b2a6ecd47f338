"""Approximate nearest neighbours by cosine along shifted space-filling curves.

Every vector is projected to a few coordinates and placed on a Hilbert curve,
with other projections and another shift for each of several curves. Each curve
is cut into ranges that hold equally many vectors. A query is compared with its
own range and some on either side, on all curves, and what these find is merged
and ranked by exact cosine.

How many curves and ranges a query needs hangs on the vectors: few where they
form clusters, many where all directions are alike. So the nearest vectors of
some sampled queries are first found exactly, and the cheapest windows that hold
enough of them are used for all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from fieldtrail.llm.vector_blocks import best_rows, pad, read_vectors
from fieldtrail.session import materialize

CURVES = 24
FEWEST = 4  # neighbours far apart on one curve must have a chance to meet on another
RECALL = 0.95
SAMPLED = 200
AXES = 6
BITS = 8
FINE_BITS = 15  # order within a cell of the curve
RANGE_NUMBERS = 1 << 20  # a range holds about this many vector components at most
PRODUCTS = 1 << 22
COPY_COST = 0.01  # storing a table once more costs about as much as comparing a query with this share of it


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place on the Hilbert curve of each row of coordinates below ``2**bits``."""
    axes = points.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):  # undo the turns and flips of each finer cube
        low = (1 << level) - 1
        for axis in axes:
            flip = (axis >> level & 1).astype(bool)
            swap = np.where(flip, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(flip, low, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= turn
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    return keys


def curve_keys(units: np.ndarray, curve: int, axes: int = AXES) -> np.ndarray:
    """Where unit vectors lie on one of the curves; its projection and shift hang on its number and their width.

    Vectors in one cell of the curve follow each other by their first coordinate,
    so that even a large group of near copies can be cut into ranges.
    """
    rng = np.random.default_rng([curve, units.shape[1]])
    axes = min(axes, units.shape[1])
    projection, _ = np.linalg.qr(rng.normal(size=(units.shape[1], axes)))
    spread = np.clip(units @ projection * np.sqrt(units.shape[1]) / 8 + 0.5, 0, 1)  # four standard deviations to each side
    half = 1 << (BITS - 1)
    places = spread * (half - 1) + rng.random(axes) * half
    cells = places.astype(np.int64)
    return hilbert_keys(cells) << FINE_BITS | ((places - cells)[:, 0] * (1 << FINE_BITS)).astype(np.int64)


def nearest_pairs(asked_ids: np.ndarray, asked: np.ndarray, ids: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each asked vector its ``count`` nearest rows and any ties, itself left out: places in both, and cosines."""
    lengths, asked_lengths = np.linalg.norm(rows, axis=1), np.linalg.norm(asked, axis=1)
    found = []
    step = max(1, PRODUCTS // len(rows))
    for low in range(0, len(asked), step):
        part = slice(low, low + step)
        near = asked[part] @ rows.T / asked_lengths[part, None] / lengths
        near[asked_ids[part, None] == ids] = -np.inf
        kth = min(count, near.shape[1]) - 1
        least = -np.partition(-near, kth, axis=1)[:, kth] - 1e-12
        q, v = np.nonzero((near >= least[:, None]) & (near > -np.inf))
        found.append((q + low, v))
    q, v = (np.concatenate(x) for x in zip(*found))
    return q, v, np.einsum("ij,ij->i", asked[q], rows[v]) / (asked_lengths[q] * lengths[v])  # the same for equal vectors


def sampled_neighbours(placed: DataFrame, kind: str, width: int, count: int, sampled: int) -> tuple[np.ndarray, np.ndarray]:
    """Where sampled queries and each of their exact nearest vectors lie on all curves, one row for each pair.

    ``sampled`` queries at most, picked by hash, are compared with every vector.
    """
    asks = placed.where("query").orderBy(F.xxhash64("id"), "id").limit(sampled).toPandas()
    shared = placed.sparkSession.sparkContext.broadcast((asks["id"].to_numpy(), as_rows(asks["vector"], kind, width)))
    order = ["query_id", "score", "vec_id"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own_ids, own = shared.value
        best = None
        for batch in batches:
            if len(batch) and len(own):
                ids = batch["id"].to_numpy()
                q, v, scores = nearest_pairs(own_ids, own, ids, as_rows(batch["vector"], kind, width), count)
                found = pd.DataFrame({"query_id": own_ids[q], "vec_id": ids[v], "score": scores, "places": batch["places"].to_numpy()[v]})
                best = pd.concat([best, found]).sort_values(order, ascending=[True, False, True]).groupby("query_id").head(count)
        if best is not None:
            yield best

    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = placed.where("not query").mapInPandas(search, "query_id long, vec_id long, score double, places array<long>") \
        .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count).toPandas()
    own = asks.set_index("id")["places"]
    return np.array(own[found["query_id"]].tolist()), np.array(found["places"].tolist())


def fit_windows(asked: np.ndarray, near: np.ndarray, edges: np.ndarray, recall: float) -> tuple[int, int]:
    """The number of curves, and of ranges on either side of a query's own, that find the share ``recall`` of the pairs for the least work.

    ``asked`` and ``near`` hold the places of each pair on all curves, ``edges`` the bounds of each curve's ranges.
    """
    if not len(asked):
        return 1, 0
    apart = np.stack([abs(np.searchsorted(e, asked[:, c], side="right") - np.searchsorted(e, near[:, c], side="right")) for c, e in enumerate(edges)])
    needed = np.quantile(np.minimum.accumulate(apart), recall, axis=1, method="higher").astype(int)  # with the first curve, the first two, ...
    numbers = np.arange(1, len(edges) + 1)
    cost = numbers * (np.minimum((2 * needed + 1) / (edges.shape[1] + 1), 1) + COPY_COST)
    cost[: min(len(edges), FEWEST) - 1] = np.inf
    best = int(np.argmin(cost))
    return best + 1, int(needed[best])


def as_rows(vectors, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), kind).reshape(-1, width).astype(float)


def nearest_by_curves(vectors: DataFrame, *, count: int = 5, every: int = 50, curves: int = CURVES, recall: float = RECALL, sampled: int = SAMPLED,
                      key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The nearest vectors found for each query: query_id, rank, vec_id, score.

    Queries are the rows whose key is divisible by ``every``, candidates all rows
    but the query's own; the score is the cosine, and ties go to the smaller key.
    Vectors that are null, empty, zero or hold a null or non-finite component take
    no part, nor do rows without a key; shorter ones count as filled with zeros.
    Of equal vectors only the ``count + 1`` smallest keys can be in a result, so
    only those become candidates. An empty table gives an empty result.

    At most ``curves`` curves are used, and windows as wide as ``recall`` needs on
    ``sampled`` queries. What reaches Spark's driver beside that sample is one
    number for each range and curve.
    """
    usable = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null and vector is not null")
    same = Window.partitionBy("vector").orderBy("id")
    firsts = usable.distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= count + 1).drop("n")
    both = firsts.withColumn("query", F.lit(False)).union(usable.where(F.col("id") % every == 0).distinct().withColumn("query", F.lit(True)))
    width = max(usable.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    kind = "<f4" if usable.schema["vector"].dataType in (ArrayType(FloatType()), ArrayType(FloatType(), False)) else "<f8"

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good, rows = read_vectors(batch["vector"])
            lengths = np.linalg.norm(rows, axis=1)
            kept, rows, lengths = batch[good][lengths > 0], pad(rows, width)[lengths > 0], lengths[lengths > 0]
            if len(rows):
                units = rows / lengths[:, None]
                places = np.stack([curve_keys(units, c) for c in range(curves)], axis=1)
                yield pd.DataFrame({"id": kept["id"].to_numpy(np.int64), "query": kept["query"].to_numpy(bool), "vector": [r.tobytes() for r in rows.astype(kind)], "places": list(places)})

    placed = materialize(both.mapInPandas(place, "id long, query boolean, vector binary, places array<long>"))
    many = placed.where("not query").count()
    ranges = max(1, min(200, many // 16), -(-many * width // RANGE_NUMBERS))
    bounds = placed.where("not query").select(F.posexplode("places").alias("curve", "place")).groupBy("curve") \
        .agg(F.percentile_approx("place", [k / ranges for k in range(1, ranges)] or [0.5], max(10_000, 20 * ranges)).alias("bounds")).orderBy("curve").collect()
    edges = np.array([r.bounds for r in bounds])
    used, reach = fit_windows(*sampled_neighbours(placed, kind, width, count, sampled), edges, recall)
    shared = vectors.sparkSession.sparkContext.broadcast(edges[:used])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once for every curve, each query also for the ranges around its own."""
        for batch in batches:
            asks = batch.column(1).to_numpy(zero_copy_only=False)
            places = batch.column(3).flatten().to_numpy().reshape(-1, curves)
            for curve, own_edges in enumerate(shared.value):
                own = np.searchsorted(own_edges, places[:, curve], side="right")
                for step in range(-reach, reach + 1):
                    rows = np.flatnonzero((asks | (step == 0)) & (own + step >= 0) & (own + step <= len(own_edges)))
                    if len(rows):
                        cells = pa.array(curve * (len(own_edges) + 1) + own[rows] + step)
                        yield pa.RecordBatch.from_arrays([cells, *(batch.column(c).take(pa.array(rows)) for c in (1, 0, 2))], ["cell", "query", "id", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A range's vectors come first and are held; the queries that follow them are compared with them."""
        cell, held = None, []
        for batch in batches:
            cells, asks, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(3))
            rows = as_rows(batch.column(3).to_pylist(), kind, width)
            starts = np.flatnonzero(np.diff(cells * 2 + asks, prepend=-1))
            found = []
            for start, stop in zip(starts, [*starts[1:], len(cells)]):
                if cells[start] != cell:
                    cell, held = cells[start], []
                if not asks[start]:
                    held.append((ids[start:stop], rows[start:stop]))
                elif held:
                    held = [tuple(map(np.concatenate, zip(*held)))]
                    q, v, scores = nearest_pairs(ids[start:stop], rows[start:stop], *held[0], count)
                    found.append((ids[start:stop][q], held[0][0][v], scores))
            if found:
                best = pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found))))).drop_duplicates(["query_id", "vec_id"])
                best = best_rows(*(best[c].to_numpy() for c in best), count)
                yield pa.RecordBatch.from_pandas(best, preserve_index=False)

    dealt = placed.mapInArrow(deal, "cell long, query boolean, id long, vector binary").repartition("cell").sortWithinPartitions("cell", "query")
    found = dealt.mapInArrow(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best)) \
        .where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
