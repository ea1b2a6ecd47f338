"""Importance resampling: draw the documents that look most like a target collection.

Runs of words are hashed into buckets. A bucket that is commoner in the target
than among the documents gains, a rarer one loses, and a document's weight is
the sum over its runs. Adding Gumbel noise to the weights and keeping the
highest draws documents without replacement, with odds that follow the weights.

A batch's texts are joined with a byte that UTF-8 never holds. One pass of a
pattern finds all words, and the texts' positions tell which runs would cross
from one document into the next.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtrail.llm.texts import slices
from fieldtrail.session import materialize

BUCKETS = 10_000
BETWEEN = b"\xff"
WORD = re.compile(rb"[0-9a-z\x80-\xfe]+")
WORDS_AT_ONCE = 200_000


def hashed_runs(texts: list[bytes], longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """All runs of 1 to ``longest`` words: their length, their texts' indexes, and their codes."""
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    found = WORD.finditer(BETWEEN.join(texts).lower())
    words, owner = [], np.zeros(0, np.int64)
    while block := list(islice(found, WORDS_AT_ONCE)):
        held = len(words)
        words += [m.group() for m in block]
        starts = np.fromiter((m.start() for m in block), np.int64, len(block))
        owner = np.concatenate([owner, np.searchsorted(begins, starts, side="right") - 1])
        for n in range(1, longest + 1):
            first = max(0, held - n + 1)  # earlier runs were given with the block before
            runs = words[first:] if n == 1 else map(b" ".join, zip(*(words[first + k :] for k in range(n))))
            codes = np.fromiter(map(crc32, runs), np.int64)
            owners = owner[first : first + len(codes)]
            inside = owners == owner[first + n - 1 :]
            yield n, owners[inside], codes[inside]
        kept = len(words) - min(len(words), longest - 1)
        words, owner = words[kept:], owner[kept:]


def read_texts(batch: pa.RecordBatch, column: int) -> list[bytes]:
    return [t or b"" for t in batch.column(column).cast(pa.large_binary()).to_pylist()]


def bucket_counts(documents: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, text):
            for _, _, codes in hashed_runs(read_texts(batch, 0), longest):
                total += np.bincount(codes % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "runs"])

    counts = np.zeros(buckets, np.int64)
    for row in documents.select(text).mapInArrow(count, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():
        counts[row.bucket] = row.runs
    return counts


def bucket_gains(common: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and among the documents, each count raised by one."""
    total, goal = float(common.sum() + len(common)), float(wanted.sum() + len(wanted))
    return np.array([math.floor(1000 * math.log((t + 1) * total / ((s + 1) * goal))) for s, t in zip(common.tolist(), wanted.tolist())], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray, key: str, text: str, longest: int) -> DataFrame:
    """Every document's key, n_words, n_features and weight."""
    sent = documents.sparkSession.sparkContext.broadcast(gains)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = sent.value
        for batch in slices(batches, text):
            words, features, weights = np.zeros((3, batch.num_rows), np.int64)
            for n, owner, codes in hashed_runs(read_texts(batch, 1), longest):
                count = np.bincount(owner, minlength=batch.num_rows)
                words += count * (n == 1)
                features += count
                weights += np.bincount(owner, gain[codes % len(gain)], batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), pa.array(features), pa.array(weights)], ["key", "n_words", "n_features", "weight"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(add_up, f"key {kind}, n_words long, n_features long, weight long")


def numbered(rows: DataFrame, *order, name: str) -> DataFrame:
    """``rows`` with their place from 1 in a total order, sorted over all tasks.

    The sorted rows are stored, so that their places stay the same when a task is repeated.
    """
    columns = rows.columns
    place = F.monotonically_increasing_id()  # the partition's number, then 33 bits for the row
    ordered = materialize(materialize(rows).orderBy(*order).withColumn("_place", place).withColumn("_part", F.shiftright("_place", 33)))
    upto = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).withColumn("_before", F.coalesce(F.sum("_rows").over(upto), F.lit(0)))
    # One row per partition.
    return ordered.join(F.broadcast(before), "_part").select(*columns, (F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1).alias(name))


def resample(documents: DataFrame, target: DataFrame, *, key: str = "doc_id", text: str = "text", target_text: str = "text",
             longest: int = 1, buckets: int = BUCKETS, least_words: int = 20, percent: int = 10, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by likeness to ``target``.

    One row per input row: the key, n_features, weight, score (the weight plus
    noise that depends on ``seed`` and the key only) and rank among the drawn, null
    for others. Words are ASCII letters and digits and all other characters beyond
    ASCII; A-Z count as a-z. A text without words, null included, weighs 0 and is
    never drawn. Repeated rows are drawn separately, with equal scores. A null key
    gets the noise of an empty one. Ties go to the smaller key. Other columns are
    not read; an empty table gives an empty result, and an empty target draws by
    rarity alone.
    """
    gains = bucket_gains(bucket_counts(documents, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / float(1 << 32))))
    scored = weigh(documents, gains, key, text, longest).withColumn("score", F.col("weight") + gumbel).withColumn("able", F.col("n_words") >= least_words)
    placed = numbered(scored, F.desc("able"), F.desc("score"), F.asc_nulls_last("key"), name="place")
    able = placed.where("able").count()
    return placed.select(F.col("key").alias(key), "n_features", "weight", "score", F.when(F.col("place") <= percent * able // 100, F.col("place")).alias("rank"))
