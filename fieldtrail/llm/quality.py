"""A quality classifier: gradient-boosted trees over statistics of each whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.llm.boosted_trees import Trees, fit_trees
from fieldtrail.llm.texts import PIECE, keep_rows, shingle_hashes, slices, sort_each, text_bytes, word_hashes

SAMPLE_ROWS = 20_000
KEEP_AT = 0.3

BYTE_KINDS = np.full(256, 5)  # 0 lower-case letter, 1 capital, 2 digit, 3 white space, 4 sentence mark, 5 other, 6 beyond ASCII
BYTE_KINDS[97:123], BYTE_KINDS[65:91], BYTE_KINDS[48:58] = 0, 1, 2
BYTE_KINDS[[9, 10, 11, 12, 13, 32]], BYTE_KINDS[[33, 39, 44, 45, 46, 58, 59, 63]], BYTE_KINDS[128:] = 3, 4, 6
STATISTICS = ("bytes", "words", "word_length", "lower", "capital", "digit", "space", "mark", "other", "beyond_ascii",
              "line_feeds", "distinct_words", "distinct_passages", "commonest_word")


def distinct_share(codes: np.ndarray, owner: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each text's hashes, the share that are distinct and the share of the commonest (1 and 0 without any).

    The hashes are sorted in place.
    """
    distinct, most = np.ones(len(counts)), np.zeros(len(counts))
    if len(codes):
        first = np.flatnonzero(sort_each(codes, owner))
        kinds = np.bincount(owner[first], minlength=len(counts))
        has = counts > 0
        distinct[has] = kinds[has] / counts[has]
        runs = np.diff(first, append=len(codes))
        most[has] = np.maximum.reduceat(runs, (kinds.cumsum() - kinds)[has]) / counts[has]
    return distinct, most


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; null counts as empty."""
    data, offsets = text_bytes(texts)
    rows, sizes = len(texts), np.diff(offsets)
    kinds, feeds = np.zeros(rows * 7), np.zeros(rows)
    for low in range(0, len(data), PIECE):
        part = data[low : low + PIECE]
        owner = np.repeat(np.arange(rows), np.diff(np.clip(offsets, low, low + len(part))))
        kinds += np.bincount(owner * 7 + BYTE_KINDS[part], minlength=rows * 7)
        feeds += np.bincount(owner[part == 10], minlength=rows)
    kinds, feeds = kinds.reshape(rows, 7) / np.maximum(sizes, 1)[:, None], feeds / np.maximum(sizes, 1)
    words, word_owner = word_hashes(data, offsets)
    counts = np.bincount(word_owner, minlength=rows)
    passages, passage_owner = shingle_hashes(words, word_owner)
    fresh, _ = distinct_share(passages, passage_owner, np.bincount(passage_owner, minlength=rows))
    del passages, passage_owner
    distinct, most = distinct_share(words, word_owner, counts)
    length = sizes * (1 - kinds[:, 3]) / np.maximum(counts, 1)
    return np.column_stack([np.log1p(sizes), np.log1p(counts), length, kinds, feeds, distinct, fresh, most])


def held_out(key, folds: int, fold: int):
    """Whether a row is kept from learning: its key's CRC-32, as text, falls in one of ``folds`` parts."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def fit_quality(documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality",
                sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Learn from at most ``sample_rows`` labelled documents, picked by a hash of their key.

    Documents held out of learning (see ``held_out`` with 5 folds) and rows
    without a label are never used. Only the label and the text are read.
    """
    usable = labels.where(F.col(label).isin(0, 1)).where(~held_out(key, 5, 0)).select(F.col(key).alias("k"), F.col(label).cast("double").alias("label"))
    sample = usable.orderBy(F.xxhash64("k"), "label").limit(sample_rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = text_statistics(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(rows))], ["label", "statistics"])

    rows = documents.select(F.col(key).alias("k"), F.col(text).alias("text")).join(F.broadcast(sample), "k").select("label", "text") \
        .mapInArrow(measure, "label double, statistics array<double>").toPandas()
    values = np.array(rows["statistics"].tolist()).reshape(len(rows), len(STATISTICS))
    order = np.lexsort(np.column_stack([rows["label"].to_numpy(float), values]).T)  # the same trees whatever order the rows came in
    return fit_trees(values[order], rows["label"].to_numpy(float)[order])


def score_quality(documents: DataFrame, trees: Trees, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The probability that each whole text is good: key, held_out, score, predicted (1 from 0.3).

    One row comes out for each row that goes in. A null text scores as an empty one.
    A task needs about 60 bytes of memory for each word of its longest text.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            scores = trees.predict(text_statistics(batch.column(2)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores), pa.array((scores >= KEEP_AT).astype(np.int32))],
                                             ["key", "held_out", "score", "predicted"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, F.coalesce(held_out(key, 5, 0), F.lit(False)).alias("_held_out"), text) \
        .mapInArrow(score, f"`{key}` {kind}, held_out boolean, score double, predicted int")


def keep_good(documents: DataFrame, trees: Trees, *, text: str = "text") -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    return keep_rows(documents, text, lambda: lambda texts: trees.predict(text_statistics(texts)) >= KEEP_AT)
