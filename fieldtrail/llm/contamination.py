"""Finding benchmark passages in documents by winnowing.

Every stretch of ``span`` words is fingerprinted by the least hash of the shorter
word sequences inside it. Equal stretches have equal fingerprints, so a shared
passage of ``span`` words can't be missed, and neighbouring stretches mostly
share theirs, so there are few. Where a document's fingerprint is one of the
benchmark's, the hit is extended to the whole stretches around it, and these are
joined with those of the benchmark.

A table of bits that stand for the benchmark's fingerprints and stretches goes to
every task. It only spares the join the documents' other stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.llm.texts import MARKS, mix, slices, text_bytes, word_hashes
from fieldtrail.session import materialize

WORDS_AT_ONCE = 1 << 20
BITS_EACH = 256
MOST_BITS = 1 << 28
MOST_IDS_SENT = 1_000_000
SEED = np.uint64(0xD6E8FEB86659FD93)


def sequence_codes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring words."""
    codes = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for k in range(size):
        codes = codes * SEED + words[k : k + len(codes)]
    return mix(codes)


def fingerprints(words: np.ndarray, span: int, gram: int) -> np.ndarray:
    """For every ``span`` neighbouring words, the least code of the ``gram``-word sequences inside."""
    codes, width, reach = sequence_codes(words, gram), span - gram + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        codes = np.minimum(codes[:-step], codes[step:])
        reach += step
    return codes


def stretches(words: np.ndarray, owner: np.ndarray, span: int, gram: int, wanted=None) -> Iterator[tuple[np.ndarray, ...]]:
    """Index of the first word, fingerprint and code of every stretch of ``span`` words within one text.

    With ``wanted``, only those whose fingerprint and code it accepts.
    """
    gram = min(gram, span)
    for low in range(0, len(words) - span + 1, WORDS_AT_ONCE):
        part = words[low : low + WORDS_AT_ONCE + span - 1]
        prints = fingerprints(part, span, gram)
        at = np.flatnonzero(wanted(prints)) if wanted else np.arange(len(prints))
        at = at[owner[low + at] == owner[low + at + span - 1]]
        codes = np.full(len(at), span, np.uint64)
        for k in range(span):
            codes = mix(codes * SEED + part[at + k])
        if wanted:
            good = wanted(codes)
            at, codes = at[good], codes[good]
        yield at + low, prints[at], codes


def benchmark_stretches(items: DataFrame, item: str, text: str, span: int, gram: int) -> DataFrame:
    """Every distinct stretch of the items with the ids of those that hold it: span, print, code, items."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words, owner = word_hashes(*text_bytes(batch.column(1)), MARKS)
            counts = np.bincount(owner, minlength=batch.num_rows)
            for size in {min(span, n) for n in counts.tolist() if n}:
                fits = (counts >= span if size == span else counts == size)[owner]
                for at, prints, codes in stretches(words[fits], owner[fits], size, gram):
                    ids = batch.column(0).take(pa.array(owner[fits][at]))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(np.full(len(at), size, np.int32)), pa.array(prints.view(np.int64)), pa.array(codes.view(np.int64))],
                                                     ["item", "span", "print", "code"])

    named = items.select(F.col(item).cast("string").alias(item), text)
    cuts = named.mapInArrow(cut, "item string, span int, print long, code long")
    return cuts.groupBy("span", "print", "code").agg(F.sort_array(F.collect_set("item")).alias("items"))


def bit_table(known: DataFrame) -> np.ndarray:
    """Bits set for all fingerprints and codes, at most ``MOST_BITS``; fewer for a small benchmark."""
    size = 1 << 16
    while size < min(MOST_BITS, BITS_EACH * known.count()):
        size *= 2
    bit = F.explode(F.array("print", "code")).alias("code")
    place = F.col("code").bitwiseAND(size - 1)
    rows = known.select(bit).groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(code & 63 as int))")).alias("bits")).toPandas()
    table = np.zeros(size // 64, np.int64)
    table[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def find_stretches(documents: DataFrame, known: DataFrame, key: str, text: str, span: int, gram: int) -> DataFrame:
    """Every document's key, row number, n_words, and ``found``, the stretches that the bit table lets through."""
    spans = sorted(r.span for r in known.select("span").distinct().collect())
    table = documents.sparkSession.sparkContext.broadcast(bit_table(known))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = table.value

        def wanted(codes: np.ndarray) -> np.ndarray:
            place = codes & np.uint64(64 * len(bits) - 1)
            return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)

        for batch in slices(batches, text):
            words, owner = word_hashes(*text_bytes(batch.column(2)), MARKS)
            counts = np.bincount(owner, minlength=batch.num_rows)
            first = np.cumsum(counts) - counts
            hits = [(at, np.full(len(at), size), prints, codes) for size in spans for at, prints, codes in stretches(words, owner, size, gram, wanted)]
            at, size, prints, codes = map(np.concatenate, zip(*hits)) if hits else np.zeros((4, 0), np.int64)
            order = np.argsort(at, kind="stable")
            at = at[order].astype(np.int64)
            values = pa.StructArray.from_arrays(
                [pa.array(at - first[owner[at]]), pa.array(size[order].astype(np.int32)), pa.array(prints[order].view(np.int64)), pa.array(codes[order].view(np.int64))],
                ["start", "span", "print", "code"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[at], np.arange(batch.num_rows + 1)), pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts), lists], ["key", "row", "n_words", "found"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), F.col(text).alias(text)) \
        .mapInArrow(search, f"key {kind}, row long, n_words long, found array<struct<start: long, span: int, print: long, code: long>>")


def find_contamination(documents: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text", item: str = "item_id",
                       item_text: str = "text", span: int = 10, gram: int = 5) -> DataFrame:
    """How many words of each document lie in passages of ``span`` words that a benchmark item holds, and in which items.

    One row per input row: the key, n_words, n_hit and ``items``, the ids as sorted
    strings. An item of fewer words counts as one passage. Words are ASCII letters
    and digits and all characters beyond ASCII; A-Z count as a-z. Null and blank
    texts have no words and no hits, on either side. Repeated documents are
    counted row by row; items that share an id are listed once, and those without
    an id hit words but aren't listed. Other columns are not read. Empty tables
    give no rows or no hits.
    """
    known = materialize(benchmark_stretches(benchmark, item, item_text, span, gram))
    searched = materialize(find_stretches(documents, known, key, text, span, gram))
    # A passage that very many documents share would be one hot key, so a small benchmark goes to every task.
    few = (known.agg(F.sum(F.size("items") + 1).alias("n")).first().n or 0) <= MOST_IDS_SENT
    hits = searched.select("row", F.explode("found").alias("hit")).select("row", "hit.*").join(F.broadcast(known) if few else known, ["span", "print", "code"])
    # Hits in order of their start, each adding the words that the ones before it leave.
    covered = F.expr("aggregate(array_sort(collect_list(struct(start, start + span as stop))), struct(0L as words, 0L as reach), "
                     "(a, h) -> struct(a.words + greatest(0L, h.stop - greatest(h.start, a.reach)) as words, greatest(a.reach, h.stop) as reach), a -> a.words)")
    per_row = hits.groupBy("row").agg(covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    clean = F.size("found") == 0
    marked = searched.where(~clean).join(per_row, "row", "left")
    return searched.where(clean).select("key", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items")).unionAll(
        marked.select("key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    ).withColumnRenamed("key", key)
