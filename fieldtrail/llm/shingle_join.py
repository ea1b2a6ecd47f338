"""Joining documents whose word shingles are alike, by parity sketches.

Each document's set of shingles is hashed into two kinds of sketch:

* 1,024 parity bits. A shingle in both of two sets flips the same bit in both
  sketches, so the number of differing bits never exceeds the number of
  shingles that only one of the sets holds.
* For its size band, the shingles are dealt by hash into groups, and each
  group's hashes are XORed to one code. Sets that are alike enough differ in
  few shingles, which can't touch all groups, so they share codes. Bands with
  few groups are dealt several times and from bands with many a part of the
  codes is used, picked by the code itself; two documents at exactly the limit
  are expected to share 18 codes.

A passage that very many documents share, such as a page's footer, fills a group
of its own now and then and makes its code crowded. Each set does without its most
crowded codes and meets the crowd by its rarest shingles instead: put in one order,
rarest first, two alike sets share one among the first quarter of each. So no
link is lost, and sets that have little but the passage in common don't meet.

Documents that share a code are compared with the first of them, and what that
leaves apart is compared among itself. Pairs that the parity bits don't rule
out are then checked on their whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtrail.llm.components import connected_components
from fieldtrail.llm.texts import mix, shingle_hashes, slices, sort_each, text_bytes, word_hashes
from fieldtrail.session import fresh_state_dir, materialize

SIMILARITY = 75  # per cent of the union that two sets must share
CODES = 60
CROWD = 32  # documents that may share a code before it is crowded
SPARED = 3  # crowded codes that each set does without
WORDS = [f"w{i}" for i in range(16)]
MOST_IDS_SENT = 2_000_000
COUNTED = 4000  # documents whose shingles are counted to learn which are common
MOST_COMMON = 100_000


def distinct_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct shingle hashes in order, and their texts' indexes."""
    codes, owner = shingle_hashes(*word_hashes(*text_bytes(texts)), size)
    first = sort_each(codes, owner)
    return codes[first], owner[first]


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges of ``counts`` numbers from each start, end to end."""
    ends = counts.cumsum()
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def group_codes(codes: np.ndarray, counts: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """The group codes of each set, and their sets' indexes.

    Bands double in size. A set that may be alike to one of the next band also
    gets codes there.
    """
    sets = np.flatnonzero(counts)
    band = np.frexp(counts[sets])[1]  # sizes 2**(band-1) up to 2**band - 1
    upper = 100 * (2**band - 1) // similarity > 2**band - 1
    upper &= counts[sets] * 100 >= similarity * 2**band
    sets, band = np.concatenate([sets, sets[upper]]), np.concatenate([band, band[upper] + 1])
    differ = 2 * (2.0**band - 1) * (100 - similarity) / (100 + similarity)
    groups = np.maximum(2, np.round(differ / 1.2)).astype(np.int64)
    rounds = -(-CODES // groups)
    unit = np.repeat(np.arange(len(sets)), rounds)
    turn = spread(np.zeros(len(sets), np.int64), rounds)
    salt = mix((band[unit] * 64 + turn + 1).astype(np.uint64))
    sizes = counts[sets][unit]
    own = np.repeat(np.arange(len(unit)), sizes)
    hashes = mix(codes[spread((counts.cumsum() - counts)[sets][unit], sizes)] + salt[own])
    slots = groups[unit]
    slot = (slots.cumsum() - slots)[own] + (hashes >> np.uint64(33)).astype(np.int64) % slots[own]
    order = np.argsort(slot, kind="stable")
    slot = slot[order]
    first = np.flatnonzero(np.diff(slot, prepend=-1))
    joint = mix(np.bitwise_xor.reduceat(mix(hashes[order]), first) ^ salt[own[order][first]]) if len(first) else hashes
    entry = unit[own[order][first]]
    kept = (joint >> np.uint64(11)).astype(float) / 2**53 < CODES / (groups * rounds)[entry]
    return joint[kept], sets[entry[kept]]


def parity_bits(codes: np.ndarray, owner: np.ndarray, rows: int) -> np.ndarray:
    """Per set 16 numbers of 64 parity bits, one bit flipped by each shingle."""
    flips = np.bincount(owner * 1024 + (codes & np.uint64(1023)).astype(np.int64), minlength=rows * 1024)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64).reshape(rows, 16)


def sketch_documents(documents: DataFrame, key: str, text: str, size: int, similarity: int) -> DataFrame:
    """Per row: key, n_shingles, two codes that equal sets alone share, the parity bits and the group codes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            rows = batch.num_rows
            codes, owner = distinct_shingles(batch.column(1), size)
            counts = np.bincount(owner, minlength=rows)
            sums = np.zeros((2, rows), np.uint64)
            if len(codes):
                has, first = counts > 0, np.flatnonzero(np.diff(owner, prepend=-1))
                sums[0, has], sums[1, has] = np.add.reduceat(codes, first), np.bitwise_xor.reduceat(mix(codes), first)
            joint, entry = group_codes(codes, counts, similarity)
            order = np.argsort(entry, kind="stable")
            ends = np.concatenate([[0], np.bincount(entry, minlength=rows).cumsum()]).astype(np.int32)
            bits = parity_bits(codes, owner, rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), *(pa.array(s.view(np.int64)) for s in sums), *(pa.array(np.ascontiguousarray(b)) for b in bits.T),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(joint[order].view(np.int64)))],
                ["id", "n_shingles", "sum", "parity", *WORDS, "codes"])

    kind = documents.schema[key].dataType.simpleString()
    words = ", ".join(f"{w} long" for w in WORDS)
    return documents.select(key, text).mapInArrow(sketch, f"id {kind}, n_shingles long, sum long, parity long, {words}, codes array<long>")


def shared_codes(sets: DataFrame, rest: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``id, code, head`` for each set and code by which it meets others; ``head`` is the code's smallest id.

    Every set leaves out its ``SPARED`` most crowded codes. ``rest`` gets the ids of
    all sets with crowded codes and gives other entries by which these meet.
    """
    shared = materialize(with_heads(sets.where("id is not null").select("id", F.explode("codes").alias("code"))))
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("n"), "code"))
    crowded = shared.where(F.col("n") > CROWD)
    kept = crowded.withColumn("place", place).where(F.col("place") > SPARED)
    found = shared.where(F.col("n") <= CROWD).union(kept.drop("place")).select("id", "code", "head")
    return found.union(rest(crowded.select("id").distinct())) if rest else found


def with_heads(entries: DataFrame) -> DataFrame:
    """The entries ``id, code`` whose code others have too, with its smallest id as ``head`` and its number of entries ``n``."""
    codes = entries.groupBy("code").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1")
    return entries.join(codes, "code")


def texts_of(ids: DataFrame, few: bool, documents: DataFrame, key: str, text: str) -> DataFrame:
    """``id, text`` of the documents with these ids, which are sent to every task if they are few."""
    return documents.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(ids) if few else ids, "id", "left_semi")


def rare_shingles(ids: DataFrame, documents: DataFrame, key: str, text: str, size: int, similarity: int) -> DataFrame:
    """``id, code, head`` for the rarest shingles of each of these documents, of which any two alike ones share at least one.

    Two alike sets share ``similarity`` per cent of either, so in any common
    order they can't differ in all of their first shingles, one more than the rest.
    The order puts shingles last that are common in some of the documents; it
    decides how many unlike ones meet, not which links are found.
    """
    ids = materialize(ids)
    count = ids.count()
    texts = texts_of(ids, count <= MOST_IDS_SENT, documents, key, text)
    kind = ids.schema["id"].dataType.simpleString()

    def first_shingles(common: np.ndarray, times: np.ndarray, per_cent: int):
        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                codes, owner = distinct_shingles(batch.column(1), size)
                at = np.searchsorted(common, codes)
                often = np.where(np.append(common, np.uint64(0))[at] == codes, np.append(times, 0)[at], 0)
                order = np.lexsort((codes, often, owner))
                codes, owner = codes[order], owner[order]
                counts = np.bincount(owner, minlength=batch.num_rows)
                place = np.arange(len(owner)) - (counts.cumsum() - counts)[owner]
                kept = place <= (counts + -counts * per_cent // 100)[owner]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner[kept])), pa.array(codes[kept].view(np.int64))], ["id", "code"])

        return pick

    none = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    some = texts.where(F.pmod(F.xxhash64("id"), F.lit(max(1, count // COUNTED))) == 0)
    counted = some.mapInArrow(first_shingles(*none, 0), f"id {kind}, code long").groupBy("code").agg(F.count("*").alias("n"))
    common = counted.where("n > 2").orderBy(F.desc("n"), "code").limit(MOST_COMMON).toPandas()
    hashes, times = common["code"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64)
    order = np.argsort(hashes)
    entries = materialize(texts.mapInArrow(first_shingles(hashes[order], times[order], similarity), f"id {kind}, code long"))
    return with_heads(entries).select("id", "code", "head")


def may_link(similarity: int) -> Column:
    """Whether sizes and parity bits of ``a`` and ``b`` allow a link."""
    small, large = F.least("a.n_shingles", "b.n_shingles"), F.greatest("a.n_shingles", "b.n_shingles")
    differing = sum(F.bit_count(F.col(f"a.{w}").bitwiseXOR(F.col(f"b.{w}"))) for w in WORDS)
    return (small * 100 >= large * similarity) & (differing * (100 + similarity) <= (small + large) * (100 - similarity))


def verified(pairs: DataFrame, documents: DataFrame, key: str, text: str, size: int, similarity: int) -> DataFrame:
    """The pairs ``(first, second)`` whose whole texts are alike."""
    ids = pairs.select(F.col("first").alias("id")).union(pairs.select("second")).distinct()
    few = pairs.count() * 2 <= MOST_IDS_SENT
    needed = texts_of(ids, few, documents, key, text)
    both = pairs.join(needed.toDF("second", "second_text"), "second").join(needed.toDF("first", "first_text"), "first")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "second_text", 1 << 20):
            sets = [distinct_shingles(batch.column(c), size) for c in (2, 3)]
            sizes = sum(np.bincount(owner, minlength=batch.num_rows) for _, owner in sets)
            codes, owner = (np.concatenate(x) for x in zip(*sets))
            order = np.lexsort((codes, owner))
            codes, owner = codes[order], owner[order]
            common = np.bincount(owner[1:][(codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])], minlength=batch.num_rows)
            yield batch.select([0, 1]).filter(pa.array(100 * common >= similarity * (sizes - common)))

    kind = pairs.schema["first"].dataType.simpleString()
    return both.select("first", "second", "first_text", "second_text").mapInArrow(compare, f"first {kind}, second {kind}")


def link_similar(documents: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = 5, similarity: int = SIMILARITY) -> DataFrame:
    """Groups of documents linked by alike texts: key, n_shingles, component_id.

    A text's set holds its distinct runs of ``size`` words, A-Z lower-cased, or
    all its words as one run if they are fewer. Two documents link when at least
    ``similarity`` per cent of the union of their sets is shared; a component is
    named by its smallest key. One row comes out for each row that goes in. Null
    texts and texts without words have empty sets and link with nothing. A row
    with a null key gets its set's component, if another row has the same set.
    A task needs about 60 bytes of memory for each word of its longest text, and
    twice that where two such texts are compared.
    """
    sketches = materialize(sketch_documents(documents, key, text, size, similarity))
    same = ["n_shingles", "sum", "parity"]
    # Equal sets have equal sketches, so one document stands for each set.
    sets = materialize(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in [*WORDS, "codes"])))
    shared = materialize(shared_codes(sets, lambda ids: rare_shingles(ids, documents, key, text, size, similarity)))
    marks = sets.select("id", "n_shingles", *WORDS)

    heads = shared.where("id != head").select(F.col("head").alias("first"), F.col("id").alias("second")).distinct()
    likely = heads.join(marks.alias("a"), F.col("first") == F.col("a.id")).join(marks.alias("b"), F.col("second") == F.col("b.id")) \
        .where(may_link(similarity)).select("first", "second")
    links = materialize(verified(materialize(likely), documents, key, text, size, similarity))
    groups = materialize(connected_components(links))

    # Members of a bucket that are still apart are compared with each other, too.
    placed = shared.where("id != head").join(groups.select(F.col("node").alias("id"), "component"), "id", "left") \
        .select("code", "id", F.coalesce("component", "id").alias("component"))
    apart = placed.groupBy("code").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("code")
    left = materialize(placed.join(apart, "code").join(marks, "id"))
    rest = left.alias("a").join(left.alias("b"), (F.col("a.code") == F.col("b.code")) & (F.col("a.id") < F.col("b.id"))
                                & (F.col("a.component") != F.col("b.component")) & may_link(similarity)) \
        .select(F.col("a.id").alias("first"), F.col("b.id").alias("second")).distinct()
    more = materialize(verified(materialize(rest), documents, key, text, size, similarity))
    if more.count():
        groups = connected_components(links.union(more))
    named = sets.join(groups.withColumnRenamed("node", "id"), "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    empty = sketches.where("n_shingles = 0").select(F.col("id").alias(key), "n_shingles", F.col("id").alias("component_id"))
    return sketches.where("n_shingles > 0").join(named, same).select(F.col("id").alias(key), "n_shingles", "component_id").union(empty)


def keep_first_of_similar(documents: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of alike ones, that with the smallest key, with all its columns.

    Rows are told apart by a number of their own, so they may share a key or have
    none; one without a key stays only if no other row of its group has one. The
    numbered rows are stored in the shared checkpoint folder, as numbers given
    anew at each reading could differ. Rows without words all stay.
    """
    spark, number = documents.sparkSession, "row" + "_" * max(map(len, documents.columns))  # longer than any column's name
    folder = fresh_state_dir(spark, "similar_documents")
    documents.withColumn(number, F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    linked = materialize(link_similar(stored, key=number, text=text))
    keys = stored.select(number, F.col(key).isNull().alias("keyless"), F.col(key).alias("key"))
    first = linked.join(keys, number).groupBy("component_id").agg(F.min(F.struct("keyless", "key", number)).alias("first")).select(f"first.{number}")
    copies = linked.select(number).join(first, number, "left_anti")
    return stored.join(copies, number, "left_anti").select(*documents.columns)
