"""Scoring documents by a subword lattice language model.

A token is a word with A-Z lower-cased, or the end of a document. Its
probability is the sum over all ways to spell it from a vocabulary's pieces, and
each word seen in learning is one more piece of its own:

    P(token) = (count - D) / N  +  D * V / N * (sum over spellings of the product of piece weights)

with N tokens and V distinct tokens in the learning documents, and D = 0.75
taken off every count for spellings. The sums run through all spellings at once,
forward through the word, in log space. Piece weights start from the
vocabulary's own scores and are refined once by their expected use in all the
words learned from.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.llm.pieces import CELLS, SPACE, Pieces, code_points, read_pieces, substring_ids
from fieldtrail.llm.quality import held_out
from fieldtrail.llm.texts import mix, slices, text_bytes, word_hashes
from fieldtrail.session import materialize

DISCOUNT = 0.75
STRANGE = -9.0 * np.log(10)  # log weight of a character without a piece
MOST_AT_ONCE = 600_000
TABLE_SIZE = 200_000
END = 1  # stands for the hash of the end of a document


def count_words(documents: DataFrame) -> DataFrame:
    """Each distinct token of ``documents(held, text)`` with its count outside the held-out rows; the end is the empty word.

    Words are counted within each task first.
    """

    def rows(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in slices(batches, "text"):
            for held, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = (text or "").encode().lower().split()
                if held:
                    for word in words:
                        counts.setdefault(word, 0)
                else:
                    counts.update(words)
                    counts[b""] += 1
            if len(counts) > MOST_AT_ONCE:
                yield rows(counts)
                counts = Counter()
        yield rows(counts)

    return documents.select("held", "text").mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def groups_by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time: their places, and their code points after the space mark."""
    widths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(widths, kind="stable")
    at = 0
    while at < len(order):
        width = widths[order[at]]
        stop = min(int(np.searchsorted(widths[order], width, side="right")), at + max(1, CELLS // int(width + 1)))
        yield order[at:stop], code_points([SPACE + words[i] for i in order[at:stop]])
        at = stop


def arc_weights(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    arcs = np.where(found >= 0, weights[found], -np.inf)
    arcs[:, :, 1][found[:, :, 1] < 0] = STRANGE
    return arcs


def forward(arcs: np.ndarray) -> np.ndarray:
    """The log of the summed weights of all spellings of each prefix."""
    rows, width, longest = arcs.shape
    sums = np.full((rows, width + 1), -np.inf)
    sums[:, 0] = 0
    for end in range(1, width + 1):
        sizes = np.arange(1, min(end, longest - 1) + 1)
        ways = sums[:, end - sizes] + arcs[:, end - sizes, sizes]
        top = ways.max(axis=1)
        sums[:, end] = top + np.log(np.exp(ways - top[:, None]).sum(axis=1))
    return sums


def backward(arcs: np.ndarray) -> np.ndarray:
    """The same for each suffix."""
    rows, width, longest = arcs.shape
    sums = np.full((rows, width + 1), -np.inf)
    sums[:, width] = 0
    for start in range(width - 1, -1, -1):
        sizes = np.arange(1, min(width - start, longest - 1) + 1)
        ways = sums[:, start + sizes] + arcs[:, start, sizes]
        top = ways.max(axis=1)
        sums[:, start] = top + np.log(np.exp(ways - top[:, None]).sum(axis=1))
    return sums


def normal_weights(uses: np.ndarray, pieces: Pieces, words: float) -> tuple[np.ndarray, float]:
    """Log weights from how often pieces are used, and the log chance that a word ends after a piece.

    First pieces, which hold the space mark, share one and all later pieces share one.
    """
    first = np.array([t.startswith(SPACE) for t in pieces.texts])
    matched = np.zeros(len(first), bool)
    matched[pieces.ids] = True
    uses = np.where(matched, uses + 0.01, 0.0)
    later = uses[~first].sum()
    ends = (words + 1) / (words + later + 2)
    with np.errstate(divide="ignore"):
        return np.log(np.where(first, uses / uses[first].sum(), uses / later * (1 - ends))), float(np.log(ends))


def piece_uses(words: DataFrame, pieces: Pieces, weights: np.ndarray) -> np.ndarray:
    """The expected number of uses of each piece in one spelling of every word.

    At most one row for each piece reaches Spark's driver.
    """
    shared = words.sparkSession.sparkContext.broadcast((pieces, weights))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, own = shared.value
        uses = np.zeros(len(own))
        for batch in slices(batches, "word"):
            for _, points in groups_by_length([w.decode() for w in batch.column(0).to_pylist()]):
                found = substring_ids(points, vocabulary)
                arcs = arc_weights(found, own)
                before, after = forward(arcs), backward(arcs)
                row, start, size = np.nonzero(found >= 0)
                share = np.exp(before[row, start] + arcs[row, start, size] + after[row, start + size] - before[row, -1])
                uses += np.bincount(found[row, start, size], share, len(uses))
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], ["piece", "uses"])

    out = np.zeros(len(weights))
    for row in words.select("word").mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).collect():
        out[row.piece] = row.uses
    return out


def score_words(words: DataFrame, pieces: Pieces, weights: np.ndarray, ends: float, tokens: int, distinct: int) -> DataFrame:
    """Each distinct token's hash, count, and log10 probability by plain counts and by the lattice."""
    shared = words.sparkSession.sparkContext.broadcast((pieces, weights))
    spelled = DISCOUNT * distinct / tokens if tokens else 1.0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, own = shared.value
        for batch in slices(batches, "word"):
            texts, counts = [w.decode() for w in batch.column(0).to_pylist()], batch.column(1).to_numpy()
            lattice = np.full(len(texts), -np.inf)
            for rows, points in groups_by_length(texts):
                lattice[rows] = forward(arc_weights(substring_ids(points, vocabulary), own))[:, -1] + ends
            hashes = np.full(len(texts), END, np.uint64)
            found, owner = word_hashes(*text_bytes(batch.column(0)))
            hashes[owner] = found
            lattice[hashes == END] = -np.log(tokens + distinct + 1)
            seen = np.log(np.maximum(counts - DISCOUNT, 1e-300) / max(tokens, 1))
            model = np.logaddexp(np.where(counts > 0, seen, -np.inf), np.log(spelled) + lattice) / np.log(10)
            base = np.log10((counts + 1) / (tokens + distinct + 1))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts), pa.array(base), pa.array(model)], ["hash", "count", "base", "model"])

    return words.mapInArrow(score, "hash long, count long, base double, model double")


def commonest(words: DataFrame, size: int) -> DataFrame:
    """The words above the least count, in steps of a ninth, that at most ``size`` words reach."""
    step = F.floor(F.log2(F.col("count")) * 6)
    steps = words.where("count > 0").groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()  # under 400 rows
    reached = np.cumsum([r["count"] for r in steps]) <= size
    return words.where("count > 0").where(step >= min([r.step for r, ok in zip(steps, reached) if ok], default=1000))


def score_documents(documents: DataFrame, model: bytes, *, key: str = "doc_id", text: str = "text", folds: int = 7, fold: int = 2,
                    table_size: int = TABLE_SIZE, refinements: int = 1) -> DataFrame:
    """The log10 probability of every whole text: key, held_out, n_tokens, n_known, train_tokens, base_score, score.

    ``model`` is the content of a SentencePiece file, whose pieces and scores are
    used. Documents whose key falls in the held-out part are scored but not
    learned from. ``base_score`` is that of word counts with one added to each.
    The commonest tokens, ``table_size`` at most, are looked up in a broadcast table, all
    others are joined. One row comes out for each row that goes in; a null text
    is an empty one, whose only token is the end.
    """
    held = F.coalesce(held_out(key, folds, fold), F.lit(False))
    rows = documents.select(F.col(key).alias("key"), held.alias("held"), F.col(text).alias("text"))
    words = materialize(count_words(rows))
    known = words.where("count > 0")
    tokens, distinct = (x or 0 for x in known.agg(F.sum("count"), F.count("*")).first())
    pieces = read_pieces(model)
    ranks = 1 / (10 - np.clip(pieces.scores, -len(pieces.scores), 0))
    weights, ends = normal_weights(ranks * len(ranks), pieces, float(len(ranks)))
    for _ in range(refinements):
        weights, ends = normal_weights(piece_uses(known.where("word != x''"), pieces, weights), pieces, float(distinct))
    scored = materialize(score_words(words, pieces, weights, ends, tokens, distinct))

    top = commonest(scored, table_size).toPandas()
    top = top.assign(hash=top["hash"].to_numpy(np.int64).view(np.uint64)).sort_values("hash")
    table = documents.sparkSession.sparkContext.broadcast({c: top[c].to_numpy() for c in top.columns})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = table.value
        for batch in slices(batches, "text"):
            many = batch.num_rows
            hashes, owner = word_hashes(*text_bytes(batch.column(3)))
            hashes, owner = np.concatenate([hashes, np.full(many, END, np.uint64)]), np.concatenate([owner, np.arange(many)])
            place = np.minimum(np.searchsorted(common["hash"], hashes), len(common["hash"]) - 1)
            hit = common["hash"][place] == hashes if len(common["hash"]) else np.zeros(len(hashes), bool)
            at, place = owner[hit], place[hit]
            sums = [np.bincount(at, common["count"][place] > 0, many), np.bincount(at, common["base"][place], many), np.bincount(at, common["model"][place], many)]
            rare, rare_owner = hashes[~hit], owner[~hit]
            # One row with what the table gave, under a hash that no token has, and one for each other token.
            line = mix(batch.column(0).to_numpy().astype(np.uint64) + np.uint64(1 << 62))
            who = pa.array(np.concatenate([np.arange(many), rare_owner]))
            empty = np.zeros(len(rare))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(who), pa.array(np.concatenate([line, rare]).view(np.int64)), pa.array(np.concatenate([np.bincount(owner, minlength=many), np.full(len(rare), -1)])),
                 *(pa.array(np.concatenate([s, empty])) for s in sums)],
                ["row", "hash", "tokens", "known", "base", "model"])

    lines = rows.select(F.monotonically_increasing_id().alias("row"), "key", "held", "text")
    parts = lines.mapInArrow(add_up, "row long, hash long, tokens long, known double, base double, model double")
    others = scored.select("hash", F.col("count").alias("c"), F.col("base").alias("b"), F.col("model").alias("m"))
    own = F.col("tokens") >= 0
    sums = parts.join(others, "hash", "left").groupBy("row").agg(
        F.sum(F.when(own, F.col("tokens")).otherwise(0)).alias("n_tokens"),
        F.sum(F.when(own, F.col("known")).otherwise((F.col("c") > 0).cast("int"))).cast("long").alias("n_known"),
        F.sum(F.when(own, F.col("base")).otherwise(F.col("b"))).alias("base_score"),
        F.sum(F.when(own, F.col("model")).otherwise(F.col("m"))).alias("score"))
    return lines.select("row", "key", "held").join(sums, "row").select(
        F.col("key").alias(key), F.col("held").alias("held_out"), "n_tokens", "n_known", F.lit(int(tokens)).cast("long").alias("train_tokens"), "base_score", "score")
