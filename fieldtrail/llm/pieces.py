"""SentencePiece encoding and decoding with batched numpy steps over equal-length strings.

Text is cut where no piece can reach across: before each run of spaces and
around line feeds. Strings of one length form a matrix and advance together.
All their substrings are hashed and probed in the sorted piece keys. Unigram
models then take the best-scored segmentation: for each end, the maximum over
all last pieces, with the length of that piece stored as the way back. BPE
models define their ids by merging instead, so for them each step merges the
best-scored neighbours of every string at once. Both give the ids of the
library that reads the same file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldtrail.llm.texts import mix, slices

SPACE = "▁"
# Where texts are cut: always at spaces and line feeds, and between Latin letters and others if no piece spans that.
LETTERS = "a-zA-Z\u00c0-\u024f"
COARSE = " *[^ \n]+| +|\n"
FINE = f" *(?:[{LETTERS}]+|[^ \n{LETTERS}]+)| +|\n"
STEP = np.uint64(0xD6E8FEB86659FD93)
CACHE_SIZE = 300_000
CELLS = 1 << 17
LONG = 400
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: piece texts and scores by id, and the sorted hashes of the pieces that text can match."""

    texts: list[str]
    scores: np.ndarray
    kind: int
    keys: np.ndarray
    ids: np.ndarray
    seen: np.ndarray
    longest: int
    bytes_at: int
    units: str


def hash_text(text: str) -> int:
    code = np.zeros(1, np.uint64)
    for c in text:
        code = code * STEP + np.uint64(ord(c) + 1)
    return int(mix(code)[0])


def make_pieces(texts: list[str], scores: np.ndarray, matched: np.ndarray, kind: int, bytes_at: int) -> Pieces:
    with np.errstate(over="ignore"):
        ids = np.flatnonzero(matched)
        keys = np.array([hash_text(texts[i]) for i in ids], np.uint64)
    order = np.argsort(keys)
    whole = all(len(re.findall(FINE, texts[i].replace(SPACE, " "))) == 1 for i in ids)
    seen = np.zeros(1 << 20, bool)
    seen[keys >> np.uint64(44)] = True
    return Pieces(texts, scores, kind, keys[order], ids[order], seen, max(len(texts[i]) for i in ids), bytes_at, FINE if whole else COARSE)


def read_pieces(model: bytes) -> Pieces:
    """The vocabulary of a ``.model`` file's bytes."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    spec = proto.normalizer_spec
    if spec.precompiled_charsmap or not spec.add_dummy_prefix or spec.remove_extra_whitespaces or not proto.trainer_spec.byte_fallback:
        raise ValueError("only models with plain text, a leading space and byte fallback are supported")
    texts = [p.piece for p in proto.pieces]
    matched = np.array([p.type in (1, 4) for p in proto.pieces])
    return make_pieces(texts, np.array([p.score for p in proto.pieces]), matched, proto.trainer_spec.model_type,
                       texts.index("<0x00>"))


def code_points(strings: list[str]) -> np.ndarray:
    """Equal-length strings as rows of code points."""
    return np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(strings), -1)


def substring_ids(points: np.ndarray, pieces: Pieces) -> np.ndarray:
    """The piece id of each substring, by string, start and length; -1 where no piece matches."""
    rows, width = points.shape
    longest = min(width, pieces.longest)
    found = np.full((rows, width, longest + 1), -1, np.int32)
    letters, codes = points.astype(np.uint64) + np.uint64(1), np.zeros((rows, width), np.uint64)
    for length in range(1, longest + 1):
        codes = codes[:, : width - length + 1] * STEP + letters[:, length - 1 :]
        keys = mix(codes)
        at = np.flatnonzero(pieces.seen[(keys >> np.uint64(44)).ravel()])
        probe = keys.ravel()[at]
        place = np.minimum(np.searchsorted(pieces.keys, probe), len(pieces.keys) - 1)
        hit = pieces.keys[place] == probe
        row, start = np.divmod(at[hit], width - length + 1)
        found[row, start, length] = pieces.ids[place[hit]]
    return found


def best_lengths(found: np.ndarray, pieces: Pieces) -> np.ndarray:
    """The highest-scored segmentation: at each start of a piece its length, elsewhere 0."""
    rows, width, longest = found.shape
    scores = np.where(found >= 0, pieces.scores[found], -np.inf)
    single = scores[:, :, 1]
    single[found[:, :, 1] < 0] = pieces.scores[pieces.ids].min() - 10
    best = np.full((rows, width + 1), -np.inf)
    best[:, 0] = 0
    back = np.zeros((rows, width + 1), np.int64)
    for end in range(1, width + 1):
        sizes = np.arange(min(end, longest - 1), 0, -1)
        options = best[:, end - sizes] + scores[:, end - sizes, sizes]
        choice = options.argmax(axis=1)
        best[:, end], back[:, end] = options[np.arange(rows), choice], sizes[choice]
    out, at, row = np.zeros((rows, width), np.int64), np.full(rows, width), np.arange(rows)
    while len(row):
        size = back[row, at[row]]
        at[row] -= size
        out[row, at[row]] = size
        row = row[at[row] > 0]
    return out


def merged_lengths(found: np.ndarray, pieces: Pieces) -> np.ndarray:
    """The segmentation left when the best-scored neighbours have been merged until none match a piece."""
    rows, width, longest = found.shape
    sizes = np.ones((rows, width + 1), np.int64)
    sizes[:, width] = longest  # no merge reaches past the end
    out, row = np.zeros((rows, width), np.int64), np.arange(rows)
    scores = np.where(found >= 0, pieces.scores[found], -np.inf)
    starts = np.arange(width)
    while len(row):
        joint = sizes[:, :width] + np.take_along_axis(sizes, np.minimum(starts + sizes[:, :width], width), 1)
        fits = (sizes[:, :width] > 0) & (joint < longest)
        value = np.where(fits, np.take_along_axis(scores, np.where(fits, joint, 0)[:, :, None], 2)[:, :, 0], -np.inf)
        at = value.argmax(axis=1)
        going = value[np.arange(len(row)), at] > -np.inf
        out[row[~going]] = sizes[~going, :width]
        row, sizes, scores, at, joint = row[going], sizes[going], scores[going], at[going], joint[going]
        line = np.arange(len(row))
        sizes[line, at + sizes[line, at]] = 0
        sizes[line, at] = joint[line, at]
    return out


def merged_one(found: np.ndarray, pieces: Pieces) -> np.ndarray:
    """What ``merged_lengths`` gives, for one long string: the next merge comes from a queue instead of a scan."""
    width, longest = found.shape[1:]
    ids, after, before = found[0], [*range(1, width + 1)], [*range(-1, width - 1)]
    queue: list[tuple[float, int, int]] = []

    def offer(start: int) -> None:
        middle = after[start] if start >= 0 else width
        size = (after[middle] if middle < width else width + longest) - start
        if size < longest and ids[start, size] >= 0:
            heappush(queue, (-pieces.scores[ids[start, size]], start, size))

    for start in range(width):
        offer(start)
    while queue:
        _, start, size = heappop(queue)
        middle = after[start]
        if middle <= start or middle >= width or after[middle] != start + size:
            continue  # one of the two has been merged since
        after[start], after[middle] = after[middle], -1
        if after[start] < width:
            before[after[start]] = start
            offer(start)
        if before[start] >= 0:
            offer(before[start])
    return np.array([[end - start if end > 0 else 0 for start, end in enumerate(after)]])


def spell(ids: np.ndarray, points: np.ndarray, sizes: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with each -1 replaced by the bytes of its character, and the new number of ids in each string."""
    at = np.flatnonzero(ids < 0)
    spelled = [chr(c).encode("utf-8", "replace") for c in points[at].tolist()]
    widths = np.ones(len(ids), np.int64)
    widths[at] = [len(b) for b in spelled]
    out = np.repeat(ids, widths)
    out[out < 0] = np.frombuffer(b"".join(spelled), np.uint8).astype(np.int32) + pieces.bytes_at
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return out, np.bincount(owner, widths, len(sizes)).astype(np.int64)


def encode_strings(strings: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The ids of strings sorted by length, end to end, and how many each has; spaces are written as the space mark."""
    flat, counts, at = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], 0
    widths = np.fromiter(map(len, strings), np.int64, len(strings))
    while at < len(strings):
        stop = min(int(np.searchsorted(widths, widths[at], side="right")), at + (max(1, CELLS // int(widths[at])) if widths[at] < LONG else 1))
        points = code_points(strings[at:stop])
        found = substring_ids(points, pieces)
        segment = best_lengths if pieces.kind != BPE else merged_lengths if widths[at] < LONG else merged_one
        row, start = np.nonzero(lengths := segment(found, pieces))
        ids, sizes = found[row, start, lengths[row, start]], np.bincount(row, minlength=stop - at)
        if (ids < 0).any():
            ids, sizes = spell(ids, points[row, start], sizes, pieces)
        flat.append(ids)
        counts.append(sizes)
        at = stop
    return np.concatenate(flat), np.concatenate(counts)


class Encoder:
    """Encodes whole texts; strings met before come from a cache of bounded size."""

    def __init__(self, pieces: Pieces, cache_size: int = CACHE_SIZE):
        self.pieces, self.cache_size = pieces, cache_size
        self.units = re.compile(pieces.units)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def learn(self, strings: set[str]) -> None:
        fresh = sorted(strings.difference(self.known), key=len)
        if len(self.known) + len(fresh) > self.cache_size and self.known:
            self.forget()
            fresh = sorted(strings, key=len)
        ids, counts = encode_strings([u.replace(" ", SPACE) for u in fresh], self.pieces)
        self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
        self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has."""
        units = [self.units.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        self.learn(set().union(*units))
        which = np.fromiter(map(self.known.__getitem__, chain.from_iterable(units)), np.int64)
        counts = self.counts[which]
        ends = counts.cumsum()
        ids = np.repeat((self.counts.cumsum() - self.counts)[which] - ends + counts, counts)
        ids += np.arange(len(ids))
        totals = np.concatenate([[0], ends])[np.cumsum([0, *map(len, units)])]
        return self.ids[ids], np.diff(totals)


class Decoder:
    """Turns ids back into text, without the leading space that encoding adds."""

    def __init__(self, pieces: Pieces):
        texts = [t.replace(SPACE, " ").encode() for t in pieces.texts]
        texts[pieces.bytes_at : pieces.bytes_at + 256] = [bytes([b]) for b in range(256)]
        self.texts = texts

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def encode_documents(documents: DataFrame, model: bytes, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ids of every whole text: key, ids, n_tokens, and whether decoding them gives the text back.

    ``model`` is the content of a SentencePiece file. One row comes out for each
    row that goes in; null and empty texts have no ids. A text holding the space
    mark itself decodes with spaces instead, so its ``restored`` is false.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_pieces(model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(shared.value), Decoder(shared.value)
        for batch in slices(batches, text):
            texts = [value or "" for value in batch.column(1).to_pylist()]
            ids, counts = encoder.encode(texts)
            ends = np.concatenate([[0], counts.cumsum()])
            restored = [decoder.decode(ids[a:b]) == t for a, b, t in zip(ends, ends[1:], texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)), pa.array(counts), pa.array(restored, pa.bool_())],
                ["key", "ids", "n_tokens", "restored"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(encode, f"`{key}` {kind}, ids array<int>, n_tokens long, restored boolean")
