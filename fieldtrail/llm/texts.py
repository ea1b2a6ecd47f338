"""Arrow text columns as numpy arrays: byte buffers, word positions and word hashes.

A word is a run of bytes other than space and the control characters 9 to 13,
which is how ``bytes.split`` cuts too. Every helper works on whole texts; only
the number of rows handled at once is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
PIECE = 1 << 18
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
MARKS = np.ones(256, bool)  # all ASCII characters but letters and digits
MARKS[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = False

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_CODES[SPACE] = 0


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs of about ``limit`` bytes of text; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins (one more for the end); null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly (the finishing steps of a common integer hash)."""
    codes = codes ^ (codes >> np.uint64(33))
    codes *= np.uint64(0xFF51AFD7ED558CCD)
    codes ^= codes >> np.uint64(33)
    codes *= np.uint64(0xC4CEB9FE1A85EC53)
    codes ^= codes >> np.uint64(33)
    return codes


def powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(max(count, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def read_words(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = SPACE, fold: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and where it begins in ``data``; a new text always begins a new word.

    ``apart`` marks the bytes that no word holds, ``fold`` replaces bytes before
    hashing. The bytes are read piece by piece, so that what is needed beside
    them grows with the number of words only.
    """
    codes_of = np.where(apart, np.uint64(0), BYTE_CODES[fold])
    rise, fall = powers(MULTIPLIER, min(PIECE, len(data))), powers(INVERSE, min(PIECE, len(data)))
    hashes, starts, last = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], None
    for low in range(0, len(data), PIECE):
        part = data[low : low + PIECE]
        solid = ~apart[part]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        first[0] &= low == 0 or apart[data[low - 1]]
        edges = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, low + len(part))] - low
        first[edges] = solid[edges]
        begins = np.flatnonzero(first)
        sums = codes_of[part] * rise[: len(part)]
        head = sums[: begins[0] if len(begins) else len(part)]
        if last is not None and len(head):  # the rest of a word that began in an earlier piece
            hashes[-1][-1:] += head.sum(keepdims=True) * np.uint64(pow(int(MULTIPLIER), low - last, 1 << 64))
        if len(begins):
            hashes.append(np.add.reduceat(sums, begins) * fall[begins])
            starts.append(begins + low)
            last = int(begins[-1]) + low
    hashes = np.concatenate(hashes)
    return mix(hashes), np.concatenate(starts)


def word_hashes(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word with A-Z lower-cased, and the index of its text."""
    hashes, starts = read_words(data, offsets, apart)
    return hashes, np.searchsorted(offsets, starts, side="right") - 1


def shingle_hashes(words: np.ndarray, owner: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` words within one text, and its text's index.

    A text with fewer words gives one hash of all of them; without words, none.
    """
    if not len(words):
        return words, owner
    rise = powers(np.uint64(0x2545F4914F6CDD1D), size)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    counts = np.diff(first, append=len(owner))
    short = counts < size
    full = len(words) - size + 1
    codes = np.zeros(max(full, 0), np.uint64)
    for k in range(size if full > 0 else 0):
        codes += words[k : k + full] * rise[k]
    inside = owner[:full] == owner[size - 1 :] if full > 0 else np.zeros(0, bool)
    codes, owners = codes[inside], owner[: max(full, 0)][inside]
    if short.any():
        place = np.arange(len(words)) - np.repeat(first, counts)
        sums = np.add.reduceat(words * rise[np.minimum(place, size - 1)], first)[short] + counts[short].astype(np.uint64)
        order = np.argsort(all_owners := np.concatenate([owners, owner[first][short]]), kind="stable")
        return mix(np.concatenate([codes, sums])[order]), all_owners[order]
    return mix(codes), owners


def sort_each(codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Sort the hashes of each text in place, and mark the first of equal ones; ``owner`` is in order."""
    edges = np.searchsorted(owner, np.arange(owner[-1] + 2 if len(owner) else 1))
    for start, stop in zip(edges[:-1], edges[1:]):
        codes[start:stop].sort()
    first = np.ones(len(codes), bool)
    np.not_equal(codes[1:], codes[:-1], out=first[1:])
    first[edges[edges < len(codes)]] = True
    return first


def keep_rows(documents, text: str, decide):
    """The rows of ``documents``, all columns unchanged, for which ``decide(texts)`` gives true."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        choose = decide()
        for batch in slices(batches, text):
            yield batch.filter(pa.array(choose(batch.column(batch.schema.get_field_index(text)))))

    return documents.mapInArrow(keep, documents.schema)
