"""Stretches of text that repeat themselves: runs of words with a period.

Short periods are found by comparing every word with the one a period later.
For longer ones, each doubling of the period is a scale of its own. There, every
sequence of words at least as long as a period gets a hash, and the least hash of
each sliding window is kept. Inside a run both windows and hashes repeat after
one period, so the kept ones do, too: equal neighbours at a distance within the
scale are seeds, which are extended word by word as far as the period holds.

A run that repeats its period at least four times always holds such a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.llm.texts import SPACE, mix, read_words, slices, text_bytes

DIRECT = 8  # shorter periods are compared directly
AS_IS = np.arange(256, dtype=np.uint8)
RUNS = "array<struct<start: long, length: long, period: long>>"


def smallest_period(words: np.ndarray, start: int, period: int) -> int:
    """The smallest period of a stretch that holds ``period`` at least twice."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        while rest % factor == 0:
            rest //= factor
            if period % factor == 0:
                shorter = period // factor
                if np.array_equal(words[start : start + period], words[start + shorter : start + shorter + period]):
                    period = shorter
        factor += 1
    return period


def stretch(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The positions around ``at``, as a range, whose words return after ``lag``."""
    low, step = at, 64
    while low:
        reach = max(0, low - step)
        differ = np.flatnonzero(words[reach:low] != words[reach + lag : low + lag])
        low = reach + int(differ[-1]) + 1 if len(differ) else reach
        if len(differ):
            break
        step *= 2
    high, end, step = at, len(words) - lag, 64
    while high < end:
        reach = min(end, high + step)
        differ = np.flatnonzero(words[high:reach] != words[high + lag : reach + lag])
        high = high + int(differ[0]) if len(differ) else reach
        if len(differ):
            break
        step *= 2
    return low, high


def direct_stretches(words: np.ndarray, repeats: int, shortest: int) -> Iterator[tuple[int, int, int]]:
    """Start, end and period of every stretch with a period under ``DIRECT``."""
    for lag in range(1, min(DIRECT, len(words))):
        same = np.zeros(len(words) - lag + 2, bool)
        same[1:-1] = words[:-lag] == words[lag:]
        edges = np.flatnonzero(same[1:] != same[:-1])
        lows, highs = edges[::2], edges[1::2]
        enough = highs - lows + lag >= max(shortest, repeats * lag)
        yield from ((low, high + lag, lag) for low, high in zip(lows[enough].tolist(), highs[enough].tolist()))


def kept_minima(codes: np.ndarray, width: int) -> np.ndarray:
    """The places of the least code of every ``width`` neighbours, the first of equal ones."""
    least = (codes >> np.uint64(32) << np.uint64(32)) | np.arange(len(codes), dtype=np.uint64)
    reach = 1
    while reach < width:
        least = np.minimum(least[: -reach], least[reach:])
        reach *= 2
    places = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return places[np.diff(places, prepend=-1) != 0]


def seeded_stretches(words: np.ndarray, room: np.ndarray, repeats: int) -> Iterator[tuple[int, int, int]]:
    """Start, end and period of every stretch with a period of ``DIRECT`` or more.

    ``room`` is, for each position, the number of words in its text.
    """
    home, codes, size, scale = np.arange(len(words)), words, 1, DIRECT
    while True:
        wide = room >= repeats * scale
        home, codes, room = home[wide], codes[wide], room[wide]
        while size < 2 * scale and len(codes) > size:
            codes = mix(codes[:-size] * np.uint64(0x9E3779B97F4A7C15) + codes[size:])
            size *= 2
        if len(codes) < 2 * scale:
            return
        places = kept_minima(codes, scale)
        places = places[np.argsort(codes[places], kind="stable")]
        lags = np.diff(places)
        seeds = (codes[places[1:]] == codes[places[:-1]]) & (lags >= scale) & (lags < 2 * scale)
        at, lags = home[places[:-1][seeds]], lags[seeds]
        done, last = 0, 0
        for i in np.lexsort((at, lags)).tolist():
            lag, start = int(lags[i]), int(at[i])
            if lag == last and start < done:
                continue
            low, done = stretch(words, start, lag)
            last = lag
            if done - low + lag >= repeats * lag:
                yield low, done + lag, lag
        home, room = home[: len(codes)], room[: len(codes)]
        scale *= 2


def runs_in(codes: np.ndarray, owner: np.ndarray, texts: int, repeats: int, shortest: int) -> np.ndarray:
    """All runs of a batch's words as rows of text, start, length and period, in that order."""
    # A word of its own after each text keeps runs from crossing into the next.
    words = mix(np.arange(1, len(codes) + texts + 1, dtype=np.uint64))
    words[np.arange(len(codes)) + owner] = codes
    sizes = np.bincount(owner, minlength=texts)
    first = np.cumsum(sizes + 1) - sizes - 1
    found = list(direct_stretches(words, repeats, shortest))
    found += seeded_stretches(words, np.repeat(sizes, sizes + 1), repeats)
    rows = [(low, high - low, lag) for low, high, lag in found if smallest_period(words, low, lag) == lag]
    rows = np.array(sorted(rows), np.int64).reshape(-1, 3)
    text = np.searchsorted(first, rows[:, 0], side="right") - 1
    return np.column_stack([text, rows[:, 0] - first[text], rows[:, 1:]])


def without_repeats(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, drops: np.ndarray) -> list[bytes]:
    """Each text's words joined by one space, without those in ``drops``, ranges of word numbers in the batch."""
    solid = ~SPACE[data]
    keep = solid.copy()
    keep[1:] |= solid[:-1]  # one space after each word
    inner = offsets[:-1][offsets[:-1] < len(data)]
    keep[inner] = solid[inner]
    begins = np.append(starts, len(data))
    for low, high in drops.tolist():
        keep[begins[low] : begins[high]] = False
    kept = np.where(solid, data, 32).astype(np.uint8)[keep]
    ends = np.concatenate([[0], np.cumsum(keep)])[offsets] if len(data) else offsets
    return [kept[a:b].tobytes().rstrip(b" ") for a, b in zip(ends[:-1], ends[1:])]


def find_runs(documents: DataFrame, *, key: str = "doc_id", text: str = "text", repeats: int = 4, shortest: int = 6) -> DataFrame:
    """Every document's runs, and its text with each run cut down to one period.

    One row per input row: the key, ``runs`` in order of their start and period
    (start is a word number from 0), and ``collapsed``, the words joined by one
    space without those that a run repeats. A run's period is its smallest; it
    holds at least ``repeats`` periods and ``shortest`` words and can't be
    extended. Words are cut at white space and compared exactly. Null and blank
    texts have no runs and collapse to an empty text; repeated rows and null keys
    stay as they are, other columns are not read.
    """
    if repeats < 4:
        raise ValueError("runs of fewer than four periods can be missed")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            data, offsets = text_bytes(batch.column(1))
            codes, starts = read_words(data, offsets, fold=AS_IS)
            owner = np.searchsorted(offsets, starts, side="right") - 1
            runs = runs_in(codes, owner, batch.num_rows, repeats, shortest)
            first = np.searchsorted(owner, runs[:, 0]) + runs[:, 1]
            drops = np.column_stack([first + runs[:, 3], first + runs[:, 2]])
            collapsed = without_repeats(data, offsets, starts, drops)
            values = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1)), pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["key", "runs", "collapsed"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(find, f"key {kind}, runs {RUNS}, collapsed string").withColumnRenamed("key", key)


def summarise_runs(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """For each row of ``find_runs``, its longest run and digests that tell whether runs or collapsed text changed.

    Of equally long runs the first counts, then the one with the smaller period;
    without runs, the run's four columns are null.
    """
    best = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    return found.select(
        key, F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    ).select(
        key, "n_runs", (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
