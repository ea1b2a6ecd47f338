"""Warnings while the log arrives: an editor who saves many records within minutes.

Time is cut into stretches of six windows. A save near a stretch's end also goes
into the next one, whose windows reach back to it. The stretches of all editors
are dealt over a few groups for each day: most editors save now and then, so
groups of their own would be nearly as many as the saves. A busy editor's
stretches lie in different groups, and a save that arrives weeks late only
reopens its own one or two.

State is never dropped: a late save can still complete a mass edit.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldtrail.sources.log import is_data_entry, packed_seconds
from fieldtrail.streaming.change_stream import read_log_stream, start_parquet_stream

WINDOW_SECONDS = 600
MANY_RECORDS = 20
PEAKS = "project_id int, log_user string, stretch long, peak_records long, peak_ts long"
STATE = "projects array<int>, users array<string>, stretches array<long>, seconds array<long>, times array<long>, records array<string>"
WINDOWS = 6  # in a stretch
STRETCHES = 24  # that lie side by side and share their groups
GROUPS = 16


def find_peak(saves: list[tuple[int, int, str]], first: int, window: int) -> tuple[int, int | None]:
    """The most records within ``window`` seconds up to a save at or after second ``first``, and that save's packed time.

    ``saves`` are distinct and sorted: second, packed time, record.
    """
    inside, start, peak, peak_ts = Counter(), 0, 0, None
    for at, (second, ts, record) in enumerate(saves):
        inside[record] += 1
        while saves[start][0] < second - window:
            gone = saves[start][2]
            inside[gone] -= 1
            if not inside[gone]:
                del inside[gone]
            start += 1
        last_of_second = at + 1 == len(saves) or saves[at + 1][0] > second
        if second >= first and last_of_second and len(inside) > peak:
            peak, peak_ts = len(inside), ts
    return peak, peak_ts


def editor_peaks(log: DataFrame, window: int = WINDOW_SECONDS, many: int = MANY_RECORDS) -> DataFrame:
    """A stream of rising peaks: each time an editor's highest count within a stretch of time changes, one row.

    ``new_alert`` is true on the one row with which a stretch reaches ``many`` records.
    """
    span = WINDOWS * window
    second = packed_seconds(F.col("ts"))
    saves = (
        log.filter(is_data_entry() & F.col("pk").isNotNull())
        .select("project_id", F.col("user").alias("log_user"), "ts", F.col("pk").alias("record"), second.alias("second"))
        .filter(F.col("second").isNotNull())
        .withColumn("stretch", F.explode(F.array_distinct(F.array(F.floor(F.col("second") / span), F.floor((F.col("second") + window) / span)))))
        .withColumn("period", F.floor(F.col("stretch") / STRETCHES))
        .withColumn("part", F.pmod(F.xxhash64("project_id", "log_user", "stretch"), F.lit(GROUPS)))
    )
    columns = ["project_id", "log_user", "stretch", "second", "ts", "record"]

    def update(key: tuple, batches: Iterable[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        known, added = defaultdict(set), defaultdict(set)
        for project, user, stretch, *save in zip(*state.get) if state.exists else ():
            known[project, user, stretch].add(tuple(save))
        for rows in batches:
            for project, user, stretch, *save in zip(*(rows[c].tolist() for c in columns)):
                added[project, user, stretch].add(tuple(save))
        risen = []
        for of, saves_of in added.items():
            first = of[2] * span
            before = find_peak(sorted(known[of]), first, window)
            known[of] |= saves_of
            peak = find_peak(sorted(known[of]), first, window)
            if peak != before:
                risen.append((*of, *peak, before[0]))
        state.update(tuple(map(list, zip(*((*of, *save) for of, saves_of in known.items() for save in saves_of)))))
        if risen:
            yield pd.DataFrame(risen, columns=["project_id", "log_user", "stretch", "peak_records", "peak_ts", "before"])

    peaks = saves.groupBy("period", "part").applyInPandasWithState(update, f"{PEAKS}, before long", STATE, "append", "NoTimeout")
    return peaks.withColumn("new_alert", (F.col("before") < many) & (F.col("peak_records") >= many)).drop("before")


def start_edit_alerts(spark: SparkSession, log_dir: str, sink_path: str, checkpoint_path: str, available_now: bool = True,
                      files_per_trigger: int | None = None, file_pattern: str | None = None, **limits) -> StreamingQuery:
    """Watch Parquet log files in ``log_dir`` and append peaks and alerts to ``sink_path``; see ``start_change_stream``.

    A restarted query goes on where it stopped, and no alert is lost or written twice.
    """
    peaks = editor_peaks(read_log_stream(spark, log_dir, files_per_trigger, file_pattern), **limits)
    return start_parquet_stream(peaks, sink_path, checkpoint_path, available_now, by_project=False)


def read_peaks(spark: SparkSession, sink_path: str, many: int = MANY_RECORDS) -> DataFrame:
    """Each editor's highest count so far in each project, when it was first reached, and whether it is an alert.

    Counts only ever rise, so the highest row written is right whatever order the saves came in.
    """
    best = F.max(F.struct("peak_records", (-F.col("peak_ts")).alias("ts"))).alias("best")
    peaks = spark.read.schema(PEAKS).parquet(sink_path).groupBy("project_id", "log_user").agg(best)
    return peaks.select("project_id", "log_user", "best.peak_records", (-F.col("best.ts")).alias("peak_ts"), (F.col("best.peak_records") >= many).alias("alert"))
