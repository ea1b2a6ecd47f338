"""Fingerprints of the stored log, to prove later that no row was altered, added or removed.

Every log row is hashed, each project's day over its rows' hashes, and each
project over its days. Stored fingerprints name the highest log id they cover, so
they can be recomputed from a log that has grown since.

A day's hash depends on all its rows in order. The rows' hashes are sorted by
Spark and read as a stream, so that a task holds one running hash, however many
rows a day has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtrail.sources.versions import latest_version, new_version, publish, version_path

HASHED_COLUMNS = ["log_id", "project_id", "ts", "user", "object_type", "sql_log", "pk", "event_id", "description", "change_reason"]
DAY = ["project_id", "day"]
STORED = "project_id INT, day BIGINT, log_rows BIGINT, day_hash STRING, project_hash STRING, covered_log_id BIGINT"


def row_text(columns: list[str]) -> Column:
    """A row as one text that no other row gives: each value after its length in bytes, null as a dash."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def hash_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per project and day from rows that come sorted by project, day and log id."""
    day, last, rows, running = None, None, 0, hashlib.sha256()

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([day[0]], pa.int32()), pa.array([day[1]], pa.int64()), pa.array([rows], pa.int64()), pa.array([running.hexdigest()])],
            ["project_id", "day", "log_rows", "day_hash"])

    for batch in batches:
        for project_id, of_day, log_id, code in zip(*(column.to_pylist() for column in batch.columns)):
            if (project_id, of_day) != day:
                if day:
                    yield finished()
                day, last, rows, running = (project_id, of_day), None, 0, hashlib.sha256()
            if log_id != last:  # copies of a log row follow one another
                last, rows = log_id, rows + 1
                running.update(code.encode())
    if day:
        yield finished()


def log_fingerprints(log: DataFrame, up_to: int | None = None) -> DataFrame:
    """``project_id, day, log_rows, day_hash, project_hash`` for each day of each project.

    Days come from the packed time; rows without one share the null day. Only
    rows with a log id up to ``up_to`` count, by default all. Re-delivered copies
    count once, and the order of stored rows makes no difference.
    """
    if up_to is not None:
        log = log.filter(F.col("log_id") <= F.lit(up_to))
    hashed = log.select("project_id", F.expr("ts div 1000000").alias("day"), "log_id", F.sha2(row_text(HASHED_COLUMNS).cast("binary"), 256).alias("code"))
    days = hashed.repartition(*DAY).sortWithinPartitions(*DAY, "log_id").mapInArrow(hash_days, "project_id int, day long, log_rows long, day_hash string")
    in_order = F.array_sort(F.collect_list(F.struct(F.coalesce("day", F.lit(-1)).alias("at"), "day", "log_rows", "day_hash")))
    # A project has one entry for each calendar day.
    projects = days.groupBy("project_id").agg(in_order.alias("days"))
    whole = F.sha2(F.array_join("days.day_hash", "").cast("binary"), 256)
    return projects.select("project_id", whole.alias("project_hash"), F.inline("days")).select(*DAY, "log_rows", "day_hash", "project_hash")


def store_fingerprints(log: DataFrame, path: str) -> int | None:
    """Store the fingerprints of the present log as a new version under ``path``; returns the highest log id covered."""
    covered = log.agg(F.max("log_id")).first()[0]
    version = new_version()
    found = log_fingerprints(log, covered).withColumn("covered_log_id", F.lit(covered).cast("long"))
    found.write.parquet(version_path(path, version))
    publish(log.sparkSession, path, version)
    return covered


def read_fingerprints(spark: SparkSession, path: str, version: str | None = None) -> DataFrame:
    """Stored fingerprints, by default the newest."""
    version = version or latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no fingerprints under {path}")
    return spark.read.schema(STORED).parquet(version_path(path, version))


def check_fingerprints(log: DataFrame, stored: DataFrame) -> DataFrame:
    """Every project and day on which the log no longer matches stored fingerprints.

    ``finding`` is ``differs``, ``missing`` (the log has lost the whole day) or ``new`` (the day had
    no rows when the fingerprints were stored). Rows with higher log ids than
    those covered are newer than the fingerprints and don't count.
    """
    covered = stored.agg(F.max("covered_log_id")).first()[0]
    present = log_fingerprints(log, covered if covered is not None else -1)
    before, now = (f.select(*DAY, F.struct("log_rows", "day_hash").alias(name)) for f, name in ((stored, "stored"), (present, "present")))
    same_day = (before["project_id"] == now["project_id"]) & before["day"].eqNullSafe(now["day"])
    finding = F.when(F.col("present").isNull(), "missing").when(F.col("stored").isNull(), "new").otherwise("differs")
    return before.join(now, same_day, "full").filter(~F.col("stored").eqNullSafe(F.col("present"))).select(
        F.coalesce(before["project_id"], now["project_id"]).alias("project_id"), F.coalesce(before["day"], now["day"]).alias("day"),
        finding.alias("finding"), F.col("stored.log_rows").alias("stored_rows"), F.col("present.log_rows").alias("present_rows"))
