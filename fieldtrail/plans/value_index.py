"""A stored index of logged values, to search them without reading the whole log.

The index keeps two tables: the changes, in parts of consecutive log rows, and
for each run of three characters in a value, the log rows that hold it. A search
looks up the runs of its text, which are sorted so that most files are skipped,
and then reads only the parts of the log where all of them occur.

Each update adds the log rows above the highest ``log_id`` indexed so far as a
batch of its own, committed as in ``plans.build``: an update stopped part-way
leaves nothing visible and is simply repeated.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtrail.functions.text import fold, fold_literal
from fieldtrail.operators.extract import extract_changes
from fieldtrail.operators.filters import search_value
from fieldtrail.plans.build import commit_batch, committed_attempts, last_commit
from fieldtrail.session import materialize
from fieldtrail.sources.log import data_entries
from fieldtrail.sources.versions import new_version

PART_ROWS = 1_000_000  # consecutive log ids stored together
MOST_PARTS = 1_000  # parts that a search names one by one; one that needs more reads them all
MOST_RUNS = 10  # runs looked up for one text, as many as Parquet can look for at once
VALUES = "project_id INT, log_id BIGINT, line_no INT, ts BIGINT, log_user STRING, record_id STRING, event_id INT, field_name STRING, " \
         "instance INT, query_type STRING, value STRING"
COLUMNS = [column.split()[0] for column in VALUES.split(", ")]
RUNS = "run STRING, log_id BIGINT"
EACH_RUN = r"(?s)(?=(...))"


def runs_of(text: str) -> list[str]:
    """Up to ``MOST_RUNS`` runs of three characters that every value matching ``text`` holds; wildcards end a run."""
    pieces = re.split("[%_]", fold_literal(text))
    runs = sorted({piece[i : i + 3] for piece in pieces for i in range(len(piece) - 2)})
    return runs[:: -(-len(runs) // MOST_RUNS)] if runs else []


def logged_values(log: DataFrame) -> DataFrame:
    """Every field change in the log with its log row; re-delivered copies of a row count once."""
    entries = data_entries(log).select("project_id", "log_id", "ts", F.col("user").alias("log_user"), F.col("pk").alias("record_id"), "event_id", "sql_log")
    part = F.expr(f"log_id div {PART_ROWS}").alias("part")
    return extract_changes(entries).select(*COLUMNS, part).repartition("part").dropDuplicates(["part", "log_id", "line_no"])


def update_value_index(log: DataFrame, path: str) -> int | None:
    """Index the log rows that aren't yet; returns the highest ``log_id`` covered, None for an empty log."""
    spark = log.sparkSession
    batch, high = last_commit(spark, path)
    fresh = log if high is None else log.filter(F.col("log_id") > F.lit(high))
    newest = fresh.agg(F.max("log_id")).first()[0]
    if newest is None:
        return high
    attempt = new_version()
    folder = f"batch={batch + 1}/attempt={attempt}"
    values = logged_values(fresh.filter(F.col("log_id") <= F.lit(newest)))
    values.sortWithinPartitions("part", "log_id").write.partitionBy("part").parquet(f"{path}/values/{folder}")
    stored = spark.read.schema(f"{VALUES}, part BIGINT").parquet(f"{path}/values/{folder}")
    runs = stored.select(F.explode(F.array_distinct(F.regexp_extract_all(fold(F.col("value")), F.lit(EACH_RUN), F.lit(1)))).alias("run"), "log_id")
    # A run that very many values hold is split by log row.
    runs.repartitionByRange("run", "log_id").sortWithinPartitions("run", "log_id").write.parquet(f"{path}/runs/{folder}")
    commit_batch(spark, path, batch + 1, attempt, newest)
    return newest


def _stored(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    """The rows of one of the two tables, from committed batches only."""
    commits = committed_attempts(spark, path)
    if commits is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch INT, attempt STRING").parquet(f"{path}/{table}")
    return rows.join(commits.select("batch", "attempt"), ["batch", "attempt"], "left_semi").drop("batch", "attempt")


def search_indexed_values(spark: SparkSession, path: str, text: str) -> DataFrame:
    """Every indexed change whose value contains ``text``, by the rules of ``search_value``.

    Case and accents don't matter, ``%`` and ``_`` are wildcards. A text without
    three plain characters in a row can't be looked up, so all values are read.
    """
    values = _stored(spark, path, "values", f"{VALUES}, part BIGINT")
    if runs := runs_of(text):
        found = _stored(spark, path, "runs", RUNS).filter(F.col("run").isin(runs)).groupBy("log_id").agg(F.count_distinct("run").alias("n"))
        found = materialize(found.filter(F.col("n") == len(runs)).select("log_id"))
        parts = [row[0] for row in found.select(F.expr(f"log_id div {PART_ROWS}")).distinct().limit(MOST_PARTS + 1).collect()]
        if len(parts) <= MOST_PARTS:
            values = values.filter(F.col("part").isin(parts))
        values = values.join(found, "log_id", "left_semi")
    return search_value(values, text).select(*COLUMNS)
