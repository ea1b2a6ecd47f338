"""The bundle of input tables every query reads.

``Tables`` holds lazy DataFrames over Parquet, each read with its declared
schema. Filters on ``project_id``, ``object_type``, ``ts`` and ``pk`` written
against these frames reach the Parquet scan as pushed filters, and a log stored
partitioned by ``project_id`` is pruned to one project's folder.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from fieldtrail import schemas


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    audit_log: DataFrame
    record_data: DataFrame
    projects: DataFrame
    field_meta: DataFrame
    study_events: DataFrame
    arms: DataFrame
    access_groups: DataFrame
    user_rights: DataFrame
    group_users: DataFrame
    folder: str | None = None  # where SQL views read changing rights from; None if the rows above replace the files

    def with_audit_log(self, audit_log: DataFrame) -> "Tables":
        """The same bundle over another log, such as a cleaned or stored one."""
        return replace(self, audit_log=audit_log)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table from ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(table_path(folder, name))


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """All input tables found as ``<folder>/<table>.parquet``."""
    frames = {name: read_table(spark, folder, name) for name in schemas.INPUT_SCHEMAS}
    return Tables(spark=spark, folder=folder, **frames)
