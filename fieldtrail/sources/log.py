"""Reading the audit log: a project's shard, data-saving rows, record groups, and ingest.

The log is the only large input. Every reader here filters it with plain
comparisons on stored columns so that Parquet skips what a query cannot use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrail import schemas
from fieldtrail.sources.layout import project_fanout, spread_by_project
from fieldtrail.sources.versions import latest_version, new_version, publish, version_path
from fieldtrail.sources.tables import Tables

DATA_OBJECT_TYPE = "redcap_data"
GROUP_FIELD = "__GROUPID__"


class UnknownProjectError(LookupError):
    """The project has no projects row, or no usable log shard name."""


@dataclass(frozen=True)
class ProjectContext:
    """What a per-project query needs to know about its project before planning.

    Resolved with one small query over the dimension tables, never the log.
    """

    project_id: int
    log_event_table: str
    uses_groups: bool
    require_change_reason: bool
    viewer: str | None = None
    viewer_known: bool = True
    viewer_group: int | None = None
    group_rows: int = 0
    group_count: int = 0


def resolve_project(tables: Tables, project_id: int, viewer: str | None = None) -> ProjectContext:
    """Look up the project's shard, whether it uses access groups, and the viewer's group.

    Also counts the project's group rows in the data table, an upper bound on
    the record-to-group lookup that stage one joins.

    Fails with ``UnknownProjectError`` naming the project when it has no row or
    its log shard name is null or empty.
    """
    pid = F.lit(project_id)
    project = tables.projects.filter(F.col("project_id") == pid)
    facts = [
        project.select(F.lit("shard").alias("name"), F.col("log_event_table").alias("value")),
        project.select(F.lit("reason").alias("name"), F.col("require_change_reason").cast("string")),
        tables.access_groups.filter(F.col("project_id") == pid).agg(
            F.lit("groups").alias("name"), F.count(F.lit(1)).cast("string")
        ),
        tables.record_data.filter((F.col("project_id") == pid) & (F.col("field_name") == F.lit(GROUP_FIELD))).agg(
            F.lit("group_rows").alias("name"), F.count(F.lit(1)).cast("string")
        ),
    ]
    if viewer is not None:
        rights = tables.user_rights.filter((F.col("project_id") == pid) & (F.col("username") == F.lit(viewer)))
        facts += [
            rights.agg(F.lit("rights").alias("name"), F.count(F.lit(1)).cast("string")),
            rights.agg(F.lit("viewer_group").alias("name"), F.min("group_id").cast("string")),
        ]
    union = facts[0].toDF("name", "value")
    for fact in facts[1:]:
        union = union.union(fact.toDF("name", "value"))
    rows = union.collect()
    values = {row["name"]: row["value"] for row in rows}
    shard = values.get("shard")
    if shard is None or shard == "":
        raise UnknownProjectError(f"no usable log shard for project id [{project_id}]")
    group = values.get("viewer_group")
    return ProjectContext(
        project_id=project_id,
        log_event_table=shard,
        uses_groups=int(values["groups"]) > 0,
        require_change_reason=values.get("reason") == "1",
        viewer=viewer,
        viewer_known=int(values["rights"]) > 0 if viewer is not None else True,
        viewer_group=int(group) if group is not None else None,
        group_rows=int(values.get("group_rows") or 0),
        group_count=int(values["groups"]),
    )


def scan_project_log(tables: Tables, project_id: int) -> DataFrame:
    """Every log row of one project, unchanged and with repeats, after checking its shard exists."""
    resolve_project(tables, project_id)
    return tables.audit_log.filter(F.col("project_id") == F.lit(project_id))


def is_data_entry() -> Column:
    """Log rows that record data saves: object type exactly ``redcap_data`` with SQL text present."""
    return (F.col("object_type") == F.lit(DATA_OBJECT_TYPE)) & F.col("sql_log").isNotNull()


def data_entries(log: DataFrame) -> DataFrame:
    """Data-saving log rows of any project, unchanged and with repeats."""
    return log.filter(is_data_entry())


def parse_group_id(value: Column) -> Column:
    """A group id stored as text: a base-10 integer after trimming blanks, else null."""
    text = F.trim(value)
    return F.when(text.rlike(r"^[+-]?[0-9]++$"), text.try_cast("int"))


def group_rows(record_data: DataFrame) -> DataFrame:
    """``(project_id, record, group_id)`` for every readable ``__GROUPID__`` row, with repeats."""
    return (
        record_data.filter(F.col("field_name") == F.lit(GROUP_FIELD))
        .select("project_id", "record", parse_group_id(F.col("value")).alias("group_id"))
        .filter(F.col("group_id").isNotNull())
    )


def record_groups(tables: Tables, project_id: int | None = None) -> DataFrame:
    """Each record's present access group: distinct ``(project_id, record, group_id)``.

    Repeats across events collapse; a record with two different values keeps
    both, which later shows its saves under both groups.
    """
    data = tables.record_data
    if project_id is not None:
        data = data.filter(F.col("project_id") == F.lit(project_id))
    return group_rows(data).distinct()


def packed_time(ts: Column) -> Column:
    """A packed ``yyyyMMddHHmmss`` number as a timestamp without zone; null when not a real time."""
    in_range = (ts >= F.lit(10000101000000)) & (ts <= F.lit(99991231235959))
    parts = [
        (ts / F.lit(10**10)).cast("int"),
        ((ts / F.lit(10**8)).cast("long") % 100).cast("int"),
        ((ts / F.lit(10**6)).cast("long") % 100).cast("int"),
        ((ts / F.lit(10**4)).cast("long") % 100).cast("int"),
        ((ts / F.lit(10**2)).cast("long") % 100).cast("int"),
        (ts % 100).cast("int"),
    ]
    return F.when(in_range, F.try_make_timestamp_ntz(*parts))


def packed_seconds(ts: Column) -> Column:
    """A packed time as seconds since 1970 on a clock without zone; null when not a real time."""
    time = packed_time(ts)
    return F.unix_date(F.to_date(time)).cast("long") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


INGEST_CHECKS = ("null_ts", "invalid_ts", "unknown_project")
CLEAN_LOG_COLUMNS = [f.name for f in schemas.AUDIT_LOG.fields] + ["ts_time"]


def ingest_audit_log(tables: Tables, root: str, partitions: int | None = None) -> str:
    """Clean the raw log and store it, partitioned by project, beside a quarantine.

    One row per distinct ``log_id`` survives: re-delivered copies of a log row
    are identical, so any copy stands for all. Rows with a null ts, a ts that is
    no real calendar time, or a project missing from ``projects`` go to the
    quarantine with the name of the first failed check. Clean rows gain
    ``ts_time``, the packed time as a timestamp without zone.

    Both tables are written in one pass as a new published version under
    ``root`` (see ``sources.versions``), partitioned by ``status`` (clean or
    quarantine) and ``project_id``; readers see the newest version, so a rerun
    over the same input changes nothing they read, and nothing is deleted. The log is
    hash-partitioned on ``(project_id, salt)`` with the salt taken from
    ``log_id`` (see ``sources.layout``): copies meet in one task so
    de-duplication needs no second shuffle, each task writes into few project
    folders, and a project holding a large share of the log is split across
    many tasks.
    """
    spark = tables.spark
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = tables.projects.select("project_id").distinct().withColumn("_known", F.lit(True))
    fanout = project_fanout(tables.audit_log, n)
    log = (
        spread_by_project(tables.audit_log, fanout, ["log_id"], n)
        .dropDuplicates(["project_id", "_salt", "log_id"])
        .drop("_salt")
        .withColumn("ts_time", packed_time(F.col("ts")))
        .join(F.broadcast(known), "project_id", "left")  # one number for each project
    )
    failed = (
        F.when(F.col("ts").isNull(), F.lit("null_ts"))
        .when(F.col("ts_time").isNull(), F.lit("invalid_ts"))
        .when(F.col("_known").isNull(), F.lit("unknown_project"))
    )
    checked = log.select(
        *CLEAN_LOG_COLUMNS,
        failed.alias("failed_check"),
        F.when(failed.isNull(), F.lit("clean")).otherwise(F.lit("quarantine")).alias("status"),
    )
    version = new_version()
    checked.write.partitionBy("status", "project_id").parquet(version_path(root, version))
    publish(spark, root, version)
    return version


def _published(spark, root: str) -> str:
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published clean log under {root}")
    return version


def _read_status(spark, root: str, status: str) -> DataFrame:
    """The rows of one status in the newest published run; its schema holds when there are none."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.AUDIT_LOG.fields)
    stored = spark.read.schema(f"{columns}, ts_time timestamp_ntz, failed_check string, status string")
    return stored.parquet(version_path(root, _published(spark, root))).filter(F.col("status") == F.lit(status))


def read_clean_log(spark, root: str) -> DataFrame:
    """The newest published clean log with the audit-log columns in their declared order."""
    return _read_status(spark, root, "clean").select(*CLEAN_LOG_COLUMNS)


def read_quarantine(spark, root: str) -> DataFrame:
    """Log rows that failed a check in the newest published run, with the name of the check."""
    return _read_status(spark, root, "quarantine").select(*CLEAN_LOG_COLUMNS, "failed_check")


def with_clean_log(tables: Tables, root: str) -> Tables:
    """The same tables reading the stored clean log under ``root`` instead of the raw log.

    The clean log is partitioned by ``project_id``, so a per-project query reads
    one project's folder, and re-delivered copies are already gone.
    """
    clean = read_clean_log(tables.spark, root).select(*[f.name for f in schemas.AUDIT_LOG.fields])
    return tables.with_audit_log(clean)
