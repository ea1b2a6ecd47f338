"""Stage one and row-level access: log entries with their record's group, limited to a viewer.

A record's access group is its *present* group, read from the data table, so a
record moved between groups carries its whole history along. A viewer with a
current group sees only that group's records (never ungrouped ones), a viewer
whose rights row has no group sees everything, and a viewer without a rights
row sees nothing. Projects without access groups ignore the viewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.schemas import ENTRY_COLUMNS
from fieldtrail.sources.layout import spread_evenly
from fieldtrail.sources.log import ProjectContext, is_data_entry, record_groups
from fieldtrail.sources.tables import Tables

# Largest record-to-group lookup broadcast to every task: (record, group) pairs of a
# few tens of bytes each, so at most some tens of megabytes. Larger lookups are
# left to Spark, which sort-merges them (AQE splitting a hot record).
BROADCAST_GROUP_ROWS = 1_000_000

# How many tasks share the saves of one record, or those without a record, when all projects are read.
RECORD_SALTS = 32
SPREAD_KEYS = ["project_id", "pk", "_salt"]


def _entry_filters(log: DataFrame, record: str | None, start: int | None, end: int | None) -> DataFrame:
    if record:
        log = log.filter(F.col("pk") == F.lit(record))
    if start is not None:
        log = log.filter(F.col("ts") >= F.lit(int(start)))
    if end is not None:
        log = log.filter(F.col("ts") <= F.lit(int(end)))
    return log


def _as_entries(log: DataFrame) -> DataFrame:
    return log.withColumnRenamed("user", "log_user").withColumnRenamed("pk", "record_id")


def project_entries(
    tables: Tables,
    ctx: ProjectContext,
    record: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Data-saving log rows of one project that the context's viewer may see, with group columns.

    Not de-duplicated: repeated log rows stay, and a record with two group
    rows yields its saves twice. Every filter here is a plain comparison on a
    stored column, so it reaches the Parquet scan. When the project has no
    groups, the group joins are left out of the plan altogether; otherwise
    the record-to-group lookup is broadcast when its counted size allows.
    """
    pid = F.lit(ctx.project_id)
    log = tables.audit_log.filter((F.col("project_id") == pid) & is_data_entry())
    log = _entry_filters(log, record, start, end)
    if not ctx.uses_groups:
        log = log.withColumn("group_id", F.lit(None).cast("int")).withColumn(
            "group_name", F.lit(None).cast("string")
        )
        return _as_entries(log)
    if not ctx.viewer_known:
        log = log.filter(F.lit(False))
    groups_of_records = record_groups(tables, ctx.project_id).select(
        F.col("record").alias("pk"), "group_id"
    )
    if ctx.group_rows <= BROADCAST_GROUP_ROWS:
        # Proven small by the count in ``resolve_project``: no shuffle of the log for this join.
        groups_of_records = F.broadcast(groups_of_records)
    names = tables.access_groups.filter(F.col("project_id") == pid).select("group_id", "group_name")
    if ctx.group_count <= BROADCAST_GROUP_ROWS:
        names = F.broadcast(names)
    log = log.join(groups_of_records, "pk", "left").join(names, "group_id", "left")
    if ctx.viewer_group is not None:
        log = log.filter(F.col("group_id") == F.lit(ctx.viewer_group))
    return _as_entries(log)


def all_entries(tables: Tables) -> DataFrame:
    """Data-saving log rows of every project with a usable log shard, with group columns, unrestricted.

    Keeps ``project_id``. Group columns are null in projects without access
    groups. The statement text is shuffled once, by record and a salt taken from
    the save time (``_salt``, below ``RECORD_SALTS``), so a busy record is
    spread. The narrow record-to-group lookup is repeated for each salt and
    joins on the same keys, and so can a later distinct that includes them.
    """
    usable = tables.projects.filter(
        F.col("log_event_table").isNotNull() & (F.col("log_event_table") != F.lit(""))
    ).select("project_id")
    grouped = tables.access_groups.select("project_id").distinct()
    names = tables.access_groups.select("project_id", "group_id", "group_name")
    groups_of_records = (
        record_groups(tables)
        .join(grouped, "project_id", "left_semi")
        .join(names, ["project_id", "group_id"], "left")
        .select("project_id", F.col("record").alias("pk"), "group_id", "group_name",
                F.explode(F.sequence(F.lit(0), F.lit(RECORD_SALTS - 1))).alias("_salt"))
    )
    log = (
        tables.audit_log.filter(is_data_entry())
        .join(F.broadcast(usable), "project_id", "left_semi")  # one number for each project
        .withColumn("_salt", F.pmod(F.xxhash64("ts"), F.lit(RECORD_SALTS)).cast("int"))
    )
    return _as_entries(spread_evenly(log, *SPREAD_KEYS).join(groups_of_records, SPREAD_KEYS, "left"))


def visible_entries(
    tables: Tables,
    ctx: ProjectContext,
    record: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Stage one: distinct visible entries over the nine entry columns."""
    return project_entries(tables, ctx, record, start, end).select(*ENTRY_COLUMNS).distinct()


def visible_to(changes: DataFrame, ctx: ProjectContext) -> DataFrame:
    """Limit rows carrying ``group_id`` to what the context's viewer may see."""
    if not ctx.uses_groups or ctx.viewer is None:
        return changes
    if not ctx.viewer_known:
        return changes.filter(F.lit(False))
    if ctx.viewer_group is None:
        return changes
    return changes.filter(F.col("group_id") == F.lit(ctx.viewer_group))


def memberships(tables: Tables) -> DataFrame:
    """Distinct ``(project_id, group_id, username)`` from group memberships and current rights."""
    cols = ["project_id", "group_id", "username"]
    return tables.group_users.select(*cols).unionByName(tables.user_rights.select(*cols)).distinct()


def user_groups(tables: Tables, project_id: int, username: str | None = None) -> DataFrame:
    """The existing access groups each user of a project belongs to, with the group's name."""
    rows = memberships(tables).filter(F.col("project_id") == F.lit(project_id))
    if username:
        rows = rows.filter(F.col("username") == F.lit(username))
    names = tables.access_groups.select("project_id", "group_id", "group_name")
    return rows.join(names, ["project_id", "group_id"], "inner").select(
        "project_id", "group_id", "group_name", "username"
    ).distinct()
