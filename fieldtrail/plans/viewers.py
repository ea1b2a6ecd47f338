"""Changes that users may see across all their projects, with the access rules applied in the plan.

A user sees a project's changes through their rights row: all of them when the
project has no access groups or the row names no group, else those of the
group's own records. Rights are joined, not looked up beforehand, so a changed
right counts from the next run on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.operators.enrich import all_changes
from fieldtrail.plans.reports import usable_projects
from fieldtrail.plans.sql_views import live_source
from fieldtrail.schemas import CHANGE_COLUMNS
from fieldtrail.sources.tables import Tables


def viewer_rights(tables: Tables) -> DataFrame:
    """``project_id, viewer, own_group, sees_all`` for every user with rights in a usable project."""
    grouped = tables.access_groups.select("project_id").distinct().withColumn("_grouped", F.lit(True))
    return (
        tables.user_rights.groupBy("project_id", F.col("username").alias("viewer"))
        .agg(F.min("group_id").alias("own_group"))
        .join(usable_projects(tables), "project_id", "left_semi")
        .join(grouped, "project_id", "left")
        .withColumn("sees_all", F.col("_grouped").isNull() | F.col("own_group").isNull())
        .drop("_grouped")
    )


def _visible(changes: DataFrame, rights: DataFrame) -> DataFrame:
    """Each change once for every viewer in ``rights`` who may see it."""
    rights = rights.withColumnRenamed("project_id", "_project")
    may_see = F.col("sees_all") | (F.col("group_id") == F.col("own_group"))
    return changes.join(rights, (changes["project_id"] == rights["_project"]) & may_see)


def viewer_changes(tables: Tables, viewer: str | None) -> DataFrame:
    """Every change one viewer may see in any project; none for a null, empty or unknown viewer."""
    rights = viewer_rights(tables).filter((F.col("viewer") == F.lit(viewer)) & (F.col("viewer") != F.lit("")))
    log = tables.audit_log.join(rights.select("project_id"), "project_id", "left_semi")
    changes = all_changes(tables.with_audit_log(log))
    return _visible(changes, rights).select("viewer", "project_id", *CHANGE_COLUMNS)


def changes_since_visit(tables: Tables, visits: DataFrame) -> DataFrame:
    """For each viewer and project, the changes saved after the viewer last opened its review.

    ``visits`` holds ``project_id, username, visited_ts``. Only saves after a
    project's earliest such visit are parsed.
    """
    last = (
        visits.filter(F.col("visited_ts").isNotNull())
        .groupBy("project_id", F.col("username").alias("viewer"))
        .agg(F.max("visited_ts").alias("last_visit_ts"))
    )
    rights = viewer_rights(tables).join(last, ["project_id", "viewer"])
    first = rights.groupBy(F.col("project_id").alias("_project")).agg(F.min("last_visit_ts").alias("_since"))
    log = tables.audit_log
    recent = log.join(first, (log["project_id"] == first["_project"]) & (log["ts"] > first["_since"]), "left_semi")
    changes = all_changes(tables.with_audit_log(recent))
    return (
        _visible(changes, rights)
        .filter(F.col("ts") > F.col("last_visit_ts"))
        .select("project_id", "viewer", "last_visit_ts", *CHANGE_COLUMNS)
    )


def register_viewer_changes(tables: Tables, viewer: str | None, name: str = "viewer_changes") -> None:
    """Make one viewer's changes readable from SQL as the temporary view ``name``.

    Each query reads rights and groups anew, so a right granted, moved or revoked
    counts at once. The viewer's projects are looked up first and limit the log's
    scan. Beside it stands ``<name>_unrestricted``, which the view selects from.
    """
    all_changes(tables).createOrReplaceTempView(f"{name}_unrestricted")
    rights, groups = (live_source(tables, t, name) for t in ("user_rights", "access_groups"))
    text = "NULL" if viewer is None else "'" + viewer.replace("\\", "\\\\").replace("'", "\\'") + "'"
    tables.spark.sql(f"""CREATE OR REPLACE TEMPORARY VIEW {name} AS
        WITH rights AS (SELECT project_id, username AS viewer, min(group_id) AS own_group FROM {rights}
                        WHERE username = {text} AND username <> '' GROUP BY project_id, username),
             grouped AS (SELECT DISTINCT project_id FROM {groups})
        SELECT r.viewer, c.project_id, {', '.join(f'c.{column}' for column in CHANGE_COLUMNS)}
        FROM {name}_unrestricted c JOIN rights r ON c.project_id = r.project_id LEFT JOIN grouped g ON c.project_id = g.project_id
        WHERE (g.project_id IS NULL OR r.own_group IS NULL OR c.group_id = r.own_group)
          AND array_contains((SELECT collect_list(project_id) FROM rights), c.project_id)""")
