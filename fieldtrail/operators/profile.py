"""Per-project flags that shape the review: groups, logged events, arms, reasons.

All are grouped counts left-joined onto ``projects``, so every project gets a
row and missing counts are 0. Only the logged-event count reads the log, and
it aggregates ``(project_id, event_id)`` pairs map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.sources.tables import Tables


def _scoped(df: DataFrame, project_id: int | None) -> DataFrame:
    return df if project_id is None else df.filter(F.col("project_id") == F.lit(project_id))


def _per_project(tables: Tables, counts: DataFrame, name: str, project_id: int | None = None) -> DataFrame:
    return (
        _scoped(tables.projects, project_id)
        .select("project_id")
        .join(counts, "project_id", "left")
        .select("project_id", F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name))
    )


def group_counts(tables: Tables, project_id: int | None = None) -> DataFrame:
    """``group_count`` access groups per project and ``uses_groups`` (count > 0)."""
    groups = _scoped(tables.access_groups, project_id)
    counts = groups.groupBy("project_id").agg(F.count(F.lit(1)).alias("group_count"))
    rows = _per_project(tables, counts, "group_count", project_id)
    return rows.withColumn("uses_groups", F.col("group_count") > 0)


def logged_event_counts(tables: Tables, project_id: int | None = None) -> DataFrame:
    """Distinct known events in each project's whole, unfiltered log; ``single_event`` when exactly one."""
    known = tables.study_events.select("event_id").distinct()
    logged = (
        _scoped(tables.audit_log, project_id)
        .select("project_id", "event_id")
        .filter(F.col("event_id").isNotNull())
        .distinct()
        .join(known, "event_id", "left_semi")
        .groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("logged_event_count"))
    )
    rows = _per_project(tables, logged, "logged_event_count", project_id)
    return rows.withColumn("single_event", F.col("logged_event_count") == 1)


def arm_counts(tables: Tables, project_id: int | None = None) -> DataFrame:
    """``arm_count`` arms per project and ``single_arm`` (exactly one)."""
    counts = _scoped(tables.arms, project_id).groupBy("project_id").agg(F.count(F.lit(1)).alias("arm_count"))
    rows = _per_project(tables, counts, "arm_count", project_id)
    return rows.withColumn("single_arm", F.col("arm_count") == 1)


def project_profile(tables: Tables, project_id: int | None = None) -> DataFrame:
    """All flags per project (or one project), plus ``uses_change_reason`` (``require_change_reason = 1``)."""
    reasons = _scoped(tables.projects, project_id).select(
        "project_id",
        F.coalesce(F.col("require_change_reason") == 1, F.lit(False)).alias("uses_change_reason"),
    )
    return (
        group_counts(tables, project_id)
        .join(logged_event_counts(tables, project_id), "project_id")
        .join(arm_counts(tables, project_id), "project_id")
        .join(reasons, "project_id")
        .select(
            "project_id",
            "group_count",
            "uses_groups",
            "logged_event_count",
            "single_event",
            "arm_count",
            "single_arm",
            "uses_change_reason",
        )
    )
