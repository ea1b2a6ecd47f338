"""Counts and choice lists shown beside a review page.

Three lists read the entries (stage one) under the record and time filters
only, so saves whose changes are filtered out or dropped still count; the
other four read the filtered change table. Each is a small distinct with
map-side partial aggregation, so the shuffle carries one row per value per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.sources.tables import Tables

NO_GROUP_ID = -1
NO_GROUP_NAME = "-- no group --"


def total_count(changes: DataFrame) -> DataFrame:
    """One row, ``total``: the number of rows; 0 for an empty input."""
    return changes.agg(F.count(F.lit(1)).alias("total"))


def facet_editors(entries: DataFrame) -> DataFrame:
    """Distinct editors, by name (null first, once)."""
    return entries.select("log_user").distinct().orderBy(F.col("log_user").asc_nulls_first())


def facet_groups(entries: DataFrame) -> DataFrame:
    """Distinct ``(group_id, group_name)``; the null group as ``-1, '-- no group --'``, listed first."""
    no_group = F.col("group_id").isNull()
    rows = entries.select(
        F.coalesce(F.col("group_id"), F.lit(NO_GROUP_ID)).alias("group_id"),
        F.when(no_group, F.lit(NO_GROUP_NAME)).otherwise(F.col("group_name")).alias("group_name"),
        no_group.alias("_no_group"),
    ).distinct()
    return rows.orderBy(F.col("_no_group").desc(), F.col("group_name").asc_nulls_first(), "group_id").drop(
        "_no_group"
    )


def facet_events(entries: DataFrame, tables: Tables) -> DataFrame:
    """Distinct known events ``(event_id, event_name)``, by id."""
    events = tables.study_events.select("event_id", F.col("descrip").alias("event_name"))
    logged = entries.select("event_id").filter(F.col("event_id").isNotNull()).distinct()
    return logged.join(events, "event_id", "inner").orderBy("event_id")


def facet_forms(changes: DataFrame) -> DataFrame:
    return changes.select("form_name").distinct().orderBy(F.col("form_name").asc_nulls_first())


def facet_arms(changes: DataFrame) -> DataFrame:
    return changes.select("arm_num", "arm_name").distinct().orderBy("arm_num", "arm_name")


def facet_instances(changes: DataFrame) -> DataFrame:
    return changes.select("instance").distinct().orderBy(F.col("instance").asc_nulls_first())


def facet_actions(changes: DataFrame) -> DataFrame:
    """Distinct actions compared exactly, so differently cased texts are separate rows."""
    return changes.select("description").distinct().orderBy(F.col("description").asc_nulls_first())
