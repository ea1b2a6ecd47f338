"""Stage three: distinct field changes joined to form, event and arm metadata.

Plan shape, per project or for all projects at once::

    log scan (project, type, time and record filters pushed down)
      -> group joins and viewer filter             (stage one)
      -> hash-partition on (ts, record_id)         (the one shuffle)
      -> line generator and extraction             (stage two, narrow)
      -> distinct over the change columns          (reuses the partitioning)
      -> inner joins to fields, events and arms    (broadcast when small)

The shuffle happens before extraction: entries are hash-partitioned on
``(ts, record_id)``, a subset of the distinct's keys, so the distinct needs
no exchange of its own and the CPU-heavy parsing runs spread over every task
however few splits the log files arrive in. A hot record is still spread
over its many save times.

De-duplicating before the metadata joins is exact because each join adds
columns that depend only on its key: the dictionary has one row per
``(project_id, field_name)``, events one per ``event_id`` and arms one per
``arm_id``; those keys are unique in their tables, so no join fans out. It
keeps long field labels out of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.operators.access import all_entries, project_entries
from fieldtrail.operators.extract import extract_changes
from fieldtrail.schemas import CHANGE_COLUMNS, ENTRY_COLUMNS, FIELD_CHANGE_COLUMNS
from fieldtrail.sources.log import ProjectContext
from fieldtrail.sources.tables import Tables

# Entry columns the pre-extraction shuffle hashes on; all are distinct keys too.
SPREAD_KEYS = ["ts", "record_id"]

# Change columns known before the metadata joins; the distinct runs over these.
EXTRACTED_COLUMNS = [
    "ts",
    "log_user",
    "record_id",
    "group_id",
    "group_name",
    "event_id",
    "instance",
    "field_name",
    "value",
    "change_reason",
    "description",
    "query_type",
]


def field_dictionary(tables: Tables, project_id: int | None = None) -> DataFrame:
    fields = tables.field_meta
    if project_id is not None:
        fields = fields.filter(F.col("project_id") == F.lit(project_id))
    return fields.select(
        "project_id",
        "field_name",
        "form_name",
        F.col("element_label").alias("field_label"),
        "element_type",
    )


def event_arms(tables: Tables) -> DataFrame:
    """Known events with their arm: ``event_id, event_name, arm_id, arm_num, arm_name``."""
    events = tables.study_events.select("event_id", F.col("descrip").alias("event_name"), "arm_id")
    arms = tables.arms.select("arm_id", "arm_num", "arm_name")
    return events.join(arms, "arm_id", "inner")


def attach_metadata(changes: DataFrame, tables: Tables, project_id: int | None = None) -> DataFrame:
    """Inner joins to the field dictionary (by project and field name) and to events and arms.

    Changes to fields missing from the dictionary, to null or unknown events,
    or to events whose arm is unknown are dropped.
    """
    fields = field_dictionary(tables, project_id)
    if project_id is not None:
        joined = changes.join(fields.drop("project_id"), "field_name", "inner")
    else:
        joined = changes.join(fields, ["project_id", "field_name"], "inner")
    return joined.join(event_arms(tables), "event_id", "inner")


def change_table(
    tables: Tables,
    ctx: ProjectContext,
    record: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """A project's distinct changes visible to the context's viewer, in the 18 change columns."""
    entries = project_entries(tables, ctx, record, start, end)
    return changes_from_entries(entries, tables, ctx.project_id)


def changes_from_entries(entries: DataFrame, tables: Tables, project_id: int) -> DataFrame:
    """Stage two and three over one project's entries: extract, de-duplicate, attach metadata."""
    spread = entries.select(*ENTRY_COLUMNS).repartition(*SPREAD_KEYS)
    changes = extract_changes(spread).select(*EXTRACTED_COLUMNS).distinct()
    return attach_metadata(changes, tables, project_id).select(*CHANGE_COLUMNS)


def all_changes(tables: Tables) -> DataFrame:
    """The unrestricted change table of every project with a usable shard, with ``project_id`` first."""
    # The salt hangs on the time alone, so it leaves the distinct exact and lets it reuse the entries' partitioning.
    entries = all_entries(tables).select("project_id", "_salt", *ENTRY_COLUMNS)
    changes = extract_changes(entries).select("project_id", "_salt", *EXTRACTED_COLUMNS).distinct()
    return attach_metadata(changes, tables).select("project_id", *CHANGE_COLUMNS)


def field_changes(
    tables: Tables,
    ctx: ProjectContext,
    record: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Stage two: one row per readable statement line of the distinct visible entries.

    Identical entries collapse first; repeated lines within one entry stay repeated.
    """
    entries = project_entries(tables, ctx, record, start, end).select(*ENTRY_COLUMNS).distinct()
    return extract_changes(entries).select(*FIELD_CHANGE_COLUMNS)


def all_field_changes(tables: Tables) -> DataFrame:
    """Stage two for every project with a usable shard, unrestricted, with ``project_id``."""
    entries = all_entries(tables).select("project_id", "_salt", *ENTRY_COLUMNS).distinct()
    return extract_changes(entries).select("project_id", *FIELD_CHANGE_COLUMNS)


DROP_REASON_COLUMNS = [
    "ts",
    "log_user",
    "record_id",
    "event_id",
    "line_no",
    "field_name",
    "instance",
    "value",
    "reason",
]


def drop_reason(changes: DataFrame, tables: Tables, project_id: int | None = None) -> DataFrame:
    """Add ``reason``: why the metadata joins would drop the row, or null when they keep it.

    The first failing check wins: unknown field, then unknown or null event, then unknown arm.
    """
    keys = ["field_name"] if project_id is not None else ["project_id", "field_name"]
    fields = field_dictionary(tables, project_id).select(*keys).withColumn("_field", F.lit(True))
    events = tables.study_events.select("event_id", "arm_id")
    arms = tables.arms.select("arm_id").withColumn("_arm", F.lit(True))
    joined = (
        changes.join(fields, keys, "left")
        .join(events, "event_id", "left")
        .join(arms, "arm_id", "left")
    )
    reason = (
        F.when(F.col("_field").isNull(), F.lit("unknown_field"))
        .when(F.col("arm_id").isNull(), F.lit("unknown_event"))
        .when(F.col("_arm").isNull(), F.lit("unknown_arm"))
    )
    return joined.withColumn("reason", reason).drop("_field", "_arm", "arm_id")


def dropped_changes(tables: Tables, ctx: ProjectContext) -> DataFrame:
    """Stage-two rows the change table leaves out, each with the reason it was dropped."""
    changes = field_changes(tables, ctx)
    return (
        drop_reason(changes, tables, ctx.project_id)
        .filter(F.col("reason").isNotNull())
        .select(*DROP_REASON_COLUMNS)
    )


HISTORY_COLUMNS = ["ts", "log_user", "description", "change_reason", "query_type", "instance", "value"]


def field_history(changes: DataFrame, record: str, field: str) -> DataFrame:
    """Every change of one record's field, oldest first: who set which value, when, and why."""
    rows = changes.filter((F.col("record_id") == F.lit(record)) & (F.col("field_name") == F.lit(field)))
    return rows.select(*HISTORY_COLUMNS).orderBy(
        F.col("ts").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in HISTORY_COLUMNS[1:]]
    )


def most_changed_field(changes: DataFrame, record: str) -> str | None:
    """The field of ``record`` with the most changes (smallest name on ties)."""
    row = (
        changes.filter(F.col("record_id") == F.lit(record))
        .groupBy("field_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("field_name").asc())
        .first()
    )
    return None if row is None else row["field_name"]
