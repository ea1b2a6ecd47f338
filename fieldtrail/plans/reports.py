"""Reports over all projects for data managers and access reviews.

Each report is one distributed aggregation over the change table or the log;
none pulls rows to the driver. Distinct counts for dashboards first drop
repeated pairs map-side: a project's day or month has few rows, so that moves
less than a fixed-size sketch for each would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtrail.operators.enrich import EXTRACTED_COLUMNS, all_changes, all_field_changes, drop_reason
from fieldtrail.operators.access import memberships
from fieldtrail.operators.extract import extract_changes
from fieldtrail.sources.log import ProjectContext, data_entries, group_rows, packed_seconds, packed_time, record_groups
from fieldtrail.sources.tables import Tables

STALE_SINCE = 20241001000000


def usable_projects(tables: Tables) -> DataFrame:
    """Projects with a named log shard."""
    return tables.projects.filter(F.col("log_event_table") != F.lit("")).select("project_id").distinct()


def visible_change_counts(tables: Tables) -> DataFrame:
    """For each user with project rights, how many changes of that project they can see.

    Changes are counted per ``(project, group)`` and those few counts added up
    per project; each user is then joined once to the
    row that applies: the project total for users of projects without groups
    or with no current group, else their group's count.
    """
    sizes = F.explode(F.array(F.struct(F.lit(False).alias("_total"), F.col("group_id").alias("_group")),
                              F.struct(F.lit(True).alias("_total"), F.lit(None).cast("int").alias("_group")))).alias("_key")
    counts = (
        all_changes(tables)
        .groupBy("project_id", "group_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("project_id").alias("_project"), "n", sizes)
        .groupBy("_project", "_key._total", "_key._group")
        .agg(F.sum("n").alias("n"))
    )
    grouped = tables.access_groups.select("project_id").distinct().withColumn("uses_groups", F.lit(True))
    usable = tables.projects.filter(
        F.col("log_event_table").isNotNull() & (F.col("log_event_table") != F.lit(""))
    ).select("project_id")
    sees_all = F.col("uses_groups").isNull() | F.col("group_id").isNull()
    users = (
        tables.user_rights.select("project_id", "username", "group_id")
        .distinct()
        .join(usable, "project_id", "left_semi")
        .join(grouped, "project_id", "left")
        .select(
            "project_id",
            "username",
            F.when(sees_all, F.lit(None)).otherwise(F.col("group_id")).alias("key_group"),
            sees_all.alias("key_total"),
        )
    )
    match = (
        (users["project_id"] == counts["_project"])
        & (users["key_total"] == counts["_total"])
        & users["key_group"].eqNullSafe(counts["_group"])
    )
    return users.join(counts, match, "left").select(
        "project_id", "username", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("visible_changes")
    )


def missing_reasons(tables: Tables) -> DataFrame:
    """Changes to existing records saved without a reason, in projects that require one.

    Creating a record needs no reason, so actions starting with ``create``
    (any case, after leading spaces) are left out.
    """
    return changes_needing_reason(tables).filter(~has_reason())


def changes_needing_reason(tables: Tables) -> DataFrame:
    """Changes to existing records in projects that require a reason for them."""
    strict = tables.projects.filter(F.col("require_change_reason") == 1).select("project_id")
    creating = F.lower(F.ltrim(F.col("description"))).startswith("create")
    return all_changes(tables).join(strict, "project_id", "left_semi").filter(~creating)


def has_reason():
    return F.col("change_reason").isNotNull() & ~F.col("change_reason").rlike(r"^\s*$")


def reason_coverage_by_editor(tables: Tables) -> DataFrame:
    """Per project that requires reasons and editor: changes to existing records, and the share with a reason."""
    counts = changes_needing_reason(tables).groupBy("project_id", "log_user").agg(
        F.count(F.lit(1)).alias("changes"), F.count_if(has_reason()).alias("with_reason")
    )
    return counts.withColumn("reason_share", F.col("with_reason") / F.col("changes"))


def stale_records(tables: Tables, since: int = STALE_SINCE) -> DataFrame:
    """Records without a data save since a packed time, per access group, with their last save.

    A record in two groups comes out for each; deleted records don't come out.
    """
    records = tables.record_data.select("project_id", "record").distinct().join(usable_projects(tables), "project_id", "left_semi")
    last = data_entries(tables.audit_log).groupBy("project_id", F.col("pk").alias("record")).agg(F.max("ts").alias("last_save_ts"))
    stale = records.join(last, ["project_id", "record"], "left").filter(F.col("last_save_ts").isNull() | (F.col("last_save_ts") < since))
    grouped = tables.access_groups.select("project_id").distinct()
    groups = record_groups(tables).join(grouped, "project_id", "left_semi")
    names = tables.access_groups.select("project_id", "group_id", "group_name")
    return stale.join(groups, ["project_id", "record"], "left").join(names, ["project_id", "group_id"], "left").select(
        "project_id", "group_id", "group_name", F.col("record").alias("record_id"), "last_save_ts"
    )


def edits_outside_group(tables: Tables) -> DataFrame:
    """Saves by editors on records that are in none of the editor's access groups, for an access audit.

    Covers projects with groups and editors who have a current group; others may see every record.
    """
    grouped = tables.access_groups.select("project_id").distinct().join(usable_projects(tables), "project_id", "left_semi")
    editors = tables.user_rights.filter(F.col("group_id").isNotNull()).select("project_id", F.col("username").alias("user")).distinct()
    records = tables.record_data.select("project_id", F.col("record").alias("pk")).distinct()
    saves = (
        data_entries(tables.audit_log)
        .select("log_id", "project_id", "user", "pk", "ts")
        .join(grouped, "project_id", "left_semi")
        .join(editors, ["project_id", "user"], "left_semi")
        .dropDuplicates(["log_id"])
        .groupBy("project_id", "user", "pk")
        .agg(F.count(F.lit(1)).alias("saves"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .join(records, ["project_id", "pk"], "left_semi")
    )
    own = memberships(tables).filter(F.col("group_id").isNotNull()).withColumnRenamed("username", "user")
    allowed = record_groups(tables).withColumnRenamed("record", "pk").join(own, ["project_id", "group_id"]).select("project_id", "user", "pk")
    return saves.join(allowed, ["project_id", "user", "pk"], "left_anti").select(
        "project_id", F.col("user").alias("log_user"), F.col("pk").alias("record_id"), "saves", "first_ts", "last_ts"
    )


def record_timeline(tables: Tables, ctx: ProjectContext, record: str) -> DataFrame:
    """Every change of one record, oldest first, with labels where the dictionary and the events have them.

    Changes to retired fields and at unknown events are included, and a change
    logged twice in a second appears once. The numbering sorts one record's rows.
    """
    pid = F.lit(ctx.project_id)
    log = data_entries(tables.audit_log).filter((F.col("project_id") == pid) & (F.col("pk") == F.lit(record)))
    if ctx.uses_groups and not ctx.viewer_known:
        log = log.filter(F.lit(False))
    if ctx.uses_groups and ctx.viewer_group is not None:
        seen = record_groups(tables, ctx.project_id).filter(F.col("group_id") == F.lit(ctx.viewer_group))
        log = log.join(seen.select(F.col("record").alias("pk")), "pk", "left_semi")
    columns = ["ts", "log_user", "action", "event_id", "instance", "field_name", "query_type", "value", "change_reason"]
    entries = log.select("log_id", "ts", F.col("user").alias("log_user"), F.col("description").alias("action"), "event_id", "change_reason", "sql_log")
    changes = extract_changes(entries).groupBy(*columns).agg(F.min(F.struct("log_id", "line_no")).alias("_first"))
    fields = tables.field_meta.filter(F.col("project_id") == pid).select("field_name", "form_name", F.col("element_label").alias("field_label"))
    events = tables.study_events.select("event_id", F.col("descrip").alias("event_name"), "arm_id").join(tables.arms.select("arm_id", "arm_num"), "arm_id", "left")
    seq = F.row_number().over(Window.orderBy(F.col("ts").asc_nulls_first(), "_first")).cast("long")
    return changes.join(fields, "field_name", "left").join(events, "event_id", "left").select(
        pid.cast("int").alias("project_id"), F.lit(record).alias("record_id"), seq.alias("seq"), "ts", "log_user", "action", "event_id", "event_name",
        "arm_num", "instance", "form_name", "field_name", "field_label", "query_type", "value", "change_reason"
    )


def same_second_duplicates(tables: Tables) -> DataFrame:
    """Per project: extracted changes that pass the metadata joins, those kept, and how many collapsed.

    One parse serves both counts: field changes are grouped by their change
    columns, so ``extracted`` sums the group sizes and ``kept`` counts the
    groups. De-duplicating whole entries first does not change the set of
    distinct changes, so ``kept`` equals the change table's row count.
    """
    checked = drop_reason(all_field_changes(tables), tables).withColumn("_kept", F.col("reason").isNull())
    per_change = checked.groupBy("project_id", "_kept", *EXTRACTED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return per_change.groupBy("project_id").agg(
        F.coalesce(F.sum(F.when(F.col("_kept"), F.col("_n"))), F.lit(0)).cast("long").alias("extracted"),
        F.count(F.when(F.col("_kept"), F.lit(1))).cast("long").alias("kept"),
    ).withColumn("collapsed", F.col("extracted") - F.col("kept"))


def record_group_conflicts(tables: Tables) -> DataFrame:
    """Records whose group rows name two or more different groups, with the sorted group ids."""
    pairs = group_rows(tables.record_data).distinct()
    return (
        pairs.groupBy("project_id", "record")
        .agg(F.array_sort(F.collect_set("group_id")).alias("group_ids"))
        .filter(F.size("group_ids") >= 2)
    )


def _packed_text(ts: str = "ts"):
    return F.col(ts).cast("string")


def approx_distinct_records_changed(tables: Tables, changes: DataFrame | None = None) -> DataFrame:
    """Approximate distinct records changed per project and month (``yyyy-MM``)."""
    changes = changes if changes is not None else all_changes(tables)
    text = _packed_text()
    month = F.concat(F.substring(text, 1, 4), F.lit("-"), F.substring(text, 5, 2))
    return (
        changes.filter(F.col("ts").isNotNull())
        .select("project_id", month.alias("month"), "record_id")
        .distinct()
        .groupBy("project_id", "month")
        .agg(F.count("record_id").cast("double").alias("approx_records"))
    )


def approx_distinct_editors(tables: Tables) -> DataFrame:
    """Approximate distinct editors saving data per project and day (``yyyy-MM-dd``), whole log."""
    text = _packed_text()
    day = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return (
        data_entries(tables.audit_log)
        .filter(F.col("ts").isNotNull())
        .select("project_id", day.alias("day"), "user")
        .distinct()
        .groupBy("project_id", "day")
        .agg(F.count("user").cast("double").alias("approx_editors"))
    )


def editor_activity_by_form(tables: Tables, changes: DataFrame | None = None) -> DataFrame:
    """Per project, editor, form and month (``yyyy-MM``): changes saved and distinct records changed.

    For monitoring data-entry workload; rows with a null ``ts`` have no month and are left out.
    """
    changes = changes if changes is not None else all_changes(tables)
    text = _packed_text()
    month = F.concat(F.substring(text, 1, 4), F.lit("-"), F.substring(text, 5, 2))
    return (
        changes.filter(F.col("ts").isNotNull())
        .groupBy("project_id", "log_user", "form_name", month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_distinct("record_id").alias("records"),
        )
    )


def editing_sessions(tables: Tables, gap: str = "30 minutes") -> DataFrame:
    """How long editors work at a stretch, and on how many records: saves less than ``gap`` apart form one session.

    Re-delivered copies of a save count once; saves without a real time are left out.
    """
    saves = data_entries(tables.audit_log).select("log_id", "project_id", "ts", F.col("user").alias("log_user"), "pk").dropDuplicates(["log_id"])
    timed = saves.withColumn("_time", packed_time(F.col("ts"))).filter(F.col("_time").isNotNull())
    return (
        timed.groupBy("project_id", "log_user", F.session_window("_time", gap))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("saves"), F.count_distinct("pk").alias("records"))
        .withColumn("minutes", (packed_seconds(F.col("last_ts")) - packed_seconds(F.col("first_ts"))) / 60)
        .drop("session_window")
    )
