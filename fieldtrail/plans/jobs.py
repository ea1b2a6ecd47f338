"""Ready-to-run jobs over a folder of input tables, one per query the library offers.

Each job takes ``(spark, folder)``, reads ``<folder>/<table>.parquet`` and
returns a DataFrame. Per-project jobs need a project, a viewer and a few
filter values; these are picked from the tables themselves by fixed rules
(see ``pick_setting``), so a job runs unchanged on any data set and its work
grows with the log. Jobs that store tables or stream write under a fresh
folder inside the shared checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtrail import schemas
from fieldtrail.operators import access, extract, facets, filters, paging, present, profile
from fieldtrail.operators.enrich import change_table as project_change_table
from fieldtrail.operators.enrich import dropped_changes as project_dropped_changes
from fieldtrail.operators.enrich import field_changes as project_field_changes
from fieldtrail.operators.enrich import field_history, most_changed_field
from fieldtrail.plans import build, deidentify, export, fingerprints, replay, reports, subjects, value_index, viewers
from fieldtrail.plans.query import AuditQuery, audit_query as run_audit_query, filtered_changes, query_entries
from fieldtrail.plans.sql_review import register_review_functions
from fieldtrail.session import fresh_state_dir
from fieldtrail.sources import log as logsrc
from fieldtrail.sources.tables import Tables, load_tables, table_path
from fieldtrail.streaming import change_stream as streaming
from fieldtrail.streaming import edit_alerts

# Fields that record monitoring status and form versions: housekeeping, not data.
HOUSEKEEPING_FIELDS = "_monstat$|_crfver$"

# Fixed review parameters (packed yyyyMMddHHmmss times inside the log's 2023-2024 span).
REVIEW_START = 20240101000000
REVIEW_END = 20241231235959
RECENT_SINCE = 20240101000000
RANGE_START = 202403010000
RANGE_END = 202403311530
RANGE_MAX_DAYS = 31
LOCK_TIME = 20240630235959
REVIEW_NOW = datetime(2024, 12, 31, 12, 0, 0)
RECENT_PERIOD = "month"
ACTION_TEXT = "update record "
REASON_TEXT = "verified"
EDITOR = "svc_import"
INSTANCE = 1
FIELD_TEXT = "status"
VALUE_TEXT = "o\\'"
UNGROUPED = -1
PAGE_SIZE = 25
PAGE_NUMBER = 1
TOP_N = 500
BASE_URL = "/app/"


@dataclass(frozen=True)
class Setting:
    """A project and the data-dependent parameters the per-project jobs use."""

    project_id: int
    viewer: str | None
    record: str | None
    event_id: int | None
    arm_num: int | None
    form: str | None
    folder: str = ""


def pick_project(tables: Tables) -> int:
    """The project to review: a usable shard, access groups preferred, then the most data saves.

    Ties go to the smallest project id.
    """
    saves = (
        tables.audit_log.filter(F.col("object_type") == F.lit(logsrc.DATA_OBJECT_TYPE))
        .groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("saves"))
    )
    grouped = tables.access_groups.select("project_id").distinct().withColumn("has_groups", F.lit(1))
    usable = tables.projects.filter(
        F.col("log_event_table").isNotNull() & (F.col("log_event_table") != F.lit(""))
    ).select("project_id")
    ranked = (
        usable.join(grouped, "project_id", "left")
        .join(saves, "project_id", "left")
        .select(
            "project_id",
            F.coalesce("has_groups", F.lit(0)).alias("has_groups"),
            F.coalesce("saves", F.lit(0)).alias("saves"),
        )
        .orderBy(F.col("has_groups").desc(), F.col("saves").desc(), F.col("project_id").asc())
    )
    row = ranked.first()
    if row is None:
        raise logsrc.UnknownProjectError("no project has a usable log shard")
    return row["project_id"]


def pick_setting(tables: Tables) -> Setting:
    """Parameters picked from the tables.

    viewer: among users whose current group is one of the project's groups,
    the one whose group holds the most records (first by name on ties), or
    none; record: the record with the most
    data saves in the project, smallest id on ties (counted on narrow columns
    only, never the statement text); event: the smallest event
    id among the project's arms; arm: the highest arm number; form: the first
    form name of the project's dictionary.
    """
    pid = pick_project(tables)
    p = F.lit(pid)
    groups = tables.access_groups.filter(F.col("project_id") == p).select("group_id")
    group_sizes = (
        logsrc.record_groups(tables, pid)
        .groupBy("group_id")
        .agg(F.count_distinct("record").alias("records"))
    )
    viewer = (
        tables.user_rights.filter(F.col("project_id") == p)
        .join(groups, "group_id", "left_semi")
        .join(group_sizes, "group_id", "left")
        .orderBy(F.coalesce(F.col("records"), F.lit(0)).desc(), F.col("username").asc())
        .limit(1)
        .select(F.col("username").alias("viewer"))
    )
    record = (
        tables.audit_log.filter(
            (F.col("project_id") == p)
            & (F.col("object_type") == F.lit(logsrc.DATA_OBJECT_TYPE))
            & F.col("pk").isNotNull()
        )
        .groupBy("pk")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("pk").asc())
        .limit(1)
        .select(F.col("pk").alias("record"))
    )
    arms = tables.arms.filter(F.col("project_id") == p)
    events = (
        tables.study_events.join(arms.select("arm_id"), "arm_id", "left_semi")
        .agg(F.min("event_id").alias("event_id"))
    )
    arm = arms.agg(F.max("arm_num").alias("arm_num"))
    form = tables.field_meta.filter(F.col("project_id") == p).agg(F.min("form_name").alias("form"))
    values = one_row_values([viewer, record, events, arm, form])
    return Setting(
        pid,
        values.get("viewer"),
        values.get("record"),
        _as_int(values.get("event_id")),
        _as_int(values.get("arm_num")),
        values.get("form"),
    )


def _as_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def one_row_values(frames: list[DataFrame]) -> dict[str, str | None]:
    """The single value of each one-column, at most one-row frame, fetched in one job, as text."""
    pieces = [
        df.select(F.lit(df.columns[0]).alias("name"), F.col(df.columns[0]).cast("string").alias("value"))
        for df in frames
    ]
    union = pieces[0]
    for piece in pieces[1:]:
        union = union.unionByName(piece)
    return {row["name"]: row["value"] for row in union.collect()}


def setting_for(spark: SparkSession, folder: str) -> tuple[Tables, Setting]:
    tables = load_tables(spark, folder)
    return tables, replace(pick_setting(tables), folder=folder)


def review_query(s: Setting, **extra) -> AuditQuery:
    """The review every page, facet and export job shares: housekeeping fields out, 2024, newest first."""
    base = dict(
        project_id=s.project_id,
        viewer=s.viewer,
        start=REVIEW_START,
        end=REVIEW_END,
        exclude_regex=HOUSEKEEPING_FIELDS,
        page_size=PAGE_SIZE,
        page_number=PAGE_NUMBER,
        direction="desc",
    )
    base.update(extra)
    return AuditQuery(**base)


def _viewer_context(tables: Tables, s: Setting) -> logsrc.ProjectContext:
    return logsrc.resolve_project(tables, s.project_id, s.viewer)


def _open_context(tables: Tables, s: Setting) -> logsrc.ProjectContext:
    return logsrc.resolve_project(tables, s.project_id, None)


def _open_changes(spark: SparkSession, folder: str) -> tuple[Tables, Setting, DataFrame]:
    tables, s = setting_for(spark, folder)
    return tables, s, project_change_table(tables, _open_context(tables, s))


# --- stored tables and streams ---------------------------------------------------


def ingest_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    tables = load_tables(spark, folder)
    root = fresh_state_dir(spark, "clean_log")
    logsrc.ingest_audit_log(tables, root)
    return logsrc.read_clean_log(spark, root)


def review_from_sql(spark: SparkSession, folder: str) -> DataFrame:
    """A page of the first usable project's changes, asked for in one SQL statement."""
    tables = load_tables(spark, folder)
    register_review_functions(tables)
    project = reports.usable_projects(tables).agg(F.min("project_id")).first()[0]
    statement = "SELECT * FROM audit_review(:project, size => 250, exclude => :exclude)"
    return spark.sql(statement, args={"project": project, "exclude": f"{HOUSEKEEPING_FIELDS}|_complete$"})


def build_change_table(spark: SparkSession, folder: str) -> DataFrame:
    tables = load_tables(spark, folder)
    path = fresh_state_dir(spark, "change_table")
    build.build_change_table(tables, path)
    return build.read_change_table(spark, path)


def change_table_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """One incremental run over the whole log into a fresh state folder, then a second with nothing new."""
    tables = load_tables(spark, folder)
    state = fresh_state_dir(spark, "change_table_incremental")
    build.update_change_table(tables, state)
    return build.update_change_table(tables, state)


def change_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_state_dir(spark, "change_stream")
    query = streaming.start_change_stream(
        spark, f"{folder.rstrip('/')}/audit_log.parquet*", f"{root}/changes", f"{root}/progress"
    )
    query.awaitTermination()
    return streaming.read_stream_output(spark, f"{root}/changes")


def unparsed_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine unreadable statement lines into their own table and return them."""
    tables = load_tables(spark, folder)
    path = fresh_state_dir(spark, "unparsed_statements")
    extract.unparsed_statements(tables.audit_log).write.parquet(path)
    return spark.read.parquet(path)


def _export(spark: SparkSession, folder: str, scope: str) -> DataFrame:
    tables, s = setting_for(spark, folder)
    path = fresh_state_dir(spark, f"export_{scope}")
    return export.export_csv(tables, review_query(s), path, scope=scope)


def export_current_page_csv(spark: SparkSession, folder: str) -> DataFrame:
    return _export(spark, folder, "current_page")


def export_all_pages_csv(spark: SparkSession, folder: str) -> DataFrame:
    return _export(spark, folder, "all_pages")


def export_everything_csv(spark: SparkSession, folder: str) -> DataFrame:
    return _export(spark, folder, "everything")


# --- the review query and its parts ---------------------------------------------


def audit_query(spark: SparkSession, folder: str) -> DataFrame:
    """The review query's page; its count and facets are separate jobs, so the rows are not stored."""
    tables, s = setting_for(spark, folder)
    return run_audit_query(tables, review_query(s), store_rows=False).page


def recent_visible_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What changed in the project since 2024 began that the viewer may see, housekeeping left out."""
    tables, s = setting_for(spark, folder)
    ctx = _viewer_context(tables, s)
    changes = project_change_table(tables, ctx, start=RECENT_SINCE)
    return paging.sorted_by_time(filters.exclude_fields(changes, HOUSEKEEPING_FIELDS), "desc")


def project_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.project_profile(load_tables(spark, folder))


def group_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.group_counts(load_tables(spark, folder))


def logged_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.logged_event_counts(load_tables(spark, folder))


def arm_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.arm_counts(load_tables(spark, folder))


def scan_project_log(spark: SparkSession, folder: str) -> DataFrame:
    tables, s = setting_for(spark, folder)
    return logsrc.scan_project_log(tables, s.project_id)


def record_groups(spark: SparkSession, folder: str) -> DataFrame:
    tables, s = setting_for(spark, folder)
    return logsrc.record_groups(tables, s.project_id).select("record", "group_id")


def visible_entries(spark: SparkSession, folder: str) -> DataFrame:
    tables, s = setting_for(spark, folder)
    return access.visible_entries(tables, _viewer_context(tables, s))


def field_changes(spark: SparkSession, folder: str) -> DataFrame:
    tables, s = setting_for(spark, folder)
    return project_field_changes(tables, _viewer_context(tables, s))


def change_table(spark: SparkSession, folder: str) -> DataFrame:
    tables, s = setting_for(spark, folder)
    return project_change_table(tables, _viewer_context(tables, s))


def statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    return extract.statement_lines(load_tables(spark, folder).audit_log)


def classify_statements(spark: SparkSession, folder: str) -> DataFrame:
    return extract.classify_statements(load_tables(spark, folder).audit_log)


def extract_inserts(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_inserts(load_tables(spark, folder).audit_log)


def extract_updates(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_updates(load_tables(spark, folder).audit_log)


def extract_deletes(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_deletes(load_tables(spark, folder).audit_log)


def data_entries(spark: SparkSession, folder: str) -> DataFrame:
    return logsrc.data_entries(load_tables(spark, folder).audit_log)


def changes_by_record(spark: SparkSession, folder: str) -> DataFrame:
    tables, s = setting_for(spark, folder)
    return project_change_table(tables, _open_context(tables, s), record=s.record)


def changes_in_time_range(spark: SparkSession, folder: str) -> DataFrame:
    _, _, changes = _open_changes(spark, folder)
    return filters.by_time_range(changes, RANGE_START, RANGE_END, RANGE_MAX_DAYS, REVIEW_NOW)


def changes_recent_period(spark: SparkSession, folder: str) -> DataFrame:
    _, _, changes = _open_changes(spark, folder)
    return filters.by_recent(changes, RECENT_PERIOD, REVIEW_NOW)


def visible_to_viewer(spark: SparkSession, folder: str) -> DataFrame:
    tables, s, changes = _open_changes(spark, folder)
    return access.visible_to(changes, _viewer_context(tables, s))


def exclude_fields(spark: SparkSession, folder: str) -> DataFrame:
    _, _, changes = _open_changes(spark, folder)
    return filters.exclude_fields(changes, HOUSEKEEPING_FIELDS)


def changes_by_event(spark: SparkSession, folder: str) -> DataFrame:
    _, s, changes = _open_changes(spark, folder)
    return filters.by_event(changes, s.event_id)


def changes_by_group(spark: SparkSession, folder: str) -> DataFrame:
    _, _, changes = _open_changes(spark, folder)
    return filters.by_group(changes, UNGROUPED)


def changes_by_arm(spark: SparkSession, folder: str) -> DataFrame:
    _, s, changes = _open_changes(spark, folder)
    return filters.by_arm(changes, s.arm_num)


def changes_by_action(spark: SparkSession, folder: str) -> DataFrame:
    _, _, changes = _open_changes(spark, folder)
    return filters.by_action(changes, ACTION_TEXT)


def search_reason(spark: SparkSession, folder: str) -> DataFrame:
    _, _, changes = _open_changes(spark, folder)
    return filters.search_reason(changes, REASON_TEXT)


def changes_by_editor(spark: SparkSession, folder: str) -> DataFrame:
    _, _, changes = _open_changes(spark, folder)
    return filters.by_editor(changes, EDITOR)


def changes_by_form(spark: SparkSession, folder: str) -> DataFrame:
    _, s, changes = _open_changes(spark, folder)
    return filters.by_form(changes, s.form)


def changes_by_instance(spark: SparkSession, folder: str) -> DataFrame:
    _, _, changes = _open_changes(spark, folder)
    return filters.by_instance(changes, INSTANCE)


def search_field(spark: SparkSession, folder: str) -> DataFrame:
    _, _, changes = _open_changes(spark, folder)
    return filters.search_field(changes, FIELD_TEXT)


def search_value(spark: SparkSession, folder: str) -> DataFrame:
    tables, s = setting_for(spark, folder)
    return filtered_changes(tables, AuditQuery(s.project_id, value_text=VALUE_TEXT))


def indexed_value_search(spark: SparkSession, folder: str) -> DataFrame:
    """Search all projects' values through an index that is built from one half of the log and then extended by the rest."""
    log = load_tables(spark, folder).audit_log
    path = fresh_state_dir(spark, "value_index")
    middle = log.agg(F.expr("(min(log_id) + max(log_id)) div 2")).first()[0]
    value_index.update_value_index(log.filter(F.col("log_id") <= F.lit(middle)), path)
    value_index.update_value_index(log, path)
    return value_index.search_indexed_values(spark, path, VALUE_TEXT)


def export_view(spark: SparkSession, folder: str) -> DataFrame:
    tables, s = setting_for(spark, folder)
    return present.export_view(project_change_table(tables, _viewer_context(tables, s)))


def review_page(spark: SparkSession, folder: str) -> DataFrame:
    """The review page as shown: the review query's page through the display settings."""
    tables, s = setting_for(spark, folder)
    result = run_audit_query(tables, review_query(s), store_rows=False)
    flags = profile.project_profile(tables, s.project_id).first().asDict()
    options = present.ReviewOptions(base_url=BASE_URL)
    return present.review_view(paging.order_rows(result.page), s.project_id, flags, options)


def user_groups(spark: SparkSession, folder: str) -> DataFrame:
    tables, s = setting_for(spark, folder)
    return access.user_groups(tables, s.project_id)


def memberships(spark: SparkSession, folder: str) -> DataFrame:
    return access.memberships(load_tables(spark, folder))


def _review_rows(spark: SparkSession, folder: str) -> tuple[Tables, AuditQuery, DataFrame]:
    tables, s = setting_for(spark, folder)
    query = review_query(s)
    return tables, query, filtered_changes(tables, query)


def _review_entries(spark: SparkSession, folder: str) -> tuple[Tables, DataFrame]:
    tables, s = setting_for(spark, folder)
    query = review_query(s)
    return tables, query_entries(tables, _viewer_context(tables, s), query)


def change_count(spark: SparkSession, folder: str) -> DataFrame:
    _, _, rows = _review_rows(spark, folder)
    return facets.total_count(rows)


def facet_editors(spark: SparkSession, folder: str) -> DataFrame:
    _, entries = _review_entries(spark, folder)
    return facets.facet_editors(entries)


def facet_groups(spark: SparkSession, folder: str) -> DataFrame:
    _, entries = _review_entries(spark, folder)
    return facets.facet_groups(entries)


def facet_events(spark: SparkSession, folder: str) -> DataFrame:
    tables, entries = _review_entries(spark, folder)
    return facets.facet_events(entries, tables)


def facet_forms(spark: SparkSession, folder: str) -> DataFrame:
    return facets.facet_forms(_review_rows(spark, folder)[2])


def facet_arms(spark: SparkSession, folder: str) -> DataFrame:
    return facets.facet_arms(_review_rows(spark, folder)[2])


def facet_instances(spark: SparkSession, folder: str) -> DataFrame:
    return facets.facet_instances(_review_rows(spark, folder)[2])


def facet_actions(spark: SparkSession, folder: str) -> DataFrame:
    return facets.facet_actions(_review_rows(spark, folder)[2])


def top_entries(spark: SparkSession, folder: str) -> DataFrame:
    tables, s = setting_for(spark, folder)
    entries = access.visible_entries(tables, _viewer_context(tables, s))
    return paging.top_entries(entries, TOP_N, "desc")


def ordered_changes(spark: SparkSession, folder: str) -> DataFrame:
    _, _, changes = _open_changes(spark, folder)
    return paging.number_rows(changes, "desc")


def change_page(spark: SparkSession, folder: str) -> DataFrame:
    _, _, changes = _open_changes(spark, folder)
    return paging.page(changes, PAGE_SIZE, PAGE_NUMBER, "desc")


def page_summary(spark: SparkSession, folder: str) -> DataFrame:
    _, query, rows = _review_rows(spark, folder)
    return paging.page_summary(facets.total_count(rows), query.page_size, query.page_number)


def page_walk(spark: SparkSession, folder: str) -> DataFrame:
    _, _, rows = _review_rows(spark, folder)
    return paging.page_walk(rows, PAGE_SIZE, "desc")


def describe_values(spark: SparkSession, folder: str) -> DataFrame:
    _, _, changes = _open_changes(spark, folder)
    return present.describe_values(changes)


def decode_values(spark: SparkSession, folder: str) -> DataFrame:
    _, _, changes = _open_changes(spark, folder)
    return present.decode_values(changes)


def label_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    _, _, changes = _open_changes(spark, folder)
    return present.label_dimensions(changes, show_group_id=True, show_event_id=True, show_arm_id=True)


def format_times(spark: SparkSession, folder: str) -> DataFrame:
    """Times as a day-month-year, 12-hour user reads them."""
    _, _, changes = _open_changes(spark, folder)
    style = present.TimeStyle(pattern="user", date_order="DMY", twelve_hour=True)
    return present.format_times(changes, style)


def link_changes(spark: SparkSession, folder: str) -> DataFrame:
    _, s, changes = _open_changes(spark, folder)
    return present.link_changes(changes, s.project_id, BASE_URL)


def dropped_changes(spark: SparkSession, folder: str) -> DataFrame:
    tables, s = setting_for(spark, folder)
    return project_dropped_changes(tables, _viewer_context(tables, s))


# --- reports over all projects ----------------------------------------------------


def visible_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.visible_change_counts(load_tables(spark, folder))


def missing_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return reports.missing_reasons(load_tables(spark, folder))


def same_second_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.same_second_duplicates(load_tables(spark, folder))


def record_group_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.record_group_conflicts(load_tables(spark, folder))


def approx_distinct_records_changed(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_records_changed(load_tables(spark, folder))


def stale_records(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stale_records(load_tables(spark, folder))


def reason_coverage_by_editor(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reason_coverage_by_editor(load_tables(spark, folder))


def edits_outside_group(spark: SparkSession, folder: str) -> DataFrame:
    return reports.edits_outside_group(load_tables(spark, folder))


def record_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The whole history of the review project's most-saved record."""
    tables, s = setting_for(spark, folder)
    return reports.record_timeline(tables, _open_context(tables, s), s.record or "")


def approx_distinct_editors(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_editors(load_tables(spark, folder))


def editor_activity_by_form(spark: SparkSession, folder: str) -> DataFrame:
    return reports.editor_activity_by_form(load_tables(spark, folder))


def field_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """The audit history of the most-changed field of the most-saved record of the review project."""
    tables, s = setting_for(spark, folder)
    changes = project_change_table(tables, _open_context(tables, s), record=s.record)
    field = most_changed_field(changes, s.record) if s.record else None
    return field_history(changes, s.record or "", field or "")


# --- values over time, and what each viewer may see ---------------------------------


def changes_with_old_value(spark: SparkSession, folder: str) -> DataFrame:
    return replay.changes_with_old_value(load_tables(spark, folder))


def data_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The data as it stood at the end of June 2024."""
    return replay.data_as_of(load_tables(spark, folder), LOCK_TIME)


def audit_trail_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return replay.audit_trail_gaps(load_tables(spark, folder))


def field_correction_rates(spark: SparkSession, folder: str) -> DataFrame:
    return replay.field_correction_rates(load_tables(spark, folder))


def viewer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What the review project's viewer may see, in all projects, read by name as SQL users do."""
    tables, s = setting_for(spark, folder)
    viewers.register_viewer_changes(tables, s.viewer)
    return spark.table("viewer_changes")


def changes_since_last_review(spark: SparkSession, folder: str) -> DataFrame:
    visits = spark.read.schema(schemas.REVIEW_VISITS).parquet(table_path(folder, "review_visits"))
    return viewers.changes_since_visit(load_tables(spark, folder), visits)


def value_at_change(spark: SparkSession, folder: str) -> DataFrame:
    """Every change with its form's completion status at that moment, to find edits to completed forms."""
    return replay.value_at_change(load_tables(spark, folder))


def form_completion_times(spark: SparkSession, folder: str) -> DataFrame:
    return replay.form_completion_times(load_tables(spark, folder))


def common_entry_paths(spark: SparkSession, folder: str) -> DataFrame:
    return replay.common_entry_paths(load_tables(spark, folder))


# --- evidence, alerts and copies for others ------------------------------------------


def log_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprints of the whole log, as stored for later checks."""
    path = fresh_state_dir(spark, "log_fingerprints")
    fingerprints.store_fingerprints(load_tables(spark, folder).audit_log, path)
    return fingerprints.read_fingerprints(spark, path).drop("covered_log_id")


def bulk_edit_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Each editor's busiest ten minutes after the log was read as a stream, alerts from 20 records on."""
    root = fresh_state_dir(spark, "bulk_edit_alerts")
    edit_alerts.start_edit_alerts(spark, f"{folder.rstrip('/')}/audit_log.parquet*", f"{root}/peaks", f"{root}/progress").awaitTermination()
    return edit_alerts.read_peaks(spark, f"{root}/peaks")


def deidentified_changes(spark: SparkSession, folder: str, secret: str = "example") -> DataFrame:
    """A copy of the change table for outside analysts, written as a table of its own; give a secret of your own."""
    path = fresh_state_dir(spark, "deidentified_changes")
    deidentify.deidentified_changes(load_tables(spark, folder), secret).write.parquet(path)
    return spark.read.parquet(path)


def duplicate_subjects(spark: SparkSession, folder: str) -> DataFrame:
    return subjects.duplicate_subjects(load_tables(spark, folder))


def unusual_sites(spark: SparkSession, folder: str) -> DataFrame:
    return subjects.unusual_sites(load_tables(spark, folder))


def editing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.editing_sessions(load_tables(spark, folder))
