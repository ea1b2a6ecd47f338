"""Each job over the sf0.001 tables equals its SQL restatement run by DuckDB."""

import collections
import decimal
import os

import duckdb
import pytest

from fieldtrail.plans import jobs
from fieldtrail.plans import restated_sql as sql
from fieldtrail.schemas import INPUT_SCHEMAS
from tests.conftest import data_dir

JOBS_WITH_SQL = {
    "ingest_audit_log": sql.INGEST_AUDIT_LOG_SQL,
    "build_change_table": sql.BUILD_CHANGE_TABLE_SQL,
    "change_table_incremental": sql.BUILD_CHANGE_TABLE_SQL,
    "change_stream": sql.CHANGE_STREAM_SQL,
    "audit_query": sql.AUDIT_QUERY_SQL,
    "export_current_page_csv": sql.EXPORT_CURRENT_PAGE_CSV_SQL,
    "export_all_pages_csv": sql.EXPORT_ALL_PAGES_CSV_SQL,
    "export_everything_csv": sql.EXPORT_EVERYTHING_CSV_SQL,
    "recent_visible_changes": sql.RECENT_VISIBLE_CHANGES_SQL,
    "project_profile": sql.PROJECT_PROFILE_SQL,
    "scan_project_log": sql.SCAN_PROJECT_LOG_SQL,
    "record_groups": sql.RECORD_GROUPS_SQL,
    "visible_entries": sql.VISIBLE_ENTRIES_SQL,
    "field_changes": sql.FIELD_CHANGES_SQL,
    "change_table": sql.CHANGE_TABLE_SQL,
    "statement_lines": sql.STATEMENT_LINES_SQL,
    "classify_statements": sql.CLASSIFY_STATEMENTS_SQL,
    "extract_inserts": sql.EXTRACT_INSERTS_SQL,
    "extract_updates": sql.EXTRACT_UPDATES_SQL,
    "extract_deletes": sql.EXTRACT_DELETES_SQL,
    "data_entries": sql.DATA_ENTRIES_SQL,
    "changes_by_record": sql.CHANGES_BY_RECORD_SQL,
    "changes_in_time_range": sql.CHANGES_IN_TIME_RANGE_SQL,
    "changes_recent_period": sql.CHANGES_RECENT_PERIOD_SQL,
    "visible_to_viewer": sql.VISIBLE_TO_VIEWER_SQL,
    "exclude_fields": sql.EXCLUDE_FIELDS_SQL,
    "changes_by_event": sql.CHANGES_BY_EVENT_SQL,
    "changes_by_group": sql.CHANGES_BY_GROUP_SQL,
    "changes_by_arm": sql.CHANGES_BY_ARM_SQL,
    "changes_by_action": sql.CHANGES_BY_ACTION_SQL,
    "search_reason": sql.SEARCH_REASON_SQL,
    "changes_by_editor": sql.CHANGES_BY_EDITOR_SQL,
    "changes_by_form": sql.CHANGES_BY_FORM_SQL,
    "changes_by_instance": sql.CHANGES_BY_INSTANCE_SQL,
    "search_field": sql.SEARCH_FIELD_SQL,
    "search_value": sql.SEARCH_VALUE_SQL,
    "export_view": sql.EXPORT_VIEW_SQL,
    "user_groups": sql.USER_GROUPS_SQL,
    "memberships": sql.MEMBERSHIPS_SQL,
    "change_count": sql.CHANGE_COUNT_SQL,
    "facet_editors": sql.FACET_EDITORS_SQL,
    "facet_forms": sql.FACET_FORMS_SQL,
    "facet_groups": sql.FACET_GROUPS_SQL,
    "facet_events": sql.FACET_EVENTS_SQL,
    "facet_arms": sql.FACET_ARMS_SQL,
    "facet_instances": sql.FACET_INSTANCES_SQL,
    "facet_actions": sql.FACET_ACTIONS_SQL,
    "group_counts": sql.GROUP_COUNTS_SQL,
    "logged_event_counts": sql.LOGGED_EVENT_COUNTS_SQL,
    "arm_counts": sql.ARM_COUNTS_SQL,
    "top_entries": sql.TOP_ENTRIES_SQL,
    "ordered_changes": sql.ORDERED_CHANGES_SQL,
    "change_page": sql.CHANGE_PAGE_SQL,
    "page_summary": sql.PAGE_SUMMARY_SQL,
    "describe_values": sql.DESCRIBE_VALUES_SQL,
    "decode_values": sql.DECODE_VALUES_SQL,
    "label_dimensions": sql.LABEL_DIMENSIONS_SQL,
    "format_times": sql.FORMAT_TIMES_SQL,
    "link_changes": sql.LINK_CHANGES_SQL,
    "page_walk": sql.PAGE_WALK_SQL,
    "dropped_changes": sql.DROPPED_CHANGES_SQL,
    "visible_change_counts": sql.VISIBLE_CHANGE_COUNTS_SQL,
    "missing_reasons": sql.MISSING_REASONS_SQL,
    "same_second_duplicates": sql.SAME_SECOND_DUPLICATES_SQL,
    "record_group_conflicts": sql.RECORD_GROUP_CONFLICTS_SQL,
    "unparsed_statements": sql.UNPARSED_STATEMENTS_SQL,
    "editor_activity_by_form": sql.EDITOR_ACTIVITY_BY_FORM_SQL,
    "field_change_history": sql.FIELD_CHANGE_HISTORY_SQL,
}


# Jobs most exposed to nulls, repeated rows and repeated keys, also checked on the odd tables.
ODD_CHECKED = [
    "ingest_audit_log",
    "build_change_table",
    "change_stream",
    "audit_query",
    "visible_entries",
    "field_changes",
    "change_table",
    "statement_lines",
    "unparsed_statements",
    "record_groups",
    "facet_groups",
    "facet_editors",
    "project_profile",
    "memberships",
    "user_groups",
    "visible_change_counts",
    "same_second_duplicates",
    "record_group_conflicts",
    "top_entries",
    "page_walk",
]


def views(folder):
    con = duckdb.connect()
    for table in INPUT_SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="module")
def duck(folder):
    return views(folder)


def normal(value):
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def check(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    got = collections.Counter(tuple(normal(v) for v in r) for r in df.collect())
    result = con.execute(JOBS_WITH_SQL[name])
    expected = collections.Counter(tuple(normal(v) for v in r) for r in result.fetchall())
    assert df.columns == [d[0] for d in result.description]
    assert got == expected


@pytest.mark.parametrize("name", sorted(JOBS_WITH_SQL))
def test_job_equals_sql(spark, folder, duck, name):
    check(spark, folder, duck, name)


@pytest.fixture(scope="module")
def odd_folder():
    return os.path.join(data_dir(), "odd")


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_job_equals_sql_on_odd_tables(spark, odd_folder, name):
    check(spark, odd_folder, views(odd_folder), name)


def test_approximate_counts_are_within_five_percent(spark, folder, duck):
    approx = jobs.approx_distinct_editors(spark, folder).collect()
    exact = dict(
        ((p, d), n)
        for p, d, n in duck.execute(
            "SELECT project_id, strftime(strptime(CAST(ts AS VARCHAR), '%Y%m%d%H%M%S'), '%Y-%m-%d'), "
            "count(DISTINCT \"user\") FROM audit_log WHERE object_type = 'redcap_data' AND sql_log IS NOT NULL "
            "AND ts IS NOT NULL GROUP BY ALL"
        ).fetchall()
    )
    assert {(r.project_id, r.day) for r in approx} == set(exact)
    for r in approx:
        assert abs(r.approx_editors - exact[(r.project_id, r.day)]) <= 0.05 * exact[(r.project_id, r.day)]
    records = jobs.approx_distinct_records_changed(spark, folder).collect()
    exact_records = dict(
        ((p, m), n)
        for p, m, n in duck.execute(
            sql.BUILD_CHANGE_TABLE_SQL.replace(
                "\nSELECT project_id, ts,",
                "\nSELECT project_id, substr(CAST(ts AS VARCHAR), 1, 4) || '-' || substr(CAST(ts AS VARCHAR), 5, 2) AS month,"
                " count(DISTINCT record_id) AS n FROM ct WHERE ts IS NOT NULL GROUP BY ALL --",
            )
        ).fetchall()
    )
    assert {(r.project_id, r.month) for r in records} == set(exact_records)
    for r in records:
        assert abs(r.approx_records - exact_records[(r.project_id, r.month)]) <= 0.05 * exact_records[(r.project_id, r.month)]
