"""Access, filters, facets and paging on a small hand-built project."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fieldtrail.operators import filters, paging
from fieldtrail.operators.access import memberships, user_groups, visible_entries
from fieldtrail.operators.enrich import change_table, dropped_changes, field_changes
from fieldtrail.plans.query import AuditQuery, audit_query
from fieldtrail.sources.log import UnknownProjectError, record_groups, resolve_project, scan_project_log


def rows(df, *cols):
    """Selected columns of every row, sorted with nulls first."""
    picked = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(picked, key=lambda t: tuple((0, 0) if v is None else (1, v) for v in t))


def table_for(tables, viewer=None):
    return change_table(tables, resolve_project(tables, 1, viewer))


def test_change_table_drops_unknown_fields_events_and_key_field(spark, small_project):
    ct = table_for(small_project)
    assert rows(ct, "record_id", "field_name", "value") == [
        ("1", "email", "ann@example.org"),
        ("1", "name", "Ann"),
        ("1", "notes", "late"),
        ("2", "colour", ""),
        ("2", "colour", "2"),
        ("3", "demo_monstat", "1"),
    ]
    dropped = rows(dropped_changes(small_project, resolve_project(small_project, 1)), "field_name", "reason")
    assert dropped == [("notes", "unknown_event"), ("retired_x", "unknown_field")]


def test_same_change_twice_in_one_second_collapses(spark, small_project):
    ct = table_for(small_project).filter(F.col("field_name") == "email")
    assert ct.count() == 1
    fc = field_changes(small_project, resolve_project(small_project, 1))
    assert fc.filter(F.col("field_name") == "email").count() == 1


def test_groups_follow_the_record_and_trim_blanks(spark, small_project):
    assert rows(record_groups(small_project, 1), "record", "group_id") == [("1", 1), ("2", 2)]
    ct = table_for(small_project)
    assert rows(ct.select("record_id", "group_id", "group_name").distinct(), "record_id", "group_id", "group_name") == [
        ("1", 1, "North"),
        ("2", 2, "Süd "),
        ("3", None, None),
    ]


@pytest.mark.parametrize(
    "viewer, records",
    [
        (None, {"1", "2", "3"}),
        ("alice", {"1", "2", "3"}),
        ("gina", {"1"}),
        ("hugo", {"2"}),
        ("ivan", set()),
        ("nobody", set()),
    ],
)
def test_viewer_sees_only_current_group(spark, small_project, viewer, records):
    ct = table_for(small_project, viewer)
    assert {r.record_id for r in ct.select("record_id").collect()} == records
    entries = visible_entries(small_project, resolve_project(small_project, 1, viewer))
    assert {r.record_id for r in entries.select("record_id").collect()} == records


def test_unknown_project_or_shard_raises(spark, small_project):
    with pytest.raises(UnknownProjectError, match=r"\[2\]"):
        resolve_project(small_project, 2)
    with pytest.raises(UnknownProjectError, match=r"\[5\]"):
        scan_project_log(small_project, 5)


def test_memberships_and_user_groups(spark, small_project):
    assert (1, None, "alice") in rows(memberships(small_project), "project_id", "group_id", "username")
    assert rows(user_groups(small_project, 1, "gina"), "group_id", "group_name") == [(1, "North"), (2, "Süd ")]


def test_change_filters(spark, small_project):
    ct = table_for(small_project)
    assert rows(filters.by_group(ct, -1), "record_id") == [("3",)]
    assert rows(filters.by_group(ct, 2), "field_name") == [("colour",), ("colour",)]
    assert filters.by_action(ct, "UPDATE RECORD").count() == 5
    assert filters.by_action(ct, " update record").count() == 0
    assert filters.by_editor(ct, "BOB ").count() == 2
    assert filters.by_form(ct, "VISIT").count() == 1
    assert filters.exclude_fields(ct, "_MONSTAT$").count() == 5
    assert filters.exclude_fields(ct, "").count() == 6
    assert filters.by_instance(ct, 3).count() == 2
    assert filters.by_instance(ct, -1).count() == 0
    assert filters.by_arm(ct, 2).count() == 1
    assert filters.by_event(ct, 11).count() == 2
    assert filters.search_reason(ct, "TYPO").count() == 1
    assert filters.search_reason(ct, "t_po%ed").count() == 1
    assert filters.search_value(ct, "ann@").count() == 1
    assert filters.search_field(ct, "e%ail").count() == 1
    assert filters.search_field(ct, "monitoring").count() == 1


def test_search_folds_accents_and_keeps_backslash_literal(spark):
    # Values made up for the test.
    df = spark.createDataFrame([("Réévaluation",), ("a\\b",), ("ab",), (None,)], "value STRING")
    assert filters.search_value(df, "reeval").count() == 1
    assert filters.search_value(df, "a\\b").count() == 1
    assert filters.search_value(df, "a_b").count() == 1


def test_time_bounds_are_inclusive_and_minute_precise(spark, small_project):
    ct = table_for(small_project)
    assert filters.by_time_range(ct, 202401020900, None).count() == 4
    assert filters.by_time_range(ct, None, 202401020859).count() == 2
    now = datetime(2024, 1, 10)
    assert filters.by_time_range(ct, 20240101000000, 20240103000000, max_days=1, now=now).count() == 0
    assert filters.by_time_range(ct, 20240101000000, 20240103000000, max_days=2, now=now).count() == 2


def test_recent_periods_clamp_month_ends():
    now = datetime(2024, 3, 31, 10, 5, 30)
    assert filters.recent_start("month", now) == 20240229100500
    assert filters.recent_start("year", datetime(2024, 2, 29, 8, 0)) == 20230228080000
    assert filters.recent_start(None, now) == 20240324100500
    assert filters.recent_start("day", now) == 20240330100500


def test_pages_concatenate_to_the_ordered_whole(spark, small_project):
    ct = table_for(small_project)
    whole = [tuple(r) for r in paging.order_rows(ct, "desc").collect()]
    pages = []
    for number in range(4):
        pages += [tuple(r) for r in paging.page(ct, 2, number, "desc").collect()]
    assert pages == whole
    ts = [r[0] for r in whole]
    assert ts == sorted(ts, reverse=True)
    numbered = paging.number_rows(ct, "asc").orderBy("seq").collect()
    assert [r.seq for r in numbered] == list(range(1, 7))
    assert [r.ts for r in numbered] == sorted(ts)
    walk = paging.page_walk(ct, 4, "desc").collect()
    assert sorted(r.page_no for r in walk) == [0, 0, 0, 0, 1, 1]


def test_page_summary_values(spark):
    total = spark.createDataFrame([(53,)], "total LONG")
    assert tuple(paging.page_summary(total, 25, 2).first()) == (53, 3, 51, 53)
    assert tuple(paging.page_summary(total, 25, 3).first()) == (53, 3, 0, 0)
    empty = spark.createDataFrame([(0,)], "total LONG")
    assert tuple(paging.page_summary(empty, 10, 0).first()) == (0, 0, 0, 0)


def test_review_query_counts_facets_and_page(spark, small_project):
    query = AuditQuery(project_id=1, viewer="alice", exclude_regex="_monstat$", page_size=2, page_number=1)
    result = audit_query(small_project, query)
    assert result.total.first().total == 5
    assert [r.log_user for r in result.editors.collect()] == ["alice", "bob", "carol"]
    assert [tuple(r) for r in result.groups.collect()] == [(-1, "-- no group --"), (1, "North"), (2, "Süd ")]
    assert [r.event_id for r in result.events.collect()] == [10, 11, 12]
    assert [r.form_name for r in result.forms.collect()] == ["demo", "visit"]
    assert [tuple(r) for r in result.arms.collect()] == [(1, "Arm 1")]
    assert [r.instance for r in result.instances.collect()] == [1, 3]
    assert [r.description for r in result.actions.collect()] == ["Create record", "Update record"]
    assert result.page.count() == 2


def test_refused_span_gives_zero_and_empty_facets(spark, small_project):
    query = AuditQuery(project_id=1, start=20240101000000, max_days=3, now=datetime(2024, 6, 1))
    result = audit_query(small_project, query)
    assert result.total.first().total == 0
    assert result.editors.count() == 0 and result.page.count() == 0
    chosen = AuditQuery(project_id=1, record="1", start=20240101000000, max_days=3, now=datetime(2024, 6, 1))
    assert audit_query(small_project, chosen).total.first().total == 2


def test_entry_cap_takes_newest_entries_first(spark, small_project):
    query = AuditQuery(project_id=1, max_entries=3)
    result = audit_query(small_project, query)
    assert rows(result.rows, "field_name") == [("demo_monstat",)]
    assert rows(result.editors, "log_user") == [("carol",)]


def test_sql_views_match_the_api(spark, small_project):
    from fieldtrail.plans.sql_views import register_views

    names = register_views(small_project, prefix="t_")
    assert names == ["t_entries", "t_changes", "t_profile", "t_memberships"]
    by_sql = spark.sql("SELECT record_id, field_name, value FROM t_changes WHERE project_id = 1 AND ts >= 20240102000000")
    api = filters.by_time_range(table_for(small_project), 20240102000000)
    assert rows(by_sql, "record_id", "field_name", "value") == rows(api, "record_id", "field_name", "value")
    flags = spark.sql("SELECT uses_groups, arm_count, uses_change_reason FROM t_profile WHERE project_id = 1").first()
    assert tuple(flags) == (True, 2, True)


def test_review_view_columns_follow_project_flags(spark, small_project):
    from fieldtrail.operators.present import ReviewOptions, TimeStyle, review_view

    ct = table_for(small_project)
    flags = {"uses_groups": True, "single_event": False, "single_arm": True, "uses_change_reason": True}
    options = ReviewOptions(time_style=TimeStyle(pattern="user", date_order="DMY", twelve_hour=True),
                            show_group_id=True, base_url="/app/")
    view = review_view(ct, 1, flags, options)
    assert view.columns == ["time", "user", "record", "group", "event", "instance", "field", "value",
                            "reason", "action", "url"]
    row = view.filter("record = '2' AND value LIKE '%unchecked'").first()
    assert row.time == "04-01-2024 09:00 am"
    assert row.group == "Süd  [2]"
    assert row.field == "colour [Colour]"
    assert row.value == "item[] unchecked"
    assert row.url == "/app/DataEntry/index.php?pid=1&id=2&event_id=11&page=demo&instance=3&fldfocus=colour#colour-tr"
    plain = review_view(ct, 1, {"single_event": True, "single_arm": True})
    assert plain.columns == ["time", "user", "record", "instance", "field", "value", "action", "url"]


def test_empty_log_gives_zero_and_empty_outputs(spark, small_project):
    empty = small_project.with_audit_log(small_project.audit_log.limit(0))
    result = audit_query(empty, AuditQuery(project_id=1, viewer="gina"))
    assert result.total.first().total == 0
    for df in (result.editors, result.forms, result.groups, result.events, result.arms,
               result.instances, result.actions, result.page):
        assert df.count() == 0
    assert result.page.columns[:3] == ["ts", "log_user", "record_id"]
    assert paging.number_rows(result.rows).count() == 0


def test_command_line_lists_every_job(capsys):
    from fieldtrail.__main__ import job_names, main

    names = job_names()
    assert {"audit_query", "build_change_table", "change_stream", "ingest_audit_log"} <= set(names)
    assert "setting_for" not in names
    main(["list"])
    assert capsys.readouterr().out.split() == names


def test_command_line_options_become_the_review_query():
    import argparse

    from fieldtrail.__main__ import add_query_options, query_from

    parser = argparse.ArgumentParser()
    add_query_options(parser)
    options = "--project-id 7 --viewer gina --start 202401010000 --group-id -1 --exclude-regex _crfver$ --page-size 10"
    assert query_from(parser.parse_args(options.split())) == AuditQuery(
        7, viewer="gina", start=202401010000, group_id=-1, exclude_regex="_crfver$", page_size=10)
    assert query_from(parser.parse_args(["--project-id", "7"])) == AuditQuery(7)


def test_no_output_leaks_another_groups_data(spark, small_project, scratch):
    from fieldtrail.plans import export

    query = AuditQuery(project_id=1, viewer="gina", page_size=50)
    result = audit_query(small_project, query)
    assert {r.group_id for r in result.page.collect()} == {1}
    assert [tuple(r) for r in result.groups.collect()] == [(1, "North")]
    assert result.total.first().total == 3
    for scope in ("all_pages", "everything"):
        rows = export.export_csv(small_project, query, f"{scratch}/{scope}", scope=scope).collect()
        assert {r.group_id for r in rows} == {1}
