"""Reports over a small made-up project, against rows worked out by hand."""

from fieldtrail.operators.enrich import all_changes, change_table, field_history
from fieldtrail.operators.present import label_dimensions
from fieldtrail.operators.profile import logged_event_counts
from fieldtrail.plans import reports
from fieldtrail.sources.log import resolve_project
from tests.conftest import log_row, make_tables

EMAIL = "UPDATE d SET value = 'ann@example.org' WHERE project_id = 1 AND record = '1' AND event_id = 10 AND field_name = 'email' AND instance is NULL"


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_visible_change_counts(small_project):
    assert rows(reports.visible_change_counts(small_project)) == [(1, "alice", 6), (1, "gina", 3), (1, "hugo", 2), (1, "ivan", 0)]


def test_missing_reasons_leave_out_creation_and_given_reasons(small_project):
    found = rows(reports.missing_reasons(small_project), "record_id", "field_name", "query_type")
    assert found == [("1", "notes", "UPDATE"), ("2", "colour", "DELETE"), ("2", "colour", "INSERT"), ("3", "demo_monstat", "UPDATE")]


def test_same_second_duplicates(spark, small_project):
    again = log_row(11, f"{EMAIL};\n{EMAIL.replace('email', 'name')}", ts=20240102090000, change_reason="Typo fixed")
    log = small_project.audit_log.union(spark.createDataFrame([again], small_project.audit_log.schema))
    assert rows(reports.same_second_duplicates(small_project.with_audit_log(log))) == [(1, 8, 7, 1)]


def test_record_group_conflicts(spark):
    data = [(1, 10, "9", "__GROUPID__", "2", None), (1, 11, "9", "__GROUPID__", "1", None), (1, 10, "8", "__GROUPID__", "1", None),
            (1, 11, "8", "__GROUPID__", " 1", None), (2, 10, "9", "__GROUPID__", "x", None)]
    assert rows(reports.record_group_conflicts(make_tables(spark, record_data=data))) == [(1, "9", [1, 2])]


def test_logged_event_counts(small_project):
    assert rows(logged_event_counts(small_project)) == [(1, 3, False), (2, 0, False)]


def test_editor_activity_by_form(small_project):
    assert rows(reports.editor_activity_by_form(small_project)) == [
        (1, "alice", "demo", "2024-01", 2, 1), (1, "alice", "visit", "2023-12", 1, 1),
        (1, "bob", "demo", "2024-01", 2, 1), (1, "carol", "demo", "2024-01", 1, 1),
    ]


def test_field_change_history(small_project):
    history = field_history(change_table(small_project, resolve_project(small_project, 1)), "2", "colour").collect()
    assert [tuple(r) for r in history] == [
        (20240103090000, "bob", "Update record", None, "INSERT", 3, "2"),
        (20240104090000, "bob", "Update record", None, "DELETE", 3, ""),
    ]


def test_labels_name_groups_events_and_arms_with_their_ids(small_project):
    changes = all_changes(small_project).filter("query_type <> 'DELETE' and field_name in ('colour', 'demo_monstat')")
    shown = ["group_display", "event_display", "arm_display", "field_display"]
    assert rows(label_dimensions(changes, True, True, True), *shown) == [
        ("", "Visit 1 [12]", "Arm Two [2]", "demo_monstat [Monitoring Status]"),
        ("Süd  [2]", "Visit 2 [11]", "Arm 1 [1]", "colour [Colour]"),
    ]
    assert rows(label_dimensions(changes), *shown) == [
        ("Süd ", "Visit 2", "Arm 1", "colour [Colour]"),
        (None, "Visit 1", "Arm Two", "demo_monstat [Monitoring Status]"),
    ]
