"""Damaged statements, unusual texts, empty and repeated stores, and the reports' hand-made results."""

import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import log_row, make_tables
from fieldtrail.functions import text
from fieldtrail.operators import extract
from fieldtrail.operators.present import TimeStyle, time_text
from fieldtrail.plans import reports
from fieldtrail.plans.query import AuditQuery
from fieldtrail.sources import log as logsrc

LONG = "a" * 1_000_000
QUOTES = "it\\'s " * 150_000


@pytest.mark.parametrize("body", [LONG, QUOTES])
def test_truncated_statements_are_read_in_linear_time(spark, body):
    """Cut-off statements, made up for the test, each of about a megabyte."""
    log = make_tables(spark, audit_log=[
        log_row(1, f"INSERT INTO d (project_id, field_name, value) VALUES (1, 'x', '{body}"),
        log_row(2, f"INSERT INTO d (project_id, field_name, value) VALUES (1, {body}"),
        log_row(3, f"UPDATE d SET value = '{body}"),
        log_row(4, f"DELETE FROM d WHERE {body}"),
    ]).audit_log
    began = time.time()
    assert sorted(r.log_id for r in extract.unparsed_statements(log).select("log_id").collect()) == [1, 2, 3, 4]
    assert time.time() - began < 60


def test_long_instances_and_group_ids(spark):
    insert = "INSERT INTO d (field_name, value, instance) VALUES ('x', '1', '{}')"
    log = make_tables(spark, audit_log=[log_row(1, insert.format(2_000_000_000)), log_row(2, insert.format(99_999_999_999))]).audit_log
    assert dict(extract.extract_inserts(log).select("log_id", "instance").collect()) == {1: 2_000_000_000, 2: 1}
    groups = spark.createDataFrame([("000000000012",), ("99999999999",), ("x",)], "v string")
    assert [r[0] for r in groups.select(logsrc.parse_group_id(F.col("v"))).collect()] == [12, None, None]


def test_search_ignores_every_accent(spark):
    rows = spark.createDataFrame([("Nguyễn",), ("résumé",), ("Ἀθήνα",), ("plain",)], "v string")
    for search, found in (("nguyen", "Nguyễn"), ("RÉSUMÉ", "résumé"), ("αθηνα", "Ἀθήνα")):
        assert [r.v for r in rows.where(text.contains_pattern(F.col("v"), search)).collect()] == [found]


def test_byte_escapes_spell_utf8(spark):
    rows = spark.createDataFrame([(r"caf\303\251 \x41\n\q",), ("plain",), (None,)], "v string")
    assert [r[0] for r in rows.select(text.decode_escapes(F.col("v"))).collect()] == ["café A\nq", "plain", None]


def test_times_do_not_shift_with_the_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(20240310023000,)], "ts long")  # an hour that clocks there skip
        styles = [TimeStyle(), TimeStyle("user", "DMY", True)]
        assert list(rows.select(*(time_text(F.col("ts"), s) for s in styles)).first()) == ["2024-03-10 02:30:00", "10-03-2024 02:30 am"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_empty_viewer_sees_nothing(small_project):
    ctx = logsrc.resolve_project(small_project, 1, "")
    assert not ctx.viewer_known
    assert AuditQuery(project_id=1, direction="asc").without_user_filters().direction == "desc"


def test_record_timeline(small_project):
    rows = reports.record_timeline(small_project, logsrc.resolve_project(small_project, 1), "3").collect()
    assert [(r.seq, r.field_name, r.event_name, r.arm_num, r.form_name, r.value) for r in rows] == [
        (1, "demo_monstat", "Visit 1", 2, "demo", "1"), (2, "notes", None, None, "visit", "x"), (3, "retired_x", "Visit 1", 2, None, "Zoë")]
    first = reports.record_timeline(small_project, logsrc.resolve_project(small_project, 1), "1")
    assert first.where("field_name = 'email'").count() == 1
    assert reports.record_timeline(small_project, logsrc.resolve_project(small_project, 1, "hugo"), "1").count() == 0


def test_stale_records(small_project):
    rows = reports.stale_records(small_project, since=20240103000000).collect()
    assert [tuple(r) for r in rows] == [(1, 1, "North", "1", 20240102090000)]


def test_reason_coverage(small_project):
    rows = {r.log_user: (r.changes, r.with_reason, r.reason_share) for r in reports.reason_coverage_by_editor(small_project).collect()}
    assert rows == {"alice": (2, 1, 0.5), "bob": (2, 0, 0.0), "carol": (1, 0, 0.0)}


def test_edits_outside_group(spark, small_project):
    log = [log_row(1, "x", user="gina", pk="2"), log_row(1, "x", user="gina", pk="2"), log_row(2, "x", user="gina", pk="1"),
           log_row(3, "x", user="ivan", pk="1", ts=None), log_row(4, "x", user="alice", pk="2"), log_row(5, "x", user="ivan", pk="deleted")]
    tables = small_project.with_audit_log(make_tables(spark, audit_log=log).audit_log)
    assert sorted(tuple(r) for r in reports.edits_outside_group(tables).collect()) == [(1, "ivan", "1", 1, None, None)]
