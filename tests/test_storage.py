"""Stored tables, exports and the stream: round trips, restarts and reruns."""

import codecs
import csv
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from pyspark.sql import functions as F

from fieldtrail.operators.enrich import change_table
from fieldtrail.plans import export
from fieldtrail.plans.query import AuditQuery
from fieldtrail.schemas import EXPORT_COLUMNS
from fieldtrail.sources import log as logsrc
from tests.conftest import log_row, make_tables


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def read_csv_files(folder, sep=","):
    rows = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(path, "rb") as handle:
            raw = handle.read()
        assert raw.startswith(codecs.BOM_UTF8)
        text = raw[len(codecs.BOM_UTF8) :].decode("utf-8")
        reader = list(csv.reader(text.splitlines(keepends=True), delimiter=sep))
        assert reader[0] == [header for _, header in EXPORT_COLUMNS]
        rows += reader[1:]
    return rows


def cell(value):
    return "" if value is None else str(value)


def test_exports_write_what_they_return_in_order(spark, small_project, scratch):
    query = AuditQuery(project_id=1, page_size=2, page_number=0)
    for scope, expected in (("current_page", 2), ("all_pages", 6), ("everything", 6)):
        path = os.path.join(scratch, scope)
        returned = export.export_csv(small_project, query, path, scope=scope, sep=";")
        written = read_csv_files(path, sep=";")
        assert len(written) == expected
        assert written == [[cell(v) for v in r] for r in returned.collect()]
        times = [row[0] for row in written]
        assert times == sorted(times, reverse=True)
    checkbox = [row for row in written if row[11] == "colour"]
    assert sorted(row[13] for row in checkbox) == ["item[2] checked", "item[] unchecked"]
    with pytest.raises(AnalysisException):
        export.export_csv(small_project, query, path, scope="everything")


def test_export_cells_keep_quotes_commas_and_blanks(spark, scratch):
    # A value made up for the test: quotes, a comma, a line break and outer blanks.
    text = ' say "hi", then\\nbye '
    statement = (
        "INSERT INTO d (project_id, event_id, record, field_name, value, instance) "
        f"VALUES (1, 10, '1', 'notes', '{text}', NULL)"
    )
    tables = make_tables(
        spark,
        audit_log=[log_row(1, statement)],
        projects=[(1, "log", "data", 0)],
        field_meta=[(1, "notes", "visit", "Notes", "textarea")],
        study_events=[(10, 100, "Visit 1")],
        arms=[(100, 1, 1, "Arm 1")],
    )
    path = os.path.join(scratch, "quoted")
    export.export_csv(tables, AuditQuery(project_id=1), path, scope="everything")
    written = read_csv_files(path)
    assert written[0][13] == text
    assert written[0][3] == ""


def test_ingest_splits_clean_rows_and_quarantine(spark, small_project, scratch):
    rows = small_project.audit_log.collect()
    extra = [
        log_row(20, "UPDATE x", ts=None),
        log_row(21, "UPDATE x", ts=20240230120000),
        log_row(22, "UPDATE x", project_id=77),
    ]
    tables = small_project.with_audit_log(spark.createDataFrame(rows + rows[:3] + extra, small_project.audit_log.schema))
    root = os.path.join(scratch, "ingest")
    logsrc.ingest_audit_log(tables, root)
    logsrc.ingest_audit_log(tables, root)
    clean = logsrc.read_clean_log(spark, root)
    quarantine = logsrc.read_quarantine(spark, root)
    ids = [r.log_id for r in clean.collect()]
    assert len(ids) == len(set(ids)) == len(rows)
    assert {(r.log_id, r.failed_check) for r in quarantine.collect()} == {
        (20, "null_ts"),
        (21, "invalid_ts"),
        (22, "unknown_project"),
    }
    first = clean.filter(F.col("log_id") == 1).first()
    assert str(first.ts_time) == "2024-01-01 09:00:00"
    from_clean = change_table(logsrc.with_clean_log(tables, root), logsrc.resolve_project(tables, 1))
    assert multiset(from_clean) == multiset(change_table(tables, logsrc.resolve_project(tables, 1)))
