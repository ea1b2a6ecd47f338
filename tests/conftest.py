import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from fieldtrail import schemas
from fieldtrail.sources.tables import Tables


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from ``TEST_DATA_DIR``."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.fail("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 tables")
    return folder


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("fieldtrail-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fieldtrail-ckpt-"))
    yield session


@pytest.fixture
def scratch():
    """A new folder for one test's written files."""
    return tempfile.mkdtemp(prefix="fieldtrail-test-")


def make_tables(spark, **rows) -> Tables:
    """Tables built from Python rows; missing tables are empty."""
    frames = {
        name: spark.createDataFrame(rows.get(name, []), schema)
        for name, schema in schemas.INPUT_SCHEMAS.items()
    }
    return Tables(spark=spark, **frames)


def log_row(log_id, sql_log, project_id=1, ts=20240105101500, user="alice", pk="1", event_id=10,
            description="Update record", change_reason=None, object_type="redcap_data"):
    return (log_id, project_id, ts, user, object_type, sql_log, pk, event_id, description, change_reason)


@pytest.fixture
def small_project(spark):
    """A two-arm project with two access groups, a dictionary and a short log.

    All names and values are made up for the tests.
    """
    fields = [
        (1, "record_id", "demo", "Record ID", "text"),
        (1, "name", "demo", "Name", "text"),
        (1, "email", "demo", "Email", "text"),
        (1, "colour", "demo", "Colour", "checkbox"),
        (1, "demo_monstat", "demo", "Monitoring Status", "select"),
        (1, "notes", "visit", "Notes", "textarea"),
    ]
    log = [
        log_row(1, "INSERT INTO d (project_id, event_id, record, field_name, value, instance) VALUES (1, 10, '1', 'record_id', '1', NULL);\n"
                   "INSERT INTO d (project_id, event_id, record, field_name, value, instance) VALUES (1, 10, '1', 'name', 'Ann', NULL);",
                ts=20240101090000, description="Create record"),
        log_row(2, "UPDATE d SET value = 'ann@example.org' WHERE project_id = 1 AND record = '1' AND event_id = 10 AND field_name = 'email' AND instance is NULL",
                ts=20240102090000, change_reason="Typo fixed"),
        log_row(3, "INSERT INTO d (project_id, event_id, record, field_name, value, instance) VALUES (1, 11, '2', 'colour', '2', '3')",
                ts=20240103090000, pk="2", event_id=11, user="bob"),
        log_row(4, "DELETE FROM d WHERE project_id = 1 AND record = '2' AND event_id = 11 AND field_name = 'colour' AND value = '2' AND instance = '3' LIMIT 1",
                ts=20240104090000, pk="2", event_id=11, user="bob"),
        log_row(5, "UPDATE d SET value = '1' WHERE project_id = 1 AND record = '3' AND event_id = 12 AND field_name = 'demo_monstat' AND instance is NULL",
                ts=20240105090000, pk="3", event_id=12, user="carol", description="update record "),
        log_row(6, "UPDATE d SET value = 'x' WHERE project_id = 1 AND record = '3' AND event_id = 99 AND field_name = 'notes' AND instance is NULL",
                ts=20240105100000, pk="3", event_id=99, user="carol"),
        log_row(7, "UPDATE d SET value = 'Zoë' WHERE project_id = 1 AND record = '3' AND event_id = 12 AND field_name = 'retired_x' AND instance is NULL",
                ts=20240105110000, pk="3", event_id=12, user="carol"),
        log_row(8, "UPDATE d SET value = 'late' WHERE project_id = 1 AND record = '1' AND event_id = 10 AND field_name = 'notes' AND instance is NULL",
                ts=20231201090000),
        log_row(9, "SELECT value FROM d WHERE record = '1'", ts=20240106090000, object_type="MANAGE"),
    ]
    # Log row 2 logged again under another id in the same second: one change, not two.
    log.append(log_row(10, log[1][5], ts=20240102090000, change_reason="Typo fixed"))
    record_data = [
        (1, 10, "1", "__GROUPID__", "1", None),
        (1, 11, "1", "__GROUPID__", "1", None),
        (1, 11, "2", "__GROUPID__", " 2 ", None),
        (1, 10, "1", "name", "Ann", None),
    ]
    return make_tables(
        spark,
        audit_log=log,
        record_data=record_data,
        projects=[(1, "log_a", "data_a", 1), (2, "", "data_a", 0)],
        field_meta=fields,
        study_events=[(10, 100, "Visit 1"), (11, 100, "Visit 2"), (12, 200, "Visit 1"), (13, 999, "Lost")],
        arms=[(100, 1, 1, "Arm 1"), (200, 1, 2, "Arm Two")],
        access_groups=[(1, 1, "North"), (2, 1, "Süd ")],
        user_rights=[(1, "alice", None), (1, "gina", 1), (1, "hugo", 2), (1, "ivan", 7)],
        group_users=[(1, 2, "gina"), (1, 1, "hugo")],
    )
