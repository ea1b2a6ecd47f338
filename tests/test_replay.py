"""Values over time and viewers' changes, on short made-up logs with the expected rows written out."""

from fieldtrail import schemas
from fieldtrail.plans import viewers
from tests.conftest import log_row, make_tables


def insert(field, value, record="1"):
    return (
        "INSERT INTO d (project_id, event_id, record, field_name, value, instance) "
        f"VALUES (1, 10, '{record}', '{field}', '{value}', NULL)"
    )


def update(field, value, record="1"):
    return (
        f"UPDATE d SET value = '{value}' WHERE project_id = 1 AND record = '{record}' AND event_id = 10 "
        f"AND field_name = '{field}' AND instance is NULL"
    )


def delete(field, value=None, record="1"):
    item = "" if value is None else f" AND value = '{value}'"
    return (
        f"DELETE FROM d WHERE project_id = 1 AND record = '{record}' AND event_id = 10 "
        f"AND field_name = '{field}'{item} AND instance is NULL"
    )


DELETE_RECORD = "DELETE FROM d WHERE project_id = 1 AND record = '1';"


def tables_of(spark, statements, record_data=()):
    """One save a day, in the order given; a pair gives the day itself."""
    log = []
    for number, statement in enumerate(statements, 1):
        day, text = statement if isinstance(statement, tuple) else (number, statement)
        log.append(log_row(number, text, ts=20240100000000 + int(day * 1_000_000)))
    return make_tables(
        spark,
        audit_log=log,
        record_data=list(record_data),
        projects=[(1, "log_a", "data_a", 1), (2, None, "data_a", 0)],
        field_meta=[(1, "name", "demo", "Name", "text"), (1, "colour", "demo", "Colour", "checkbox")],
    )


def seen(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_viewer_changes_follow_rights(spark, small_project):
    def records(viewer):
        return {r.record_id for r in viewers.viewer_changes(small_project, viewer).collect()}

    assert records("alice") == {"1", "2", "3"}
    assert records("gina") == {"1"}
    assert records("hugo") == {"2"}
    assert records("ivan") == records("nobody") == records("") == records(None) == set()


def test_changes_since_visit_start_after_the_latest_visit(spark, small_project):
    visits = [(1, "alice", 20240101000000), (1, "alice", 20240104090000), (1, "alice", None), (1, "gina", 20240101090000),
              (1, "hugo", None), (1, "nobody", 20230101000000), (2, "alice", 20230101000000)]
    changes = viewers.changes_since_visit(small_project, spark.createDataFrame(visits, schemas.REVIEW_VISITS))
    assert seen(changes, "viewer", "last_visit_ts", "record_id", "field_name") == [
        ("alice", 20240104090000, "3", "demo_monstat"), ("gina", 20240101090000, "1", "email"),
    ]


def test_viewer_changes_read_from_sql(spark, small_project):
    viewers.register_viewer_changes(small_project, "hugo", "hugos_changes")
    assert spark.sql("SELECT DISTINCT viewer, record_id FROM hugos_changes").collect() == [("hugo", "2")]
