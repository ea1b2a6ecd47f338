"""Reading on from the last row, filtering before the shuffle, and rights that change between two queries."""

import json

import pytest
from pyspark.sql import functions as F

from fieldtrail import schemas
from fieldtrail.operators import paging
from fieldtrail.operators.filters import search_value
from fieldtrail.plans.query import AuditQuery, audit_query, filtered_changes
from fieldtrail.plans.sql_review import register_review_functions
from fieldtrail.plans.viewers import register_viewer_changes, viewer_changes
from fieldtrail.session import materialize
from fieldtrail.sources.tables import load_tables
from tests.test_plans import formatted_plan


@pytest.mark.parametrize("direction", ["desc", "asc"])
def test_reading_on_from_the_last_row_gives_every_row_once(spark, direction):
    # Made-up rows with many equal and null times and values.
    rows = [(None if i % 7 == 0 else 20240101000000 + i % 5, [None, "a", "b'", ""][i % 4], i % 3 or None, i) for i in range(60)]
    changes = spark.createDataFrame(rows, "ts long, value string, instance int, n int").repartition(3)
    expected = paging.order_rows(changes, direction).collect()
    seen, last = [], None
    while page := paging.page(paging.rows_after(changes, last, direction), 7, 0, direction).collect():
        seen += page
        last = page[-1]
    assert seen == expected
    with pytest.raises(ValueError, match="instance"):
        paging.rows_after(changes, {"ts": 1, "value": "", "n": 1}, direction)


def test_deep_pages_need_no_sort_in_one_task(spark, monkeypatch):
    changes = spark.range(200).select((F.col("id") % 9).alias("ts"), "id").repartition(4)
    near = paging.page(changes, 10, 12).collect()
    monkeypatch.setattr(paging, "NEAR_ROWS", 50)
    deep = paging.page(changes, 10, 12)
    assert deep.collect() == near and "TakeOrderedAndProject" not in formatted_plan(deep)


def test_the_review_reads_on_in_python_and_sql(spark, small_project):
    register_review_functions(small_project)
    whole = audit_query(small_project, AuditQuery(1, page_size=50)).page.collect()
    for direction, size in (("desc", 3), ("asc", 6)):
        seen = []
        while True:
            after = seen[-1] if seen else None
            page = audit_query(small_project, AuditQuery(1, page_size=size, after=after, direction=direction), store_rows=False).page.collect()
            text = None if after is None else json.dumps(after.asDict())
            sql = spark.sql(f"SELECT * FROM audit_review(1, size => {size}, direction => :direction, after => :after)", args={"after": text, "direction": direction})
            assert sql.collect() == page
            if not page:
                break
            seen += page
        assert sorted(seen, key=str) == sorted(whole, key=str) and len(seen) > 4


def test_a_value_search_drops_saves_before_the_shuffle(spark, small_project):
    everything = materialize(filtered_changes(small_project, AuditQuery(1)))
    for text in ("É%m", "%", "'"):
        found = filtered_changes(small_project, AuditQuery(1, value_text=text))
        assert sorted(found.collect(), key=str) == sorted(search_value(everything, text).collect(), key=str)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LIKE" in plan[plan.rindex("RepartitionByExpression"):].upper()


def write_rights(spark, folder, rows, mode):
    spark.createDataFrame(rows, schemas.INPUT_SCHEMAS["user_rights"]).write.mode(mode).parquet(f"{folder}/user_rights.parquet")


def test_changed_rights_show_in_the_next_query(spark, small_project, scratch):
    """A right is granted, moved to another group and revoked while the views stay registered."""
    for name in schemas.INPUT_SCHEMAS:
        getattr(small_project, name).write.parquet(f"{scratch}/{name}.parquet")
    tables = load_tables(spark, scratch)
    register_viewer_changes(tables, "new o'user", "own_changes")
    register_review_functions(tables)

    def seen():
        view = spark.table("own_changes").collect()
        page = spark.sql("SELECT * FROM audit_review(1, viewer => :v)", args={"v": "new o'user"}).collect()
        fresh = viewer_changes(load_tables(spark, scratch), "new o'user").collect()
        assert sorted(view, key=str) == sorted(fresh, key=str) and len(page) == len(view)
        return {r.group_id for r in view}, len(view)

    assert seen() == (set(), 0)
    write_rights(spark, scratch, [(1, "new o'user", None)], "append")
    assert seen()[0] == {1, 2, None}
    write_rights(spark, scratch, [(1, "new o'user", 2)], "overwrite")
    assert seen()[0] == {2}
    write_rights(spark, scratch, [(1, "alice", None)], "overwrite")
    assert seen() == (set(), 0)


def test_no_viewer_sees_nothing_through_the_view(spark, small_project):
    for viewer in (None, "", "nobody"):
        register_viewer_changes(small_project, viewer, "no_changes")
        assert spark.table("no_changes").count() == 0
