"""The review query's SQL functions give what the Python API gives."""

import pytest

from fieldtrail.plans.query import AuditQuery, audit_query
from fieldtrail.plans.sql_review import register_review_functions
from tests.test_plans import formatted_plan

LISTS = ("total", "editors", "groups", "events", "forms", "arms", "instances", "actions")

WITH_LISTS = ("1", "1, viewer => 'alice', editor => 'BOB '")


@pytest.fixture
def tables(small_project):
    register_review_functions(small_project)
    return small_project


@pytest.mark.parametrize("arguments, query", [
    ("1", {}),
    ("1, 2, 2", {"page_size": 2, "page_number": 1}),
    ("1, direction => 'ASC', viewer => 'gina'", {"direction": "asc", "viewer": "gina"}),
    ("1, viewer => 'alice', editor => 'BOB '", {"viewer": "alice", "editor": "BOB "}),
    ("1, viewer => 'nobody'", {"viewer": "nobody"}),
    ("1, viewer => ''", {"viewer": ""}),
    ("1, group_id => -1, exclude => '_MONSTAT$'", {"group_id": -1, "exclude_regex": "_MONSTAT$"}),
    ("1, start => 202401020900, end => 20240104090000, instance => 3", {"start": 202401020900, "end": 20240104090000, "instance": 3}),
    ("1, record => '1', reason => 'TYPÓ', field => 'mail', value => '@example'",
     {"record": "1", "reason": "TYPÓ", "field_text": "mail", "value_text": "@example"}),
    (r"1, value => '\' OR 1=1 --'", {"value_text": "' OR 1=1 --"}),
    (r"1, value => 'a\\b%'", {"value_text": "a\\b%"}),
])
def test_sql_matches_the_python_query(spark, tables, arguments, query):
    expected = audit_query(tables, AuditQuery(1, **({"page_size": 50} | query)))
    assert spark.sql(f"SELECT * FROM audit_review({arguments})").collect() == expected.page.collect()
    if arguments not in WITH_LISTS:
        return
    for name in LISTS:
        got = spark.sql(f"SELECT * FROM audit_review_{name}({arguments})").collect()
        assert [tuple(r) for r in got] == [tuple(r) for r in getattr(expected, name).collect()], name


def test_a_project_without_a_usable_log_fails(spark, tables):
    for function in ("audit_review", "audit_review_total", "audit_review_forms"):
        for project in (2, 999):
            with pytest.raises(Exception, match="no usable log shard"):
                spark.sql(f"SELECT * FROM {function}({project})").collect()


def test_a_page_is_a_top_n_of_each_task(spark, tables):
    plan = formatted_plan(spark.sql("SELECT * FROM audit_review(1, 10, 20, value => 'x')"))
    assert "TakeOrderedAndProject" in plan and "BatchEvalPython" not in plan
