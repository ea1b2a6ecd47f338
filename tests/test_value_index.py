"""The stored index of logged values finds what reading the whole log finds.

All values are made up for the tests.
"""

import re

import pytest

from fieldtrail.operators.filters import search_value
from fieldtrail.plans import value_index
from fieldtrail.sources.tables import load_tables
from tests.conftest import data_dir, log_row, make_tables


def put(*values):
    return "\n".join(f"UPDATE d SET value = '{v}' WHERE project_id = 1 AND record = '1' AND event_id = 10 AND field_name = 'notes' AND instance is NULL"
                     for v in values)


LOG = [
    log_row(1, put("Zoë Müller", "x")),
    log_row(2, put("zoe mueller")),
    log_row(2, put("zoe mueller")),
    log_row(3_000_000, put("", "100% sure", "𝒳𝒴𝒵 done"), project_id=2),
    log_row(3_000_001, None),
    log_row(5_000_000, put("late ZOE", "a\\'b", "long " * 3000 + "end"), ts=None, pk=None),
]


@pytest.fixture
def indexed(spark, scratch):
    log = make_tables(spark, audit_log=LOG).audit_log
    assert value_index.update_value_index(log.filter("log_id < 3000000"), scratch) == 2
    assert value_index.update_value_index(log, scratch) == 5_000_000
    assert value_index.update_value_index(log, scratch) == 5_000_000
    return log, scratch


def test_finds_what_a_full_search_finds(spark, indexed):
    log, path = indexed
    for text in ("zoe", "ZOË m", "zoe%ler", "x", "", "a\\'b", "0% s", "𝒳𝒴𝒵", "ng long long long e", "absent", "zoe absent"):
        found = value_index.search_indexed_values(spark, path, text)
        expected = search_value(value_index.logged_values(log), text).select(*value_index.COLUMNS)
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())), text
    assert [r.log_id for r in value_index.search_indexed_values(spark, path, "zoe").orderBy("log_id").collect()] == [1, 2, 5_000_000]


def test_reads_only_parts_that_may_match(spark, indexed):
    _, path = indexed
    found = value_index.search_indexed_values(spark, path, "100% sure")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*part#\d+L = 3\)", plan)
    assert [r.log_id for r in found.collect()] == [3_000_000]


def test_an_empty_log_and_an_unfinished_update_give_no_rows(spark, scratch):
    log = make_tables(spark, audit_log=LOG).audit_log
    assert value_index.update_value_index(log.limit(0), scratch) is None
    assert value_index.search_indexed_values(spark, scratch, "zoe").collect() == []
    value_index.logged_values(log).write.partitionBy("part").parquet(f"{scratch}/values/batch=1/attempt=stopped")
    assert value_index.search_indexed_values(spark, scratch, "zoe").collect() == []
    value_index.update_value_index(log, scratch)
    assert value_index.search_indexed_values(spark, scratch, "zoe").count() == 3


def test_searches_a_whole_log(spark, scratch):
    log = load_tables(spark, f"{data_dir()}/sf0.001").audit_log
    value_index.update_value_index(log, scratch)
    found = value_index.search_indexed_values(spark, scratch, "o\\'")
    expected = search_value(value_index.logged_values(log), "o\\'").select(*value_index.COLUMNS)
    assert expected.count() == found.count() > 0
    assert found.exceptAll(expected).count() == 0
