"""Physical plans: filters reach the scan and extraction stays in the JVM."""

import contextlib
import io
import os

from fieldtrail.operators.enrich import change_table
from fieldtrail.sources.log import resolve_project
from fieldtrail.sources.tables import load_tables
from tests.conftest import data_dir
from tests.test_reports import rows


def formatted_plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_change_table_plan(spark):
    tables = load_tables(spark, os.path.join(data_dir(), "sf0.001"))
    pid = tables.projects.filter("log_event_table <> ''").orderBy("project_id").first().project_id
    df = change_table(tables, resolve_project(tables, pid), start=20240101000000)
    plan = formatted_plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = plan[plan.index("audit_log.parquet") :]
    pushed = scan[scan.index("PushedFilters") : scan.index("ReadSchema")]
    assert f"EqualTo(project_id,{pid})" in pushed
    assert "EqualTo(object_type,redcap_data)" in pushed
    assert "GreaterThanOrEqual(ts,20240101000000)" in pushed
    read = scan[scan.index("ReadSchema") :].splitlines()[0]
    assert "log_id" not in read
    assert plan.count("Exchange hashpartitioning") <= 3


def test_stored_clean_log_prunes_to_one_project(spark, small_project, scratch):
    from fieldtrail.sources import log as logsrc

    logsrc.ingest_audit_log(small_project, scratch)
    clean = logsrc.with_clean_log(small_project, scratch)
    plan = formatted_plan(change_table(clean, resolve_project(clean, 1)))
    filters = next(line for line in plan.splitlines() if "PartitionFilters" in line and "clean" in line)
    assert "(project_id" in filters and "= 1)" in filters
