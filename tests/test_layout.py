"""Spreading rows by project: fan-out follows project size, salts are stable, small lookups broadcast."""

from fieldtrail.operators.access import project_entries
from fieldtrail.sources.log import resolve_project
from tests.test_plans import formatted_plan


def test_record_groups_are_broadcast_within_the_counted_bound(spark, small_project):
    ctx = resolve_project(small_project, 1)
    assert ctx.group_rows == 3
    plan = formatted_plan(project_entries(small_project, ctx))
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin LeftOuter BuildRight") == 2
