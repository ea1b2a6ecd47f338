"""The review query: one page of a project's filtered changes, with its count and facets.

``audit_query`` composes the operators into one lazy plan per output. The
filtered change rows feed the count, four facets and the page, so they are
computed once and stored in the shared checkpoint folder; the other three
facets read the entries, which need no extraction.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fieldtrail.operators import facets, filters, paging
from fieldtrail.operators.access import project_entries
from fieldtrail.operators.enrich import changes_from_entries
from fieldtrail.schemas import ENTRY_COLUMNS
from fieldtrail.session import materialize
from fieldtrail.sources.log import ProjectContext, resolve_project
from fieldtrail.sources.tables import Tables


@dataclass(frozen=True)
class AuditQuery:
    """Parameters of one review query. Null or empty filters are off.

    ``start`` and ``end`` are inclusive packed ``yyyyMMddHHmmss`` bounds (a
    bound given to the minute means second 00). ``max_days`` refuses spans of
    more than that many whole days when no record is chosen, counting a
    missing start as five years before ``now`` and a missing end as ``now``.
    ``after`` is the last row of the page before, as a Row or its values by
    column; the page then starts behind it, and ``page_number`` counts from there.
    ``group_id`` and ``instance`` take ``-1`` for "none". ``max_entries``
    caps the entries read, newest (or oldest) first, before extraction.
    """

    project_id: int
    viewer: str | None = None
    record: str | None = None
    start: int | str | None = None
    end: int | str | None = None
    max_days: int | None = None
    now: datetime | None = None
    direction: str = "desc"
    page_size: int = 25
    page_number: int = 0
    after: Row | dict | None = None
    event_id: int | None = None
    group_id: int | None = None
    arm_num: int | None = None
    action: str | None = None
    reason: str | None = None
    editor: str | None = None
    form: str | None = None
    instance: int | None = None
    field_text: str | None = None
    value_text: str | None = None
    exclude_regex: str | None = None
    max_entries: int | None = None

    def refused(self) -> bool:
        """True when the time span is over the day limit (never when a record is chosen)."""
        if self.record or self.max_days is None:
            return False
        return filters.span_refused(
            filters.normalize_packed(self.start),
            filters.normalize_packed(self.end),
            self.max_days,
            self.now or datetime.now(),
        )

    def without_user_filters(self) -> "AuditQuery":
        """The same project, viewer and exclusion, newest first, with every other filter and paging cleared."""
        return AuditQuery(
            project_id=self.project_id,
            viewer=self.viewer,
            direction="desc",
            exclude_regex=self.exclude_regex,
            page_size=self.page_size,
        )


@dataclass
class AuditResult:
    """Count, seven facets and one page of a review query, as lazy DataFrames."""

    context: ProjectContext
    rows: DataFrame
    total: DataFrame
    editors: DataFrame
    forms: DataFrame
    groups: DataFrame
    events: DataFrame
    arms: DataFrame
    instances: DataFrame
    actions: DataFrame
    page: DataFrame


def query_entries(tables: Tables, ctx: ProjectContext, query: AuditQuery) -> DataFrame:
    """Stage one under the record and time filters, capped when ``max_entries`` is set."""
    entries = project_entries(
        tables,
        ctx,
        query.record,
        filters.normalize_packed(query.start),
        filters.normalize_packed(query.end),
    )
    if query.refused():
        entries = entries.filter(F.lit(False))
    if query.max_entries:
        distinct = entries.select(*ENTRY_COLUMNS).distinct()
        entries = paging.top_entries(distinct, query.max_entries, query.direction)
    return entries


def apply_change_filters(changes: DataFrame, query: AuditQuery) -> DataFrame:
    """The stage-three filters, each a no-op when its argument is unset."""
    changes = filters.exclude_fields(changes, query.exclude_regex)
    changes = filters.by_event(changes, query.event_id)
    changes = filters.by_group(changes, query.group_id)
    changes = filters.by_arm(changes, query.arm_num)
    changes = filters.by_action(changes, query.action)
    changes = filters.search_reason(changes, query.reason)
    changes = filters.by_editor(changes, query.editor)
    changes = filters.by_form(changes, query.form)
    changes = filters.by_instance(changes, query.instance)
    changes = filters.search_field(changes, query.field_text)
    return filters.search_value(changes, query.value_text)


def changes_found(entries: DataFrame, tables: Tables, query: AuditQuery) -> DataFrame:
    """The change rows of these entries that pass every filter of the query."""
    entries = filters.saves_naming_value(entries, query.value_text)
    return apply_change_filters(changes_from_entries(entries, tables, query.project_id), query)


def filtered_changes(tables: Tables, query: AuditQuery, ctx: ProjectContext | None = None) -> DataFrame:
    """Every change row the query finds, before paging, lazily."""
    ctx = ctx or resolve_project(tables, query.project_id, query.viewer)
    entries = query_entries(tables, ctx, query)
    return changes_found(entries, tables, query)


def audit_query(tables: Tables, query: AuditQuery, store_rows: bool = True) -> AuditResult:
    """Run the review query. An unknown project raises; a refused span gives 0 and empty sets.

    With ``store_rows`` the filtered rows are computed once and checkpointed,
    since the count, four facets and the page all read them; without it every
    output is planned from the log on its own, which suits reading one output.
    """
    ctx = resolve_project(tables, query.project_id, query.viewer)
    entries = query_entries(tables, ctx, query)
    rows = changes_found(entries, tables, query)
    if store_rows:
        rows = materialize(rows)
    return AuditResult(
        context=ctx,
        rows=rows,
        total=facets.total_count(rows),
        editors=facets.facet_editors(entries),
        forms=facets.facet_forms(rows),
        groups=facets.facet_groups(entries),
        events=facets.facet_events(entries, tables),
        arms=facets.facet_arms(rows),
        instances=facets.facet_instances(rows),
        actions=facets.facet_actions(rows),
        page=paging.page(paging.rows_after(rows, query.after, query.direction), query.page_size, query.page_number, query.direction),
    )
