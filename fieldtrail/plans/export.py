"""CSV exports of the review query in three scopes.

``current_page`` writes the page the query shows, ``all_pages`` every row the
query finds (no paging), and ``everything`` every change the viewer may see
in the project with only the field exclusion applied, newest first. All
scopes honour the viewer's access, and the first two every given filter.
The rows are stored once before writing (before sorting, for the unpaged
scopes), and the returned rows are read from that stored copy, so the result
is exactly what the files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldtrail.operators import paging
from fieldtrail.operators.present import export_view
from fieldtrail.plans.query import AuditQuery, filtered_changes
from fieldtrail.schemas import CHANGE_COLUMNS, EXPORT_COLUMNS
from fieldtrail.session import materialize
from fieldtrail.sources.csv_sink import write_csv
from fieldtrail.sources.tables import Tables

EXPORT_SCOPES = ("current_page", "all_pages", "everything")


def export_rows(tables: Tables, query: AuditQuery, scope: str = "current_page") -> DataFrame:
    """Change rows of one export scope, sorted in result order (not yet shaped for the file)."""
    if scope not in EXPORT_SCOPES:
        raise ValueError(f"scope must be one of {EXPORT_SCOPES}, not {scope!r}")
    if scope == "everything":
        query = query.without_user_filters()  # newest first
    rows = filtered_changes(tables, query)
    if scope == "current_page":
        return paging.page(rows, query.page_size, query.page_number, query.direction)
    return paging.sorted_by_time(rows.select(*CHANGE_COLUMNS), query.direction)


def export_csv(
    tables: Tables,
    query: AuditQuery,
    path: str,
    scope: str = "current_page",
    sep: str = ",",
    single_file: bool | None = None,
) -> DataFrame:
    """Write one export scope as CSV under ``path`` and return the rows written, in file order."""
    rows = export_view(export_rows(tables, query, scope))
    if scope == "current_page":
        rows = materialize(rows)
    if single_file is None:
        single_file = scope == "current_page"
    write_csv(rows, path, [header for _, header in EXPORT_COLUMNS], sep=sep, single_file=single_file)
    return rows
