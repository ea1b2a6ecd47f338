"""Temporary views that let SQL users query the audit trail with ``spark.sql``.

The views are the same lazy plans the Python API builds, so Catalyst treats a
``WHERE project_id = ...`` or a ``ts`` range in a SQL query like a DataFrame
filter: it reaches the Parquet scan and runs before any statement is parsed.

Views carry every project, unrestricted. For the rows that one viewer may see,
use the functions of ``sql_review`` or ``viewers.register_viewer_changes``.
"""

from __future__ import annotations

from fieldtrail.operators.access import all_entries, memberships
from fieldtrail.operators.enrich import all_changes
from fieldtrail.operators.profile import project_profile
from fieldtrail.schemas import ENTRY_COLUMNS
from fieldtrail.sources.tables import Tables, table_path


def live_source(tables: Tables, table: str, prefix: str) -> str:
    """What a view's SQL text reads an input table from.

    For tables loaded from a folder these are the files, which Spark lists anew
    for each query; a DataFrame's view would keep the list of its first analysis.
    Rows given as a DataFrame get the view ``<prefix>_<table>``.
    """
    if tables.folder is not None:
        return f"parquet.`{table_path(tables.folder, table)}`"
    getattr(tables, table).createOrReplaceTempView(f"{prefix}_{table}")
    return f"{prefix}_{table}"


def register_views(tables: Tables, prefix: str = "audit_") -> list[str]:
    """Register ``<prefix>entries``, ``<prefix>changes``, ``<prefix>profile`` and ``<prefix>memberships``.

    Returns the registered view names.
    """
    views = {
        f"{prefix}entries": all_entries(tables).select("project_id", *ENTRY_COLUMNS),
        f"{prefix}changes": all_changes(tables),
        f"{prefix}profile": project_profile(tables),
        f"{prefix}memberships": memberships(tables),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
