"""fieldtrail: field-level change tables and review queries over an audit log, on Spark."""

from fieldtrail.plans.query import AuditQuery, AuditResult, audit_query
from fieldtrail.plans.sql_views import register_views
from fieldtrail.sources.tables import Tables, load_tables

__all__ = ["AuditQuery", "AuditResult", "Tables", "audit_query", "load_tables", "register_views"]
