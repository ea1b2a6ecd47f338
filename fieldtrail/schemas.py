"""Declared schemas of the input tables and of the relations the library produces.

Inputs are always read with these schemas, never inferred, so a file with a
drifted type fails at read time instead of silently changing a query.
"""

from __future__ import annotations

from pyspark.sql import types as T

AUDIT_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("project_id", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("sql_log", T.StringType()),
        T.StructField("pk", T.StringType()),
        T.StructField("event_id", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("change_reason", T.StringType()),
    ]
)

RECORD_DATA = T.StructType(
    [
        T.StructField("project_id", T.IntegerType()),
        T.StructField("event_id", T.IntegerType()),
        T.StructField("record", T.StringType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("instance", T.IntegerType()),
    ]
)

PROJECTS = T.StructType(
    [
        T.StructField("project_id", T.IntegerType()),
        T.StructField("log_event_table", T.StringType()),
        T.StructField("data_table", T.StringType()),
        T.StructField("require_change_reason", T.IntegerType()),
    ]
)

FIELD_META = T.StructType(
    [
        T.StructField("project_id", T.IntegerType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("form_name", T.StringType()),
        T.StructField("element_label", T.StringType()),
        T.StructField("element_type", T.StringType()),
    ]
)

STUDY_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.IntegerType()),
        T.StructField("arm_id", T.IntegerType()),
        T.StructField("descrip", T.StringType()),
    ]
)

ARMS = T.StructType(
    [
        T.StructField("arm_id", T.IntegerType()),
        T.StructField("project_id", T.IntegerType()),
        T.StructField("arm_num", T.IntegerType()),
        T.StructField("arm_name", T.StringType()),
    ]
)

ACCESS_GROUPS = T.StructType(
    [
        T.StructField("group_id", T.IntegerType()),
        T.StructField("project_id", T.IntegerType()),
        T.StructField("group_name", T.StringType()),
    ]
)

USER_RIGHTS = T.StructType(
    [
        T.StructField("project_id", T.IntegerType()),
        T.StructField("username", T.StringType()),
        T.StructField("group_id", T.IntegerType()),
    ]
)

GROUP_USERS = T.StructType(
    [
        T.StructField("project_id", T.IntegerType()),
        T.StructField("group_id", T.IntegerType()),
        T.StructField("username", T.StringType()),
    ]
)

REVIEW_VISITS = T.StructType(
    [
        T.StructField("project_id", T.IntegerType()),
        T.StructField("username", T.StringType()),
        T.StructField("visited_ts", T.LongType()),
    ]
)

INPUT_SCHEMAS = {
    "audit_log": AUDIT_LOG,
    "record_data": RECORD_DATA,
    "projects": PROJECTS,
    "field_meta": FIELD_META,
    "study_events": STUDY_EVENTS,
    "arms": ARMS,
    "access_groups": ACCESS_GROUPS,
    "user_rights": USER_RIGHTS,
    "group_users": GROUP_USERS,
}

# Stage one: one data-saving log entry with its record's access group.
ENTRY_COLUMNS = [
    "ts",
    "sql_log",
    "log_user",
    "description",
    "change_reason",
    "event_id",
    "record_id",
    "group_id",
    "group_name",
]

# Stage two: one field change read from one statement line.
FIELD_CHANGE_COLUMNS = [
    "ts",
    "log_user",
    "record_id",
    "group_id",
    "group_name",
    "event_id",
    "description",
    "change_reason",
    "line_no",
    "query_type",
    "field_name",
    "instance",
    "value",
]

# Stage three: the change table, one row per distinct change.
CHANGE_COLUMNS = [
    "ts",
    "log_user",
    "record_id",
    "group_id",
    "group_name",
    "event_id",
    "event_name",
    "arm_num",
    "arm_name",
    "instance",
    "form_name",
    "field_name",
    "field_label",
    "value",
    "change_reason",
    "description",
    "query_type",
    "element_type",
]

# The sixteen columns of a CSV export, in file order, with their header texts.
EXPORT_COLUMNS = [
    ("timestamp", "timestamp"),
    ("user_name", "user name"),
    ("record", "record"),
    ("group_id", "group id"),
    ("group_name", "group name"),
    ("event_id", "event id"),
    ("event_name", "event name"),
    ("arm_number", "arm number"),
    ("arm_name", "arm name"),
    ("instance", "instance"),
    ("form_name", "form name"),
    ("field", "field"),
    ("field_label", "field label"),
    ("value", "value"),
    ("reason_for_change", "reason for change"),
    ("action", "action"),
]

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.IntegerType() if name in ("group_id", "event_id", "arm_number", "instance") else T.StringType(),
        )
        for name, _ in EXPORT_COLUMNS
    ]
)
