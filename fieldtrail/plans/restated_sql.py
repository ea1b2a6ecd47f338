"""The registered jobs restated as plain SQL (DuckDB dialect) over the same input tables.

Tests run these with the input tables registered as views under their own
names and compare the answers with the Spark jobs. They reach the same
results by different means: statements are cut into tokens and terms are
read as ``name = item`` token triples, where the Spark plans scan with
possessive regular expressions; parameters are picked with correlated
subqueries; pages and numbering use window functions over a sort. Jobs whose
answer is an estimate (the approximate distinct counts) or a free layout
(the review page) have no restatement.

Every constant is a complete query; the shared parts are built once below.
"""

from __future__ import annotations


def _lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def _fill(template: str, **parts: str) -> str:
    for name, value in parts.items():
        template = template.replace(f"@{name}@", value)
    return template


# Statement tokens: a quoted literal, a lone quote, a word, or one other character.
TOKEN_RE = r"'(?:[^'\\]|\\.|'')*'|'|[A-Za-z0-9_]+|[^\s\w']"
# The INSERT shape: column list and VALUES body.
INSERT_RE = r"(?is)^insert\s+into\s+[^\s(]+\s*\(([^()']*)\)\s*values\s*\((.*)\)\s*;?\s*$"
# One VALUES item, and a body that is exactly a list of them.
ITEM_RE = r"'(?:[^'\\]|\\.|'')*'|[^\s,'()]+"
LIST_RE = r"(?s)\s*(?:" + ITEM_RE + r")(?:\s*,\s*(?:" + ITEM_RE + r"))*\s*"

CHANGE_COLS = (
    "ts, log_user, record_id, group_id, group_name, event_id, event_name, arm_num, arm_name, instance, "
    "form_name, field_name, field_label, value, change_reason, description, query_type, element_type"
)
CHANGE_LIST = [c.strip() for c in CHANGE_COLS.split(",")]
ENTRY_COLS = "ts, sql_log, log_user, description, change_reason, event_id, record_id, group_id, group_name"
ENTRY_LIST = [c.strip() for c in ENTRY_COLS.split(",")]


def _order(columns: list[str], descending: bool = True) -> str:
    first = "ts DESC NULLS LAST" if descending else "ts ASC NULLS FIRST"
    return ", ".join([first] + [f"{c} ASC NULLS FIRST" for c in columns if c != "ts"])


CHANGE_ORDER = _order(CHANGE_LIST)
ENTRY_ORDER = _order(ENTRY_LIST)

# The review setting: project, viewer, record, event, arm and form, picked from the tables.
SETTING = """
record_groups AS (
  SELECT DISTINCT project_id, record, TRY_CAST(trim(value) AS INTEGER) AS group_id
  FROM record_data
  WHERE field_name = '__GROUPID__'
    AND regexp_full_match(trim(value), '[+-]?[0-9]+')
    AND TRY_CAST(trim(value) AS INTEGER) IS NOT NULL
),
saves AS (
  SELECT project_id, count(*) AS n FROM audit_log WHERE object_type = 'redcap_data' GROUP BY project_id
),
setting_project AS (
  SELECT p.project_id AS pid
  FROM projects p
  LEFT JOIN (SELECT DISTINCT project_id FROM access_groups) g ON g.project_id = p.project_id
  LEFT JOIN saves s ON s.project_id = p.project_id
  WHERE p.log_event_table IS NOT NULL AND p.log_event_table <> ''
  ORDER BY (g.project_id IS NOT NULL) DESC, coalesce(s.n, 0) DESC, p.project_id ASC
  LIMIT 1
),
setting AS (
  SELECT
    sp.pid,
    (SELECT u.username FROM user_rights u
       LEFT JOIN (SELECT group_id, count(DISTINCT record) AS n FROM record_groups
                  WHERE project_id = sp.pid GROUP BY group_id) g ON g.group_id = u.group_id
       WHERE u.project_id = sp.pid
         AND u.group_id IN (SELECT a.group_id FROM access_groups a WHERE a.project_id = sp.pid)
       ORDER BY coalesce(g.n, 0) DESC, u.username ASC LIMIT 1) AS viewer,
    (SELECT l.pk FROM audit_log l
       WHERE l.project_id = sp.pid AND l.object_type = 'redcap_data' AND l.pk IS NOT NULL
       GROUP BY l.pk ORDER BY count(*) DESC, l.pk ASC LIMIT 1) AS rec,
    (SELECT min(e.event_id) FROM study_events e
       WHERE e.arm_id IN (SELECT r.arm_id FROM arms r WHERE r.project_id = sp.pid)) AS ev,
    (SELECT max(r.arm_num) FROM arms r WHERE r.project_id = sp.pid) AS armn,
    (SELECT min(f.form_name) FROM field_meta f WHERE f.project_id = sp.pid) AS form
  FROM setting_project sp
)"""

# Per-project entries (stage one) for the review project, with or without its viewer.
PROJECT_ENTRIES = """
ctx AS (
  SELECT s.pid, @VIEWER@ AS viewer,
    EXISTS (SELECT 1 FROM access_groups a WHERE a.project_id = s.pid) AS uses_groups,
    (SELECT count(*) FROM user_rights u WHERE u.project_id = s.pid AND u.username = @VIEWER@) AS n_rights,
    (SELECT min(u.group_id) FROM user_rights u WHERE u.project_id = s.pid AND u.username = @VIEWER@) AS vgroup
  FROM setting s
),
entries AS (
  SELECT a.project_id, a.ts, a.sql_log, a."user" AS log_user, a.description, a.change_reason, a.event_id,
    a.pk AS record_id,
    CASE WHEN c.uses_groups THEN rg.group_id END AS group_id,
    CASE WHEN c.uses_groups THEN ag.group_name END AS group_name
  FROM audit_log a
  JOIN ctx c ON a.project_id = c.pid
  LEFT JOIN record_groups rg ON c.uses_groups AND rg.project_id = c.pid AND rg.record = a.pk
  LEFT JOIN access_groups ag ON ag.project_id = c.pid AND ag.group_id = rg.group_id
  WHERE a.object_type = 'redcap_data' AND a.sql_log IS NOT NULL @ENTRY_FILTER@
    AND (NOT c.uses_groups OR c.viewer IS NULL
         OR (c.n_rights > 0 AND (c.vgroup IS NULL OR rg.group_id = c.vgroup)))
)"""

# Entries of every project with a usable shard, unrestricted.
ALL_ENTRIES = """
usable AS (
  SELECT project_id FROM projects WHERE log_event_table IS NOT NULL AND log_event_table <> ''
),
grouped AS (SELECT DISTINCT project_id FROM access_groups),
entries AS (
  SELECT a.project_id, a.ts, a.sql_log, a."user" AS log_user, a.description, a.change_reason, a.event_id,
    a.pk AS record_id,
    CASE WHEN g.project_id IS NOT NULL THEN rg.group_id END AS group_id,
    ag.group_name
  FROM audit_log a
  LEFT JOIN grouped g ON g.project_id = a.project_id
  LEFT JOIN record_groups rg ON rg.project_id = a.project_id AND rg.record = a.pk
  LEFT JOIN access_groups ag ON g.project_id IS NOT NULL AND ag.project_id = a.project_id
    AND ag.group_id = rg.group_id
  WHERE a.object_type = 'redcap_data' AND a.sql_log IS NOT NULL
    AND a.project_id IN (SELECT project_id FROM usable)
)"""

_VALID_ITEM = "(starts_with(@X@, '''') AND len(@X@) >= 2) OR regexp_full_match(@X@, '[A-Za-z0-9_]+')"
_UNQUOTE = (
    "CASE WHEN starts_with(@X@, '''') AND len(@X@) >= 2 THEN @X@[2:len(@X@) - 1] "
    "WHEN upper(@X@) = 'NULL' THEN NULL ELSE @X@ END"
)


def _term_position(name: str) -> str:
    valid = _VALID_ITEM.replace("@X@", "toks[i + 2]")
    return (
        "list_filter(range(1, len(toks) - 1), lambda i: lower(toks[i]) = " + _lit(name)
        + " AND (toks[i + 1] = '=' OR lower(toks[i + 1]) = 'is') AND (" + valid + "))[1]"
    )


def _insert_item(name: str) -> str:
    pos = "coalesce(list_position(inames, " + _lit(name) + "), 0)"
    return f"CASE WHEN iok AND len(inames) = len(iitems) AND {pos} > 0 THEN iitems[{pos}] END"


def _parse_chain(prefix: str, source: str) -> str:
    """CTEs ``<prefix>_cls`` (classified lines) and ``<prefix>_fc`` (parsed lines) over ``source``."""
    unquote_f = _UNQUOTE.replace("@X@", "f_item")
    unquote_v = _UNQUOTE.replace("@X@", "v_item")
    unquote_i = _UNQUOTE.replace("@X@", "i_item")
    return _fill(
        """
@P@_lines AS (
  SELECT * EXCLUDE (parts), unnest(generate_series(1, len(parts))) AS line_no, unnest(parts) AS statement
  FROM (SELECT *, string_split(sql_log, chr(10)) AS parts FROM @SOURCE@)
),
@P@_cls AS (
  SELECT *, left(statement, 6) AS query_type, upper(left(statement, 6)) AS verb
  FROM @P@_lines WHERE upper(left(statement, 6)) IN ('INSERT', 'UPDATE', 'DELETE')
),
@P@_tok AS (
  SELECT *,
    regexp_extract_all(statement, @TOKEN@) AS toks,
    regexp_extract(statement, @INSERT@, 1) AS icols,
    regexp_extract(statement, @INSERT@, 2) AS ibody
  FROM @P@_cls
),
@P@_pos AS (
  SELECT *,
    @TFIELD@ AS t_field,
    @TVALUE@ AS t_value,
    @TINST@ AS t_inst,
    list_transform(string_split(icols, ','), lambda c: lower(trim(c))) AS inames,
    regexp_extract_all(ibody, @ITEM@) AS iitems,
    icols <> '' AND regexp_full_match(ibody, @LIST@) AS iok
  FROM @P@_tok
),
@P@_raw AS (
  SELECT *,
    CASE WHEN verb = 'INSERT' THEN @IFIELD@ ELSE toks[t_field + 2] END AS f_item,
    CASE WHEN verb = 'INSERT' THEN @IVALUE@ ELSE toks[t_value + 2] END AS v_item,
    CASE WHEN verb = 'INSERT' THEN @IINST@ ELSE toks[t_inst + 2] END AS i_item
  FROM @P@_pos
),
@P@_fc AS (
  SELECT * EXCLUDE (toks, icols, ibody, t_field, t_value, t_inst, inames, iitems, iok, f_item, v_item, i_item),
    CASE WHEN verb = 'UPDATE' AND v_item IS NULL THEN NULL ELSE @UQF@ END AS field_name,
    CASE WHEN verb = 'DELETE' THEN '' ELSE @UQV@ END AS value,
    coalesce(CASE WHEN regexp_full_match(@UQI@, '\\s*[+-]?[0-9]+\\s*')
                  THEN TRY_CAST(trim(@UQI@) AS INTEGER) END, 1) AS instance
  FROM @P@_raw
)""",
        P=prefix,
        SOURCE=source,
        TOKEN=_lit(TOKEN_RE),
        INSERT=_lit(INSERT_RE),
        ITEM=_lit(ITEM_RE),
        LIST=_lit(LIST_RE),
        TFIELD=_term_position("field_name"),
        TVALUE=_term_position("value"),
        TINST=_term_position("instance"),
        IFIELD=_insert_item("field_name"),
        IVALUE=_insert_item("value"),
        IINST=_insert_item("instance"),
        UQF=unquote_f,
        UQV=unquote_v,
        UQI=unquote_i,
    )


# Field changes (stage two, all entries) to the change table (stage three).
CHANGE_STEPS = (
    _parse_chain("e", "entries")
    + """,
changes AS (
  SELECT DISTINCT project_id, ts, log_user, record_id, group_id, group_name, event_id, instance, field_name,
    value, change_reason, description, query_type
  FROM e_fc WHERE field_name IS NOT NULL AND field_name <> '' AND field_name <> 'record_id'
),
dict AS (SELECT DISTINCT project_id, field_name, form_name, element_label, element_type FROM field_meta),
ev AS (SELECT DISTINCT event_id, arm_id, descrip FROM study_events),
am AS (SELECT DISTINCT arm_id, arm_num, arm_name FROM arms),
ct AS (
  SELECT c.project_id, c.ts, c.log_user, c.record_id, c.group_id, c.group_name, c.event_id,
    e.descrip AS event_name, a.arm_num, a.arm_name, c.instance, f.form_name, c.field_name,
    f.element_label AS field_label, c.value, c.change_reason, c.description, c.query_type, f.element_type
  FROM changes c
  JOIN dict f ON f.project_id = c.project_id AND f.field_name = c.field_name
  JOIN ev e ON e.event_id = c.event_id
  JOIN am a ON a.arm_id = e.arm_id
)"""
)


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


def _project(viewer: bool, entry_filter: str = "") -> str:
    return _fill(PROJECT_ENTRIES, VIEWER="s.viewer" if viewer else "CAST(NULL AS VARCHAR)", ENTRY_FILTER=entry_filter)


REVIEW_TIME = " AND a.ts >= 20240101000000 AND a.ts <= 20241231235959"
RECORD_FILTER = " AND a.pk = (SELECT rec FROM setting)"
HOUSEKEEPING = "NOT regexp_matches(field_name, '(?i)_monstat$|_crfver$')"

VIEWER_CHANGES = _with(SETTING, _project(True), CHANGE_STEPS)
OPEN_CHANGES = _with(SETTING, _project(False), CHANGE_STEPS)
REVIEW_CHANGES = _with(SETTING, _project(True, REVIEW_TIME), CHANGE_STEPS)
ALL_CHANGES = _with(SETTING, ALL_ENTRIES, CHANGE_STEPS)

# The review's filtered rows as a CTE named ``rows``.
REVIEW_ROWS = REVIEW_CHANGES + f",\nreview AS (SELECT {CHANGE_COLS} FROM ct WHERE {HOUSEKEEPING})\n"

CHANGE_TABLE_SQL = VIEWER_CHANGES + f"\nSELECT {CHANGE_COLS} FROM ct"
OPEN_CHANGE_TABLE = OPEN_CHANGES + f"\nSELECT {CHANGE_COLS} FROM ct"

AUDIT_QUERY_SQL = REVIEW_ROWS + f"SELECT * FROM review ORDER BY {CHANGE_ORDER} LIMIT 25 OFFSET 25"

RECENT_VISIBLE_CHANGES_SQL = (
    _with(SETTING, _project(True, " AND a.ts >= 20240101000000"), CHANGE_STEPS)
    + f"\nSELECT {CHANGE_COLS} FROM ct WHERE {HOUSEKEEPING}"
)

VISIBLE_ENTRIES_SQL = _with(SETTING, _project(True)) + f"\nSELECT DISTINCT {ENTRY_COLS} FROM entries"

FIELD_CHANGES_SQL = (
    _with(SETTING, _project(True), f"\nuniq AS (SELECT DISTINCT {ENTRY_COLS} FROM entries)", _parse_chain("u", "uniq"))
    + "\nSELECT ts, log_user, record_id, group_id, group_name, event_id, description, change_reason, line_no,"
    " query_type, field_name, instance, value"
    " FROM u_fc WHERE field_name IS NOT NULL AND field_name <> '' AND field_name <> 'record_id'"
)

DROPPED_CHANGES_SQL = (
    _with(SETTING, _project(True), f"\nuniq AS (SELECT DISTINCT {ENTRY_COLS} FROM entries)", _parse_chain("u", "uniq"))
    + """,
fc AS (SELECT * FROM u_fc WHERE field_name IS NOT NULL AND field_name <> '' AND field_name <> 'record_id'),
known AS (SELECT DISTINCT field_name FROM field_meta WHERE project_id = (SELECT pid FROM setting)),
ev AS (SELECT DISTINCT event_id, arm_id FROM study_events),
am AS (SELECT DISTINCT arm_id FROM arms),
why AS (
  SELECT fc.*,
    CASE WHEN k.field_name IS NULL THEN 'unknown_field'
         WHEN e.arm_id IS NULL THEN 'unknown_event'
         WHEN a.arm_id IS NULL THEN 'unknown_arm' END AS reason
  FROM fc
  LEFT JOIN known k ON k.field_name = fc.field_name
  LEFT JOIN ev e ON e.event_id = fc.event_id
  LEFT JOIN am a ON a.arm_id = e.arm_id
)
SELECT ts, log_user, record_id, event_id, line_no, field_name, instance, value, reason
FROM why WHERE reason IS NOT NULL"""
)

# Per-log-row extraction: one row per distinct log row of a data save.
_LOG_ROWS = "\nlogrows AS (SELECT DISTINCT * FROM audit_log WHERE object_type = 'redcap_data' AND sql_log IS NOT NULL)"
LOG_PARSE = _with(_LOG_ROWS, _parse_chain("l", "logrows"))

STATEMENT_LINES_SQL = (
    _with(_LOG_ROWS, _parse_chain("l", "logrows")) + "\nSELECT log_id, project_id, line_no, statement FROM l_lines"
)
CLASSIFY_STATEMENTS_SQL = LOG_PARSE + "\nSELECT log_id, line_no, query_type, verb FROM l_cls"


def _extracted(verb: str) -> str:
    return (
        LOG_PARSE
        + "\nSELECT log_id, line_no, field_name, value, instance FROM l_fc"
        + f" WHERE verb = {_lit(verb)} AND field_name IS NOT NULL AND field_name <> ''"
    )


EXTRACT_INSERTS_SQL = _extracted("INSERT")
EXTRACT_UPDATES_SQL = _extracted("UPDATE")
EXTRACT_DELETES_SQL = _extracted("DELETE")

UNPARSED_STATEMENTS_SQL = (
    LOG_PARSE
    + "\nSELECT log_id, project_id, line_no, verb, statement FROM l_fc WHERE field_name IS NULL OR field_name = ''"
)

CHANGE_STREAM_SQL = (
    LOG_PARSE
    + """
SELECT project_id, log_id, ts, "user" AS log_user, pk AS record_id, event_id, description, change_reason,
  line_no, query_type, field_name, instance, value
FROM l_fc WHERE field_name IS NOT NULL AND field_name <> '' AND field_name <> 'record_id'"""
)

DATA_ENTRIES_SQL = "SELECT * FROM audit_log WHERE object_type = 'redcap_data' AND sql_log IS NOT NULL"

INGEST_AUDIT_LOG_SQL = """
WITH uniq AS (SELECT DISTINCT * FROM audit_log),
timed AS (
  SELECT *, try_strptime(lpad(CAST(ts AS VARCHAR), 14, '0'), '%Y%m%d%H%M%S') AS ts_time
  FROM uniq WHERE ts BETWEEN 10000101000000 AND 99991231235959
)
SELECT log_id, project_id, ts, "user", object_type, sql_log, pk, event_id, description, change_reason, ts_time
FROM timed
WHERE ts_time IS NOT NULL AND project_id IN (SELECT project_id FROM projects)"""

BUILD_CHANGE_TABLE_SQL = ALL_CHANGES + f"\nSELECT project_id, {CHANGE_COLS} FROM ct"

SCAN_PROJECT_LOG_SQL = "SELECT * FROM audit_log WHERE project_id = (SELECT pid FROM (" + _with(SETTING) + " SELECT pid FROM setting))"

RECORD_GROUPS_SQL = _with(SETTING) + "\nSELECT record, group_id FROM record_groups WHERE project_id = (SELECT pid FROM setting)"


def _open_filter(where: str) -> str:
    return OPEN_CHANGES + f"\nSELECT {CHANGE_COLS} FROM ct WHERE {where}"


CHANGES_BY_RECORD_SQL = (
    _with(SETTING, _project(False, RECORD_FILTER), CHANGE_STEPS) + f"\nSELECT {CHANGE_COLS} FROM ct"
)
CHANGES_IN_TIME_RANGE_SQL = _open_filter("ts >= 20240301000000 AND ts <= 20240331153000")
CHANGES_RECENT_PERIOD_SQL = _open_filter("ts >= 20241130120000")
VISIBLE_TO_VIEWER_SQL = CHANGE_TABLE_SQL
EXCLUDE_FIELDS_SQL = _open_filter(HOUSEKEEPING)
CHANGES_BY_EVENT_SQL = _open_filter("event_id = (SELECT ev FROM setting)")
CHANGES_BY_GROUP_SQL = _open_filter("group_id IS NULL")
CHANGES_BY_ARM_SQL = _open_filter("arm_num = (SELECT armn FROM setting)")


def _folded_equals(column: str, text: str) -> str:
    return f"strip_accents(lower(rtrim({column}))) = strip_accents(lower(rtrim({_lit(text)})))"


def _folded_like(column: str, text: str) -> str:
    pattern = "%" + text.lower().replace("\\", "\\\\") + "%"
    return f"strip_accents(lower({column})) LIKE strip_accents({_lit(pattern)}) ESCAPE '\\'"


CHANGES_BY_ACTION_SQL = _open_filter(_folded_equals("description", "update record "))
SEARCH_REASON_SQL = _open_filter(_folded_like("change_reason", "verified"))
CHANGES_BY_EDITOR_SQL = _open_filter(_folded_equals("log_user", "svc_import"))
CHANGES_BY_FORM_SQL = _open_filter(
    "strip_accents(lower(rtrim(form_name))) = strip_accents(lower(rtrim((SELECT form FROM setting))))"
)
CHANGES_BY_INSTANCE_SQL = _open_filter("instance = 1")
SEARCH_FIELD_SQL = _open_filter(
    "(" + _folded_like("field_name", "status") + " OR coalesce(" + _folded_like("field_label", "status") + ", false))"
)
SEARCH_VALUE_SQL = _open_filter(_folded_like("value", "o\\'"))

_DISPLAY_VALUE = (
    "CASE WHEN element_type = 'checkbox' AND upper(query_type) = 'INSERT' "
    "THEN 'item[' || coalesce(value, '') || '] checked' "
    "WHEN element_type = 'checkbox' AND upper(query_type) = 'DELETE' "
    "THEN 'item[' || coalesce(value, '') || '] unchecked' ELSE coalesce(value, '') END"
)
_TS_TIME = "try_strptime(CAST(ts AS VARCHAR), '%Y%m%d%H%M%S')"
_EXPORT_COLUMNS = (
    f"CASE WHEN ts IS NULL THEN '' ELSE strftime({_TS_TIME}, '%Y-%m-%d %H:%M:%S') END AS timestamp, "
    "log_user AS user_name, record_id AS record, group_id, group_name, event_id, event_name, "
    "arm_num AS arm_number, arm_name, instance, form_name, field_name AS field, field_label, "
    f"{_DISPLAY_VALUE} AS value, change_reason AS reason_for_change, description AS action"
)

EXPORT_VIEW_SQL = VIEWER_CHANGES + f"\nSELECT {_EXPORT_COLUMNS} FROM ct"
EXPORT_CURRENT_PAGE_CSV_SQL = (
    REVIEW_ROWS + f"SELECT {_EXPORT_COLUMNS} FROM (SELECT * FROM review ORDER BY {CHANGE_ORDER} LIMIT 25 OFFSET 25)"
)
EXPORT_ALL_PAGES_CSV_SQL = REVIEW_ROWS + f"SELECT {_EXPORT_COLUMNS} FROM review"
EXPORT_EVERYTHING_CSV_SQL = VIEWER_CHANGES + f"\nSELECT {_EXPORT_COLUMNS} FROM ct WHERE {HOUSEKEEPING}"

DESCRIBE_VALUES_SQL = OPEN_CHANGES + f"\nSELECT {CHANGE_COLS}, {_DISPLAY_VALUE} AS display_value FROM ct"
LABEL_DIMENSIONS_SQL = (
    OPEN_CHANGES
    + f"""
SELECT {CHANGE_COLS},
  CASE WHEN group_id IS NULL THEN '' ELSE coalesce(group_name, '') || ' [' || group_id || ']' END AS group_display,
  CASE WHEN event_id IS NULL THEN '' ELSE coalesce(event_name, '') || ' [' || event_id || ']' END AS event_display,
  CASE WHEN arm_num IS NULL THEN '' ELSE coalesce(arm_name, '') || ' [' || arm_num || ']' END AS arm_display,
  CASE WHEN field_label IS NULL OR field_label = '' THEN '' ELSE field_name || ' [' || field_label || ']' END
    AS field_display
FROM ct"""
)
FORMAT_TIMES_SQL = (
    OPEN_CHANGES
    + f"""
SELECT {CHANGE_COLS},
  strftime({_TS_TIME}, '%d-%m-%Y %H:%M')
    || CASE WHEN hour({_TS_TIME}) < 12 THEN ' am' ELSE ' pm' END AS ts_text
FROM ct"""
)
LINK_CHANGES_SQL = (
    OPEN_CHANGES
    + f"""
SELECT {CHANGE_COLS},
  '/app/DataEntry/index.php?pid=' || (SELECT pid FROM setting) || '&id=' || coalesce(record_id, '')
    || '&event_id=' || coalesce(CAST(event_id AS VARCHAR), '') || '&page=' || coalesce(form_name, '')
    || CASE WHEN instance IS NULL THEN '' ELSE '&instance=' || instance END
    || '&fldfocus=' || coalesce(field_name, '') || '#' || coalesce(field_name, '') || '-tr' AS url
FROM ct"""
)

# Backslash escapes: octal, hex, any escaped character, a lone backslash, or ordinary text.
_ESCAPE_TOKEN = r"(?s)\\[0-7]{1,3}|\\x[0-9A-Fa-f]{1,2}|\\.|\\|[^\\]+"
_DECODE_TOKEN = (
    "CASE WHEN t = '\\n' THEN chr(10) WHEN t = '\\r' THEN chr(13) WHEN t = '\\t' THEN chr(9) "
    "WHEN t = '\\v' THEN chr(11) WHEN t = '\\f' THEN chr(12) WHEN t = '\\a' THEN chr(7) "
    "WHEN t = '\\b' THEN chr(8) "
    "WHEN regexp_matches(t, '^\\\\[0-7]') THEN chr(CAST(list_sum(list_transform(range(1, len(t)), "
    "lambda k: (ascii(t[k + 1]) - 48) * pow(8, len(t) - 1 - k))) AS INTEGER) % 256) "
    "WHEN regexp_matches(t, '^\\\\x[0-9A-Fa-f]') THEN chr(CAST(('0x' || t[3:]) AS INTEGER)) "
    "WHEN starts_with(t, '\\') AND len(t) = 2 THEN t[2:2] ELSE t END"
)
DECODE_VALUES_SQL = (
    OPEN_CHANGES
    + f"""
SELECT {CHANGE_COLS},
  CASE WHEN value IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(value, {_lit(_ESCAPE_TOKEN)}),
    lambda t: {_DECODE_TOKEN}), '') END AS decoded_value
FROM ct"""
)

CHANGE_COUNT_SQL = REVIEW_ROWS + "SELECT count(*) AS total FROM review"
REVIEW_ENTRIES = _with(SETTING, _project(True, REVIEW_TIME))
FACET_EDITORS_SQL = REVIEW_ENTRIES + "\nSELECT DISTINCT log_user FROM entries"
FACET_GROUPS_SQL = (
    REVIEW_ENTRIES
    + "\nSELECT DISTINCT coalesce(group_id, -1) AS group_id,"
    " CASE WHEN group_id IS NULL THEN '-- no group --' ELSE group_name END AS group_name FROM entries"
)
FACET_EVENTS_SQL = (
    REVIEW_ENTRIES
    + "\nSELECT DISTINCT e.event_id, s.descrip AS event_name FROM entries e"
    " JOIN (SELECT DISTINCT event_id, descrip FROM study_events) s ON s.event_id = e.event_id"
)
FACET_FORMS_SQL = REVIEW_ROWS + "SELECT DISTINCT form_name FROM review"
FACET_ARMS_SQL = REVIEW_ROWS + "SELECT DISTINCT arm_num, arm_name FROM review"
FACET_INSTANCES_SQL = REVIEW_ROWS + "SELECT DISTINCT instance FROM review"
FACET_ACTIONS_SQL = REVIEW_ROWS + "SELECT DISTINCT description FROM review"
PAGE_SUMMARY_SQL = (
    REVIEW_ROWS
    + """SELECT total, CAST(ceil(total / 25) AS BIGINT) AS page_count,
  CASE WHEN total > 25 THEN 26 ELSE 0 END AS first_row,
  CASE WHEN total > 25 THEN least(50, total) ELSE 0 END AS last_row
FROM (SELECT count(*) AS total FROM review)"""
)
PAGE_WALK_SQL = (
    REVIEW_ROWS
    + f"SELECT *, (row_number() OVER (ORDER BY {CHANGE_ORDER}) - 1) // 25 AS page_no FROM review"
)
ORDERED_CHANGES_SQL = OPEN_CHANGES + f"\nSELECT {CHANGE_COLS}, row_number() OVER (ORDER BY {CHANGE_ORDER}) AS seq FROM ct"
CHANGE_PAGE_SQL = OPEN_CHANGES + f"\nSELECT {CHANGE_COLS} FROM ct ORDER BY {CHANGE_ORDER} LIMIT 25 OFFSET 25"
TOP_ENTRIES_SQL = (
    _with(SETTING, _project(True))
    + f"\nSELECT * FROM (SELECT DISTINCT {ENTRY_COLS} FROM entries) ORDER BY {ENTRY_ORDER} LIMIT 500"
)

MEMBERSHIPS_SQL = """
SELECT DISTINCT project_id, group_id, username FROM (
  SELECT project_id, group_id, username FROM group_users
  UNION ALL SELECT project_id, group_id, username FROM user_rights)"""
USER_GROUPS_SQL = (
    _with(SETTING)
    + f"""
SELECT DISTINCT m.project_id, m.group_id, g.group_name, m.username
FROM ({MEMBERSHIPS_SQL}) m
JOIN access_groups g ON g.project_id = m.project_id AND g.group_id = m.group_id
WHERE m.project_id = (SELECT pid FROM setting)"""
)

GROUP_COUNTS_SQL = """
SELECT p.project_id, count(g.group_id) AS group_count, count(g.group_id) > 0 AS uses_groups
FROM projects p LEFT JOIN access_groups g ON g.project_id = p.project_id
GROUP BY p.project_id"""
ARM_COUNTS_SQL = """
SELECT p.project_id, count(a.arm_id) AS arm_count, count(a.arm_id) = 1 AS single_arm
FROM projects p LEFT JOIN arms a ON a.project_id = p.project_id
GROUP BY p.project_id"""
LOGGED_EVENT_COUNTS_SQL = """
SELECT p.project_id, coalesce(n, 0) AS logged_event_count, coalesce(n, 0) = 1 AS single_event
FROM projects p LEFT JOIN (
  SELECT project_id, count(DISTINCT event_id) AS n FROM audit_log
  WHERE event_id IN (SELECT event_id FROM study_events) GROUP BY project_id
) c ON c.project_id = p.project_id"""
PROJECT_PROFILE_SQL = f"""
SELECT g.project_id, g.group_count, g.uses_groups, e.logged_event_count, e.single_event,
  a.arm_count, a.single_arm, coalesce(p.require_change_reason = 1, false) AS uses_change_reason
FROM ({GROUP_COUNTS_SQL}) g
JOIN ({LOGGED_EVENT_COUNTS_SQL}) e ON e.project_id = g.project_id
JOIN ({ARM_COUNTS_SQL}) a ON a.project_id = g.project_id
JOIN projects p ON p.project_id = g.project_id"""

VISIBLE_CHANGE_COUNTS_SQL = (
    ALL_CHANGES
    + """,
users AS (
  SELECT DISTINCT u.project_id, u.username, u.group_id FROM user_rights u
  WHERE u.project_id IN (SELECT project_id FROM usable)
)
SELECT u.project_id, u.username,
  CASE WHEN u.project_id NOT IN (SELECT project_id FROM grouped) OR u.group_id IS NULL
       THEN (SELECT count(*) FROM ct WHERE ct.project_id = u.project_id)
       ELSE (SELECT count(*) FROM ct WHERE ct.project_id = u.project_id AND ct.group_id = u.group_id) END
    AS visible_changes
FROM users u"""
)

MISSING_REASONS_SQL = (
    ALL_CHANGES
    + f"""
SELECT project_id, {CHANGE_COLS} FROM ct
WHERE project_id IN (SELECT project_id FROM projects WHERE require_change_reason = 1)
  AND NOT starts_with(lower(ltrim(description)), 'create')
  AND (change_reason IS NULL OR regexp_full_match(change_reason, '\\s*'))"""
)

SAME_SECOND_DUPLICATES_SQL = (
    _with(
        SETTING,
        ALL_ENTRIES,
        f"\nuniq AS (SELECT DISTINCT project_id, {ENTRY_COLS} FROM entries)",
        _parse_chain("u", "uniq"),
    )
    + """,
fc AS (SELECT * FROM u_fc WHERE field_name IS NOT NULL AND field_name <> '' AND field_name <> 'record_id'),
passed AS (
  SELECT fc.project_id FROM fc
  JOIN (SELECT DISTINCT project_id, field_name FROM field_meta) f
    ON f.project_id = fc.project_id AND f.field_name = fc.field_name
  JOIN (SELECT DISTINCT event_id, arm_id FROM study_events) e ON e.event_id = fc.event_id
  JOIN (SELECT DISTINCT arm_id FROM arms) a ON a.arm_id = e.arm_id
),
""" + CHANGE_STEPS.strip() + """
SELECT p.project_id, coalesce(x.n, 0) AS extracted, coalesce(k.n, 0) AS kept,
  coalesce(x.n, 0) - coalesce(k.n, 0) AS collapsed
FROM (SELECT DISTINCT project_id FROM fc) p
LEFT JOIN (SELECT project_id, count(*) AS n FROM passed GROUP BY project_id) x ON x.project_id = p.project_id
LEFT JOIN (SELECT project_id, count(*) AS n FROM ct GROUP BY project_id) k ON k.project_id = p.project_id"""
)

RECORD_GROUP_CONFLICTS_SQL = (
    _with(SETTING)
    + """
SELECT project_id, record, list_sort(list(DISTINCT group_id)) AS group_ids
FROM record_groups GROUP BY project_id, record HAVING count(DISTINCT group_id) >= 2"""
)

EDITOR_ACTIVITY_BY_FORM_SQL = (
    ALL_CHANGES
    + """
SELECT project_id, log_user, form_name,
  substr(CAST(ts AS VARCHAR), 1, 4) || '-' || substr(CAST(ts AS VARCHAR), 5, 2) AS month,
  count(*) AS changes, count(DISTINCT record_id) AS records
FROM ct WHERE ts IS NOT NULL
GROUP BY project_id, log_user, form_name, month"""
)

FIELD_CHANGE_HISTORY_SQL = (
    _with(SETTING, _project(False, RECORD_FILTER), CHANGE_STEPS)
    + """,
top_field AS (
  SELECT field_name FROM ct WHERE record_id = (SELECT rec FROM setting)
  GROUP BY field_name ORDER BY count(*) DESC, field_name ASC LIMIT 1
)
SELECT ts, log_user, description, change_reason, query_type, instance, value
FROM ct WHERE record_id = (SELECT rec FROM setting) AND field_name = (SELECT field_name FROM top_field)"""
)
