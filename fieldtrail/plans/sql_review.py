"""The review query as SQL table functions, for users who only write SQL.

``register_review_functions`` adds nine temporary functions that take the same
arguments, by place or by name::

    SELECT * FROM audit_review(74, size => 25, viewer => 'jdoe', editor => 'asmith')
    SELECT * FROM audit_review_total(74, viewer => 'jdoe', editor => 'asmith')

Spark puts the arguments into the function's plan as constants, so a project, a
time range or a record reaches the log's scan, filters left out disappear, and
a page is a top-n of each task. Arguments are values, never SQL text.

``skip`` suits the first pages. To read on from any depth, pass the last row seen
as ``after``, in JSON; the time in it limits the scan, too::

    SELECT *, to_json(struct(*)) AS last FROM audit_review(74, size => 100)
    SELECT * FROM audit_review(74, size => 100, after => '{"ts":20240105101500, ...}')
"""

from __future__ import annotations

from fieldtrail.functions.text import ACCENTED, EQUALITY_COLLATION, UNACCENTED
from fieldtrail.operators.facets import NO_GROUP_ID, NO_GROUP_NAME
from fieldtrail.plans.sql_views import live_source, register_views
from fieldtrail.schemas import CHANGE_COLUMNS
from fieldtrail.sources.tables import Tables

# Only the project is required. Null or omitted filters restrict nothing; -1 as group or instance means none.
PARAMETERS = """project INT, skip BIGINT DEFAULT 0, size BIGINT DEFAULT 50, direction STRING DEFAULT 'desc',
    record STRING DEFAULT NULL, start BIGINT DEFAULT NULL, end BIGINT DEFAULT NULL, viewer STRING DEFAULT NULL,
    editor STRING DEFAULT NULL, event_id INT DEFAULT NULL, group_id INT DEFAULT NULL, arm_num INT DEFAULT NULL,
    instance INT DEFAULT NULL, action STRING DEFAULT NULL, reason STRING DEFAULT NULL, form STRING DEFAULT NULL,
    field STRING DEFAULT NULL, value STRING DEFAULT NULL, exclude STRING DEFAULT NULL,
    after STRING DEFAULT NULL"""


def register_scopes(tables: Tables, name: str) -> None:
    """A view of what each viewer sees of each usable project: ``project_id, viewer, anyone, sees_all, own_group``.

    The null viewer stands for no restriction. A project without access groups
    has that row alone, and it holds for anyone. Rights and groups are read from
    their files by each query, so a right granted or revoked counts at once.
    """
    projects, groups, rights = (live_source(tables, t, name) for t in ("projects", "access_groups", "user_rights"))
    tables.spark.sql(f"""CREATE OR REPLACE TEMPORARY VIEW {name} AS
        WITH usable AS (SELECT DISTINCT project_id FROM {projects} WHERE log_event_table <> ''),
             grouped AS (SELECT DISTINCT project_id FROM {groups})
        SELECT u.project_id, CAST(NULL AS STRING) AS viewer, g.project_id IS NULL AS anyone, true AS sees_all, CAST(NULL AS INT) AS own_group
        FROM usable u LEFT JOIN grouped g ON u.project_id = g.project_id
        UNION ALL
        SELECT r.project_id, r.username, false, min(r.group_id) IS NULL, CAST(min(r.group_id) AS INT)
        FROM {rights} r JOIN usable u ON r.project_id = u.project_id JOIN grouped g ON r.project_id = g.project_id
        GROUP BY r.project_id, r.username""")


def _folded(text: str) -> str:
    return f"translate(lower(regexp_replace({text}, r'\\p{{Mn}}+', '')), '{ACCENTED}', '{UNACCENTED}')"


def _contains(columns: list[str], argument: str) -> str:
    pattern = f"concat('%', replace({_folded(argument)}, r'\\', r'\\\\'), '%')"
    found = " OR ".join(f"coalesce({_folded(c)} LIKE {pattern}, false)" for c in columns)
    return f"(coalesce({argument}, '') = '' OR {found})"


def _equals(column: str, argument: str) -> str:
    return f"(coalesce({argument}, '') = '' OR collate({column}, '{EQUALITY_COLLATION}') = {argument})"


def _source(name: str, view: str, scopes: str) -> str:
    """Rows of a view in the record and time range that the viewer may see."""
    def bound(end: str) -> str:  # a time given to the minute means second 00
        return f"IF({name}.{end} < 1000000000000, {name}.{end} * 100, {name}.{end})"

    return f"""(SELECT v.* FROM {view} v
        JOIN (SELECT project_id, sees_all, own_group FROM {scopes}
              WHERE project_id = {name}.project AND (anyone OR viewer <=> {name}.viewer)) s ON v.project_id = s.project_id
        WHERE v.project_id = {name}.project AND (s.sees_all OR v.group_id = s.own_group)
          AND (coalesce({name}.record, '') = '' OR v.record_id = {name}.record)
          AND ({name}.start IS NULL OR v.ts >= {bound('start')}) AND ({name}.end IS NULL OR v.ts <= {bound('end')}))"""


def _filters(name: str) -> str:
    """The filters on changes, each true when its argument is left out."""
    return " AND ".join([
        f"({name}.event_id IS NULL OR event_id = {name}.event_id)",
        f"({name}.group_id IS NULL OR group_id <=> nullif({name}.group_id, -1))",
        f"({name}.arm_num IS NULL OR arm_num = {name}.arm_num)",
        f"({name}.instance IS NULL OR instance <=> nullif({name}.instance, -1))",
        _equals("log_user", f"{name}.editor"),
        _equals("description", f"{name}.action"),
        _equals("form_name", f"{name}.form"),
        _contains(["change_reason"], f"{name}.reason"),
        _contains(["field_name", "field_label"], f"{name}.field"),
        _contains(["value"], f"{name}.value"),
        f"(coalesce({name}.exclude, '') = '' OR NOT field_name RLIKE concat('(?iu)', {name}.exclude))",
    ])


def _follows(name: str, ascending: str, types: dict[str, str]) -> str:
    """Whether a change comes after the one given as ``after``, see ``paging.place``."""
    last = f"from_json({name}.after, '{', '.join(f'{c} {types[c]}' for c in CHANGE_COLUMNS)}')"

    def place(of: str) -> str:
        ts = f"IF({ascending}, {of}ts, coalesce(-{of}ts, {(1 << 63) - 1})) AS ts"
        return f"struct({', '.join([ts] + [f'{of}{c} AS {c}' for c in CHANGE_COLUMNS if c != 'ts'])})"

    time = f"coalesce({last}.ts, 0)"
    return f"""({name}.after IS NULL OR (ts IS NULL OR IF({ascending}, ts >= {time}, ts <= {time}))
        AND {place('')} > {place(f'{last}.')})"""


def _known_project(name: str, scopes: str, columns: int) -> str:
    """A query without rows that fails when the project has no usable log."""
    nulls = ", ".join(["NULL"] * columns)
    return f"""SELECT {nulls} FROM (SELECT count(*) AS known FROM {scopes} WHERE project_id = {name}.project)
        WHERE IF(known > 0, false, raise_error('no usable log shard for this project id'))"""


def register_review_functions(tables: Tables, prefix: str = "audit_") -> list[str]:
    """Register ``<prefix>review``, ``<prefix>review_total`` and one function for each of the seven choice lists.

    Also registers the views that they read (see ``sql_views``) and
    ``<prefix>scopes``. Returns the functions' names.
    """
    register_views(tables, prefix)
    scopes = f"{prefix}scopes"
    register_scopes(tables, scopes)
    tables.study_events.createOrReplaceTempView(f"{prefix}events")
    types = dict(tables.spark.table(f"{prefix}changes").dtypes)

    def register(name: str, columns: dict[str, str], body: str) -> str:
        returned = ", ".join(f"{c} {kind}" for c, kind in columns.items())
        tables.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({PARAMETERS}) RETURNS TABLE ({returned}) RETURN {body}")
        return name

    def changes(name: str) -> str:
        return f"{_source(name, f'{prefix}changes', scopes)} WHERE {_filters(name)}"

    def choices(facet: str, columns: list[str], order: str, source=changes) -> str:
        name, listed = f"{prefix}review_{facet}", ", ".join(columns)
        body = f"""SELECT {listed} FROM (SELECT DISTINCT {listed} FROM {source(name)}
            UNION ALL {_known_project(name, scopes, len(columns))}) ORDER BY {order}"""
        return register(name, {c: types[c] for c in columns}, body)

    def entries(name: str) -> str:
        return _source(name, f"{prefix}entries", scopes)

    def entry_groups(name: str) -> str:
        return f"""(SELECT coalesce(group_id, {NO_GROUP_ID}) AS group_id,
            IF(group_id IS NULL, '{NO_GROUP_NAME}', group_name) AS group_name FROM {entries(name)})"""

    def entry_events(name: str) -> str:
        return f"(SELECT e.event_id, k.descrip AS event_name FROM {entries(name)} e JOIN {prefix}events k ON e.event_id = k.event_id)"

    page, total, listed = f"{prefix}review", f"{prefix}review_total", ", ".join(CHANGE_COLUMNS)
    ascending = f"lower({page}.direction) <=> 'asc'"
    order = ", ".join([f"IF({ascending}, ts, NULL) ASC NULLS FIRST", f"IF({ascending}, NULL, ts) DESC NULLS LAST",
                       *(f"{c} ASC NULLS FIRST" for c in CHANGE_COLUMNS if c != "ts")])
    return [
        register(page, {c: types[c] for c in CHANGE_COLUMNS}, f"""SELECT {listed} FROM (
            SELECT {listed}, place FROM (SELECT {listed}, row_number() OVER (ORDER BY {order}) AS place FROM {changes(page)} AND {_follows(page, ascending, types)})
            WHERE place > coalesce({page}.skip, 0) AND place <= coalesce({page}.skip, 0) + coalesce({page}.size, 50)
            UNION ALL {_known_project(page, scopes, len(CHANGE_COLUMNS) + 1)}) ORDER BY place"""),
        register(total, {"total": "bigint"}, f"""SELECT count(*) FROM (SELECT ts FROM {changes(total)}
            UNION ALL {_known_project(total, scopes, 1)})"""),
        choices("editors", ["log_user"], "log_user", entries),
        choices("groups", ["group_id", "group_name"], f"group_id <> {NO_GROUP_ID}, group_name, group_id", entry_groups),
        choices("events", ["event_id", "event_name"], "event_id", entry_events),
        choices("forms", ["form_name"], "form_name"),
        choices("arms", ["arm_num", "arm_name"], "arm_num, arm_name"),
        choices("instances", ["instance"], "instance"),
        choices("actions", ["description"], "description"),
    ]
