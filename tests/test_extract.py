"""Statement extraction checked against a brute-force parser written for the tests."""

import re
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldtrail.functions.text import decode_escapes, escape_text
from fieldtrail.operators.access import all_entries
from fieldtrail.operators.extract import classify, explode_lines, extract_changes, unparsed_statements, with_parts
from tests.conftest import log_row, make_tables

WORD = set(string.ascii_letters + string.digits + "_")


def tokens(text):
    """Literals, words and single other characters, read one character at a time."""
    out, i = [], 0
    while i < len(text):
        c = text[i]
        if c.isspace():
            i += 1
        elif c == "'":
            j, closed = i + 1, False
            while j < len(text):
                if text[j] == "\\" and j + 1 < len(text):
                    j += 2
                elif text[j] == "'" and j + 1 < len(text) and text[j + 1] == "'":
                    j += 2
                elif text[j] == "'":
                    closed = True
                    break
                else:
                    j += 1
            if closed:
                out.append(text[i : j + 1])
                i = j + 1
            else:
                out.append("'")
                i += 1
        elif c in WORD:
            j = i
            while j < len(text) and text[j] in WORD:
                j += 1
            out.append(text[i:j])
            i = j
        else:
            out.append(c)
            i += 1
    return out


def is_item(tok):
    return (tok.startswith("'") and len(tok) >= 2) or all(ch in WORD for ch in tok)


def unquote(tok):
    if tok is None:
        return None
    if tok.startswith("'") and len(tok) >= 2:
        return tok[1:-1]
    return None if tok.upper() == "NULL" else tok


def instance_of(tok):
    text = unquote(tok)
    if text is not None and text.strip().lstrip("+-").isdigit() and len(text.strip().lstrip("+-")) <= 9:
        return int(text.strip())
    return 1


def brute_force(statement):
    """(field_name, value, instance) of one line, or None when unreadable."""
    verb = statement[:6].upper()
    toks = tokens(statement)
    if verb == "INSERT":
        if len(toks) < 4 or toks[0].upper() != "INSERT" or toks[1].upper() != "INTO" or toks[3] != "(":
            return None
        close = toks.index(")") if ")" in toks else -1
        if close < 0 or close + 2 >= len(toks) or toks[close + 1].upper() != "VALUES" or toks[close + 2] != "(":
            return None
        names = [t.lower() for t in toks[4:close] if t != ","]
        body = toks[close + 3 :]
        if body and body[-1] == ";":
            body = body[:-1]
        if not body or body[-1] != ")":
            return None
        body = body[:-1]
        items = body[0::2]
        if any(t != "," for t in body[1::2]) or not all(is_item(t) for t in items) or len(items) != len(names):
            return None
        if "field_name" not in names:
            return None
        row = dict(zip(names, items)) if len(set(names)) == len(names) else {n: items[names.index(n)] for n in names}
        field = unquote(row["field_name"])
        return field, unquote(row.get("value")), instance_of(row.get("instance"))
    terms = {}
    i = 0
    while i + 2 < len(toks):
        name, op, item = toks[i], toks[i + 1], toks[i + 2]
        if all(ch in WORD for ch in name) and (op == "=" or op.lower() == "is") and is_item(item):
            terms.setdefault(name.lower(), item)
            i += 3
        else:
            i += 1
    if "field_name" not in terms:
        return None
    if verb == "UPDATE" and "value" not in terms:
        return None
    value = "" if verb == "DELETE" else unquote(terms["value"])
    return unquote(terms["field_name"]), value, instance_of(terms.get("instance"))


KEY = "project_id = 1 AND record = '1' AND event_id = 10"
INS = "INSERT INTO d (project_id, event_id, record, field_name, value, instance) VALUES (1, 10, '1', {f}, {v}, {i})"

# Edge-case statements; every value and name is made up for the tests.
EDGE_STATEMENTS = [
    INS.format(f="'name'", v="'O\\'Brien'", i="NULL"),
    INS.format(f="'name'", v="'O''Brien'", i="NULL") + ";",
    INS.format(f="'name'", v="'ends with quote\\''", i="'2'"),
    INS.format(f="'name'", v="'trailing backslash\\\\'", i="NULL"),
    INS.format(f="'name'", v="'a, b AND field_name = \\'x\\''", i="NULL"),
    INS.format(f="'name'", v="''", i="NULL"),
    INS.format(f="'name'", v="'0'", i="3"),
    INS.format(f="'name'", v="'NULL'", i="NULL"),
    INS.format(f="'name'", v="'name'", i="NULL"),
    INS.format(f="'name'", v="'Zoë 日本語 naïve'", i="NULL"),
    INS.format(f="'name'", v="'" + "x" * 300_000 + "'", i="NULL"),
    INS.format(f="'instance_x'", v="'(a), (b)'", i="'12'"),
    "insert into d (project_id, event_id, record, field_name, value, instance) values (1, 10, 'AND1', 'name', 'low', NULL)",
    "INSERT INTO d (project_id, event_id, record, field_name, value, instance) VALUES (1, 10, '1', 'name', 'x')",
    "INSERT INTO d (project_id, event_id, record, field_name,",
    "INSERT INTO d (project_id, event_id, record, field_name, value, insta;",
    f"UPDATE d SET value = 'new' WHERE {KEY} AND field_name = 'email' AND instance is NULL",
    f"UPDATE d SET value = 'v' WHERE field_name = 'email' AND event_id = 10 AND record = 'AND1' AND project_id = 1 AND instance = '4';",
    f"update d SET value = '' WHERE {KEY} AND field_name = 'email' AND instance is NULL",
    f"UPDATE d SET value = 'x AND field_name = \\'evil\\'' WHERE {KEY} AND field_name = 'real' AND instance is NULL",
    f"UPDATE d SET value = 'it''s' WHERE {KEY} AND field_name = 'instance_x' AND instance = '2'",
    "UPDATE d SET value = '3' WHERE project_id = 1 AND record = '6;",
    f"UPDATE d SET value = 'a' WHERE {KEY} AND field_name = 'f1' AND field_name = 'f2' AND instance is NULL",
    f"DELETE FROM d WHERE {KEY} AND field_name = 'colour' AND value = '2' AND instance is NULL LIMIT 1",
    f"delete FROM d WHERE {KEY} AND field_name = 'colour' AND instance = '5';",
    f"DELETE FROM d WHERE {KEY} AND field_name = 'colour'",
    "DELETE FROM d WHERE project_id = 1 AND record = '9';",
    "SELECT value FROM d WHERE record = '1'",
    "",
    ";",
    " UPDATE d SET value = 'leading blank' WHERE field_name = 'f'",
]


def parsed_lines(spark, statements):
    rows = [(i, s) for i, s in enumerate(statements)]
    df = spark.createDataFrame(rows, "id INT, statement STRING")
    out = with_parts(classify(df)).select("id", "field_name", "value", "instance").collect()
    return {r["id"]: (r["field_name"], r["value"], r["instance"]) for r in out}


def test_edge_statements_match_brute_force(spark):
    got = parsed_lines(spark, EDGE_STATEMENTS)
    for i, statement in enumerate(EDGE_STATEMENTS):
        verb = statement[:6].upper()
        if verb not in ("INSERT", "UPDATE", "DELETE"):
            assert i not in got, statement[:80]
            continue
        expected = brute_force(statement)
        field, value, instance = got[i]
        if expected is None or not expected[0]:
            assert not field, statement[:80]
        else:
            assert (field, value, instance) == expected, statement[:80]


def test_known_edge_results(spark):
    got = parsed_lines(spark, EDGE_STATEMENTS)
    assert got[0] == ("name", "O\\'Brien", 1)
    assert got[1] == ("name", "O''Brien", 1)
    assert got[4] == ("name", "a, b AND field_name = \\'x\\'", 1)
    assert got[8] == ("name", "name", 1)
    assert got[10][1] == "x" * 300_000
    assert got[11] == ("instance_x", "(a), (b)", 12)
    assert got[13][0] is None
    assert got[17] == ("email", "v", 4)
    assert got[19][0] == "real"
    assert got[20] == ("instance_x", "it''s", 2)
    assert got[23] == ("colour", "", 1)
    assert got[24] == ("colour", "", 5)
    assert got[26][0] is None


def test_lines_keep_blank_and_final_lines(spark):
    df = spark.createDataFrame([(1, "a;\r\nb;\n\n")], "log_id LONG, sql_log STRING")
    lines = explode_lines(df).orderBy("line_no").collect()
    assert [(r.line_no, r.statement) for r in lines] == [(1, "a;\r"), (2, "b;"), (3, ""), (4, "")]


def test_unparsed_lines_are_quarantined_not_fatal(spark):
    statements = "\n".join(EDGE_STATEMENTS[13:16] + [EDGE_STATEMENTS[26], EDGE_STATEMENTS[0]])
    tables = make_tables(spark, audit_log=[log_row(1, statements), log_row(1, statements)])
    bad = unparsed_statements(tables.audit_log).orderBy("line_no").collect()
    assert [r.line_no for r in bad] == [1, 2, 3, 4]
    assert {r.verb for r in bad} == {"INSERT", "DELETE"}


# Text drawn from characters that stress quoting and escaping; made up for the tests.
PIECES = st.sampled_from(list("ab ,()'\\\r\n\t;=é日") + [" AND ", "field_name = ", "''"])
TEXT = st.lists(PIECES, max_size=20).map("".join)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(TEXT, min_size=20, max_size=40))
def test_escaped_values_round_trip(spark, texts):
    """Escape, log as INSERT and UPDATE, extract, decode: the original text comes back."""
    rows = []
    for i, text in enumerate(texts):
        logged = escape_text(text)
        rows.append((2 * i, INS.format(f="'f'", v="'" + logged + "'", i="NULL"), text, logged))
        rows.append((2 * i + 1, f"UPDATE d SET value = '{logged}' WHERE {KEY} AND field_name = 'f' AND instance is NULL", text, logged))
    df = spark.createDataFrame(rows, "id INT, statement STRING, original STRING, logged STRING")
    out = with_parts(classify(df)).withColumn("decoded", decode_escapes(F.col("value"))).collect()
    assert len(out) == len(rows)
    for r in out:
        assert r.field_name == "f"
        assert r.value == r.logged
        assert r.decoded == r.original


def test_decode_octal_hex_and_unknown_escapes(spark):
    df = spark.createDataFrame([("\\101\\x42\\q\\\\\\t''",), (None,), ("end\\",)], "v STRING")
    got = [r[0] for r in df.select(decode_escapes(F.col("v"))).collect()]
    assert got == ["ABq\\\t''", None, "end\\"]


def test_megabyte_values_full_of_escapes_parse(spark):
    # Values made up for the test: 1.2 MB of escapes and doubled quotes.
    values = ["a\\'" * 400_000, "''" * 600_000]
    statements = []
    for value in values:
        statements.append(INS.format(f="'f'", v="'" + value + "'", i="NULL"))
        statements.append(f"UPDATE d SET value = '{value}' WHERE {KEY} AND field_name = 'f' AND instance = '2'")
    got = parsed_lines(spark, statements)
    assert got[0] == ("f", values[0], 1)
    assert got[1] == ("f", values[0], 2)
    assert got[2] == ("f", values[1], 1)
    assert got[3] == ("f", values[1], 2)


def test_parsing_works_out_each_part_once(spark):
    """Repeated expressions make the compiled code of a query too long to run fast."""
    entries = spark.createDataFrame([(1, "x")], "log_id long, sql_log string")
    plan = extract_changes(entries)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_position") <= 6


def test_parsing_stays_in_compiled_code(spark):
    """A step with an interpreted expression leaves the compiled code, and its rows are copied there and back."""
    entries = spark.createDataFrame([(1, "x")], "log_id long, sql_log string")
    plan = extract_changes(entries)._jdf.queryExecution().executedPlan().toString()
    steps = [line for line in plan.splitlines() if "Generate inline" in line]
    assert steps and all("*(" in line.split("Generate")[0] for line in steps)


def test_terms_are_read_as_whole_words_in_any_case(spark):
    got = parsed_lines(spark, [
        "UPDATE d SET old_value = 'a', VALUE is 'field_name = \\'x\\'' WHERE field_names = 'b' AND Field_Name='f'INSTANCE = 3",
        "INSERT INTO d ( value ,  Field_Name,instance ) VALUES ('v', 'f', '2')",
        "UPDATE d SET value = '1' WHERE field_name 'f'",
    ])
    assert got == {0: ("f", "field_name = \\'x\\'", 3), 1: ("f", "v", 2), 2: (None, "1", 1)}


def test_parsing_is_spread_over_all_tasks(spark, small_project):
    """Little statement text takes long to parse, so its partitions must not be merged by size."""
    assert all_entries(small_project).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_each_statement_is_scanned_once(spark):
    """One scan for an INSERT and one for the others, however many terms are read; the first of equal terms counts."""
    lines = spark.createDataFrame(
        [("UPDATE d SET value = 'a' WHERE field_name = 'x' AND value = 'b' AND instance = '2' AND field_name = 'y' AND instance is NULL",),
         ("DELETE FROM d WHERE instance = '3' AND FIELD_NAME = 'z' AND field_names = 'no'",),
         ("INSERT INTO d (instance , value,field_name) VALUES ( '4', 'a, value = ''b''' , 'w' ) ;",)], "statement string")
    parts = with_parts(classify(lines))
    assert [tuple(r) for r in parts.select("field_name", "value", "instance").collect()] == [("x", "a", 2), ("z", "", 3), ("w", "a, value = ''b''", 4)]
    plan = parts._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"(?:regexp_\w+|RLIKE)\(statement#|statement#\d+ RLIKE", plan)) == 2
