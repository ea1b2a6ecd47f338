"""Column expressions that read field changes out of logged SQL statement text.

Each logged save holds one statement per line, in one of three shapes:

    INSERT INTO t (project_id, event_id, record, field_name, value, instance) VALUES (...)
    UPDATE t SET value = '..' WHERE project_id = .. AND record = '..' AND event_id = ..
        AND field_name = '..' AND instance is NULL | instance = 'n'
    DELETE FROM t WHERE <the same terms> [AND value = '..'] AND <instance> [LIMIT 1]

Everything here is a built-in Spark SQL expression, so extraction runs inside
whole-stage code generation on the executors and never in Python.

Quoted literals may contain ``\\'`` or ``''`` and run to a megabyte. The
literal pattern uses possessive quantifiers, which keeps Java's regex engine
from recursing per character (the plain form overflows the thread stack on
values of a few hundred kilobytes) and makes every match linear in the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A single-quoted SQL literal: runs of ordinary characters, backslash escapes, or doubled quotes.
QUOTED = r"'(?:[^'\\]++|\\.|'')*+'"

# What a term gives its name: a literal or a bare word such as a number or NULL.
_ITEM = QUOTED + r"|\w++"
_GIVES = r"\s*+(?:=|\bis\b)\s*+"

# One step through a statement, from one word to the next: a "name = item" or "name is item" term or another word.
# Going left to right consumes each literal whole, so text inside a value that
# looks like a term ("AND field_name = 'x'") is never read as one.
_STEP = r"\w++(?:" + _GIVES + r"(?:" + _ITEM + r"))?+\W*+"

# The terms that tell what a statement changes. Each keeps the item of its first occurrence: the empty group after
# an item is set from then on, and its name is read like any other word.
CHANGE_TERMS = ["field_name", "value", "instance"]
_NAMED = "".join(name + rf"(?!\{2 * i + 2})" + _GIVES + r"(" + _ITEM + r")()\W*+|" for i, name in enumerate(CHANGE_TERMS))
WHOLE_STATEMENT = r"(?is)^\W*+(?:" + _NAMED + _STEP + r")*+"

# Blanks may stand around the commas of an INSERT's column list.
NAME_COMMA = r" *+, *+"

# One item of a VALUES list: a literal or a bare word such as a number or NULL.
VALUE_ITEM = QUOTED + r"|[^\s,'()]++"

# Each item of a VALUES list with the comma or closing parenthesis after it; group 1 is the item.
LISTED_ITEM = r"(" + VALUE_ITEM + r")\s*+[,)]"

# A whole INSERT with a clean VALUES list: exactly comma-separated items, the closing parenthesis, an optional ';'.
# Group 1 is the column list, group 2 the items with that parenthesis.
WHOLE_INSERT = (
    r"(?is)^insert\s++into\s++[^\s(]++\s*+\(([^()']*+)\)\s*+values\s*+\("
    + r"(\s*+(?:" + VALUE_ITEM + r")(?:\s*+,\s*+(?:" + VALUE_ITEM + r"))*+\s*+\))\s*+;?\s*+$"
)

# A DELETE of a whole record: its WHERE holds a project and a record term, in either order, and nothing else.
_EQUALS = r"\s*+=\s*+(?:" + QUOTED + r"|\w++)"
RECORD_DELETE = (
    r"(?is)^delete\s++from\s++\S++\s++where\s++(?:"
    + r"project_id" + _EQUALS + r"\s++and\s++record" + _EQUALS
    + r"|record" + _EQUALS + r"\s++and\s++project_id" + _EQUALS
    + r")\s*+;?\s*+$"
)

# The three statement verbs that change data.
CHANGE_VERBS = ["INSERT", "UPDATE", "DELETE"]


def statement_verb(statement: Column) -> Column:
    """The first six characters upper-cased, when they name a data-changing verb; else null."""
    verb = F.upper(F.substring(statement, 1, 6))
    return F.when(verb.isin(CHANGE_VERBS), verb)


def deletes_record(statement: Column) -> Column:
    """True for a line that deletes a whole record instead of one field."""
    return statement.rlike(RECORD_DELETE)


def unquote(item: Column) -> Column:
    """An item without its outer quotes; a bare ``NULL`` becomes null; other words stay."""
    quoted = item.startswith("'") & (F.length(item) >= 2)
    return (
        F.when(quoted, F.substring(item, F.lit(2), F.length(item) - 2))
        .when(F.upper(item) == "NULL", F.lit(None).cast("string"))
        .otherwise(item)
    )


def item_named(names: Column, items: Column, name: str) -> Column:
    """The item under ``name`` (first occurrence) when the two lists line up; else null."""
    position = F.array_position(names, F.lit(name))
    return F.when(
        (position > 0) & (F.size(names) == F.size(items)),
        F.element_at(items, position.cast("int")),
    )


def instance_number(item: Column) -> Column:
    """Repeat instance: NULL or absent means 1, otherwise the quoted or bare integer."""
    text = unquote(item)
    number = F.when(text.rlike(r"^\s*+[+-]?\d++\s*+$"), F.trim(text).try_cast("int"))
    return F.coalesce(number, F.lit(1))


def change_items(statement: Column) -> Column:
    """The items of an UPDATE's or DELETE's first ``field_name``, ``value`` and ``instance`` terms (any case); '' without one.

    One scan reads all three. A statement is one line, so a line feed can part them.
    """
    return F.split(F.regexp_replace(statement, WHOLE_STATEMENT, "$1\n$3\n$5"), "\n", -1)


def insert_lists(statement: Column) -> Column:
    """The column list and the VALUES items of an INSERT; a single text for any other shape."""
    return F.split(F.regexp_replace(statement, WHOLE_INSERT, "$1\n$2"), "\n", -1)


def insert_names(columns: Column) -> Column:
    """The lower-cased names of a column list."""
    return F.split(F.lower(F.trim(columns)), NAME_COMMA)


def insert_items(items: Column) -> Column:
    """The items of a clean VALUES list: literals with their quotes, or bare words."""
    return F.regexp_extract_all(items, F.lit(LISTED_ITEM), 1)
