"""Stage two: from logged saves to one row per changed field.

A save's ``sql_log`` holds one statement per line. These operators split the
text into lines, keep INSERT, UPDATE and DELETE lines, and read field name,
value and instance out of each, all as narrow transformations: a generator and
built-in expressions, with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.functions import statements as S
from fieldtrail.sources.log import data_entries

KEY_FIELD = "record_id"


def explode_lines(df: DataFrame, text: str = "sql_log") -> DataFrame:
    """One row per line of ``text`` (split at line feeds only), numbered from 1 as ``line_no``.

    Carriage returns, blanks and a final ``;`` stay in the line; an empty line,
    also after a final line feed, gives an empty statement.
    """
    others = [c for c in df.columns if c != text]
    return df.select(
        *others,
        F.posexplode(F.split(F.col(text), "\n", -1)).alias("line_no", "statement"),
    ).withColumn("line_no", (F.col("line_no") + 1).cast("int"))


def distinct_log_rows(log: DataFrame) -> DataFrame:
    """One row per ``log_id``; re-delivered copies of a log row are identical."""
    return log.dropDuplicates(["log_id"])


def statement_lines(log: DataFrame) -> DataFrame:
    """Lines of every data-saving log row: ``log_id, project_id, line_no, statement``."""
    rows = distinct_log_rows(data_entries(log).select("log_id", "project_id", "sql_log"))
    return explode_lines(rows)


def classify(lines: DataFrame) -> DataFrame:
    """Keep INSERT, UPDATE and DELETE lines (any case, no trimming), adding ``query_type`` and ``verb``.

    ``query_type`` is the line's first six characters as logged; ``verb`` their upper-case form.
    """
    verb = S.statement_verb(F.col("statement"))
    return (
        lines.withColumn("verb", verb)
        .filter(F.col("verb").isNotNull())
        .withColumn("query_type", F.substring("statement", 1, 6))
    )


def classify_statements(log: DataFrame) -> DataFrame:
    """``log_id, line_no, query_type, verb`` for each data-changing line of the log."""
    return classify(statement_lines(log)).select("log_id", "line_no", "query_type", "verb")


def evaluate_once(df: DataFrame, *exprs) -> DataFrame:
    """Add columns computed exactly once per row.

    The expressions run inside a one-row ``inline`` generator, whose outputs
    are plain columns to the optimizer: later steps may reference them many
    times without the regular expressions behind them being inlined and run
    again, and filters on them cannot be pushed beneath the generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*exprs))))


def with_parts(classified: DataFrame, removed_value: bool = False) -> DataFrame:
    """Add ``field_name``, ``value`` and ``instance`` read from each classified line.

    With ``removed_value`` a column of that name holds the value that a DELETE names, if any.

    Lines that cannot be read get a null ``field_name``; a bad line never fails the job.
    One scan of an INSERT parts its column list from its VALUES items, and one of
    an UPDATE or DELETE reads all terms that count.
    All expressions here compile: a single interpreted one, such as a lambda over
    an array, would take its whole step out of the compiled code.
    """
    statement, verb = F.col("statement"), F.col("verb")
    is_insert = verb == F.lit("INSERT")
    texts, names, items = F.col("texts"), F.col("names"), F.col("items")
    # Each step names its results, or the expressions below would repeat one another until the compiled code is too long to be fast.
    scanned = evaluate_once(classified, F.when(is_insert, S.insert_lists(statement)).otherwise(S.change_items(statement)).alias("texts"))
    clean = is_insert & (F.size(texts) == 2)
    listed = evaluate_once(
        scanned, F.when(clean, S.insert_names(F.get(texts, F.lit(0)))).alias("names"), F.when(clean, S.insert_items(F.get(texts, F.lit(1)))).alias("items")
    )
    named = evaluate_once(
        listed,
        *(F.when(is_insert, S.item_named(names, items, n)).otherwise(F.nullif(F.get(texts, F.lit(i)), F.lit(""))).alias(f"{n}_item")
          for i, n in enumerate(S.CHANGE_TERMS)),
    )
    value_item = F.col("value_item")
    field = F.when((verb == F.lit("UPDATE")) & value_item.isNull(), F.lit(None).cast("string")).otherwise(
        S.unquote(F.col("field_name_item"))
    )
    value = F.when(verb == F.lit("DELETE"), F.lit("")).otherwise(S.unquote(value_item))
    removed = F.when(verb == F.lit("DELETE"), S.unquote(value_item)).alias("removed_value")
    parts = [field.alias("field_name"), value.alias("value"), S.instance_number(F.col("instance_item")).alias("instance")]
    read = evaluate_once(named.select(*classified.columns, "field_name_item", "value_item", "instance_item"), *parts, *([removed] if removed_value else []))
    return read.drop("field_name_item", "value_item", "instance_item")


def readable(df: DataFrame) -> DataFrame:
    """Rows whose line gave a field name."""
    return df.filter(F.col("field_name").isNotNull() & (F.col("field_name") != F.lit("")))


def _extract(log: DataFrame, verb: str) -> DataFrame:
    lines = classify(statement_lines(log)).filter(F.col("verb") == F.lit(verb))
    return readable(with_parts(lines)).select("log_id", "line_no", "field_name", "value", "instance")


def extract_inserts(log: DataFrame) -> DataFrame:
    """Field, value and instance of every readable INSERT line."""
    return _extract(log, "INSERT")


def extract_updates(log: DataFrame) -> DataFrame:
    """Field, new value and instance of every readable UPDATE line."""
    return _extract(log, "UPDATE")


def extract_deletes(log: DataFrame) -> DataFrame:
    """Field and instance of every DELETE line naming a field; the value is always ''."""
    return _extract(log, "DELETE")


def unparsed_statements(log: DataFrame) -> DataFrame:
    """Data-changing lines from which no field change can be read.

    Truncated text, whole-record deletes and lines without a ``field_name``
    term land here; a line changing the record-id field counts as read.
    """
    lines = with_parts(classify(statement_lines(log)))
    missing = F.col("field_name").isNull() | (F.col("field_name") == F.lit(""))
    return lines.filter(missing).select("log_id", "project_id", "line_no", "verb", "statement")


def extract_changes(entries: DataFrame, key_field: str = KEY_FIELD, removed_value: bool = False) -> DataFrame:
    """Every entry's lines as field changes, keeping the entry's other columns.

    Drops unreadable lines and changes to the record-id field; the statement
    text itself is not carried on. ``removed_value`` adds the value that a DELETE names.
    """
    lines = classify(explode_lines(entries))
    changes = readable(with_parts(lines, removed_value)).filter(F.col("field_name") != F.lit(key_field))
    return changes.drop("statement", "verb")
