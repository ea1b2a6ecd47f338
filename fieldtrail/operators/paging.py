"""Ordering, numbering and paging of change rows and log entries.

Rows are ordered by ``ts`` (newest first unless ``asc``; null counts as the
oldest) and then by every other column, which makes the order total because
change rows are distinct: a bulk reader paging through never sees a row twice
or misses one, however many rows share a second.

A single page is a ``TakeOrderedAndProject``: each task keeps only its best
``offset + size`` rows. A reader who has the last row of a page asks for the rows
after it, so that a deep page costs no more than the first. A deep page asked for
by its number is cut out of the numbered table. Numbering the whole table (for a full walk) never uses
a global window, which would pull every row into one task; it sorts with range
partitioning, counts rows per partition, and adds each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fieldtrail.session import materialize


# Rows before a page that one task may sort through.
NEAR_ROWS = 10_000


def is_ascending(direction: str | None) -> bool:
    return (direction or "").lower() == "asc"


def time_order(direction: str | None, columns: list[str], time_column: str = "ts") -> list[Column]:
    """Sort keys: time in the direction (null oldest), then the remaining columns as tie-breakers."""
    if is_ascending(direction):
        first = F.col(time_column).asc_nulls_first()
    else:
        first = F.col(time_column).desc_nulls_last()
    return [first] + [F.col(c).asc_nulls_first() for c in columns if c != time_column]


def order_rows(df: DataFrame, direction: str | None = "desc") -> DataFrame:
    """The rows sorted by time, ties broken by all other columns."""
    return df.orderBy(*time_order(direction, df.columns))


def sorted_by_time(df: DataFrame, direction: str | None = "desc") -> DataFrame:
    """``order_rows`` over a stored copy of ``df``.

    A global sort samples its input to place range boundaries, which runs the
    input's plan a second time; storing the rows first means the statement
    parsing behind a change table runs once.
    """
    return order_rows(materialize(df), direction)


def number_rows(df: DataFrame, direction: str | None = "desc", seq: str = "seq") -> DataFrame:
    """Add ``seq`` = 1..N in time order without gaps, scalably.

    The input is stored first (the sort's sampling would otherwise run its
    plan twice); the sorted rows are tagged with their partition and position
    and stored again, so the per-partition counts and the numbered rows come
    from the same sorted copy.
    """
    columns = df.columns
    tagged = materialize(
        materialize(df)
        .orderBy(*time_order(direction, columns))
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    )
    # One row per partition: its size is bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), "_part")
    number = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long")
    return numbered.select(*columns, number.alias(seq))


def place(row: dict[str, Column], columns: list[str], direction: str | None) -> Column:
    """A row's place in the time order as one comparable value: structs compare field by field, nulls lowest."""
    ts = row["ts"] if is_ascending(direction) else F.coalesce(-row["ts"], F.lit((1 << 63) - 1))
    return F.struct(ts.alias("ts"), *[row[c].alias(c) for c in columns if c != "ts"])


def rows_after(df: DataFrame, last: Row | dict | None, direction: str | None = "desc") -> DataFrame:
    """The rows that follow ``last`` in the time order; all rows if it is None.

    ``last`` is a row of ``df`` (or its values by column) and needn't exist any
    more. Its time also limits the log's scan.
    """
    if last is None:
        return df
    values = last.asDict() if isinstance(last, Row) else last
    if missing := set(df.columns) - set(values):
        raise ValueError(f"the last row lacks {sorted(missing)}")
    bound = {c: F.lit(values[c]).cast(df.schema[c].dataType) for c in df.columns}
    following = place({c: F.col(c) for c in df.columns}, df.columns, direction) > place(bound, df.columns, direction)
    if is_ascending(direction):
        return df.filter(following) if values["ts"] is None else df.filter((F.col("ts") >= bound["ts"]) & following)
    in_time = F.col("ts").isNull() if values["ts"] is None else F.col("ts").isNull() | (F.col("ts") <= bound["ts"])
    return df.filter(in_time & following)


def page(df: DataFrame, size: int = 25, number: int = 0, direction: str | None = "desc") -> DataFrame:
    """Rows ``size*number + 1`` through ``size*(number + 1)`` of the time order."""
    if size <= 0 or number < 0:
        raise ValueError("page size must be positive and page number non-negative")
    if size * number > NEAR_ROWS:
        numbered = number_rows(df, direction, "_seq")
        on_page = (F.col("_seq") > size * number) & (F.col("_seq") <= size * (number + 1))
        return order_rows(numbered.filter(on_page).drop("_seq"), direction)
    ordered = order_rows(df, direction)
    if number:
        ordered = ordered.offset(size * number)
    return ordered.limit(size)


def page_summary(total: DataFrame, size: int = 25, number: int = 0) -> DataFrame:
    """Count, page count, and first and last row numbers shown (both 0 on an empty page)."""
    shown_from = size * number
    has_rows = F.col("total") > F.lit(shown_from)
    return total.select(
        F.col("total").cast("long").alias("total"),
        F.ceil(F.col("total") / F.lit(size)).cast("long").alias("page_count"),
        F.when(has_rows, F.lit(shown_from + 1)).otherwise(F.lit(0)).cast("long").alias("first_row"),
        F.when(has_rows, F.least(F.lit(size * (number + 1)), F.col("total")))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("last_row"),
    )


def page_walk(df: DataFrame, size: int = 25, direction: str | None = "desc") -> DataFrame:
    """Every row with the page number a reader walking pages 0, 1, 2, ... would find it on."""
    numbered = number_rows(df, direction, "_seq")
    page_no = F.floor((F.col("_seq") - 1) / F.lit(size)).cast("long")
    return numbered.select(*df.columns, page_no.alias("page_no"))


def top_entries(entries: DataFrame, n: int = 10000, direction: str | None = "desc") -> DataFrame:
    """The newest (or, with ``asc``, oldest) ``n`` entries; null ts counts as the oldest."""
    return entries.orderBy(*time_order(direction, entries.columns)).limit(n)
