"""Writing change rows as CSV files a spreadsheet opens as they are.

Each written file starts with a UTF-8 byte-order mark and a header row, uses
the chosen delimiter with standard double-quote quoting (a quote inside a
cell is doubled), keeps leading and trailing blanks, and writes null and ''
as an empty cell. Rows keep the order of the input: a sorted input is range
partitioned, so part files follow each other in order and each is a complete
CSV file. ``single_file`` writes one file instead, through one task, which
suits a page or a bounded export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

BYTE_ORDER_MARK = "\ufeff"


def write_csv(
    df: DataFrame,
    path: str,
    headers: list[str] | None = None,
    sep: str = ",",
    single_file: bool = False,
) -> None:
    """Write ``df`` under ``path``, which must not exist yet, with ``headers`` as the header row."""
    names = list(headers or df.columns)
    names[0] = BYTE_ORDER_MARK + names[0]
    out = df.toDF(*names)
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("lineSep", "\n")
        .csv(path)
    )
