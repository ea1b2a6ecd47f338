"""A copy of the change table for outside analysts: coded records and editors, shifted times, no free text."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrail.operators.enrich import all_changes
from fieldtrail.sources.log import packed_time
from fieldtrail.sources.tables import Tables

# Field types whose values are choices or numbers, not text that people wrote.
SAFE_TYPES = ["select", "radio", "checkbox", "yesno", "truefalse", "calc", "slider"]
COPIED = ["event_id", "event_name", "arm_num", "arm_name", "instance", "form_name", "field_name", "field_label", "element_type", "query_type"]


def code(secret: str, kind: str, name: Column) -> Column:
    """A name's code within its project; null stays null. Without the secret it can't be tried out."""
    text = F.concat_ws("|", F.lit(secret), F.col("project_id").cast("string"), F.lit(kind), name)
    return F.when(name.isNotNull(), F.sha2(text.cast("binary"), 256))


def deidentified_changes(tables: Tables, secret: str) -> DataFrame:
    """Every distinct change of every usable project, without what tells whom it is about.

    All times of a record move back by the same number of days, 1 to 364, so the
    time between its changes stays right. Only values of choice and number fields
    are kept. Neither the secret nor a list of codes is in the result.
    """
    none = F.lit(False)
    changes = all_changes(replace(tables, access_groups=tables.access_groups.filter(none), record_data=tables.record_data.filter(none)))
    record = F.col("record_id")
    days = 1 + F.conv(F.substring(code(secret, "days", record), 1, 6), 16, 10).cast("int") % 364
    return changes.withColumn("_days", days).select(
        "project_id", code(secret, "record", record).alias("record_code"), code(secret, "editor", F.col("log_user")).alias("editor_code"),
        (packed_time(F.col("ts")) - F.make_dt_interval(F.col("_days"))).alias("shifted_time"),
        *COPIED, F.when(F.col("element_type").isin(SAFE_TYPES), F.col("value")).alias("value"), "description")
