"""Turning change rows into what a reader sees: worded values, labels, times, links.

These are column operators applied to already filtered (and usually paged)
rows, so their cost is per displayed row. Unescaping runs an interpreted
``transform`` and is best applied last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrail.functions.text import decode_escapes
from fieldtrail.schemas import EXPORT_COLUMNS
from fieldtrail.sources.log import packed_time


def display_value(value: Column, element_type: Column, query_type: Column) -> Column:
    """Checkbox changes worded as ``item[v] checked`` (INSERT) or ``item[v] unchecked`` (DELETE).

    Other values are shown as they are, with null as ''.
    """
    checkbox = element_type == F.lit("checkbox")
    verb = F.upper(query_type)
    item = F.concat(F.lit("item["), F.coalesce(value, F.lit("")), F.lit("]"))
    return (
        F.when(checkbox & (verb == F.lit("INSERT")), F.concat(item, F.lit(" checked")))
        .when(checkbox & (verb == F.lit("DELETE")), F.concat(item, F.lit(" unchecked")))
        .otherwise(F.coalesce(value, F.lit("")))
    )


def describe_values(changes: DataFrame) -> DataFrame:
    return changes.withColumn(
        "display_value", display_value(F.col("value"), F.col("element_type"), F.col("query_type"))
    )


def decode_values(changes: DataFrame) -> DataFrame:
    return changes.withColumn("decoded_value", decode_escapes(F.col("value")))


def labelled(name: Column, ident: Column, show_id: bool) -> Column:
    """``name [id]`` ('' when the id is null) with ``show_id``; otherwise the bare name."""
    if not show_id:
        return name
    return F.when(ident.isNull(), F.lit("")).otherwise(
        F.concat(F.coalesce(name, F.lit("")), F.lit(" ["), ident.cast("string"), F.lit("]"))
    )


def field_display(name: Column, label: Column) -> Column:
    """``field [label]``, or '' when the label is null or empty."""
    return F.when(label.isNull() | (label == F.lit("")), F.lit("")).otherwise(
        F.concat(name, F.lit(" ["), label, F.lit("]"))
    )


def label_dimensions(
    changes: DataFrame, show_group_id: bool = False, show_event_id: bool = False, show_arm_id: bool = False
) -> DataFrame:
    return changes.select(
        "*",
        labelled(F.col("group_name"), F.col("group_id"), show_group_id).alias("group_display"),
        labelled(F.col("event_name"), F.col("event_id"), show_event_id).alias("event_display"),
        labelled(F.col("arm_name"), F.col("arm_num"), show_arm_id).alias("arm_display"),
        field_display(F.col("field_name"), F.col("field_label")).alias("field_display"),
    )




@dataclass(frozen=True)
class TimeStyle:
    """How a user reads times: ``export``, or a date order with an optional am/pm suffix."""

    pattern: str = "export"
    date_order: str = "YMD"
    twelve_hour: bool = False


def time_text(ts: Column, style: TimeStyle = TimeStyle()) -> Column:
    """Packed ``ts`` as text; export layout gives '' for null and null for impossible times."""
    moment = packed_time(ts)
    written = moment.cast("string")  # yyyy-MM-dd HH:mm:ss, whatever the session's zone
    if style.pattern == "export":
        return F.when(ts.isNull(), F.lit("")).otherwise(written)
    parts = {"Y": F.substring(written, 1, 4), "M": F.substring(written, 6, 2), "D": F.substring(written, 9, 2)}
    day = F.concat(parts[style.date_order.upper()[0]], *(c for p in style.date_order.upper()[1:] for c in (F.lit("-"), parts[p])))
    text = F.concat(day, F.substring(written, 11, 6))
    if style.twelve_hour:
        suffix = F.when(F.hour(moment) < 12, F.lit(" am")).otherwise(F.lit(" pm"))
        text = F.concat(text, suffix)
    return text


def format_times(changes: DataFrame, style: TimeStyle = TimeStyle()) -> DataFrame:
    return changes.withColumn("ts_text", time_text(F.col("ts"), style))


def change_link(project_id: int, base_url: str) -> Column:
    """Link to the data-entry form and field a change touched; no instance part when it is null."""

    def text(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    instance = F.when(F.col("instance").isNull(), F.lit("")).otherwise(
        F.concat(F.lit("&instance="), F.col("instance").cast("string"))
    )
    return F.concat(
        F.lit(f"{base_url}DataEntry/index.php?pid={project_id}&id="),
        text("record_id"),
        F.lit("&event_id="),
        text("event_id"),
        F.lit("&page="),
        text("form_name"),
        instance,
        F.lit("&fldfocus="),
        text("field_name"),
        F.lit("#"),
        text("field_name"),
        F.lit("-tr"),
    )


def link_changes(changes: DataFrame, project_id: int, base_url: str) -> DataFrame:
    return changes.withColumn("url", change_link(project_id, base_url))


def export_view(changes: DataFrame) -> DataFrame:
    """The sixteen export columns: export-layout time, worded checkbox values, escapes kept."""
    source = {
        "timestamp": time_text(F.col("ts")),
        "user_name": F.col("log_user"),
        "record": F.col("record_id"),
        "group_id": F.col("group_id"),
        "group_name": F.col("group_name"),
        "event_id": F.col("event_id"),
        "event_name": F.col("event_name"),
        "arm_number": F.col("arm_num"),
        "arm_name": F.col("arm_name"),
        "instance": F.col("instance"),
        "form_name": F.col("form_name"),
        "field": F.col("field_name"),
        "field_label": F.col("field_label"),
        "value": display_value(F.col("value"), F.col("element_type"), F.col("query_type")),
        "reason_for_change": F.col("change_reason"),
        "action": F.col("description"),
    }
    return changes.select(*[source[name].alias(name) for name, _ in EXPORT_COLUMNS])


@dataclass(frozen=True)
class ReviewOptions:
    """Display settings of the review table."""

    time_style: TimeStyle = TimeStyle(pattern="user")
    show_group_id: bool = False
    show_event_id: bool = False
    show_arm_id: bool = False
    show_query_type: bool = False
    show_element_type: bool = False
    base_url: str = "/"


def review_view(changes: DataFrame, project_id: int, profile: dict, options: ReviewOptions = ReviewOptions()) -> DataFrame:
    """The on-screen table: readable time, labelled dimensions, decoded and worded values, a link.

    Group shows only when the project uses groups, event unless exactly one
    event was logged, arm unless the project has exactly one arm, and reason
    only when reasons are required; query and element type are opt-in.
    """
    value = decode_escapes(display_value(F.col("value"), F.col("element_type"), F.col("query_type")))
    columns = [
        time_text(F.col("ts"), options.time_style).alias("time"),
        F.col("log_user").alias("user"),
        F.col("record_id").alias("record"),
    ]
    if profile.get("uses_groups"):
        columns.append(labelled(F.col("group_name"), F.col("group_id"), options.show_group_id).alias("group"))
    if not profile.get("single_event"):
        columns.append(labelled(F.col("event_name"), F.col("event_id"), options.show_event_id).alias("event"))
    if not profile.get("single_arm"):
        columns.append(labelled(F.col("arm_name"), F.col("arm_num"), options.show_arm_id).alias("arm"))
    columns += [
        F.col("instance"),
        F.when(F.col("field_label").isNull() | (F.col("field_label") == ""), F.col("field_name"))
        .otherwise(field_display(F.col("field_name"), F.col("field_label")))
        .alias("field"),
        value.alias("value"),
    ]
    if profile.get("uses_change_reason"):
        columns.append(F.col("change_reason").alias("reason"))
    columns.append(F.col("description").alias("action"))
    if options.show_query_type:
        columns.append(F.col("query_type"))
    if options.show_element_type:
        columns.append(F.col("element_type"))
    columns.append(change_link(project_id, options.base_url).alias("url"))
    return changes.select(*columns)

