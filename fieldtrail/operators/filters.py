"""Filters over the change table and over log entries.

Every filter is a no-op when its argument is null or empty, so a query applies
all of them unconditionally. Equality and range filters on stored log columns
(record, time) are plain comparisons that reach the Parquet scan; filters on
extracted or joined columns are evaluated right after extraction, since
Catalyst pushes them beneath the distinct.
"""

from __future__ import annotations

import calendar
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.functions.text import collated_equals, contains_pattern

PACKED = "%Y%m%d%H%M%S"


def normalize_packed(value: int | str | None) -> int | None:
    """A packed time bound as a 14-digit number; a bound given to the minute gets second 00."""
    if value is None or value == "":
        return None
    digits = str(value).strip()
    if len(digits) == 12:
        digits += "00"
    return int(digits)


def unpack(value: int) -> datetime:
    return datetime.strptime(str(value), PACKED)


def pack(moment: datetime) -> int:
    return int(moment.strftime(PACKED))


def span_refused(start: int | None, end: int | None, max_days: int | None, now: datetime) -> bool:
    """True when the inclusive span exceeds ``max_days`` whole days.

    A missing start counts as five years before ``now`` and a missing end as ``now``.
    """
    if max_days is None:
        return False
    first = unpack(start) if start is not None else shift_months(now, -60)
    last = unpack(end) if end is not None else now
    return (last - first).days > max_days


def shift_months(moment: datetime, months: int) -> datetime:
    """Move by whole months, keeping the day of month clamped to the target month's last day."""
    index = moment.year * 12 + (moment.month - 1) + months
    year, month = divmod(index, 12)
    day = min(moment.day, calendar.monthrange(year, month + 1)[1])
    return moment.replace(year=year, month=month + 1, day=day)


PERIODS = ("day", "week", "month", "year")


def recent_start(period: str | None, now: datetime) -> int:
    """Packed start of the past day, week, month or year before ``now`` (default week), cut to the minute."""
    period = (period or "week").lower()
    if period == "day":
        start = now - timedelta(days=1)
    elif period == "week":
        start = now - timedelta(days=7)
    elif period == "month":
        start = shift_months(now, -1)
    elif period == "year":
        start = shift_months(now, -12)
    else:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    return pack(start.replace(second=0, microsecond=0))


def by_record(df: DataFrame, record: str | None, column: str = "record_id") -> DataFrame:
    """Exact equality on the record id (case, spaces and Unicode form matter)."""
    return df.filter(F.col(column) == F.lit(record)) if record else df


def by_time_range(
    df: DataFrame,
    start: int | str | None = None,
    end: int | str | None = None,
    max_days: int | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Inclusive packed bounds on ``ts``; an empty result when the span is refused."""
    start, end = normalize_packed(start), normalize_packed(end)
    if max_days is not None and span_refused(start, end, max_days, now or datetime.now()):
        return df.filter(F.lit(False))
    if start is not None:
        df = df.filter(F.col("ts") >= F.lit(start))
    if end is not None:
        df = df.filter(F.col("ts") <= F.lit(end))
    return df


def by_recent(df: DataFrame, period: str | None, now: datetime) -> DataFrame:
    """Rows saved since one period before ``now``, with no upper bound."""
    return df.filter(F.col("ts") >= F.lit(recent_start(period, now)))


def exclude_fields(df: DataFrame, regex: str | None) -> DataFrame:
    """Drop rows whose field name contains a match of ``regex``, ignoring case (unanchored)."""
    if not regex:
        return df
    return df.filter(~F.col("field_name").rlike("(?iu)" + regex))


def by_event(df: DataFrame, event_id: int | None) -> DataFrame:
    return df if event_id is None else df.filter(F.col("event_id") == F.lit(event_id))


def by_group(df: DataFrame, group_id: int | None) -> DataFrame:
    """Equality on the record's group; ``-1`` selects ungrouped records."""
    if group_id is None:
        return df
    if group_id == -1:
        return df.filter(F.col("group_id").isNull())
    return df.filter(F.col("group_id") == F.lit(group_id))


def by_arm(df: DataFrame, arm_num: int | None) -> DataFrame:
    """Equality on the arm's number within the project (not its arm id)."""
    return df if arm_num is None else df.filter(F.col("arm_num") == F.lit(arm_num))


def by_action(df: DataFrame, action: str | None) -> DataFrame:
    """The log action, ignoring case, accents and trailing spaces."""
    return df.filter(collated_equals(F.col("description"), action)) if action else df


def by_editor(df: DataFrame, user: str | None) -> DataFrame:
    """The editor who saved, ignoring case, accents and trailing spaces."""
    return df.filter(collated_equals(F.col("log_user"), user)) if user else df


def by_form(df: DataFrame, form: str | None) -> DataFrame:
    """The field's form, ignoring case, accents and trailing spaces."""
    return df.filter(collated_equals(F.col("form_name"), form)) if form else df


def by_instance(df: DataFrame, instance: int | None) -> DataFrame:
    """Equality on the repeat instance; ``-1`` selects null instances."""
    if instance is None:
        return df
    if instance == -1:
        return df.filter(F.col("instance").isNull())
    return df.filter(F.col("instance") == F.lit(instance))


def search_reason(df: DataFrame, text: str | None) -> DataFrame:
    """Reasons containing ``text`` as a LIKE pattern, ignoring case and accents."""
    return df.filter(contains_pattern(F.col("change_reason"), text)) if text else df


def search_field(df: DataFrame, text: str | None) -> DataFrame:
    """Field name or field label containing ``text``; either suffices."""
    if not text:
        return df
    name = contains_pattern(F.col("field_name"), text)
    label = F.coalesce(contains_pattern(F.col("field_label"), text), F.lit(False))
    return df.filter(name | label)


def saves_naming_value(entries: DataFrame, text: str | None) -> DataFrame:
    """Log entries whose statements contain ``text``: the only ones that can give rows for ``search_value``.

    A value stands in its statement as it is logged, so this drops entries at
    the scan, before their statements are shuffled and parsed, and loses nothing.
    """
    return entries.filter(contains_pattern(F.col("sql_log"), text)) if text else entries


def search_value(df: DataFrame, text: str | None) -> DataFrame:
    """Values, as logged (escapes not undone), containing ``text``."""
    return df.filter(contains_pattern(F.col("value"), text)) if text else df
