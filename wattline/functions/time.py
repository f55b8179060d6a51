"""Time expressions: ISO-8601 parsing, periods and retention cutoffs (all UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date-time text: date, 'T' or one space, time, optional fraction, then
# 'Z', an offset +hh:mm / -hh:mm, or nothing (meaning UTC).
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def parse_iso_utc(text: Column) -> Column:
    """An ISO-8601 date-time string as a UTC instant, null when it is not one.

    Text without an offset is UTC whatever the session zone is.
    """
    has_zone = text.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), F.try_to_timestamp(zoned))


def iso_utc_sql(text: str) -> str:
    """SQL text of :func:`parse_iso_utc` for an SQL expression ``text``."""
    pattern = ISO_DATETIME.replace("\\", "\\\\")
    return (f"CASE WHEN {text} RLIKE '{pattern}' THEN try_to_timestamp("
            f"CASE WHEN {text} RLIKE '(Z|[+-][0-9]{{2}}:[0-9]{{2}})\\\\z' THEN {text} "
            f"ELSE concat({text}, 'Z') END) END")


def whole_second(ts: Column) -> Column:
    return F.date_trunc("second", ts)


def utc(value: str | dt.datetime | dt.date) -> dt.datetime:
    """A parameter as an aware UTC datetime."""
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text) if ("T" in text or " " in text) \
            else dt.datetime.combine(dt.date.fromisoformat(text), dt.time())
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal that means the same instant in any session zone."""
    instant = utc(value)
    micros = int(instant.timestamp()) * 1_000_000 + instant.microsecond
    return F.timestamp_micros(F.lit(micros))


def months_between_start(month_start: dt.date, months: int) -> dt.date:
    y, m = divmod(month_start.month - 1 + months, 12)
    return dt.date(month_start.year + y, m + 1, 1)


def period_bounds(period: str = "today", as_of: str | dt.datetime | None = None,
                  date: str | dt.date | None = None) -> tuple[dt.datetime, dt.datetime, str]:
    """The half-open UTC range and the grain of a rollup period.

    A date wins over the period and gives that day by hour. 'today' is the
    day of ``as_of`` by hour, 'week' Monday to Monday by day, 'month' the
    calendar month by day, 'quarter' and 'year' by month. The range covers the
    whole period, including time after ``as_of``.
    """
    if date is not None:
        day = date if isinstance(date, dt.date) and not isinstance(date, dt.datetime) \
            else utc(date).date()
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        return start, start + dt.timedelta(days=1), "hour"
    if as_of is None:
        raise ValueError("as_of is required unless a date is given")
    now = utc(as_of)
    day = dt.datetime.combine(now.date(), dt.time(), dt.timezone.utc)
    if period == "today":
        return day, day + dt.timedelta(days=1), "hour"
    if period == "week":
        start = day - dt.timedelta(days=now.weekday())
        return start, start + dt.timedelta(days=7), "day"
    if period == "month":
        first = now.date().replace(day=1)
        return (dt.datetime.combine(first, dt.time(), dt.timezone.utc),
                dt.datetime.combine(months_between_start(first, 1), dt.time(), dt.timezone.utc),
                "day")
    if period == "quarter":
        first = dt.date(now.year, 3 * ((now.month - 1) // 3) + 1, 1)
        return (dt.datetime.combine(first, dt.time(), dt.timezone.utc),
                dt.datetime.combine(months_between_start(first, 3), dt.time(), dt.timezone.utc),
                "month")
    if period == "year":
        return (dt.datetime(now.year, 1, 1, tzinfo=dt.timezone.utc),
                dt.datetime(now.year + 1, 1, 1, tzinfo=dt.timezone.utc), "month")
    raise ValueError(f"unknown period: {period!r}")


def cutoff(as_of: str | dt.datetime, days: int) -> dt.datetime:
    if days < 0:
        raise ValueError("days must not be negative")
    return utc(as_of) - dt.timedelta(days=days)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.when(micros >= 0, F.floor(micros / F.lit(1_000_000))) \
        .otherwise(-F.floor(-micros / F.lit(1_000_000))).cast("long")


def fractional_seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
