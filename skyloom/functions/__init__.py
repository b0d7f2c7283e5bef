"""Column expressions shared by the jobs (all JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Characters U+0000..U+0020, which Java's String.trim() strips at both ends.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def strip_to_null(c: Column) -> Column:
    """Strip U+0000-U+0020 at both ends; an empty result becomes null."""
    return F.nullif(F.regexp_replace(c, _EDGE_CONTROL, ""), F.lit(""))


def canonical_gender(c: Column) -> Column:
    """m/male -> 'male', f/female -> 'female' in any case; other values pass through."""
    low = F.lower(c)
    return (F.when(low.isin("m", "male"), F.lit("male"))
             .when(low.isin("f", "female"), F.lit("female"))
             .otherwise(c))


def name_key(first: Column, last: Column) -> Column:
    """``first + ' ' + last``; null when either part is null (unlike concat_ws)."""
    return F.concat(first, F.lit(" "), last)


def money(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """Round half-up to ``scale`` places and type as decimal(precision, scale)."""
    return F.round(c, scale).cast(DecimalType(precision, scale))


def percent(numerator: Column, denominator: Column) -> Column:
    """100 * n / d rounded half-up to 2 places as decimal(10,2); null when d is 0 or null."""
    ratio = F.try_divide(numerator.cast(DecimalType(20, 0)) * F.lit(100), denominator.cast(DecimalType(20, 0)))
    return F.round(ratio, 2).cast(DecimalType(10, 2))


def clock_text(seconds: Column) -> Column:
    """Seconds after midnight (wrapping past 24 h) as 'HH:MM:SS'."""
    s = F.pmod(seconds, F.lit(86400))
    return F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor(s / 60) % 60, s % 60)


def route_label(src: Column, dst: Column) -> Column:
    """Leg label ``'SRC -> DST'``."""
    return F.concat(src, F.lit(" -> "), dst)


def as_instant(value) -> "datetime":
    """A timezone-aware UTC datetime from a datetime or an ISO text (UTC when no zone is given)."""
    from datetime import datetime, timezone
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def instant_lit(value) -> Column:
    """Timestamp literal for an instant; independent of the session and Python time zones."""
    return F.lit(as_instant(value))


def day_in_zone(instant: Column, tz: str) -> Column:
    """Calendar date of an instant in zone ``tz``, whatever the session's zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.from_utc_timestamp(instant, tz)) / 86400).cast("int"))


def day_start(date: Column, tz: str) -> Column:
    """The instant at which a calendar date begins in zone ``tz``, whatever the session's zone is."""
    return F.to_utc_timestamp(F.timestamp_seconds(F.unix_date(date).cast("long") * 86400), tz)
