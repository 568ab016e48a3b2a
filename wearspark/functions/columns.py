"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation. Device times are wall clock without a zone and
are kept as ``TIMESTAMP_NTZ``; stored instants (``load_timestamp``,
``fetched_at``, submission times) are ``TIMESTAMP``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone of the wearers' local dates (load dates, token expiry, answers).
LOCAL_TZ = "America/Los_Angeles"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def to_date_safe(text: Column | str) -> Column:
    """``YYYY-MM-DD`` text as a date; NULL when it does not parse."""
    return col(text).try_cast("date")


def clock_hour_end(day: Column | str, clock: Column | str) -> Column:
    """Label of the hour holding ``day`` + ``clock`` (``HH:MM:SS``): its end.

    A sample at h:mm belongs to [h, h+1) and is labelled h+1, so 23:59 goes to
    00:00 of the next day. Computed by integer arithmetic on the hour field,
    which avoids parsing a full timestamp per sample.
    """
    hour = F.substring_index(col(clock), ":", 1).try_cast("int")
    midnight = to_date_safe(day).cast("timestamp_ntz")
    return F.timestamp_add("HOUR", hour + F.lit(1), midnight)


def hour_floor(ts: Column | str) -> Column:
    """``ts`` (NTZ) truncated to the hour, staying NTZ in any session zone.

    ``date_trunc`` turns an NTZ value into an instant, so whole hours are
    counted from the epoch instead.
    """
    secs = F.timestamp_diff("SECOND", epoch_ntz(), col(ts))
    return F.timestamp_add("HOUR", F.floor(secs / F.lit(3600)), epoch_ntz())


def hour_end(ts: Column | str) -> Column:
    """End of the hour holding ``ts`` (NTZ): truncated to the hour plus one."""
    return F.timestamp_add("HOUR", F.lit(1), hour_floor(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Signed length of [start, end) in seconds, as a double."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(1_000_000.0)


def local_date(instant: Column | str, tz: str = LOCAL_TZ) -> Column:
    """Calendar date of an instant in time zone ``tz``, whatever the session zone."""
    return F.to_date(F.convert_timezone(None, F.lit(tz), col(instant)))


def utc_instant(text: Column | str) -> Column:
    """A UTC time written as ``YYYY-MM-DDTHH:MM:SS[.fff]Z``, as an instant."""
    return col(text).try_cast("timestamp")


def wall_clock(text: Column | str) -> Column:
    """Device wall-clock text such as ``2023-02-04T00:39:00.000`` as NTZ."""
    return col(text).try_cast("timestamp_ntz")


def int_div(a: Column, b: Column) -> Column:
    """SQL integral division (``a div b``), exact for decimals, as a bigint."""
    return F.call_function("div", a, b)


def round_half_up_ratio(total: Column | str, count: Column | str, scale: int = 2, precision: int = 20) -> Column:
    """``total / count`` rounded to ``scale`` decimals, halves away from zero.

    Exact for integer and decimal totals: the quotient comes from integral
    division, so no intermediate rounding can move a value across a half.
    NULL when ``count`` is 0 or NULL.
    """
    t, n = col(total), col(count)
    k = 10**scale
    q = int_div(F.abs(t) * F.lit(2 * k) + n, n * F.lit(2))
    signed = F.when(t < 0, -q).otherwise(q)
    out = (signed.cast(f"decimal({precision},0)") / F.lit(k)).cast(f"decimal({precision},{scale})")
    return F.when(n > 0, out)
