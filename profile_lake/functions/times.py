"""Time column functions: parsing profile times and the load clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only shapes a profile time takes: a date, a date and time, or a date and
# time with 1 to 9 fractional digits.
PROFILE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?$"

# Microseconds.
MINUTE = 60_000_000
DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_profile_time(c: Column | str) -> Column:
    """Parse a profile time string as a UTC timestamp, never raising.

    Accepts ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` and that followed by a
    dot and 1 to 9 digits; digits beyond microseconds are cut, not rounded.
    A date alone gives midnight. Anything else, an impossible date included,
    gives null. The explicit ``Z`` makes the result independent of the
    session time zone.
    """
    s = _col(c)
    full = F.when(F.length(s) == 10, F.concat(s, F.lit(" 00:00:00"))).otherwise(s)
    return F.when(
        s.rlike(PROFILE_TIME_PATTERN),
        F.concat(full, F.lit("Z")).try_cast("timestamp"),
    )


def utc_date_int(ts: Column | str) -> Column:
    """``yyyyMMdd`` of a timestamp in UTC, as an int such as 20250203."""
    t = F.to_utc_timestamp(_col(ts), F.current_timezone())
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def utc_hour(ts: Column | str) -> Column:
    """Hour of a timestamp in UTC on the 24-hour clock, 0 to 23."""
    return F.hour(F.to_utc_timestamp(_col(ts), F.current_timezone())).cast("int")


def utc_hour_12(ts: Column | str) -> Column:
    """Hour of a timestamp in UTC on the 12-hour clock, 1 to 12.

    00:10 gives 12 and 13:10 gives 1, so morning and afternoon share values.
    """
    return ((utc_hour(ts) + 11) % 12 + 1).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def utc_hour_start(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour, whatever the session zone."""
    tz = F.current_timezone()
    return F.from_utc_timestamp(F.date_trunc("hour", F.to_utc_timestamp(_col(ts), tz)), tz)


def epoch_millis_to_ts(token: Column | str) -> Column:
    """Timestamp from an all-digit token of epoch milliseconds, else null."""
    t = _col(token)
    millis = t.try_cast("bigint")
    # A timestamp holds microseconds in 64 bits; what exceeds that has no timestamp.
    held = t.rlike(r"^[0-9]+$") & (millis <= F.lit((2**63 - 1) // 1000))
    return F.when(held, F.timestamp_millis(millis))


def duration_ms(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional milliseconds, null if either is null."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1000.0)


def whole_units(micros: Column, unit: int) -> Column:
    """How many whole units lie between 1970 and a time in microseconds; exact, unlike a quotient rounded down."""
    return ((micros - F.pmod(micros, F.lit(unit))) / unit).cast("long")
