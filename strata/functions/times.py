"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01 00:00:00 UTC and 9999-12-31 23:59:59 UTC:
# the whole-second instants a timestamp column may hold.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_000
MS_PER_DAY = 86_400_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncated_epoch_ms(ms: Column | str) -> Column:
    """Epoch milliseconds truncated toward zero to a whole second, or null
    when that second lies outside years 1 to 9999."""
    m = _col(ms)
    whole = m - m % 1000  # remainder keeps the dividend's sign: truncation toward zero
    return F.when(whole.between(MIN_EPOCH_MS, MAX_EPOCH_MS), whole)


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp truncated toward zero to the second.

    1700000000999 gives 2023-11-14 22:13:20 UTC and -1500 gives
    1969-12-31 23:59:59 UTC. Null input, or a second outside years 1 to 9999
    (such as a microsecond value sent by mistake), gives null instead of an
    overflow error that would stop a stream.
    """
    return F.timestamp_millis(truncated_epoch_ms(ms))


def utc_date_from_ms(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds (truncated to the second first);
    null when the time is null or out of range."""
    whole = truncated_epoch_ms(ms)
    days = (whole - F.pmod(whole, F.lit(MS_PER_DAY))) / MS_PER_DAY
    return F.date_from_unix_date(days.cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    us = F.unix_micros(_col(ts))
    days = (us - F.pmod(us, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY
    return F.date_from_unix_date(days.cast("int"))


def epoch_ms_of(ts: Column | str) -> Column:
    """Exact epoch milliseconds (with fraction) of a timestamp, as a double."""
    return F.unix_micros(_col(ts)) / 1000.0


def utc_hour_from_ms(ms: Column | str) -> Column:
    """UTC hour of day (0-23) of epoch milliseconds; null when the time is
    null or out of range."""
    whole = truncated_epoch_ms(ms)
    return (F.pmod(whole, F.lit(MS_PER_DAY)) / 3_600_000).cast("int")
