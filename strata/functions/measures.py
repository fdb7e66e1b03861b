"""Aggregate measures with the layer's rounding and overflow rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(value: Column | str) -> Column:
    """Round a double half up to two decimals (applied after summing)."""
    return F.round(_col(value), 2)


def rounded_sum(value: Column | str) -> Column:
    """Sum skipping nulls (all-null gives null), then round half up to cents."""
    return round2(F.sum(_col(value)))


def checked_int32(total: Column, what: str = "total") -> Column:
    """Narrow a 64-bit total to 32 bits, failing the job instead of wrapping.

    The check is explicit so it holds whatever the session's ANSI setting is.
    """
    return F.when(total.isNull() | total.between(INT32_MIN, INT32_MAX), total.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} does not fit a 32-bit integer: "), total.cast("string")))
    )


def int32_sum(value: Column | str, what: str = "passenger total") -> Column:
    """Sum of an int column as a 32-bit int; raises on overflow, null if all null."""
    return checked_int32(F.sum(_col(value)), what)
