"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but these: the space and the characters 0x09 to 0x0D.
GAPS = " \t\n\v\f\r"


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    trimmed = F.btrim(text_or_empty(text), F.lit(GAPS))
    return F.when(trimmed == "", F.expr("cast(array() as array<string>)")).otherwise(F.split(trimmed, "[ \t-\r]+"))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An array expression used inside a lambda would otherwise be evaluated
    again for every element the lambda visits.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
