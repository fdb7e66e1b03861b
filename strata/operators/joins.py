"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are shipped to every task instead of shuffling
# the large side. Zone and fleet registries are a few hundred rows.
BROADCAST_MAX_ROWS = 100_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Column | str | list,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a (possibly streaming) fact table with a static lookup table.

    The lookup is broadcast when it has at most ``max_rows`` rows; otherwise
    the join is left to the planner (sort-merge, or AQE's own runtime
    broadcast when the lookup turns out small after filtering). Counting a
    lookup reads only its Parquet footers and row-group statistics.
    """
    small = lookup.limit(max_rows + 1).count() <= max_rows
    side = F.broadcast(lookup) if small else lookup
    return facts.join(side, on, how)


def zone_id(text: Column) -> Column:
    """A location id sent as text, read as a whole decimal number.

    Plain digits only (leading zeros allowed); anything else, or a number too
    large for an int, gives null and so matches no zone.
    """
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int"))
