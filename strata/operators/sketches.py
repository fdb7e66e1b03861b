"""Approximate and exact distribution summaries that scale with a hot key.

Every summary here aggregates partially before the shuffle, so a vendor that
sends a third of all trips contributes one small sketch per task instead of
all its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def _usable_totals(trips: DataFrame, key: str, value: str) -> DataFrame:
    return trips.select(key, value).where(F.col(value).isNotNull() & ~F.isnan(value))


def approx_distinct_per_key(trips: DataFrame, key: str, value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``value`` per ``key``."""
    return trips.groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("double").alias("zones_estimate"))


def approx_quantiles(trips: DataFrame, key: str = "vendorID", value: str = "totalAmount", accuracy: int = 10_000) -> DataFrame:
    """Per key, approximate p50/p90/p99 with rank error at most n/accuracy.

    The Greenwald-Khanna sketch behind ``percentile_approx`` is merged across
    tasks, so memory is bounded by ``accuracy``, not by the group's size.
    """
    q = F.percentile_approx(value, list(QUANTILES), accuracy)
    return (
        _usable_totals(trips, key, value)
        .groupBy(key)
        .agg(q.alias("q"))
        .select(key, *[F.col("q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(QUANTILES)])
    )


def exact_quantiles(trips: DataFrame, key: str = "vendorID", value: str = "totalAmount") -> DataFrame:
    """Per key, exact p50/p90/p99: the value at 1-based rank ceil(q * n).

    Rows are first counted per (key, value), so the ranking window runs over
    distinct values (bounded by the value domain) rather than over every trip;
    a hot key adds rows to the counts, not to the window.
    """
    counts = _usable_totals(trips, key, value).groupBy(key, value).agg(F.count(F.lit(1)).alias("c"))
    by_value = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select(
        key,
        value,
        F.sum("c").over(by_value).alias("cum"),
        F.sum("c").over(Window.partitionBy(key)).alias("n"),
    )
    picks = [
        F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * F.lit(p)), F.col(value))).alias(f"p{int(round(p * 100))}")
        for p in QUANTILES
    ]
    return ranked.groupBy(key).agg(*picks)


def heavy_hitter_pairs(trips: DataFrame, a: str, b: str, min_share: float = 0.005) -> DataFrame:
    """Pairs (a, b), both non-null, carrying at least ``min_share`` of all such
    trips, with their counts.

    Counts are exact: pair counting aggregates partially before the shuffle
    and the number of distinct pairs is bounded by the zone domain, so a
    sketch would save little. The total is the sum of these counts.
    """
    pairs = trips.select(a, b).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    counted = pairs.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    total = counted.select(F.sum("n")).scalar()
    return counted.where(F.col("n") >= total * F.lit(min_share)).select(a, b, F.col("n").cast("double").alias("trips_estimate"))
