"""Positions of rows in a sorted table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import new_work_dir

# monotonically_increasing_id counts rows in the low bits, partitions above them.
_ROW_BITS = 33


def ranked(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
    """``rows`` with ``place``, their position from 0 in the order of ``keys``, and how many they are.

    The table is sorted by range and written once. Every partition's rows are
    then numbered from the end of the partitions before it. Rows equal in all
    keys get different places, in no promised order.
    """
    folder = f"{new_work_dir(rows.sparkSession, 'ranked')}/rows"
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.withColumn("_at", F.monotonically_increasing_id()).write.parquet(folder)
    written = rows.sparkSession.read.parquet(folder)
    part = F.shiftright("_at", _ROW_BITS)
    parts = written.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    starts, total = [], 0
    for number, n in sorted(parts.collect()):  # one row per partition
        starts.append((number, total))
        total += n
    before = rows.sparkSession.createDataFrame(starts, "_part bigint, _start bigint")
    placed = written.withColumn("_part", part).join(F.broadcast(before), "_part")
    in_part = F.col("_at").bitwiseAND((1 << _ROW_BITS) - 1)
    return placed.withColumn("place", F.col("_start") + in_part).drop("_part", "_start", "_at"), total
