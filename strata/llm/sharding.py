"""Shards of equal row counts, cut from rows in Hilbert-curve order.

The curve visits the cells of a grid over several columns so that consecutive
cells touch. A run of it is compact in every column, and a reader that filters
by any of them can skip most shards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.columns import bind
from strata.llm.ranks import ranked

#: Every column's values are cut into two to the power of this many ranges.
BITS = 5


def hilbert_index(axes: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a grid cell, given as one number of ``bits`` bits per axis.

    Each bit, from the highest, says in which half a cell lies. Halves are
    flipped and axes swapped so that the curve enters the next half where it left
    the last one; a Gray code of the result then gives the position.
    """
    n = len(axes)

    def turn(x: Column, bit: Column, axis: int) -> Column:
        low = bit - 1
        if axis == 0:
            swapped = x
        else:
            swap = F.get(x, F.lit(0)).bitwiseXOR(F.get(x, F.lit(axis))).bitwiseAND(low)
            swapped = F.transform(x, lambda v, i: F.when(i.isin(0, axis), v.bitwiseXOR(swap)).otherwise(v))
        flipped = F.transform(x, lambda v, i: F.when(i == 0, v.bitwiseXOR(low)).otherwise(v))
        return F.when(F.get(x, F.lit(axis)).bitwiseAND(bit) != 0, flipped).otherwise(swapped)

    def turn_all(x: Column, bit: Column) -> Column:
        return reduce(lambda cell, axis: bind(cell, lambda c: turn(c, bit, axis)), range(n), x)

    def position(x: Column) -> Column:
        # Each axis takes up the bits of those before it.
        gray = [reduce(Column.bitwiseXOR, [F.get(x, F.lit(i)) for i in range(axis + 1)]) for axis in range(n)]
        low_bits = [F.when(gray[-1].bitwiseAND(1 << b) != 0, (1 << b) - 1).otherwise(0) for b in range(1, bits)]
        undo = reduce(Column.bitwiseXOR, low_bits, F.lit(0))
        places = [(b, axis) for b in range(bits) for axis in range(n)]
        return bind(
            F.transform(F.array(*gray), lambda v: v.bitwiseXOR(undo)),
            lambda g: reduce(
                Column.bitwiseOR,
                [
                    F.shiftleft(F.shiftright(F.get(g, F.lit(axis)), b).bitwiseAND(1).cast("long"), b * n + n - 1 - axis)
                    for b, axis in places
                ],
            ),
        )

    cell = F.array(*[a.cast("int") for a in axes])
    highest_first = F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)])
    return bind(F.aggregate(highest_first, cell, turn_all), position)


def as_number(column: str, kind: T.DataType) -> Column:
    """A number in the same order as the column: text by its first seven bytes, null first."""
    if isinstance(kind, T.StringType):
        start = F.rpad(F.substring(F.hex(F.substring(column, 1, 7)), 1, 14), 14, "0")
        return F.coalesce(F.conv(start, 16, 10).cast("double"), F.lit(-1.0))
    number = F.col(column).cast("double")
    return F.when(number.isNull() | F.isnan(number), -float("inf")).otherwise(number)


def curve_position(rows: DataFrame, columns: list[str], bits: int = BITS) -> Column:
    """Each row's position on the curve over ``columns``.

    A column's ranges hold about equally many rows, as far as its values
    allow; their bounds come from one pass over all rows.
    """
    numbers = [as_number(c, rows.schema[c].dataType) for c in columns]
    steps = [i / 2**bits for i in range(1, 2**bits)]
    bounds = rows.agg(*[F.percentile_approx(n, steps, 10_000) for n in numbers]).first()
    axes = [F.size(F.filter(F.array(*map(F.lit, cuts or [])), lambda cut: cut < n)) for cuts, n in zip(bounds, numbers)]
    return hilbert_index(axes, bits)


def curve_shards(rows: DataFrame, columns: list[str], shards: int, within: list[str]) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: runs along the curve whose row counts differ by one at most.

    Rows of one cell are sorted by the columns ``within``, so rows that agree in
    them lie together. Slots count from 0 in each shard. Null has a place of its
    own in every column, and an empty table gives none.
    """
    placed, total = ranked(rows.withColumn("_curve", curve_position(rows, columns)), ["_curve", *within])
    # Whole-number division: shard s begins at the first place with place * shards >= s * total.
    numbered = placed.withColumn("shard", F.expr(f"place * {shards} div {max(total, 1)}"))
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return numbered.withColumn("slot", F.col("place") - first).withColumn("shard", F.col("shard").cast("int")).drop("_curve", "place")
