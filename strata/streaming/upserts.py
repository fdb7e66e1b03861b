"""Tables kept up to date by key, a few parts at a time.

A stream in update mode, or one that merges each micro-batch's sums into stored
ones, changes a few keys per batch. A :class:`KeyedTable` is cut into parts by
its key, and a micro-batch writes only the parts that hold its keys again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.times import utc_date
from strata.sources import fs
from strata.streaming.snapshots import batch_version, committed_versions, new_attempt

_PART = "part"


def by_hash(key: str, parts: int = 16) -> Column:
    """Deal keys to a fixed number of parts; null is a key like any other."""
    return F.pmod(F.hash(key), F.lit(parts))


def by_day(time: str) -> Column:
    """One part per UTC day, for keys that hold a time: late rows rewrite their day only."""
    return utc_date(time)


class KeyedTable:
    """A table whose parts are each replaced as a whole.

    Each micro-batch writes the new contents of the parts it changed to a
    folder of its own; the newest finished folder that holds a part is that
    part. A batch that is run again after a crash starts from the parts as they
    were before it, so nothing is counted twice. ``part`` must depend on the
    key alone and yield plain letters, digits or dashes.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, part: Column):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.part = F.coalesce(part.cast("string"), F.lit("none"))
        # For every part, the versions that hold it, oldest first. Folders are
        # listed once; afterwards this table's own batches are the only news.
        self._held: dict[str, list[tuple[str, str]]] = {}
        for version, name in committed_versions(spark, self.path).items():
            self._add(version, name)
        self._written: set[str] = set()

    def _add(self, version: str, name: str) -> list[str]:
        prefix = f"{_PART}="
        parts = [n.removeprefix(prefix) for n in fs.list_names(self.spark, f"{self.path}/{name}") if n.startswith(prefix)]
        for part in parts:
            kept = [v for v in self._held.get(part, []) if v[0] != version]
            self._held[part] = [*kept, (version, f"{self.path}/{name}/{prefix}{part}")]
        return parts

    def read(self, parts: Iterable[str] | None = None, before: str = "~", spark: SparkSession | None = None) -> DataFrame:
        """The rows of the named parts (default: all), as they stood before a version (default: now)."""
        session = spark or self.spark
        chosen = self._held if parts is None else parts
        folders = [max(held) for p in chosen if (held := [v for v in self._held.get(p, []) if v[0] < before])]
        if not folders:
            return session.createDataFrame([], self.schema)
        return session.read.schema(self.schema).parquet(*[folder for _, folder in folders])

    def merge(self, changes: DataFrame, batch_id: int, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[str]:
        """Fold a micro-batch into the parts that hold its keys; returns these parts.

        ``combine(current, changes)`` returns the parts' new rows.
        """
        version = batch_version(batch_id)
        # A streaming aggregate saves its state as it runs, so it runs once.
        changes = changes.withColumn(_PART, self.part).persist()
        try:
            touched = [r[0] for r in changes.select(_PART).distinct().collect()]
            if not touched:
                return []
            current = self.read(touched, version, changes.sparkSession)
            rows = combine(current, changes.drop(_PART)).select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
            name = new_attempt(self.spark, self.path, version)
            rows.withColumn(_PART, self.part).hint("rebalance", _PART).write.partitionBy(_PART).parquet(f"{self.path}/{name}")
        finally:
            changes.unpersist()
        self._written.add(name)
        self._forget(self._add(version, name))
        return sorted(touched)

    def _forget(self, parts: Iterable[str]) -> None:
        # The version before a part's newest is what a repeated batch starts
        # from, and one more serves readers. Older ones go if written in this run.
        for part in parts:
            while len(self._held[part]) > 3:
                _, folder = self._held[part].pop(0)
                if folder.rsplit("/", 2)[-2] in self._written:
                    fs.delete(self.spark, folder, recursive=True)


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def replace_by_key(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Upsert rule for rows that carry a key's full new value (update-mode
    aggregates): changed keys replace their old rows, others are kept.
    Null is a key value of its own."""

    def combine(current: DataFrame, changes: DataFrame) -> DataFrame:
        kept = current.join(changes, null_safe_on(current, changes, keys), "left_anti")
        return kept.unionByName(changes.select(*current.columns))

    return combine
