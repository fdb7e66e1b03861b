"""Tables replaced atomically by switching between immutable versions.

Plain Parquet cannot take a complete-mode stream. A :class:`SnapshotTable`
writes each new state of the table into a fresh version folder and only then
makes it current, so a reader sees either the old or the new contents, never
a mix. A version is named after the micro-batch that wrote it. A batch that is
run again after a crash writes its version again, and the new folder takes the
place of the old one: the query has to run the batch in full, or its
aggregation state would not be saved.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources import fs

_SEP = "@"


def batch_version(batch_id: int) -> str:
    return f"{batch_id:012d}"


def committed_versions(spark: SparkSession, folder: str) -> dict[str, str]:
    """Versions in ``folder`` mapped to their subfolders, in commit order.

    Of several attempts at one version the last finished one counts.
    """
    names = [n for n in fs.list_names(spark, folder) if _SEP in n]
    return {n.split(_SEP, 1)[0]: n for n in names if fs.exists(spark, f"{folder}/{n}/_SUCCESS")}


def new_attempt(spark: SparkSession, folder: str, version: str) -> str:
    """A new subfolder for ``version`` that sorts after all earlier attempts at it."""
    earlier = sum(n.startswith(version + _SEP) for n in fs.list_names(spark, folder))
    return f"{version}{_SEP}{earlier:04d}-{uuid.uuid4().hex[:8]}"


class SnapshotTable:
    """A folder of committed versions; the greatest version is the table.

    Version names sort in commit order: a batch's version is its zero-padded
    batch id, and a truncation between batches appends ``.e`` to the current
    version, which sorts after it and before the next batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        name: str | None = None,
        keep: int = 2,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.partition_by = tuple(partition_by)
        self.path = path.rstrip("/")
        self.schema = schema
        self.name = name
        self.keep = keep
        self._versions_dir = f"{self.path}/_versions"
        self._written: list[str] = []

    # -- discovery -----------------------------------------------------
    def committed(self) -> dict[str, str]:
        """Committed versions mapped to their folders."""
        return committed_versions(self.spark, self._versions_dir)

    def current_version(self) -> str | None:
        return max(self.committed(), default=None)

    def holds_batches(self) -> bool:
        """True once a stream has written the table."""
        return any(v[:1].isdigit() for v in self.committed())

    def location(self) -> str | None:
        committed = self.committed()
        return f"{self._versions_dir}/{committed[max(committed)]}" if committed else None

    def read(self) -> DataFrame:
        """The table's rows as of the latest committed version."""
        folder = self.location()
        if folder is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(folder)

    # -- writes ----------------------------------------------------------
    def _commit(self, rows: DataFrame, version: str) -> None:
        folder = f"{self._versions_dir}/{new_attempt(self.spark, self._versions_dir, version)}"
        typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        typed.write.mode("errorifexists").partitionBy(*self.partition_by).parquet(folder)
        self._written.append(folder)
        self._point_catalog(rows.sparkSession)
        self._prune()

    def _point_catalog(self, session: SparkSession) -> None:
        if self.name and session.catalog.tableExists(self.name):
            session.sql(f"ALTER TABLE {self.name} SET LOCATION '{self.location()}'")
            session.catalog.refreshTable(self.name)

    def _prune(self) -> None:
        # Only versions this object wrote in this run are removed, keeping the
        # newest few so that readers of the previous version can finish.
        while len(self._written) > self.keep:
            fs.delete(self.spark, self._written.pop(0), recursive=True)

    def initialise(self) -> str:
        """Commit an empty first version unless one exists; return the
        current folder."""
        if not self.committed():
            self._commit(self.spark.createDataFrame([], self.schema), "")
        return self.location()

    def overwrite(self, rows: DataFrame) -> str:
        """Replace the table by ``rows`` outside of any stream (a rerun of a
        batch job); returns the new version's folder."""
        self._commit(rows, self.current_version() or "b")
        return self.location()

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Make ``rows`` the whole table as of ``batch_id`` (complete mode)."""
        self._commit(rows, batch_version(batch_id))

    def truncate(self) -> None:
        """Empty the table without touching any writer's state."""
        self._commit(self.spark.createDataFrame([], self.schema), (self.current_version() or "") + ".e")
