"""The layer tables: creation, batch scans and deletes.

Bronze and silver are append tables written by Spark's file sink, whose log
(``_spark_metadata``) makes every committed micro-batch visible exactly once.
Gold is a :class:`~strata.streaming.snapshots.SnapshotTable` so that a
complete rewrite per micro-batch is atomic. All three are registered in the
session catalog under their layer names, so ``SELECT * FROM
streaming_gold.Taxi`` works, and all live under one root together with the
jobs' checkpoints.

The root also keeps each table's definition, so any later session can work on
the tables knowing nothing but the root. Rows are deleted by moving a point in
time: files written up to it no longer count. No file is removed, so a delete
is atomic, and any session may do it. Rows that are to outlive that point are
kept as further spans of files, which is how tables are compacted,
cleared of some rows or taken back to an earlier state.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.layers import BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA
from strata.sources import fs
from strata.streaming.snapshots import SnapshotTable


#: The folder of a table that its stream writes.
STREAMED = "data"


@dataclass(frozen=True)
class Span:
    """The files of a table's folder that were written in a span of time
    (epoch milliseconds, after ``since`` and up to ``until``; 0 is no bound)."""

    folder: str
    since: int = 0
    until: int = 0

    def read_options(self) -> dict[str, str]:
        # Spark's own bounds leave out the given moment on both sides.
        bounds = {"modifiedAfter": self.since, "modifiedBefore": self.until and self.until + 1}
        options = {name: _utc_text(ms) for name, ms in bounds.items() if ms}
        return options | {"timeZone": "UTC"} if options else {}


def _utc_text(ms: int) -> str:
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None).isoformat(timespec="milliseconds")


@dataclass(frozen=True)
class Layer:
    key: str
    table: str
    schema: T.StructType
    append: bool
    #: Rows count if their file was written after this time (epoch milliseconds).
    since: int = 0
    #: Rows that count besides those.
    kept: tuple[Span, ...] = ()
    #: How often the job that writes the table was told to start over.
    restarts: int = 0

    def to_json(self) -> str:
        fields = {"key": self.key, "table": self.table, "append": self.append, "since": self.since}
        fields |= {"kept": [asdict(span) for span in self.kept], "restarts": self.restarts}
        return json.dumps(fields | {"schema": self.schema.jsonValue()}, indent=1)

    @staticmethod
    def from_json(text: str) -> "Layer":
        fields = json.loads(text)
        kept = tuple(Span(**span) for span in fields.get("kept", ()))
        return Layer(**fields | {"schema": T.StructType.fromJson(fields["schema"]), "kept": kept})

    def spans(self) -> tuple[Span, ...]:
        """All that an append table holds: what its stream writes, then what was kept."""
        return (Span(STREAMED, self.since), *self.kept)

    def read_options(self) -> dict[str, str]:
        return {"ignoreMissingFiles": "true"} | Span(STREAMED, self.since).read_options() if self.append else {}


# The three layer tables as the setup script declares them.
BRONZE = Layer("bronze", "streaming_bronze.Taxi", BRONZE_SCHEMA, True)
SILVER = Layer("silver", "streaming_silver.Taxi", SILVER_SCHEMA, True)
GOLD = Layer("gold", "streaming_gold.Taxi", GOLD_SCHEMA, False)
LAYERS = (BRONZE, SILVER, GOLD)


def private_layers(layers: tuple[Layer, ...], suffix: str) -> tuple[Layer, ...]:
    """The same layers in schemas of their own, for runs that must not meet the
    shared tables in the catalog."""
    return tuple(replace(layer, table=layer.table.replace(".", f"_{suffix}.", 1)) for layer in layers)


def ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


class CheckpointMismatch(RuntimeError):
    """A stream would start on a table that already holds rows while its
    checkpoint is new or missing. Its batch ids would start again at 0: Spark's
    file sink silently skips ids it has seen, and gold's old versions would
    outrank the new ones."""


class LayerStore:
    """One storage root holding the layer tables and the jobs' checkpoints.

    ``layers`` names the tables to work on; a table that the root already holds
    keeps its own definition. Without ``layers`` the store takes all tables of
    the root, or the three standard ones if the root is new.
    """

    def __init__(self, spark: SparkSession, root: str, layers: Sequence[Layer] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        held = {key: self._held(key) for key in fs.list_names(spark, self._definitions())}
        given = (list(held.values()) or LAYERS) if layers is None else layers
        self.layers = {layer.key: held.get(layer.key, layer) for layer in given}
        self._gold = {layer.key: self._snapshots(layer) for layer in self.layers.values() if not layer.append}

    def _snapshots(self, layer: Layer) -> SnapshotTable:
        return SnapshotTable(self.spark, self.table_path(layer.key), layer.schema, layer.table)

    # -- locations -----------------------------------------------------
    def _attempt(self, job: str) -> str:
        """The job's name, numbered if it was told to start over; a table's job bears the table's key."""
        restarts = self.layers[job].restarts if job in self.layers else 0
        return f"{job}-{restarts}" if restarts else job

    def table_path(self, key: str) -> str:
        return f"{self.root}/{self._attempt(key)}/{STREAMED}"

    def checkpoint_path(self, job: str) -> str:
        return f"{self.root}/_checkpoints/{self._attempt(job)}"

    def snapshot_table(self, key: str) -> SnapshotTable:
        return self._gold[key]

    # -- definitions -----------------------------------------------------
    def _definitions(self, key: str = "") -> str:
        return f"{self.root}/_definitions/{key}".rstrip("/")

    def _numbered(self, key: str) -> list[str]:
        return [n for n in fs.list_names(self.spark, self._definitions(key)) if n[:1].isdigit()]

    def _held(self, key: str) -> Layer:
        return Layer.from_json(fs.read_text(self.spark, f"{self._definitions(key)}/{self._numbered(key)[-1]}"))

    def _define(self, layer: Layer) -> None:
        """Keep a definition under the next number; the last one holds."""
        fs.write_text(self.spark, f"{self._definitions(layer.key)}/{len(self._numbered(layer.key)):06d}.json", layer.to_json())
        self.layers[layer.key] = layer

    # -- setup -----------------------------------------------------------
    def create(self) -> "LayerStore":
        """Create schemas and tables if missing (idempotent).

        A table that the catalog already holds under another root is an error:
        its readers would silently see this root's rows instead.
        """
        for layer in self.layers.values():
            # The name is a view over numbered tables once the table has kept rows.
            held = self._catalog_location(layer.table) or self._catalog_location(f"{layer.table}_0")
            if held is not None and not held.startswith(f"{self._qualified(self.root)}/"):
                raise RuntimeError(f"{layer.table} already exists at {held}; choose other layer names or that root")
        for layer in self.layers.values():
            if not self._numbered(layer.key):
                self._define(layer)
            schema_name = layer.table.split(".")[0]
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema_name} LOCATION '{self.root}/{schema_name}'")
            if layer.kept:
                self._name_spans(layer.key)
                continue
            if layer.append:
                location = self.table_path(layer.key)
                fs.mkdirs(self.spark, location)
            else:
                location = self._gold[layer.key].initialise()
            options = ", ".join(f"{k} '{v}'" for k, v in layer.read_options().items())
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {layer.table} ({ddl_columns(layer.schema)}) "
                f"USING parquet {f'OPTIONS ({options})' if options else ''} LOCATION '{location}'"
            )
            current = self._catalog_location(layer.table)
            if current is not None and current.rstrip("/") != self._qualified(location):
                self.spark.sql(f"ALTER TABLE {layer.table} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(layer.table)
        return self

    def _name_spans(self, key: str) -> None:
        """Make the catalog name of a table with kept rows a view over its spans."""
        layer = self.layers[key]
        names = [f"{layer.table}_{place}" for place in range(len(layer.spans()))]
        for name, span in zip(names, layer.spans()):
            options = ", ".join(f"{k} '{v}'" for k, v in ({"ignoreMissingFiles": "true"} | span.read_options()).items())
            # The tables have locations of their own, so dropping one removes no file.
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(
                f"CREATE TABLE {name} ({ddl_columns(layer.schema)}) USING parquet OPTIONS ({options}) "
                f"LOCATION '{self.root}/{key}/{span.folder}'"
            )
        if self._catalog_location(layer.table):
            self.spark.sql(f"DROP TABLE {layer.table}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer.table} AS " + " UNION ALL ".join(f"SELECT * FROM {n}" for n in names))

    def set_up_again(self) -> "LayerStore":
        """The setup script as a whole: create what is missing, keep what exists, empty all tables."""
        self.create()
        for key in self.layers:
            self.delete_all_rows(key)
        return self

    def add_columns(self, key: str, columns: T.StructType) -> None:
        """Widen an append table. Rows it already holds have null in the new columns.

        Jobs that run keep the columns they started with and fill the new ones
        after a restart from their checkpoint.
        """
        layer = self.layers[key]
        known = {name.lower() for name in layer.schema.fieldNames()}
        new = T.StructType([f for f in columns.fields if f.name.lower() not in known])
        if new.fields:
            if not layer.kept:
                self.spark.sql(f"ALTER TABLE {layer.table} ADD COLUMNS ({ddl_columns(new)})")
            self._define(replace(layer, schema=T.StructType(layer.schema.fields + new.fields)))
            if layer.kept:
                self._name_spans(key)

    def _catalog_location(self, table: str) -> str | None:
        if not self.spark.catalog.tableExists(table):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
        return rows[0]["data_type"].rstrip("/") if rows else None

    def _qualified(self, path: str) -> str:
        sc = self.spark.sparkContext
        jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
        fsys = jpath.getFileSystem(sc._jsc.hadoopConfiguration())
        return str(fsys.makeQualified(jpath).toString()).rstrip("/")

    # -- reads -----------------------------------------------------------
    def scan(self, key: str) -> DataFrame:
        """All current rows of a layer table as a batch.

        Reads by path, so the DataFrame keeps pointing at the same committed
        contents even if the catalog entry is later re-pointed. Rows committed
        after the session first opened the table are included.
        """
        layer = self.layers[key]
        if not layer.append:
            return self._gold[key].read()
        return reduce(DataFrame.unionByName, [self._scan_span(layer, span) for span in layer.spans()])

    def _scan_span(self, layer: Layer, span: Span) -> DataFrame:
        reader = self.spark.read.schema(layer.schema).option("ignoreMissingFiles", "true").options(**span.read_options())
        return reader.parquet(f"{self.root}/{layer.key}/{span.folder}")

    def data_files(self, key: str) -> DataFrame:
        """The files that hold an append table's current rows: path, bytes and rows."""
        layer = self.layers[key]
        columns = ["_metadata.file_path", "_metadata.file_size"]
        rows = reduce(DataFrame.union, [self._scan_span(layer, span).select(*columns) for span in layer.spans()])
        return rows.groupBy(F.col("file_path").alias("path"), F.col("file_size").alias("bytes")).agg(F.count(F.lit(1)).alias("rows"))

    def scan_table(self, key: str) -> DataFrame:
        """The same rows through the catalog name (``SELECT * FROM ...``)."""
        table = self.layers[key].table
        for place in range(len(self.layers[key].spans()) if self.layers[key].kept else 0):
            self.spark.catalog.refreshTable(f"{table}_{place}")
        self.spark.catalog.refreshTable(table)
        return self.spark.sql(f"SELECT * FROM {table}")

    def stream(self, key: str, job: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """An append table read as a stream by ``job``: existing rows first, then each append.

        Rows deleted before the job's first start are not part of its input.
        Later deletes retract nothing: the job still gets rows it had not read
        yet. Files that someone removed are skipped instead of failing the stream.
        """
        layer = self.layers[key]
        reader = self.spark.readStream.schema(layer.schema).option("ignoreMissingFiles", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        written = F.unix_millis("_metadata.file_modification_time")
        parts = []
        for span in self._first_spans(key, job):
            rows = reader.parquet(f"{self.root}/{key}/{span.folder}")
            rows = rows.where(written > span.since) if span.since else rows
            parts.append(rows.where(written <= span.until) if span.until else rows)
        return reduce(DataFrame.unionByName, parts)

    def _first_spans(self, key: str, job: str) -> tuple[Span, ...]:
        """What the table held when the job first started, kept for its restarts."""
        note = f"{self.root}/_readers/{self._attempt(job)}-{key}"
        if fs.exists(self.spark, note):
            return tuple(Span(**span) for span in json.loads(fs.read_text(self.spark, note)))
        spans = self.layers[key].spans()
        if self.checkpoint_started(job) or spans == (Span(STREAMED),):
            return (Span(STREAMED),)
        fs.write_text(self.spark, note, json.dumps([asdict(span) for span in spans]))
        return spans

    # -- guards and deletes ----------------------------------------------
    def table_has_rows(self, key: str) -> bool:
        """True once a job has written the table, deleted rows included."""
        layer = self.layers[key]
        if not layer.append:
            return self._gold[key].holds_batches()
        folder = self.table_path(key)
        committed_batches = [n for n in fs.list_names(self.spark, f"{folder}/_spark_metadata") if n[:1].isdigit()]
        return bool(committed_batches) or any(n.startswith("part-") for n in fs.list_names(self.spark, folder))

    def checkpoint_started(self, job: str) -> bool:
        """A planned batch is enough: a first batch that reached the table but was
        not committed is finished by the restart."""
        return any(n.isdigit() for n in fs.list_names(self.spark, f"{self.checkpoint_path(job)}/offsets"))

    def guard_checkpoint(self, key: str, job: str) -> None:
        """Refuse to start a job whose table was written before but whose
        checkpoint is new or missing."""
        if self.table_has_rows(key) and not self.checkpoint_started(job):
            raise CheckpointMismatch(
                f"{self.layers[key].table} already holds rows but checkpoint {self.checkpoint_path(job)} "
                "is new or missing; restore the checkpoint or write to a new root"
            )

    def delete_all_rows(self, key: str) -> None:
        """Delete every row of a layer table; keep the table, its log and the
        jobs' checkpoints and state.

        Works from any session and while streams run. Downstream jobs receive
        no retractions, and the gold state keeps counting the deleted rows.
        The files stay until the storage is cleaned up.
        """
        layer = self.layers[key]
        if not layer.append:
            self._gold[key].truncate()
            return
        if layer.kept:
            self.replace_rows(key, lambda rows: rows.where("false"))
            return
        # Batches follow one another, so all later files are newer than these.
        newest = self._newest(self._scan_span(layer, layer.spans()[0]))
        if newest is None:
            return
        self._define(replace(layer, since=newest))
        if self.spark.catalog.tableExists(layer.table):
            options = ", ".join(f"'{k}' = '{v}'" for k, v in self.layers[key].read_options().items())
            self.spark.sql(f"ALTER TABLE {layer.table} SET SERDEPROPERTIES ({options})")
            self.spark.catalog.refreshTable(layer.table)

    @staticmethod
    def _newest(streamed: DataFrame) -> int | None:
        return streamed.select(F.unix_millis(F.max("_metadata.file_modification_time"))).first()[0]

    def replace_rows(self, key: str, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace an append table's current rows by ``change(rows)``, in one step.

        The new rows go to a folder of their own. Rows that the table's stream
        appends meanwhile stay. Jobs that read the table as a stream notice
        nothing: they get the rows they had not read yet as these were, and
        none of the new ones. A job that starts later reads the new ones.
        """
        layer = self.layers[key]
        # Each frame keeps the files it found when it was made.
        parts = [self._scan_span(layer, span) for span in layer.spans()]
        newest = self._newest(parts[0])
        folder = f"rows-{uuid.uuid4().hex[:12]}"
        change(reduce(DataFrame.unionByName, parts)).select(*layer.schema.fieldNames()).write.parquet(f"{self.root}/{key}/{folder}")
        self._hold(key, newest or layer.since, (Span(folder),))

    def _hold(self, key: str, since: int, kept: tuple[Span, ...]) -> None:
        self._define(replace(self.layers[key], since=since, kept=kept))
        self._name_spans(key)

    def held_now(self, key: str) -> tuple[Span, ...]:
        """The append table's current rows, to be given to :meth:`take_back` later."""
        streamed, *kept = self.layers[key].spans()
        newest = self._newest(self._scan_span(self.layers[key], streamed))
        return tuple(kept) if newest is None else (replace(streamed, until=newest), *kept)

    def take_back(self, key: str, held: tuple[Span, ...]) -> None:
        """Make an append table hold just the rows it held then. No row is copied."""
        if not held:
            self.delete_all_rows(key)
            return
        layer = self.layers[key]
        newest = self._newest(self._scan_span(layer, layer.spans()[0]))
        self._hold(key, newest or layer.since, held)

    def start_over(self, key: str) -> None:
        """Let the job that writes a table of totals count again from nothing.

        The job must be stopped. When it next starts, it has a new checkpoint
        and reads all that the table before it then holds; until it has run,
        the totals are empty.
        """
        self._define(replace(self.layers[key], restarts=self.layers[key].restarts + 1))
        self._gold[key] = self._snapshots(self.layers[key])
        self.create()
