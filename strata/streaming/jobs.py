"""The three layer jobs as Structured Streaming queries, and the pipeline
that chains them through their tables.

Each job has its own checkpoint under the store's root, so it resumes from
its own offsets (and, for gold, its own aggregation state) after a restart.
The jobs are linked only by tables, so each can lag the one before it; a
result is compared across layers only after all have drained.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.operators.layers import parse_messages, silver_rows, vendor_totals
from strata.streaming.tables import BRONZE, GOLD, SILVER, LayerStore

MessageSource = Callable[[SparkSession], DataFrame]


@dataclass(frozen=True)
class Intake:
    """How much a layer takes from the table before it per micro-batch.

    At most ``rows`` rows, as up to ``files`` files: each layer writes files
    of at most ``rows / files`` rows for the next one to take.
    """

    rows: int
    files: int = 8

    @property
    def files_per_batch(self) -> int:
        return max(1, min(self.files, self.rows))

    @property
    def rows_per_file(self) -> int:
        return max(1, self.rows // self.files_per_batch)


@dataclass(frozen=True)
class MicroBatch:
    """What a stream reports of one micro-batch: the rows it took, and the rows
    and bytes of its state afterwards."""

    batch_id: int
    rows: int
    state_rows: int
    state_bytes: int


def micro_batches(query: StreamingQuery) -> dict[int, MicroBatch]:
    """The batches with input among the query's latest progress reports."""
    found = {}
    for report in query.recentProgress:
        if report.numInputRows:
            state = report.stateOperators
            found[report.batchId] = MicroBatch(
                report.batchId, report.numInputRows, sum(s.numRowsTotal for s in state), sum(s.memoryUsedBytes for s in state)
            )
    return found


def run_to_end(query: StreamingQuery) -> dict[int, MicroBatch]:
    """Wait for a bounded query to end and return its batches.

    Spark keeps only the latest reports, so they are gathered while it runs.
    """
    found: dict[int, MicroBatch] = {}
    ended = False
    while not ended:
        ended = query.awaitTermination(2)
        found |= micro_batches(query)
    return found


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_append(
    store: LayerStore,
    rows: DataFrame,
    key: str,
    job: str,
    available_now: bool = False,
    interval: str | None = None,
    intake: Intake | None = None,
) -> StreamingQuery:
    """Append a stream to a layer table through Spark's file sink.

    Checks first that the table and the checkpoint belong together. Rows are
    matched to the table's declared columns by name (ignoring case) and type;
    a column that the rows lack is an error, never filled with nulls.
    """
    store.guard_checkpoint(key, job)
    layer = store.layers[key]
    present = {name.lower() for name in rows.columns}
    missing = [name for name in layer.schema.fieldNames() if name.lower() not in present]
    if missing:
        raise ValueError(f"rows for {layer.table} lack the columns {', '.join(missing)}")
    writer = (
        rows.to(layer.schema)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", store.table_path(key))
        .option("checkpointLocation", store.checkpoint_path(job))
        .queryName(f"{job}_{store.root.rsplit('/', 1)[-1]}")
    )
    if intake:
        writer = writer.option("maxRecordsPerFile", str(intake.rows_per_file))
    return _trigger(writer, available_now, interval).start()


def table_stream(store: LayerStore, key: str, job: str, intake: Intake | None = None) -> DataFrame:
    return store.stream(key, job, intake.files_per_batch if intake else None)


def start_bronze(
    store: LayerStore,
    source: MessageSource,
    available_now: bool = False,
    interval: str | None = None,
    intake: Intake | None = None,
) -> StreamingQuery:
    """Messages to the bronze table, with the payload fields that the table has as columns."""
    rows = parse_messages(source(store.spark), store.layers[BRONZE.key].schema.fieldNames())
    return start_append(store, rows, BRONZE.key, "bronze", available_now, interval, intake)


def start_silver(
    store: LayerStore,
    available_now: bool = False,
    interval: str | None = None,
    bronze: DataFrame | None = None,
    intake: Intake | None = None,
) -> StreamingQuery:
    """Silver rows from the bronze table's stream (or another bronze-shaped stream)."""
    bronze = table_stream(store, BRONZE.key, "silver", intake) if bronze is None else bronze
    return start_append(store, silver_rows(bronze), SILVER.key, "silver", available_now, interval, intake)


def start_gold(
    store: LayerStore,
    available_now: bool = False,
    interval: str | None = None,
    silver: DataFrame | None = None,
    intake: Intake | None = None,
) -> StreamingQuery:
    """Running per-vendor totals over the silver table's stream (or another
    silver-shaped stream), rewriting the gold table each micro-batch.

    State keeps the unrounded sums per vendor (one row per vendor) and is
    never evicted: late rows always count.
    """
    store.guard_checkpoint(GOLD.key, "gold")
    table = store.snapshot_table(GOLD.key)
    silver = table_stream(store, SILVER.key, "gold", intake) if silver is None else silver
    writer = (
        vendor_totals(silver)
        .writeStream.outputMode("complete")
        .foreachBatch(table.replace)
        .option("checkpointLocation", store.checkpoint_path("gold"))
        .queryName(f"gold_{store.root.rsplit('/', 1)[-1]}")
    )
    return _trigger(writer, available_now, interval).start()


class LayerPipeline:
    """Bronze, silver and gold as three streams linked by their tables.

    ``start`` runs them live (micro-batches back to back, or every
    ``interval``); ``drain`` waits until each, in layer order, has processed
    everything available; ``run_available`` is the bounded form for backfills
    and schedules: each layer processes what is there and stops.

    ``intake`` limits what silver and gold take per micro-batch. How much
    bronze takes is an option of its source, such as files or offsets per
    trigger. ``batches`` holds what each layer reported of its micro-batches,
    by batch id, as of the last drain or bounded run.
    """

    def __init__(self, store: LayerStore, source: MessageSource, interval: str | None = None, intake: Intake | None = None):
        self.store = store
        self.source = source
        self.interval = interval
        self.intake = intake
        self.queries: list[StreamingQuery] = []
        self.batches: dict[str, dict[int, MicroBatch]] = {key: {} for key in (BRONZE.key, SILVER.key, GOLD.key)}

    def start(self) -> "LayerPipeline":
        self.store.create()
        options = {"interval": self.interval, "intake": self.intake}
        self.queries = [
            start_bronze(self.store, self.source, **options),
            start_silver(self.store, **options),
            start_gold(self.store, **options),
        ]
        return self

    def drain(self) -> "LayerPipeline":
        for q, seen in zip(self.queries, self.batches.values()):
            q.processAllAvailable()
            seen |= micro_batches(q)
        return self

    def stop(self) -> None:
        for q in self.queries:
            q.stop()
        for q in self.queries:
            if q.exception() is not None:
                raise RuntimeError(f"stream {q.name} failed") from None
        self.queries = []

    def run_available(self) -> "LayerPipeline":
        self.store.create()
        options = {"available_now": True, "intake": self.intake}
        self.batches[BRONZE.key] |= run_to_end(start_bronze(self.store, self.source, **options))
        self.batches[SILVER.key] |= run_to_end(start_silver(self.store, **options))
        self.batches[GOLD.key] |= run_to_end(start_gold(self.store, **options))
        return self

    def gold(self) -> DataFrame:
        return self.store.scan(GOLD.key)
