"""The layer jobs run as streams over the trip tables.

Each job gets its own storage root under the session's shared checkpoint
folder, runs until its input is drained, and returns the resulting table as a
batch DataFrame read by path (so it stays valid whatever runs next).
Messages stream from ``trip_messages``; where bronze is already landed,
``trip_records`` stands in for the bronze table.
"""

from __future__ import annotations

import hashlib
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.measures import checked_int32, round2
from strata.functions.payload import PAYLOAD_FIELDS, decode_body
from strata.functions.times import utc_date
from strata.operators import packed, quality, trips, trusted
from strata.operators.layers import (
    BRONZE_SCHEMA,
    SILVER_SCHEMA,
    bronze_rows,
    finish_vendor_totals,
    full_payload_rows,
    parse_messages,
    silver_rows,
    vendor_partials,
    vendor_totals,
)
from strata.session import checkpoint_root, new_work_dir
from strata.sources.messages import MESSAGE_SCHEMA, message_stream
from strata.sources import fs
from strata.sources.tables import TRIP_MESSAGES, TRIP_RECORDS, read_messages, read_taxi_zones, read_trip_records, spread_small_scan, table_pattern
from strata.streaming.jobs import LayerPipeline, start_append, start_bronze, start_gold, start_silver
from strata.streaming.shared import SharedTable, state_on_disk
from strata.streaming.snapshots import SnapshotTable
from strata.streaming.tables import BRONZE, GOLD, LAYERS, SILVER, Layer, LayerStore, private_layers
from strata.streaming.upserts import KeyedTable, by_hash


def messages_source(tables_dir: str):
    """The message stream: all files of the ``trip_messages`` table in ``tables_dir``."""
    return lambda spark: message_stream(spark, table_pattern(tables_dir, TRIP_MESSAGES))


def records_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed bronze records (``trip_records``) as a stream."""
    return message_stream(spark, table_pattern(tables_dir, TRIP_RECORDS), None, max_files_per_trigger, BRONZE_SCHEMA)


def new_store(spark: SparkSession, name: str, layers: tuple[Layer, ...] = LAYERS) -> LayerStore:
    """A new store with catalog names of its own."""
    root = new_work_dir(spark, name)
    return LayerStore(spark, root, private_layers(layers, root.rsplit("-", 1)[-1])).create()


# -- the three layers ------------------------------------------------------------


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream messages into the bronze table; one typed row per message."""
    store = new_store(spark, "bronze")
    start_bronze(store, messages_source(tables_dir), available_now=True).awaitTermination()
    return store.scan(BRONZE.key)


def silver_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed bronze records into the silver table."""
    store = new_store(spark, "silver")
    start_silver(store, available_now=True, bronze=records_stream(spark, tables_dir)).awaitTermination()
    return store.scan(SILVER.key)


def gold_vendor_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-vendor totals over conformed records, rewriting gold per batch."""
    store = new_store(spark, "gold")
    silver = silver_rows(records_stream(spark, tables_dir))
    start_gold(store, available_now=True, silver=silver).awaitTermination()
    return store.scan(GOLD.key)


def layers_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three live chained streams from messages to gold, drained in layer order."""
    pipeline = LayerPipeline(new_store(spark, "layers"), messages_source(tables_dir)).start()
    try:
        pipeline.drain()
    finally:
        pipeline.stop()
    return pipeline.gold()


def layers_batch_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded run: each layer processes everything available, then stops."""
    return LayerPipeline(new_store(spark, "backfill"), messages_source(tables_dir)).run_available().gold()


def read_bronze_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze table, selected by its catalog name after bronze has drained."""
    store = new_store(spark, "read-bronze")
    start_bronze(store, messages_source(tables_dir), available_now=True).awaitTermination()
    return store.scan_table(BRONZE.key)


def read_silver_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver table, selected by its catalog name after silver has drained."""
    store = new_store(spark, "read-silver")
    start_silver(store, available_now=True, bronze=records_stream(spark, tables_dir)).awaitTermination()
    return store.scan_table(SILVER.key)


def read_gold_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold table, selected by its catalog name after gold has drained."""
    store = new_store(spark, "read-gold")
    start_gold(store, available_now=True, silver=silver_rows(records_stream(spark, tables_dir))).awaitTermination()
    return store.scan_table(GOLD.key)


# -- operating the layers --------------------------------------------------------


def preview(rows: DataFrame, limit: int = 20, mode: str = "append") -> DataFrame:
    """At most ``limit`` rows of a stream, kept in memory, for a look at what it
    produces; no layer table or layer checkpoint is touched.

    ``mode`` is "complete" for running totals: the sample is then taken of the
    totals over everything available.
    """
    root = new_work_dir(rows.sparkSession, "preview")
    name = "preview_" + root.rsplit("-", 1)[-1]
    query = (
        rows.limit(limit)
        .writeStream.format("memory")
        .queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return rows.sparkSession.table(name)


def stream_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A bounded sample of the rows that the bronze stream produces."""
    return preview(bronze_rows(messages_source(tables_dir)(spark)))


def stage_previews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded samples of raw messages, decoded bodies, silver rows and gold totals in one table."""
    messages = messages_source(tables_dir)(spark)
    silver = silver_rows(bronze_rows(messages))
    samples = {
        "raw": preview(messages.select("msg_id", "body")),
        "decoded": preview(messages.select("msg_id", decode_body("body").alias("body_text"))),
        "silver": preview(silver.drop("ingestion_Date")),
        "gold": preview(vendor_totals(silver).drop("ingestion_Date"), mode="complete"),
    }
    stages = [rows.select(F.lit(stage).alias("stage"), "*") for stage, rows in samples.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), stages)


def checkpoint_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill bronze, then try to start another bronze job on it with a new
    checkpoint; report whether it was refused (it must be)."""
    store = new_store(spark, "guard")
    start_bronze(store, messages_source(tables_dir), available_now=True).awaitTermination()
    rows = store.scan(BRONZE.key).count()
    refused, message = False, ""
    try:
        start_append(store, bronze_rows(messages_source(tables_dir)(spark)), BRONZE.key, "bronze_fresh", True).stop()
    except RuntimeError as err:
        refused, message = True, str(err)
    schema = "table string, table_rows bigint, checkpoint string, refused boolean, reason string"
    return spark.createDataFrame([(store.layers[BRONZE.key].table, rows, store.checkpoint_path("bronze_fresh"), refused, message)], schema)


def layer_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and passenger totals from messages through bronze and silver
    to gold, taken after every layer has drained."""
    pipeline = LayerPipeline(new_store(spark, "reconcile"), messages_source(tables_dir)).start()
    try:
        pipeline.drain()
    finally:
        pipeline.stop()
    store = pipeline.store
    parsed = bronze_rows(read_messages(spark, tables_dir))

    def layer(name, df, passengers, counted=True):
        rows = F.count(F.lit(1)) if counted else F.lit(None).cast("bigint")
        return df.agg(F.lit(name).alias("layer"), rows.alias("rows"), F.sum(F.col(passengers).cast("bigint")).alias("passengers"))

    return (
        layer("messages", parsed, "passengerCount")
        .unionByName(layer("bronze", store.scan(BRONZE.key), "passengerCount"))
        .unionByName(layer("silver", store.scan(SILVER.key), "passenger_Count"))
        .unionByName(layer("gold", store.scan(GOLD.key), "Total_passengers", counted=False))
    )


# -- wider bronze tables ---------------------------------------------------------

FULL_PAYLOAD_SCHEMA = T.StructType(
    [T.StructField("msg_id", T.LongType()), T.StructField("hub_partition", T.IntegerType()), T.StructField("enqueued_at", T.TimestampType())]
    + [T.StructField(n, t) for n, t in PAYLOAD_FIELDS]
)
BRONZE_FULL = Layer("bronze_full", "streaming_bronze.TaxiFull", FULL_PAYLOAD_SCHEMA, True)
QUARANTINE = Layer(
    "quarantine",
    "streaming_bronze.Quarantine",
    T.StructType([f for f in MESSAGE_SCHEMA.fields if f.name in ("msg_id", "hub_partition", "enqueued_at", "body")]),
    True,
)
DEDUP_SCHEMA = T.StructType([T.StructField("msg_id", T.LongType())] + list(BRONZE_SCHEMA.fields))
BRONZE_DEDUP = Layer("bronze_dedup", "streaming_bronze.TaxiDedup", DEDUP_SCHEMA, True)
ZONED_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("vendorID", T.StringType()),
        T.StructField("pickup_Datetime", T.TimestampType()),
        T.StructField("pu_zone", T.StringType()),
        T.StructField("pu_borough", T.StringType()),
        T.StructField("do_zone", T.StringType()),
        T.StructField("do_borough", T.StringType()),
        T.StructField("totalAmount", T.DoubleType()),
    ]
)
SILVER_ZONED = Layer("silver_zoned", "streaming_silver.TaxiZoned", ZONED_SCHEMA, True)


def bronze_full_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every message with broker metadata and all 21 payload fields."""
    store = new_store(spark, "bronze-full", (BRONZE_FULL,))
    rows = full_payload_rows(messages_source(tables_dir)(spark))
    start_append(store, rows, BRONZE_FULL.key, "bronze_full", available_now=True).awaitTermination()
    return store.scan(BRONZE_FULL.key)


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze gets every message; messages that parse to nothing are also
    copied, raw bytes included, into a quarantine table."""
    store = new_store(spark, "quarantine", (BRONZE, QUARANTINE))
    source = messages_source(tables_dir)
    parsed = full_payload_rows(source(spark), keep=("msg_id", "hub_partition", "enqueued_at", "body"))
    bronze = start_bronze(store, source, available_now=True)
    bad = start_append(store, quality.bad_messages(parsed), QUARANTINE.key, "quarantine", available_now=True)
    bronze.awaitTermination()
    bad.awaitTermination()
    return store.scan(QUARANTINE.key)


def dedup_replayed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows with redelivered copies dropped: one row per message id.

    The streaming dedup state remembers every id seen, with no time limit, so
    a copy arriving after any delay or restart is still dropped. The state
    grows with distinct ids and lies on the executors' disks.
    """
    store = new_store(spark, "dedup", (BRONZE_DEDUP,))
    messages = messages_source(tables_dir)(spark)
    parsed = parse_messages(messages, BRONZE_SCHEMA.fieldNames(), keep=("msg_id",))
    with state_on_disk(spark):
        query = start_append(store, parsed.dropDuplicates(["msg_id"]), BRONZE_DEDUP.key, "bronze_dedup", available_now=True)
    query.awaitTermination()
    return store.scan(BRONZE_DEDUP.key)


def silver_with_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream trips joined with pickup and drop-off zone names; no trip lost."""
    store = new_store(spark, "zoned", (SILVER_ZONED,))
    parsed = full_payload_rows(messages_source(tables_dir)(spark))
    zoned = trips.trips_with_zones(parsed, read_taxi_zones(spark, tables_dir))
    start_append(store, zoned, SILVER_ZONED.key, "silver_zoned", available_now=True).awaitTermination()
    return store.scan(SILVER_ZONED.key)


def add_packed_trips(spark: SparkSession, messages, root: str) -> SharedTable:
    """Bring a bronze table up to date from two streams: every message's own row,
    and the trips that packed messages carry besides.

    ``messages`` gives the message stream of a session. Each stream has its own
    checkpoint under ``root``, so running the job again adds only what is new.
    """
    table = SharedTable(spark, root, f"streaming_bronze.Trips_{root.rsplit('-', 1)[-1]}", packed.PACKED_SCHEMA, ("messages", "packed")).create()
    own = parse_messages(messages(spark), BRONZE_SCHEMA.fieldNames(), keep=("msg_id",)).withColumn("part", F.lit(None).cast("int"))
    running = [
        table.start("messages", own, available_now=True),
        table.start("packed", packed.packed_trips(messages(spark)), available_now=True),
    ]
    for query in running:
        query.awaitTermination()
    return table


def recover_packed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that bronze would lose because one message packs several, as added to the bronze table."""
    table = add_packed_trips(spark, messages_source(tables_dir), new_work_dir(spark, "packed"))
    return table.scan().where(F.col("part").isNotNull())


def write_trusted_trips(messages: DataFrame, root: str) -> tuple[SnapshotTable, SnapshotTable]:
    """Good trips to a trusted table and faulty ones to a quarantine table under
    ``root``, in place of what an earlier run wrote there."""
    spark = messages.sparkSession
    staged = f"{new_work_dir(spark, 'judged')}/trips"
    trusted.judged_trips(trusted.repaired_trips(messages)).write.parquet(staged)
    judged = spark.read.parquet(staged)
    good, faulty = (SnapshotTable(spark, f"{root}/{name}", judged.schema) for name in ("trusted", "quarantine"))
    good.overwrite(judged.where("fault is null"))
    faulty.overwrite(judged.where("fault is not null"))
    return good, faulty


def trusted_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip once, repaired where possible, with the fault of those set aside."""
    messages = spread_small_scan(read_messages(spark, tables_dir))
    good, faulty = write_trusted_trips(messages, new_work_dir(spark, "trusted"))
    return good.read().unionByName(faulty.read())


# -- upserted gold ---------------------------------------------------------------

VENDOR_STATE_SCHEMA = T.StructType(
    [
        T.StructField("vendor_Id", T.StringType()),
        T.StructField("amount_sum", T.DoubleType()),
        T.StructField("distance_sum", T.DoubleType()),
        T.StructField("passenger_sum", T.LongType()),
        T.StructField("latest_ingestion", T.TimestampType()),
    ]
)


def add_vendor_partials(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Fold a batch's per-vendor partial sums into the stored ones (null
    vendor a key of its own); vendors absent from the batch are unchanged."""
    c, n = current.alias("c"), changes.alias("n")
    joined = c.join(n, F.col("c.vendor_Id").eqNullSafe(F.col("n.vendor_Id")), "full_outer")

    def add(col):
        a, b = F.col(f"c.{col}"), F.col(f"n.{col}")
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b).alias(col)

    present = F.col("n.vendor_Id").isNotNull() | F.col("n.amount_sum").isNotNull() | F.col("n.passenger_sum").isNotNull() | F.col("n.latest_ingestion").isNotNull()
    key = F.when(present, F.col("n.vendor_Id")).otherwise(F.col("c.vendor_Id")).alias("vendor_Id")
    return joined.select(
        key,
        add("amount_sum"),
        add("distance_sum"),
        add("passenger_sum"),
        F.greatest(F.col("c.latest_ingestion"), F.col("n.latest_ingestion")).alias("latest_ingestion"),
    )


def upsert_vendor_totals(silver: DataFrame, root: str) -> DataFrame:
    """Merge a silver stream into the vendor sums under ``root`` until it is drained;
    returns the gold rows.

    Each micro-batch rewrites only the parts that hold its vendors. A batch run
    again after a crash starts from the sums before it.
    """
    sums = KeyedTable(silver.sparkSession, f"{root}/gold/data", VENDOR_STATE_SCHEMA, by_hash("vendor_Id"))
    (
        silver.writeStream.foreachBatch(lambda batch, batch_id: sums.merge(vendor_partials(batch), batch_id, add_vendor_partials))
        .option("checkpointLocation", f"{root}/_checkpoints/gold_upsert")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return finish_vendor_totals(sums.read())


def gold_vendor_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold totals maintained by merging each micro-batch's changed vendors
    into the stored sums."""
    return upsert_vendor_totals(silver_rows(records_stream(spark, tables_dir)), new_work_dir(spark, "gold-upsert"))


# -- silver stamps and layouts ---------------------------------------------------


def stamp_ingestion_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the processing-time stamp silver adds: all rows stamped, within
    the run, one stamp per micro-batch.

    Each micro-batch lands in its own ``batch_id=`` folder (a replayed batch
    finds its folder committed and is skipped), which keeps the batch of every
    row visible to the audit.
    """
    root = new_work_dir(spark, "stamps")
    out = f"{root}/silver"

    def land(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out}/batch_id={batch_id}"
        if not fs.exists(batch.sparkSession, f"{folder}/_SUCCESS"):
            batch.write.mode("append").parquet(folder)

    fs.mkdirs(spark, out)  # stays empty when there are no records
    started = int(time.time() * 1_000_000)
    (
        silver_rows(records_stream(spark, tables_dir, max_files_per_trigger=1))
        .writeStream.foreachBatch(land)
        .option("checkpointLocation", f"{root}/_checkpoints/silver")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    ended = int(time.time() * 1_000_000)
    landed_schema = T.StructType(list(SILVER_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])
    landed = spark.read.schema(landed_schema).parquet(out)
    stamp = F.unix_micros("ingestion_Date")
    per_batch = landed.groupBy("batch_id").agg(F.count_distinct("ingestion_Date").alias("stamps"))
    mixed = per_batch.where(F.col("stamps") > 1).select(F.count(F.lit(1))).scalar()
    return landed.agg(
        F.count(F.lit(1)).alias("stamped_rows"),
        F.count(F.when(F.col("ingestion_Date").isNull(), True)).alias("null_stamps"),
        F.count(F.when((stamp < started) | (stamp > ended), True)).alias("stamps_outside_run"),
    ).select("stamped_rows", "null_stamps", "stamps_outside_run", mixed.alias("mixed_batches"))


SILVER_DAILY_SCHEMA = T.StructType(list(SILVER_SCHEMA.fields) + [T.StructField("pickup_date", T.DateType())])


def write_daily_silver(silver: DataFrame, folder: str) -> DataFrame:
    """Write silver rows to ``folder``, one subfolder per UTC pickup day, in place
    of what it held; returns the rows read back.

    Readers of the earlier contents are not disturbed: those stay as an older version.
    """
    table = SnapshotTable(silver.sparkSession, folder, SILVER_DAILY_SCHEMA, partition_by=("pickup_date",))
    table.overwrite(silver.withColumn("pickup_date", utc_date(F.col("pickup_Datetime"))))
    return table.read()


def silver_daily_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed silver rows in a folder laid out by UTC pickup day; a rerun over
    the same tables replaces the folder's contents."""
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    folder = f"{checkpoint_root(spark)}/strata/silver-daily/{source}"
    return write_daily_silver(silver_rows(read_trip_records(spark, tables_dir)), folder)


# -- gold history ----------------------------------------------------------------


def gold_daily_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold vendor totals as they stood at the end of each UTC enqueue day.

    Per (day, vendor) partial sums are computed once; each vendor's running
    sums over its days then give every snapshot. A vendor appears from the
    first day it sent a message through the last day of the data. Work and
    output grow with days x vendors, never with days x messages. The snapshots
    are stored in one folder per day.
    """
    msgs = read_messages(spark, tables_dir)
    dated = msgs.select(utc_date(F.col("enqueued_at")).alias("snapshot_date"), "body")
    daily = (
        parse_messages(dated, ("vendorID", "passengerCount", "tripDistance", "totalAmount"), keep=("snapshot_date",))
        .groupBy("snapshot_date", F.col("vendorID").alias("vendor_Id"))
        .agg(
            F.sum("totalAmount").alias("amount"),
            F.sum("tripDistance").alias("distance"),
            F.sum(F.col("passengerCount").cast("bigint")).alias("passengers"),
        )
    )
    last_day = msgs.select(F.max(utc_date(F.col("enqueued_at")))).scalar()
    spine = (
        daily.groupBy("vendor_Id")
        .agg(F.min("snapshot_date").alias("first_day"))
        .select(F.col("vendor_Id").alias("s_vendor"), F.explode(F.sequence("first_day", last_day)).alias("s_date"))
    )
    on = (F.col("s_date") == F.col("snapshot_date")) & F.col("s_vendor").eqNullSafe(F.col("vendor_Id"))
    filled = spine.join(daily, on, "left").select(
        F.col("s_vendor").alias("vendor_Id"), F.col("s_date").alias("snapshot_date"), "amount", "distance", "passengers"
    )
    upto = Window.partitionBy("vendor_Id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    snapshots = filled.select(
        "snapshot_date",
        "vendor_Id",
        round2(F.sum("amount").over(upto)).alias("Total_amount_per_vendor"),
        round2(F.sum("distance").over(upto)).alias("Total_trip_distance"),
        checked_int32(F.sum("passengers").over(upto), "passenger total").alias("Total_passengers"),
    )
    folder = f"{new_work_dir(spark, 'gold-daily')}/snapshots"
    snapshots.repartition("snapshot_date").write.partitionBy("snapshot_date").parquet(folder)
    return spark.read.schema(snapshots.schema).parquet(folder).select(*snapshots.columns)


# Independent SQL (DuckDB): gold totals over the landed bronze records, the
# result of gold_vendor_totals once drained, ingestion time left out.
GOLD_VENDOR_TOTALS_SQL = """
SELECT vendorID AS vendor_Id, round(sum(totalAmount), 2) AS Total_amount_per_vendor,
       round(sum(tripDistance), 2) AS Total_trip_distance,
       CAST(sum(passengerCount) AS INTEGER) AS Total_passengers
FROM trip_records GROUP BY vendorID
"""
