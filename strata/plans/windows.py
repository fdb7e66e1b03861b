"""Windowed aggregations run as streams.

Where late rows must always count, there is no watermark: the stream runs in
update mode and each micro-batch's changed windows replace their old rows in
a keyed table, a day at a time, so the table is always the full, current
result. State and result grow with windows x keys, which is bounded by the
time span, not by the number of messages. The watermarked variant instead
closes windows and appends each one once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.measures import round2
from strata.functions.times import epoch_ms_to_timestamp
from strata.operators import broker
from strata.operators.layers import parse_messages
from strata.plans.layers import messages_source, new_store
from strata.session import new_work_dir
from strata.streaming.shared import state_in_few_parts
from strata.streaming.upserts import KeyedTable, by_day, replace_by_key
from strata.streaming.tables import Layer
from strata.streaming.jobs import start_append


def upsert_stream(spark: SparkSession, name: str, updates: DataFrame, keys: Sequence[str], root: str | None = None) -> DataFrame:
    """Run an update-mode aggregate to completion, upserting each batch's
    changed rows by ``keys``, the first of which is a time; return the final table."""
    root = root or new_work_dir(spark, name)
    table = KeyedTable(spark, f"{root}/data", updates.schema, by_day(keys[0]))
    (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: table.merge(batch, batch_id, replace_by_key(keys)))
        .option("checkpointLocation", f"{root}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return table.read()


def _trips(spark: SparkSession, tables_dir: str, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    return parse_messages(messages_source(tables_dir)(spark), fields, keep=keep)


def hourly_vendor_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-vendor trips and takings in aligned UTC pickup hours; late trips
    update their own hour however late they arrive."""
    trips = _trips(spark, tables_dir, ("vendorID", "tpepPickupDateTime", "totalAmount")).select(
        "vendorID", epoch_ms_to_timestamp(F.col("tpepPickupDateTime")).alias("pickup_ts"), "totalAmount"
    )
    updates = (
        trips.where(F.col("pickup_ts").isNotNull())
        .groupBy(F.window("pickup_ts", "1 hour").alias("w"), "vendorID")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("totalAmount").alias("amount_sum"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "vendorID", "trips", "amount_sum")
    )
    table = upsert_stream(spark, "hourly-vendor", updates, ("window_start", "vendorID"))
    return table.select("window_start", "window_end", "vendorID", "trips", round2(F.col("amount_sum")).alias("amount"))


WATERMARKED = Layer(
    "hourly_watermarked",
    "streaming_gold.HourlyVendorTotals",
    T.StructType(
        [
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
            T.StructField("vendorID", T.StringType()),
            T.StructField("trips", T.LongType()),
            T.StructField("amount", T.DoubleType()),
        ]
    ),
    True,
)


def append_closed_hours(messages: DataFrame) -> DataFrame:
    """Hourly per-vendor totals over a message stream, each window closed two
    hours after the latest pickup seen and appended once.

    Trips of a micro-batch that begins after their window closed are dropped.
    State holds only open windows. Windows still open when the stream is
    drained stay in its state.
    """
    store = new_store(messages.sparkSession, "hourly-watermarked", (WATERMARKED,))
    trips = parse_messages(messages, ("vendorID", "tpepPickupDateTime", "totalAmount")).select(
        "vendorID", epoch_ms_to_timestamp(F.col("tpepPickupDateTime")).alias("pickup_ts"), "totalAmount"
    )
    closed = (
        trips.where(F.col("pickup_ts").isNotNull())
        .withWatermark("pickup_ts", "2 hours")
        .groupBy(F.window("pickup_ts", "1 hour").alias("w"), "vendorID")
        .agg(F.count(F.lit(1)).alias("trips"), round2(F.sum("totalAmount")).alias("amount"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "vendorID", "trips", "amount")
    )
    with state_in_few_parts(messages.sparkSession):
        query = start_append(store, closed, WATERMARKED.key, "hourly_watermarked", available_now=True)
    query.awaitTermination()
    return store.scan(WATERMARKED.key)


def message_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per broker partition and aligned UTC enqueue minute."""
    updates = broker.message_rate(messages_source(tables_dir)(spark), "1 minute")
    return upsert_stream(spark, "message-rate", updates, ("minute_start", "hub_partition"))


def sliding_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup zone in one-hour windows sliding every 15 minutes."""
    trips = _trips(spark, tables_dir, ("tpepPickupDateTime", "puLocationId")).select(
        epoch_ms_to_timestamp(F.col("tpepPickupDateTime")).alias("pickup_ts"), "puLocationId"
    )
    updates = (
        trips.where(F.col("pickup_ts").isNotNull() & F.col("puLocationId").isNotNull())
        .groupBy(F.window("pickup_ts", "60 minutes", "15 minutes").alias("w"), "puLocationId")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "puLocationId", "trips")
    )
    return upsert_stream(spark, "sliding-zone", updates, ("window_start", "puLocationId"))


def approx_distinct_vendors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vendors per aligned UTC enqueue hour.

    The stream keeps one row per (hour, vendor), which is bounded by hours and
    fleets, so the counts taken from it are exact.
    """
    trips = _trips(spark, tables_dir, ("vendorID",), keep=("enqueued_at",))
    updates = (
        trips.groupBy(F.window("enqueued_at", "1 hour").alias("w"), "vendorID")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(F.col("w.start").alias("hour_start"), "vendorID", "trips")
    )
    seen = upsert_stream(spark, "distinct-vendors", updates, ("hour_start", "vendorID"))
    return seen.groupBy("hour_start").agg(F.count("vendorID").cast("double").alias("vendors_estimate"))


def vendor_activity_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per routing key, periods of traffic split by 30 silent minutes.

    The stream keeps per-(key, minute) activity; sessions are cut from that
    bounded table, so they stay exact when a late message joins two sessions.
    """
    buckets = broker.activity_buckets(messages_source(tables_dir)(spark))
    table = upsert_stream(spark, "sessions", buckets, ("bucket", "partition_key"))
    return broker.sessions_from_buckets(table, gap_minutes)
