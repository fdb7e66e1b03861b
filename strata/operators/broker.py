"""Reports on the message stream itself: volume, replays, retries, sizes and
traffic sessions. They read broker metadata and raw bodies, not payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.payload import decode_body


def decoded_bodies(messages: DataFrame) -> DataFrame:
    """Message id and body decoded as UTF-8 text (invalid bytes to U+FFFD)."""
    return messages.select("msg_id", decode_body(F.col("body")).alias("body_text"))


def partition_traffic_stats(messages: DataFrame) -> DataFrame:
    """Per broker partition: deliveries, distinct messages, replays, the
    enqueue time range and deliveries without a routing key."""
    return messages.groupBy("hub_partition").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("msg_id").alias("messages"),
        F.min("enqueued_at").alias("first_enqueued"),
        F.max("enqueued_at").alias("last_enqueued"),
        F.count(F.when(F.col("partition_key").isNull(), True)).alias("null_keys"),
    ).select(
        "hub_partition",
        "deliveries",
        "messages",
        (F.col("deliveries") - F.col("messages")).alias("replays"),
        "first_enqueued",
        "last_enqueued",
        "null_keys",
    )


def replay_copies(messages: DataFrame) -> DataFrame:
    """Messages delivered more than once, with their number of copies."""
    return (
        messages.groupBy("msg_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("enqueued_at").alias("first_enqueued"))
        .where(F.col("copies") > 1)
    )


def producer_retry_groups(messages: DataFrame) -> DataFrame:
    """Bodies sent byte for byte under two or more message ids.

    Grouping is by the raw bytes; partial aggregation keeps one row per
    distinct body per task before the shuffle.
    """
    return (
        messages.where(F.col("body").isNotNull() & (F.octet_length("body") > 0))
        .groupBy("body")
        .agg(
            F.min("msg_id").alias("first_msg_id"),
            F.max("msg_id").alias("last_msg_id"),
            F.count_distinct("msg_id").alias("ids"),
            F.count(F.lit(1)).alias("deliveries"),
        )
        .where(F.col("ids") >= 2)
        .select("first_msg_id", "last_msg_id", "ids", "deliveries", F.octet_length("body").alias("body_bytes"))
    )


def body_size_stats(messages: DataFrame) -> DataFrame:
    """Per declared content type: deliveries, empty bodies, mean and max size."""
    size = F.octet_length("body")
    return messages.groupBy("content_type").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("body").isNull() | (size == 0), True)).alias("empty_bodies"),
        F.avg(size).alias("avg_bytes"),
        F.max(size).alias("max_bytes"),
    )


def activity_buckets(messages: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """Per routing key and time bucket: first and last enqueue time and count.

    Gaps inside a one-minute bucket are under a minute, so sessions split by a
    longer gap can be found from these buckets alone. The bucket table is
    bounded by keys x minutes however many messages a key sends, which is
    what keeps a hot key from needing one task to sort all its rows.
    """
    return (
        messages.where(F.col("partition_key").isNotNull())
        .groupBy("partition_key", F.window("enqueued_at", bucket).start.alias("bucket"))
        .agg(F.min("enqueued_at").alias("first_at"), F.max("enqueued_at").alias("last_at"), F.count(F.lit(1)).alias("n"))
    )


def sessions_from_buckets(buckets: DataFrame, gap_minutes: int = 30, keys: Sequence[str] = ("partition_key",)) -> DataFrame:
    """Sessions per key (default: routing key) from activity buckets: a new
    session starts wherever the previous bucket's last event is ``gap_minutes``
    or more before this bucket's first. ``session_end`` is the last event plus
    the gap. Buckets must be no longer than the gap."""
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    order = Window.partitionBy(*keys).orderBy("first_at")
    prev_last = F.lag("last_at").over(order)
    marked = buckets.withColumn(
        "starts", F.when(prev_last.isNull() | (F.col("first_at") >= prev_last + gap), 1).otherwise(0)
    )
    numbered = marked.withColumn(
        "session", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*keys, "session").agg(
        F.min("first_at").alias("session_start"),
        (F.max("last_at") + gap).alias("session_end"),
        F.sum("n").alias("deliveries"),
    ).drop("session")


def activity_sessions(messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per routing key, periods of traffic split by silences of ``gap_minutes``."""
    return sessions_from_buckets(activity_buckets(messages), gap_minutes)


def message_rate(messages: DataFrame, every: str = "1 minute") -> DataFrame:
    """Deliveries per aligned UTC time window and broker partition."""
    return messages.groupBy(F.window("enqueued_at", every).alias("w"), "hub_partition").agg(
        F.count(F.lit(1)).alias("deliveries")
    ).select(F.col("w.start").alias("minute_start"), "hub_partition", "deliveries")
