"""The broker message stream.

On a cluster the stream comes from a broker connector (``kafka`` or an event
hub connector, whichever jar is installed). Here and in tests it comes from
Parquet files landing in a folder, which Spark's file source reads
incrementally and exactly once per checkpoint. Either way the result has the
message columns of :data:`strata.sources.tables.MESSAGE_COLUMNS`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("hub_partition", T.IntegerType()),
        T.StructField("enqueued_at", T.TimestampType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.BinaryType()),
    ]
)


def message_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    schema: T.StructType = MESSAGE_SCHEMA,
) -> DataFrame:
    """Stream Parquet message files landing in ``folder``.

    ``file_glob`` restricts which files count (for example one table file in a
    folder of several). ``max_files_per_trigger`` bounds each micro-batch, which
    is how a backlog is drained in steady slices instead of one huge batch.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def broker_message_id(partition: Column, offset: Column) -> Column:
    """One number per delivered message: the partition above 48 bits of offset."""
    return F.shiftleft(partition.cast("long"), 48) + offset


def broker_messages(raw: DataFrame) -> DataFrame:
    """Rows of a broker connector as messages: their place in the broker
    (hub_partition, broker_offset), enqueued_at, partition_key, content_type and body.

    Two shapes are known by their columns. Log brokers (``kafka``) send ``key``,
    ``value``, ``partition``, ``offset`` and ``timestamp``, and perhaps
    ``headers``. Event hubs send ``body``, ``partition`` and ``offset`` as text,
    ``enqueuedTime`` and ``partitionKey``, and perhaps ``systemProperties``.
    """
    if "enqueuedTime" in raw.columns:
        time, key, body = "enqueuedTime", "partitionKey", "body"
        declared = F.col("systemProperties")["content-type"] if "systemProperties" in raw.columns else F.lit(None)
    elif "value" in raw.columns:
        time, key, body = "timestamp", "key", "value"
        content_type = F.filter("headers", lambda h: F.lower(h["key"]) == "content-type")
        declared = F.get(content_type, F.lit(0))["value"] if "headers" in raw.columns else F.lit(None)
    else:
        raise ValueError(f"not the columns of a known broker connector: {', '.join(raw.columns)}")
    return raw.select(
        F.col("partition").cast("int").alias("hub_partition"),
        F.col("offset").cast("long").alias("broker_offset"),
        F.col(time).cast("timestamp").alias("enqueued_at"),
        F.col(key).cast("string").alias("partition_key"),
        declared.cast("string").alias("content_type"),
        F.col(body).cast("binary").alias("body"),
    )


def broker_stream(spark: SparkSession, fmt: str, options: dict[str, str]) -> DataFrame:
    """Stream from a broker connector with the message columns.

    Partition and offset together become msg_id, since offsets repeat across
    partitions. Needs the connector jar on the classpath; without it Spark
    raises when the stream starts.
    """
    messages = broker_messages(spark.readStream.format(fmt).options(**options).load())
    msg_id = broker_message_id(F.col("hub_partition"), F.col("broker_offset"))
    return messages.select(msg_id.alias("msg_id"), *MESSAGE_SCHEMA.fieldNames()[1:])
