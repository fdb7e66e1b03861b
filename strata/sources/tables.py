"""Batch readers for the trip tables stored as Parquet under one folder.

Every reader returns a lazy DataFrame, so Catalyst prunes columns and pushes
filters down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of a broker message as it lands: id, partition, enqueue time,
# routing key, declared content type and the raw body bytes.
MESSAGE_COLUMNS = ("msg_id", "hub_partition", "enqueued_at", "partition_key", "content_type", "body")

TRIP_MESSAGES = "trip_messages"
TRIP_RECORDS = "trip_records"
TAXI_ZONES = "taxi_zones"
VENDOR_REGISTRY = "vendor_registry"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_pattern(tables_dir: str, name: str) -> str:
    """The table's path for a stream, which takes a table of one file only by a
    pattern; a table that is a folder of files is matched as well."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker messages, one row per delivery (replays included)."""
    return read_table(spark, tables_dir, TRIP_MESSAGES)


def read_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips already landed in bronze shape by an earlier run."""
    return read_table(spark, tables_dir, TRIP_RECORDS)


def read_taxi_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TAXI_ZONES)


def read_vendor_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, VENDOR_REGISTRY)


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A large input already arrives in many file splits, and this is a no-op
    for it. A small input packed into one Parquet row group would otherwise
    run every expensive per-row step (such as JSON parsing) in a single task,
    so it is redistributed round-robin first. Counting partitions only plans
    the scan; no data is read.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
