"""The three layer transforms: bronze parse, silver conform, gold totals.

Each is one projection or one aggregation, so a stream and a batch run of the
same input produce the same rows. None filters: every message becomes one
bronze row and every bronze row one silver row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.measures import checked_int32, round2
from strata.functions.payload import (
    BRONZE_COLUMNS,
    PAYLOAD_FIELD_NAMES,
    PAYLOAD_SCHEMA,
    decode_body,
    parse_payload,
)
from strata.functions.times import epoch_ms_to_timestamp

# Declared columns of the three layer tables, in table order. The silver
# fare column is spelled "fair_Amount" in the table definition and kept so.
BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("vendorID", T.StringType()),
        T.StructField("tpepPickupDateTime", T.LongType()),
        T.StructField("tpepDropoffDateTime", T.LongType()),
        T.StructField("passengerCount", T.IntegerType()),
        T.StructField("tripDistance", T.DoubleType()),
        T.StructField("fareAmount", T.DoubleType()),
        T.StructField("totalAmount", T.DoubleType()),
    ]
)
SILVER_SCHEMA = T.StructType(
    [
        T.StructField("vendor_Id", T.StringType()),
        T.StructField("pickup_Datetime", T.TimestampType()),
        T.StructField("dropoff_Datetime", T.TimestampType()),
        T.StructField("passenger_Count", T.IntegerType()),
        T.StructField("trip_Distance", T.DoubleType()),
        T.StructField("fair_Amount", T.DoubleType()),
        T.StructField("total_Amount_Incl_Tax_Tip_Tolls", T.DoubleType()),
        T.StructField("ingestion_Date", T.TimestampType()),
    ]
)
GOLD_SCHEMA = T.StructType(
    [
        T.StructField("vendor_Id", T.StringType()),
        T.StructField("Total_amount_per_vendor", T.DoubleType()),
        T.StructField("Total_trip_distance", T.DoubleType()),
        T.StructField("Total_passengers", T.IntegerType()),
        T.StructField("ingestion_Date", T.TimestampType()),
    ]
)

_PARSED = "__payload"


def parse_messages(
    messages: DataFrame,
    fields: Sequence[str] = PAYLOAD_FIELD_NAMES,
    keep: Sequence[str] = (),
    body: str = "body",
    schema: T.StructType = PAYLOAD_SCHEMA,
) -> DataFrame:
    """One row per message: the ``keep`` message columns, then the named
    payload fields parsed from the body.

    The body is parsed once into a struct column and then flattened. The parse
    stands in a one-element ``explode``: Spark would copy a plain column into
    every later filter, and parse again for each field that the filter reads.
    """
    parsed = messages.select(*keep, F.explode(F.array(parse_payload(decode_body(body), schema))).alias(_PARSED))
    return parsed.select(*keep, *[F.col(_PARSED).getField(f).alias(f) for f in fields])


def bronze_rows(messages: DataFrame, body: str = "body") -> DataFrame:
    """Messages to bronze rows: the seven kept payload fields, typed."""
    return parse_messages(messages, BRONZE_COLUMNS, body=body)


def full_payload_rows(
    messages: DataFrame,
    keep: Sequence[str] = ("msg_id", "hub_partition", "enqueued_at"),
    body: str = "body",
) -> DataFrame:
    """Messages to rows with broker metadata and all 21 payload fields."""
    return parse_messages(messages, PAYLOAD_FIELD_NAMES, keep=keep, body=body)


def silver_rows(bronze: DataFrame, clock: Column | None = None) -> DataFrame:
    """Bronze rows to silver rows.

    Five columns are copied unchanged under their silver names, the two trip
    times become timestamps truncated to the second, and ``ingestion_Date`` is
    the processing time (``clock``; default: the micro-batch's
    ``current_timestamp()``, constant within a batch). Column names resolve
    case-insensitively, so a ``vendorId`` input column works as well.
    """
    stamp = F.current_timestamp() if clock is None else clock
    return bronze.select(
        F.col("vendorID").alias("vendor_Id"),
        epoch_ms_to_timestamp(F.col("tpepPickupDateTime")).alias("pickup_Datetime"),
        epoch_ms_to_timestamp(F.col("tpepDropoffDateTime")).alias("dropoff_Datetime"),
        F.col("passengerCount").alias("passenger_Count"),
        F.col("tripDistance").alias("trip_Distance"),
        F.col("fareAmount").alias("fair_Amount"),
        F.col("totalAmount").alias("total_Amount_Incl_Tax_Tip_Tolls"),
        stamp.cast("timestamp").alias("ingestion_Date"),
    )


# Running sums kept per vendor before the final rounding: money and distance
# unrounded, passengers as 64-bit, the latest ingestion stamp.
VENDOR_STATE_COLUMNS = ("amount_sum", "distance_sum", "passenger_sum", "latest_ingestion")


def vendor_partials(silver: DataFrame, key: str = "vendor_Id") -> DataFrame:
    """Unrounded per-vendor sums; merging partials and rounding once at the end
    gives exactly :func:`vendor_totals`."""
    return silver.groupBy(F.col(key).alias("vendor_Id")).agg(
        F.sum("total_Amount_Incl_Tax_Tip_Tolls").alias("amount_sum"),
        F.sum("trip_Distance").alias("distance_sum"),
        F.sum(F.col("passenger_Count").cast("bigint")).alias("passenger_sum"),
        F.max("ingestion_Date").alias("latest_ingestion"),
    )


def finish_vendor_totals(partials: DataFrame) -> DataFrame:
    """Round merged per-vendor sums into the gold table's columns."""
    return partials.select(
        "vendor_Id",
        round2(F.col("amount_sum")).alias("Total_amount_per_vendor"),
        round2(F.col("distance_sum")).alias("Total_trip_distance"),
        checked_int32(F.col("passenger_sum"), "passenger total").alias("Total_passengers"),
        F.col("latest_ingestion").alias("ingestion_Date"),
    )


def vendor_totals(silver: DataFrame, key: str = "vendor_Id") -> DataFrame:
    """Silver rows to gold rows: all-time totals per vendor.

    Null vendors form one group, sums skip nulls (all-null gives null),
    money and distance are rounded half up to cents after summing, and the
    passenger total is a 32-bit integer that fails rather than wraps. Spark
    aggregates partially before the shuffle, so a vendor holding a third of
    all rows costs one partial row per task, not a hot reducer.
    """
    return finish_vendor_totals(vendor_partials(silver, key))
