"""One clean trip table from raw messages.

Producers send the same trip again under new message ids, pack several trips
into one body, quote numbers and send times in microseconds. The functions
here find every trip once, repair what can be read without guessing, and name
the fault of what remains unusable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.payload import PAYLOAD_FIELD_NAMES, PAYLOAD_FIELDS, decode_body, parse_payload
from strata.functions.times import epoch_ms_to_timestamp, truncated_epoch_ms
from strata.operators.packed import packed_objects
from strata.operators.trips import clean_vendor_key

TRIP_TIMES = ("tpepPickupDateTime", "tpepDropoffDateTime")

# Every field as the text that the producer sent.
_SENT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in PAYLOAD_FIELD_NAMES])
_JSON_NUMBER = r"\A\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*\z"


def number_from_text(text: Column, kind: T.DataType) -> Column:
    """A JSON number, quoted or not, as ``kind``; null for other text.

    Whole kinds take 2.0 as 2 and nothing with a fraction or out of range.
    """
    number = F.regexp_extract(text, _JSON_NUMBER, 1)
    if isinstance(kind, T.DoubleType):
        return number.try_cast("double")
    # The decimal keeps all digits; the double still sees fractions too small for it.
    exact, rough = number.try_cast("decimal(38,10)"), number.try_cast("double")
    return F.when((exact == F.floor(exact)) & (rough == F.rint(rough)), exact.try_cast(kind))


def _repaired(name: str, kind: T.DataType) -> Column:
    typed = F.col("trip")[name]
    return typed if isinstance(kind, T.StringType) else F.coalesce(typed, number_from_text(F.col("sent")[name], kind))


def _repaired_time(ms: Column) -> Column:
    """Milliseconds; a value beyond any year is read as microseconds."""
    smaller = F.call_function("div", ms, F.lit(1000))
    return F.when(truncated_epoch_ms(ms).isNotNull(), ms).when(truncated_epoch_ms(smaller).isNotNull(), smaller)


def repaired_trips(messages: DataFrame) -> DataFrame:
    """Each trip once: msg_id, part and the 21 payload fields, repaired.

    Trips equal in all fields are one trip, whichever messages carried them;
    it goes by the least msg_id and place in the body.
    """
    bodies = messages.select("msg_id", F.lit(1).alias("part"), decode_body("body").alias("object"))
    objects = bodies.unionByName(packed_objects(messages))
    # The explode keeps the parse from being repeated for every column.
    parsed = objects.select(
        "msg_id",
        "part",
        "object",
        F.explode(F.array(F.struct(parse_payload("object").alias("trip"), parse_payload("object", _SENT_SCHEMA).alias("sent")))).alias("read"),
    ).select("msg_id", "part", "object", "read.*")
    known = F.coalesce(*[F.col("trip")[name].cast("string") for name in PAYLOAD_FIELD_NAMES])
    repaired = parsed.where(known.isNotNull()).select("msg_id", "part", "object", *[_repaired(n, t).alias(n) for n, t in PAYLOAD_FIELDS])
    repaired = repaired.withColumns({name: _repaired_time(F.col(name)) for name in TRIP_TIMES})
    cleaned = repaired.withColumn("vendorID", clean_vendor_key("object"))
    once = cleaned.groupBy(*PAYLOAD_FIELD_NAMES).agg(F.min(F.struct("msg_id", "part")).alias("origin"))
    return once.select("origin.*", *PAYLOAD_FIELD_NAMES)


def judged_trips(trips: DataFrame) -> DataFrame:
    """The core columns of repaired trips with their first ``fault``, null for good ones."""
    pickup, dropoff = (F.col(name) for name in TRIP_TIMES)
    fault = (
        F.when(F.col("vendorID").isNull(), "no_vendor")
        .when(pickup.isNull(), "no_pickup")
        .when(dropoff.isNull(), "no_dropoff")
        .when(dropoff < pickup, "dropoff_before_pickup")
        .when(F.col("totalAmount").isNull(), "no_total")
    )
    return trips.select(
        "msg_id",
        "part",
        F.col("vendorID").alias("vendor"),
        epoch_ms_to_timestamp(pickup).alias("pickup"),
        epoch_ms_to_timestamp(dropoff).alias("dropoff"),
        F.col("passengerCount").alias("passengers"),
        F.col("tripDistance").alias("distance"),
        F.col("totalAmount").alias("total"),
        fault.alias("fault"),
    )
