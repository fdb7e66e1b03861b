"""Reports over parsed trips: one row per message delivery with the 21 payload
fields (and broker metadata), replays and producer retries counted each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.measures import rounded_sum
from strata.functions.times import epoch_ms_of, epoch_ms_to_timestamp, utc_date, utc_date_from_ms
from strata.operators.broker import sessions_from_buckets
from strata.operators.joins import lookup_join, zone_id
from strata.session import new_work_dir


def zone_pickup_totals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and takings per pickup zone named from the zone lookup; trips
    whose zone id is not plain digits or not a known zone share one row with
    a null location_id."""
    keyed = trips.select(zone_id(F.col("puLocationId")).alias("zone_key"), "totalAmount")
    named = lookup_join(
        keyed, zones.select("location_id", "zone_name", "borough"), F.col("zone_key") == F.col("location_id")
    )
    return named.groupBy("location_id", "zone_name", "borough").agg(
        F.count(F.lit(1)).alias("trips"), rounded_sum("totalAmount").alias("amount")
    )


def zone_flow_matrix(trips: DataFrame) -> DataFrame:
    """Per pickup-to-drop-off zone text pair: trips, mean usable duration in
    minutes (drop-off after pickup) and rounded takings."""
    diff = F.col("tpepDropoffDateTime") - F.col("tpepPickupDateTime")
    minutes = F.when(diff > 0, diff / 60000.0)
    return trips.groupBy("puLocationId", "doLocationId").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(minutes).alias("avg_minutes"),
        rounded_sum("totalAmount").alias("amount"),
    )


def zone_pair_sessions(trips: DataFrame) -> DataFrame:
    """Per pickup-to-drop-off zone pair, periods of trips split wherever an
    hour passes without a pickup.

    No session can break inside an hour of the clock, so trips are summed per
    pair and hour first: the busiest pair leaves one row an hour to be ordered.
    """
    pair = ("puLocationId", "doLocationId")
    pickups = trips.select(*pair, epoch_ms_to_timestamp("tpepPickupDateTime").alias("pickup")).dropna()
    hours = pickups.groupBy(*pair, F.floor(F.unix_seconds("pickup") / 3600).alias("hour")).agg(
        F.min("pickup").alias("first_at"), F.max("pickup").alias("last_at"), F.count(F.lit(1)).alias("n")
    )
    sessions = sessions_from_buckets(hours, 60, pair)
    return sessions.withColumnRenamed("deliveries", "trips")


def top_pickup_zones_daily(trips: DataFrame, n: int = 5) -> DataFrame:
    """For each UTC pickup day, the ``n`` zones with most trips (ties to the
    smaller zone text). Counting happens before ranking, so each day's
    window holds one row per zone, not per trip."""
    counts = (
        trips.select(utc_date_from_ms(F.col("tpepPickupDateTime")).alias("pickup_date"), "puLocationId")
        .where(F.col("pickup_date").isNotNull() & F.col("puLocationId").isNotNull())
        .groupBy("pickup_date", "puLocationId")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    by_day = Window.partitionBy("pickup_date").orderBy(F.col("trips").desc(), F.col("puLocationId").asc())
    return (
        counts.withColumn("rank", F.row_number().over(by_day))
        .where(F.col("rank") <= n)
        .select("pickup_date", "rank", "puLocationId", "trips")
    )


def payment_type_mix(trips: DataFrame) -> DataFrame:
    """Per vendor and payment type: trips and their share of the vendor's trips."""
    pairs = trips.groupBy("vendorID", "paymentType").agg(F.count(F.lit(1)).alias("trips"))
    vendor = Window.partitionBy("vendorID")
    return pairs.select("vendorID", "paymentType", "trips", (F.col("trips") / F.sum("trips").over(vendor)).alias("share"))


def tip_rate_by_payment(trips: DataFrame) -> DataFrame:
    """Per payment type: trips, tipped trips, and tips as a share of fares
    (over trips with a positive fare and a known tip)."""
    counted = (F.col("fareAmount") > 0) & F.col("tipAmount").isNotNull()
    return trips.groupBy("paymentType").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("tipAmount") > 0, True)).alias("tipped"),
        (F.sum(F.when(counted, F.col("tipAmount"))) / F.sum(F.when(counted, F.col("fareAmount")))).alias("tip_share"),
    )


def fare_per_mile_by_rate_code(trips: DataFrame) -> DataFrame:
    """Per rate code: trips and fare per mile over trips with positive distance
    and a known fare (refunds, with negative distance, drop out)."""
    counted = (F.col("tripDistance") > 0) & F.col("fareAmount").isNotNull()
    return trips.groupBy("rateCodeId").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum(F.when(counted, F.col("fareAmount"))) / F.sum(F.when(counted, F.col("tripDistance")))).alias(
            "fare_per_mile"
        ),
    )


def vendor_payment_rollup(trips: DataFrame) -> DataFrame:
    """Trips and takings by (vendor, payment type), per-vendor subtotals and a
    grand total in one result; ``level`` 0, 1, 2 tells them apart, so null
    vendors and payment types stay ordinary values."""
    rolled = trips.rollup("vendorID", "paymentType").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("trips"), rounded_sum("totalAmount").alias("amount")
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("level"), "vendorID", "paymentType", "trips", "amount")


def airport_share_daily(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per UTC pickup day: trips, trips starting in an airport zone, share."""
    airports = zones.where(F.col("service_zone") == "Airport").select(F.col("location_id").alias("airport_id"))
    dated = trips.select(
        utc_date_from_ms(F.col("tpepPickupDateTime")).alias("pickup_date"), zone_id(F.col("puLocationId")).alias("zid")
    ).where(F.col("pickup_date").isNotNull())
    flagged = lookup_join(dated, airports, F.col("zid") == F.col("airport_id"))
    return (
        flagged.groupBy("pickup_date")
        .agg(F.count(F.lit(1)).alias("trips"), F.count("airport_id").alias("airport_trips"))
        .select("pickup_date", "trips", "airport_trips", (F.col("airport_trips") / F.col("trips")).alias("share"))
    )


def distinct_zones_per_vendor(trips: DataFrame) -> DataFrame:
    """Exact number of distinct non-null pickup zone texts per vendor."""
    return trips.groupBy("vendorID").agg(F.count_distinct("puLocationId").alias("zones"))


def late_arrival_report(trips: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Per UTC enqueue day and vendor: trips enqueued more than an hour after
    drop-off, and the worst lag in hours."""
    lag = (epoch_ms_of(F.col("enqueued_at")) - F.col("tpepDropoffDateTime")) / 1000.0
    late = trips.select(utc_date(F.col("enqueued_at")).alias("enqueue_date"), "vendorID", lag.alias("lag")).where(
        F.col("lag") > threshold_seconds
    )
    return late.groupBy("enqueue_date", "vendorID").agg(
        F.count(F.lit(1)).alias("late_trips"), (F.max("lag") / 3600.0).alias("max_lag_hours")
    )


def unlicensed_vendor_trips(trips: DataFrame, registry: DataFrame) -> DataFrame:
    """Per vendor id: trips from ids missing from the registry, and trips
    picked up (UTC date) outside the fleet's licence dates."""
    fleets = registry.select(F.col("vendor_id").alias("reg_id"), "active_from", "active_to")
    dated = trips.select("vendorID", utc_date_from_ms(F.col("tpepPickupDateTime")).alias("pickup_date"))
    joined = lookup_join(dated, fleets, F.col("vendorID") == F.col("reg_id"))
    unknown = F.col("reg_id").isNull()
    outside = (
        ~unknown
        & F.col("pickup_date").isNotNull()
        & ((F.col("pickup_date") < F.col("active_from")) | (F.col("pickup_date") > F.col("active_to")))
    )
    counts = joined.groupBy("vendorID").agg(
        F.count(F.when(unknown, True)).alias("unknown_trips"),
        F.count(F.when(F.coalesce(outside, F.lit(False)), True)).alias("outside_trips"),
    )
    return counts.where((F.col("unknown_trips") > 0) | (F.col("outside_trips") > 0))


def trips_with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with pickup and drop-off zone names and districts; unmatched
    trips keep null names. Works on a stream (stream-static join)."""
    names = zones.select("location_id", "zone_name", "borough")
    pu = names.select(F.col("location_id").alias("pu_id"), F.col("zone_name").alias("pu_zone"), F.col("borough").alias("pu_borough"))
    do = names.select(F.col("location_id").alias("do_id"), F.col("zone_name").alias("do_zone"), F.col("borough").alias("do_borough"))
    keyed = trips.select(
        "msg_id",
        "vendorID",
        epoch_ms_to_timestamp(F.col("tpepPickupDateTime")).alias("pickup_Datetime"),
        zone_id(F.col("puLocationId")).alias("pu_key"),
        zone_id(F.col("doLocationId")).alias("do_key"),
        "totalAmount",
    )
    with_pu = lookup_join(keyed, pu, F.col("pu_key") == F.col("pu_id"))
    with_do = lookup_join(with_pu, do, F.col("do_key") == F.col("do_id"))
    return with_do.select("msg_id", "vendorID", "pickup_Datetime", "pu_zone", "pu_borough", "do_zone", "do_borough", "totalAmount")


def fare_outliers(trips: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Trips whose fare per mile lies more than ``z_limit`` population standard
    deviations from their rate code's mean; one row per message id.

    The few rate codes' statistics are sent to the trips, so a rate code
    holding most trips never lands in one task. Both steps read the three
    columns they need from a written copy, so bodies are parsed once.
    """
    scored = trips.where(
        (F.col("tripDistance") > 0)
        & (F.col("fareAmount") > 0)
        & ~F.isnan("tripDistance")
        & ~F.isnan("fareAmount")
    ).select("msg_id", "rateCodeId", (F.col("fareAmount") / F.col("tripDistance")).alias("fare_per_mile"))
    folder = f"{new_work_dir(trips.sparkSession, 'fares')}/per-mile"
    scored.write.parquet(folder)
    scored = trips.sparkSession.read.parquet(folder)
    stats = scored.groupBy("rateCodeId").agg(
        F.avg("fare_per_mile").alias("mean"), F.stddev_pop("fare_per_mile").alias("dev")
    )
    same_code = F.col("rateCodeId").eqNullSafe(F.col("code"))
    joined = lookup_join(scored, stats.withColumnRenamed("rateCodeId", "code"), same_code, "inner")
    z = (F.col("fare_per_mile") - F.col("mean")) / F.col("dev")
    flagged = joined.where((F.col("dev") > 0) & (F.abs(z) > z_limit)).select(
        "msg_id", "rateCodeId", "fare_per_mile", z.alias("z_score")
    )
    return flagged.dropDuplicates(["msg_id"])


def clean_vendor_key(text_col: str = "body_text", vendor_col: str = "vendorID"):
    """The vendor key with dirty spellings folded.

    The ``vendorID`` value, or, when the body's object lacks that key, the
    value of a top-level key equal to it ignoring case (the smallest such key
    if several); a JSON number gives its text. Leading and trailing white
    space is removed and empty text becomes null.
    """
    keys = F.json_object_keys(F.col(text_col))
    variants = F.array_sort(F.filter(keys, lambda k: (F.lower(k) == "vendorid") & (k != "vendorID")))
    variant = F.try_element_at(variants, F.lit(1))
    variant_value = F.call_function("get_json_object", F.col(text_col), F.concat(F.lit("$['"), variant, F.lit("']")))
    raw = F.when(F.array_contains(keys, "vendorID") | keys.isNull(), F.col(vendor_col)).otherwise(variant_value)
    trimmed = F.regexp_replace(raw, r"^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)


def clean_vendor_totals(trips: DataFrame) -> DataFrame:
    """Vendor totals over the cleaned vendor key (see :func:`clean_vendor_key`);
    ``trips`` must carry the decoded ``body_text``."""
    return trips.groupBy(clean_vendor_key().alias("vendor")).agg(
        F.count(F.lit(1)).alias("trips"),
        rounded_sum("totalAmount").alias("amount"),
        rounded_sum("tripDistance").alias("distance"),
        F.sum(F.col("passengerCount").cast("bigint")).alias("passengers"),
    )
