"""Batch reports over the trip tables.

Reports over ``trip_messages`` parse every delivery with the payload schema
(replays and retries counted each time they arrive), exactly as the bronze
layer does; reports over ``trip_records`` read the already-landed bronze
records. Each function returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.payload import PAYLOAD_SCHEMA
from strata.operators import broker, fleets, positions, quality, records, sketches, trips
from strata.operators.joins import lookup_join
from strata.operators.layers import full_payload_rows, parse_messages, silver_rows, vendor_totals
from strata.sources.tables import (
    read_messages,
    read_taxi_zones,
    read_trip_records,
    read_vendor_registry,
    spread_small_scan,
)


def parsed_trips(spark: SparkSession, tables_dir: str, keep=("msg_id", "hub_partition", "enqueued_at")) -> DataFrame:
    """Every message delivery with broker metadata and the 21 payload fields."""
    return full_payload_rows(spread_small_scan(read_messages(spark, tables_dir)), keep=keep)


# -- messages: bodies and broker metadata ---------------------------------------


def decode_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's body decoded from UTF-8 bytes to text."""
    return broker.decoded_bodies(read_messages(spark, tables_dir))


def partition_traffic_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker partition: volume, replayed deliveries, enqueue range."""
    return broker.partition_traffic_stats(read_messages(spark, tables_dir))


def replay_copies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once and how often."""
    return broker.replay_copies(read_messages(spark, tables_dir))


def producer_retry_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies sent more than once under different message ids."""
    return broker.producer_retry_groups(read_messages(spark, tables_dir))


def body_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared content type: deliveries, empty bodies, body sizes."""
    return broker.body_size_stats(read_messages(spark, tables_dir))


# -- messages: parsed trips -------------------------------------------------------


def trip_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages failing each data-quality rule."""
    return quality.validation_summary(parsed_trips(spark, tables_dir, keep=()))


def payload_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each payload field, how many messages leave it null."""
    return quality.payload_null_profile(parsed_trips(spark, tables_dir, keep=()))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level payload keys the schema does not know."""
    return quality.schema_drift(broker.decoded_bodies(read_messages(spark, tables_dir)))


def clean_vendor_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor totals with dirty vendor spellings folded into the right fleet."""
    messages = read_messages(spark, tables_dir)
    with_text = messages.select(F.make_valid_utf8(F.col("body").cast("string")).alias("body_text"))
    parsed = with_text.select("body_text", F.from_json("body_text", PAYLOAD_SCHEMA).alias("p")).select(
        "body_text", "p.vendorID", "p.totalAmount", "p.tripDistance", "p.passengerCount"
    )
    return trips.clean_vendor_totals(parsed)


def distinct_zones_per_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count of distinct pickup zones per vendor."""
    return trips.distinct_zones_per_vendor(parsed_trips(spark, tables_dir))


def fare_percentiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact p50, p90, p99 of trip totals per vendor."""
    return sketches.exact_quantiles(parsed_trips(spark, tables_dir), "vendorID", "totalAmount")


def approx_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 of trip totals per vendor (1% rank error)."""
    return sketches.approx_quantiles(parsed_trips(spark, tables_dir), "vendorID", "totalAmount")


def approx_distinct_zones_per_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct pickup zones per vendor (HyperLogLog++)."""
    return sketches.approx_distinct_per_key(parsed_trips(spark, tables_dir), "vendorID", "puLocationId")


def heavy_hitter_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone pairs carrying at least 0.5% of all trips with both zones known."""
    return sketches.heavy_hitter_pairs(parsed_trips(spark, tables_dir), "puLocationId", "doLocationId")


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per enqueue day and vendor: trips enqueued over an hour after drop-off."""
    return trips.late_arrival_report(parsed_trips(spark, tables_dir))


def unlicensed_vendor_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips from unregistered vendor ids or outside licence dates."""
    return trips.unlicensed_vendor_trips(parsed_trips(spark, tables_dir), read_vendor_registry(spark, tables_dir))


def zone_pickup_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and takings per named pickup zone."""
    return trips.zone_pickup_totals(parsed_trips(spark, tables_dir), read_taxi_zones(spark, tables_dir))


def zone_gps_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the zone that a trip reports is the one nearest to its GPS position."""
    return positions.zone_position_audit(parsed_trips(spark, tables_dir, keep=()), read_taxi_zones(spark, tables_dir))


def zone_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean duration and takings per pickup-to-drop-off zone pair."""
    return trips.zone_flow_matrix(parsed_trips(spark, tables_dir))


def zone_pair_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone pair, busy periods split by an hour without a pickup."""
    return trips.zone_pair_sessions(parsed_trips(spark, tables_dir, keep=()))


def fleet_monthly_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips, refunds and takings per licensed fleet, nothing billed twice."""
    messages = spread_small_scan(read_messages(spark, tables_dir))
    return fleets.monthly_statements(messages, read_vendor_registry(spark, tables_dir))


def top_pickup_zones_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five busiest pickup zones of each day."""
    return trips.top_pickup_zones_daily(parsed_trips(spark, tables_dir))


def payment_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor, the split of trips across payment types."""
    return trips.payment_type_mix(parsed_trips(spark, tables_dir))


def tip_rate_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment type, tipping frequency and tips as a share of fares."""
    return trips.tip_rate_by_payment(parsed_trips(spark, tables_dir))


def fare_per_mile_by_rate_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rate code, trips and fare earned per mile."""
    return trips.fare_per_mile_by_rate_code(parsed_trips(spark, tables_dir))


def vendor_payment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and takings by vendor and payment type with subtotals."""
    return trips.vendor_payment_rollup(parsed_trips(spark, tables_dir))


def airport_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup day, the share of trips starting at an airport zone."""
    return trips.airport_share_daily(parsed_trips(spark, tables_dir), read_taxi_zones(spark, tables_dir))


def fare_outlier_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose fare per mile is over three deviations from their rate code's mean."""
    return trips.fare_outliers(parsed_trips(spark, tables_dir))


def deduped_vendor_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold vendor totals counting each message id once: replayed deliveries
    removed, producer retries (new ids) kept.

    Bodies are parsed before deduplicating, so the shuffle on msg_id carries
    five small columns rather than raw bodies; copies of one id are identical,
    so any copy may stay.
    """
    fields = ("vendorID", "passengerCount", "tripDistance", "totalAmount")
    parsed = parse_messages(spread_small_scan(read_messages(spark, tables_dir)), fields, keep=("msg_id",))
    once = parsed.dropDuplicates(["msg_id"])
    silver = once.select(
        F.col("vendorID").alias("vendor_Id"),
        F.col("passengerCount").alias("passenger_Count"),
        F.col("tripDistance").alias("trip_Distance"),
        F.col("totalAmount").alias("total_Amount_Incl_Tax_Tip_Tolls"),
        F.lit(None).cast("timestamp").alias("ingestion_Date"),
    )
    return vendor_totals(silver).drop("ingestion_Date")


# -- landed bronze records --------------------------------------------------------


def epoch_ms_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip times as timestamps truncated to the second."""
    return records.epoch_times(read_trip_records(spark, tables_dir))


def distinct_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats in the landed records collapsed, with copy counts."""
    return records.distinct_records(read_trip_records(spark, tables_dir))


def top_vendors_by_takings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vendors with the highest takings."""
    return records.top_vendors(read_trip_records(spark, tables_dir))


def vendor_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and pickup day: trips, passengers, distance, takings."""
    return records.vendor_daily_totals(read_trip_records(spark, tables_dir))


def trip_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor, trip duration statistics."""
    return records.trip_duration_stats(read_trip_records(spark, tables_dir))


def vendor_cumulative_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor, daily takings and their running total."""
    return records.vendor_cumulative_revenue(read_trip_records(spark, tables_dir))


def vendor_daily_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors ranked by takings within each pickup day."""
    return records.vendor_daily_rank(read_trip_records(spark, tables_dir))


def passenger_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per passenger count and their share."""
    return records.passenger_count_histogram(read_trip_records(spark, tables_dir))


def fleet_peak_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per licensed fleet, the most trips under way at one moment against its licensed vehicles."""
    return fleets.peak_usage(read_trip_records(spark, tables_dir), read_vendor_registry(spark, tables_dir))


# Independent SQL (DuckDB): for every pickup, the trips under way at that moment.
FLEET_PEAK_USAGE_SQL = """
WITH trips AS (
  SELECT vendorID, tpepPickupDateTime AS s, tpepDropoffDateTime AS e
  FROM (SELECT DISTINCT * FROM trip_records)
  WHERE s >= -62135596800000 AND s < 253402300800000 AND e >= -62135596800000 AND e < 253402300800000 AND e > s
), moments AS (
  SELECT vendorID, moment, sum(sum(d)) OVER (PARTITION BY vendorID ORDER BY moment) AS level
  FROM (SELECT vendorID, s AS moment, 1 AS d FROM trips UNION ALL SELECT vendorID, e, -1 FROM trips)
  GROUP BY vendorID, moment
)
SELECT r.vendor_id, r.fleet_size, CAST(coalesce(max(level), 0) AS BIGINT) AS peak_trips,
       make_timestamp(arg_min(moment, (-level, moment)) * 1000) AS peak_at, coalesce(max(level), 0) > r.fleet_size AS over_licence
FROM vendor_registry r LEFT JOIN moments m ON m.vendorID = r.vendor_id
GROUP BY r.vendor_id, r.fleet_size
"""


def vendor_totals_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold vendor totals with the registry's trading name and fleet size."""
    gold = vendor_totals(silver_rows(read_trip_records(spark, tables_dir)))
    registry = read_vendor_registry(spark, tables_dir).select(
        F.col("vendor_id").alias("reg_id"), "vendor_name", "fleet_size"
    )
    joined = lookup_join(gold, registry, F.col("vendor_Id") == F.col("reg_id"))
    return joined.select(
        "vendor_Id",
        "vendor_name",
        "fleet_size",
        F.col("reg_id").isNotNull().alias("registered"),
        "Total_amount_per_vendor",
        "Total_trip_distance",
        "Total_passengers",
    )


# -- independent SQL statements (DuckDB) -----------------------------------------------------
# Independent statements of what some reports return, written for DuckDB over
# the tables registered as views under their own names. Tests compare each
# report with its statement.

# UTC pickup date of epoch milliseconds truncated toward zero to the second,
# null outside years 1 to 9999.
_PICKUP_MS = "(tpepPickupDateTime - tpepPickupDateTime % 1000)"
_PICKUP_DATE_SQL = (
    f"CASE WHEN {_PICKUP_MS} BETWEEN -62135596800000 AND 253402300799000 "
    f"THEN DATE '1970-01-01' + CAST(floor({_PICKUP_MS} / 86400000.0) AS INTEGER) END"
)

PARTITION_TRAFFIC_STATS_SQL = """
SELECT hub_partition, count(*) AS deliveries, count(DISTINCT msg_id) AS messages,
       count(*) - count(DISTINCT msg_id) AS replays,
       min(enqueued_at) AS first_enqueued, max(enqueued_at) AS last_enqueued,
       count(*) FILTER (WHERE partition_key IS NULL) AS null_keys
FROM trip_messages GROUP BY hub_partition
"""

REPLAY_COPIES_SQL = """
SELECT msg_id, count(*) AS copies, min(enqueued_at) AS first_enqueued
FROM trip_messages GROUP BY msg_id HAVING count(*) > 1
"""

PRODUCER_RETRY_GROUPS_SQL = """
SELECT min(msg_id) AS first_msg_id, max(msg_id) AS last_msg_id, count(DISTINCT msg_id) AS ids,
       count(*) AS deliveries, CAST(octet_length(body) AS INTEGER) AS body_bytes
FROM trip_messages WHERE body IS NOT NULL AND octet_length(body) > 0
GROUP BY body HAVING count(DISTINCT msg_id) >= 2
"""

BODY_SIZE_STATS_SQL = """
SELECT content_type, count(*) AS deliveries,
       count(*) FILTER (WHERE body IS NULL OR octet_length(body) = 0) AS empty_bodies,
       avg(octet_length(body)) AS avg_bytes, CAST(max(octet_length(body)) AS INTEGER) AS max_bytes
FROM trip_messages GROUP BY content_type
"""

DISTINCT_TRIP_RECORDS_SQL = """
SELECT vendorID, tpepPickupDateTime, tpepDropoffDateTime, passengerCount, tripDistance,
       fareAmount, totalAmount, count(*) AS copies
FROM trip_records
GROUP BY vendorID, tpepPickupDateTime, tpepDropoffDateTime, passengerCount, tripDistance, fareAmount, totalAmount
"""

TOP_VENDORS_BY_TAKINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY amount DESC, vendorID) AS INTEGER) AS rank, vendorID, amount
FROM (SELECT vendorID, round(sum(totalAmount), 2) AS amount FROM trip_records
      WHERE vendorID IS NOT NULL GROUP BY vendorID HAVING sum(totalAmount) IS NOT NULL)
QUALIFY rank <= 10
"""

VENDOR_DAILY_TOTALS_SQL = f"""
SELECT vendorID, {_PICKUP_DATE_SQL} AS pickup_date, count(*) AS trips,
       CAST(sum(passengerCount) AS BIGINT) AS passengers,
       round(sum(tripDistance), 2) AS distance, round(sum(totalAmount), 2) AS amount
FROM trip_records GROUP BY ALL
"""

TRIP_DURATION_STATS_SQL = f"""
SELECT vendorID, count(*) AS trips, avg(m) AS avg_minutes, min(m) AS min_minutes, max(m) AS max_minutes
FROM (SELECT vendorID, (tpepDropoffDateTime - tpepPickupDateTime) / 60000.0 AS m FROM trip_records
      WHERE {_PICKUP_DATE_SQL} IS NOT NULL AND tpepDropoffDateTime > tpepPickupDateTime)
GROUP BY vendorID
"""

PASSENGER_COUNT_HISTOGRAM_SQL = """
SELECT passengerCount, count(*) AS trips, count(*) / (SELECT count(*) FROM trip_records) AS share
FROM trip_records GROUP BY passengerCount
"""

VENDOR_DAILY_RANK_SQL = f"""
SELECT pickup_date, vendorID, amount, CAST(rank() OVER (PARTITION BY pickup_date ORDER BY amount DESC) AS INTEGER) AS rank
FROM (SELECT {_PICKUP_DATE_SQL} AS pickup_date, vendorID, round(sum(totalAmount), 2) AS amount
      FROM trip_records WHERE vendorID IS NOT NULL AND {_PICKUP_DATE_SQL} IS NOT NULL
      GROUP BY ALL HAVING sum(totalAmount) IS NOT NULL)
"""

VENDOR_CUMULATIVE_REVENUE_SQL = f"""
SELECT vendorID, pickup_date, round(raw, 2) AS amount,
       round(sum(raw) OVER (PARTITION BY vendorID ORDER BY pickup_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS cumulative_amount
FROM (SELECT vendorID, {_PICKUP_DATE_SQL} AS pickup_date, sum(totalAmount) AS raw
      FROM trip_records WHERE {_PICKUP_DATE_SQL} IS NOT NULL GROUP BY ALL)
"""

VENDOR_TOTALS_ENRICHED_SQL = """
SELECT g.vendor_Id, r.vendor_name, r.fleet_size, r.vendor_id IS NOT NULL AS registered,
       g.Total_amount_per_vendor, g.Total_trip_distance, g.Total_passengers
FROM (SELECT vendorID AS vendor_Id, round(sum(totalAmount), 2) AS Total_amount_per_vendor,
             round(sum(tripDistance), 2) AS Total_trip_distance,
             CAST(sum(passengerCount) AS INTEGER) AS Total_passengers
      FROM trip_records GROUP BY vendorID) g
LEFT JOIN vendor_registry r ON r.vendor_id = g.vendor_Id
"""
