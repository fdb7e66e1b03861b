"""Reports compared with independent DuckDB statements of their results."""

import math

import duckdb
import pytest

from strata.plans import layers, reports

TABLES = ("trip_messages", "trip_records", "taxi_zones", "vendor_registry")

CASES = [
    (reports.partition_traffic_stats, reports.PARTITION_TRAFFIC_STATS_SQL),
    (reports.replay_copies_report, reports.REPLAY_COPIES_SQL),
    (reports.producer_retry_groups, reports.PRODUCER_RETRY_GROUPS_SQL),
    (reports.body_size_stats, reports.BODY_SIZE_STATS_SQL),
    (reports.distinct_trip_records, reports.DISTINCT_TRIP_RECORDS_SQL),
    (reports.top_vendors_by_takings, reports.TOP_VENDORS_BY_TAKINGS_SQL),
    (reports.vendor_daily_totals, reports.VENDOR_DAILY_TOTALS_SQL),
    (reports.trip_duration_stats, reports.TRIP_DURATION_STATS_SQL),
    (reports.passenger_count_histogram, reports.PASSENGER_COUNT_HISTOGRAM_SQL),
    (reports.vendor_daily_rank, reports.VENDOR_DAILY_RANK_SQL),
    (reports.vendor_cumulative_revenue, reports.VENDOR_CUMULATIVE_REVENUE_SQL),
    (reports.vendor_totals_enriched, reports.VENDOR_TOTALS_ENRICHED_SQL),
    (reports.fleet_peak_usage, reports.FLEET_PEAK_USAGE_SQL),
    (layers.gold_vendor_totals, layers.GOLD_VENDOR_TOTALS_SQL),
]


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, data_dir, folder, query, sql):
    tables_dir = f"{data_dir}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    expected_rel = con.sql(sql)
    names = expected_rel.columns
    expected = sorted((tuple(normalise(v) for v in r) for r in expected_rel.fetchall()), key=key)
    got_df = query(spark, tables_dir).select(*names)
    got = sorted((tuple(normalise(v) for v in r) for r in got_df.collect()), key=key)
    assert len(got) == len(expected)
    mismatched = [(g, e) for g, e in zip(got, expected) if g != e]
    # Sums landing exactly on a half cent may round either way.
    for g, e in mismatched:
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= 0.0100001
            else:
                assert a == b
