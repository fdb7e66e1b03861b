"""Reports on payments, rates and zones against plain sums over the parsed messages."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from strata.plans import reports
from tests import brute_force_payload


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def trips(tables_dir):
    return [brute_force_payload.parse(m["body"]) for m in pq.read_table(f"{tables_dir}/trip_messages.parquet").to_pylist()]


def grouped(trips, *names):
    groups = defaultdict(list)
    for trip in trips:
        groups[tuple(trip[n] for n in names)].append(trip)
    return groups


def total(trips, name):
    values = [t[name] for t in trips if t[name] is not None]
    return math.fsum(values) if values else None


def ratio(trips, above, over, under):
    """Sum of ``over`` by sum of ``under`` where ``above`` is positive and the other is known."""
    other = over if above == under else under
    counted = [t for t in trips if t[above] is not None and t[above] > 0 and t[other] is not None]
    return total(counted, over) / total(counted, under) if counted else None


def near(value, cents=False):
    return None if value is None else pytest.approx(value, rel=1e-9, abs=0.0051 if cents else 1e-9)


def test_payment_type_mix(spark, tables_dir, trips):
    vendors = grouped(trips, "vendorID")
    want = {key: (len(rows), near(len(rows) / len(vendors[key[:1]]))) for key, rows in grouped(trips, "vendorID", "paymentType").items()}
    assert {(r[0], r[1]): (r.trips, r.share) for r in reports.payment_type_mix(spark, tables_dir).collect()} == want


def test_tip_rate_by_payment(spark, tables_dir, trips):
    want = {
        key[0]: (len(rows), sum(t["tipAmount"] is not None and t["tipAmount"] > 0 for t in rows), near(ratio(rows, "fareAmount", "tipAmount", "fareAmount")))
        for key, rows in grouped(trips, "paymentType").items()
    }
    assert {r[0]: tuple(r)[1:] for r in reports.tip_rate_by_payment(spark, tables_dir).collect()} == want


def test_fare_per_mile_by_rate_code(spark, tables_dir, trips):
    want = {key[0]: (len(rows), near(ratio(rows, "tripDistance", "fareAmount", "tripDistance"))) for key, rows in grouped(trips, "rateCodeId").items()}
    assert {r[0]: tuple(r)[1:] for r in reports.fare_per_mile_by_rate_code(spark, tables_dir).collect()} == want


def test_vendor_payment_rollup(spark, tables_dir, trips):
    levels = {0: ("vendorID", "paymentType"), 1: ("vendorID",), 2: ()}
    want = {
        (level, *key, *[None] * (2 - len(key))): (len(rows), near(total(rows, "totalAmount"), cents=True))
        for level, names in levels.items()
        for key, rows in grouped(trips, *names).items()
    }
    assert {tuple(r)[:3]: tuple(r)[3:] for r in reports.vendor_payment_rollup(spark, tables_dir).collect()} == want


def test_zone_pickup_totals(spark, tables_dir, trips):
    zones = {z["location_id"]: (z["zone_name"], z["borough"]) for z in pq.read_table(f"{tables_dir}/taxi_zones.parquet").to_pylist()}
    found = defaultdict(list)
    for trip in trips:
        text = trip["puLocationId"] or ""
        zone = int(text) if text.isascii() and text.isdigit() else None
        found[zone if zone in zones else None].append(trip)
    want = {(zone, *zones.get(zone, (None, None))): (len(rows), near(total(rows, "totalAmount"), cents=True)) for zone, rows in found.items()}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in reports.zone_pickup_totals(spark, tables_dir).collect()} == want
