"""Fleet statements and zone pair sessions against plain Python over the parsed messages."""

import datetime as dt
import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from strata.functions.times import MAX_EPOCH_MS, MIN_EPOCH_MS
from strata.plans import reports
from tests.brute_force_payload import decode, parse

EPOCH = dt.datetime(1970, 1, 1)


def messages_of(folder):
    return pq.read_table(f"{folder}/trip_messages.parquet").to_pylist()


def clean_vendor(body, vendor):
    try:
        sent, _ = json.JSONDecoder().raw_decode(decode(body).lstrip())
    except ValueError:
        sent = {}
    if "vendorID" not in sent:
        other = min((k for k in sent if k.lower() == "vendorid"), default=None)
        vendor = None if other is None or sent[other] is None else str(sent[other])
    return (vendor or "").strip() or None


def total(values):
    known = [v for v in values if v is not None]
    return pytest.approx(sum(known), abs=1e-6) if known else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_body_is_billed_once(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    names = {r["vendor_id"]: r["vendor_name"] for r in pq.read_table(f"{tables_dir}/vendor_registry.parquet").to_pylist()}
    first = {}
    for m in messages_of(tables_dir):
        first[m["body"]] = min(m["enqueued_at"], first.get(m["body"], m["enqueued_at"]))
    bills = defaultdict(list)
    for body, at in first.items():
        trip = parse(body)
        if any(v is not None for v in trip.values()):
            vendor = clean_vendor(body, trip["vendorID"])
            bills[dt.date(at.year, at.month, 1), vendor if vendor in names else None].append(trip)
    got = {(r.month, r.vendor_id): tuple(r)[2:] for r in reports.fleet_monthly_statements(spark, tables_dir).collect()}
    assert got.keys() == bills.keys()
    for (month, vendor), trips in bills.items():
        refunds = sum(t["totalAmount"] is not None and t["totalAmount"] < 0 for t in trips)
        assert got[month, vendor] == (
            names.get(vendor),
            len(trips),
            refunds,
            total(t["totalAmount"] for t in trips),
            total(t["totalAmount"] for t in trips if t["paymentType"] == "1"),
            total(t["totalAmount"] for t in trips if t["paymentType"] == "2"),
            total(t["tipAmount"] for t in trips),
            total(t["tollsAmount"] for t in trips),
        )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sessions_break_after_an_hour_without_a_pickup(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    pickups = defaultdict(list)
    for m in messages_of(tables_dir):
        trip = parse(m["body"])
        pair, ms = (trip["puLocationId"], trip["doLocationId"]), trip["tpepPickupDateTime"]
        if None not in pair and ms is not None and MIN_EPOCH_MS <= ms <= MAX_EPOCH_MS + 999:
            pickups[pair].append(EPOCH + dt.timedelta(seconds=int(ms / 1000)))
    hour, expected = dt.timedelta(hours=1), set()
    for pair, times in pickups.items():
        times.sort()
        starts = [i for i, t in enumerate(times) if i == 0 or t - times[i - 1] >= hour]
        for start, end in zip(starts, [*starts[1:], len(times)]):
            expected.add((*pair, times[start], times[end - 1] + hour, end - start))
    got = reports.zone_pair_sessions(spark, tables_dir).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
