"""Trip reports checked against brute-force Python over the parsed messages."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from strata.plans import reports, windows
from tests import brute_force_payload

FOLDER = "odd"


@pytest.fixture(scope="module")
def messages(data_dir):
    table = pq.read_table(f"{data_dir}/{FOLDER}/trip_messages.parquet").to_pylist()
    for m in table:
        m.update(brute_force_payload.parse(m["body"]))
    return table


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return f"{data_dir}/{FOLDER}"


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_exact_percentiles(spark, tables_dir, messages):
    values = defaultdict(list)
    for m in messages:
        v = m["totalAmount"]
        if v is not None and not math.isnan(v):
            values[m["vendorID"]].append(v)
    got = {r["vendorID"]: r for r in reports.fare_percentiles_exact(spark, tables_dir).collect()}
    assert got.keys() == values.keys()
    for vendor, vs in values.items():
        vs.sort()
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert got[vendor][col] == vs[math.ceil(q * len(vs)) - 1]


def test_approx_percentiles_within_rank_error(spark, tables_dir, messages):
    values = defaultdict(list)
    for m in messages:
        v = m["totalAmount"]
        if v is not None and not math.isnan(v):
            values[m["vendorID"]].append(v)
    for r in reports.approx_fare_quantiles(spark, tables_dir).collect():
        vs = sorted(values[r["vendorID"]])
        n = len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            lo, hi = vs.index(r[col]) + 1, n - vs[::-1].index(r[col])
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters(spark, tables_dir, messages):
    pairs = Counter((m["puLocationId"], m["doLocationId"]) for m in messages if m["puLocationId"] is not None and m["doLocationId"] is not None)
    n = sum(pairs.values())
    got = {(r["puLocationId"], r["doLocationId"]): r["trips_estimate"] for r in reports.heavy_hitter_routes(spark, tables_dir).collect()}
    for pair, c in pairs.items():
        if c >= 0.005 * n:
            assert pair in got
        if pair in got:
            assert c >= 0.004 * n and abs(got[pair] - c) <= 0.001 * n


def test_distinct_zones(spark, tables_dir, messages):
    zones = defaultdict(set)
    for m in messages:
        zones[m["vendorID"]]
        if m["puLocationId"] is not None:
            zones[m["vendorID"]].add(m["puLocationId"])
    got = {r["vendorID"]: r["zones"] for r in reports.distinct_zones_per_vendor(spark, tables_dir).collect()}
    assert got == {k: len(v) for k, v in zones.items()}
    approx = {r["vendorID"]: r["zones_estimate"] for r in reports.approx_distinct_zones_per_vendor(spark, tables_dir).collect()}
    for k, v in zones.items():
        assert abs(approx[k] - len(v)) <= 0.05 * len(v)


def test_clean_vendor_totals(spark, tables_dir, messages):
    expected = defaultdict(lambda: [0, []])
    for m in messages:
        vendor = m["vendorID"]
        text = brute_force_payload.decode(m["body"])
        obj = None
        if text is not None:
            try:
                obj, _ = json.JSONDecoder().raw_decode(text.lstrip())
            except ValueError:
                obj = None
        if isinstance(obj, dict) and "vendorID" not in obj:
            variants = sorted(k for k in obj if k.lower() == "vendorid")
            if variants:
                raw = obj[variants[0]]
                vendor = raw if isinstance(raw, str) or raw is None else json.dumps(raw)
        if vendor is not None:
            vendor = vendor.strip(" \t\n\r\x0b\x0c") or None
        expected[vendor][0] += 1
        expected[vendor][1].append(m["passengerCount"])
    got = {r["vendor"]: r for r in reports.clean_vendor_totals(spark, tables_dir).collect()}
    assert got.keys() == expected.keys()
    for k, (trips, pax) in expected.items():
        assert got[k]["trips"] == trips
        known = [p for p in pax if p is not None]
        assert got[k]["passengers"] == (sum(known) if known else None)


def test_schema_drift(spark, tables_dir, messages):
    known = set(brute_force_payload.parse(None))
    counts = Counter()
    for m in messages:
        text = brute_force_payload.decode(m["body"])
        if text is None:
            continue
        try:
            obj, _ = json.JSONDecoder().raw_decode(text.lstrip())
        except ValueError:
            continue
        if isinstance(obj, dict):
            counts.update(k for k in set(obj) if k not in known)
    got = {r["key_name"]: (r["messages"], r["case_variant_of"]) for r in reports.schema_drift_report(spark, tables_dir).collect()}
    lower = {k.lower(): k for k in known}
    assert got == {k: (c, lower.get(k.lower())) for k, c in counts.items()}


def test_validation_and_null_profile(spark, tables_dir, messages):
    rules = {r["rule"]: r["failing_rows"] for r in reports.trip_validation_summary(spark, tables_dir).collect()}
    fields = list(brute_force_payload.parse(None))
    assert rules["unparsed"] == sum(all(m[f] is None for f in fields) for m in messages)
    assert rules["no_vendor"] == sum(m["vendorID"] is None for m in messages)
    assert rules["negative_total"] == sum(m["totalAmount"] is not None and m["totalAmount"] < 0 for m in messages)
    assert rules["dropoff_before_pickup"] == sum(
        m["tpepPickupDateTime"] is not None and m["tpepDropoffDateTime"] is not None and m["tpepDropoffDateTime"] < m["tpepPickupDateTime"]
        for m in messages
    )
    assert len(rules) == 6
    nulls = {r["field_name"]: (r["null_rows"], r["rows"]) for r in reports.payload_null_profile(spark, tables_dir).collect()}
    assert nulls == {f: (sum(m[f] is None for m in messages), len(messages)) for f in fields}


def test_activity_sessions(spark, tables_dir, messages):
    times = defaultdict(list)
    for m in messages:
        if m["partition_key"] is not None:
            times[m["partition_key"]].append(m["enqueued_at"])
    expected = set()
    gap = 30 * 60
    for key, ts in times.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 0
        for t in ts:
            if (t - last).total_seconds() >= gap:
                expected.add((key, start.timestamp(), last.timestamp() + gap, n))
                start, n = t, 0
            last, n = t, n + 1
        expected.add((key, start.timestamp(), last.timestamp() + gap, n))
    got = {
        (r["partition_key"], r["session_start"].timestamp(), r["session_end"].timestamp(), r["deliveries"])
        for r in windows.vendor_activity_sessions(spark, tables_dir).collect()
    }
    assert len(got) == len(expected)
    assert {(k, round(a, 3), round(b, 3), n) for k, a, b, n in got} == {(k, round(a, 3), round(b, 3), n) for k, a, b, n in expected}


def _edges(messages):
    return Counter(
        (m["puLocationId"], m["doLocationId"]) for m in messages if m["puLocationId"] is not None and m["doLocationId"] is not None
    )


def test_deduped_vendor_totals(spark, tables_dir, messages):
    once = {}
    for m in messages:
        once.setdefault(m["msg_id"], m)
    pax = defaultdict(list)
    for m in once.values():
        pax[m["vendorID"]].append(m["passengerCount"])
    got = {r["vendor_Id"]: r["Total_passengers"] for r in reports.deduped_vendor_totals(spark, tables_dir).collect()}
    expected = {}
    for v, ps in pax.items():
        known = [p for p in ps if p is not None]
        expected[v] = sum(known) if known else None
    assert got == expected


def test_fare_outliers(spark, tables_dir, messages):
    by_code = defaultdict(list)
    for m in messages:
        miles, fare = m["tripDistance"], m["fareAmount"]
        if miles is not None and fare is not None and miles > 0 and fare > 0:
            by_code[m["rateCodeId"]].append((m["msg_id"], fare / miles))
    expected = {}
    for code, trips in by_code.items():
        rates = np.array([rate for _, rate in trips])
        for msg_id, rate in trips:
            if rates.std() > 0 and abs(rate - rates.mean()) / rates.std() > 3:
                expected[msg_id] = (code, pytest.approx(rate), pytest.approx((rate - rates.mean()) / rates.std()))
    got = reports.fare_outlier_trips(spark, tables_dir).collect()
    assert expected and len(got) == len(expected)
    assert {r.msg_id: tuple(r)[1:] for r in got} == expected
