import json
import math

import pytest
from pyspark.sql import functions as F

from strata.operators import positions, trusted
from strata.plans.layers import write_trusted_trips
from strata.session import new_work_dir

DAY = 1_772_323_200_000  # 2026-03-01 00:00:00 UTC
GOOD = {"vendorID": "V1", "tpepPickupDateTime": DAY, "tpepDropoffDateTime": DAY + 900_500, "passengerCount": 2, "tripDistance": 3.5, "totalAmount": 12.0}


def messages(spark, bodies):
    rows = [(k, bytearray(b if isinstance(b, bytes) else b.encode())) for k, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "msg_id long, body binary")


def test_numbers_are_read_from_text_without_guessing(spark):
    cases = {
        "3": (3, 3.0), " 2.0\n": (2, 2.0), "2e0": (2, 2.0), "-7": (-7, -7.0), "2.5": (None, 2.5), "1e-30": (None, 1e-30), "3000000000": (None, 3e9),
        "": (None, None), "03": (None, None), "+3": (None, None), "3.": (None, None), "0x3": (None, None), "3d": (None, None), "true": (None, None),
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string")
    whole, real = (trusted.number_from_text(F.col("t"), kind) for kind in (trusted.T.IntegerType(), trusted.T.DoubleType()))
    assert {r[0]: (r[1], r[2]) for r in rows.select("t", whole, real).collect()} == cases


def test_every_trip_is_kept_once_and_repaired(spark):
    def trip(**changes):
        return json.dumps({k: v for k, v in (GOOD | changes).items() if v is not ...})

    bodies = [
        trip(tripDistance=9.0),
        trip(),
        trip(),  # sent again under a new id
        trip(passengerCount=" 2.0 ", vendorID=" V1 ", tripDistance="3.5"),  # the same trip, badly typed
        trip(tpepPickupDateTime=DAY * 1000, tpepDropoffDateTime=(DAY + 900_500) * 1000 + 7),  # and in microseconds
        f"[{trip(totalAmount=1.0)}, 5, {trip()}]",
        f"{trip(totalAmount=2.0)}\n{trip(totalAmount=3.0)}",
        trip(vendorID="  ", totalAmount=...),
        trip(tpepPickupDateTime="soon"),
        trip(tpepDropoffDateTime=10**18),
        trip(tpepDropoffDateTime=DAY - 1),
        trip(totalAmount=...),
        trip(vendorID=..., VendorId="V1", totalAmount=4),
        "broken",
        "{}",
        b"",
    ]
    root = new_work_dir(spark, "trusted-test")
    for _ in range(2):  # a second run replaces the tables
        good, faulty = write_trusted_trips(messages(spark, bodies), root)
    kept = {(r.msg_id, r.part): (r.vendor, r.passengers, r.total) for r in good.read().collect()}
    totals = {(0, 1): 12.0, (1, 1): 12.0, (5, 1): 1.0, (6, 1): 2.0, (6, 2): 3.0, (12, 1): 4.0}
    assert kept == {origin: ("V1", 2, total) for origin, total in totals.items()}
    assert good.read().count() == len(totals)
    faults = {r.msg_id: r.fault for r in faulty.read().collect()}
    assert faults == {7: "no_vendor", 8: "no_pickup", 9: "no_dropoff", 10: "dropoff_before_pickup", 11: "no_total"}


@pytest.mark.parametrize("per_block", [10_000, 2])
def test_ends_lie_in_the_zone_with_the_nearest_centre(spark, monkeypatch, per_block):
    monkeypatch.setattr(positions, "CENTRES_PER_BLOCK", per_block)
    zones = [(1, "a", 10.0, 50.0), (2, "b", 10.1, 50.0), (3, "b", 10.1, 50.0), (4, "far", 179.9, 0.0), (5, "none", None, 50.0), (6, "pole", 0.0, 89.0)]
    spots = [(10.012 + k / 100, 50.0 + k / 300) for k in range(12)] + [(-179.9, 0.1), (150.0, 88.0), (0.0, 0.0), (181.0, 1.0), (None, 1.0), (float("nan"), 1.0)]
    trips = [(*spots[k], str(k % 7), *spots[-k - 1], "02" if k % 2 else "x") for k in range(len(spots))]
    columns = "startLon double, startLat double, puLocationId string, endLon double, endLat double, doLocationId string"
    table = spark.createDataFrame(zones, "location_id int, zone_name string, centroid_lon double, centroid_lat double")
    got = positions.zone_position_audit(spark.createDataFrame(trips, columns), table)

    def distance(lon, lat, zone):
        a, b, c, d = map(math.radians, (lon, lat, zone[2], zone[3]))
        return math.asin(math.sqrt(math.sin((b - d) / 2) ** 2 + math.cos(b) * math.cos(d) * math.sin((a - c) / 2) ** 2))

    want = {(z[0], z[1], end): [0, 0, 0] for z in zones for end in ("pickup", "dropoff")}
    names = {z[0]: z[1] for z in zones}
    for trip in trips:
        for end, (lon, lat, text) in (("pickup", trip[:3]), ("dropoff", trip[3:])):
            if lon is None or not -180 <= lon <= 180 or (lon, lat) == (0, 0):
                continue
            reported = int(text) if text.isdigit() else None
            located = min((z for z in zones if z[2] is not None), key=lambda z: (round(distance(lon, lat, z), 12), z[0]))[0]
            if reported in names:
                want[reported, names[reported], end][0] += 1
            want[located, names[located], end][1] += 1
            want[located, names[located], end][2] += reported == located
    assert {tuple(r)[:3]: list(r)[3:] for r in got.collect()} == want
