import math

import pytest
from strata.functions.payload import BRONZE_COLUMNS, PAYLOAD_FIELD_NAMES
from strata.operators.layers import bronze_rows, full_payload_rows
from strata.sources.tables import read_messages
from tests import brute_force_payload


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


def bodies_df(spark, bodies):
    return spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "msg_id bigint, body binary")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_parse_matches_brute_force_on_every_message(spark, data_dir, folder):
    parsed = full_payload_rows(read_messages(spark, f"{data_dir}/{folder}"), keep=("msg_id", "body")).collect()
    bad = []
    for row in parsed:
        expected = brute_force_payload.parse(row["body"])
        if not all(same(row[f], expected[f]) for f in PAYLOAD_FIELD_NAMES):
            bad.append(row["msg_id"])
    assert len(parsed) > 0
    assert bad == []


def test_golden_messages(spark):
    # Trip messages made up for this test, including deliberately broken
    # bodies and invalid UTF-8 bytes.
    lines = [
        b'{"vendorID":"1","tpepPickupDateTime":1704067200000,"tpepDropoffDateTime":1704067800999,"passengerCount":1,"tripDistance":1.5,"fareAmount":10.0,"totalAmount":12.3}',
        b'{"vendorID":1,"tpepPickupDateTime":1704078000000,"passengerCount":4,"tripDistance":2.0,"fareAmount":8.0,"totalAmount":10.0}',
        b'{"vendorID":"3","passengerCount":"2","tripDistance":0.125,"fareAmount":1.0,"totalAmount":1.005}',
        b"not json",
        None,
        b"",
        b"null",
        b"{}",
        b'[{"vendorID":"1"},{"vendorID":"2"}]',
        b'{"vendorID":"7","totalAmount":3.0}\n{"vendorID":"8","totalAmount":4.0}',
        b'{"VendorID":"9","passengerCount":2.0,"rateCodeId":3000000000}',
        b'{"vendorID":"5","tripDistance":"NaN","totalAmount":7}',
        b'{"vendorID":"6\xff\xfe","improvementSurcharge":0.30,"paymentType":"\xff1"}',
    ]
    rows = full_payload_rows(bodies_df(spark, lines), keep=("msg_id",)).orderBy("msg_id").collect()
    assert len(rows) == len(lines)
    assert [r["vendorID"] for r in rows] == ["1", "1", "3", None, None, None, None, None, None, "7", None, "5", "6��"]
    assert rows[0]["tpepDropoffDateTime"] == 1704067800999
    assert rows[2]["passengerCount"] is None and rows[2]["tripDistance"] == 0.125
    assert rows[9]["totalAmount"] == 3.0
    assert rows[10]["passengerCount"] is None and rows[10]["rateCodeId"] is None
    assert math.isnan(rows[11]["tripDistance"]) and rows[11]["totalAmount"] == 7.0
    assert rows[12]["improvementSurcharge"] == "0.3" and rows[12]["paymentType"] == "�1"
    for r, body in zip(rows, lines):
        expected = brute_force_payload.parse(body)
        assert all(same(r[f], expected[f]) for f in PAYLOAD_FIELD_NAMES), body


def test_bronze_keeps_seven_columns_one_row_per_message(spark, data_dir):
    messages = read_messages(spark, f"{data_dir}/odd")
    bronze = bronze_rows(messages)
    assert tuple(bronze.columns) == BRONZE_COLUMNS
    assert bronze.count() == messages.count()


def test_body_is_parsed_once(spark, data_dir):
    plan = full_payload_rows(read_messages(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_decode_body(spark):
    from strata.operators.broker import decoded_bodies

    # Made-up bodies; the third holds a deliberately invalid byte.
    df = bodies_df(spark, [None, b"", b"a\xffb", b"  x  ", "é".encode()])
    got = [r["body_text"] for r in decoded_bodies(df).orderBy("msg_id").collect()]
    assert got == [None, "", "a�b", "  x  ", "é"]
