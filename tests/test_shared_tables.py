"""Tables with several writers: broker feeds, and trips packed into one message."""

import datetime as dt
import json

import pytest

from strata.operators.packed import lost_objects
from strata.plans.layers import add_packed_trips
from strata.session import new_work_dir
from strata.sources.messages import MESSAGE_SCHEMA, broker_messages, message_stream
from strata.streaming.shared import FEED_COLUMNS, SharedTable, start_feed

TIME = dt.datetime(2026, 3, 1)


def test_copies_of_a_broker_position_land_once_across_restarts(spark):
    root = new_work_dir(spark, "test-feeds")
    table = SharedTable(spark, f"{root}/bronze", "streaming_bronze.TestFeeds", FEED_COLUMNS, ("hub", "log")).create()
    hub_schema = "body binary, partition string, offset string, enqueuedTime timestamp, partitionKey string"
    log_schema = "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    # Made up for this test: the second delivery of each feed repeats a position.
    deliveries = [([("0", "7"), ("1", "7")], [(0, 7)]), ([("1", "7"), ("1", "8")], [(0, 7), (1, 7)])]
    for n, (hub, log) in enumerate(deliveries):
        rows = [(b'{"vendorID":"5"}', p, o, TIME, None) for p, o in hub]
        spark.createDataFrame(rows, hub_schema).write.parquet(f"{root}/hub/{n}")
        spark.createDataFrame([(b"k", b"{}", p, o, TIME) for p, o in log], log_schema).write.parquet(f"{root}/log/{n}")
        for feed, schema in (("hub", hub_schema), ("log", log_schema)):
            stream = spark.readStream.schema(schema).parquet(f"{root}/{feed}/*")
            start_feed(table, feed, broker_messages(stream), available_now=True).awaitTermination()
    expected = [("hub", 0, 7), ("hub", 1, 7), ("hub", 1, 8), ("log", 0, 7), ("log", 1, 7)]
    assert sorted(tuple(r)[:3] for r in table.scan().collect()) == expected
    assert sorted(tuple(r)[:3] for r in table.scan_table().collect()) == expected
    assert {(r.feed, r.partition_key, r.vendorID) for r in table.scan().collect()} == {("hub", None, "5"), ("log", "k", None)}


def test_unknown_connector_columns_are_refused(spark):
    with pytest.raises(ValueError, match="payload"):
        broker_messages(spark.createDataFrame([("x",)], "payload string"))


@pytest.mark.parametrize(
    "text, lost",
    [
        ('{"a":1}', [None]),
        ('[{"a":1}]', ['{"a":1}']),
        (' [ {"a" : [1, {"b":2}]} ,\n 5, "{}", null, {"a":2} ] ', ['{"a" : [1, {"b":2}]}', None, None, None, '{"a":2}']),
        ('{"a":1}\n{"a":2} \r\n\n {"a":3}\n', [None, '{"a":2}', '{"a":3}']),
        ("[]", []),
        ("", []),
        ('{"a":1}{"a":2}', []),
        ('{"a":1}\n{"a":', []),
        ('{"a":1}\n5', []),
        ('[{"a":1}', []),
        ('[{"a":1}] x', []),
        ('[{"a":1}\n{"b":2}]', []),
        ('[{"a":NaN}]', []),
        ('[{"a":1},]', []),
        ('[{"a":' + "9" * 5000 + "}]", ['{"a":' + "9" * 5000 + "}"]),
        ("[" * 100_000, []),
    ],
)
def test_lost_objects(text, lost):
    assert lost_objects(text) == lost


def test_packed_trips_join_the_bronze_table_once(spark):
    root = new_work_dir(spark, "test-packed")
    trip = {"vendorID": "4", "passengerCount": 2, "totalAmount": 9.5}
    one, two = json.dumps(trip), json.dumps(trip | {"vendorID": "6"}, indent=2)
    bodies = [f"[{one}, {{}}, {two}]", f"{one}\n{two}", one, "[1]", None, f'[{{"driverNote": "x"}}, {one}]']

    def source(s):
        return message_stream(s, f"{root}/landing/*")

    def deliver(name, ids):
        rows = [(i, 0, TIME, None, None, bodies[i].encode() if bodies[i] else None) for i in ids]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{root}/landing/{name}")

    def packed():
        table = add_packed_trips(spark, source, f"{root}/bronze-1")
        rows = table.scan().collect()
        assert len(table.scan_table().collect()) == len(rows)
        return sum(r.part is None for r in rows), sorted((r.msg_id, r.part, r.vendorID, r.passengerCount) for r in rows if r.part)

    first = [(0, 1, "4", 2), (0, 3, "6", 2), (1, 2, "6", 2)]
    deliver("a", [0, 0, 1, 2, 3, 4])
    assert packed() == (6, first)
    assert packed() == (6, first)
    deliver("b", [0, 5])
    assert packed() == (8, [*first, (5, 2, "4", 2)])
