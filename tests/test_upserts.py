import datetime as dt

from strata.operators.layers import finish_vendor_totals, vendor_partials
from strata.plans import layers
from strata.plans.layers import VENDOR_STATE_SCHEMA, add_vendor_partials
from strata.session import new_work_dir
from strata.sources import fs
from strata.streaming.upserts import KeyedTable, by_hash, replace_by_key


def rows(df):
    return sorted((tuple(r)[:4] for r in df.collect()), key=str)


def test_upsert_equals_complete_rewrite(spark, data_dir):
    folder = f"{data_dir}/odd"
    upserted = layers.gold_vendor_upsert(spark, folder)
    rewritten = layers.gold_vendor_totals(spark, folder)
    got, expected = rows(upserted), rows(rewritten)
    assert [g[0] for g in got] == [e[0] for e in expected]
    for g, e in zip(got, expected):
        assert g[3] == e[3]
        for a, b in zip(g[1:3], e[1:3]):
            assert (a is None and b is None) or abs(a - b) <= 0.0100001


def silver_batch(spark, data):
    stamp = dt.datetime(2026, 3, 2)
    return spark.createDataFrame(
        [(v, None, None, p, d, None, a, stamp) for v, p, d, a in data],
        "vendor_Id string, pickup_Datetime timestamp, dropoff_Datetime timestamp, passenger_Count int, "
        "trip_Distance double, fair_Amount double, total_Amount_Incl_Tax_Tip_Tolls double, ingestion_Date timestamp",
    )


def test_replayed_batch_is_not_counted_twice(spark):
    table = KeyedTable(spark, new_work_dir(spark, "test-upsert") + "/t", VENDOR_STATE_SCHEMA, by_hash("vendor_Id"))
    first = vendor_partials(silver_batch(spark, [("1", 1, 1.0, 10.0), (None, None, None, None)]))
    second = vendor_partials(silver_batch(spark, [("1", 2, 2.0, 5.0), ("2", 3, 1.5, 7.0)]))
    table.merge(first, 0, add_vendor_partials)
    table.merge(second, 1, add_vendor_partials)
    expected = {"1": (15.0, 3.0, 3), "2": (7.0, 1.5, 3), None: (None, None, None)}

    def totals(t):
        return {r["vendor_Id"]: tuple(r)[1:4] for r in finish_vendor_totals(t.read()).collect()}

    assert totals(table) == expected
    table.merge(second, 1, add_vendor_partials)
    assert totals(table) == expected
    reopened = KeyedTable(spark, table.path, VENDOR_STATE_SCHEMA, by_hash("vendor_Id"))
    reopened.merge(second, 1, add_vendor_partials)
    assert totals(reopened) == expected == totals(KeyedTable(spark, table.path, VENDOR_STATE_SCHEMA, by_hash("vendor_Id")))


def test_a_batch_with_one_vendor_rewrites_only_its_part(spark):
    table = KeyedTable(spark, new_work_dir(spark, "test-parts") + "/t", VENDOR_STATE_SCHEMA, by_hash("vendor_Id"))
    all_vendors = silver_batch(spark, [(str(v), 1, 1.0, 2.0) for v in range(48)])
    assert len(table.merge(vendor_partials(all_vendors), 0, add_vendor_partials)) > 8
    assert len(table.merge(vendor_partials(silver_batch(spark, [("7", 1, 1.0, 2.0)])), 1, add_vendor_partials)) == 1
    newest = fs.list_names(spark, table.path)[-1]
    assert sum(n.startswith("part=") for n in fs.list_names(spark, f"{table.path}/{newest}")) == 1
    got = {r["vendor_Id"]: r["Total_passengers"] for r in finish_vendor_totals(table.read()).collect()}
    assert got == {str(v): 2 if v == 7 else 1 for v in range(48)}


def test_replace_by_key_keeps_untouched_keys(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    table = KeyedTable(spark, new_work_dir(spark, "test-replace") + "/t", schema, by_hash("k"))
    combine = replace_by_key(("k",))
    table.merge(spark.createDataFrame([("a", 1), (None, 2)], table.schema), 0, combine)
    table.merge(spark.createDataFrame([(None, 5), ("b", 3)], table.schema), 1, combine)
    assert sorted((r["k"] or "", r["n"]) for r in table.read().collect()) == [("", 5), ("a", 1), ("b", 3)]
