import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.broker import message_rate
from strata.operators.layers import bronze_rows, silver_rows, vendor_totals
from strata.plans import layers, windows
from strata.session import new_work_dir
from strata.sources import fs
from strata.sources.messages import MESSAGE_SCHEMA, broker_message_id, message_stream
from strata.sources.tables import read_messages
from strata.streaming.jobs import LayerPipeline, start_append, start_bronze
from strata.streaming.tables import BRONZE, GOLD, LAYERS, SILVER, CheckpointMismatch, LayerStore, private_layers

# Two batches of trip messages made up for these tests: ordinary trips, a
# refund, a broken body, a numeric vendor, a missing vendor and a quoted count.
BATCH_1 = [
    b'{"vendorID":"1","tpepPickupDateTime":1704067200000,"tpepDropoffDateTime":1704067800999,"passengerCount":1,"tripDistance":1.5,"fareAmount":10.0,"totalAmount":12.3}',
    b'{"vendorID":"1","tpepPickupDateTime":1704070800500,"tpepDropoffDateTime":1704071700000,"passengerCount":2,"tripDistance":3.25,"fareAmount":17.0,"totalAmount":20.55}',
    b'{"vendorID":"2","tpepPickupDateTime":1704074400000,"tpepDropoffDateTime":1704074700000,"passengerCount":3,"tripDistance":0.9,"fareAmount":7.0,"totalAmount":8.8}',
    b'{"vendorID":"2","tpepPickupDateTime":1704074400000,"tpepDropoffDateTime":1704074700000,"tripDistance":0.0,"fareAmount":-7.0,"totalAmount":-8.8}',
    b"not json",
]
BATCH_2 = [
    b'{"vendorID":1,"tpepPickupDateTime":1704078000000,"tpepDropoffDateTime":1704078600000,"passengerCount":4,"tripDistance":2.0,"fareAmount":8.0,"totalAmount":10.0}',
    b'{"passengerCount":1,"tripDistance":1.0,"fareAmount":4.0,"totalAmount":5.0}',
    b'{"vendorID":"3","passengerCount":"2","tripDistance":0.125,"fareAmount":1.0,"totalAmount":1.005}',
]
GOLD_AFTER_1 = {"1": (32.85, 4.75, 3), "2": (0.0, 0.9, 3), None: (None, None, None)}
GOLD_AFTER_2 = {"1": (42.85, 6.75, 7), "2": (0.0, 0.9, 3), "3": (1.01, 0.13, None), None: (5.0, 1.0, 1)}


def land(spark, landing, name, bodies, first_id=0):
    enq = dt.datetime(2026, 3, 1)
    rows = [(first_id + i, 0, enq, None, "application/json", b) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")


def gold_map(store):
    return {
        r["vendor_Id"]: (r["Total_amount_per_vendor"], r["Total_trip_distance"], r["Total_passengers"])
        for r in store.scan(GOLD.key).collect()
    }


@pytest.fixture()
def setup(spark):
    root = new_work_dir(spark, "test-layers")
    landing = f"{root}/landing"
    store = LayerStore(spark, f"{root}/layers", private_layers(LAYERS, root.rsplit("-", 1)[-1]))
    def source(s):
        return message_stream(s, f"{landing}/*", "*.parquet")

    return store, landing, source


def run(store, source):
    pipeline = LayerPipeline(store, source).start()
    try:
        pipeline.drain()
    finally:
        pipeline.stop()


def test_restart_then_idle_restart(spark, setup):
    store, landing, source = setup
    land(spark, landing, "b1", BATCH_1)
    run(store, source)
    assert gold_map(store) == GOLD_AFTER_1
    assert store.scan(BRONZE.key).count() == 5 and store.scan(SILVER.key).count() == 5
    land(spark, landing, "b2", BATCH_2, first_id=100)
    run(store, source)
    assert gold_map(store) == GOLD_AFTER_2
    assert store.scan(BRONZE.key).count() == 8 and store.scan(SILVER.key).count() == 8
    before = store.snapshot_table(GOLD.key).current_version()
    run(store, source)
    assert store.snapshot_table(GOLD.key).current_version() == before
    assert store.scan(BRONZE.key).count() == 8 and gold_map(store) == GOLD_AFTER_2
    assert spark.sql(f"SELECT count(*) FROM {store.layers[GOLD.key].table}").first()[0] == 4


def test_late_batch_first(spark, setup):
    store, landing, source = setup
    land(spark, landing, "b2", BATCH_2, first_id=100)
    run(store, source)
    land(spark, landing, "b1", BATCH_1)
    run(store, source)
    assert gold_map(store) == GOLD_AFTER_2


def test_duplicate_files_count_twice(spark, setup):
    store, landing, source = setup
    land(spark, landing, "b1", BATCH_1)
    land(spark, landing, "b1_again", BATCH_1)
    store.create()
    LayerPipeline(store, source).run_available()
    assert store.scan(BRONZE.key).count() == 10
    assert gold_map(store)["1"] == (65.7, 9.5, 6)


def test_delete_then_continue(spark, setup):
    store, landing, source = setup
    pipeline = LayerPipeline(store, source).start()
    try:
        land(spark, landing, "b1", BATCH_1)
        pipeline.drain()
        for layer in (BRONZE, SILVER, GOLD):
            store.delete_all_rows(layer.key)
        assert store.scan(BRONZE.key).count() == 0 and store.scan(GOLD.key).count() == 0
        land(spark, landing, "b2", BATCH_2, first_id=100)
        pipeline.drain()
    finally:
        pipeline.stop()
    assert store.scan(BRONZE.key).count() == 3 and store.scan(SILVER.key).count() == 3
    assert gold_map(store) == GOLD_AFTER_2


def test_new_checkpoint_on_filled_table_is_refused(spark, setup):
    store, landing, source = setup
    land(spark, landing, "b1", BATCH_1)
    store.create()
    start_bronze(store, source, available_now=True).awaitTermination()
    other = LayerStore(spark, store.root)
    other.checkpoint_path = lambda job: f"{store.root}/_other_checkpoints/{job}"
    with pytest.raises(CheckpointMismatch):
        start_bronze(other, source, available_now=True)


def test_stream_equals_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    store = LayerStore(spark, new_work_dir(spark, "test-e2e"), private_layers(LAYERS, "e2e"))
    LayerPipeline(store, lambda s: message_stream(s, folder, "trip_messages.parquet")).run_available()
    streamed = store.scan(GOLD.key).drop("ingestion_Date")
    batch = vendor_totals(silver_rows(bronze_rows(read_messages(spark, folder)))).drop("ingestion_Date")
    assert sorted(streamed.collect(), key=str) == sorted(batch.collect(), key=str)
    n = read_messages(spark, folder).count()
    assert store.scan(BRONZE.key).count() == n == store.scan(SILVER.key).count()


def test_ingestion_stamp_is_batch_constant(spark):
    df = spark.range(1000).select(F.col("id").alias("vendorID"))
    stamped = silver_rows(
        df.select(
            F.col("vendorID").cast("string").alias("vendorID"),
            F.lit(None).cast("bigint").alias("tpepPickupDateTime"),
            F.lit(None).cast("bigint").alias("tpepDropoffDateTime"),
            F.lit(None).cast("int").alias("passengerCount"),
            F.lit(None).cast("double").alias("tripDistance"),
            F.lit(None).cast("double").alias("fareAmount"),
            F.lit(None).cast("double").alias("totalAmount"),
        )
    )
    assert stamped.select(F.count_distinct("ingestion_Date")).first()[0] == 1


def forget_last_commit(spark, checkpoint):
    """As after a crash between writing a batch and committing it."""
    last = max((n for n in fs.list_names(spark, f"{checkpoint}/commits") if n.isdigit()), key=int)
    assert fs.delete(spark, f"{checkpoint}/commits/{last}")


def test_gold_restarts_after_a_crash_before_its_commit(spark, setup):
    store, landing, source = setup
    land(spark, landing, "b1", BATCH_1)
    store.create()
    LayerPipeline(store, source).run_available()
    forget_last_commit(spark, store.checkpoint_path("gold"))
    LayerPipeline(LayerStore(spark, store.root), source).run_available()
    assert gold_map(store) == GOLD_AFTER_1
    land(spark, landing, "b2", BATCH_2, first_id=100)
    LayerPipeline(store, source).run_available()
    forget_last_commit(spark, store.checkpoint_path("gold"))
    LayerPipeline(LayerStore(spark, store.root), source).run_available()
    assert gold_map(store) == GOLD_AFTER_2


def test_a_lost_gold_checkpoint_is_refused(spark, setup):
    store, landing, source = setup
    land(spark, landing, "b1", BATCH_1)
    LayerPipeline(store, source).run_available()
    assert fs.delete(spark, store.checkpoint_path("gold"), recursive=True)
    with pytest.raises(CheckpointMismatch, match="gold"):
        LayerPipeline(store, source).run_available()


def test_upserting_stream_restarts_after_a_crash_before_its_commit(spark, setup):
    _, landing, source = setup
    root = new_work_dir(spark, "test-rate")

    def rates():
        table = windows.upsert_stream(spark, "rate", message_rate(source(spark)), ("minute_start", "hub_partition"), root)
        return [tuple(r)[1:] for r in table.collect()]

    land(spark, landing, "b1", BATCH_1)
    assert rates() == [(0, 5)]
    forget_last_commit(spark, f"{root}/_checkpoints/rate")
    assert rates() == [(0, 5)]
    land(spark, landing, "b2", BATCH_2, first_id=100)
    assert rates() == [(0, 8)]


def test_rows_without_a_table_column_are_refused(spark, setup):
    store, _, source = setup
    store.create()
    with pytest.raises(ValueError, match="fareAmount"):
        start_append(store, bronze_rows(source(spark)).drop("fareAmount"), BRONZE.key, "bronze")


def test_restart_after_a_crash_before_the_first_commit(spark, setup):
    store, landing, source = setup
    land(spark, landing, "b1", BATCH_1)
    store.create()
    start_bronze(store, source, available_now=True).awaitTermination()
    rows = store.scan(BRONZE.key).count()
    job = next(n for n in fs.list_names(spark, store.checkpoint_path("").rstrip("/")) if "bronze" in n.lower())
    # The batch reached the table, but the query ended before it could say so.
    assert fs.delete(spark, f"{store.checkpoint_path(job)}/commits", recursive=True)
    start_bronze(LayerStore(spark, store.root), source, available_now=True).awaitTermination()
    assert store.scan(BRONZE.key).count() == rows


def test_tables_of_another_root_are_left_alone(spark, setup):
    store, _, _ = setup
    store.create().create()
    with pytest.raises(RuntimeError, match="already exists"):
        LayerStore(spark, new_work_dir(spark, "test-other"), tuple(store.layers.values())).create()
    assert store.scan_table(GOLD.key).count() == 0


def test_message_ids_differ_between_broker_partitions(spark):
    places = spark.createDataFrame([(p, o) for p in (0, 1, 15) for o in (0, 1, 2**40)], "partition int, offset long")
    ids = {r[0] for r in places.select(broker_message_id(F.col("partition"), F.col("offset"))).collect()}
    assert len(ids) == 9 and min(ids) == 0


def test_hourly_vendor_counts_are_exact(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = layers.full_payload_rows(read_messages(spark, folder)).select("enqueued_at", "vendorID").collect()
    seen = {}
    for r in rows:
        seen.setdefault(r.enqueued_at.replace(minute=0, second=0, microsecond=0), set()).add(r.vendorID)
    got = dict(map(tuple, windows.approx_distinct_vendors_hourly(spark, folder).collect()))
    assert got == {hour: len(vendors - {None}) for hour, vendors in seen.items()}


def test_daily_snapshots_end_with_the_totals_of_all_messages(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    snapshots = layers.gold_daily_snapshots(spark, folder)
    last = snapshots.where(F.col("snapshot_date") == snapshots.select(F.max("snapshot_date")).first()[0]).drop("snapshot_date")
    totals = vendor_totals(silver_rows(bronze_rows(read_messages(spark, folder)))).drop("ingestion_Date")

    def by_vendor(frame):
        return {r[0]: pytest.approx(tuple(r[1:]), abs=0.011) for r in frame.collect()}

    assert {r[0]: tuple(r[1:]) for r in last.collect()} == by_vendor(totals)


def test_streams_take_tables_of_several_files(spark):
    folder = new_work_dir(spark, "test-table-folders")
    spark.range(6).selectExpr("cast(id AS string) AS vendorID").repartition(3).write.parquet(f"{folder}/trip_records.parquet")
    assert tuple(layers.stamp_ingestion_time(spark, folder).first()) == (6, 0, 0, 0)
    assert layers.silver_conform(spark, folder).count() == 6
    for name, bodies in (("a", BATCH_1), ("b", BATCH_2)):
        land(spark, folder, name, bodies)
    spark.read.parquet(f"{folder}/a", f"{folder}/b").repartition(2).write.parquet(f"{folder}/trip_messages.parquet")
    assert layers.bronze_ingest(spark, folder).count() == len(BATCH_1 + BATCH_2)


def test_closed_hours_keep_their_state_in_few_parts(spark):
    # Made up for this test: one trip in each of 48 hours.
    body = """encode('{"vendorID":"a","tpepPickupDateTime":' || id * 3600000 || ',"totalAmount":1.5}', 'UTF-8') AS body"""
    folder, parts = new_work_dir(spark, "test-hours"), spark.conf.get("spark.sql.shuffle.partitions")
    spark.range(48).selectExpr("id AS msg_id", body).write.parquet(folder)
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        closed = windows.append_closed_hours(message_stream(spark, folder, "*.parquet"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    # The latest pickup is at 47:00, so hours that ended by 45:00 are closed.
    assert sorted((r.window_start.timestamp() / 3600, r.trips, r.amount) for r in closed.collect()) == [(h, 1, 1.5) for h in range(45)]
    assert len(closed.inputFiles()) <= 2 * 8  # a file for each part of the state in both micro-batches
