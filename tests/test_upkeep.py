"""Compaction, erasure and roll-back of tables whose streams go on."""

from strata.streaming import upkeep
from strata.streaming.jobs import LayerPipeline
from strata.streaming.tables import BRONZE, GOLD, SILVER, LayerStore
from tests.test_layer_streams import BATCH_1, BATCH_2, GOLD_AFTER_1, GOLD_AFTER_2, gold_map, land, setup


def rows_of(frame):
    return sorted(map(str, frame.collect()))


def counts(store):
    for layer in (BRONZE, SILVER):
        assert rows_of(store.scan(layer.key)) == rows_of(store.scan_table(layer.key))
    return store.scan(BRONZE.key).count(), store.scan(SILVER.key).count()


def take(spark, store, source, landing, name, bodies):
    land(spark, landing, name, bodies)
    LayerPipeline(store, source).run_available()


def test_compaction_changes_no_row_and_no_stream(spark, setup):
    store, landing, source = setup
    take(spark, store, source, landing, "b1", BATCH_1[:2])
    take(spark, store, source, landing, "b2", BATCH_1[2:])
    before = [rows_of(store.scan(k)) for k in upkeep.APPENDED]
    assert store.data_files(BRONZE.key).count() >= 2
    upkeep.compact(store)
    assert [rows_of(store.scan(k)) for k in upkeep.APPENDED] == before
    assert [store.data_files(k).count() for k in upkeep.APPENDED] == [1, 1]
    later = LayerStore(spark, store.root)
    take(spark, later, source, landing, "b3", BATCH_2)
    assert counts(later) == (8, 8) and gold_map(later) == GOLD_AFTER_2
    upkeep.compact(later)
    assert counts(later) == (8, 8)
    later.set_up_again()
    assert counts(later) == (0, 0)
    take(spark, later, source, landing, "b4", BATCH_1)
    assert counts(later) == (5, 5)


def test_compaction_of_empty_tables(spark, setup):
    store, _, _ = setup
    upkeep.compact(store.create())
    assert counts(store) == (0, 0)


def test_erased_vendors_leave_all_layers(spark, setup):
    store, landing, source = setup
    padded = BATCH_1[2].replace(b'"2"', b'" 2 "')
    take(spark, store, source, landing, "b1", [*BATCH_1, padded])
    upkeep.erase_vendors(store, spark.createDataFrame([("2",), ("9",)], "vendor_id string"))
    assert counts(store) == (3, 3)
    take(spark, store, source, landing, "b2", BATCH_2)
    expected = {k: v for k, v in GOLD_AFTER_2.items() if k != "2"}
    assert counts(store) == (6, 6) and gold_map(store) == expected
    take(spark, store, source, landing, "b3", BATCH_1[2:3])
    assert gold_map(LayerStore(spark, store.root)) == expected | {"2": (8.8, 0.9, 3)}


def test_a_bad_delivery_is_undone_for_good(spark, setup):
    store, landing, source = setup
    take(spark, store, source, landing, "b1", BATCH_1)
    silver = rows_of(store.scan(SILVER.key))
    upkeep.mark(store, "good")
    take(spark, store, source, landing, "bad", BATCH_2 + BATCH_1)
    upkeep.roll_back(LayerStore(spark, store.root), "good")
    store = LayerStore(spark, store.root)
    assert rows_of(store.scan(SILVER.key)) == silver
    LayerPipeline(store, source).run_available()
    assert counts(store) == (5, 5) and gold_map(store) == GOLD_AFTER_1
    take(spark, store, source, landing, "b2", BATCH_2)
    assert counts(store) == (8, 8) and gold_map(store) == GOLD_AFTER_2


def test_back_to_empty_tables(spark, setup):
    store, landing, source = setup
    upkeep.mark(store.create(), "new")
    take(spark, store, source, landing, "bad", BATCH_1)
    upkeep.roll_back(store, "new")
    take(spark, store, source, landing, "b2", BATCH_2)
    assert counts(store) == (3, 3) and gold_map(store)["1"] == (10.0, 2.0, 4)
