"""Previews of the stages, and the folder of silver rows by day."""

from collections import Counter

from pyspark.sql import functions as F

from strata.operators.layers import silver_rows
from strata.plans import layers
from strata.plans.layers import SILVER_DAILY_SCHEMA, write_daily_silver
from strata.session import new_work_dir
from strata.sources.tables import read_messages, read_trip_records


def test_previews_show_rows_of_their_stage(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = layers.stage_previews(spark, folder).collect()
    assert Counter(r.stage for r in got) == {"raw": 20, "decoded": 20, "silver": 20, "gold": 20}
    bodies = {(r.msg_id, None if r.body is None else bytes(r.body)) for r in read_messages(spark, folder).collect()}
    assert {(r.msg_id, None if r.body is None else bytes(r.body)) for r in got if r.stage == "raw"} <= bodies
    totals = {tuple(r)[:4] for r in layers.layers_batch_backfill(spark, folder).collect()}
    shown = [(r.vendor_Id, r.Total_amount_per_vendor, r.Total_trip_distance, r.Total_passengers) for r in got if r.stage == "gold"]
    assert len(set(shown)) == 20 and {s[0] for s in shown} <= {t[0] for t in totals}


def test_a_rerun_replaces_the_daily_folders(spark, data_dir):
    folder = f"{new_work_dir(spark, 'test-daily')}/silver"
    silver = silver_rows(read_trip_records(spark, f"{data_dir}/sf0.001"))
    first = write_daily_silver(silver, folder)
    again = write_daily_silver(silver, folder)
    assert again.count() == first.count() == silver.count()
    assert again.columns == SILVER_DAILY_SCHEMA.fieldNames()
    assert write_daily_silver(silver.limit(3), folder).count() == 3
    day_of_file = F.regexp_extract("_metadata.file_path", "pickup_date=([^/]*)", 1)
    kept = again.select(day_of_file.alias("folder"), F.coalesce(F.col("pickup_date").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")).alias("day"))
    assert kept.where("folder <> day").count() == 0
