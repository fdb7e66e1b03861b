"""Physical plan checks: pruning reaches the scan, aggregation is partial
before its shuffle, lookups are broadcast, and no Python runs per row."""

import re

from strata.operators.layers import bronze_rows, silver_rows, vendor_totals
from strata.plans import reports
from strata.sources.tables import read_messages


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", text)


def test_record_reports_read_only_needed_columns(spark, data_dir):
    text = plan(reports.vendor_daily_totals(spark, f"{data_dir}/sf0.001"))
    (schema,) = read_schemas(text)
    assert "fareAmount" not in schema and "tpepDropoffDateTime" not in schema
    assert "totalAmount" in schema


def test_message_reports_do_not_read_unused_columns(spark, data_dir):
    text = plan(reports.zone_flow_matrix(spark, f"{data_dir}/sf0.001"))
    (schema,) = read_schemas(text)
    assert "partition_key" not in schema and "content_type" not in schema


def test_gold_aggregates_partially_before_the_shuffle(spark, data_dir):
    gold = vendor_totals(silver_rows(bronze_rows(read_messages(spark, f"{data_dir}/sf0.001"))))
    text = gold._jdf.queryExecution().sparkPlan().toString()
    assert "partial_sum" in text
    assert text.count("Exchange") <= 1


def test_lookup_joins_are_broadcast(spark, data_dir):
    text = plan(reports.zone_pickup_totals(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "SortMergeJoin" not in text


def test_no_python_udfs_in_reports(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for job in (reports.clean_vendor_totals, reports.trip_validation_summary, reports.fare_percentiles_exact, reports.late_arrival_report):
        text = plan(job(spark, folder))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
