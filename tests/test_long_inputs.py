"""Jobs that must use all of their input, however long it is."""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators.joins import zone_id
from strata.operators.models import hourly_demand_forecast


def test_forecast_uses_the_first_days(spark):
    start = dt.datetime(2026, 3, 1, 9, tzinfo=dt.timezone.utc)
    days = [int((start + dt.timedelta(days=d)).timestamp() * 1000) for d in range(31)]
    trips = spark.createDataFrame([(t, "7") for t in days], "tpepPickupDateTime long, puLocationId string")
    extra = spark.createDataFrame([(days[0], "7")] * 31, trips.schema)
    plain, more = (hourly_demand_forecast(t).first()["forecast_trips"] for t in (trips, trips.union(extra)))
    assert plain == 1.0 and more > plain


def test_zone_ids_are_plain_digits(spark):
    texts = spark.createDataFrame([("132",), ("132\n",), (" 132",), ("0132",), ("",)], "t string")
    assert [r[0] for r in texts.select(zone_id(F.col("t"))).collect()] == [132, None, None, 132, None]
