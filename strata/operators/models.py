"""Models fitted on trips, as distributed Spark jobs.

The linear fare model is closed-form: a single aggregation pass gathers the
second moments and the fit is solved in column expressions. The others use
Spark ML estimators, which train across the cluster from DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.times import utc_date_from_ms, utc_hour_from_ms
from strata.operators.joins import lookup_join

# So many trips at the overall mean are added to each zone's own.
ZONE_WEIGHT = 20


def _finite(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return cond


def fare_training_rows(trips: DataFrame) -> DataFrame:
    """Standard-rate trips with positive fare, distance and duration."""
    minutes = (F.col("tpepDropoffDateTime") - F.col("tpepPickupDateTime")) / 60000.0
    rows = trips.where(F.col("rateCodeId") == 1).select(
        F.col("fareAmount").alias("y"), F.col("tripDistance").alias("x1"), minutes.alias("x2")
    )
    return rows.where(_finite("y", "x1", "x2") & (F.col("y") > 0) & (F.col("x1") > 0) & (F.col("x2") > 0))


def linear_fare_model(trips: DataFrame) -> DataFrame:
    """Ordinary least squares: fare = intercept + per_mile * distance +
    per_minute * minutes, unweighted and unregularised; one row.

    Uses centred second moments (population covariances, computed stably by
    Spark's aggregates) and solves the 2x2 normal equations.
    """
    m = fare_training_rows(trips).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("y").alias("my"),
        F.avg("x1").alias("m1"),
        F.avg("x2").alias("m2"),
        F.var_pop("x1").alias("v1"),
        F.var_pop("x2").alias("v2"),
        F.covar_pop("x1", "x2").alias("c12"),
        F.covar_pop("x1", "y").alias("c1y"),
        F.covar_pop("x2", "y").alias("c2y"),
    )
    det = F.col("v1") * F.col("v2") - F.col("c12") * F.col("c12")
    b1 = (F.col("c1y") * F.col("v2") - F.col("c2y") * F.col("c12")) / det
    b2 = (F.col("c2y") * F.col("v1") - F.col("c1y") * F.col("c12")) / det
    return m.select(
        (F.col("my") - b1 * F.col("m1") - b2 * F.col("m2")).alias("intercept"),
        b1.alias("per_mile"),
        b2.alias("per_minute"),
        "rows",
    )


def pickup_points(trips: DataFrame) -> DataFrame:
    """Pickup coordinates that are known (zones without a location send null
    or 0.0)."""
    return trips.select("startLon", "startLat").where(
        _finite("startLon", "startLat") & ((F.col("startLon") != 0.0) | (F.col("startLat") != 0.0))
    )


def pickup_clusters(trips: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """K-means (k-means|| initialisation) over pickup coordinates: one row per
    cluster with its centre, size and share of clustered trips."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = VectorAssembler(inputCols=["startLon", "startLat"], outputCol="features").transform(pickup_points(trips))
    model = KMeans(k=k, seed=seed, maxIter=40, tol=1e-6).fit(points)
    centres = points.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, center_lon double, center_lat double",
    )
    sizes = model.transform(points).groupBy(F.col("prediction").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    total = sizes.select(F.sum("trips")).scalar()
    return centres.join(sizes, "cluster", "left").select(
        "cluster", "center_lon", "center_lat", F.coalesce("trips", F.lit(0)).alias("trips"), (F.coalesce("trips", F.lit(0)) / total).alias("share")
    )


def _split(rows: DataFrame, key: str = "msg_id", test_share: float = 0.2):
    """Deterministic train/test split by a hash of the message id, so copies
    of one message never straddle the split."""
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(1000))
    return rows.where(bucket >= int(test_share * 1000)), rows.where(bucket < int(test_share * 1000))


def tip_classifier(trips: DataFrame) -> DataFrame:
    """Logistic regression predicting whether a card trip is tipped, from
    distance, duration, pickup hour, pickup zone and vendor; evaluated on a
    held-out 20% of messages. One row of metrics."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    minutes = (F.col("tpepDropoffDateTime") - F.col("tpepPickupDateTime")) / 60000.0
    rows = trips.where((F.col("paymentType") == "1") & F.col("tipAmount").isNotNull()).select(
        "msg_id",
        (F.col("tipAmount") > 0).cast("double").alias("label"),
        F.col("tripDistance").alias("distance"),
        minutes.alias("minutes"),
        utc_hour_from_ms(F.col("tpepPickupDateTime")).cast("double").alias("hour"),
        F.coalesce(F.col("puLocationId"), F.lit("?")).alias("zone"),
        F.coalesce(F.col("vendorID"), F.lit("?")).alias("vendor"),
    ).where(_finite("distance", "minutes", "hour"))
    train, test = _split(rows)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=["zone", "vendor"], outputCols=["zone_i", "vendor_i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["zone_i", "vendor_i"], outputCols=["zone_v", "vendor_v"], handleInvalid="keep"),
            VectorAssembler(inputCols=["distance", "minutes", "hour", "zone_v", "vendor_v"], outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    summary = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("tipped_share"),
    )
    return summary.select(
        F.lit(train.count()).alias("train_rows"), "test_rows", F.lit(auc).alias("auc"), "accuracy", "tipped_share"
    )


def trip_duration_model(trips: DataFrame) -> DataFrame:
    """Gradient-boosted trees predicting trip minutes from pickup zone,
    drop-off zone, pickup hour and distance; evaluated on held-out messages
    against always predicting the training mean. One row of metrics."""
    from pyspark.ml import Pipeline
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    minutes = (F.col("tpepDropoffDateTime") - F.col("tpepPickupDateTime")) / 60000.0
    rows = trips.select(
        "msg_id",
        minutes.alias("label"),
        F.col("tripDistance").alias("distance"),
        utc_hour_from_ms(F.col("tpepPickupDateTime")).cast("double").alias("hour"),
        F.coalesce(F.col("puLocationId"), F.lit("?")).alias("pu"),
        F.coalesce(F.col("doLocationId"), F.lit("?")).alias("do"),
    ).where(_finite("label", "distance", "hour") & (F.col("label") > 0) & (F.col("distance") >= 0))
    train, test = _split(rows)
    mean = train.select(F.avg("label")).scalar()
    # A zone enters as its mean trip time, drawn towards the overall mean where it has few trips.
    for zone in ("pu", "do"):
        level = train.groupBy(zone).agg(
            ((F.sum("label") + ZONE_WEIGHT * mean) / (F.count("label") + ZONE_WEIGHT)).alias(f"{zone}_mean")
        )
        train, test = (
            lookup_join(part, level, zone).withColumn(f"{zone}_mean", F.coalesce(f"{zone}_mean", F.lit(mean))) for part in (train, test)
        )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["distance", "hour", "pu_mean", "do_mean"], outputCol="features"),
            GBTRegressor(maxIter=20, maxDepth=4, seed=7),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    rmse = RegressionEvaluator(metricName="rmse").evaluate(scored)
    baseline = scored.select(F.sqrt(F.avg((F.col("label") - mean) ** 2)).alias("baseline_rmse"))
    return baseline.select(
        F.lit(train.count()).alias("train_rows"),
        F.lit(scored.count()).alias("test_rows"),
        F.lit(rmse).alias("rmse"),
        "baseline_rmse",
        (F.lit(1.0) - (F.lit(rmse) / F.col("baseline_rmse")) ** 2).alias("r2"),
    )


def hourly_demand_forecast(trips: DataFrame) -> DataFrame:
    """Next-day hourly trip counts per pickup zone.

    For each zone and hour of day, the forecast blends the mean of that hour
    over the history with the mean over the same weekday: 0.5 * all-days
    mean + 0.5 * same-weekday mean (the weekday mean falls back to the
    all-days mean when that weekday has no history). Days without trips count
    as zero. The forecast day is the day after the last pickup day.
    """
    dated = trips.select(
        utc_date_from_ms(F.col("tpepPickupDateTime")).alias("d"),
        utc_hour_from_ms(F.col("tpepPickupDateTime")).alias("hour"),
        "puLocationId",
    ).where(F.col("d").isNotNull() & F.col("puLocationId").isNotNull())
    counts = dated.groupBy("puLocationId", "hour", "d").agg(F.count(F.lit(1)).alias("n"))
    history = dated.agg(F.collect_set("d").alias("dates")).select("dates", F.date_add(F.array_max("dates"), 1).alias("target"))
    same_weekday = F.filter("dates", lambda d: F.dayofweek(d) == F.dayofweek("target"))
    known = history.select(F.struct("target", F.size("dates").alias("days"), F.size(same_weekday).alias("same_days"))).scalar()
    target, days, same_days = known["target"], known["days"], known["same_days"]
    per = counts.groupBy("puLocationId", "hour").agg(
        F.sum("n").alias("total"),
        F.sum(F.when(F.dayofweek("d") == F.dayofweek(target), F.col("n")).otherwise(0)).alias("same_total"),
    )
    all_mean = F.col("total") / days
    same_mean = F.when(same_days > 0, F.col("same_total") / same_days).otherwise(all_mean)
    return per.select(
        target.alias("forecast_date"),
        F.col("hour").cast("int").alias("hour"),
        "puLocationId",
        (0.5 * all_mean + 0.5 * same_mean).alias("forecast_trips"),
    )
