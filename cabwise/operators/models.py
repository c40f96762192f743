"""Learned views of the trips: demand forecasts, demand-profile clusters, a tip
classifier and a fare anomaly score.

Features are built with built-in expressions and aggregates; models are Spark
MLlib estimators, which train with distributed passes over the data.  Splits
are decided by a hash of each record, so they are reproducible and a record's
copies never straddle training and test data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabwise.functions.columns import duration_minutes, pickup_hour, trip_date
from cabwise.schema import DROPOFF_TIME, PICKUP_TIME, require_columns
from cabwise.session import checkpoint_root


def _record_bucket(*columns: str) -> F.Column:
    """A stable 0..99 bucket per record, equal for records equal in ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(100))


# -- demand forecast ---------------------------------------------------------


def daily_demand_forecast(
    trips: DataFrame, horizon_days: int = 7, weeks: int = 4, last_day: str | None = None
) -> DataFrame:
    """Next ``horizon_days`` of trips per pickup zone, by weekday means.

    The forecast for a zone and a future date is the zone's mean trips on that
    weekday over the ``weeks`` weeks up to ``last_day`` (ISO date; the latest
    pickup day if not given).  Days before the first pickup of all are not
    counted, other days without trips count as zero.  Every pickup zone gets a
    forecast.  Output: zone_id, forecast_date, weekday (1 = Sunday),
    forecast_trips.
    """
    require_columns(trips, PICKUP_TIME, "PULocationID")
    checkpoint_root(trips.sparkSession)
    per_zone_day = (
        trips.groupBy(F.col("PULocationID").alias("zone_id"), trip_date(PICKUP_TIME).alias("trip_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .checkpoint()
    )
    first, latest = per_zone_day.agg(F.min("trip_date"), F.max("trip_date")).first()
    if latest is None:
        return per_zone_day.select(
            "zone_id",
            F.col("trip_date").alias("forecast_date"),
            F.dayofweek("trip_date").alias("weekday"),
            F.col("trips").cast("double").alias("forecast_trips"),
        )
    end = dt.date.fromisoformat(last_day) if last_day else latest
    start = min(max(first, end - dt.timedelta(days=7 * weeks - 1)), end)
    future = [end + dt.timedelta(days=k) for k in range(1, horizon_days + 1)]
    seen = lambda day: sum((day - start).days % 7 == k % 7 for k in range((end - start).days + 1))
    days = F.array(*[F.struct(F.lit(day).alias("forecast_date"), F.lit(max(1, seen(day))).alias("_seen")) for day in future])
    weekday = F.dayofweek("forecast_date")
    sums = (
        per_zone_day.filter(F.col("trip_date").between(F.lit(start), F.lit(end)))
        .groupBy(F.col("zone_id").alias("_zone"), F.dayofweek("trip_date").alias("_weekday"))
        .agg(F.sum("trips").alias("_sum"))
    )
    zones = per_zone_day.select("zone_id").distinct().select("zone_id", F.inline(days))
    return (
        zones.join(sums, F.col("zone_id").eqNullSafe(F.col("_zone")) & (weekday == F.col("_weekday")), "left")
        .select(
            "zone_id",
            "forecast_date",
            weekday.alias("weekday"),
            (F.coalesce("_sum", F.lit(0)) / F.col("_seen")).alias("forecast_trips"),
        )
        .orderBy(F.asc_nulls_last("zone_id"), "forecast_date")
    )


# -- demand-profile clusters -------------------------------------------------


def hourly_profiles(trips: DataFrame) -> DataFrame:
    """(zone_id, trip_count, h0..h23): each pickup zone's share of trips per hour."""
    hour = pickup_hour(PICKUP_TIME)
    counts = trips.groupBy(F.col("PULocationID").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        *[F.count_if(hour == F.lit(h)).alias(f"h{h}") for h in range(24)],
    )
    return counts.select(
        "zone_id",
        "trip_count",
        *[(F.col(f"h{h}") / F.col("trip_count")).alias(f"h{h}") for h in range(24)],
    )


def zone_demand_clusters(trips: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster pickup zones by the shape of their hourly demand (k-means).

    Every pickup zone with a trip is clustered; the NULL zone id is not a
    place and is left out.  Output: zone_id, trip_count, peak_hour, cluster.
    """
    profiles = hourly_profiles(trips).filter(F.col("zone_id").isNotNull())
    hours = [f"h{h}" for h in range(24)]
    vectors = VectorAssembler(inputCols=hours, outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    shares = F.array(*[F.col(h) for h in hours])
    return (
        model.transform(vectors)
        .select(
            "zone_id",
            "trip_count",
            (F.array_position(shares, F.array_max(shares)) - 1).cast("int").alias("peak_hour"),
            F.col("cluster").cast("int"),
        )
        .orderBy("cluster", "zone_id")
    )


# -- tip classifier ----------------------------------------------------------


def tip_features(trips: DataFrame) -> DataFrame:
    """Card-paid, positive-fare trips with a tipped label and model features."""
    require_columns(trips, "payment_type", "fare_amount", "tip_amount", "PULocationID", PICKUP_TIME)
    card = trips.filter(
        (F.col("payment_type") == F.lit(1))
        & (F.col("fare_amount") > F.lit(0.0))
        & F.col("PULocationID").isNotNull()
        & F.col("trip_distance").isNotNull()
    )
    return card.select(
        _record_bucket(
            PICKUP_TIME, "PULocationID", "trip_distance", "fare_amount", "tip_amount"
        ).alias("_bucket"),
        (F.col("tip_amount") > F.lit(0.0)).cast("double").alias("label"),
        F.col("PULocationID").cast("double").alias("zone"),
        pickup_hour(PICKUP_TIME).cast("double").alias("hour"),
        F.dayofweek(PICKUP_TIME).cast("double").alias("weekday"),
        F.log1p(F.greatest(F.col("trip_distance"), F.lit(0.0))).alias("distance"),
        F.log1p("fare_amount").alias("fare"),
    )


def area_under_roc(scored: DataFrame, bins: int = 10_000) -> float:
    """Area under the ROC curve of ``score`` against a 0/1 ``label``.

    Scores are binned into ``bins`` equal-width bins per label, so the curve is
    built from at most ``2 * bins`` aggregated rows whatever the number of
    scored trips; pairs sharing a bin count half, as ties do.
    """
    binned = scored.groupBy(
        F.least(F.floor(F.col("score") * F.lit(bins)), F.lit(bins - 1)).alias("bin")
    ).agg(
        F.sum("label").alias("pos"),
        F.sum(F.lit(1.0) - F.col("label")).alias("neg"),
    )
    above = Window.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    row = (
        binned.withColumn("pos_above", F.coalesce(F.sum("pos").over(above), F.lit(0.0)))
        .agg(
            F.sum(F.col("neg") * (F.col("pos_above") + F.col("pos") / F.lit(2.0))).alias("area"),
            F.sum("pos").alias("p"),
            F.sum("neg").alias("n"),
        )
        .first()
    )
    if not row["p"] or not row["n"]:
        return float("nan")
    return float(row["area"] / (row["p"] * row["n"]))


def tip_given_classifier(
    trips: DataFrame, test_percent: int = 20, reg_param: float = 0.01
) -> DataFrame:
    """Train a logistic regression for "will this card trip be tipped?" and score it.

    Features: pickup zone (one-hot), hour and weekday of pickup (one-hot),
    log distance and log fare.  ``test_percent`` of records, chosen by hash,
    are held out.  Output rows (metric, value): train_rows, test_rows,
    accuracy, area_under_roc and majority_baseline, all on held-out data
    except the row counts.
    """
    data = tip_features(trips)
    train = data.filter(F.col("_bucket") >= F.lit(test_percent))
    test = data.filter(F.col("_bucket") < F.lit(test_percent))
    pipeline = Pipeline(
        stages=[
            OneHotEncoder(
                inputCols=["zone", "hour", "weekday"],
                outputCols=["zone_vec", "hour_vec", "weekday_vec"],
                handleInvalid="keep",
            ),
            VectorAssembler(
                inputCols=["zone_vec", "hour_vec", "weekday_vec", "distance", "fare"],
                outputCol="features",
            ),
            LogisticRegression(maxIter=50, regParam=reg_param),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test).withColumn(
        "score", vector_to_array("probability").getItem(1)
    )
    auc = area_under_roc(scored)
    summary = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("_tipped"),
    ).first()
    train_rows = train.count()
    tipped = summary["_tipped"] or 0.0
    metrics = [
        ("train_rows", float(train_rows)),
        ("test_rows", float(summary["test_rows"])),
        ("accuracy", summary["accuracy"]),
        ("area_under_roc", float(auc)),
        ("majority_baseline", max(tipped, 1.0 - tipped)),
    ]
    return trips.sparkSession.createDataFrame(metrics, "metric string, value double")


# -- fare anomaly score ------------------------------------------------------

ANOMALY_COLUMNS = (
    "VendorID",
    PICKUP_TIME,
    "PULocationID",
    "DOLocationID",
    "RatecodeID",
    "trip_distance",
    "fare_amount",
)


def fare_anomaly_model(
    trips: DataFrame,
    max_distance: float = 100.0,
    max_minutes: float = 300.0,
    reg_param: float = 0.1,
) -> DataFrame:
    """Score every trip by how far its fare is from what a model of normal fares expects.

    A linear model of fare on distance, duration, rate code and pickup and
    drop-off zones (one-hot), fitted with Huber loss so that the anomalies it
    is meant to find do not bend it, is trained on plausible trips (positive fare,
    0 < distance <= ``max_distance``, 0 < duration <= ``max_minutes``).  Each
    trip's score is its absolute residual divided by a robust scale, 1.4826
    times the median absolute residual on the training trips.  Every trip is
    scored on its distance and duration as recorded; a missing rate code or
    zone is a category of its own, and a missing distance or time counts as 0.  Output: the trip's identifying columns, predicted_fare and
    anomaly_score, in no particular order: sorting every trip would cost a
    full shuffle of the table, so callers rank only what they need (for
    example ``orderBy(desc("anomaly_score")).limit(100)``, a per-task top-k).
    """
    require_columns(trips, *ANOMALY_COLUMNS, DROPOFF_TIME)
    minutes = duration_minutes(PICKUP_TIME, DROPOFF_TIME)
    category = lambda column: F.coalesce(F.col(column) + 1, F.lit(0)).cast("double")
    measured = lambda value: F.coalesce(F.greatest(value, F.lit(0.0)), F.lit(0.0))
    featured = trips.select(
        *ANOMALY_COLUMNS,
        measured(F.col("trip_distance")).alias("distance"),
        measured(minutes).alias("minutes"),
        category("RatecodeID").alias("rate"),
        category("PULocationID").alias("pickup"),
        category("DOLocationID").alias("dropoff"),
        minutes.alias("_raw_minutes"),
    )
    plausible = featured.filter(
        (F.col("fare_amount") > F.lit(0.0))
        & (F.col("trip_distance") > F.lit(0.0))
        & (F.col("trip_distance") <= F.lit(max_distance))
        & (F.col("_raw_minutes") > F.lit(0.0))
        & (F.col("_raw_minutes") <= F.lit(max_minutes))
    )
    pipeline = Pipeline(
        stages=[
            OneHotEncoder(
                inputCols=["rate", "pickup", "dropoff"],
                outputCols=["rate_vec", "pickup_vec", "dropoff_vec"],
                handleInvalid="keep",
            ),
            VectorAssembler(
                inputCols=["distance", "minutes", "rate_vec", "pickup_vec", "dropoff_vec"],
                outputCol="features",
            ),
            LinearRegression(
                featuresCol="features",
                labelCol="fare_amount",
                predictionCol="predicted_fare",
                loss="huber",
                regParam=reg_param,
                maxIter=30,
            ),
        ]
    )
    model = pipeline.fit(plausible)
    residual = F.abs(F.col("fare_amount") - F.col("predicted_fare"))
    scale = (
        model.transform(plausible)
        .agg(F.percentile_approx(residual, 0.5, 10_000).alias("mad"))
        .select((F.col("mad") * F.lit(1.4826)).alias("scale"))
        .scalar()
    )
    return model.transform(featured).select(
        *ANOMALY_COLUMNS,
        "predicted_fare",
        F.try_divide(residual, scale).alias("anomaly_score"),
    )


# -- trip duration -----------------------------------------------------------


def trip_duration_model(trips: DataFrame, held_out_from: str = "2024-01-25", reg_param: float = 0.001) -> DataFrame:
    """Predict the minutes of trips from ``held_out_from`` on, learning from earlier ones.

    A linear model of the logarithm of a trip's minutes on the logarithm of its
    distance, its zones and its hour and day of the week, so that predictions are
    always above 0.  Only trips that end after they begin take part.  Output: a row per held-out trip
    with what the prediction rests on, actual_minutes and predicted_minutes.
    """
    known = (PICKUP_TIME, "PULocationID", "DOLocationID", "trip_distance")
    require_columns(trips, *known, DROPOFF_TIME)
    distance = F.greatest(F.coalesce(F.nanvl("trip_distance", F.lit(0.0)), F.lit(0.0)), F.lit(0.0))
    category = lambda column: F.coalesce(F.greatest(column, F.lit(-1)) + 1, F.lit(0)).cast("double")
    featured = trips.where(F.col(DROPOFF_TIME) > F.col(PICKUP_TIME)).select(
        *known,
        duration_minutes().alias("actual_minutes"),
        F.log(duration_minutes()).alias("log_minutes"),
        F.log1p(distance).alias("log_distance"),
        F.log(distance + F.lit(0.1)).alias("log_short_distance"),
        category(F.col("PULocationID")).alias("pickup"),
        category(F.col("DOLocationID")).alias("dropoff"),
        pickup_hour().cast("double").alias("hour"),
        F.dayofweek(PICKUP_TIME).cast("double").alias("weekday"),
    )
    categories = ["pickup", "dropoff", "hour", "weekday"]
    vectors = [f"{name}_vec" for name in categories]
    is_later = F.col(PICKUP_TIME) >= F.lit(held_out_from).cast("timestamp_ntz")
    model = Pipeline(
        stages=[
            OneHotEncoder(inputCols=categories, outputCols=vectors, handleInvalid="keep"),
            VectorAssembler(inputCols=["log_distance", "log_short_distance", *vectors], outputCol="features"),
            LinearRegression(labelCol="log_minutes", predictionCol="log_predicted", regParam=reg_param, maxIter=50),
        ]
    ).fit(featured.where(~is_later))
    return model.transform(featured.where(is_later)).select(
        *known, "actual_minutes", F.exp("log_predicted").alias("predicted_minutes")
    )
