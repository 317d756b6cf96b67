"""Learned models: cancellation risk, passenger rating, and route demand forecasts.

The two supervised models are Spark ML pipelines over a feature table that is
written once to the shared folder, so fitting and scoring do not re-run the
cleaning; it holds the features alone, so no other column is cleaned. They hash
categorical columns into a fixed number of features, so the model stays of one
size however many drivers or routes there are, impute numeric ones, and fit a
linear model with distributed gradient steps (L-BFGS over the partitions). Rows whose
booking_id ends in the digit 0 are held out from fitting so the models can be
judged on rows they never saw. The demand forecast works on the route-month
table with DataFrame joins and aggregations: a calendar-month index pooled over
all routes times each route's own level.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from faretrail.session import evenly_shared_reads, scratch_path, work_dir
from faretrail.sources.staging import write_table

LOST = ("Cancelled", "No Show")


def held_out(booking_id) -> F.Column:
    """Rows kept out of fitting: booking ids ending in the digit 0."""
    return booking_id.endswith("0")


def _departure_features(df: DataFrame) -> DataFrame:
    d, t = F.col("departure_date"), F.col("departure_time")
    hour = F.regexp_extract(t, "^([0-9]{1,2}):", 1)
    return df.withColumns(
        {
            "f_month": F.month(d).cast("double"),
            "f_weekday": F.dayofweek(d).cast("string"),
            "f_hour": F.when(hour != "", hour.cast("double")),
            "f_seats": F.col("seats_booked").cast("double"),
            "f_fare": F.col("fare_per_seat").cast("double"),
            "f_total": F.col("total_fare").cast("double"),
        }
    )


def _pipeline(numeric: list[str], estimator) -> Pipeline:
    imputed = [f"{c}__m" for c in numeric]
    return Pipeline(
        stages=[
            Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=["hashed", *imputed], outputCol="features", handleInvalid="keep"),
            estimator,
        ]
    )


def _filled(df: DataFrame, columns: list[str]) -> DataFrame:
    """Categorical text with NULL and empty values given a visible label."""
    return df.withColumns({c: F.when(F.col(c).isNull() | (F.col(c) == ""), "(none)").otherwise(F.col(c))
                           for c in columns})


def _saved_features(df: DataFrame, categorical: list[str], numeric: list[str], width: int = 1 << 14) -> DataFrame:
    """Write booking_id, label, the hashed categorical columns and the numeric ones to the shared folder; returns them read back."""
    hasher = FeatureHasher(inputCols=categorical, outputCol="hashed", numFeatures=width)
    path = scratch_path(df.sparkSession, "features")
    features = hasher.transform(_filled(df, categorical)).select("booking_id", "label", "hashed", *numeric)
    with evenly_shared_reads(df.sparkSession):
        write_table(features, path)
    return df.sparkSession.read.parquet(path)


def _fit(pipeline: Pipeline, data: DataFrame):
    """Fit on the rows that are not held out. The estimator itself caches what its passes need."""
    with evenly_shared_reads(data.sparkSession):
        return pipeline.fit(data.where(~held_out(F.col("booking_id"))))


RISK_CATEGORICAL = ["route_code", "route_from", "route_to", "vehicle_type", "seat_class", "payment_method",
                    "departure_time", "f_weekday"]
RISK_NUMERIC = ["f_month", "f_hour", "f_seats", "f_fare", "f_total"]


def cancellation_risk_model(bookings: DataFrame) -> DataFrame:
    """Risk (0 to 1) that a booking ends cancelled or as a no-show, from what is known before departure."""
    eligible = bookings.where(F.col("booking_status").isin("Completed", *LOST))
    labelled = _departure_features(eligible).withColumn("label", F.col("booking_status").isin(*LOST).cast("double"))
    data = _saved_features(labelled, RISK_CATEGORICAL, RISK_NUMERIC)
    model = _fit(
        _pipeline(
            RISK_NUMERIC,
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=50),
        ),
        data,
    )
    scored = model.transform(data)
    return scored.select("booking_id", vector_to_array("probability")[1].alias("risk"))


RATING_CATEGORICAL = ["driver_name", "route_code", "vehicle_type", "seat_class", "payment_method", "f_weekday"]
RATING_NUMERIC = ["driver_rating_d", "f_month", "f_hour", "f_seats", "f_fare", "f_total"]


def trip_rating_model(trips: DataFrame) -> DataFrame:
    """Predicted passenger rating (1 to 5) of completed trips from driver, route, vehicle and class."""
    eligible = trips.where(F.col("trip_rating").between(1, 5))
    labelled = _departure_features(eligible).withColumns(
        {"label": F.col("trip_rating").cast("double"), "driver_rating_d": F.col("driver_rating").cast("double")}
    )
    data = _saved_features(labelled, RATING_CATEGORICAL, RATING_NUMERIC)
    model = _fit(
        _pipeline(
            RATING_NUMERIC,
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50, solver="l-bfgs"),
        ),
        data,
    )
    predicted = F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0))
    return model.transform(data).select("booking_id", predicted.alias("predicted_rating"))


def _monthly_seats(bookings: DataFrame, fitted_until: str | None) -> DataFrame:
    """Seats of every booking (demand, whatever the outcome) per route and month."""
    dated = bookings.where(F.col("departure_date").isNotNull() & F.col("route_code").isNotNull())
    if fitted_until is not None:
        dated = dated.where(F.col("departure_date") <= F.last_day(F.lit(fitted_until).cast("date")))
    return dated.groupBy("route_code", F.trunc("departure_date", "month").alias("month")).agg(
        F.sum(F.coalesce(F.col("seats_booked"), F.lit(0))).cast("double").alias("seats")
    )


def route_demand_forecast(bookings: DataFrame, horizon: int = 6, fitted_until: str | None = None) -> DataFrame:
    """Seats booked per route for the `horizon` months after the data ends.

    Each route's monthly seats run from its first month to the last month of
    the data, months without bookings counting zero. Demand shares one yearly
    pattern across routes, so the pattern is pooled: the calendar-month index
    is the mean, over the years seen, of all routes' seats in that month over
    the mean month. A route's level is its mean seats with the index divided
    out; the forecast for a month is level times that month's index. Pooling
    keeps a small route's few bookings from setting its own seasonal shape.

    `fitted_until` (a date) fits on the months up to and including its month
    only, which lets a held-out stretch of months score the forecast.

    Everything runs on the route-month table after one partial (map-side)
    aggregation, so a route holding a large share of bookings adds no skew;
    the tables that are broadcast have one row, or one row per calendar month.
    """
    work_dir(bookings.sparkSession)
    # The route-month table is small next to the bookings; cutting its lineage
    # once keeps the joins below from re-reading and re-cleaning the input.
    monthly = _monthly_seats(bookings, fitted_until).checkpoint(eager=True)
    last = monthly.agg(F.max("month").alias("_last")).withColumn("_one", F.lit(1))
    spans = (
        monthly.groupBy("route_code")
        .agg(F.min("month").alias("_first"))
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(last), "_one")
    )
    filled = (
        spans.select(
            "route_code", "_last",
            F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"),
        )
        .join(monthly, ["route_code", "month"], "left")
        .withColumn("seats", F.coalesce(F.col("seats"), F.lit(0.0)))
    )
    totals = filled.groupBy("month").agg(F.sum("seats").alias("_total"))
    index = (
        totals.withColumn("_ratio", F.col("_total") / F.avg("_total").over(Window.partitionBy()))
        .groupBy(F.month("month").alias("_cal"))
        .agg(F.avg("_ratio").alias("_index"))
    )
    levels = (
        filled.join(F.broadcast(index), F.month("month") == F.col("_cal"))
        .groupBy("route_code", "_last")
        .agg(
            F.avg(F.when(F.col("_index") > 0, F.col("seats") / F.col("_index"))).alias("_level"),
            F.count(F.lit(1)).cast("int").alias("fitted_on_months"),
        )
    )
    ahead = levels.select(
        "route_code", "_level", "fitted_on_months",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"), "_last",
    ).withColumn("month", F.add_months("_last", F.col("_h")))
    return (
        ahead.join(F.broadcast(index), F.month("month") == F.col("_cal"), "left")
        .select(
            "route_code",
            "month",
            F.round(F.coalesce(F.col("_level"), F.lit(0.0)) * F.coalesce(F.col("_index"), F.lit(1.0)), 1)
            .alias("forecast_seats"),
            "fitted_on_months",
        )
    )
