"""Approximate answers stay within their error bounds; models beat simple baselines on held-out rows."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from faretrail.operators import models, sketches
from faretrail.plans import reports
from faretrail.sources.staging import write_table


def test_frequent_routes_bounds(spark, data_root):
    bookings = reports.bookings(spark, f"{data_root}/sf0.01")
    n = bookings.count()
    exact = {r.route_code: r["count"] for r in bookings.groupBy("route_code").count().collect()}
    got = {r.route_code: r.est_bookings for r in sketches.frequent_routes_approx(bookings).collect()}
    for route, c in exact.items():
        if c >= 0.05 * n:
            assert route in got
        if c < 0.04 * n:
            assert route not in got
    for route, est in got.items():
        assert abs(est - exact[route]) <= 0.01 * n


def test_frequent_items_on_a_skewed_made_up_column(spark):
    # Made-up column: one value holds a third of the rows, a NULL group holds a tenth.
    rows = [("hot",)] * 3000 + [(None,)] * 900 + [(f"v{i % 400}",) for i in range(5100)]
    df = spark.createDataFrame(rows, "route_code string").repartition(7)
    got = {r.route_code: r.est_count for r in sketches.frequent_items(df, "route_code", 0.05).collect()}
    assert set(got) == {"hot", None}
    assert abs(got["hot"] - 3000) <= 90 and abs(got[None] - 900) <= 90


def test_distinct_passengers_within_bounds(spark, data_root):
    trips = reports.trips(spark, f"{data_root}/sf0.01")
    exact = {r.route_code: r.n for r in trips.groupBy("route_code").agg(F.count_distinct("passenger_phone").alias("n")).collect()}
    got = {r.route_code: r.est_passengers for r in sketches.approx_distinct_passengers_per_route(trips).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v if v else float(got[k] != 0) for k, v in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_fare_quantiles_within_rank_bounds(spark, data_root):
    trips = reports.trips(spark, f"{data_root}/sf0.01")
    values = {}
    for r in trips.where(F.col("total_fare").isNotNull()).select("route_code", "total_fare").collect():
        values.setdefault(r.route_code, []).append(r.total_fare)
    got = {r.route_code: r for r in sketches.approx_fare_quantiles_per_route(trips).collect()}
    assert set(got) == set(values)
    for route, vs in values.items():
        vs.sort()
        n = len(vs)
        slack = math.ceil(0.01 * n)
        for q, est in ((0.5, got[route].fare_p50), (0.9, got[route].fare_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.1"


def test_cancellation_risk_beats_chance_on_held_out_rows(spark, sf01):
    risk = reports.cancellation_risk_model(spark, sf01)
    labels = (
        reports.bookings(spark, sf01)
        .where(F.col("booking_status").isin("Completed", "Cancelled", "No Show"))
        .select("booking_id", F.col("booking_status").isin("Cancelled", "No Show").cast("double").alias("label"))
    )
    held = risk.join(labels.dropDuplicates(["booking_id"]), "booking_id").where(models.held_out(F.col("booking_id")))
    assert held.count() >= 5000
    assert risk.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(held)
    assert auc >= 0.58


def test_trip_rating_beats_the_mean(spark, sf01):
    predicted = reports.trip_rating_model(spark, sf01)
    rated = reports.trips(spark, sf01).where(F.col("trip_rating").between(1, 5)).select("booking_id", "trip_rating")
    mean = rated.where(~models.held_out(F.col("booking_id"))).agg(F.avg("trip_rating")).first()[0]
    held = predicted.join(rated.dropDuplicates(["booking_id"]), "booking_id").where(models.held_out(F.col("booking_id")))
    r = held.agg(
        F.sqrt(F.avg((F.col("predicted_rating") - F.col("trip_rating")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("trip_rating")) ** 2)).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert r.n >= 5000 and r.model <= 0.95 * r.baseline


@pytest.mark.parametrize("model", [models.cancellation_risk_model, models.trip_rating_model])
def test_models_compute_only_the_columns_they_learn_from(spark, data_root, model):
    bookings = reports.bookings(spark, f"{data_root}/sf0.001")
    unread = F.raise_error(F.lit("this column is not a feature")).cast("string")
    assert model(bookings.withColumns({"passenger_name": unread, "passenger_phone": unread})).count() > 0


@pytest.mark.parametrize("model", [models.cancellation_risk_model, models.trip_rating_model])
def test_models_share_their_input_files_evenly(spark, data_root, tmp_path, monkeypatch, model):
    # One file more than there are cores: read two to a task, they would leave cores idle.
    files, tasks, key = spark.sparkContext.defaultParallelism + 1, [], "spark.sql.files.minPartitionNum"
    reports.bookings(spark, f"{data_root}/sf0.001").repartition(files).write.parquet(f"{tmp_path}/bookings")

    def counting_tasks(df, path):
        tasks.append(df.rdd.getNumPartitions())
        write_table(df, path)

    monkeypatch.setattr(models, "write_table", counting_tasks)
    before = spark.conf.get(key, None)
    model(spark.read.parquet(f"{tmp_path}/bookings"))
    assert tasks == [files]
    assert spark.conf.get(key, None) == before


def test_demand_forecast_covers_every_route(spark, data_root):
    bookings = reports.bookings(spark, f"{data_root}/sf0.01")
    forecast = models.route_demand_forecast(bookings, horizon=3)
    routes = bookings.where(F.col("departure_date").isNotNull() & F.col("route_code").isNotNull()).select("route_code").distinct().count()
    assert forecast.count() == 3 * routes
    assert forecast.where(F.col("forecast_seats") < 0).count() == 0


def test_demand_forecast_beats_route_mean_on_held_out_months(spark, data_root):
    # Fit on every month but the last three, then score those three months.
    bookings = reports.bookings(spark, f"{data_root}/sf0.01")
    dated = bookings.where(F.col("departure_date").isNotNull() & F.col("route_code").isNotNull())
    actual = dated.groupBy("route_code", F.trunc("departure_date", "month").alias("month")).agg(
        F.sum(F.coalesce("seats_booked", F.lit(0))).cast("double").alias("seats")
    )
    last = actual.agg(F.max("month")).first()[0]
    cut = actual.select(F.last_day(F.add_months(F.lit(last), -3))).first()[0]
    forecast = models.route_demand_forecast(bookings, horizon=3, fitted_until=str(cut))
    assert forecast.select("month").distinct().count() == 3
    baseline = actual.where(F.col("month") <= F.lit(cut)).groupBy("route_code").agg(F.avg("seats").alias("mean"))
    scored = (
        forecast.join(actual, ["route_code", "month"], "left")
        .withColumn("seats", F.coalesce("seats", F.lit(0.0)))
        .join(baseline, "route_code")
        .agg(
            F.avg(F.abs(F.col("forecast_seats") - F.col("seats"))).alias("model"),
            F.avg(F.abs(F.col("mean") - F.col("seats"))).alias("baseline"),
        )
        .first()
    )
    assert scored.model < scored.baseline
