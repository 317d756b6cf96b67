"""Reports run end to end from a folder of source tables.

Each function takes a session and the folder holding the raw tables
(booking_staging.parquet and friends) and returns the report as a lazy
DataFrame. Cleaning is a fused projection under the report, so Catalyst reads
only the staging columns a report needs and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretrail.operators import (
    cancellations,
    changes as changes_ops,
    cleaning,
    dashboard,
    drift,
    drivers,
    fares,
    joint_travel,
    journeys,
    models,
    names,
    networks,
    operations,
    passengers,
    revenue,
    routes,
    shifts,
    sketches,
    trips as trips_ops,
    vehicles,
)
from faretrail.plans import views
from faretrail.session import scratch_path
from faretrail.sources.staging import read_changes, read_staging, table_path, write_table


def staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw staging table, all text."""
    return read_staging(spark, table_path(source_dir, "booking_staging"))


def bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned, typed bookings of every status."""
    return cleaning.clean_bookings(staging(spark, source_dir))


def trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed trips with their derived columns."""
    return trips_ops.clean_trips(bookings(spark, source_dir))


# Sources

def stage_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging table landed as 21 text columns."""
    return staging(spark, source_dir)


# Cleaning

def clean_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_names(staging(spark, source_dir)).select("booking_id", "passenger_name", "driver_name")


def clean_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_phones(staging(spark, source_dir)).select("booking_id", "passenger_phone")


def parse_departure_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.parse_departure_dates(staging(spark, source_dir)).select("booking_id", "departure_date")


def clean_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_amounts(staging(spark, source_dir)).select("booking_id", "fare_per_seat", "total_fare")


def cast_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.cast_bookings(staging(spark, source_dir))


def profile_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.profile_staging(staging(spark, source_dir))


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(staging(spark, source_dir))


def invalid_departure_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.invalid_departure_dates(staging(spark, source_dir))


def drop_repeated_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.drop_repeated_rows(staging(spark, source_dir))


def repeated_booking_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.repeated_booking_ids(staging(spark, source_dir))


def v_clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed trips, published as the view v_clean_trips."""
    return published_views(spark, source_dir)["v_clean_trips"]


# Routes

def route_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.route_revenue(trips(spark, source_dir))


def route_seats_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.route_seats_revenue(trips(spark, source_dir))


def route_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.route_popularity(trips(spark, source_dir))


def route_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.route_scorecard(trips(spark, source_dir))


def route_revenue_per_seat(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.route_revenue_per_seat(trips(spark, source_dir))


def route_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.route_revenue_rank(trips(spark, source_dir))


def route_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.route_month_revenue(trips(spark, source_dir))


def route_top_driver_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.route_top_driver_by_revenue(trips(spark, source_dir))


def route_top_driver_by_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.route_top_driver_by_rating(trips(spark, source_dir))


def route_drill_through(spark: SparkSession, source_dir: str, route_code: str = "RT001") -> DataFrame:
    return routes.route_drill_through(trips(spark, source_dir), route_code)


# Drivers

def driver_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    return drivers.driver_leaderboard(trips(spark, source_dir))


def driver_satisfaction(spark: SparkSession, source_dir: str) -> DataFrame:
    return drivers.driver_satisfaction(trips(spark, source_dir))


def driver_rank_by_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    return drivers.driver_rank_by_vehicle(trips(spark, source_dir))


def driver_rating_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return drivers.driver_rating_bands(trips(spark, source_dir))


def top_rated_driver(spark: SparkSession, source_dir: str) -> DataFrame:
    return drivers.top_rated_driver(trips(spark, source_dir))


def driver_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return drivers.driver_consistency(trips(spark, source_dir))


# Monthly revenue

def monthly_revenue_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.monthly_revenue_lag(trips(spark, source_dir))


def monthly_growth_pct(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.monthly_growth_pct(trips(spark, source_dir))


def monthly_growth_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.monthly_growth_delta(trips(spark, source_dir))


def best_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.best_month(trips(spark, source_dir))


def worst_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.worst_month(trips(spark, source_dir))


def cumulative_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.cumulative_revenue(trips(spark, source_dir))


def top_bottom_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.top_bottom_months(trips(spark, source_dir))


def route_month_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.route_month_pivot(trips(spark, source_dir))


# Passengers

def top_passenger_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return passengers.top_passenger_cities(trips(spark, source_dir))


def gender_class_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return passengers.gender_class_pivot(trips(spark, source_dir))


def satisfaction_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return passengers.satisfaction_share(trips(spark, source_dir))


def spend_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return passengers.spend_quartiles(trips(spark, source_dir))


def passenger_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return passengers.passenger_retention(trips(spark, source_dir))


# Cancellations and operations

def status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return cancellations.status_breakdown(bookings(spark, source_dir))


def route_cancellation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return cancellations.route_cancellation_rate(bookings(spark, source_dir))


def lost_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return cancellations.lost_revenue(bookings(spark, source_dir))


def overall_cancellation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return cancellations.overall_cancellation_rate(bookings(spark, source_dir))


def weekday_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.weekday_revenue(trips(spark, source_dir))


def busiest_departure_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.busiest_departure_times(trips(spark, source_dir))


def vehicle_load_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.vehicle_load_bands(bookings(spark, source_dir))


def departure_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.departure_capacity(trips(spark, source_dir))


def cancellation_notice(spark: SparkSession, source_dir: str) -> DataFrame:
    return cancellations.cancellation_notice(bookings(spark, source_dir), changes(spark, source_dir))


# Dashboard

def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.kpi_summary(trips(spark, source_dir))


def vehicle_type_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.vehicle_type_performance(trips(spark, source_dir))


# Published views

def published_views(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Save the cleaned bookings and publish the views over them."""
    path = scratch_path(spark, "bookings")
    write_table(bookings(spark, source_dir), path)
    return views.publish_views(spark, path)


def v_route_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return published_views(spark, source_dir)["v_route_performance"]


def v_driver_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return published_views(spark, source_dir)["v_driver_performance"]


def v_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return published_views(spark, source_dir)["v_monthly_revenue"]


def v_cancellation_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    return published_views(spark, source_dir)["v_cancellation_analysis"]


def v_passenger_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    return published_views(spark, source_dir)["v_passenger_insights"]


# Change feed

def changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change feed, read with its declared schema."""
    return read_changes(spark, table_path(source_dir, "booking_changes"))


def late_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes_ops.late_changes(changes(spark, source_dir))


def change_feed_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes_ops.change_feed_validation(changes_ops.change_feed_checks(changes(spark, source_dir), staging(spark, source_dir)))


def booking_status_as_of(spark: SparkSession, source_dir: str, instant: str = "2024-07-01T00:00:00Z") -> DataFrame:
    """Statuses as they stood at `instant` (an ISO time with its offset)."""
    return changes_ops.booking_status_as_of(bookings(spark, source_dir), changes(spark, source_dir), instant)


def staging_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live bookings that staging lacks or holds in an older state."""
    live = read_staging(spark, table_path(source_dir, "live_bookings"))
    return drift.staging_drift(bookings(spark, source_dir), cleaning.clean_bookings(live))


# Networks

def passenger_identity_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return networks.passenger_identity_links(bookings(spark, source_dir))


def town_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return networks.town_network_components(bookings(spark, source_dir))


# Approximate answers

def frequent_routes_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.frequent_routes_approx(bookings(spark, source_dir))


def approx_distinct_passengers_per_route(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_passengers_per_route(trips(spark, source_dir))


def approx_fare_quantiles_per_route(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_fare_quantiles_per_route(trips(spark, source_dir))


def fare_quantiles_per_route(spark: SparkSession, source_dir: str) -> DataFrame:
    return fares.fare_quantiles_per_route(trips(spark, source_dir))


# Models

def cancellation_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.cancellation_risk_model(bookings(spark, source_dir))


def trip_rating_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.trip_rating_model(trips(spark, source_dir))


def route_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.route_demand_forecast(bookings(spark, source_dir))


# Planning and pricing

def vehicle_double_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    return vehicles.vehicle_double_bookings(trips(spark, source_dir))


def cheapest_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    return journeys.cheapest_journeys(trips(spark, source_dir))


def route_revenue_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    return shifts.route_revenue_shifts(trips(spark, source_dir))


def routes_used_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return joint_travel.routes_used_together(trips(spark, source_dir))


def passenger_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the summary of passengers per day and route, and answer from it."""
    path = scratch_path(spark, "passenger-reach")
    write_table(joint_travel.reach_summary(trips(spark, source_dir)), path)
    return joint_travel.passenger_reach(spark.read.parquet(path))


def driver_rating_before_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    return drivers.driver_rating_before_trip(trips(spark, source_dir))


# Likely mistakes in the records

def suspicious_fares(spark: SparkSession, source_dir: str) -> DataFrame:
    return fares.suspicious_fares(bookings(spark, source_dir))


def similar_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return names.similar_names(bookings(spark, source_dir))
