"""An eight-row bookings table with results worked out by hand, row order included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from faretrail.operators import (
    cancellations,
    dashboard,
    drivers,
    operations,
    passengers,
    revenue,
)
from faretrail.operators.trips import clean_trips
from faretrail.schema import BOOKING_SCHEMA

# Made-up bookings: NULL dates, ratings and cities, ties, a month gap and every status.
ROWS = [
    ("B1", "Ann", "Female", "Alpha", "RT001", "Bus", "Dee", "4.5", "2024-01-07", "06:00", "Economy", 4, 1000, 4000, "Completed", 5),
    ("B2", "Bo", "Male", "Alpha", "RT001", "Bus", "Dee", "4.5", "2024-01-15", "06:00", "Business", 3, 1500, 4500, "Completed", 4),
    ("B3", "Cy", "Male", "Beta", "RT002", "Matatu", "Eli", "4.4", "2024-02-05", "09:00", "Economy", 2, 500, 1000, "Completed", 3),
    ("B4", "Ann", "Female", "Alpha", "RT002", "Matatu", "Eli", "4.4", "2024-02-29", "09:00", "Economy", 2, 500, 1000, "Completed", None),
    ("B5", "Di", "Female", "Gamma", "RT003", "Minibus", "Fay", None, "2024-04-06", "14:00", "Business", 1, 2000, 2000, "Completed", 1),
    ("B6", "Ed", "Male", None, "RT004", "Minibus", "Fay", None, None, "14:00", "Economy", 1, 300, 300, "Completed", 6),
    ("B7", "Bo", "Male", "Alpha", "RT001", "Bus", "Dee", "4.5", "2024-03-01", "06:00", "Economy", 3, 1000, 3000, "Cancelled", None),
    ("B8", "Cy", "Male", "Beta", "RT002", "Matatu", "Eli", "4.4", "2024-03-02", "09:00", "Economy", 5, 500, 2500, "No Show", None),
]


@pytest.fixture(scope="module")
def bookings(spark):
    rows = []
    for (bid, name, gender, city, route, vtype, driver, rating, date, time, cls, seats, fare, total, status,
         trip) in ROWS:
        rows.append((
            bid, name, None, gender, city, route, "Hub", route, None, vtype, driver,
            Decimal(rating) if rating else None, dt.date.fromisoformat(date) if date else None, time, cls,
            seats, Decimal(fare), Decimal(total), None, status, trip,
        ))
    return spark.createDataFrame(rows, BOOKING_SCHEMA)


@pytest.fixture(scope="module")
def trips(bookings):
    return clean_trips(bookings)


def test_trips_are_completed_rows(trips):
    assert sorted(r.booking_id for r in trips.collect()) == ["B1", "B2", "B3", "B4", "B5", "B6"]


def test_driver_leaderboard_order(trips):
    got = [(r.driver_name, r.total_revenue, r.row_number) for r in drivers.driver_leaderboard(trips).collect()]
    assert got == [("Fay", 2300, 2), ("Dee", 2500, 1), ("Eli", 1000, 3)]


def test_driver_rating_bands(trips):
    got = [(r.driver_group, r.avg_passenger_rating) for r in drivers.driver_rating_bands(trips).collect()]
    assert got == [("High-rated", Decimal("4.50")), ("Standard", Decimal("3.33"))]


def test_month_over_month(trips):
    got = [(r.travel_month, r.total_revenue, r.mom_pct_change) for r in revenue.monthly_growth_delta(trips).collect()]
    assert got == [("2024-01", 8500, None), ("2024-02", 2000, Decimal("-76.47")), ("2024-04", 2000, Decimal("0.00")),
                   (None, 300, Decimal("-85.00"))]


def test_best_and_worst_month(trips):
    assert revenue.best_month(trips).first().travel_month == "2024-01"
    assert revenue.worst_month(trips).first().travel_month is None


def test_cumulative_and_top_bottom(trips):
    assert [r.cumulative_revenue for r in revenue.cumulative_revenue(trips).collect()] == [8500, 10500, 12500, 12800]
    groups = {r.month: r.revenue_group for r in revenue.top_bottom_months(trips).collect()}
    assert groups == {dt.date(2024, 1, 1): "Top 3", dt.date(2024, 2, 1): "Top 3", dt.date(2024, 4, 1): "Top 3",
                      None: "Bottom 3"}


def test_route_month_pivot_fills_zero(trips):
    last = revenue.route_month_pivot(trips).collect()[-1]
    assert (last.month, last.rt001_revenue, last.rt002_revenue, last.rt003_revenue) == (None, 0, 0, 0)


def test_passenger_reports(trips):
    cities = passengers.top_passenger_cities(trips).collect()
    assert [r.passenger_city for r in cities] == ["Alpha", "Beta", "Gamma"] and cities[0].avg_fare == 1000
    insights = passengers.top_passenger_cities(trips, fare_col="total_fare").collect()
    assert insights[0].avg_fare == pytest.approx(9500 / 3)
    pivot = {r.passenger_gender: tuple(r)[1:] for r in passengers.gender_class_pivot(trips).collect()}
    assert pivot == {"Female": (2, 1, 5000, 2000), "Male": (2, 1, 1300, 4500)}
    share = {r.satisfaction: r.pct for r in passengers.satisfaction_share(trips).collect()}
    assert share == {"Satisfied": Decimal("33.3"), "No Rating": Decimal("33.3"), "Neutral": Decimal("16.7"),
                     "Unsatisfied": Decimal("16.7")}
    tiers = [(r.passenger_name, r.quartile) for r in passengers.spend_quartiles(trips).collect()]
    assert tiers == [("Ann", "Top Spender"), ("Bo", "3"), ("Di", "2"), ("Cy", "1"), ("Ed", "1")]


def test_cancellation_reports(bookings):
    rates = {r.route_code: r.cancel_rate_pct for r in cancellations.route_cancellation_rate(bookings).collect()}
    assert rates == {"RT001": Decimal("33.3"), "RT002": Decimal("33.3"), "RT003": Decimal("0.0"), "RT004": Decimal("0.0")}
    assert cancellations.overall_cancellation_rate(bookings).first().cancel_rate_pct == Decimal("25.0")
    assert [tuple(r) for r in cancellations.lost_revenue(bookings).collect()] == [("Cancelled", 3000)]


def test_operations(trips, bookings):
    days = [(r.day_num, r.total_revenue) for r in operations.weekday_revenue(trips).collect()]
    assert days == [(0, 4000), (1, 5500), (4, 1000), (6, 2000), (None, 300)]
    loads = {r.vehicle_type: (r["round"], r.seat_rating) for r in operations.vehicle_load_bands(bookings).collect()}
    assert loads == {"Bus": (Decimal("3.3"), "High Load"), "Matatu": (Decimal("3.0"), "Medium Load"),
                     "Minibus": (Decimal("1.0"), "Low Load")}


def test_kpis(trips):
    k = dashboard.kpi_summary(trips).first()
    assert (k.total_revenue, k.total_seats, k.avg_trip_rating) == (12800, 13, Decimal("3.80"))
