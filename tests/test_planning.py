"""Journeys, revenue shifts, similar names, passenger reach and double bookings against brute force on small made-up data."""

from __future__ import annotations

import datetime as dt
import heapq
import itertools
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from faretrail.operators import fares, joint_travel, journeys, names, shifts, vehicles
from faretrail.plans import jobs, reports


@pytest.mark.parametrize("fewest_changes", [False, True])
def test_journeys_equal_a_search_from_every_town(spark, fewest_changes):
    draw = random.Random(4)
    towns = [f"Town {c}" for c in "ABCDEFGHIJKL"]
    rows = [(*draw.sample(towns[:9], 2), Decimal(draw.randint(0, 9) * 50)) for _ in range(16)] + [("Town J", "Town K", Decimal(70))]
    odd = [(" town a ", "TOWN B", Decimal(900)), ("Town A", "Town A", Decimal(1)), (None, "Town B", Decimal(1)), ("", "Town B", Decimal(1)), ("Town A", "Town L", None)]
    links: dict = {}
    for a, b, fare in [*rows, ("Town A", "Town B", Decimal(900))]:
        for x, y in ((a, b), (b, a)):
            links.setdefault(x, {})[y] = min(fare, links.get(x, {}).get(y, fare))
    want = set()
    for start in links:
        heap, done = [(0, 0, start)], {}
        while heap:
            first, second, town = heapq.heappop(heap)
            if town in done:
                continue
            done[town] = (first, second)
            for to, fare in links[town].items():
                heapq.heappush(heap, (first + 1, second + fare, to) if fewest_changes else (first + fare, second + 1, to))
        want |= {(start, t, *((b, a) if fewest_changes else (a, b)), links[start].get(t)) for t, (a, b) in done.items() if t != start}
    trips = spark.createDataFrame(rows + odd, "route_from string, route_to string, fare_per_seat decimal(12,2)")
    assert {tuple(r) for r in journeys.cheapest_journeys(trips, fewest_changes).collect()} == want
    assert journeys.cheapest_journeys(trips.where("false")).count() == 0


def test_cuts_are_the_best_of_all():
    draw = random.Random(7)
    for n in range(1, 9):
        for _ in range(12):
            values, strictness = [draw.choice([0, 10, 10, 40]) + draw.randint(0, 3) for _ in range(n)], Fraction(draw.choice([1, 10, 30]), 100)

            def apart(part):
                return sum((x - Fraction(sum(part), len(part))) ** 2 for x in part)

            def cost(starts):
                return sum(apart(values[a:b]) for a, b in zip(starts, (*starts[1:], n))) + strictness * (len(starts) - 1) * apart(values)

            ways = [(0, *cut) for k in range(n) for cut in itertools.combinations(range(1, n), k)]
            assert tuple(shifts.best_cut(values, strictness)) == min(ways, key=lambda s: (cost(s), len(s), s))


def test_revenue_shifts_cover_all_months(spark):
    rows = [("R1", dt.date(2024, m, 3), Decimal(100 if m < 5 else 900), "x") for m in range(1, 13) if m != 2] + [(None, dt.date(2024, 6, 1), None, "x"), ("R2", dt.date(2022, 1, 1), Decimal(5), "x")]
    trips = spark.createDataFrame(rows, "route_code string, departure_date date, total_fare decimal(12,2), month string")
    found = {(r["route_code"], str(r["from_month"]), str(r["to_month"]), str(r["mean_revenue"])) for r in shifts.route_revenue_shifts(trips, "2024-01", "2024-12").collect()}
    assert found == {("R1", "2024-01-01", "2024-04-01", "75.00"), ("R1", "2024-05-01", "2024-12-01", "900.00"), (None, "2024-01-01", "2024-12-01", "0.00")}


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_names_equal_comparing_all(spark):
    draw = random.Random(3)
    known = {"", "A", "Bo", "Éva", "x" * 3000, "x" * 2999 + "y"}
    for length in (3, 5, 12, 39, 40, 41, 42, 43, 60):
        for _ in range(3):
            name = "".join(draw.choices("abé", k=length))
            for _ in range(5):
                known.add(name)
                at = draw.randrange(len(name))
                name = draw.choice([name[:at] + name[at + 1 :], name[:at] + "c" + name[at:], name[:at] + "d" + name[at + 1 :]])
    drivers = sorted(known)
    rows = [(n, None if i % 3 else n) for i, n in enumerate(drivers)] + [(drivers[5], None)]
    found = names.similar_names(spark.createDataFrame(rows, "driver_name string, passenger_name string")).collect()
    want = set()
    for role, own in (("driver", drivers), ("passenger", drivers[::3])):
        want |= {(role, a, b, _distance(a, b)) for a, b in itertools.combinations([n for n in own if n], 2)
                 if abs(len(a) - len(b)) <= 2 and (sum(x != y for x, y in zip(a, b)) <= 2 if len(a) > 1000 else _distance(a, b) <= 2)}
    assert {(r["role"], r["name"], r["other_name"], r["distance"]) for r in found} == want and len(found) == len(want)
    assert all(r["name_rows"] == (2 if r["role"] == "driver" and r["name"] == drivers[5] else 1) for r in found)


def test_reach_is_close_to_an_exact_count(spark, data_root):
    trips = reports.trips(spark, f"{data_root}/sf0.01").where("departure_date is not null and passenger_phone != ''").cache()
    summary = joint_travel.reach_summary(trips).cache()
    for first, last, routes in (("2024-01-01", "2024-12-31", None), ("2023-05-10", "2023-07-01", ["RT001", "RT002"])):
        rows = trips.where(F.col("departure_date").between(first, last) & (F.col("route_code").isin(routes) if routes else F.lit(True)))
        met, want = set(), {}
        for r in rows.select("departure_date", "passenger_phone").distinct().orderBy("departure_date").collect():
            met.add(r["passenger_phone"])
            want[r["departure_date"]] = len(met)
        found = {r["departure_date"]: r["passengers"] for r in joint_travel.passenger_reach(summary, first, last, routes).collect()}
        assert found.keys() == want.keys() and all(abs(found[d] - n) <= max(2, 0.05 * n) for d, n in want.items())


@pytest.mark.parametrize("hours", [1, 5, 30])
def test_double_bookings_equal_comparing_all_runs(spark, hours):
    draw = random.Random(hours)
    rows = [(draw.choice(["KAB 1", "kab1", "KCD 2"]), draw.choice(["RT1", "rt2", "RT3"]), dt.date(2024, 1, draw.randint(1, 4)), f"{draw.randint(0, 23)}:{draw.choice(['00', '30'])}")
            for _ in range(60)]
    runs = {(p.upper().replace(" ", ""), r.upper(), f"{d} {t.zfill(5)}") for p, r, d, t in rows}
    want = {(p, r, a, s, b) for p, r, a in runs for o, s, b in runs
            if p == o and r != s and (a, r) < (b, s) and dt.datetime.fromisoformat(b) - dt.datetime.fromisoformat(a) < dt.timedelta(hours=hours)}
    trips = spark.createDataFrame(rows + rows[:9], "vehicle_plate string, route_code string, departure_date date, departure_time string")
    found = [tuple(r) for r in vehicles.vehicle_double_bookings(trips, hours).collect()]
    assert set(found) == want and len(found) == len(want)


def test_all_reports_are_written_from_saved_bookings(spark, data_root):
    source = f"{data_root}/odd"
    counts = {r["report"]: r["n_rows"] for r in jobs.write_all_reports(spark, source).collect()}
    assert len(counts) == 28
    for name in ("route_revenue", "driver_leaderboard", "spend_quartiles", "status_breakdown", "route_month_pivot"):
        assert counts[name] == getattr(reports, name)(spark, source).count()


def test_fare_quantiles_equal_sorting(spark):
    draw = random.Random(8)
    rows = [(draw.choice(["RT001", "RT002", None]), Decimal(draw.choice([0, 5, 999_999_999_999, draw.randrange(10**6)])) / 100) for _ in range(500)]
    rows += [("RT003", None), ("RT004", Decimal(7)), ("RT004", None)]
    fares_of: dict = {}
    for route, fare in rows:
        if fare is not None:
            fares_of.setdefault(route, []).append(fare)
    want = {(r, sorted(f)[-(-len(f) // 4) - 1], sorted(f)[-(-9 * len(f) // 10) - 1]) for r, f in fares_of.items()}
    trips = spark.createDataFrame(rows, "route_code string, total_fare decimal(12,2)")
    found = fares.fare_quantiles_per_route(trips, shares=(0.25, 0.9), parts=50)
    assert found.columns == ["route_code", "fare_p25", "fare_p90"] and set(map(tuple, found.collect())) == want
    assert fares.fare_quantiles_per_route(trips.where("false")).count() == 0


def test_only_frequent_pairs_of_routes_are_broadcast(spark):
    # Made-up trips. The pairs made from each passenger's routes are many, so they must stay spread over the tasks.
    trips = spark.createDataFrame([(f"07{p}", f"R{r}") for p in range(50) for r in range(p % 7)], "passenger_phone string, route_code string")
    plan = joint_travel.routes_used_together(trips)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [route_a" in line]
    assert joins and all("BroadcastHashJoin" in line and "BuildRight" in line for line in joins)
