"""Connected components against a brute-force union-find over the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from faretrail.operators import networks
from faretrail.plans import reports


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        root = x
        while self.parent[root] != root:
            root = self.parent[root]
        while self.parent[x] != root:
            self.parent[x], x = root, self.parent[x]
        return root

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def _components(uf, nodes):
    groups = {}
    for n in nodes:
        groups.setdefault(uf.find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_passenger_identity_links_match_union_find(spark, data_root):
    bookings = reports.bookings(spark, f"{data_root}/odd")
    rows = bookings.select("booking_id", "passenger_phone", "passenger_name", "passenger_city").collect()
    uf = UnionFind()
    first_of = {}
    for r in rows:
        uf.find(r.booking_id)
        keys = []
        if r.passenger_phone:
            keys.append(("phone", r.passenger_phone))
        if r.passenger_name and r.passenger_city is not None:
            keys.append(("name", r.passenger_name, r.passenger_city))
        for k in keys:
            if k in first_of:
                uf.union(first_of[k], r.booking_id)
            else:
                first_of[k] = r.booking_id
    expected = _components(uf, {r.booking_id for r in rows})
    got = {r.booking_id: r.passenger_key for r in networks.passenger_identity_links(bookings).collect()}
    assert got == expected


def test_town_components_match_union_find(spark, data_root):
    bookings = reports.bookings(spark, f"{data_root}/sf0.01")
    uf = UnionFind()
    towns = set()
    for r in bookings.select("route_from", "route_to").distinct().collect():
        if r.route_from is not None and r.route_to is not None:
            uf.union(r.route_from, r.route_to)
            towns |= {r.route_from, r.route_to}
    got = {r.town: r.component for r in networks.town_network_components(bookings).collect()}
    assert got == _components(uf, towns)


def test_a_long_chain_settles(spark):
    # Made-up path graph 0-1-2-...-199: every node must end in component "000".
    n = 200
    nodes = spark.createDataFrame([(f"{i:03d}",) for i in range(n)], "node string")
    edges = spark.createDataFrame([(f"{i:03d}", f"{i + 1:03d}") for i in range(n - 1)], "src string, dst string")
    got = {r.node: r.component for r in networks.connected_components(nodes, edges).collect()}
    assert set(got.values()) == {"000"} and len(got) == n


def test_a_hot_phone_links_rows_without_pairs(spark):
    # Made-up bookings: a third share one phone number; the rest pair up by name and city.
    rows = [(f"B{i:04d}", "0700000000" if i % 3 == 0 else f"07{i:08d}", f"P{i // 2}", "Town") for i in range(600)]
    bookings = spark.createDataFrame(rows, "booking_id string, passenger_phone string, passenger_name string, passenger_city string")
    edges = networks._star_edges(bookings, [F.col("passenger_phone")], "booking_id")
    assert edges.count() == len(rows)
    got = {r.booking_id: r.passenger_key for r in networks.passenger_identity_links(bookings).collect()}
    uf = UnionFind()
    for bid, phone, name, city in rows:
        uf.find(bid)
    by_key = {}
    for bid, phone, name, city in rows:
        for k in (("p", phone), ("n", name, city)):
            if k in by_key:
                uf.union(by_key[k], bid)
            else:
                by_key[k] = bid
    assert got == _components(uf, [r[0] for r in rows])


def test_random_graphs_match_union_find(spark):
    # Made-up graphs: sparse random edges with self-loops, repeated edges in both
    # directions and isolated nodes, so labels keep changing for several rounds
    # in some components while others settle at once.
    import random

    rng = random.Random(7)
    for size, n_edges in ((60, 40), (300, 200)):
        names = [f"n{rng.randrange(10**6):06d}-{i}" for i in range(size)]
        pairs = [(rng.choice(names), rng.choice(names)) for _ in range(n_edges)]
        pairs += [(a, a) for a in names[:5]] + [(b, a) for a, b in pairs[:10]] + pairs[:10]
        nodes = spark.createDataFrame([(n,) for n in names], "node string")
        edges = spark.createDataFrame(pairs, "src string, dst string")
        got = {r.node: r.component for r in networks.connected_components(nodes, edges).collect()}
        uf = UnionFind()
        for n in names:
            uf.find(n)
        for a, b in pairs:
            uf.union(a, b)
        assert got == _components(uf, names)


def test_each_round_leaves_a_smaller_graph(spark, monkeypatch):
    # Made-up bookings in one long chain: each shares a phone with the one before and a name with the one after.
    rows = [(f"B{i:05d}", f"07{i // 2}", f"P{(i + 1) // 2}", "Town") for i in range(2000)]
    bookings = spark.createDataFrame(rows, "booking_id string, passenger_phone string, passenger_name string, passenger_city string")
    kept = []
    checkpoint = type(bookings).checkpoint

    def counted(frame, eager=True):
        done = checkpoint(frame, eager)
        if done.columns == ["src", "dst"]:
            kept.append(done.count())
        return done

    monkeypatch.setattr(type(bookings), "checkpoint", counted)
    got = networks.passenger_identity_links(bookings).collect()
    assert len(got) == 2000 and {r.passenger_key for r in got} == {"B00000"}
    assert kept[-1] == 0 and sum(kept) < 4 * kept[0]
