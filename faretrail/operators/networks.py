"""Connected components: passengers linked across bookings, and town networks.

Nodes are numbered, and the graph is contracted until no edge is left: every node takes
the least number among its own and its neighbours', nodes with the same number become one,
and the numbers are shuffled for the next round. A round leaves a fraction of the nodes,
also of long chains, so all rounds together cost little more than the first. The steps of
each node are then followed from the last round back to the first. Each round is
checkpointed to the shared folder, so the plan stays short and a lost executor recomputes
one round, not the whole history. Links are emitted as stars (every member of a group to
the group's least member), never as all pairs, so a group holding a third of all rows adds
one edge per row. A node that many rows share is a skewed join key; adaptive execution
splits such partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.session import work_dir


def _components(edges: DataFrame) -> DataFrame:
    """`node`, `component` of every node with an edge to another; all are numbers, `edges` has `src` and `dst`."""
    edges = edges.where("src != dst").distinct().checkpoint(eager=True)
    steps = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        # The hash of one number is different for every number, so it only puts them in a new order.
        step = both.groupBy(F.col("src").alias("node")).agg(F.xxhash64(F.least(F.min("dst"), F.col("src"))).alias("next")).checkpoint(eager=True)
        steps.append(step)
        moved = edges.join(step.select(F.col("node").alias("src"), F.col("next").alias("_src")), "src").join(
            step.select(F.col("node").alias("dst"), F.col("next").alias("_dst")), "dst")
        edges = moved.where("_src != _dst").select(F.least("_src", "_dst").alias("src"), F.greatest("_src", "_dst").alias("dst")).distinct().checkpoint(eager=True)
    if not steps:
        return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    labels = steps.pop().withColumnRenamed("next", "component")
    rounds_left = 0
    while steps:
        # A component that was one node by then takes no part in later rounds. Its number is hashed as often as
        # the others' all the same, so that no two components end with one number.
        rounds_left += 1
        alone = F.col("next")
        for _ in range(rounds_left):
            alone = F.xxhash64(alone)
        later = labels.withColumnRenamed("node", "next")
        labels = steps.pop().join(later, "next", "left").select("node", F.coalesce("component", alone).alias("component")).checkpoint(eager=True)
    return labels


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node of its component.

    `nodes` has one column `node` and holds every node; `edges` has `src` and
    `dst` (either direction) between nodes. Returns `node`, `component`.
    """
    work_dir(nodes.sparkSession)
    numbered = nodes.select("node").distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint(eager=True)
    ends = edges.join(numbered.select(F.col("node").alias("src"), F.col("id").alias("_src")), "src").join(
        numbered.select(F.col("node").alias("dst"), F.col("id").alias("_dst")), "dst")
    labels = _components(ends.select(F.col("_src").alias("src"), F.col("_dst").alias("dst")))
    return _least_of_component(numbered, labels, "node").select("node", F.col("least").alias("component"))


def _least_of_component(rows: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """`column` of each row beside the `least` one of its component; rows whose `id` has no label form one with those of equal `id`."""
    labelled = rows.join(labels.withColumnRenamed("node", "id"), "id", "left").select(
        column, F.col("component").isNotNull().alias("linked"), F.coalesce("component", "id").alias("component"))
    least = labelled.groupBy("linked", "component").agg(F.min(column).alias("least"))
    return labelled.join(least, ["linked", "component"]).select(column, "least")


def _star_edges(rows: DataFrame, key: list[Column], node: str) -> DataFrame:
    """Edges from every row's node to the least node sharing its key (NULL keys excluded)."""
    keyed = rows.select(*[k.alias(f"_k{i}") for i, k in enumerate(key)], F.col(node).alias("src"))
    keys = [f"_k{i}" for i in range(len(key))]
    keyed = keyed.dropna(subset=keys)
    centre = keyed.groupBy(*keys).agg(F.min("src").alias("dst"))
    return keyed.join(centre, keys).select("src", "dst")


def passenger_identity_links(bookings: DataFrame) -> DataFrame:
    """Group bookings into passengers through shared phones, or a shared name and home city.

    Returns one row per booking_id with passenger_key, the least booking_id of
    its passenger. Bookings of one phone number are taken together first, which
    leaves a smaller graph of phone numbers that share a name or a booking.
    """
    work_dir(bookings.sparkSession)
    people = bookings.select(
        "booking_id",
        F.when(F.col("passenger_phone") != "", F.col("passenger_phone")).alias("phone"),
        F.when(F.col("passenger_name") != "", F.col("passenger_name")).alias("name"),
        "passenger_city",
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint(eager=True)
    phones = people.where("phone is not null").groupBy("phone").agg(F.min("row").alias("first"))
    people = people.join(phones, "phone", "left").select(
        "booking_id", "name", "passenger_city", F.coalesce("first", "row").alias("id")).checkpoint(eager=True)
    named = people.select("name", "passenger_city", "id").distinct()
    edges = _star_edges(named, [F.col("name"), F.col("passenger_city")], "id").unionByName(
        _star_edges(people.select("booking_id", "id"), [F.col("booking_id")], "id"))
    return _least_of_component(people.select("booking_id", "id"), _components(edges), "booking_id").distinct().select(
        "booking_id", F.col("least").alias("passenger_key"))


def town_network_components(bookings: DataFrame) -> DataFrame:
    """Towns reachable from each other over served routes, labelled by the least town name."""
    links = bookings.where(F.col("route_from").isNotNull() & F.col("route_to").isNotNull()).select(
        F.col("route_from").alias("src"), F.col("route_to").alias("dst")
    ).distinct()
    nodes = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node")))
    return connected_components(nodes, links).select(F.col("node").alias("town"), "component")
