"""Best journeys between towns, with changes of route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.functions.cleaning import strip_white_space, title_case_words
from faretrail.session import work_dir


def cheapest_journeys(trips: DataFrame, fewest_changes: bool = False) -> DataFrame:
    """The best journey between every two towns that one joins: from_town, to_town, fare, links, direct_fare.

    Towns are linked both ways by any trip between them, at the least fare per seat paid. The best journey has the least fare
    and then the fewest links, or the other way round with `fewest_changes`. Trips without a town, within one town or without
    a fare are left out.

    Each round lengthens the journeys that the last one improved by one link and keeps the best per pair of towns, until none
    improves. Every round is saved, so a lost executor repeats one round.
    """
    work_dir(trips.sparkSession)
    town = {c: title_case_words(strip_white_space(F.col(c))) for c in ("route_from", "route_to")}
    ends = trips.where("fare_per_seat is not null").select(town["route_from"].alias("a"), town["route_to"].alias("b"), "fare_per_seat").where("a != '' and b != '' and a != b")
    fares = ends.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.min("fare_per_seat").alias("direct_fare"))
    links = fares.unionByName(fares.select(F.col("b").alias("a"), F.col("a").alias("b"), "direct_fare")).checkpoint(eager=True)
    measures = ["links", "fare"] if fewest_changes else ["fare", "links"]
    best = links.select("a", "b", F.struct(*[{"fare": F.col("direct_fare").cast("decimal(22,2)"), "links": F.lit(1)}[m].alias(m) for m in measures]).alias("cost"))
    improved = best
    while not improved.isEmpty():
        onward = links.select(F.col("a").alias("b"), F.col("b").alias("c"), "direct_fare")
        longer = improved.join(onward, "b").where("a != c").select("a", F.col("c").alias("b"), F.struct(*[
            {"fare": (F.col("cost.fare") + F.col("direct_fare")).cast("decimal(22,2)"), "links": F.col("cost.links") + 1}[m].alias(m) for m in measures]).alias("cost"))
        known = best.select("a", "b", F.col("cost").alias("known")).unionByName(longer.select("a", "b", F.lit(None).alias("known"), "cost"), allowMissingColumns=True)
        merged = known.groupBy("a", "b").agg(F.min("known").alias("known"), F.min("cost").alias("cost")).select(
            "a", "b", F.least("known", "cost").alias("cost"), (F.col("known").isNull() | (F.col("cost") < F.col("known"))).alias("better")).checkpoint(eager=True)
        best, improved = merged.select("a", "b", "cost"), merged.where("better").select("a", "b", "cost")
    return best.join(links, ["a", "b"], "left").select(
        F.col("a").alias("from_town"), F.col("b").alias("to_town"), "cost.fare", "cost.links", "direct_fare")
