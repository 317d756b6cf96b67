"""Alerts for departures that fill up, raised as booking changes arrive.

Seats are counted at the instants at which changes arrive: an instant counts once all its
changes are in, so a batch keeps the changes of its last instant back for the next one.
Where the feed is cut into batches then makes no difference. Each batch looks up only the
bookings it names and the departures they belong to, and writes what it finds under its
own id, so a batch that runs again writes the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faretrail.functions.clock import hour_and_minute
from faretrail.operators import reference_sql as q
from faretrail.schema import CHANGE_COLUMNS, CHANGE_SCHEMA
from faretrail.session import work_dir
from faretrail.streaming.changes import _overwrite_partition, _start, change_files

DEPARTURE = ["route_code", "departure_date", "departure_time"]
_DEPARTURE = "route_code string, departure_date date, departure_time string"
# How many rows a booking has in a departure, and the seats they take before any change.
BOOKED_SCHEMA = f"booking_id string, {_DEPARTURE}, n_rows long, seats long"
SEATS_SCHEMA = f"{_DEPARTURE}, seats long, capacity long, batch_id long"
ALERTS_SCHEMA = f"{_DEPARTURE}, alerted_at timestamp, seats long, batch_id long"
_STATE = "struct<changed_at: timestamp, change_id: bigint, op: string, booking_status: string, seats_booked: int>"
STATES_SCHEMA = f"booking_id string, state {_STATE}, batch_id long"
WAITING_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CHANGE_SCHEMA) + ", batch_id long"


def start_departure_alerts(bookings: DataFrame, table: str, capacity: int = 10) -> None:
    """Lay down the starting bookings in the new folder `table`; a departure is full at `capacity` seats.

    A departure is one route, date and time to the minute; bookings without one are left out. Departures
    that are full from the start never raise an alert.
    """
    spark = bookings.sparkSession
    seats = F.when(F.col("booking_status") == "Completed", F.col("seats_booked"))
    booked = (
        bookings.withColumn("departure_time", hour_and_minute(F.col("departure_time"))).dropna(subset=DEPARTURE)
        .groupBy("booking_id", *DEPARTURE).agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum(seats), F.lit(0)).alias("seats"))
    )
    booked.write.parquet(f"{table}/booked")
    start = (
        spark.read.schema(BOOKED_SCHEMA).parquet(f"{table}/booked").groupBy(*DEPARTURE).agg(F.sum("seats").alias("seats"))
        .withColumn("capacity", F.lit(capacity).cast("long")).withColumn("batch_id", F.lit(-1))
    )
    start.write.partitionBy("batch_id").parquet(f"{table}/seats")
    full = spark.read.schema(SEATS_SCHEMA).parquet(f"{table}/seats").where("seats >= capacity")
    full.select(*DEPARTURE, F.lit(None).cast("timestamp").alias("alerted_at"), "seats", "batch_id").write.partitionBy("batch_id").parquet(f"{table}/alerts")
    for name, schema in (("states", STATES_SCHEMA), ("waiting", WAITING_SCHEMA)):
        spark.createDataFrame([], schema).write.partitionBy("batch_id").parquet(f"{table}/{name}")


def _earlier(spark: SparkSession, table: str, name: str, schema: str, batch_id: int | None) -> DataFrame:
    rows = spark.read.schema(schema).parquet(f"{table}/{name}")
    return rows if batch_id is None else rows.where(F.col("batch_id") < batch_id)


def _waiting(spark: SparkSession, table: str, batch_id: int | None) -> DataFrame:
    """The changes that the last batch before `batch_id` kept back."""
    rows = _earlier(spark, table, "waiting", WAITING_SCHEMA, batch_id)
    return rows.where(F.col("batch_id") == rows.agg(F.max("batch_id")).first()[0]).select(*CHANGE_COLUMNS)


def _taken(state: Column) -> Column:
    """Seats that a booking's rows take in a departure under its latest change."""
    updated = F.when(state["booking_status"] == "Completed", F.coalesce(state["seats_booked"], F.lit(0)) * F.col("n_rows")).otherwise(0)
    return F.when(state["op"] == "delete", 0).when(state["op"] == "update", updated).otherwise(F.col("seats"))


def _advance(spark: SparkSession, table: str, changes: DataFrame, batch_id: int | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What `changes` add to the state before `batch_id`: bookings' latest changes, seats by departure, and alerts."""
    state = F.struct("changed_at", "change_id", "op", "booking_status", "seats_booked")
    arrived = changes.groupBy("booking_id", "received_at").agg(F.max(state).alias("state"))
    known = (
        _earlier(spark, table, "states", STATES_SCHEMA, batch_id).join(arrived.select("booking_id").distinct(), "booking_id", "left_semi")
        .groupBy("booking_id").agg(F.lit(None).cast("timestamp").alias("received_at"), F.max("state").alias("state"))
    )
    in_order = Window.partitionBy("booking_id").orderBy(F.col("received_at").asc_nulls_first())
    steps = (
        known.unionByName(arrived)
        .withColumn("after", F.max("state").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("before", F.max("state").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
        .where("received_at is not null").checkpoint(eager=True)
    )
    states = steps.groupBy("booking_id").agg(F.max("after").alias("state"))
    moved = (
        spark.read.schema(BOOKED_SCHEMA).parquet(f"{table}/booked").join(steps, "booking_id")
        .groupBy(*DEPARTURE, "received_at").agg(F.sum(_taken(F.col("after")) - _taken(F.col("before"))).alias("moved"))
        .where("moved != 0").checkpoint(eager=True)
    )
    seats = moved.groupBy(*DEPARTURE).agg(F.sum("moved").alias("seats")).withColumn("capacity", F.lit(None).cast("long"))
    before = (
        _earlier(spark, table, "seats", SEATS_SCHEMA, batch_id).join(seats.select(*DEPARTURE), DEPARTURE, "left_semi")
        .groupBy(*DEPARTURE).agg(F.sum("seats").alias("seats"), F.max("capacity").alias("capacity"))
        .join(_earlier(spark, table, "alerts", ALERTS_SCHEMA, batch_id), DEPARTURE, "left_anti")
    )
    so_far = F.sum("moved").over(Window.partitionBy(*DEPARTURE).orderBy("received_at"))
    alerts = (
        moved.withColumn("moved", so_far).join(before, DEPARTURE).where(F.col("seats") + F.col("moved") >= F.col("capacity"))
        .groupBy(*DEPARTURE).agg(F.min(F.struct("received_at", (F.col("seats") + F.col("moved")).alias("seats"))).alias("first"))
        .select(*DEPARTURE, F.col("first.received_at").alias("alerted_at"), "first.seats")
    )
    return states, seats, alerts


def stream_departure_alerts(spark: SparkSession, source: str, table: str, checkpoint: str, trigger: str | int = "available_now",
                            max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> StreamingQuery:
    """Raise an alert once for each departure of `start_departure_alerts` that fills up; the feed comes in order of arrival.

    Changes without a time of arrival are left out.
    """
    work_dir(spark)
    stream = change_files(spark, source, file_pattern, max_files_per_trigger).select(*CHANGE_COLUMNS).where("received_at is not null")

    def update(batch: DataFrame, batch_id: int) -> None:
        changes = batch.unionByName(_waiting(spark, table, batch_id)).checkpoint(eager=True)
        last = changes.agg(F.max(F.unix_micros("received_at"))).first()[0]
        states, seats, alerts = _advance(spark, table, changes.where(F.unix_micros("received_at") < last), batch_id)
        waiting = changes.where(F.unix_micros("received_at") == last)
        for name, rows in (("alerts", alerts), ("seats", seats), ("states", states), ("waiting", waiting)):
            _overwrite_partition(rows.withColumn("batch_id", F.lit(batch_id)), f"{table}/{name}", "batch_id")

    return _start(stream.writeStream.foreachBatch(update), checkpoint, trigger)


def read_departure_alerts(spark: SparkSession, table: str) -> DataFrame:
    """All alerts so far, with those of the last instant: route_code, departure_date, departure_time, alerted_at, seats."""
    written = spark.read.schema(ALERTS_SCHEMA).parquet(f"{table}/alerts").where("alerted_at is not null").drop("batch_id")
    return written.unionByName(_advance(spark, table, _waiting(spark, table, None), None)[2])


# Reference SQL (DuckDB): seats of every departure recounted at every instant at which one of its bookings changes.
STREAM_DEPARTURE_ALERTS_SQL = q.with_bookings(
    ", r AS (SELECT booking_id, route_code, departure_date, lpad(split_part(departure_time, ':', 1), 2, '0') || ':' || "
    "split_part(departure_time, ':', 2) AS departure_time, booking_status, seats_booked FROM bookings WHERE route_code IS NOT NULL "
    "AND departure_date IS NOT NULL AND " + q.is_clock("departure_time") + "), "
    "c AS (SELECT DISTINCT booking_id, received_at FROM booking_changes), "
    "w AS (SELECT c.booking_id, c.received_at, arg_max(struct_pack(op := x.op, status := x.booking_status, seats := x.seats_booked), "
    "(x.changed_at, x.change_id)) AS state FROM c JOIN booking_changes x ON x.booking_id = c.booking_id AND x.received_at <= c.received_at "
    "GROUP BY ALL), "
    "t AS (SELECT DISTINCT route_code, departure_date, departure_time, received_at FROM r JOIN c USING (booking_id)), "
    "s AS (SELECT t.*, r.booking_id, r.booking_status, r.seats_booked FROM t JOIN r USING (route_code, departure_date, departure_time)), "
    "n AS (SELECT s.route_code, s.departure_date, s.departure_time, s.received_at, sum(CASE WHEN w.state.op = 'delete' THEN 0 "
    "WHEN w.state.op = 'update' THEN CASE WHEN w.state.status = 'Completed' THEN w.state.seats END "
    "WHEN s.booking_status = 'Completed' THEN s.seats_booked END) AS seats "
    "FROM s ASOF LEFT JOIN w ON s.booking_id = w.booking_id AND s.received_at >= w.received_at GROUP BY ALL), "
    "b AS (SELECT route_code, departure_date, departure_time FROM r GROUP BY ALL "
    "HAVING coalesce(sum(seats_booked) FILTER (booking_status = 'Completed'), 0) < 10) "
    "SELECT route_code, departure_date, departure_time, CAST(min(received_at) AS TIMESTAMP) AS alerted_at, "
    "CAST(arg_min(seats, received_at) AS BIGINT) AS seats FROM n JOIN b USING (route_code, departure_date, departure_time) "
    "WHERE seats >= 10 GROUP BY ALL"
)
