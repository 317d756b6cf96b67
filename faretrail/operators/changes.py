"""Applying and checking the change feed of the live booking database.

The feed delivers each committed update or delete at least once; copies repeat
the whole row. For a booking, the winning change is the one with the greatest
(changed_at, change_id), whenever it arrived. The winner is found with a
`max_by` aggregation, which combines partially in each task, so a booking
changed many times never gathers all its changes in one place, and exact
copies cannot change the result, so no separate de-duplication pass is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.schema import CHANGE_COLUMNS, CHANGED_COLUMNS, STAGING_COLUMNS
from faretrail.operators import reference_sql as q

STATUSES = ("Completed", "Cancelled", "No Show")
DAY_SECONDS = 24 * 3600


def winning_changes(changes: DataFrame) -> DataFrame:
    """One row per booking_id: its winning change (greatest changed_at, then change_id)."""
    latest = F.max_by(
        F.struct(*[F.col(c) for c in CHANGE_COLUMNS if c != "booking_id"]),
        F.struct("changed_at", "change_id"),
    )
    return changes.groupBy("booking_id").agg(latest.alias("w")).select("booking_id", "w.*")


def merge_winners(bookings: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply one winning change per booking: deletes drop its rows, updates replace the changed columns."""
    w = winners.select(
        F.col("booking_id").alias("_w_id"), F.col("op").alias("_w_op"),
        *[F.col(c).alias(f"_w_{c}") for c in CHANGED_COLUMNS],
    )
    joined = bookings.join(w, bookings["booking_id"] == w["_w_id"], "left")
    updated = F.col("_w_op") == "update"
    return joined.where(F.col("_w_op").isNull() | (F.col("_w_op") != "delete")).select(
        *[
            (F.when(updated, F.col(f"_w_{c}")).otherwise(F.col(c)) if c in CHANGED_COLUMNS else F.col(c)).alias(c)
            for c in STAGING_COLUMNS
        ]
    )


def apply_booking_changes(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """The bookings with every booking's latest change applied."""
    return merge_winners(bookings, winning_changes(changes))


def unknown_booking_changes(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct changes whose booking_id names no booking, reported apart from the merge."""
    return changes.dropDuplicates(["change_id"]).join(
        bookings.select("booking_id").distinct(), "booking_id", "left_anti"
    )


def late_changes(changes: DataFrame, max_delay_seconds: int = DAY_SECONDS) -> DataFrame:
    """Distinct changes received more than `max_delay_seconds` after commit, with the delay."""
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("changed_at")) / 1_000_000).cast("long")
    return (
        changes.withColumn("delay_seconds", delay)
        .where((F.unix_micros("received_at") - F.unix_micros("changed_at")) > max_delay_seconds * 1_000_000)
        .dropDuplicates(["change_id"])
        .select("change_id", "booking_id", "changed_at", "received_at", "delay_seconds")
    )


def booking_status_as_of(bookings: DataFrame, changes: DataFrame, instant: dt.datetime | str) -> DataFrame:
    """Each booking's status at `instant` from its staged status and the changes committed by then.

    `instant` is a time-zone-aware datetime or an ISO text with its offset
    (such as '2024-07-01T00:00:00Z'), so the session time zone cannot move it.
    A booking deleted by its winning change is left out; without a change its
    own status counts when all its rows agree, else NULL.
    """
    if isinstance(instant, dt.datetime) and instant.tzinfo is None:
        raise ValueError("instant needs a time zone")
    counted = changes.where(F.col("changed_at") <= F.lit(instant).cast("timestamp"))
    winners = winning_changes(counted).select(
        F.col("booking_id").alias("_w_id"), F.col("op").alias("_w_op"), F.col("booking_status").alias("_w_status")
    )
    status = F.col("booking_status")
    per_booking = bookings.groupBy("booking_id").agg(
        F.count_distinct(status).alias("_n_status"),
        F.count_if(status.isNull()).alias("_n_null"),
        F.min(status).alias("_status"),
    )
    own = F.when((F.col("_n_status") == 1) & (F.col("_n_null") == 0), F.col("_status"))
    joined = per_booking.join(winners, per_booking["booking_id"] == winners["_w_id"], "left")
    return joined.where(F.col("_w_op").isNull() | (F.col("_w_op") != "delete")).select(
        "booking_id",
        F.when(F.col("_w_op") == "update", F.col("_w_status")).otherwise(own).alias("status_as_of"),
        F.col("_w_op").isNotNull().alias("changed"),
    )


CHECKS = (
    "bad_op",
    "update_without_status",
    "received_before_changed",
    "conflicting_redelivery",
    "redelivered",
    "unknown_booking",
)


def change_feed_checks(changes: DataFrame, staging: DataFrame) -> DataFrame:
    """Every change row with the boolean result of each check (True = fails it).

    Copies are compared by folding equal rows first (a partial aggregation), so
    a change redelivered many times is counted, not gathered.
    """
    versions = changes.groupBy(*CHANGE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("change_id").agg(F.count(F.lit(1)).alias("_versions"))
    known = staging.select("booking_id").distinct().withColumn("_known", F.lit(True))
    op, status = F.col("op"), F.col("booking_status")
    return (
        versions.join(per_id, "change_id")
        .join(known, "booking_id", "left")
        .select(
            *CHANGE_COLUMNS,
            "_copies",
            (~op.isin("update", "delete")).alias("bad_op"),
            ((op == "update") & (status.isNull() | ~status.isin(*STATUSES))).alias("update_without_status"),
            (F.col("received_at") < F.col("changed_at")).alias("received_before_changed"),
            (F.col("_versions") > 1).alias("conflicting_redelivery"),
            F.col("_known").isNull().alias("unknown_booking"),
        )
    )


def change_feed_validation(checked: DataFrame) -> DataFrame:
    """How many rows of `change_feed_checks` fail each check, copies included; all six checks always appear."""
    copies = F.col("_copies")
    failing = {c: F.when(F.col(c), copies).otherwise(0) for c in CHECKS if c != "redelivered"}
    per_id = checked.groupBy("change_id").agg(
        *[F.sum(rows).alias(c) for c, rows in failing.items()],
        # Rows beyond the first of a change_id, whatever their version.
        (F.sum(copies) - 1).alias("redelivered"),
    )
    totals = per_id.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in CHECKS])
    return totals.select(F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("n_rows")) for c in CHECKS])).alias("_c")).select("_c.*")


def change_feed_quarantine(checked: DataFrame) -> DataFrame:
    """Rows of `change_feed_checks` failing any check other than redelivery, with the checks they fail."""
    failed = F.array_compact(
        F.array(*[F.when(F.col(c), F.lit(c)) for c in CHECKS if c != "redelivered"])
    )
    out = checked.withColumn("failed_checks", failed).where(F.size("failed_checks") > 0)
    return out.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(
        *CHANGE_COLUMNS, "failed_checks"
    )


def booking_history(changes: DataFrame) -> DataFrame:
    """Every version of every changed booking with the time it was valid; late changes take their place by commit time.

    A version ends when the booking's next change is committed; `valid_to` is NULL for one that still holds. Deletes end
    a version and give no row. The changes of one booking are sorted together, spilling to disk when there are many.
    """
    known = changes.where(F.col("op").isin("update", "delete")).dropDuplicates(["change_id"])
    following = Window.partitionBy("booking_id").orderBy("changed_at", "change_id")
    return (
        known.withColumn("valid_to", F.lead("changed_at").over(following))
        .where(F.col("op") == "update")
        .select("booking_id", "change_id", *CHANGED_COLUMNS, F.col("changed_at").alias("valid_from"), "valid_to")
    )


# Reference SQL (DuckDB) over the raw tables.
BOOKING_HISTORY_SQL = (
    "SELECT booking_id, change_id, booking_status, seats_booked, total_fare, trip_rating, CAST(changed_at AS TIMESTAMP) "
    "AS valid_from, CAST(next AS TIMESTAMP) AS valid_to FROM (SELECT *, lead(changed_at) OVER (PARTITION BY booking_id "
    "ORDER BY changed_at, change_id) AS next FROM (SELECT DISTINCT ON (change_id) * FROM booking_changes) "
    "WHERE op IN ('update', 'delete')) WHERE op = 'update'"
)
_TS = "CAST({} AS TIMESTAMP)"
_WINNER_SQL = (
    "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC, "
    "change_id DESC) AS rn FROM booking_changes {where}) WHERE rn = 1"
)
APPLY_BOOKING_CHANGES_SQL = q.with_bookings(
    ", w AS (" + _WINNER_SQL.format(where="") + ") SELECT "
    + ", ".join(
        f"CASE WHEN w.op = 'update' THEN w.{c} ELSE b.{c} END AS {c}" if c in CHANGED_COLUMNS else f"b.{c}"
        for c in STAGING_COLUMNS
    )
    + " FROM bookings b LEFT JOIN w ON b.booking_id = w.booking_id WHERE w.op IS NULL OR w.op <> 'delete'"
)
LATE_CHANGES_SQL = (
    "SELECT DISTINCT change_id, booking_id, " + _TS.format("changed_at") + " AS changed_at, "
    + _TS.format("received_at") + " AS received_at, "
    "CAST((epoch_us(received_at) - epoch_us(changed_at)) // 1000000 AS BIGINT) AS delay_seconds "
    "FROM booking_changes WHERE epoch_us(received_at) - epoch_us(changed_at) > 86400000000"
)
BOOKING_STATUS_AS_OF_SQL = q.with_bookings(
    ", w AS (" + _WINNER_SQL.format(where="WHERE changed_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'") + "), "
    "b AS (SELECT booking_id, count(DISTINCT booking_status) AS nd, "
    "count(*) FILTER (WHERE booking_status IS NULL) AS nn, min(booking_status) AS s FROM bookings GROUP BY booking_id) "
    "SELECT b.booking_id, CASE WHEN w.op = 'update' THEN w.booking_status WHEN nd = 1 AND nn = 0 THEN s END "
    "AS status_as_of, w.op IS NOT NULL AS changed FROM b LEFT JOIN w ON b.booking_id = w.booking_id "
    "WHERE w.op IS NULL OR w.op <> 'delete'"
)
CHANGE_FEED_VALIDATION_SQL = (
    "WITH v AS (SELECT *, count(*) AS copies FROM booking_changes GROUP BY ALL), "
    "ids AS (SELECT change_id, count(*) AS versions, sum(copies) AS n FROM v GROUP BY change_id), "
    "known AS (SELECT DISTINCT booking_id FROM booking_staging), "
    "r AS (SELECT c.*, ids.versions, k.booking_id IS NULL AS unknown FROM booking_changes c "
    "JOIN ids ON c.change_id = ids.change_id LEFT JOIN known k ON c.booking_id = k.booking_id) "
    "SELECT 'bad_op' AS \"check\", count(*) FILTER (WHERE op NOT IN ('update', 'delete')) AS n_rows FROM r "
    "UNION ALL SELECT 'update_without_status', count(*) FILTER (WHERE op = 'update' AND (booking_status IS NULL "
    "OR booking_status NOT IN ('Completed', 'Cancelled', 'No Show'))) FROM r "
    "UNION ALL SELECT 'received_before_changed', count(*) FILTER (WHERE received_at < changed_at) FROM r "
    "UNION ALL SELECT 'conflicting_redelivery', count(*) FILTER (WHERE versions > 1) FROM r "
    "UNION ALL SELECT 'redelivered', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM ids "
    "UNION ALL SELECT 'unknown_booking', count(*) FILTER (WHERE unknown) FROM r"
)
