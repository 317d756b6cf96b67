"""Schemas of the raw, typed and change-feed booking tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 columns of the staging table, in load order.
STAGING_COLUMNS = [
    "booking_id",
    "passenger_name",
    "passenger_phone",
    "passenger_gender",
    "passenger_city",
    "route_code",
    "route_from",
    "route_to",
    "vehicle_plate",
    "vehicle_type",
    "driver_name",
    "driver_rating",
    "departure_date",
    "departure_time",
    "seat_class",
    "seats_booked",
    "fare_per_seat",
    "total_fare",
    "payment_method",
    "booking_status",
    "trip_rating",
]

# Staging holds every value as text so that no value can fail on load.
STAGING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in STAGING_COLUMNS])

# Types of the cleaned bookings table; columns not listed stay text.
BOOKING_TYPES: dict[str, T.DataType] = {
    "driver_rating": T.DecimalType(3, 2),
    "departure_date": T.DateType(),
    "seats_booked": T.IntegerType(),
    "fare_per_seat": T.DecimalType(12, 2),
    "total_fare": T.DecimalType(12, 2),
    "trip_rating": T.IntegerType(),
}

BOOKING_SCHEMA = T.StructType(
    [T.StructField(c, BOOKING_TYPES.get(c, T.StringType()), True) for c in STAGING_COLUMNS]
)

CHANGE_COLUMNS = [
    "change_id",
    "booking_id",
    "op",
    "booking_status",
    "seats_booked",
    "total_fare",
    "trip_rating",
    "changed_at",
    "received_at",
]

# The change feed of the live booking database: one row per committed update or delete.
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("booking_id", T.StringType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("booking_status", T.StringType(), True),
        T.StructField("seats_booked", T.IntegerType(), True),
        T.StructField("total_fare", T.DecimalType(12, 2), True),
        T.StructField("trip_rating", T.IntegerType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

# CSV export files, one row per line of a file.
EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Columns a change may set on a booking.
CHANGED_COLUMNS = ["booking_status", "seats_booked", "total_fare", "trip_rating"]
