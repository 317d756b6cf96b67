"""A copy of the bookings for people outside the company, without names and phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.schema import STAGING_COLUMNS

_BLOCK = 64


def _padded_keys(secret: str) -> tuple[bytearray, bytearray]:
    """The inner and outer key of HMAC-SHA256."""
    import hashlib

    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    return bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key)


def share_bookings(bookings: DataFrame, secret: str) -> DataFrame:
    """Bookings with `passenger_token` in place of passenger_name and passenger_phone.

    The token is the HMAC-SHA256 of the cleaned phone under `secret`, so it links a
    passenger's rows across runs, and nobody without the secret can try out phone
    numbers. NULL and empty phones have no token. The keys made from the secret travel
    as data in a one-row table: as literals they would show in plans and logs.
    """
    if not secret:
        raise ValueError("sharing bookings needs a secret")
    inner, outer = _padded_keys(secret)
    keys = bookings.sparkSession.createDataFrame([(1, inner, outer)], "_one int, _inner binary, _outer binary")
    phone = F.col("passenger_phone")
    digest = F.sha2(F.concat("_outer", F.unhex(F.sha2(F.concat("_inner", phone.cast("binary")), 256))), 256)
    kept = [c for c in STAGING_COLUMNS if c not in ("booking_id", "passenger_name", "passenger_phone")]
    # F.hash keeps the join key from being a constant, which would turn the join into a product.
    one = F.when(F.hash("booking_id").isNotNull(), 1)
    return bookings.withColumn("_one", one).join(F.broadcast(keys), "_one", "left").select(
        "booking_id", F.when(phone != "", digest).alias("passenger_token"), *kept)
