"""Coordinate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def packed_to_degrees(text: Column) -> Column:
    """Packed `DDDMMSSsss` coordinate text -> decimal degrees.

    Text shorter than 7 characters (sign included) or null reads as 0.0.
    Otherwise the absolute digits, left-padded to 10, are 3 digits of degrees,
    2 of minutes and 5 of thousandths of an arc second; the sign is kept.
    """
    n = text.try_cast("bigint")
    digits = F.lpad(F.abs(n).cast("string"), 10, "0")
    deg = F.substring(digits, 1, 3).cast("double")
    minutes = F.substring(digits, 4, 2).cast("double")
    millis = F.substring(digits, 6, 5).cast("double")
    value = F.signum(n) * (deg + minutes / 60.0 + millis / 1000.0 / 3600.0)
    return F.when(text.isNull() | (F.length(text) < 7) | n.isNull(), F.lit(0.0)).otherwise(value)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
