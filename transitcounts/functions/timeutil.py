"""Date and time expressions.

Instants are epoch seconds (LongType) unless named otherwise.  Conversions
between wall-clock time and instants use `to_utc_timestamp` /
`from_utc_timestamp`, which work on the value itself and do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "Europe/Berlin"


def yyyymmdd_to_date(day: Column) -> Column:
    """Integer yyyymmdd -> DATE (null if it is not a valid date)."""
    return F.try_to_date(day.cast("string"), "yyyyMMdd")


def local_wall_to_epoch(day: Column, wall_seconds: Column, tz: str = DEFAULT_TZ) -> Column:
    """Local midnight of `day` plus `wall_seconds` on the wall clock -> epoch seconds.

    Values past 86,400 reach into the next day.  A wall time that occurs
    twice (the autumn clock change) reads as standard time, i.e. the later
    instant; a wall time in the spring gap moves forward by the gap.
    """
    wall = F.unix_date(yyyymmdd_to_date(day)).cast("bigint") * 86400 + wall_seconds
    first = F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(wall), tz))
    later_shows_same = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(first + 3600), tz)) == wall
    return F.when(later_shows_same, first + 3600).otherwise(first)


def local_seconds(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Seconds since 1970-01-01 00:00 on the local wall clock of the zone."""
    return F.unix_seconds(F.from_utc_timestamp(ts, tz))


def local_date(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Calendar date of an instant in the given zone (independent of the session zone)."""
    return F.date_from_unix_date(F.floor(local_seconds(ts, tz) / 86400).cast("int"))


def local_yyyymmdd(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Calendar date of an instant in the given zone as integer yyyymmdd."""
    d = local_date(ts, tz)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def local_hour(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Hour of the day (0-23) of an instant in the given zone."""
    return F.floor(F.pmod(local_seconds(ts, tz), F.lit(86400)) / 3600).cast("int")


def zero_as_null(epoch: Column) -> Column:
    """Scheduled time 0 means absent."""
    return F.when(epoch != 0, epoch)
