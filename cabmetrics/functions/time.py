"""Time functions on wall-clock (TIMESTAMP_NTZ) trip times.

Every function here is independent of the session time zone: trip times are wall-clock
readings, and a pickup at 23:59:59 on 31 December stays on that day whatever zone the session
runs in. Spark's ``date_trunc`` returns a zoned timestamp, so buckets are built from date and
field functions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cabmetrics.schema import PICKUP

# Time grains a metrics time series accepts, finest first. Nothing finer than an hour.
GRAINS = ("hour", "day", "week", "month", "quarter", "year")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pickup_date(ts: Column | str = PICKUP) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock timestamp, fraction dropped."""
    return F.unix_timestamp(_col(ts))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Minutes from ``start`` to ``end`` on whole seconds, rounded to 2 places, halves up.

    Zero and negative durations are kept; NULL in either input gives NULL.
    """
    seconds = epoch_seconds(end) - epoch_seconds(start)
    return F.round(seconds.cast("double") / F.lit(60.0), 2)


def hour_of_day(ts: Column | str = PICKUP) -> Column:
    """Wall-clock hour as two characters, '00' to '23'."""
    return F.lpad(F.hour(_col(ts)).cast("string"), 2, "0")


# Session time zones in which converting a wall-clock time to an instant and back is exact.
UTC_ZONES = frozenset({"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Zulu", "UCT"})


def _session_zone() -> str | None:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark is not None else None


def truncate_to_second(ts: Column | str) -> Column:
    """Drop the fraction of a second from a wall-clock timestamp, keeping TIMESTAMP_NTZ.

    In a UTC session ``date_trunc`` is exact and cheapest. Elsewhere the timestamp is rebuilt
    from its fields, because ``date_trunc`` passes through the session zone and would move
    wall-clock times that fall in a daylight-saving gap.
    """
    t = _col(ts)
    if _session_zone() in UTC_ZONES:
        return F.date_trunc("second", t).cast("timestamp_ntz")
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t)
    )


def bucket_start(ts: Column | str, grain: str) -> Column:
    """Start of the time bucket holding ``ts`` as a wall-clock timestamp.

    Weeks start on Monday. Grains finer than an hour raise ``ValueError``.
    """
    grain = grain.lower()
    if grain not in GRAINS:
        raise ValueError(f"unsupported time grain {grain!r}; use one of {', '.join(GRAINS)}")
    t = _col(ts)
    if grain == "hour":
        return F.make_timestamp_ntz(
            F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
        )
    day = F.to_date(t)
    if grain != "day":
        day = F.trunc(day, grain)
    return day.cast("timestamp_ntz")


def year_month(d: Column | str) -> Column:
    """A date as the integer YYYYMM."""
    c = _col(d)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def month_first_day(yyyymm: Column | str) -> Column:
    """First day of the month given as the integer YYYYMM."""
    c = _col(yyyymm)
    return F.make_date((c / 100).cast("int"), (c % 100).cast("int"), F.lit(1))
