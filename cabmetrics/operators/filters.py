"""Row filters used by ad hoc queries and the dashboard."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions.time import year_month
from cabmetrics.schema import DAY, PICKUP


def month_bounds(yyyymm: int) -> tuple[date, date]:
    """First and last day of a month given as YYYYMM."""
    year, month = divmod(int(yyyymm), 100)
    if not 1 <= month <= 12:
        raise ValueError(f"not a YYYYMM month: {yyyymm}")
    first = date(year, month, 1)
    nxt = date(year + (month == 12), month % 12 + 1, 1)
    return first, nxt - timedelta(days=1)


def filter_month(df: DataFrame, yyyymm: int, day_column: str = DAY) -> DataFrame:
    """Rows whose pickup day falls in month ``yyyymm``; a range on the day prunes partitions."""
    first, last = month_bounds(yyyymm)
    return df.where(F.col(day_column).between(F.lit(first), F.lit(last)))


def filter_time_range(
    df: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    time_column: str = PICKUP,
    day_column: str | None = None,
) -> DataFrame:
    """Rows with ``start <= time < end`` on the wall-clock time axis (either bound optional).

    ``day_column`` names a column that holds the date of ``time`` in every row: day bounds are
    then added, so that a day-partitioned table reads only the days in range. Leave it out
    where stored rows may have another day, as they would be lost.
    """
    cond: Column = F.lit(True)
    t = F.col(time_column)
    if start is not None:
        cond = cond & (t >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (t < F.lit(end).cast("timestamp_ntz"))
    if day_column is not None:
        d = F.col(day_column)
        if start is not None:
            cond = cond & (d >= F.lit(start.date()))
        if end is not None:
            cond = cond & (d <= F.lit(end.date()))
    return df.where(cond)


def _membership(column: str, values: Iterable[object | None]) -> tuple[Column, bool]:
    values = list(values)
    has_null = any(v is None for v in values)
    present = [v for v in values if v is not None]
    c = F.col(column)
    test = c.isin(present) if present else F.lit(False)
    return test, has_null


def dimension_condition(
    include: Mapping[str, Iterable[object | None]] | None = None,
    exclude: Mapping[str, Iterable[object | None]] | None = None,
) -> Column:
    """The dashboard filter as one condition: OR within a dimension, AND across dimensions.

    Values compare exactly. NULL fails an include and passes an exclude unless NULL itself is
    listed.
    """
    cond: Column = F.lit(True)
    for column, values in (include or {}).items():
        test, has_null = _membership(column, values)
        hit = F.coalesce(test, F.lit(False))
        if has_null:
            hit = hit | F.col(column).isNull()
        cond = cond & hit
    for column, values in (exclude or {}).items():
        test, has_null = _membership(column, values)
        hit = F.coalesce(test, F.lit(False))
        if has_null:
            hit = hit | F.col(column).isNull()
        cond = cond & ~hit
    return cond


def filter_dimensions(
    df: DataFrame,
    include: Mapping[str, Iterable[object | None]] | None = None,
    exclude: Mapping[str, Iterable[object | None]] | None = None,
) -> DataFrame:
    """Keep rows that pass the dashboard's include and exclude lists."""
    return df.where(dimension_condition(include, exclude))


def with_year_month(df: DataFrame, day_column: str = DAY, name: str = "month") -> DataFrame:
    """Add the integer YYYYMM of the pickup day."""
    return df.withColumn(name, year_month(day_column))

