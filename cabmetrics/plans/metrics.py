"""A declarative metrics view: measures, dimensions and a time axis over the serving table.

A view is declared in YAML (see ``taxi_trips_metrics.yaml``) or in code, and turns each
dashboard request into one ``groupBy().agg()``: measures are SQL aggregate expressions,
dimensions are columns. Breakdowns by every dimension share one scan through grouping sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from importlib import resources

import yaml
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.functions.time import GRAINS, bucket_start
from cabmetrics.operators.filters import filter_dimensions, filter_time_range


class UndeclaredFieldError(ValueError):
    """A query named a measure or dimension the view does not declare."""


@dataclass(frozen=True)
class Measure:
    """An aggregate over the view's rows, written as a SQL expression."""

    name: str
    expression: str

    def column(self) -> Column:
        return F.expr(self.expression).alias(self.name)


@dataclass(frozen=True)
class Dimension:
    """A column to break measures down by; ``name`` may differ from the column."""

    name: str
    column: str


@dataclass(frozen=True)
class MetricsView:
    """Measures and dimensions over one model table with a time axis.

    ``day_column`` may name a partition column that holds the date of the time axis in every row:
    queries over a time range then read only the days in range.
    """

    model: str
    timeseries: str
    dimensions: tuple[Dimension, ...]
    measures: tuple[Measure, ...]
    smallest_time_grain: str = "hour"
    day_column: str | None = None

    @classmethod
    def from_dict(cls, spec: Mapping[str, object]) -> MetricsView:
        dims = tuple(
            Dimension(name=d.get("name") or d["column"], column=d.get("column") or d["name"])
            for d in spec.get("dimensions", [])
        )
        measures = tuple(
            Measure(name=m["name"], expression=m["expression"])
            for m in spec.get("measures", [])
        )
        grain = str(spec.get("smallest_time_grain", "hour")).lower()
        if grain not in GRAINS:
            raise ValueError(f"smallest_time_grain {grain!r} is finer than an hour or unknown")
        return cls(
            model=str(spec.get("model", "")),
            timeseries=str(spec["timeseries"]),
            dimensions=dims,
            measures=measures,
            smallest_time_grain=grain,
            day_column=spec.get("day_column"),
        )

    @classmethod
    def from_yaml(cls, text: str) -> MetricsView:
        return cls.from_dict(yaml.safe_load(text))

    # -- resolution -----------------------------------------------------------------

    def measure(self, name: str) -> Measure:
        for m in self.measures:
            if m.name == name:
                return m
        raise UndeclaredFieldError(f"measure {name!r} is not declared in the view")

    def dimension(self, name: str) -> Dimension:
        for d in self.dimensions:
            if d.name == name:
                return d
        for d in self.dimensions:
            if d.column == name:
                return d
        raise UndeclaredFieldError(f"dimension {name!r} is not declared in the view")

    def resolve_measures(self, measures: str | Iterable[str] | None) -> list[Measure]:
        if measures is None or measures == "*":
            return list(self.measures)
        if isinstance(measures, str):
            measures = [measures]
        return [self.measure(m) for m in measures]

    def resolve_dimensions(self, dimensions: str | Iterable[str] | None) -> list[Dimension]:
        if dimensions is None:
            return []
        if dimensions == "*":
            return list(self.dimensions)
        if isinstance(dimensions, str):
            dimensions = [dimensions]
        return [self.dimension(d) for d in dimensions]

    def _filters(
        self,
        df: DataFrame,
        start: datetime | None,
        end: datetime | None,
        include: Mapping[str, Iterable[object]] | None,
        exclude: Mapping[str, Iterable[object]] | None,
    ) -> DataFrame:
        if start is not None or end is not None:
            df = filter_time_range(df, start, end, self.timeseries, self.day_column)
        if include or exclude:
            inc = {self.dimension(k).column: v for k, v in (include or {}).items()}
            exc = {self.dimension(k).column: v for k, v in (exclude or {}).items()}
            df = filter_dimensions(df, inc, exc)
        return df

    # -- queries --------------------------------------------------------------------

    def query(
        self,
        df: DataFrame,
        measures: str | Iterable[str] | None = "*",
        dimensions: str | Iterable[str] | None = (),
        start: datetime | None = None,
        end: datetime | None = None,
        include: Mapping[str, Iterable[object]] | None = None,
        exclude: Mapping[str, Iterable[object]] | None = None,
    ) -> DataFrame:
        """Measures grouped by dimensions; no dimensions gives one row of totals.

        Dimension columns keep their column names. Filters: a half-open time range on the
        time axis, and include/exclude lists by dimension.
        """
        ms = self.resolve_measures(measures)
        ds = self.resolve_dimensions(dimensions)
        rows = self._filters(df, start, end, include, exclude)
        aggs = [m.column() for m in ms]
        if not ds:
            return rows.agg(*aggs)
        return rows.groupBy(*[F.col(d.column) for d in ds]).agg(*aggs)

    def timeseries_query(
        self,
        df: DataFrame,
        grain: str = "day",
        measures: str | Iterable[str] | None = "*",
        dimensions: str | Iterable[str] | None = (),
        start: datetime | None = None,
        end: datetime | None = None,
        include: Mapping[str, Iterable[object]] | None = None,
        exclude: Mapping[str, Iterable[object]] | None = None,
    ) -> DataFrame:
        """Measures per time bucket (and dimensions); empty buckets are omitted.

        The bucket column keeps the time axis's name and holds the bucket start as a
        wall-clock timestamp. Grains finer than the view's smallest grain raise.
        """
        grain = grain.lower()
        if grain not in GRAINS or GRAINS.index(grain) < GRAINS.index(self.smallest_time_grain):
            raise ValueError(
                f"time grain {grain!r} is finer than the view's smallest grain {self.smallest_time_grain!r}"
            )
        ms = self.resolve_measures(measures)
        ds = self.resolve_dimensions(dimensions)
        rows = self._filters(df, start, end, include, exclude)
        bucket = bucket_start(self.timeseries, grain).alias(self.timeseries)
        return rows.groupBy(bucket, *[F.col(d.column) for d in ds]).agg(*[m.column() for m in ms])

    def explore(
        self,
        df: DataFrame,
        dimensions: str | Iterable[str] | None = "*",
        measures: str | Iterable[str] | None = "*",
    ) -> DataFrame:
        """Measures by each dimension in turn, in one result: (dimension, value, measures...).

        ``dimension`` is the declared name and ``value`` the value as text. All breakdowns
        come from a single scan via grouping sets.
        """
        ms = self.resolve_measures(measures)
        ds = self.resolve_dimensions(dimensions)
        if not ds:
            raise ValueError("explore needs at least one dimension")
        cols = [d.column for d in ds]
        distinct_cols = list(dict.fromkeys(cols))
        n = len(distinct_cols)
        grouped = df.groupingSets([[c] for c in distinct_cols], *distinct_cols).agg(
            F.grouping_id().alias("_gid"), *[m.column() for m in ms]
        )

        def gid(column: str) -> int:
            return (1 << n) - 1 - (1 << (n - 1 - distinct_cols.index(column)))

        measures_out = [F.col(m.name) for m in ms]
        if len(distinct_cols) == len(cols):
            # one dimension per grouped column: label each group in the same pass
            name = F.lit(None).cast("string")
            value = F.lit(None).cast("string")
            for d in reversed(ds):
                hit = F.col("_gid") == gid(d.column)
                name = F.when(hit, F.lit(d.name)).otherwise(name)
                value = F.when(hit, F.col(d.column).cast("string")).otherwise(value)
            return grouped.select(name.alias("dimension"), value.alias("value"), *measures_out)
        parts = [
            grouped.where(F.col("_gid") == gid(d.column)).select(
                F.lit(d.name).alias("dimension"), F.col(d.column).cast("string").alias("value"), *measures_out
            )
            for d in ds
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def compare(
        self,
        df: DataFrame,
        dimension: str,
        start: datetime,
        end: datetime,
        measures: str | Iterable[str] | None = "*",
    ) -> DataFrame:
        """Measures by one dimension in ``[start, end)`` beside the equally long period before it.

        One row per value with rows in either period and measure: ``current_value``,
        ``previous_value``, their difference ``change`` and ``change_ratio``, the difference as a
        share of the previous value (NULL if that is 0). A period without rows has the
        measure's value over no rows: 0 for a count, NULL otherwise. Both periods come from one
        scan, grouped by value and period before anything is compared.
        """
        ms = self.resolve_measures(measures)
        column = self.dimension(dimension).column
        rows = self._filters(df, start - (end - start), end, None, None)
        is_current = F.col(self.timeseries) >= F.lit(start).cast("timestamp_ntz")
        per_period = rows.groupBy(F.col(column), is_current.alias("_current")).agg(*[m.column() for m in ms])
        over_no_rows = df.limit(0).agg(*[m.column() for m in ms]).first()
        listed = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m.name).alias("measure"),
                        F.col(m.name).cast("double").alias("value"),
                        F.lit(over_no_rows[m.name]).cast("double").alias("empty"),
                    )
                    for m in ms
                ]
            )
        )
        values = per_period.select(column, "_current", listed.alias("_m")).select(column, "_current", "_m.*")

        def value(current: bool) -> Column:
            mine = F.col("_current") == current
            return F.when(F.count(F.when(mine, 1)) > 0, F.max(F.when(mine, F.col("value")))).otherwise(F.max("empty"))

        compared = values.groupBy(column, "measure").agg(
            value(True).alias("current_value"), value(False).alias("previous_value")
        )
        change = F.col("current_value") - F.col("previous_value")
        return compared.withColumn("change", change).withColumn(
            "change_ratio", F.when(F.col("previous_value") != 0, F.col("change") / F.col("previous_value"))
        )

    def top(
        self,
        df: DataFrame,
        dimension: str,
        by: str,
        k: int = 10,
        ascending: bool = False,
        start: datetime | None = None,
        end: datetime | None = None,
        include: Mapping[str, Iterable[object]] | None = None,
        exclude: Mapping[str, Iterable[object]] | None = None,
    ) -> DataFrame:
        """The ``k`` values of a dimension with the largest (or smallest) measure.

        Ties break on the value, ascending. ``rank`` runs from 1. Only the k winners leave
        the top-k operator, so the final ranking touches k rows.
        """
        d = self.dimension(dimension)
        m = self.measure(by)
        per_value = self.query(df, [m.name], [d.name], start, end, include, exclude)
        measure_order = F.col(m.name).asc_nulls_last() if ascending else F.col(m.name).desc_nulls_last()
        order = [measure_order, F.col(d.column).asc_nulls_first()]
        winners = per_value.orderBy(*order).limit(int(k))
        return winners.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def default_view() -> MetricsView:
    """The trip metrics view shipped with the package."""
    text = resources.files("cabmetrics.plans").joinpath("taxi_trips_metrics.yaml").read_text()
    return MetricsView.from_yaml(text)


MEASURE_NAMES: Sequence[str] = tuple(m.name for m in default_view().measures)
