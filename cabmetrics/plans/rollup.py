"""Pre-aggregated breakdowns for dashboards over very large tables.

A rollup holds, per time bucket (an hour by default) and per value of each dimension, the
partial aggregates of every decomposable measure: row count, non-NULL count, sum, minimum
and maximum of each measured column. Any single-dimension breakdown or total over a range of
whole buckets is then answered from the rollup alone, by summing counts and sums and taking
the extremes, without touching the trip table. Built in one scan with grouping sets; its size
grows with buckets times dimension values, not with trips.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.functions.time import bucket_start
from cabmetrics.plans.metrics import Measure, MetricsView
from cabmetrics.schema import DAY

_DECOMPOSABLE = re.compile(r"^\s*(COUNT|SUM|AVG|MIN|MAX)\s*\(\s*(\*|[A-Za-z_][A-Za-z0-9_]*)\s*\)\s*$", re.I)
BUCKET = "bucket"


def measure_parts(measure: Measure) -> tuple[str, str]:
    """The aggregate (COUNT, SUM, AVG, MIN, MAX) and column of a decomposable measure."""
    match = _DECOMPOSABLE.match(measure.expression)
    if not match:
        raise ValueError(f"measure {measure.name!r} ({measure.expression}) cannot be rolled up")
    return match.group(1).upper(), match.group(2)


def _measured_columns(view: MetricsView) -> list[str]:
    cols = []
    for m in view.measures:
        fn, col = measure_parts(m)
        if col != "*" and col not in cols:
            cols.append(col)
    return cols


def build_rollup(view: MetricsView, df: DataFrame, grain: str = "hour") -> DataFrame:
    """Partial aggregates per (bucket, dimension, value) for every declared dimension.

    Also one row per bucket with ``dimension`` NULL holding the bucket's totals.
    """
    cols = _measured_columns(view)
    dims = list(dict.fromkeys(d.column for d in view.dimensions))
    bucketed = df.withColumn(BUCKET, bucket_start(view.timeseries, grain))
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs += [
            F.count(c).alias(f"count_{c}"),
            F.sum(c).alias(f"sum_{c}"),
            F.min(c).alias(f"min_{c}"),
            F.max(c).alias(f"max_{c}"),
        ]
    sets = [[BUCKET]] + [[BUCKET, d] for d in dims]
    grouped = bucketed.groupingSets(sets, BUCKET, *dims).agg(F.grouping_id().alias("_gid"), *aggs)
    n = len(dims) + 1
    name = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, d in reversed(list(enumerate(dims, start=1))):
        hit = F.col("_gid") == ((1 << (n - 1)) - 1) - (1 << (n - 1 - i))
        dim_name = next(x.name for x in view.dimensions if x.column == d)
        name = F.when(hit, F.lit(dim_name)).otherwise(name)
        value = F.when(hit, F.col(d).cast("string")).otherwise(value)
    return grouped.select(
        F.col(BUCKET),
        name.alias("dimension"),
        value.alias("value"),
        *[F.col(a) for a in grouped.columns if a not in (BUCKET, "_gid", *dims)],
    )


def query_rollup(
    view: MetricsView,
    rollup: DataFrame,
    measures: str | Iterable[str] | None = "*",
    dimension: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Measures by one dimension (or totals) over buckets in ``[start, end)``, from a rollup.

    Equal to :meth:`MetricsView.query` over the same rows when ``start`` and ``end`` fall on
    bucket boundaries. The dimension column is named by the dimension's column, its values
    are text.
    """
    ms = view.resolve_measures(measures)
    rows = rollup
    if start is not None:
        rows = rows.where(F.col(BUCKET) >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        rows = rows.where(F.col(BUCKET) < F.lit(end).cast("timestamp_ntz"))
    if dimension is None:
        rows = rows.where(F.col("dimension").isNull())
        keys: list[Column] = []
    else:
        d = view.dimension(dimension)
        rows = rows.where(F.col("dimension") == d.name)
        keys = [F.col("value").alias(d.column)]
    out = []
    for m in ms:
        fn, col = measure_parts(m)
        if fn == "COUNT":
            expr = F.sum("rows") if col == "*" else F.sum(f"count_{col}")
            out.append(F.coalesce(expr, F.lit(0)).cast("bigint").alias(m.name))
        elif fn == "SUM":
            out.append(F.sum(f"sum_{col}").alias(m.name))
        elif fn == "AVG":
            out.append((F.sum(f"sum_{col}") / F.sum(f"count_{col}")).alias(m.name))
        elif fn == "MIN":
            out.append(F.min(f"min_{col}").alias(m.name))
        else:
            out.append(F.max(f"max_{col}").alias(m.name))
    return rows.groupBy(*keys).agg(*out) if keys else rows.agg(*out)


ROLLUP_DAY = "bucket_day"


def write_rollup(
    view: MetricsView,
    final_rows: DataFrame,
    path: str,
    days: Iterable[date] | None = None,
    grain: str = "hour",
) -> None:
    """Write (or refresh) a rollup table partitioned by the bucket's day.

    With ``days``, only the buckets that hold those days are recomputed from ``final_rows`` and
    replaced, so after a load or a compaction the rollup is brought up to date by
    re-aggregating what was touched. A bucket that has lost all its rows is replaced by an empty
    entry. Without ``days`` the whole rollup is replaced.
    """
    rows = final_rows
    touched = None
    if days is not None:
        days = list(days)
        # whole buckets: one of a month also needs the month's other days
        unit = "day" if grain == "hour" else grain
        whole = [F.date_trunc(unit, F.lit(d)).cast("date") for d in days]
        # the serving table's day column is the pickup date and prunes day partitions
        day = F.col(DAY) if DAY in rows.columns else F.to_date(view.timeseries)
        rows = rows.where(F.date_trunc(unit, day).cast("date").isin(whole)) if days else rows.limit(0)
        spark = final_rows.sparkSession
        starts = spark.createDataFrame([(d,) for d in days], "day date")
        touched = starts.select(F.date_trunc(unit, "day").cast("date").alias(ROLLUP_DAY)).distinct()
    rollup = build_rollup(view, rows, grain).withColumn(ROLLUP_DAY, F.to_date(BUCKET))
    if touched is not None:
        empty = touched.select(ROLLUP_DAY, F.lit(0).cast(rollup.schema["rows"].dataType).alias("rows"))
        rollup = rollup.unionByName(empty, allowMissingColumns=True)
    (
        rollup.repartition(ROLLUP_DAY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if touched is None else "dynamic")
        .partitionBy(ROLLUP_DAY)
        .parquet(path)
    )


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """A rollup table written by :func:`write_rollup`."""
    return spark.read.parquet(path).where("rows > 0").drop(ROLLUP_DAY)
