"""SQL templates with table placeholders bound to DataFrames.

A template names its input tables in braces (``{trips}``) and its scalar inputs as named
parameters (``:version``). :func:`run_sql` binds both through ``SparkSession.sql``: each
DataFrame is exposed under a generated view name for the parse only, and the views are
dropped again whether the statement succeeds or fails. The result is an ordinary lazy
DataFrame, so a template's plan is optimized together with whatever consumes it.
"""

from __future__ import annotations

from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession


def load_template(name: str) -> str:
    """Text of a SQL template shipped in this package, such as ``enrich_trips.sql``."""
    return resources.files("cabmetrics.plans").joinpath(name).read_text()


def run_sql(
    spark: SparkSession, template: str, args: Mapping[str, object] | None = None, **tables: DataFrame
) -> DataFrame:
    """Run ``template`` with ``tables`` bound to its placeholders and ``args`` to its parameters."""
    return spark.sql(template, args=dict(args) if args else None, **tables)
