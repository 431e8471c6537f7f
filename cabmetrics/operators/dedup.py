"""Deduplication to the newest load version, as a replacing merge would leave a table.

A serving row's identity is every column but ``_version``. When the identity covers every
other column, keeping the newest row is a plain aggregate: group by the identity and take
the largest version. Spark combines map-side before the shuffle and hashes on all identity
columns, so one hot zone or day does not load a single task. Filters on identity columns
written after :func:`latest` are pushed below the aggregate by the optimizer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.schema import IDENTITY, VERSION


def latest(df: DataFrame, key: Sequence[str] = IDENTITY, version: str = VERSION) -> DataFrame:
    """One row per ``key``: the one with the highest ``version``; columns keep their order.

    If the key covers every other column this is ``max(version)`` per key. With a narrower key
    the row with the highest version wins and ties break on the remaining columns, ascending,
    NULL first. Both forms are aggregates that combine map-side, so even a key holding a third
    of all rows is reduced within each task before the shuffle.
    """
    key = list(key)
    others = [c for c in df.columns if c not in key and c != version]
    if not others:
        return df.groupBy(*key).agg(F.max(version).alias(version)).select(*df.columns)
    order = F.struct((-F.col(version)).alias("_v"), *[F.col(c) for c in others])
    payload = F.struct(*[F.col(c) for c in others], F.col(version))
    best = df.groupBy(*key).agg(F.min_by(payload, order).alias("_row"))
    return best.select(*key, "_row.*").select(*df.columns)


def distinct_identities(df: DataFrame, key: Sequence[str] = IDENTITY) -> DataFrame:
    """Distinct identity tuples, ignoring versions."""
    return df.select(*key).distinct()
