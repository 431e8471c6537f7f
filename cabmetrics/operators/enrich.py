"""Trip enrichment and conformance to the serving types.

``enrich`` adds the pickup date, the duration in minutes, the pickup hour, the load version
and the pickup and drop-off zone names to every raw trip and filters nothing. ``conform``
then coerces the result to the serving table's types and fills NULLs. Both are single
projections around two broadcast joins, so a monthly load is one pass over its file with no
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmetrics.functions.codes import payment_code_text
from cabmetrics.functions.time import duration_minutes, hour_of_day, pickup_date, truncate_to_second
from cabmetrics.functions.version import version_stamp
from cabmetrics.schema import (
    DAY,
    DROPOFF,
    PICKUP,
    RAW_TRIP_COLUMNS,
    SERVING_COLUMNS,
    SERVING_SCHEMA,
    VERSION,
)
from cabmetrics.sources.zones import ZONE_ID


def project_trips(df: DataFrame) -> DataFrame:
    """Keep the nine raw trip columns the enrichment reads, in order; drop the rest."""
    return df.select(*RAW_TRIP_COLUMNS)


def with_zone(trips: DataFrame, lookup: DataFrame, id_column: str, side: str) -> DataFrame:
    """Left-join zone names onto trips by ``id_column``; adds ``{side}_borough``, ``{side}_zone``.

    ``lookup`` comes from :func:`cabmetrics.sources.zones.zone_lookup`. Unmatched and NULL ids
    give NULL names; an id on several lookup rows fans the trip out, one row per match.
    """
    key = f"_{side}_zone_id"
    names = lookup.select(
        F.col(ZONE_ID).alias(key),
        F.col("Borough").alias(f"{side}_borough"),
        F.col("Zone").alias(f"{side}_zone"),
    )
    return trips.join(names, trips[id_column] == names[key], "left").drop(key)


def enrich(
    raw: DataFrame,
    lookup: DataFrame,
    now: datetime | None = None,
    version: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The whole enrichment, in serving column order, with the raw columns' own types.

    ``version`` (or ``now``, from which it is stamped) is one literal for the whole load.
    Raw columns named in ``keep`` are put before the others.
    """
    v = version if version is not None else version_stamp(now)
    base = raw.select(
        *keep,
        F.col(PICKUP),
        F.col(DROPOFF),
        pickup_date(PICKUP).alias(DAY),
        *[F.col(c) for c in RAW_TRIP_COLUMNS[2:]],
        duration_minutes(PICKUP, DROPOFF).alias("trip_duration"),
        hour_of_day(PICKUP).alias("hour_of_day"),
        F.lit(v).cast("bigint").alias(VERSION),
    )
    enriched = with_zone(base, lookup, "PULocationID", "pickup")
    enriched = with_zone(enriched, lookup, "DOLocationID", "dropoff")
    return enriched.select(*keep, *SERVING_COLUMNS)


def _fill_value(data_type: T.DataType):
    if isinstance(data_type, T.StringType):
        return F.lit("")
    if isinstance(data_type, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return F.lit("1970-01-01 00:00:00").cast(data_type)
    return F.lit(0).cast(data_type)


def conform(enriched: DataFrame, nulls: str = "default") -> DataFrame:
    """Coerce enriched trips to the serving types.

    Ids become int, timestamps lose fractions of a second, the payment code becomes the
    decimal text of its integer value and the duration a double. With ``nulls="default"``
    every NULL is filled: text with '', numbers with 0, dates with 1970-01-01 and timestamps
    with 1970-01-01 00:00:00. With ``nulls="error"`` a NULL fails the job instead; the check is
    part of the same projection, so it costs no extra pass. With ``nulls="keep"`` they stay NULL.
    Columns that are not serving columns are passed on in front.
    """
    if nulls not in ("default", "error", "keep"):
        raise ValueError("nulls must be 'default', 'error' or 'keep'")
    types = {f.name: f.dataType for f in enriched.schema.fields}
    cols = [F.col(c) for c in enriched.columns if c not in SERVING_COLUMNS]
    for field in SERVING_SCHEMA.fields:
        name = field.name
        c = F.col(name)
        if name in (PICKUP, DROPOFF):
            c = truncate_to_second(c.cast("timestamp_ntz"))
        elif name == "payment_type":
            c = payment_code_text(c, types[name])
        else:
            c = c.cast(field.dataType)
        if nulls == "error":
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in serving column {name}"))).otherwise(c)
        elif nulls == "default":
            c = F.coalesce(c, _fill_value(field.dataType))
        cols.append(c.cast(field.dataType).alias(name))
    return enriched.select(*cols)


def enrich_for_serving(
    raw: DataFrame, lookup: DataFrame, now: datetime | None = None, version: int | None = None, nulls: str = "default"
) -> DataFrame:
    """Enrich, then conform: the rows a load appends to the serving table."""
    return conform(enrich(raw, lookup, now=now, version=version), nulls=nulls)
