"""Serving rows to and from an external database over JDBC.

The append mirrors how the serving database is fed: large batches, no transaction (a failed
batch may leave earlier batches written; replays are absorbed by version deduplication), and
credentials supplied by the caller. Spark opens one connection per write task; cap the number
of concurrent connections with ``num_partitions``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cabmetrics.schema import SERVING_COLUMNS

BATCH_SIZE = 100_000


def jdbc_write_options(
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    batch_size: int = BATCH_SIZE,
    num_partitions: int | None = None,
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Writer options for an append in batches without a transaction."""
    options = {
        "url": url,
        "dbtable": table,
        "batchsize": str(int(batch_size)),
        "isolationLevel": "NONE",
    }
    if user is not None:
        options["user"] = user
    if password is not None:
        options["password"] = password
    if num_partitions is not None:
        options["numPartitions"] = str(int(num_partitions))
    options.update({k: str(v) for k, v in (extra or {}).items()})
    return options


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    batch_size: int = BATCH_SIZE,
    num_partitions: int | None = None,
    **extra: str,
) -> None:
    """Append serving rows to ``table`` at ``url``."""
    options = jdbc_write_options(url, table, user, password, batch_size, num_partitions, extra)
    df.select(*SERVING_COLUMNS).write.format("jdbc").options(**options).mode("append").save()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    **extra: str,
) -> DataFrame:
    """Read a serving table from a database, in serving column order."""
    options = {"url": url, "dbtable": table, **({"user": user} if user else {}), **({"password": password} if password else {}), **extra}
    return spark.read.format("jdbc").options(**options).load().select(*SERVING_COLUMNS)
