"""Command-line entry for the monthly load.

    python -m cabmetrics.cli etl-month --taxi-data PATH --zone-data PATH --output PATH \
        --year 2024 --month 1 [--ledger PATH]

``--taxi-data`` is the month's landed Parquet file (read with its own schema, extra columns
ignored), ``--zone-data`` the zone lookup CSV (header, every column a string) and
``--output`` the serving table folder. With ``--ledger``, the month is recorded there after
its rows are written. Errors propagate and give a non-zero exit status.

    python -m cabmetrics.cli load-next --landing DIR --zone-data PATH --output PATH --ledger PATH
    python -m cabmetrics.cli compact --output PATH [--day 2024-01-31 ... | --dirty]
    python -m cabmetrics.cli remove-superseded --output PATH --ledger PATH
    python -m cabmetrics.cli refresh-zones --output PATH --zone-data PATH
    python -m cabmetrics.cli ingest --landing DIR --zone-data PATH --output PATH --checkpoint DIR
"""

from __future__ import annotations

import argparse
import logging
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cabmetrics.functions.version import version_stamp
from cabmetrics.plans import loads, upkeep
from cabmetrics.sources.landing import Landing, canonical_raw, file_name
from cabmetrics.sources.ledger import Ledger
from cabmetrics.sources.table import ServingTable
from cabmetrics.sources.zones import read_zones_csv, zone_lookup
from cabmetrics.streaming.ingest import ingest_stream

log = logging.getLogger("cabmetrics")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cabmetrics", description="Trip loads into the serving table")
    sub = p.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("etl-month", help="load one month's landed file")
    etl.add_argument("--taxi-data", required=True)
    etl.add_argument("--zone-data", required=True)
    etl.add_argument("--output", required=True)
    etl.add_argument("--year", type=int, required=True)
    etl.add_argument("--month", type=int, required=True)
    etl.add_argument("--ledger")
    nxt = sub.add_parser("load-next", help="load the next pending month of a landing folder")
    nxt.add_argument("--landing", required=True)
    nxt.add_argument("--zone-data", required=True)
    nxt.add_argument("--output", required=True)
    nxt.add_argument("--ledger", required=True)
    nxt.add_argument("--start", type=int, default=loads.FIRST_MONTH)
    cmp_ = sub.add_parser("compact", help="keep the newest version of each trip")
    cmp_.add_argument("--output", required=True)
    cmp_.add_argument("--day", action="append", type=date.fromisoformat)
    cmp_.add_argument("--dirty", action="store_true", help="only days changed since their last compaction")
    old = sub.add_parser("remove-superseded", help="remove the rows of loads that were replaced by later ones")
    old.add_argument("--output", required=True)
    old.add_argument("--ledger", required=True)
    names = sub.add_parser("refresh-zones", help="bring stored zone names up to date with the lookup")
    names.add_argument("--output", required=True)
    names.add_argument("--zone-data", required=True)
    ing = sub.add_parser("ingest", help="stream newly landed files into the table, then stop")
    ing.add_argument("--landing", required=True)
    ing.add_argument("--zone-data", required=True)
    ing.add_argument("--output", required=True)
    ing.add_argument("--checkpoint", required=True)
    return p


def etl_month(spark: SparkSession, taxi_data: str, zone_data: str, output: str, year: int, month: int, ledger: str | None = None):
    """Load one landed monthly file into the serving table at ``output``."""
    raw = spark.read.parquet(taxi_data).withColumn("source_file", F.lit(file_name(year * 100 + month)))
    landing = Landing.from_tables(canonical_raw(raw))
    table = ServingTable(spark, output)
    table.create()
    recorded = Ledger(spark, ledger).create() if ledger else None
    version = version_stamp()
    loads.require_newest(table, recorded, version)
    lookup = zone_lookup(read_zones_csv(spark, zone_data))
    result = loads.load_month(landing, lookup, table, year * 100 + month, version=version)
    if recorded:
        recorded.record(result.month, result.version, result.row_count)
    return result


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO)
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"cabmetrics-{args.command}").getOrCreate()
    if args.command == "etl-month":
        result = etl_month(spark, args.taxi_data, args.zone_data, args.output, args.year, args.month, args.ledger)
    elif args.command == "load-next":
        table = ServingTable(spark, args.output)
        table.create()
        result = loads.load_next(
            Landing.from_folder(spark, args.landing),
            zone_lookup(read_zones_csv(spark, args.zone_data)),
            table,
            Ledger(spark, args.ledger),
            start=args.start,
        )
    elif args.command == "ingest":
        table = ServingTable(spark, args.output)
        table.create()
        ingest_stream(spark, args.landing, zone_lookup(read_zones_csv(spark, args.zone_data)), table, args.checkpoint)
        log.info("ingested landed files from %s", args.landing)
        return 0
    elif args.command == "remove-superseded":
        gone = upkeep.remove_superseded_loads(ServingTable(spark, args.output), Ledger(spark, args.ledger).read())
        log.info("removed the rows of versions %s", gone)
        return 0
    elif args.command == "refresh-zones":
        days = upkeep.refresh_zone_names(ServingTable(spark, args.output), read_zones_csv(spark, args.zone_data))
        log.info("rewrote %s days", len(days))
        return 0
    else:
        ServingTable(spark, args.output).compact(days="dirty" if args.dirty else args.day)
        log.info("compacted %s", args.output)
        return 0
    log.info("loaded month %s: %s rows under version %s", result.month, result.row_count, result.version)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
