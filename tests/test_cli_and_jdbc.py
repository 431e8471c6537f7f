from pyspark.sql import functions as F

from cabmetrics import cli
from cabmetrics.sources import fs
from cabmetrics.sources.jdbc import jdbc_write_options
from cabmetrics.sources.ledger import Ledger
from cabmetrics.sources.table import ServingTable
from cabmetrics.sources.zones import write_zones_csv

from conftest import land


def test_etl_month_command(spark, workdir, golden_trips, golden_zones):
    path = land(spark, golden_trips.withColumn("extra_col", F.lit("x")), f"{workdir}/in", "yellow_tripdata_2013-01.parquet")
    write_zones_csv(golden_zones, f"{workdir}/zones")
    result = cli.etl_month(spark, path, f"{workdir}/zones", f"{workdir}/out", 2013, 1, ledger=f"{workdir}/ledger")
    assert result.row_count == 7
    assert ServingTable(spark, f"{workdir}/out").read(final=False).count() == 7
    assert Ledger(spark, f"{workdir}/ledger").read().first()["month"] == 201301
    assert fs.exists(spark, f"{workdir}/out/pickup_datetime=2013-01-31")


def test_zone_csv_round_trip_keeps_text(spark, workdir):
    # made-up lookup rows with padding, commas, quotes and a decomposed accent
    rows = [
        (" 77 ", "Eastbank ", 'Say "hi", Quay', None),
        ("2", "Nord", "Cafe\u0301", "x"),
        ("3", "", None, None),
        ("4", "South", "Line one\nline two", "y"),
    ]
    zones = spark.createDataFrame(rows, "LocationID string, Borough string, Zone string, service_zone string")
    from cabmetrics.sources.zones import read_zones_csv

    write_zones_csv(zones, f"{workdir}/z")
    back = sorted(tuple(r) for r in read_zones_csv(spark, f"{workdir}/z").collect())
    # an empty field reads as NULL
    assert back == sorted([rows[0], rows[1], ("3", None, None, None), rows[3]])


def test_jdbc_options():
    opts = jdbc_write_options("jdbc:x://h/db", "taxi_trips", user="u", password="p", num_partitions=4)
    assert opts["batchsize"] == "100000" and opts["isolationLevel"] == "NONE"
    assert opts["numPartitions"] == "4" and opts["user"] == "u" and opts["dbtable"] == "taxi_trips"


def test_commands_in_process(spark, workdir, golden_trips, golden_zones):
    raw = golden_trips.drop("label")
    land(spark, raw, f"{workdir}/landing", "yellow_tripdata_2013-01.parquet")
    write_zones_csv(golden_zones, f"{workdir}/zones")
    Ledger(spark, f"{workdir}/ledger").create()
    common = ["--zone-data", f"{workdir}/zones", "--output", f"{workdir}/out"]
    assert cli.main(["load-next", "--landing", f"{workdir}/landing", "--ledger", f"{workdir}/ledger", *common]) == 0
    assert cli.main(["compact", "--output", f"{workdir}/out", "--dirty"]) == 0
    assert ServingTable(spark, f"{workdir}/out").read(final=False).count() == 6
    assert cli.main(["ingest", "--landing", f"{workdir}/landing", "--checkpoint", f"{workdir}/ckpt", *common]) == 0
    assert ServingTable(spark, f"{workdir}/out").read().count() == 6


def test_module_entry_point_runs(spark, workdir, golden_trips, golden_zones):
    import os
    import subprocess
    import sys

    path = land(spark, golden_trips.drop("label"), f"{workdir}/in", "yellow_tripdata_2013-01.parquet")
    write_zones_csv(golden_zones, f"{workdir}/zones")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    args = [
        sys.executable, "-m", "cabmetrics.cli", "etl-month", "--taxi-data", path, "--zone-data", f"{workdir}/zones",
        "--output", f"{workdir}/out", "--year", "2013", "--month", "1",
    ]
    done = subprocess.run(args, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert ServingTable(spark, f"{workdir}/out").read(final=False).count() == 7
    missing = list(args)
    missing[missing.index("--taxi-data") + 1] = f"{workdir}/in/yellow_tripdata_2013-02.parquet"
    failed = subprocess.run(missing, env=env, capture_output=True, text=True, timeout=300)
    assert failed.returncode != 0
