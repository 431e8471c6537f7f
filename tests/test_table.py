import contextlib
import io
from datetime import date

import pytest
from pyspark.sql import functions as F

from cabmetrics.operators.enrich import enrich_for_serving
from cabmetrics.schema import IDENTITY, SERVING_COLUMNS
from cabmetrics.sources import fs
from cabmetrics.sources.fs import TableLockedError
from cabmetrics.sources.table import ServingTable
from cabmetrics.sources.zones import zone_lookup


@pytest.fixture()
def golden_rows(golden_trips, golden_zones):
    return enrich_for_serving(golden_trips, zone_lookup(golden_zones), version=1700019800)


def _files(spark, table, day):
    return fs.list_names(spark, f"{table.path}/pickup_datetime={day.isoformat()}", "*.parquet")


def test_create_is_idempotent(spark, workdir, golden_rows):
    table = ServingTable(spark, f"{workdir}/t")
    assert table.create(name="taxi_trips_t1", database="taxi_db_test").count() == 0
    table.append(golden_rows)
    again = table.create(name="taxi_trips_t1", database="taxi_db_test")
    assert again.count() == 7
    assert tuple(again.columns) == SERVING_COLUMNS
    assert spark.table("taxi_db_test.taxi_trips_t1").count() == 7
    # later writes are visible through the catalog
    table.append(golden_rows)
    assert spark.table("taxi_db_test.taxi_trips_t1").count() == 14
    table.compact()
    assert spark.table("taxi_db_test.taxi_trips_t1").count() == 6


def test_append_partitions_by_day_sorted(spark, workdir, golden_rows):
    table = ServingTable(spark, f"{workdir}/t")
    table.create()
    table.append(golden_rows)
    table.append(golden_rows)
    days = fs.list_names(spark, table.path, "pickup_datetime=*")
    assert days == sorted(f"pickup_datetime={d}" for d in ["2012-12-31", "2013-01-01", "2013-01-02", "2013-01-03", "2013-01-31"])
    stored = table.read(final=False)
    assert stored.count() == 14
    # rows in every written file are ordered by identity
    day_dir = f"{table.path}/pickup_datetime=2013-01-01"
    for name in fs.list_names(spark, day_dir, "*.parquet"):
        rows = spark.read.parquet(f"{day_dir}/{name}").collect()
        keys = [tuple(r[c] for c in IDENTITY if c != "pickup_datetime") for r in rows]
        assert keys == sorted(keys)
    # snappy
    any_file = fs.list_names(spark, day_dir, "*.parquet")[0]
    assert ".snappy." in any_file


def test_replay_then_compact(spark, workdir, golden_rows):
    table = ServingTable(spark, f"{workdir}/t")
    table.create()
    table.append(golden_rows)
    table.append(golden_rows.withColumn("_version", F.lit(1700020800).cast("bigint")))
    assert table.read(final=False).count() == 14
    final = table.read()
    assert final.count() == 6
    assert {r["_version"] for r in final.collect()} == {1700020800}
    compacted = sorted(table.compact().collect())
    assert len(compacted) == 6
    again = table.compact()
    assert sorted(again.collect()) == compacted


def test_compact_chosen_days_leaves_others(spark, workdir, golden_rows):
    table = ServingTable(spark, f"{workdir}/t")
    table.create()
    table.append(golden_rows)
    table.append(golden_rows)
    before = _files(spark, table, date(2013, 1, 3))
    table.compact(days=[date(2013, 1, 1)])
    stored = table.read(final=False)
    assert stored.where(F.col("pickup_datetime") == date(2013, 1, 1)).count() == 2
    assert stored.where(F.col("pickup_datetime") == date(2013, 1, 3)).count() == 2
    assert _files(spark, table, date(2013, 1, 3)) == before


def test_one_writer_at_a_time(spark, workdir, golden_rows):
    table = ServingTable(spark, f"{workdir}/t")
    table.create()
    with fs.exclusive(spark, table.lock_path):
        with pytest.raises(TableLockedError):
            table.append(golden_rows)
    table.append(golden_rows)
    assert table.read(final=False).count() == 7


def test_replace_swaps_contents(spark, workdir, golden_rows):
    table = ServingTable(spark, f"{workdir}/t")
    table.create()
    table.append(golden_rows)
    table.replace(golden_rows.where(F.col("PULocationID") == 3))
    assert table.read(final=False).count() == 1
    assert fs.list_names(spark, table.path, "pickup_datetime=*") == ["pickup_datetime=2013-01-03"]


def test_append_without_adaptive_execution(spark, workdir, golden_rows):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        table = ServingTable(spark, f"{workdir}/t")
        table.create()
        table.append(golden_rows)
        assert table.read(final=False).count() == 7
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_final_read_skips_clean_days(spark, workdir, golden_rows):
    from cabmetrics.operators.dedup import latest

    table = ServingTable(spark, f"{workdir}/t")
    table.create()
    table.append(golden_rows)
    table.append(golden_rows)
    expected = sorted(latest(table.read(final=False)).collect())
    assert sorted(table.read().collect()) == expected
    table.compact(days=[date(2013, 1, 1), date(2013, 1, 3)])
    # compacted days are read as stored, the others still deduplicated
    assert sorted(table.read().collect()) == expected
    # a replay into a compacted day makes it dirty again, even under the same version
    table.append(golden_rows.where(F.col("PULocationID") == 1))
    assert table.read(final=False).count() == 9 + 4
    assert sorted(table.read().collect()) == sorted(latest(table.read(final=False)).collect())
    table.compact()
    table.append(golden_rows.where(F.col("PULocationID") == 3))
    final = table.read()
    assert sorted(final.collect()) == sorted(latest(table.read(final=False)).collect())
    # only the day that received the replay is aggregated; both branches prune by day
    plan = _explain(table.read())
    assert "NOT (pickup_datetime#" in plan and "= 2013-01-03)]" in plan
    table.compact()
    assert "HashAggregate" not in _explain(table.read())


def _explain(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_empty_table_compacts_and_reads(spark, workdir):
    table = ServingTable(spark, f"{workdir}/t")
    table.create()
    assert table.compact().count() == 0
    assert table.read().count() == 0
    from cabmetrics.plans.metrics import default_view

    row = default_view().query(table.read()).first()
    assert row["total_trips_measure"] == 0 and row["total_revenue_measure"] is None


def test_compact_dirty_days_only(spark, workdir, golden_rows):
    table = ServingTable(spark, f"{workdir}/t")
    table.create()
    table.append(golden_rows)
    assert len(table.dirty_days()) == 5
    table.compact(days="dirty")
    assert table.dirty_days() == []
    table.append(golden_rows.where(F.col("PULocationID") == 3))
    assert table.dirty_days() == [date(2013, 1, 3)]
    before = _files(spark, table, date(2013, 1, 1))
    table.compact(days="dirty")
    assert table.dirty_days() == []
    assert _files(spark, table, date(2013, 1, 1)) == before
    assert table.read(final=False).count() == 6


def test_writer_waits_for_the_lock(spark, workdir, golden_rows):
    import threading

    table = ServingTable(spark, f"{workdir}/t")
    table.create()
    held = fs.exclusive(spark, table.lock_path)
    held.__enter__()
    timer = threading.Timer(1.0, lambda: held.__exit__(None, None, None))
    timer.start()
    table.append(golden_rows, wait_seconds=30)
    timer.join()
    assert table.read(final=False).count() == 7


def test_existing_catalog_table_keeps_its_place(spark, workdir):
    from cabmetrics.sources.table import LocationConflictError

    database = workdir.rsplit("/", 1)[-1].replace("-", "_")
    ServingTable(spark, f"{workdir}/a").create(name="trips", database=database)
    ServingTable(spark, f"{workdir}/a").create(name="trips", database=database)
    with pytest.raises(LocationConflictError):
        ServingTable(spark, f"{workdir}/b").create(name="trips", database=database)
