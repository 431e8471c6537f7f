from datetime import datetime

import pytest

from cabmetrics.operators.dedup import latest
from cabmetrics.plans.metrics import MetricsView, default_view
from cabmetrics.plans.rollup import build_rollup, query_rollup
from cabmetrics.plans.warehouse import Warehouse
from oracle import assert_same_rows


@pytest.fixture(scope="module")
def final_and_rollup(spark, data_dir):
    final = latest(Warehouse(spark, f"{data_dir}/odd").stored)
    rollup = build_rollup(default_view(), final).cache()
    return final, rollup


def _as_text(rows, key_index=0):
    return [tuple(str(v) if i == key_index and v is not None else v for i, v in enumerate(r)) for r in rows]


@pytest.mark.parametrize("dimension", [None] + [d.name for d in default_view().dimensions])
def test_rollup_answers_like_the_view(final_and_rollup, dimension):
    final, rollup = final_and_rollup
    view = default_view()
    start, end = datetime(2023, 10, 1), datetime(2023, 11, 1)
    got = query_rollup(view, rollup, "*", dimension, start, end).collect()
    want = view.query(final, "*", [] if dimension is None else [dimension], start=start, end=end).collect()
    if dimension is None:
        assert_same_rows(got, want)
    else:
        assert_same_rows(got, _as_text(want))


def test_rollup_rejects_non_decomposable_measures(spark):
    view = MetricsView.from_yaml(
        "timeseries: t\ndimensions:\n  - column: x\nmeasures:\n  - name: m\n    expression: COUNT(DISTINCT x)\n"
    )
    with pytest.raises(ValueError):
        build_rollup(view, spark.createDataFrame([(datetime(2024, 1, 1), "a")], "t timestamp_ntz, x string"))


@pytest.mark.parametrize("grain", ["hour", "month"])
def test_rollup_refresh_of_touched_days(spark, workdir, golden_trips, golden_zones, grain):
    from datetime import date

    from pyspark.sql import functions as F

    from cabmetrics.operators.enrich import enrich_for_serving
    from cabmetrics.plans.rollup import read_rollup, write_rollup
    from cabmetrics.sources.table import ServingTable
    from cabmetrics.sources.zones import zone_lookup

    view = default_view()
    rows = enrich_for_serving(golden_trips, zone_lookup(golden_zones), version=1)
    table = ServingTable(spark, f"{workdir}/t")
    table.create()
    table.append(rows.where(F.col("PULocationID") != 3))
    write_rollup(view, table.read(), f"{workdir}/rollup", grain=grain)
    # a later load touches one day only
    table.append(rows.where(F.col("PULocationID") == 3).withColumn("_version", F.lit(2).cast("bigint")))
    write_rollup(view, table.read(), f"{workdir}/rollup", days=[date(2013, 1, 3)], grain=grain)
    rollup = read_rollup(spark, f"{workdir}/rollup")
    for dimension in (None, "pickup_zone"):
        got = query_rollup(view, rollup, "*", dimension).collect()
        want = view.query(table.read(), "*", [] if dimension is None else [dimension]).collect()
        assert_same_rows(got, want)


def test_full_rollup_leaves_no_old_days(spark, workdir, golden_trips, golden_zones):
    from cabmetrics.operators.enrich import enrich_for_serving
    from cabmetrics.plans.rollup import read_rollup, write_rollup
    from cabmetrics.sources.zones import zone_lookup

    view = default_view()
    rows = enrich_for_serving(golden_trips, zone_lookup(golden_zones), version=1)
    write_rollup(view, rows, f"{workdir}/rollup")
    fewer = rows.where("PULocationID = 2")
    write_rollup(view, fewer, f"{workdir}/rollup")
    got = query_rollup(view, read_rollup(spark, f"{workdir}/rollup"), "*", None).collect()
    assert_same_rows(got, view.query(fewer, "*", []).collect())
