import pytest

from cabmetrics.operators.enrich import enrich
from cabmetrics.plans.sql import load_template, run_sql
from cabmetrics.sources.zones import zone_lookup


def _temp_views(spark):
    return {t.name for t in spark.catalog.listTables() if t.isTemporary}


def test_template_matches_dataframe_enrichment(spark, golden_trips, golden_zones):
    before = _temp_views(spark)
    via_sql = run_sql(spark, load_template("enrich_trips.sql"), args={"version": 7}, trips=golden_trips, zones=golden_zones)
    via_df = enrich(golden_trips, zone_lookup(golden_zones), version=7)
    assert via_sql.columns == via_df.columns
    assert sorted(via_sql.collect()) == sorted(via_df.collect())
    assert _temp_views(spark) == before


def test_no_view_left_on_error(spark, golden_trips):
    before = _temp_views(spark)
    with pytest.raises(Exception):
        run_sql(spark, "WITH x AS (SELECT no_such_column FROM {trips}) SELECT * FROM x", trips=golden_trips)
    assert _temp_views(spark) == before
