"""Properties checked on small random tables against brute-force Python answers."""

from collections import defaultdict
from datetime import date, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cabmetrics.operators.audit import dedup_audit
from cabmetrics.operators.dedup import latest
from cabmetrics.plans.metrics import default_view
from cabmetrics.schema import IDENTITY, SERVING_SCHEMA

# Small value domains so that random rows repeat and collide on identity.
ROW = st.tuples(
    st.sampled_from([datetime(2023, 10, 1, 8), datetime(2023, 10, 31, 23, 59, 59), datetime(2023, 11, 1)]),
    st.sampled_from([datetime(2023, 10, 1, 9), datetime(2023, 11, 1, 0, 5)]),
    st.sampled_from([1, 161]),
    st.sampled_from([0, 2]),
    st.sampled_from([0.0, 1.5]),
    st.sampled_from([-5.0, 10.0]),
    st.sampled_from([0.0, 2.0]),
    st.sampled_from([-5.5, 12.5]),
    st.sampled_from(["", "1"]),
    st.sampled_from([0.0, 15.5]),
    st.sampled_from(["00", "23"]),
    st.sampled_from(["Eastbank", "Eastbank "]),
    st.sampled_from(["", "Zone A"]),
    st.sampled_from(["North"]),
    st.sampled_from(["Harbor", "Harbour"]),
    st.sampled_from([1700000000, 1700003600, 1700007200]),
)


def _frame(spark, rows):
    full = [(r[0], r[1], r[0].date()) + r[2:] for r in rows]
    return spark.createDataFrame(full, SERVING_SCHEMA)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=0, max_size=25))
def test_latest_matches_brute_force(spark, rows):
    df = _frame(spark, rows)
    newest = {}
    for r in df.collect():
        key = tuple(r[c] for c in IDENTITY)
        newest[key] = max(newest.get(key, r["_version"]), r["_version"])
    got = {tuple(r[c] for c in IDENTITY): r["_version"] for r in latest(df).collect()}
    assert got == newest
    assert latest(latest(df)).count() == len(newest)

    months = defaultdict(lambda: [0, set()])
    for r in df.collect():
        m = months[r["pickup_datetime"].year * 100 + r["pickup_datetime"].month]
        m[0] += 1
        m[1].add(tuple(r[c] for c in IDENTITY))
    audit = {r["month"]: (r["stored"], r["unique"], r["duplicates"]) for r in dedup_audit(df).collect()}
    assert audit == {k: (v[0], len(v[1]), v[0] - len(v[1])) for k, v in months.items()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=25))
def test_breakdowns_add_up_to_total(spark, rows):
    view = default_view()
    final = latest(_frame(spark, rows))
    total = view.query(final, ["total_trips_measure", "total_revenue_measure"]).first()
    for d in view.dimensions:
        parts = view.query(final, ["total_trips_measure", "total_revenue_measure"], [d.name]).collect()
        assert sum(p["total_trips_measure"] for p in parts) == total["total_trips_measure"]
        assert abs(sum(p["total_revenue_measure"] for p in parts) - total["total_revenue_measure"]) < 1e-6
    assert date(2023, 10, 1) <= min(r["pickup_datetime"] for r in final.collect())
