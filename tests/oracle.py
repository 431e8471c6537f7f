"""Compare Spark results with DuckDB statements over the same Parquet tables."""

import datetime as dt

import duckdb

TABLES = ("trip_records", "trip_records_recent", "taxi_zones", "stored_trips", "load_ledger")


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0,)
    if isinstance(v, float):
        return (1, round(v, 3))
    if isinstance(v, (dt.datetime, dt.date)):
        return (2, v.isoformat())
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (1, float(v))
    return (4, str(v))


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return abs(a - b) <= 1e-6 + 1e-9 * max(abs(a), abs(b))
    return a == b


def assert_same_rows(got, want):
    got = [tuple(r) for r in got]
    want = [tuple(r) for r in want]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"

    def key(r):
        return tuple(_norm(v) for v in r)

    for a, b in zip(sorted(got, key=key), sorted(want, key=key)):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"
