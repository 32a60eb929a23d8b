"""Approximate statistics stay within their stated error of the exact values computed by DuckDB."""

import math

import pytest

from lanecast.plans import approximate
from reference import duckdb_connection, sf_dir

NUMERIC = ["pickup_lat", "pickup_lon", "delivery_lat", "delivery_lon", "distance", "weight", "market_index",
           "quote_signal", "posted_rate"]


def _rank_ok(sorted_values, value, target_rank, slack):
    """True when `value` occurs in the data at a rank within `slack` of `target_rank` (ranks 1-based)."""
    lo = next((i + 1 for i, v in enumerate(sorted_values) if v == value), None)
    if lo is None:
        return False
    hi = max(i + 1 for i, v in enumerate(sorted_values) if v == value)
    return lo - slack <= target_rank <= hi + slack


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_numeric_summary_within_rank_error(spark, scale):
    folder = sf_dir(scale)
    con = duckdb_connection(folder)
    rows = {r["column"]: r for r in approximate.approx_numeric_summary(spark, folder).collect()}
    assert set(rows) == set(NUMERIC)
    for col in NUMERIC:
        values = sorted(v for (v,) in con.execute(f"SELECT {col} FROM loads WHERE {col} IS NOT NULL AND NOT isnan({col})").fetchall())
        r = rows[col]
        assert r["count"] == len(values)
        assert r["min"] == values[0] and r["max"] == values[-1]
        assert math.isclose(r["mean"], sum(values) / len(values), rel_tol=1e-9)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(values, r[name], q * len(values), 0.001 * len(values) + 1), (col, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_routes_within_five_percent(spark, scale):
    folder = sf_dir(scale)
    con = duckdb_connection(folder)
    exact = {}
    for t in ("loads", "open_loads"):
        for eq, rows, routes in con.execute(
            f"SELECT equipment, count(*), count(DISTINCT (pickup, delivery)) FROM {t} GROUP BY equipment"
        ).fetchall():
            exact[(t, eq)] = (rows, routes)
    got = {(r["dataset"], r["equipment"]): (r["rows"], r["routes"]) for r in approximate.approx_distinct_routes(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, (rows, routes) in exact.items():
        assert got[k][0] == rows
        assert abs(got[k][1] - routes) <= 0.05 * routes, (k, got[k], routes)


def test_approx_median_by_equipment_within_one_percent(spark):
    folder = sf_dir("sf0.01")
    con = duckdb_connection(folder)
    got = approximate.approx_median_by_equipment(spark, folder).collect()
    for r in got:
        eq = r["equipment"].replace("'", "''")
        rates = sorted(v for (v,) in con.execute(
            f"SELECT posted_rate FROM loads WHERE equipment = '{eq}' AND posted_rate IS NOT NULL AND isfinite(posted_rate)").fetchall())
        assert r["rows"] == con.execute(f"SELECT count(*) FROM loads WHERE equipment = '{eq}'").fetchone()[0]
        assert _rank_ok(rates, r["median_rate"], 0.5 * len(rates), 0.01 * len(rates) + 1)
