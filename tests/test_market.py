"""Market jobs against their reference SQL, and on small tables made up here."""

import datetime

import pytest

from lanecast.operators import postings
from lanecast.plans import market as jobs, market_sql
from reference import compare, duckdb_connection, sf_dir

CASES = [
    ("latest_postings", jobs.latest_postings, market_sql.LATEST_POSTINGS_SQL),
    ("standardize_cities", jobs.standardize_cities, market_sql.STANDARDIZE_CITIES_SQL),
    ("weekly_rate_index", jobs.weekly_rate_index, market_sql.WEEKLY_RATE_INDEX_SQL),
    ("input_drift", jobs.input_drift, market_sql.INPUT_DRIFT_SQL),
    ("lane_rate_history", jobs.lane_rate_history, market_sql.LANE_RATE_HISTORY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    folder = sf_dir(scale)
    compare(job(spark, folder), duckdb_connection(folder), sql)


def test_cities_with_remarks_case_and_spaces_are_one(spark):
    texts = ["Elm Town", "Elm Town", " elm  town (gate 4)", "ELM TOWN", "(closed)", "Élm Town"]
    loads = spark.createDataFrame([(t, None) for t in texts], "pickup string, delivery string")
    got = {r.spelling: (r.city, r.rows) for r in postings.city_spellings([loads]).collect()}
    assert got == {
        "Elm Town": ("Elm Town", 2), " elm  town (gate 4)": ("Elm Town", 1), "ELM TOWN": ("Elm Town", 1),
        "(closed)": (None, 1), "Élm Town": ("Élm Town", 1),
    }
