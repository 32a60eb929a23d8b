"""The counts of the scenario check against a plain loop over the rows in storage order."""

import datetime
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

from reference import sf_dir
from lanecast.operators.checks import check_scenario
from lanecast.plans import modelling, submission

DAYS = {datetime.date(2025, 12, d) for d in range(1, 32)}


def day(text):
    try:
        return datetime.date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "") else None
    except ValueError:
        return None


def near(a, b):
    return a is not None and abs(a - b) <= 1e-8 + 1e-5 * abs(b)


def expected(rows, inputs):
    known = {r["scenario_id"]: r for r in inputs}
    found, seen, last = defaultdict(int), defaultdict(set), {}
    for r in rows:
        name, date, rate = r["scenario_id"], day(r["date"]), r["predicted_rate"]
        base = known[name]
        found[name, "invalid_date"] += date is None
        if date is not None:
            found[name, "duplicate_date"] += date in seen[name]
            found[name, "extra_date"] += date not in DAYS
            found[name, "not_sorted"] += name in last and date < last[name]
            seen[name].add(date)
            last[name] = date
        for column in ("pickup", "delivery", "equipment"):
            found[name, f"{column}_changed"] += r[column] != base[column]
        for column in ("distance", "weight"):
            found[name, f"{column}_not_close"] += not near(r[column], base[column])
        found[name, "invalid_rate"] += rate is None or not math.isfinite(rate) or rate <= 0
    for name in known:
        found[name, "missing_date"] = len(DAYS - seen[name])
    return {key: n for key, n in found.items() if n}


def test_counts_of_every_rule(spark):
    rules = set()
    for folder in map(sf_dir, ("sf0.01", "sf0.1")):
        rows, inputs = (pq.read_table(f"{folder}/{x}.parquet").to_pylist() for x in ("scenario_submissions", "scenario_inputs"))
        found = {(r.scenario_id, r.rule): r.violations for r in submission.check_scenario(spark, folder).collect()}
        assert found == expected(rows, inputs)
        rules |= {rule for _, rule in found}
    assert len(rules) > 5


def test_absent_scenarios_and_other_columns(spark, tmp_path):
    inputs = spark.read.parquet(f"{sf_dir('sf0.001')}/scenario_inputs.parquet")
    first = inputs.agg({"scenario_id": "min"}).first()[0]
    inputs.where(f"scenario_id > {first}").withColumnRenamed("date", "day").selectExpr("*", "day AS date").write.parquet(str(tmp_path / "rows"))
    found = {(r.scenario_id, r.rule): r.violations for r in check_scenario(spark.read.parquet(str(tmp_path / "rows")), inputs).collect()}
    assert found[first, "missing_date"] == 31 and found[None, "columns_mismatch"] == 1


def test_market_inputs_of_scenarios_are_training_medians(spark):
    loads = pq.read_table(f"{sf_dir('sf0.001')}/loads.parquet").to_pandas()
    usable = loads[loads.date.map(lambda x: day(x) is not None)]
    usable = usable[(usable.distance.isna() | (usable.distance > 0)) & (usable.posted_rate > 0)]
    rows = modelling.default_absent_features(spark, sf_dir("sf0.001")).collect()
    assert len(rows) == pq.read_metadata(f"{sf_dir('sf0.001')}/scenario_inputs.parquet").num_rows
    assert {(r.market_index, r.quote_signal) for r in rows} == {(usable.market_index.median(), usable.quote_signal.median())}
