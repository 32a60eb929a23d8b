"""CSV files give the rows they were written from, with the texts for missing values as null."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from reference import sf_dir
from lanecast.plans import csv_files, modelling
from lanecast.plans.common import PROFILED_TABLES
from lanecast.sources.sinks import write_csv
from lanecast.sources.tables import csv_path, read_csv, read_table

SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("size", T.DoubleType())])


def test_odd_fields(spark, tmp_path):
    (tmp_path / "rows.csv").write_text(
        'name,size\n" a, ""b""\nc ",0.1\nNA,NaN\n"N/A",\n"",1e300\nna,-0.5\nÉlm\\,"null"\n', encoding="utf-8"
    )
    got = [tuple(r) for r in read_csv(spark, str(tmp_path), SCHEMA).collect()]
    assert got == [(' a, "b"\nc ', 0.1), (None, None), (None, None), (None, 1e300), ("na", -0.5), ("Élm\\", None)]


def test_unreadable_input_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_csv(spark, str(tmp_path / "absent"), SCHEMA)
    (tmp_path / "rows.csv").write_text("name,size\na,many\n")
    with pytest.raises(Exception, match="many"):
        read_csv(spark, str(tmp_path), SCHEMA).collect()


def test_written_files_read_back_unchanged(spark, tmp_path):
    rows = [(' a "b"\\', 0.1), ("\\", -1e300), (None, None), ('"', 2.0), ("x,\ny\t ", 3.0)]
    write_csv(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "rows"))
    assert sorted(map(str, read_csv(spark, str(tmp_path / "rows"), SCHEMA).collect())) == sorted(
        map(str, spark.createDataFrame(rows, SCHEMA).collect())
    )


@pytest.fixture(scope="module")
def csv_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("files"))
    for name in PROFILED_TABLES:
        write_csv(read_table(spark, sf_dir("sf0.001"), name), csv_path(folder, name))
    return folder


def rounded(df):
    return sorted(tuple(f"{x:.9g}" if isinstance(x, float) else str(x) for x in r) for r in df.collect())


def test_prices_from_files_equal_those_from_tables(spark, csv_folder, tmp_path):
    found = csv_files.price_from_csv(spark, csv_folder)
    priced = modelling.score_open_loads(spark, sf_dir("sf0.001")).selectExpr("load_id", "CAST(NULL AS date)", "predicted_rate")
    scenarios = modelling.december_scenario_forecast(spark, sf_dir("sf0.001"))
    expected = priced.union(scenarios.selectExpr("CAST(scenario_id AS string)", "date", "predicted_rate"))
    assert rounded(found.drop("file")) == rounded(expected)
    with pytest.raises(AnalysisException):
        csv_files.price_from_csv(spark, str(tmp_path))


def test_audit_describes_every_column(spark, csv_folder):
    rows = {(r.dataset, r.column): r for r in csv_files.audit_csv_files(spark, csv_folder).collect()}
    assert len(rows) == 37
    loads = read_table(spark, sf_dir("sf0.001"), "loads").toPandas()
    for column in ("weight", "posted_rate"):
        values, r = loads[column].dropna(), rows["loads", column]
        assert r.missing_count == len(loads) - len(values)
        found = [r["mean"], r["std"], r["min"], r["p25"], r["p50"], r["p75"], r["max"]]
        assert found == pytest.approx(values.describe()[1:].tolist())
    assert rows["scenario_inputs", "predicted_rate"].missing_percentage == 100 and rows["loads", "date"].mean is None
