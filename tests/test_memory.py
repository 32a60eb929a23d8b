"""Plans that keep one task's share of a large table small."""

from lanecast.operators import profile


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cardinality_groups_each_column_on_its_own(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), (None, float("nan"))], "t string, v double")
    found = profile.column_cardinality(df)
    assert [(r.feature, r.missing, r.unique_values) for r in found.collect()] == [("t", 1, 2), ("v", 2, 2)]
    assert "Expand" not in plan_of(found)
