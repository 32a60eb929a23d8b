"""DuckDB reference SQL for the baselines, metrics and error analysis."""

from lanecast.plans.preparation_sql import distance_band_sql, weight_band_sql
from lanecast.plans.sql_common import COERCED_LOADS, GROUP_RATE_PREDICTIONS, HOLDOUT, TRAIN, with_ctes

_BASE = with_ctes(COERCED_LOADS, TRAIN, HOLDOUT, GROUP_RATE_PREDICTIONS)

BASELINE_MEDIAN_SQL = with_ctes(COERCED_LOADS, TRAIN, HOLDOUT) + """SELECT load_id, posted_rate AS actual_rate,
  (SELECT quantile_cont(posted_rate, 0.5) FROM train) AS predicted_rate FROM holdout"""

BASELINE_UNIT_RATE_SQL = with_ctes(COERCED_LOADS, TRAIN, HOLDOUT) + """SELECT load_id, posted_rate AS actual_rate,
  distance * (SELECT quantile_cont(posted_rate / distance, 0.5) FROM train
              WHERE distance > 0 AND posted_rate IS NOT NULL) AS predicted_rate FROM holdout"""

BASELINE_GROUP_RATE_SQL = _BASE + "SELECT load_id, equipment, actual_rate, raw_prediction AS predicted_rate FROM pred"

_METRICS = """count(*) AS rows, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
  1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) AS r2"""

REGRESSION_METRICS_SQL = _BASE + f"SELECT {_METRICS} FROM (SELECT actual_rate AS y, predicted_rate AS p FROM res)"

BASELINE_LEADERBOARD_SQL = _BASE + f""", scores AS (
  SELECT 'Global median' AS model, {_METRICS} FROM (
    SELECT posted_rate AS y, greatest((SELECT quantile_cont(posted_rate, 0.5) FROM train), 1.0) AS p FROM holdout)
  UNION ALL
  SELECT 'Rate per mile', {_METRICS} FROM (
    SELECT posted_rate AS y, greatest(distance * (SELECT quantile_cont(r, 0.5) FROM rpm), 1.0) AS p
    FROM holdout WHERE distance IS NOT NULL)
  UNION ALL
  SELECT 'Equipment rate per mile', {_METRICS} FROM (SELECT actual_rate AS y, predicted_rate AS p FROM res))
SELECT (row_number() OVER (ORDER BY mae, model))::INTEGER AS rank, model, mae, rmse, r2 FROM scores"""

RESIDUALS_SQL = _BASE + """SELECT load_id, actual_rate, predicted_rate, absolute_error, squared_error, percentage_error,
  CASE WHEN distance <> 0 THEN actual_rate / distance END AS rate_per_mile_actual,
  CASE WHEN distance <> 0 THEN predicted_rate / distance END AS rate_per_mile_predicted FROM res"""

ERROR_OVERALL_SQL = _BASE + """SELECT count(*) AS rows, avg(absolute_error) AS mae, sqrt(avg(squared_error)) AS rmse,
  avg(percentage_error) AS mape_percent FROM res"""


def _segment(expr: str, extra: str = "") -> str:
    return _BASE + extra + f"""SELECT segment, count(*) AS rows, avg(absolute_error) AS mae, sqrt(avg(squared_error)) AS rmse,
  avg(actual_rate) AS actual_mean, avg(predicted_rate) AS predicted_mean
FROM (SELECT *, {expr} AS segment FROM res) WHERE segment IS NOT NULL GROUP BY segment ORDER BY mae DESC, segment"""


ERROR_BY_EQUIPMENT_SQL = _segment("equipment")
ERROR_BY_DISTANCE_SQL = _segment(distance_band_sql("distance", ">2000"))
ERROR_BY_WEIGHT_SQL = _segment(weight_band_sql("weight"))
ERROR_BY_MONTH_SQL = _segment("month(date)::INTEGER")
ERROR_BY_NEW_CITY_SQL = _segment(
    """(NOT EXISTS (SELECT 1 FROM train t WHERE t.pickup IS NOT DISTINCT FROM res.pickup)
     OR NOT EXISTS (SELECT 1 FROM train t WHERE t.delivery IS NOT DISTINCT FROM res.delivery))"""
)

TOP_ERRORS_SQL = _BASE + """SELECT (row_number() OVER (ORDER BY absolute_error DESC, load_id ASC NULLS FIRST,
    pickup ASC NULLS FIRST, delivery ASC NULLS FIRST, distance ASC NULLS FIRST, equipment ASC NULLS FIRST,
    weight ASC NULLS FIRST, date ASC NULLS FIRST, actual_rate ASC NULLS FIRST, predicted_rate ASC NULLS FIRST,
    percentage_error ASC NULLS FIRST))::INTEGER AS rank,
  load_id, pickup, delivery, distance, equipment, weight, date, actual_rate, predicted_rate, absolute_error, percentage_error
FROM res ORDER BY rank LIMIT 100"""

ROLLING_ORIGIN_BACKTEST_SQL = with_ctes(COERCED_LOADS) + """, months AS (
  SELECT unnest(generate_series(DATE '2025-02-01', DATE '2025-10-01', INTERVAL 1 MONTH))::DATE AS m),
win AS (SELECT m, c.* FROM months JOIN coerced c ON c.date < m),
rpm AS (SELECT m, equipment, posted_rate / distance AS r FROM win WHERE distance > 0 AND posted_rate IS NOT NULL),
pg AS (SELECT m, equipment, quantile_cont(r, 0.5) AS gm FROM rpm WHERE equipment IS NOT NULL GROUP BY m, equipment),
og AS (SELECT m, quantile_cont(r, 0.5) AS om FROM rpm GROUP BY m),
test AS (SELECT months.m, c.* FROM months JOIN coerced c ON date_trunc('month', c.date) = months.m
         WHERE c.posted_rate IS NOT NULL),
scored AS (
  SELECT t.m, t.posted_rate AS y, greatest(t.distance * coalesce(pg.gm, og.om), 1.0) AS p
  FROM test t LEFT JOIN pg ON t.m = pg.m AND t.equipment = pg.equipment LEFT JOIN og ON t.m = og.m
  WHERE t.distance * coalesce(pg.gm, og.om) IS NOT NULL)
SELECT strftime(s.m, '%Y-%m') AS month, (SELECT count(*) FROM win w WHERE w.m = s.m) AS train_rows,
  count(*) AS test_rows, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
  1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) AS r2
FROM scored s GROUP BY s.m ORDER BY month"""
