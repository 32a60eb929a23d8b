"""DuckDB reference SQL for the exploratory jobs."""

from lanecast.plans.preparation_sql import distance_band_sql
from lanecast.plans.sql_common import COERCED_LOADS, with_ctes


def _finite(c: str) -> str:
    return f"(CASE WHEN isfinite({c}) THEN {c} END)"


_RPM = f"(CASE WHEN {_finite('distance')} > 0 THEN {_finite('posted_rate')} / {_finite('distance')} END)"

_HIST_BINS = """ranges AS (SELECT {keys}measure, min(value) AS lo, max(value) AS hi, any_value(n) AS n FROM v GROUP BY {keys}measure),
bins AS (SELECT {keys}measure, unnest(generate_series(1, n)) AS bin, lo, hi, n FROM ranges),
counted AS (
  SELECT {vkeys}v.measure, CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor((v.value - r.lo) / (r.hi - r.lo) * r.n)::INTEGER + 1, r.n) END AS bin,
         count(*) AS count
  FROM v JOIN ranges r ON {join} GROUP BY ALL)"""


def _hist(values_sql: str, keys: list[str]) -> str:
    k = "".join(f"{x}, " for x in keys)
    vk = "".join(f"v.{x}, " for x in keys)
    join = " AND ".join([f"v.{x} = r.{x}" for x in keys] + ["v.measure = r.measure"])
    bjoin = " AND ".join([f"b.{x} = c.{x}" for x in keys] + ["b.measure = c.measure", "b.bin = c.bin"])
    sel = "".join(f"b.{x}, " for x in keys)
    return (
        f"WITH v AS ({values_sql}),\n" + _HIST_BINS.format(keys=k, vkeys=vk, join=join) + f"""
SELECT {sel}b.measure, b.bin::INTEGER AS bin, b.lo + (b.bin - 1) * (b.hi - b.lo) / b.n AS lower,
       b.lo + b.bin * (b.hi - b.lo) / b.n AS upper, coalesce(c.count, 0) AS count
FROM bins b LEFT JOIN counted c ON {bjoin}"""
    )


HISTOGRAM_SQL = _hist(
    f"""SELECT measure, value, n FROM (
  SELECT 'posted_rate' AS measure, {_finite('posted_rate')} AS value, 80 AS n FROM loads
  UNION ALL SELECT 'log_posted_rate', CASE WHEN {_finite('posted_rate')} > -1 THEN ln(1 + posted_rate) END, 80 FROM loads
  UNION ALL SELECT 'rate_per_mile', {_RPM}, 100 FROM loads
  UNION ALL SELECT 'quote_signal', {_finite('quote_signal')}, 60 FROM loads) WHERE value IS NOT NULL AND isfinite(value)""",
    [],
)

_DIST_VALUES = " UNION ALL ".join(
    f"SELECT '{t}' AS dataset, '{m}' AS measure, {_finite(m + '::DOUBLE')} AS value, 60 AS n FROM {t}"
    for m in ("distance", "weight")
    for t in ("loads", "open_loads")
)

DISTRIBUTION_COMPARE_SQL = (
    "SELECT measure, dataset, bin, lower, upper, count FROM ("
    + _hist(f"SELECT * FROM ({_DIST_VALUES}) WHERE value IS NOT NULL", ["dataset"])
    + ")"
)

RATE_PER_MILE_WINDOW_SQL = f"""WITH v AS (SELECT {_RPM} AS r FROM loads), b AS (SELECT quantile_cont(r, 0.99) AS ub FROM v WHERE r IS NOT NULL)
SELECT ub AS upper_bound, count(*) FILTER (WHERE r <= ub) AS inside, count(*) FILTER (WHERE r > ub) AS outside
FROM v CROSS JOIN b WHERE r IS NOT NULL GROUP BY ub"""

_PAIRS = [("distance", "posted_rate"), ("weight", "posted_rate"), ("market_index", "posted_rate"),
          ("quote_signal", "posted_rate"), ("distance", "rate_per_mile")]


def _measure(m: str) -> str:
    return _RPM if m == "rate_per_mile" else _finite(m)


DENSITY_GRID_SQL = "WITH long AS (" + " UNION ALL ".join(
    f"SELECT '{x}-{y}' AS pair, {_measure(x)} AS x, {_measure(y)} AS y FROM loads" for x, y in _PAIRS
) + """), v AS (SELECT * FROM long WHERE x IS NOT NULL AND y IS NOT NULL),
r AS (SELECT pair, min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM v GROUP BY pair)
SELECT v.pair,
  (CASE WHEN x1 = x0 THEN 1 ELSE least(floor((x - x0) / (x1 - x0) * 50)::INTEGER + 1, 50) END)::INTEGER AS x_bin,
  (CASE WHEN y1 = y0 THEN 1 ELSE least(floor((y - y0) / (y1 - y0) * 50)::INTEGER + 1, 50) END)::INTEGER AS y_bin,
  count(*) AS count
FROM v JOIN r ON v.pair = r.pair GROUP BY ALL"""

MEDIAN_BY_EQUIPMENT_SQL = f"""SELECT equipment, count(*) AS rows, quantile_cont({_finite('posted_rate')}, 0.5) AS median_rate,
  quantile_cont({_RPM}, 0.5) AS median_rate_per_mile
FROM loads WHERE equipment IS NOT NULL GROUP BY equipment ORDER BY median_rate, equipment"""

MEDIAN_BY_MONTH_SQL = with_ctes(COERCED_LOADS) + """SELECT strftime(date, '%Y-%m') AS month, count(*) AS rows,
  quantile_cont(posted_rate, 0.5) AS median_rate
FROM coerced WHERE date IS NOT NULL AND posted_rate IS NOT NULL GROUP BY month ORDER BY month"""

MEDIAN_BY_DISTANCE_SQL = f"""SELECT {distance_band_sql(_finite('distance'), '2000+')} AS distance_bucket, count(*) AS rows,
  quantile_cont(r, 0.5) AS median_rate_per_mile
FROM (SELECT *, {_RPM} AS r FROM loads) WHERE r IS NOT NULL GROUP BY distance_bucket"""

MEDIAN_BY_WEEKDAY_SQL = with_ctes(COERCED_LOADS) + """, days AS (
  SELECT * FROM (VALUES ('Monday', 0), ('Tuesday', 1), ('Wednesday', 2), ('Thursday', 3), ('Friday', 4),
                        ('Saturday', 5), ('Sunday', 6)) t(weekday, day_index)),
s AS (SELECT isodow(date) - 1 AS day_index, count(*) AS rows, quantile_cont(posted_rate, 0.5) AS median_rate
      FROM coerced WHERE date IS NOT NULL AND posted_rate IS NOT NULL GROUP BY 1)
SELECT d.weekday, d.day_index::INTEGER AS day_index, coalesce(s.rows, 0) AS rows, s.median_rate
FROM days d LEFT JOIN s ON d.day_index = s.day_index ORDER BY d.day_index"""

_SPEARMAN = ["distance", "weight", "market_index", "quote_signal", "posted_rate", "rate_per_mile"]
_UNORDERED = [(a, b) for i, a in enumerate(_SPEARMAN) for b in _SPEARMAN[i:]]

SPEARMAN_MATRIX_SQL = "WITH long AS (" + " UNION ALL ".join(
    f"SELECT '{a}' AS xn, '{b}' AS yn, {_measure(a)} AS x, {_measure(b)} AS y FROM loads" for a, b in _UNORDERED
) + """), v AS (SELECT * FROM long WHERE x IS NOT NULL AND y IS NOT NULL),
ranked AS (
  SELECT xn, yn,
    rank() OVER (PARTITION BY xn, yn ORDER BY x) + (count(*) OVER (PARTITION BY xn, yn, x) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY xn, yn ORDER BY y) + (count(*) OVER (PARTITION BY xn, yn, y) - 1) / 2.0 AS ry
  FROM v),
s AS (
  SELECT xn, yn, count(*) AS rows,
    CASE WHEN count(*) >= 2 AND stddev_pop(rx) > 0 AND stddev_pop(ry) > 0
         THEN covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) END AS rho
  FROM ranked GROUP BY xn, yn)
SELECT xn AS x, yn AS y, rows, rho FROM s
UNION ALL SELECT yn, xn, rows, rho FROM s WHERE xn <> yn"""

SUMMARY_METRICS_SQL = f"""WITH a AS (SELECT
  count(*)::DOUBLE AS train_rows, (SELECT count(*) FROM open_loads)::DOUBLE AS validation_rows,
  avg({_finite('posted_rate')}) AS target_mean, quantile_cont({_finite('posted_rate')}, 0.5) AS target_median,
  stddev_samp({_finite('posted_rate')}) AS target_std, min({_finite('posted_rate')}) AS target_min,
  max({_finite('posted_rate')}) AS target_max, avg({_RPM}) AS rate_per_mile_mean,
  quantile_cont({_RPM}, 0.5) AS rate_per_mile_median, min({_RPM}) AS rate_per_mile_min, max({_RPM}) AS rate_per_mile_max,
  avg({_finite('distance')}) AS distance_mean, quantile_cont({_finite('distance')}, 0.5) AS distance_median,
  avg({_finite('weight')}) AS weight_mean, quantile_cont({_finite('weight')}, 0.5) AS weight_median,
  avg({_finite('market_index')}) AS market_index_mean, avg({_finite('quote_signal')}) AS quote_signal_mean
  FROM loads)
SELECT metric, value FROM a UNPIVOT (value FOR metric IN (train_rows, validation_rows, target_mean, target_median,
  target_std, target_min, target_max, rate_per_mile_mean, rate_per_mile_median, rate_per_mile_min, rate_per_mile_max,
  distance_mean, distance_median, weight_mean, weight_median, market_index_mean, quote_signal_mean))"""
