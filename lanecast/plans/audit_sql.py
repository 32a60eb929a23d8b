"""DuckDB reference SQL for the audit jobs."""

from lanecast.plans.sql_common import no_nan, valid_date

_PROFILED = ("loads", "open_loads", "rate_template", "scenario_inputs")


def _union(parts):
    return "\nUNION ALL\n".join(parts)


TABLE_SHAPE_SQL = _union(
    [
        f"""SELECT '{t}' AS dataset, (SELECT count(*) FROM {t}) AS rows,
  (SELECT count(*)::INTEGER FROM information_schema.columns WHERE table_name = '{t}') AS columns,
  (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns WHERE table_name = '{t}') AS column_names,
  (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"""
        for t in _PROFILED
    ]
)

_COLUMNS = {
    "loads": [("load_id", "string"), ("pickup", "string"), ("delivery", "string"), ("pickup_lat", "double"),
              ("pickup_lon", "double"), ("delivery_lat", "double"), ("delivery_lon", "double"),
              ("distance", "double"), ("equipment", "string"), ("weight", "double"), ("date", "string"),
              ("market_index", "double"), ("quote_signal", "double"), ("posted_rate", "double")],
    "rate_template": [("load_id", "string"), ("predicted_rate", "double")],
    "scenario_inputs": [("scenario_id", "bigint"), ("pickup", "string"), ("delivery", "string"),
                        ("distance", "bigint"), ("equipment", "string"), ("weight", "bigint"),
                        ("date", "string"), ("predicted_rate", "double")],
}
_COLUMNS["open_loads"] = [c for c in _COLUMNS["loads"] if c[0] != "posted_rate"]


def _missing(t, c, ty):
    cond = f"{c} IS NULL OR isnan({c})" if ty == "double" else f"{c} IS NULL"
    return (f"SELECT '{t}' AS dataset, '{c}' AS column, count(*) FILTER (WHERE {cond}) AS missing_count, "
            f"round_even(100.0 * count(*) FILTER (WHERE {cond}) / count(*), 4) AS missing_percentage, "
            f"'{ty}' AS dtype FROM {t}")


MISSING_SUMMARY_SQL = _union([_missing(t, c, ty) for t in _PROFILED for c, ty in _COLUMNS[t]])


def _numeric(t, c, ty):
    v = no_nan(c) if ty == "double" else f"{c}::DOUBLE"
    return (f"SELECT '{t}' AS dataset, '{c}' AS column, count({v}) AS count, avg({v}) AS mean, "
            f"stddev_samp({v}) AS std, min({v}) AS min, quantile_cont({v}, 0.25) AS p25, "
            f"quantile_cont({v}, 0.5) AS p50, quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM {t}")


NUMERIC_SUMMARY_SQL = _union(
    [_numeric(t, c, ty) for t in _PROFILED for c, ty in _COLUMNS[t] if ty in ("double", "bigint")]
)


def _value_counts(t, c):
    keep = "" if c == "equipment" else "WHERE rank <= 100"
    return f"""SELECT * FROM (
  SELECT '{t}' AS dataset, '{c}' AS column,
         (row_number() OVER (ORDER BY count(*) DESC, {c} ASC NULLS FIRST))::INTEGER AS rank,
         {c} AS value, count(*) AS count
  FROM {t} GROUP BY {c}) {keep}"""


VALUE_COUNTS_SQL = _union(
    [_value_counts(t, c) for t in _PROFILED for c, ty in _COLUMNS[t] if ty == "string" and c != "date"]
)

DATE_COVERAGE_SQL = _union(
    [
        f"""SELECT '{t}' AS dataset, min(d) AS first_date, max(d) AS last_date,
  count(*) FILTER (WHERE d IS NULL) AS invalid_dates, count(*) AS rows, count(DISTINCT d) AS distinct_dates
FROM (SELECT {valid_date()} AS d FROM {t})"""
        for t in ("loads", "open_loads", "scenario_inputs")
    ]
)

KEY_INTEGRITY_SQL = _union(
    [
        f"""SELECT '{t}' AS dataset, count(DISTINCT load_id) AS distinct_ids,
  count(*) - count(DISTINCT load_id) - (CASE WHEN count(*) FILTER (WHERE load_id IS NULL) > 0 THEN 1 ELSE 0 END) AS duplicate_ids,
  count(*) FILTER (WHERE load_id IS NULL) AS missing_ids
FROM {t}"""
        for t in ("loads", "open_loads", "rate_template")
    ]
)

MEASURE_ANOMALIES_SQL = _union(
    [
        f"""SELECT '{t}' AS dataset, count(*) FILTER (WHERE w < 0) AS weight_negative,
  count(*) FILTER (WHERE w = 0) AS weight_zero, max(w) AS weight_max,
  count(*) FILTER (WHERE d <= 0) AS distance_not_positive
FROM (SELECT {no_nan('weight::DOUBLE')} AS w, {no_nan('distance::DOUBLE')} AS d FROM {t})"""
        for t in ("loads", "open_loads", "scenario_inputs")
    ]
)

TARGET_PROFILE_SQL = f"""SELECT count(*) AS count, min(y) AS min, quantile_cont(y, 0.5) AS median, avg(y) AS mean,
  max(y) AS max, count(*) FILTER (WHERE y < 0) AS negative, count(*) FILTER (WHERE y = 0) AS zero,
  count(*) FILTER (WHERE y > 5000) AS above_5000, count(*) FILTER (WHERE y < 1000) AS below_1000
FROM (SELECT {no_nan('posted_rate')} AS y FROM loads) WHERE y IS NOT NULL"""

UNIT_RATE_PROFILE_SQL = f"""SELECT count(*) AS count, min(r) AS min, quantile_cont(r, 0.5) AS median, avg(r) AS mean,
  max(r) AS max, count(*) FILTER (WHERE r > 5) AS above_5, count(*) FILTER (WHERE r < 1) AS below_1
FROM (SELECT {no_nan('posted_rate')} / {no_nan('distance')} AS r, {no_nan('distance')} AS d, {no_nan('posted_rate')} AS y
      FROM loads) WHERE d > 0 AND y IS NOT NULL"""

UNSEEN_CATEGORIES_SQL = """SELECT 'pickup' AS role, city FROM (
  SELECT DISTINCT pickup AS city FROM open_loads WHERE pickup IS NOT NULL
  EXCEPT SELECT DISTINCT pickup FROM loads WHERE pickup IS NOT NULL)
UNION ALL
SELECT 'delivery' AS role, city FROM (
  SELECT DISTINCT delivery AS city FROM open_loads WHERE delivery IS NOT NULL
  EXCEPT SELECT DISTINCT delivery FROM loads WHERE delivery IS NOT NULL)"""

ROUTE_OVERLAP_SQL = """WITH r AS (SELECT DISTINCT pickup, delivery FROM loads),
o AS (SELECT o.*, EXISTS (SELECT 1 FROM r WHERE r.pickup IS NOT DISTINCT FROM o.pickup
                                            AND r.delivery IS NOT DISTINCT FROM o.delivery) AS known
      FROM open_loads o)
SELECT (SELECT count(*) FROM r) AS train_routes,
       (SELECT count(*) FROM (SELECT DISTINCT pickup, delivery FROM open_loads)) AS open_routes,
       (SELECT count(*) FROM o WHERE known) AS known_rows,
       (SELECT count(*) FROM o) AS open_rows,
       round_even(100.0 * (SELECT count(*) FROM o WHERE known) / (SELECT count(*) FROM o), 4) AS known_percentage"""

ID_ALIGNMENT_SQL = """WITH a AS (SELECT load_id, row_number() OVER () AS pos FROM open_loads),
b AS (SELECT load_id, row_number() OVER () AS pos FROM rate_template)
SELECT (SELECT count(*) FROM a) = (SELECT count(*) FROM b) AS same_length,
  NOT EXISTS (SELECT load_id FROM a EXCEPT SELECT load_id FROM b)
    AND NOT EXISTS (SELECT load_id FROM b EXCEPT SELECT load_id FROM a) AS same_set,
  (SELECT count(*) FROM a) = (SELECT count(*) FROM b)
    AND NOT EXISTS (SELECT 1 FROM a JOIN b USING (pos) WHERE a.load_id IS DISTINCT FROM b.load_id) AS same_order"""


def _cardinality(c, ty):
    v = no_nan(c) if ty == "double" else c
    return (f"SELECT '{c}' AS feature, '{ty}' AS dtype, count(*) FILTER (WHERE {v} IS NULL) AS missing, "
            f"count(DISTINCT {v}) + (CASE WHEN count(*) FILTER (WHERE {v} IS NULL) > 0 THEN 1 ELSE 0 END) AS unique_values "
            f"FROM loads")


COLUMN_CARDINALITY_SQL = _union([_cardinality(c, ty) for c, ty in _COLUMNS["loads"]])

