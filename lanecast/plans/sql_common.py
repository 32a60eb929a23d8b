"""Building blocks of the DuckDB reference SQL that tests compare the jobs with.

Each reference query reads the tables as views named after them.
"""


def valid_date(col: str = "date") -> str:
    """`yyyy-MM-dd` text naming a real day as a DATE, else NULL."""
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({col} AS DATE) END)"


def no_nan(col: str) -> str:
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


# Labelled loads with the date parsed and NaN as NULL.
COERCED_LOADS = f"""coerced AS (
  SELECT load_id, pickup, delivery,
         {no_nan('pickup_lat')} AS pickup_lat, {no_nan('pickup_lon')} AS pickup_lon,
         {no_nan('delivery_lat')} AS delivery_lat, {no_nan('delivery_lon')} AS delivery_lon,
         {no_nan('distance')} AS distance, equipment, {no_nan('weight')} AS weight,
         {valid_date()} AS date, {no_nan('market_index')} AS market_index,
         {no_nan('quote_signal')} AS quote_signal, {no_nan('posted_rate')} AS posted_rate
  FROM loads)"""

# Rows passing the input guards.
USABLE = """usable AS (SELECT * FROM coerced WHERE date IS NOT NULL AND (distance IS NULL OR distance > 0))"""

TRAIN = """train AS (SELECT * FROM coerced WHERE date < DATE '2025-09-01')"""

HOLDOUT = """holdout AS (
  SELECT * FROM coerced
  WHERE date >= DATE '2025-09-01' AND date < DATE '2025-11-01'
    AND (distance IS NULL OR distance > 0) AND posted_rate IS NOT NULL)"""

# Cleaning statistics of the training period.
TRAIN_STATS = """stats AS (
  SELECT quantile_cont(weight, 0.5) AS wm, quantile_cont(market_index, 0.5) AS mm FROM train),
daily AS (
  SELECT date, avg(market_index) AS dm, count(market_index) AS n FROM train
  WHERE date IS NOT NULL GROUP BY date HAVING count(market_index) > 0)"""

# Equipment rate-per-mile baseline on the holdout, floored predictions.
GROUP_RATE_PREDICTIONS = """rpm AS (
  SELECT equipment, posted_rate / distance AS r FROM train WHERE distance > 0 AND posted_rate IS NOT NULL),
per_group AS (SELECT equipment, quantile_cont(r, 0.5) AS gm FROM rpm WHERE equipment IS NOT NULL GROUP BY equipment),
overall AS (SELECT quantile_cont(r, 0.5) AS om FROM rpm),
pred AS (
  SELECT h.*, h.posted_rate AS actual_rate, h.distance * coalesce(g.gm, o.om) AS raw_prediction
  FROM holdout h LEFT JOIN per_group g ON h.equipment = g.equipment CROSS JOIN overall o),
res AS (
  SELECT *, greatest(raw_prediction, 1.0) AS predicted_rate,
         abs(actual_rate - greatest(raw_prediction, 1.0)) AS absolute_error,
         (actual_rate - greatest(raw_prediction, 1.0)) * (actual_rate - greatest(raw_prediction, 1.0)) AS squared_error,
         100.0 * abs(actual_rate - greatest(raw_prediction, 1.0)) / greatest(actual_rate, 1.0) AS percentage_error
  FROM pred WHERE raw_prediction IS NOT NULL)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
