"""DuckDB reference SQL for the market jobs."""

from lanecast.plans.sql_common import COERCED_LOADS, USABLE, no_nan, valid_date, with_ctes

LATEST_POSTINGS_SQL = """WITH placed AS (
  SELECT *, row_number() OVER () AS place FROM loads),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY load_id) AS postings,
         row_number() OVER (PARTITION BY load_id ORDER BY place DESC) AS back FROM placed WHERE load_id IS NOT NULL)
SELECT * EXCLUDE (place, back) FROM ranked WHERE back = 1
UNION ALL SELECT * EXCLUDE (place), 1 FROM placed WHERE load_id IS NULL"""

STANDARDIZE_CITIES_SQL = r"""WITH texts AS (
  SELECT pickup AS spelling FROM loads UNION ALL SELECT delivery FROM loads
  UNION ALL SELECT pickup FROM open_loads UNION ALL SELECT delivery FROM open_loads),
based AS (
  SELECT spelling, trim(regexp_replace(split_part(spelling, '(', 1), '[ \t\r\n]+', ' ', 'g')) AS base
  FROM texts WHERE spelling IS NOT NULL),
ranked AS (
  SELECT lower(base) AS same, base, row_number() OVER (PARTITION BY lower(base) ORDER BY count(*) DESC, base) AS place
  FROM based WHERE base <> '' GROUP BY lower(base), base)
SELECT spelling, any_value(r.base) AS city, count(*) AS rows
FROM based b LEFT JOIN ranked r ON lower(b.base) = r.same AND r.place = 1 GROUP BY spelling"""

WEEKLY_RATE_INDEX_SQL = with_ctes(COERCED_LOADS) + """SELECT strftime(date_trunc('week', date), '%G-W%V') AS week,
  date_trunc('week', date)::DATE AS week_start, equipment, count(*) AS rows,
  quantile_cont(posted_rate / distance, 0.5) AS median_rate_per_mile
FROM coerced
WHERE date IS NOT NULL AND equipment IS NOT NULL AND distance > 0 AND isfinite(distance) AND isfinite(posted_rate)
GROUP BY ALL ORDER BY week, equipment"""


def _drift(column: str, numeric: bool) -> str:
    value = no_nan(column) if numeric else column
    edges = ", ".join(f"quantile_disc({value}, {i / 10})" for i in range(1, 10))
    bin_ = f"len(list_filter((SELECT [{edges}] FROM loads), lambda e: e < v))::VARCHAR" if numeric else "v"
    return f"""SELECT '{column}' AS "column", CASE WHEN v IS NOT NULL THEN {bin_} END AS bin, labelled FROM (
  SELECT {value} AS v, true AS labelled FROM loads UNION ALL SELECT {value}, false FROM open_loads)"""


_TEXTS = ("pickup", "delivery", "equipment")
_NUMBERS = (
    "pickup_lat", "pickup_lon", "delivery_lat", "delivery_lon", "distance", "weight", "market_index", "quote_signal",
)
_BINS = "\nUNION ALL ".join([_drift(c, False) for c in _TEXTS] + [_drift(c, True) for c in _NUMBERS])

INPUT_DRIFT_SQL = f"""WITH bins AS ({_BINS}),
shares AS (
  SELECT "column", bin, count(*) FILTER (labelled) / (SELECT count(*) FROM loads) AS a,
         count(*) FILTER (NOT labelled) / (SELECT count(*) FROM open_loads) AS b FROM bins GROUP BY ALL)
SELECT "column", sum((greatest(b, 0.0001) - greatest(a, 0.0001)) * ln(greatest(b, 0.0001) / greatest(a, 0.0001))) AS psi,
  coalesce(sum(a) FILTER (bin IS NULL), 0) AS null_share_loads, coalesce(sum(b) FILTER (bin IS NULL), 0) AS null_share_open
FROM shares GROUP BY "column" ORDER BY psi DESC, "column" """


def _history(name: str, same: str) -> str:
    return f"""{name} AS (
  SELECT p.place, count(h.r) AS n, avg(h.r) AS r FROM postings p LEFT JOIN history h ON {same} AND h.date < p.date
  GROUP BY p.place)"""


LANE_RATE_HISTORY_SQL = with_ctes(
    COERCED_LOADS,
    USABLE,
    f"""postings AS (SELECT *, row_number() OVER () AS place FROM (
  SELECT 'loads' AS dataset, load_id, date, pickup, delivery FROM usable
  UNION ALL SELECT 'open_loads', load_id, {valid_date()}, pickup, delivery FROM open_loads))""",
    """history AS (SELECT date, pickup, delivery, posted_rate / distance AS r FROM usable
  WHERE distance > 0 AND isfinite(distance) AND isfinite(posted_rate))""",
    _history("route", "h.pickup = p.pickup AND h.delivery = p.delivery"),
    _history("origin", "h.pickup = p.pickup"),
    _history("target", "h.delivery = p.delivery"),
) + """SELECT dataset, load_id, date, route.n AS route_loads, route.r AS route_rate, origin.n AS pickup_loads,
  origin.r AS pickup_rate, target.n AS delivery_loads, target.r AS delivery_rate
FROM postings JOIN route USING (place) JOIN origin USING (place) JOIN target USING (place)"""
