"""DuckDB reference SQL for the checks of priced files."""

_BAD = "(predicted_rate IS NULL OR NOT isfinite(predicted_rate))"

PREDICTION_SUMMARY_SQL = f"""SELECT count(r) AS count, count(*) FILTER (WHERE {_BAD}) AS non_finite, avg(r) AS mean,
  stddev_samp(r) AS std, min(r) AS min, quantile_cont(r, 0.25) AS p25, quantile_cont(r, 0.5) AS p50,
  quantile_cont(r, 0.75) AS p75, max(r) AS max
FROM (SELECT *, CASE WHEN NOT {_BAD} THEN predicted_rate END AS r FROM rate_submissions)"""

CHECK_PREDICTIONS_SQL = f"""WITH s AS (SELECT * FROM rate_submissions), t AS (SELECT * FROM rate_template),
sid AS (SELECT DISTINCT load_id FROM s WHERE load_id IS NOT NULL),
tid AS (SELECT DISTINCT load_id FROM t WHERE load_id IS NOT NULL)
SELECT * FROM (VALUES
  ('columns_mismatch', 0::BIGINT),
  ('row_count_mismatch', abs((SELECT count(*) FROM s) - (SELECT count(*) FROM t))),
  ('null_id', (SELECT count(*) FROM s WHERE load_id IS NULL)),
  ('duplicate_id', (SELECT count(load_id) - count(DISTINCT load_id) FROM s)),
  ('missing_id', (SELECT count(*) FROM (SELECT load_id FROM tid EXCEPT SELECT load_id FROM sid))),
  ('extra_id', (SELECT count(*) FROM (SELECT load_id FROM sid EXCEPT SELECT load_id FROM tid))),
  ('invalid_rate', (SELECT count(*) FROM s WHERE {_BAD})),
  ('non_positive_rate', (SELECT count(*) FROM s WHERE NOT {_BAD} AND predicted_rate <= 0))
) v(rule, violations)"""

CHECK_ID_SEQUENCE_SQL = """WITH t AS (SELECT load_id, lag(load_id) OVER () AS prev FROM rate_template),
tid AS (SELECT DISTINCT load_id FROM rate_template), oid AS (SELECT DISTINCT load_id FROM open_loads)
SELECT * FROM (VALUES
  ('bad_format', (SELECT count(*) FROM t WHERE NOT coalesce(regexp_full_match(load_id, 'TE-[0-9]+'), false))),
  ('not_ascending', (SELECT count(*) FROM t WHERE prev IS NOT NULL AND NOT (load_id > prev))),
  ('count_mismatch', abs((SELECT count(*) FROM rate_template) - (SELECT count(*) FROM oid))),
  ('id_mismatch', (SELECT count(*) FROM ((SELECT * FROM tid EXCEPT SELECT * FROM oid) UNION ALL
                                         (SELECT * FROM oid EXCEPT SELECT * FROM tid))))
) v(rule, violations)"""
