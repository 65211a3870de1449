-- Completeness, promptness and variety of each sensor per line and day (DuckDB),
-- silence counted over every second of the line's range.
WITH v AS (
  SELECT f.line_id, f.dt, f.ingested_at, t.column_name, t.value, t.value IS NOT NULL AND (t.is_text OR t.value != 'nan') AS given
  FROM sensor_frames f,
  LATERAL (SELECT unnest([{names}]) AS column_name, unnest([{values}]) AS value, unnest([{is_text}]) AS is_text) t
), s AS (
  SELECT line_id, dt, column_name, bool_or(given) AS given, bool_or(value IS NOT NULL AND NOT given) AS nan,
    min(ingested_at) FILTER (WHERE given) AS came
  FROM v GROUP BY ALL
), g AS (
  SELECT line_id, unnest(generate_series(min(dt), max(dt), INTERVAL 1 SECOND)) AS dt FROM sensor_frames GROUP BY line_id
), a AS (
  SELECT g.line_id, g.dt, CAST(g.dt AS DATE) AS day, c.column_name, coalesce(s.given, false) AS given, coalesce(s.nan, false) AS nan, s.came
  FROM g CROSS JOIN (SELECT unnest([{names}]) AS column_name) c LEFT JOIN s USING (line_id, dt, column_name)
), r AS (
  SELECT *, sum(given::INT) OVER (PARTITION BY line_id, day, column_name ORDER BY dt) AS run FROM a
), q AS (
  SELECT line_id, day, column_name, run, count(*) FILTER (WHERE NOT given) AS silence FROM r GROUP BY ALL
), d AS (
  SELECT line_id, CAST(dt AS DATE) AS day, column_name, count(DISTINCT value) AS n FROM v WHERE given GROUP BY ALL
)
SELECT a.line_id, a.day, a.column_name, count(*) FILTER (WHERE given) AS reported_seconds,
  count(*) FILTER (WHERE nan AND NOT given) AS nan_seconds,
  (SELECT max(silence) FROM q WHERE q.line_id = a.line_id AND q.day = a.day AND q.column_name = a.column_name) AS longest_silence,
  coalesce(any_value(d.n), 0) AS distinct_values,
  avg(date_diff('microsecond', dt, came) / 1e6) FILTER (WHERE given) AS mean_delay
FROM a LEFT JOIN d USING (line_id, day, column_name) GROUP BY a.line_id, a.day, a.column_name
