-- Widths of the same material at both stations (DuckDB).
WITH g AS (
  SELECT *, nullif(regexp_replace(front_norm_name, '^\s+|\s+$', '', 'g'), '') AS f, nullif(regexp_replace(behind_norm_name, '^\s+|\s+$', '', 'g'), '') AS b
  FROM ({per_second_grid})
), fc AS (
  SELECT line_id, dt, f FROM (SELECT line_id, dt, f, lag(f) OVER (PARTITION BY line_id ORDER BY dt) AS was FROM g WHERE f IS NOT NULL) WHERE f <> was
), bc AS (
  SELECT line_id, dt, b FROM (SELECT line_id, dt, b, lag(b) OVER (PARTITION BY line_id ORDER BY dt) AS was FROM g WHERE b IS NOT NULL) WHERE b <> was
), lags AS (
  SELECT bc.line_id, bc.dt, date_diff('second', max(fc.dt), bc.dt) AS lag
  FROM bc JOIN fc ON fc.line_id = bc.line_id AND fc.f = bc.b AND fc.dt <= bc.dt GROUP BY bc.line_id, bc.dt
), l AS (
  SELECT line_id, quantile_disc(lag, 0.5) AS lag_seconds FROM lags GROUP BY line_id
)
SELECT l.line_id, x.f AS norm_name, lag_seconds, count(*) AS pairs,
  avg((x.front_zk_op + x.front_zk_mc) / 2) AS front_width, avg((y.behind_zk_op + y.behind_zk_mc) / 2) AS behind_width
FROM l JOIN g x USING (line_id) JOIN g y ON y.line_id = l.line_id AND y.dt = x.dt + to_seconds(lag_seconds) AND y.b = x.f
WHERE x.status AND x.top_extruder_velocity > 5 AND y.status AND y.line_velocity_real > 5
  AND x.front_zk_op + x.front_zk_mc + y.behind_zk_op + y.behind_zk_mc IS NOT NULL
GROUP BY ALL
