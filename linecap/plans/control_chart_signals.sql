-- Signals of control charts over the minutes of each run (DuckDB).
WITH g AS (
  SELECT * FROM ({per_second_grid}) WHERE status AND date_part('second', dt) % 10 = 0
), s AS (
  SELECT 'front' AS station, line_id, dt, regexp_replace(front_norm_name, '^\s+|\s+$', '', 'g') AS spec,
    front_zl_op AS zl_op, front_zl_mc AS zl_mc, front_zk_op AS zk_op, front_zk_mc AS zk_mc FROM g WHERE top_extruder_velocity > 5
  UNION ALL
  SELECT 'behind', line_id, dt, regexp_replace(behind_norm_name, '^\s+|\s+$', '', 'g'), NULL, NULL, behind_zk_op, behind_zk_mc FROM g WHERE line_velocity_real > 5
), f AS (
  SELECT *, CASE WHEN spec = lag(spec) OVER w THEN 0 ELSE 1 END AS new FROM s WHERE spec <> '' WINDOW w AS (PARTITION BY station, line_id ORDER BY dt)
), r AS (
  SELECT *, sum(new) OVER (PARTITION BY station, line_id ORDER BY dt) AS run FROM f
), k AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY station, line_id, run ORDER BY dt) > 30 AND row_number() OVER (PARTITION BY station, line_id, run ORDER BY dt DESC) > 30
), p AS (
  SELECT station, line_id, run, split_part(channel, '_', 1) AS metric, split_part(channel, '_', 2) AS side, date_trunc('minute', dt) AS minute, avg(x) AS value
  FROM k UNPIVOT (x FOR channel IN (zl_op, zl_mc, zk_op, zk_mc)) GROUP BY ALL
), d AS (
  SELECT *, avg(value) OVER c AS centre, abs(value - lag(value) OVER w) AS step FROM p
  WINDOW c AS (PARTITION BY station, line_id, run, metric, side), w AS (PARTITION BY station, line_id, run, metric, side ORDER BY minute)
), e AS (
  SELECT *, avg(CASE WHEN step < 1e-6 THEN 0 ELSE step END) OVER (PARTITION BY station, line_id, run, metric, side) / 1.128 AS sigma,
    CASE WHEN abs(value - centre) < 1e-6 THEN 0 ELSE sign(value - centre) END AS way FROM d
), h AS (
  SELECT *, coalesce(abs(value - centre) - 3 * sigma >= 1e-6, false) AS beyond,
    way <> 0 AND count(*) OVER l = 8 AND min(way) OVER l = max(way) OVER l AS shift
  FROM e WINDOW l AS (PARTITION BY station, line_id, run, metric, side ORDER BY minute ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)
)
SELECT station, line_id, metric, side, minute, value, centre, sigma, beyond, shift FROM h WHERE beyond OR shift
