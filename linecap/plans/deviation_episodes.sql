-- Stretches of running seconds with a plausible front reading outside its
-- specification limits (DuckDB). Standards per second come from the validity query.
WITH t AS (
  SELECT line_id, dt, front_zl_standard AS zl, front_zk_standard AS zk FROM ({front_standard_validity})
), r AS (
  SELECT line_id, dt, 'zl' AS metric, 'op' AS side, front_zl_op AS x, zl AS t FROM ({per_second_grid}) JOIN t USING (line_id, dt) WHERE front_run IS NOT NULL
  UNION ALL SELECT line_id, dt, 'zl', 'mc', front_zl_mc, zl FROM ({per_second_grid}) JOIN t USING (line_id, dt) WHERE front_run IS NOT NULL
  UNION ALL SELECT line_id, dt, 'zk', 'op', front_zk_op, zk FROM ({per_second_grid}) JOIN t USING (line_id, dt) WHERE front_run IS NOT NULL
  UNION ALL SELECT line_id, dt, 'zk', 'mc', front_zk_mc, zk FROM ({per_second_grid}) JOIN t USING (line_id, dt) WHERE front_run IS NOT NULL
), l AS (
  SELECT *,
    CASE WHEN metric = 'zl' THEN round_even((t * 0.97) * 1e6, 0) / 1e6 WHEN t < 400 THEN round_even((t - 4) * 1e6, 0) / 1e6 ELSE round_even((t - 10) * 1e6, 0) / 1e6 END AS lsl,
    CASE WHEN metric = 'zl' THEN round_even((t * 1.03) * 1e6, 0) / 1e6 WHEN t < 400 THEN round_even((t + 4) * 1e6, 0) / 1e6 ELSE round_even((t + 10) * 1e6, 0) / 1e6 END AS usl,
    CASE WHEN metric = 'zl' THEN round_even((t * 0.95) * 1e6, 0) / 1e6 WHEN t < 400 THEN round_even((t - 10) * 1e6, 0) / 1e6 ELSE round_even((t - 15) * 1e6, 0) / 1e6 END AS lo,
    CASE WHEN metric = 'zl' THEN round_even((t * 1.05) * 1e6, 0) / 1e6 WHEN t < 400 THEN round_even((t + 10) * 1e6, 0) / 1e6 ELSE round_even((t + 15) * 1e6, 0) / 1e6 END AS hi
  FROM r
), d AS (
  SELECT *, CASE WHEN x > usl THEN 'above' ELSE 'below' END AS direction
  FROM l WHERE x BETWEEN lo AND hi AND NOT x BETWEEN lsl AND usl
), i AS (
  SELECT *, epoch(dt)::BIGINT - row_number() OVER (PARTITION BY line_id, metric, side, direction ORDER BY dt) AS island FROM d
)
SELECT line_id, metric, side, direction, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS seconds,
  CASE WHEN direction = 'above' THEN max(x) ELSE min(x) END AS extreme
FROM i GROUP BY line_id, metric, side, direction, island
