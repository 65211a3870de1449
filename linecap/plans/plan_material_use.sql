-- Length made and weight above target per production plan, second by second (DuckDB).
WITH s AS (
  SELECT g.*, c.plan_no, CAST(c.std1 AS DOUBLE) AS t
  FROM ({per_second_grid}) g JOIN control_front c
    ON c.line_no = g.line_id AND c.spec = g.front_norm_name AND g.dt BETWEEN c.start_time AND c.end_time
  WHERE g.status AND g.top_extruder_velocity > 5
  QUALIFY row_number() OVER (PARTITION BY g.line_id, g.dt ORDER BY c.start_time DESC, c.end_time DESC, c.id DESC) = 1
), m AS (
  SELECT *, coalesce(line_velocity_real / 60, 0) AS m, round_even(t * 0.95 * 1e6, 0) / 1e6 AS lo, round_even(t * 1.05 * 1e6, 0) / 1e6 AS hi FROM s
)
SELECT line_id, plan_no, count(*) AS running_seconds, sum(m) AS metres, sum(2 * t * m) AS target_weight,
  sum(m * (CASE WHEN front_zl_op BETWEEN lo AND hi THEN front_zl_op - t ELSE 0 END + CASE WHEN front_zl_mc BETWEEN lo AND hi THEN front_zl_mc - t ELSE 0 END)) AS excess_weight
FROM m GROUP BY ALL
