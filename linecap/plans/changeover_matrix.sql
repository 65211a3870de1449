-- Time lost between producing seconds of different products (DuckDB).
WITH p AS (
  SELECT line_id, dt, regexp_replace(front_norm_name, '^\s+|\s+$', '', 'g') AS spec
  FROM ({per_second_grid}) WHERE status AND top_extruder_velocity > 5
), n AS (
  SELECT spec, dt, lag(spec) OVER w AS before, lag(dt) OVER w AS ended FROM p WHERE spec <> '' WINDOW w AS (PARTITION BY line_id ORDER BY dt)
)
SELECT before AS from_spec, spec AS to_spec, count(*) AS changeovers,
  CAST(sum(date_diff('second', ended, dt) - 1) AS BIGINT) AS lost_seconds, median(date_diff('second', ended, dt) - 1) AS median_lost_seconds
FROM n WHERE before <> spec GROUP BY ALL
