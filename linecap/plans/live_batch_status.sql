-- Every batch of each station with its running time and mean widths (DuckDB).
WITH g AS ({per_second_grid}), s AS (
  SELECT 'front' AS station, line_id, dt, front_spec AS norm_name, front_batch AS batch, front_run IS NOT NULL AS running, front_zk_op AS op, front_zk_mc AS mc FROM g
  UNION ALL SELECT 'behind', line_id, dt, behind_spec, behind_batch, behind_run IS NOT NULL, behind_zk_op, behind_zk_mc FROM g
)
SELECT station, line_id, min(dt) AS start_dt, max(dt) AS end_dt, any_value(norm_name) AS norm_name,
  count(*) FILTER (WHERE running) AS running_seconds,
  avg(op) FILTER (WHERE running) AS mean_op, avg(mc) FILTER (WHERE running) AS mean_mc,
  batch = max(batch) OVER (PARTITION BY station, line_id) AS is_open
FROM s GROUP BY station, line_id, batch
