-- Front batches that no control record of their line and spec overlaps, with the
-- standards of the latest earlier record of that spec (DuckDB).
WITH b AS (
  SELECT line_id, front_batch, min(dt) AS start_dt, max(dt) AS end_dt, front_spec AS norm_name,
    count(front_run) AS running_seconds
  FROM ({per_second_grid}) WHERE front_spec IS NOT NULL GROUP BY line_id, front_batch, front_spec
)
SELECT b.*, CAST(p.std1 AS DOUBLE) AS proposed_zl, CAST(p.std2 AS DOUBLE) AS proposed_zk
FROM b LEFT JOIN LATERAL (
  SELECT std1, std2 FROM control_front c WHERE c.spec = b.norm_name AND c.start_time < b.start_dt
  ORDER BY c.start_time DESC, c.id DESC LIMIT 1
) p ON true
WHERE NOT EXISTS (
  SELECT 1 FROM control_front c WHERE c.line_no = b.line_id AND c.spec = b.norm_name
    AND c.end_time >= c.start_time AND c.start_time <= b.end_dt AND c.end_time >= b.start_dt
)
