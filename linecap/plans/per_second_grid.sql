-- Per-second grid of every line, computed the direct way (DuckDB):
-- deduplicated frames, dense seconds, forward fill, normalized specs, batches
-- and the running mask. It states what the sliced scans compute; the frames
-- CTE is filled in from deduplicated_frames.sql.
WITH frames AS (
  {deduplicated_frames}
), bounds AS (
  SELECT line_id, min(dt) AS lo, max(dt) AS hi FROM sensor_frames GROUP BY line_id
), seconds AS (
  SELECT line_id, unnest(generate_series(lo, hi, INTERVAL 1 SECOND)) AS dt FROM bounds
), filled AS (
  SELECT s.line_id, s.dt, f.dt IS NOT NULL AS has_frame,
    last_value(f.front_norm_name IGNORE NULLS) OVER w AS front_norm_name,
    last_value(f.front_zl_op IGNORE NULLS) OVER w AS front_zl_op,
    last_value(f.front_zl_mc IGNORE NULLS) OVER w AS front_zl_mc,
    last_value(f.front_zk_op IGNORE NULLS) OVER w AS front_zk_op,
    last_value(f.front_zk_mc IGNORE NULLS) OVER w AS front_zk_mc,
    last_value(f.behind_norm_name IGNORE NULLS) OVER w AS behind_norm_name,
    last_value(f.behind_zk_op IGNORE NULLS) OVER w AS behind_zk_op,
    last_value(f.behind_zk_mc IGNORE NULLS) OVER w AS behind_zk_mc,
    last_value(f.line_velocity_set IGNORE NULLS) OVER w AS line_velocity_set,
    last_value(f.line_velocity_real IGNORE NULLS) OVER w AS line_velocity_real,
    last_value(f.top_extruder_velocity IGNORE NULLS) OVER w AS top_extruder_velocity,
    last_value(f.control IGNORE NULLS) OVER w AS control,
    last_value(f.status IGNORE NULLS) OVER w AS status
  FROM seconds s LEFT JOIN frames f USING (line_id, dt)
  WINDOW w AS (PARTITION BY s.line_id ORDER BY s.dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), normalized AS (
  SELECT *,
    CASE WHEN front_norm_name = '' OR contains(front_norm_name, chr(10)) THEN NULL ELSE front_norm_name END AS front_spec,
    CASE WHEN behind_norm_name = '' OR contains(behind_norm_name, chr(10)) THEN NULL ELSE behind_norm_name END AS behind_spec
  FROM filled
), flagged AS (
  SELECT *,
    CASE WHEN lag(dt) OVER w IS NULL THEN 0 WHEN front_spec IS NOT DISTINCT FROM lag(front_spec) OVER w THEN 0 ELSE 1 END AS ff,
    CASE WHEN lag(dt) OVER w IS NULL THEN 0 WHEN behind_spec IS NOT DISTINCT FROM lag(behind_spec) OVER w THEN 0 ELSE 1 END AS bf
  FROM normalized WINDOW w AS (PARTITION BY line_id ORDER BY dt)
)
SELECT line_id, dt, has_frame, front_norm_name, front_zl_op, front_zl_mc, front_zk_op, front_zk_mc,
  behind_norm_name, behind_zk_op, behind_zk_mc, line_velocity_set, line_velocity_real,
  top_extruder_velocity, control, status, front_spec, behind_spec,
  1 + sum(ff) OVER w AS front_batch, 1 + sum(bf) OVER w AS behind_batch,
  CASE WHEN status AND top_extruder_velocity > 5 THEN 1 + sum(ff) OVER w END AS front_run,
  CASE WHEN status AND line_velocity_real > 5 THEN 1 + sum(bf) OVER w END AS behind_run
FROM flagged
WINDOW w AS (PARTITION BY line_id ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
