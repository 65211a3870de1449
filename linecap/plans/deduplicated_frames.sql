-- One row per (line_id, dt) of sensor_frames: every tag the non-null, non-NaN
-- value of the latest-ingested row holding one (DuckDB).
SELECT line_id, dt,
  arg_max(front_norm_name, ingested_at) FILTER (WHERE front_norm_name IS NOT NULL) AS front_norm_name,
  arg_max(front_zl_op, ingested_at) FILTER (WHERE front_zl_op IS NOT NULL AND NOT isnan(front_zl_op)) AS front_zl_op,
  arg_max(front_zl_mc, ingested_at) FILTER (WHERE front_zl_mc IS NOT NULL AND NOT isnan(front_zl_mc)) AS front_zl_mc,
  arg_max(front_zk_op, ingested_at) FILTER (WHERE front_zk_op IS NOT NULL AND NOT isnan(front_zk_op)) AS front_zk_op,
  arg_max(front_zk_mc, ingested_at) FILTER (WHERE front_zk_mc IS NOT NULL AND NOT isnan(front_zk_mc)) AS front_zk_mc,
  arg_max(behind_norm_name, ingested_at) FILTER (WHERE behind_norm_name IS NOT NULL) AS behind_norm_name,
  arg_max(behind_zk_op, ingested_at) FILTER (WHERE behind_zk_op IS NOT NULL AND NOT isnan(behind_zk_op)) AS behind_zk_op,
  arg_max(behind_zk_mc, ingested_at) FILTER (WHERE behind_zk_mc IS NOT NULL AND NOT isnan(behind_zk_mc)) AS behind_zk_mc,
  arg_max(line_velocity_set, ingested_at) FILTER (WHERE line_velocity_set IS NOT NULL AND NOT isnan(line_velocity_set)) AS line_velocity_set,
  arg_max(line_velocity_real, ingested_at) FILTER (WHERE line_velocity_real IS NOT NULL AND NOT isnan(line_velocity_real)) AS line_velocity_real,
  arg_max(top_extruder_velocity, ingested_at) FILTER (WHERE top_extruder_velocity IS NOT NULL AND NOT isnan(top_extruder_velocity)) AS top_extruder_velocity,
  arg_max(control, ingested_at) FILTER (WHERE control IS NOT NULL) AS control,
  arg_max(status, ingested_at) FILTER (WHERE status IS NOT NULL) AS status,
  max(ingested_at) AS ingested_at
FROM sensor_frames GROUP BY line_id, dt
