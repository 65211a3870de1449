-- The last reading of each tag by the end of each day, found by looking at every earlier reading.
WITH readings AS (
    SELECT line_id, column_name, dt, ingested_at, str_value, num_value, bool_value
    FROM (
        SELECT line_id, dt, ingested_at, unnest([
            {'column_name': 'front_norm_name', 'str_value': front_norm_name, 'num_value': NULL::DOUBLE, 'bool_value': NULL::BOOLEAN},
            {'column_name': 'behind_norm_name', 'str_value': behind_norm_name, 'num_value': NULL, 'bool_value': NULL},
            {'column_name': 'front_zl_op', 'str_value': NULL, 'num_value': front_zl_op, 'bool_value': NULL},
            {'column_name': 'front_zl_mc', 'str_value': NULL, 'num_value': front_zl_mc, 'bool_value': NULL},
            {'column_name': 'front_zk_op', 'str_value': NULL, 'num_value': front_zk_op, 'bool_value': NULL},
            {'column_name': 'front_zk_mc', 'str_value': NULL, 'num_value': front_zk_mc, 'bool_value': NULL},
            {'column_name': 'behind_zk_op', 'str_value': NULL, 'num_value': behind_zk_op, 'bool_value': NULL},
            {'column_name': 'behind_zk_mc', 'str_value': NULL, 'num_value': behind_zk_mc, 'bool_value': NULL},
            {'column_name': 'line_velocity_set', 'str_value': NULL, 'num_value': line_velocity_set, 'bool_value': NULL},
            {'column_name': 'line_velocity_real', 'str_value': NULL, 'num_value': line_velocity_real, 'bool_value': NULL},
            {'column_name': 'top_extruder_velocity', 'str_value': NULL, 'num_value': top_extruder_velocity, 'bool_value': NULL},
            {'column_name': 'control', 'str_value': NULL, 'num_value': NULL, 'bool_value': control},
            {'column_name': 'status', 'str_value': NULL, 'num_value': NULL, 'bool_value': status}
        ], recursive := true)
        FROM sensor_frames
    )
    WHERE str_value IS NOT NULL OR bool_value IS NOT NULL OR (num_value IS NOT NULL AND NOT isnan(num_value))
),
days AS (
    SELECT line_id, unnest(generate_series(min(dt)::DATE, max(dt)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM sensor_frames
    GROUP BY line_id
)
SELECT DISTINCT line_id, day, column_name, dt, str_value, num_value, bool_value
FROM days JOIN readings USING (line_id)
WHERE dt::DATE <= day
QUALIFY row_number() OVER (PARTITION BY line_id, day, column_name ORDER BY dt DESC, ingested_at DESC) = 1
