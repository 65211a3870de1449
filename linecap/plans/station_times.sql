-- Running, stopped and changeover seconds per line, day and station (DuckDB).
WITH b AS (
  SELECT line_id, time_bucket(INTERVAL 10 SECOND, dt) AS bucket, count(*) AS seconds,
    arg_min_null(front_run, dt) AS front_run, arg_min_null(behind_run, dt) AS behind_run
  FROM ({per_second_grid}) GROUP BY ALL
), s AS (
  SELECT line_id, bucket, seconds, 'front' AS station, front_run AS run FROM b
  UNION ALL SELECT line_id, bucket, seconds, 'behind', behind_run FROM b
), n AS (
  SELECT *, row_number() OVER w AS i, count(*) OVER (PARTITION BY line_id, station, run) AS n
  FROM s WINDOW w AS (PARTITION BY line_id, station, run ORDER BY bucket)
), k AS (
  SELECT *, CASE WHEN run IS NULL THEN 'stopped' WHEN i <= 30 OR i > n - 30 THEN 'changeover' ELSE 'running' END AS kind FROM n
)
SELECT line_id, CAST(bucket AS DATE) AS day,
  coalesce(sum(seconds) FILTER (WHERE station = 'front' AND kind = 'running'), 0) AS front_running_seconds,
  coalesce(sum(seconds) FILTER (WHERE station = 'front' AND kind = 'stopped'), 0) AS front_stopped_seconds,
  coalesce(sum(seconds) FILTER (WHERE station = 'front' AND kind = 'changeover'), 0) AS front_changeover_seconds,
  coalesce(sum(seconds) FILTER (WHERE station = 'behind' AND kind = 'running'), 0) AS behind_running_seconds,
  coalesce(sum(seconds) FILTER (WHERE station = 'behind' AND kind = 'stopped'), 0) AS behind_stopped_seconds,
  coalesce(sum(seconds) FILTER (WHERE station = 'behind' AND kind = 'changeover'), 0) AS behind_changeover_seconds
FROM k GROUP BY ALL
