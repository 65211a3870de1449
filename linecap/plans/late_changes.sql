-- Stored batches with seconds that changed after the line's next batch began (DuckDB).
WITH s AS (
  SELECT * FROM batch_reports WHERE behind_start_datetime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY line_id, behind_start_datetime ORDER BY pk DESC) = 1
), b AS (
  SELECT *, lead(behind_start_datetime) OVER (PARTITION BY line_id ORDER BY behind_start_datetime) AS cutoff FROM s
), v AS (
  SELECT b.line_id, b.behind_start_datetime, b.pk, b.cutoff, f.dt, f.ingested_at, t.tag, t.value
  FROM b JOIN sensor_frames f ON f.line_id = b.line_id AND b.cutoff IS NOT NULL AND (
    coalesce(f.dt BETWEEN b.behind_start_datetime AND b.behind_end_datetime, false)
    OR coalesce(f.dt BETWEEN b.front_start_datetime AND b.front_end_datetime, false)),
  LATERAL (SELECT unnest([{names}]) AS tag, unnest([{values}]) AS value) t
), c AS (
  SELECT line_id, behind_start_datetime, pk, cutoff, dt, tag,
    arg_max(value, ingested_at) FILTER (WHERE value IS NOT NULL AND value != 'nan') AS now,
    arg_max(value, ingested_at) FILTER (WHERE value IS NOT NULL AND value != 'nan' AND ingested_at <= cutoff) AS before,
    max(ingested_at) AS last_in
  FROM v GROUP BY ALL
), d AS (
  SELECT line_id, behind_start_datetime, pk, cutoff, dt, max(last_in) AS last_in FROM c
  GROUP BY ALL HAVING bool_or(now IS DISTINCT FROM before)
)
SELECT line_id, behind_start_datetime, pk, cutoff, count(*) AS changed_seconds, max(last_in) AS complete_at FROM d GROUP BY ALL
