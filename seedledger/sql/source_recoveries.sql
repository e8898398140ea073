WITH probes AS (
  SELECT DISTINCT probe_id, source, checked_at, error_class IS NOT NULL OR status IS NULL OR status >= 400 AS down
  FROM probe_log WHERE method = 'recovery_probe'),
runs AS (
  SELECT *, count_if(NOT down) OVER w AS run, min(CASE WHEN NOT down THEN checked_at END) OVER (
    PARTITION BY source ORDER BY checked_at, probe_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_up
  FROM probes WINDOW w AS (PARTITION BY source ORDER BY checked_at, probe_id))
SELECT source, arg_min(probe_id, (checked_at, probe_id)) AS first_probe_id, min(checked_at) AS down_since,
       count(*) AS n_probes, min(next_up) AS recovered_at
FROM runs WHERE down GROUP BY source, run
