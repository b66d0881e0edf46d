WITH runs AS (
  SELECT CAST(timezone('UTC', logical_date) AS DATE) AS run_date, state, try_number FROM scheduled_runs
), days AS (
  SELECT CAST(d AS DATE) AS run_date FROM generate_series((SELECT min(run_date) FROM runs), (SELECT max(run_date) FROM runs), INTERVAL 1 DAY) t(d)
), per AS (
  SELECT run_date, count(*) AS runs, count(*) FILTER (WHERE state = 'success') AS successful_runs, max(try_number) AS max_try
  FROM runs GROUP BY run_date
)
SELECT days.run_date, coalesce(per.runs, 0) AS runs, coalesce(per.successful_runs, 0) AS successful_runs, per.max_try,
       CASE WHEN coalesce(per.runs, 0) = 0 THEN 'missing' WHEN coalesce(per.successful_runs, 0) = 0 THEN 'failed'
            WHEN per.max_try > 1 THEN 'retried' ELSE 'ok' END AS status
FROM days LEFT JOIN per USING (run_date)
