WITH total AS (
  SELECT max(CAST(regexp_extract(file_name, 'bank_batch_([0-9]+)\.json', 1) AS BIGINT)) AS n FROM landing_lines
), runs AS (SELECT CAST(timezone('UTC', logical_date) AS DATE) AS run_date, state FROM scheduled_runs),
days AS (
  SELECT CAST(d AS DATE) AS run_date FROM generate_series(DATE '2026-05-07', (SELECT max(run_date) FROM runs), INTERVAL 1 DAY) t(d)
), b AS (
  SELECT run_date, CAST(date_diff('day', DATE '2026-05-07', run_date) + 1 AS BIGINT) AS batch_no FROM days
)
SELECT run_date, batch_no,
       printf('bank_batch_%04d.json', batch_no) IN (SELECT DISTINCT file_name FROM landing_lines) AS file_exists
FROM b, total
WHERE batch_no <= total.n AND run_date NOT IN (SELECT run_date FROM runs WHERE state = 'success')
