WITH total AS (
  SELECT max(CAST(regexp_extract(file_name, 'bank_batch_([0-9]+)\.json', 1) AS BIGINT)) AS n FROM landing_lines
), files AS (SELECT DISTINCT file_name FROM landing_lines), r AS (
  SELECT run_id, logical_date,
         CAST(date_diff('day', DATE '2026-05-07', CAST(timezone('UTC', logical_date) AS DATE)) + 1 AS BIGINT) AS batch_no
  FROM scheduled_runs
), res AS (
  SELECT r.*, printf('bank_batch_%04d.json', batch_no) AS file_name FROM r, total WHERE batch_no BETWEEN 1 AND total.n
)
SELECT res.run_id, res.batch_no, l.file_name, l.line_no, l.line FROM res JOIN landing_lines l ON l.file_name = res.file_name
