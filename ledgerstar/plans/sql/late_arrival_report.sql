WITH r AS (
  SELECT batch_no, CASE WHEN regexp_full_match(TransactionDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(TransactionDate, '%m/%d/%Y %H:%M') END AS t FROM bronze_txn
), b AS (
  SELECT batch_no, max(t) AS tmax FROM r GROUP BY batch_no
), h AS (
  SELECT batch_no, max(tmax) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM b
), j AS (
  SELECT r.batch_no, r.t, epoch(h.high) - epoch(r.t) AS lateness FROM r JOIN h USING (batch_no)
)
SELECT batch_no, count(*) AS rows, count(t) AS dated_rows,
       count(*) FILTER (WHERE lateness > 604800) AS late_rows,
       max(lateness) FILTER (WHERE lateness > 604800) / 86400.0 AS max_lateness_days
FROM j GROUP BY batch_no
