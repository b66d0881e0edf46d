WITH r AS (SELECT DISTINCT batch_no FROM bronze_txn),
l AS (SELECT batch_no, count(*) AS n, max(consumed_at) AS last_consumed_at FROM consumed_batches GROUP BY batch_no)
SELECT coalesce(r.batch_no, l.batch_no) AS batch_no, r.batch_no IS NOT NULL AS in_raw,
       coalesce(l.n, 0) AS times_consumed,
       CASE WHEN r.batch_no IS NOT NULL AND l.n IS NULL THEN 'pending'
            WHEN r.batch_no IS NOT NULL THEN 'consumed_not_archived' ELSE 'archived' END AS status,
       l.last_consumed_at
FROM r FULL OUTER JOIN l ON r.batch_no = l.batch_no
