WITH l AS (SELECT batch_no, count(*) AS times_consumed FROM consumed_batches GROUP BY batch_no)
SELECT b.batch_no, count(*) AS raw_rows, count(*) FILTER (WHERE TransactionID IS NULL) AS rejected_rows,
       count(DISTINCT TransactionID) AS distinct_ids, coalesce(any_value(l.times_consumed), 0) AS times_consumed
FROM bronze_txn b LEFT JOIN l USING (batch_no) GROUP BY b.batch_no
