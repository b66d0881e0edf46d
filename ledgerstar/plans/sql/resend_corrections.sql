SELECT TransactionID, count(*) AS deliveries, count(DISTINCT batch_no) AS batches,
       min(batch_no) AS first_batch, max(batch_no) AS last_batch,
       (count(DISTINCT TransactionAmount) + max(CASE WHEN TransactionAmount IS NULL THEN 1 ELSE 0 END)) > 1 AS amount_changed
FROM bronze_txn WHERE TransactionID IS NOT NULL GROUP BY TransactionID HAVING count(DISTINCT batch_no) >= 2
