SELECT count(*) AS rows_before,
       count(DISTINCT TransactionID) + max(CASE WHEN TransactionID IS NULL THEN 1 ELSE 0 END) AS rows_after,
       count(*) - (count(DISTINCT TransactionID) + max(CASE WHEN TransactionID IS NULL THEN 1 ELSE 0 END)) AS duplicates_removed
FROM bronze_txn
