WITH v AS (
  SELECT 'TransactionType' AS column_name, TransactionType AS value FROM bronze_txn
  UNION ALL SELECT 'Channel', Channel FROM bronze_txn
  UNION ALL SELECT 'Location', Location FROM bronze_txn
  UNION ALL SELECT 'MerchantID', MerchantID FROM bronze_txn
  UNION ALL SELECT 'CustomerOccupation', CustomerOccupation FROM bronze_txn
), c AS (
  SELECT column_name, value, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS canonical, count(*) AS rows
  FROM v WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT column_name, value, canonical, rows FROM c
QUALIFY count(*) OVER (PARTITION BY column_name, canonical) >= 2
