WITH p AS (
  SELECT DISTINCT coalesce(Channel, 'Unknown') AS Channel, coalesce(MerchantID, 'Unknown') AS MerchantID FROM bronze_txn
)
SELECT md5(Channel || '|' || MerchantID) AS junk_key, count(*) AS pairs FROM p GROUP BY 1 HAVING count(*) >= 2
