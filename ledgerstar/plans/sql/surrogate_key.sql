SELECT AccountID, md5(AccountID) AS customer_key FROM (SELECT DISTINCT AccountID FROM bronze_txn)
