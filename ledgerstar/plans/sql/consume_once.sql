SELECT TransactionID, AccountID, TransactionAmount, TransactionDate, TransactionType, TransactionDuration, AccountBalance, Channel, Location, DeviceID, IPAddress, MerchantID, CustomerAge, CustomerOccupation, LoginAttempts, source, ingested_at, batch_id, batch_no FROM bronze_txn WHERE batch_no NOT IN (SELECT batch_no FROM consumed_batches WHERE batch_no IS NOT NULL)
