SELECT TransactionID, AccountID, TransactionAmount, TransactionDate, TransactionType, TransactionDuration, AccountBalance, Channel, Location, DeviceID, IPAddress, MerchantID, CustomerAge, CustomerOccupation, LoginAttempts, source, ingested_at, batch_id, batch_no FROM (
  SELECT *, row_number() OVER (PARTITION BY TransactionID ORDER BY batch_no DESC, AccountID DESC NULLS LAST, TransactionAmount DESC NULLS LAST, TransactionDate DESC NULLS LAST, TransactionType DESC NULLS LAST, TransactionDuration DESC NULLS LAST, AccountBalance DESC NULLS LAST, Channel DESC NULLS LAST, Location DESC NULLS LAST, DeviceID DESC NULLS LAST, IPAddress DESC NULLS LAST, MerchantID DESC NULLS LAST, CustomerAge DESC NULLS LAST, CustomerOccupation DESC NULLS LAST, LoginAttempts DESC NULLS LAST, source DESC NULLS LAST, ingested_at DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
  FROM bronze_txn
) WHERE rn = 1
