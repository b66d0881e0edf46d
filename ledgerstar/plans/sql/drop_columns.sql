SELECT TransactionID, AccountID, TransactionAmount, TransactionDate, TransactionType, TransactionDuration,
       AccountBalance, Channel, Location, MerchantID, CustomerAge, CustomerOccupation, LoginAttempts, batch_no
FROM bronze_txn
