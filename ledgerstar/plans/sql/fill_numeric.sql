SELECT TransactionID, batch_no,
       CASE WHEN TransactionAmount IS NULL OR isnan(TransactionAmount) THEN 0.0 ELSE TransactionAmount END AS TransactionAmount,
       coalesce(TransactionDuration, 0) AS TransactionDuration,
       CASE WHEN AccountBalance IS NULL OR isnan(AccountBalance) THEN 0.0 ELSE AccountBalance END AS AccountBalance,
       coalesce(CustomerAge, 0) AS CustomerAge, coalesce(LoginAttempts, 0) AS LoginAttempts
FROM bronze_txn
