SELECT TransactionID FROM bronze_txn
