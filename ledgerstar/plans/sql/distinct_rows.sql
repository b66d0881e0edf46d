SELECT DISTINCT Channel, MerchantID FROM bronze_txn
