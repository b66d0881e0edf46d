SELECT Channel, MerchantID, md5(concat_ws('|', Channel, MerchantID)) AS junk_key FROM (SELECT DISTINCT Channel, MerchantID FROM bronze_txn)
