SELECT TransactionID, batch_no, coalesce(TransactionType, 'Unknown') AS TransactionType,
       coalesce(Channel, 'Unknown') AS Channel, coalesce(Location, 'Unknown') AS Location,
       coalesce(MerchantID, 'Unknown') AS MerchantID, coalesce(CustomerOccupation, 'Unknown') AS CustomerOccupation
FROM bronze_txn
