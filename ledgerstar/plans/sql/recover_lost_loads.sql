WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY TransactionID
           ORDER BY batch_no DESC, AccountID DESC NULLS LAST, TransactionAmount DESC NULLS LAST, TransactionDate DESC NULLS LAST, TransactionType DESC NULLS LAST, TransactionDuration DESC NULLS LAST, AccountBalance DESC NULLS LAST, Channel DESC NULLS LAST, Location DESC NULLS LAST, MerchantID DESC NULLS LAST, CustomerAge DESC NULLS LAST, CustomerOccupation DESC NULLS LAST, LoginAttempts DESC NULLS LAST) AS nth
  FROM bronze_txn
  WHERE batch_no IN (SELECT batch_no FROM consumed_batches)
    AND TransactionID NOT IN (SELECT TransactionID FROM wh_fact_transactions WHERE TransactionID IS NOT NULL)
), lost AS (
  SELECT *, CASE WHEN regexp_full_match(TransactionDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(TransactionDate, '%m/%d/%Y %H:%M') END AS ts
  FROM ranked WHERE nth = 1
)
SELECT * FROM wh_fact_transactions
UNION ALL
SELECT TransactionID, md5(AccountID), md5(coalesce(TransactionType, 'Unknown')),
       CAST(year(ts) * 10000 + month(ts) * 100 + day(ts) AS INTEGER), md5(coalesce(Location, 'Unknown')),
       md5(concat_ws('|', coalesce(Channel, 'Unknown'), coalesce(MerchantID, 'Unknown'))),
       CASE WHEN TransactionAmount IS NULL OR isnan(TransactionAmount) THEN 0.0 ELSE TransactionAmount END,
       coalesce(TransactionDuration, 0),
       CASE WHEN AccountBalance IS NULL OR isnan(AccountBalance) THEN 0.0 ELSE AccountBalance END,
       coalesce(LoginAttempts, 0)
FROM lost
