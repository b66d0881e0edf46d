WITH d AS (
  SELECT batch_no, count(*) AS n FROM (SELECT DISTINCT * FROM bronze_txn) x GROUP BY batch_no
)
SELECT b.batch_no, count(*) AS rows,
       count(*) FILTER (WHERE TransactionID IS NULL AND AccountID IS NULL AND TransactionAmount IS NULL AND TransactionDate IS NULL AND TransactionType IS NULL AND TransactionDuration IS NULL AND AccountBalance IS NULL AND Channel IS NULL AND Location IS NULL AND DeviceID IS NULL AND IPAddress IS NULL AND MerchantID IS NULL AND CustomerAge IS NULL AND CustomerOccupation IS NULL AND LoginAttempts IS NULL AND source IS NULL AND ingested_at IS NULL AND batch_id IS NULL) AS broken_rows,
       count(*) FILTER (WHERE TransactionID IS NULL) AS null_ids,
       count(*) FILTER (WHERE AccountID IS NULL) AS null_accounts,
       count(*) FILTER (WHERE TransactionAmount IS NULL OR isnan(TransactionAmount)) AS null_amounts,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(TransactionDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(TransactionDate, '%m/%d/%Y %H:%M') END) IS NULL) AS bad_dates,
       count(*) - any_value(d.n) AS repeated_rows
FROM bronze_txn b JOIN d USING (batch_no) GROUP BY b.batch_no
