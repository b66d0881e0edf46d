WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(TransactionDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(TransactionDate, '%m/%d/%Y %H:%M') END AS ts
  FROM bronze_txn WHERE TransactionID IS NOT NULL AND AccountID IS NOT NULL AND NOT isnan(TransactionAmount)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY TransactionID ORDER BY batch_no DESC, ts DESC, TransactionAmount DESC, AccountID DESC,
           DeviceID DESC NULLS LAST, Location DESC NULLS LAST) AS rn
  FROM timed WHERE ts IS NOT NULL
), txn AS (
  SELECT TransactionID, AccountID, ts, TransactionAmount AS amount, CASE WHEN NOT regexp_full_match(DeviceID, '\s*') THEN DeviceID END AS device,
         nullif(lower(regexp_replace(Location, '^\s+|\s+$', '', 'g')), '') AS place
  FROM ranked WHERE rn = 1
)
SELECT TransactionID, AccountID, ts AS time,
       date_diff('minute', max(ts) OVER earlier, ts) AS minutes_since_last,
       count(*) OVER recent AS transactions_24h, coalesce(sum(amount) OVER recent, 0) AS amount_24h,
       avg(amount) OVER earlier AS mean_amount_before,
       CASE WHEN device IS NOT NULL THEN ts = min(ts) OVER (PARTITION BY AccountID, device) END AS new_device,
       CASE WHEN place IS NOT NULL THEN ts = min(ts) OVER (PARTITION BY AccountID, place) END AS new_location
FROM txn
WINDOW earlier AS (PARTITION BY AccountID ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING),
       recent AS (PARTITION BY AccountID ORDER BY ts RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
