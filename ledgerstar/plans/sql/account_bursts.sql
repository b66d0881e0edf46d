WITH raw AS (
  SELECT AccountID, TransactionID, DeviceID,
         nullif(lower(regexp_replace(Location, '^\s+|\s+$', '', 'g')), '') AS place,
         CASE WHEN regexp_full_match(TransactionDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(TransactionDate, '%m/%d/%Y %H:%M') END AS ts
  FROM bronze_txn WHERE TransactionID IS NOT NULL AND AccountID IS NOT NULL
), gaps AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY AccountID ORDER BY ts) <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS opens
  FROM raw WHERE ts IS NOT NULL
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY AccountID ORDER BY ts RANGE UNBOUNDED PRECEDING) AS burst FROM gaps
)
SELECT AccountID, min(ts) AS burst_start, max(ts) AS burst_end, count(DISTINCT TransactionID) AS transactions,
       count(DISTINCT place) AS locations, count(DISTINCT DeviceID) AS devices
FROM numbered GROUP BY AccountID, burst HAVING count(DISTINCT place) >= 2
