WITH RECURSIVE uses AS (
  SELECT DISTINCT AccountID, DeviceID FROM bronze_txn
  WHERE AccountID IS NOT NULL AND NOT regexp_full_match(DeviceID, '\s*')
), links AS (
  SELECT DISTINCT a.AccountID AS a, b.AccountID AS b FROM uses a JOIN uses b USING (DeviceID)
), reached AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
), grouped AS (
  SELECT a AS AccountID, min(b) AS group_id FROM reached GROUP BY a
), sizes AS (
  SELECT group_id, count(DISTINCT AccountID) AS accounts, count(DISTINCT DeviceID) AS devices
  FROM grouped JOIN uses USING (AccountID) GROUP BY group_id
)
SELECT AccountID, group_id, accounts, devices FROM grouped JOIN sizes USING (group_id)
