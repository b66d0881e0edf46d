WITH ranked AS (
  SELECT DISTINCT AccountID, CustomerAge, CustomerOccupation, batch_no,
         dense_rank() OVER (PARTITION BY AccountID, batch_no ORDER BY CustomerAge DESC, CustomerOccupation DESC) AS nth
  FROM bronze_txn WHERE AccountID IS NOT NULL AND CustomerAge IS NOT NULL AND CustomerOccupation IS NOT NULL
), compared AS (
  SELECT *, lag(CustomerAge) OVER w AS age_before, lag(CustomerOccupation) OVER w AS occupation_before
  FROM ranked WHERE nth = 1 WINDOW w AS (PARTITION BY AccountID ORDER BY batch_no)
), changed AS (
  SELECT *, lead(batch_no) OVER (PARTITION BY AccountID ORDER BY batch_no) AS to_batch
  FROM compared WHERE age_before IS DISTINCT FROM CustomerAge OR occupation_before IS DISTINCT FROM CustomerOccupation
)
SELECT md5(AccountID) AS customer_key, AccountID, CustomerAge, CustomerOccupation, batch_no AS from_batch, to_batch,
       to_batch IS NULL AS is_current
FROM changed
