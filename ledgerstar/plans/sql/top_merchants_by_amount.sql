WITH m AS (
  SELECT j.MerchantID, sum(f.TransactionAmount) AS amount, count(*) AS transactions
  FROM wh_fact_transactions f JOIN wh_dim_junk j ON j.junk_key = f.junk_key GROUP BY j.MerchantID
)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, MerchantID ASC) AS INTEGER) AS rank,
       MerchantID, amount, transactions
FROM m QUALIFY rank <= 10
