import math

from pyspark.sql import functions as F

from ledgerstar.plans import published
from ledgerstar.sources.tables import read_table


def test_distinct_accounts_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    est = {r["date_key"]: r["accounts_estimate"]
           for r in published.approx_distinct_accounts_per_day(spark, root).collect()}
    exact = {r["date_key"]: r["n"] for r in read_table(spark, root, "wh_fact_transactions")
             .where("date_key is not null").groupBy("date_key")
             .agg(F.count_distinct("customer_key").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n, (day, n, est[day])


def test_quantiles_within_rank_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r["Channel"]: r for r in published.approx_amount_quantiles_by_channel(spark, root)
           .collect()}
    fact = read_table(spark, root, "wh_fact_transactions")
    junk = read_table(spark, root, "wh_dim_junk")
    amounts = {}
    for r in fact.join(junk, "junk_key").select("Channel", "TransactionAmount").collect():
        amounts.setdefault(r["Channel"], []).append(r["TransactionAmount"])
    assert got.keys() == amounts.keys()
    for channel, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[channel]["rows"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            value = got[channel][col]
            lo = sum(1 for v in values if v < value) + 1
            hi = sum(1 for v in values if v <= value)
            assert value in values
            if n <= 1000:
                assert lo <= target <= hi
            else:
                assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_frequent_accounts_are_exact(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    fact = read_table(spark, root, "wh_fact_transactions")
    n = fact.count()
    counts = {r["customer_key"]: r["count"]
              for r in fact.where("customer_key is not null").groupBy("customer_key").count()
              .collect()}
    got = {r["customer_key"]: r["share"]
           for r in published.frequent_accounts(spark, root).collect()}
    assert set(got) == {k for k, c in counts.items() if c > 0.01 * n}
    for k, share in got.items():
        assert abs(share - counts[k] / n) <= 0.001
