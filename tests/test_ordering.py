import random

from pyspark.sql import functions as F

from ledgerstar.operators.batching import assign_batches
from ledgerstar.operators.ordering import global_ordinal, max_before


def test_global_ordinal_matches_sorting(spark):
    random.seed(7)
    # Made-up keys: one file holds a third of all rows, to check that it is split.
    rows = [("hot.csv" if i % 3 == 0 else f"f{i % 17}.csv", i) for i in range(3000)]
    random.shuffle(rows)
    df = spark.createDataFrame(rows, "file_name string, line_no int").repartition(7)
    got = {(r["file_name"], r["line_no"]): r["ordinal"]
           for r in global_ordinal(df, ["file_name", "line_no"], partitions=6).collect()}
    want = {k: i for i, k in enumerate(sorted(rows))}
    assert got == want


def test_batches_of_fifty(spark):
    df = spark.range(101).select(F.lit("x.csv").alias("file_name"),
                                 F.col("id").cast("int").alias("line_no"))
    sizes = sorted(assign_batches(df, ["file_name", "line_no"]).groupBy("batch_no").count()
                   .collect())
    assert [(r["batch_no"], r["count"]) for r in sizes] == [(1, 50), (2, 50), (3, 1)]


def test_max_before_matches_brute_force(spark):
    random.seed(3)
    values = {b: (None if b % 11 == 0 else random.randint(0, 1000)) for b in range(1, 400)}
    df = spark.createDataFrame(list(values.items()), "b long, v long").repartition(5)
    got = {r["b"]: r["m"] for r in max_before(df, "b", "v", "m", partitions=4).collect()}
    for b in values:
        earlier = [v for k, v in values.items() if k < b and v is not None]
        assert got[b] == (max(earlier) if earlier else None)
