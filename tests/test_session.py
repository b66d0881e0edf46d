import os
import time

from pyspark.sql import functions as F

from ledgerstar.session import stored


def shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for top in manager.localDirs() for _, _, names in os.walk(str(top)) for name in names
            if name.startswith("shuffle_")}


def test_stored_step_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    table = stored(counts, "counts")
    deadline = time.time() + 20  # files are removed in the background
    while shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert table.agg(F.sum("count")).first()[0] == 1000
