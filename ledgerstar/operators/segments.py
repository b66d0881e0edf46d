"""Division of the rows of a table into segments of similar figures by k-means."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.session import stored

STARTS = 10  # runs of k-means; the best one counts
DIGITS = 9  # figures that agree so far are equal, whatever order their means were summed in


def scaled(table: DataFrame, figures: list[str]) -> DataFrame:
    """``table`` with each figure x as sign(x) * ln(1 + |x|), brought to mean 0 and standard
    deviation 1 over all rows, in a column ``_<figure>``. A constant figure becomes 0."""
    logs = table.withColumns({
        f"_{x}": F.round(F.signum(F.col(x)) * F.log1p(F.abs(F.col(x))), DIGITS) for x in figures})
    logs = stored(logs, "figures")
    spread = logs.agg(*[f(f"_{x}").alias(f"{name}_{x}") for x in figures for name, f in (
        ("mean", F.mean), ("std", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()

    def unit(x: str):
        if spread[f"low_{x}"] == spread[f"high_{x}"]:
            return F.lit(0.0)
        return (F.col(f"_{x}") - spread[f"mean_{x}"]) / spread[f"std_{x}"]
    return logs.withColumns({f"_{x}": unit(x) for x in figures})


def best_model(points: DataFrame, k: int, starts: int) -> KMeansModel:
    """The k-means model of the lowest cost over several random starts. ``points`` holds at least ``k``
    distinct ``_features`` and how many rows have each as ``_rows``. A model that leaves a segment
    empty is only taken where all do."""
    models = [KMeans(k=k, seed=seed, maxIter=50, tol=1e-4, initMode="random", featuresCol="_features",
                     weightCol="_rows", predictionCol="_nearest").fit(points) for seed in range(starts)]
    return min(models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost))


def segments(table: DataFrame, figures: list[str], k: int = 5, starts: int = STARTS) -> DataFrame:
    """``table`` with two more columns: ``segment``, from 1 (the largest) to at most ``k``, and
    ``distance``, how far the row's scaled figures lie from the mean of its segment's.

    Figures are compared as ``scaled`` gives them and must not be NULL or NaN. Rows of equal figures
    share a segment, and all ``k`` segments occur where at least ``k`` rows differ. Equal rows are
    counted before k-means runs, so a figure that very many rows share costs one point.
    """
    units = [f"_{x}" for x in figures]
    rows = scaled(table, figures)
    points = stored(rows.groupBy(*units).agg(F.count(F.lit(1)).cast("double").alias("_rows")), "points")
    k = min(k, points.count())
    if k > 1:
        to_vector = VectorAssembler(inputCols=units, outputCol="_features")
        model = best_model(to_vector.transform(points), k, starts)
        found = stored(model.transform(to_vector.transform(rows)).drop("_features"), "segments")
    else:
        found = rows.withColumn("_nearest", F.lit(0))

    # At most k rows: each segment's number by its size, and the mean of its members.
    centres = found.groupBy("_nearest").agg(
        F.count(F.lit(1)).alias("_size"), *[F.mean(u).alias(f"_mean{u}") for u in units]).collect()
    centres.sort(key=lambda c: (-c["_size"], *[c[f"_mean{u}"] for u in units]))

    def of_segment(value) -> F.Column:
        """What ``value(number, centre)`` gives for the row's segment."""
        choice = F.lit(None)
        for number, centre in enumerate(centres, 1):
            choice = F.when(F.col("_nearest") == centre["_nearest"], value(number, centre)).otherwise(choice)
        return choice
    squares = [(F.col(u) - of_segment(lambda _, c: c[f"_mean{u}"])) ** 2 for u in units]
    return found.select(*table.columns, of_segment(lambda n, _: n).cast("int").alias("segment"),
                        F.sqrt(reduce(add, squares)).cast("double").alias("distance"))
