"""Line dedup: boilerplate lines are those found on many different sites.

Counting sites rather than rows leaves a line alone that one site repeats on all its pages. A
HyperLogLog sketch per line estimates its number of distinct sites in one aggregation; only lines
whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.frames import read
from ledgerstar.operators.joins import apart
from ledgerstar.session import stored

SKETCH_BITS = 10  # a standard error of about 3 %
NEAR = 0.15       # estimates this close to the threshold, or within one site, are checked


def line_spread(lines: DataFrame) -> DataFrame:
    """The lines (line hash) of ``lines`` (line, site, need) found on at least ``need`` distinct
    sites."""
    sites = lines.groupBy("line", "need").agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_estimate(
        F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    margin = F.greatest(F.lit(1.0), NEAR * F.col("need"))
    likely = stored(sites.where((F.col("rows") >= F.col("need")) & (F.col("sites") >= F.col("need") - margin)),
                    "line-sites")
    near = likely.where(F.col("sites") <= F.col("need") + margin).select("line")
    exact = (lines.join(near, "line").groupBy("line", "need", "site").agg(F.lit(1).alias("one"))
             .groupBy("line", "need").agg(F.count("site").alias("sites")))
    return (likely.where(F.col("sites") > F.col("need") + margin).select("line")
            .union(exact.where(F.col("sites") >= F.col("need")).select("line")))


def without_lines(texts: pd.Series, gone: pd.Series) -> pd.Series:
    """Texts without the lines at the given places; null where no places are given."""
    def cut(text: str, places) -> str | None:
        if places is None:
            return None
        drop = set(places)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in drop)
    return pd.Series([cut(*pair) for pair in zip(texts, gone)], dtype=object)


def copied_lines(shared: DataFrame) -> DataFrame:
    """``shared`` lines (line, site, around) with ``copied``: whether the same lines surround a
    line in at least half of its places. It then came along with a longer text that was copied."""
    places = (shared.select("line", "around", "site").distinct()
              .groupBy("line", "around").agg(F.count(F.lit(1)).alias("sites"))
              .groupBy("line").agg((2 * F.max("sites") >= F.sum("sites")).alias("copied")))
    return shared.join(apart(places), "line")


def drop_boilerplate(docs: DataFrame, min_sites: int = 5, min_words: int = 4, short_sites: int = 15,
                     copy_words: int = 50, site: str = "source") -> DataFrame:
    """``docs`` (doc_id, text and the column that names the site) without cross-site boilerplate,
    plus ``n_lines`` and ``n_removed``.

    A line is compared without outer white space. It is shared when ``min_sites`` distinct sites
    have it. A line under ``min_words`` words needs ``short_sites``, and two words of letters, so that
    brackets and single words stay.

    Shared lines go, footers of several lines included. Only a text that many sites print as a whole
    is no boilerplate: if lines with the same surroundings nearly everywhere hold ``copy_words`` words
    or more and outweigh the document's own, they stay, and near-duplicate removal has to settle it.
    A text of nothing but boilerplate stays whole. Every input row is returned once. A null text stays
    null with 0 lines; a null site counts as no site.
    """
    key = F.xxhash64("doc_id", "text")
    cut = F.split("text", "\n")
    filled = F.filter(F.transform(cut, lambda line, i: F.struct(
        i.alias("at"), F.regexp_count(line, F.lit(r"\S+")).alias("n_words"),
        F.xxhash64(F.trim(F.regexp_replace(line, r"^\s+|\s+$", ""))).alias("line"),
        (F.regexp_count(line, F.lit(r"\p{L}{2,}")) >= 2).alias("worded"))),
        lambda line: line["n_words"] > 0)
    hashes = F.col("filled.line")
    # Each line beside the one before it (0 at the start) and the one after it (null at the end).
    beside = F.arrays_zip(F.col("filled").alias("own"), F.concat(F.array(F.lit(0).cast("bigint")), hashes).alias("before"),
                          F.slice(hashes, F.lit(2), F.greatest(F.size(hashes), F.lit(0))).alias("after"))
    need = F.when(F.col("n_words") >= min_words, min_sites).when(F.col("worded"), short_sites)
    lines = stored(docs.select(key.alias("doc"), F.col(site).cast("string").alias("site"), filled.alias("filled"))
                   .select("doc", "site", F.explode(beside).alias("x")).where("x.own is not null")
                   .select("doc", "site", "x.own.*", F.xxhash64("x.before", "x.after").alias("around"))
                   .withColumn("need", need).drop("worded").where("need is not null"), "lines")
    spread = apart(line_spread(lines.select("line", "site", "need")))
    shared = copied_lines(stored(lines.join(spread, "line"), "shared-lines")).dropDuplicates(["doc", "at"])
    of = lambda copied, value: F.when(F.col("copied") == copied, F.col(value))
    found = apart(shared.groupBy("doc").agg(
        F.collect_list(of(False, "at")).alias("moving"), F.collect_list("at").alias("shared"),
        F.sum("n_words").alias("shared_words"), F.coalesce(F.sum(of(True, "n_words")), F.lit(0)).alias("copied_words")))

    # The row is kept apart from the figures, whatever its columns are called.
    rows = docs.select(F.struct("*").alias("row"), key.alias("doc")).join(found, "doc", "left")
    text = F.col("row.text")
    own, copied = F.regexp_count(text, F.lit(r"\S+")) - F.col("shared_words"), F.col("copied_words")
    gone = (F.when((own == 0) & (copied < copy_words), None)
            .when((copied <= own) | (copied < copy_words), F.col("shared"))
            .when(F.size("moving") > 0, F.col("moving")))
    rows = rows.withColumn("gone", gone)
    left = F.pandas_udf(without_lines, "string")(F.when(F.col("gone").isNotNull(), text), F.col("gone"))
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    return rows.select(*((F.when(F.col("gone").isNull(), text).otherwise(left) if c == "text" else F.col(f"row.`{c}`")).alias(c)
                         for c in kept),
                       F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n"))).alias("n_lines"),
                       F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"))


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without lines that many sites share."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs).select("doc_id", "n_lines", "n_removed", "text")
