"""Spelling variants of a member share one key."""

from ledgerstar.operators.conforming import conform_keys


def test_the_most_used_spelling_represents_its_variants(spark):
    dim = spark.createDataFrame([("k1", "Ayr"), ("k2", " AYR\t"), ("k3", "ayr"), ("k4", "Bath"), ("k5", ""), ("k6", " "), ("k7", "ÉPRON"), ("k8", "épron")],
                                "place_key string, place string")
    keys = ["k2", "k2", "k1", "k3", "k4", "k6", "k5", "k8", "k8", "k7", None, "gone"]
    fact = spark.createDataFrame(list(enumerate(keys)), "id int, place_key string")
    once = conform_keys(fact, dim, "place_key", ["place"])
    assert [r[1] for r in sorted(once.collect())] == ["k2", "k2", "k2", "k2", "k4", "k5", "k5", "k8", "k8", "k8", None, "gone"]
    assert sorted(conform_keys(once, dim, "place_key", ["place"]).collect()) == sorted(once.collect())
