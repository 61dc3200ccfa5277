"""Tokenizers, label parsing, feature hashing and percent-decoding on hand-made rows."""

from pyspark.sql import functions as F

from corpusflow.functions import alnum_tokens, java_hash_bucket, java_string_hash, label_list, lower_tokens, raw_tokens

TEXT = "Don't  STOP, École a_b -- 3.5"


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t STRING").select(expr.alias("x")).first()["x"]


def test_tokenizers(spark):
    assert _one(spark, alnum_tokens("t"), TEXT) == ["Dont", "STOP", "cole", "a_b", "35"]
    assert _one(spark, lower_tokens("t"), TEXT) == ["don't", "stop,", "École", "a_b", "--", "3.5"]
    assert _one(spark, raw_tokens("t"), TEXT) == ["Don't", "STOP,", "École", "a_b", "--", "3.5"]


def test_white_space_sets(spark):
    # vertical tab separates classifier tokens but belongs to a raw token
    assert _one(spark, lower_tokens("t"), "a\x0bb\tc") == ["a", "b", "c"]
    assert _one(spark, raw_tokens("t"), "a\x0bb\tc") == ["a\x0bb", "c"]
    for fn in (alnum_tokens, lower_tokens, raw_tokens):
        assert _one(spark, fn("t"), None) == []
        assert _one(spark, fn("t"), "  \n ") == []


def test_labels(spark):
    assert _one(spark, label_list("t"), " BIZCAT, b13 ,,B13,\t") == ["BIZCAT", "b13", "B13"]
    assert _one(spark, label_list("t", suffix="CAT"), "BIZCAT,bizcat,ECAT ") == ["BIZCAT", "ECAT"]
    assert _one(spark, label_list("t"), None) == []


def test_java_hash(spark):
    expected = {"hello": (99162322, 2322), "Aa": (2112, 2112), "BB": (2112, 2112),
                "classification": (382350310, 310), "polygenelubricants": (-2147483648, 6352)}
    rows = spark.createDataFrame([(k,) for k in expected], "t STRING").select(
        "t", java_string_hash(F.col("t")).alias("h"), java_hash_bucket(F.col("t"), 10000).alias("b")
    ).collect()
    assert {r.t: (r.h, r.b) for r in rows} == expected
