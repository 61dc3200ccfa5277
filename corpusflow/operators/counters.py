"""Counting operators: raw word counts and the four families of Naive Bayes counters.

Both are one scan, one generator chain and one aggregation, so Spark combines partial counts on
the map side before the shuffle; a very frequent key (``Y=*``, a stop word) is pre-summed per
task. Being a single aggregation, the same plan also runs as a streaming aggregation.

Counter rows are (label, word, n): per label occurrence a row with word ``''`` (one occurrence)
and a row with word ``'*'`` (the row's token count), a row per token occurrence, and per row a
null-label row carrying its number of labels. Neither marker can be a token: tokens are
non-empty runs of A-Z, a-z, 0-9 and _.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.text import raw_tokens

LABEL_MARK = ""
TOTAL_MARK = "*"


def word_count(df: DataFrame, text_col: str = "body") -> DataFrame:
    """(word, n): occurrences of each raw token; nothing is cleaned."""
    return (
        df.select(F.explode(raw_tokens(text_col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def counter_rows(df: DataFrame, labels_col: str = "labels", tokens_col: str = "tokens") -> DataFrame:
    """(label, word, n) increments of every row, built with generators only (no lambdas)."""
    labels = F.col(labels_col)
    with_total = F.when(F.size(labels) > 0, F.concat(labels, F.array(F.lit(None).cast("string")))).otherwise(labels)
    per_label = df.select(
        F.explode(with_total).alias("label"), F.col(tokens_col).alias("tokens"), F.size(labels).cast("bigint").alias("nl")
    )
    words = F.when(F.col("label").isNull(), F.array(F.lit(LABEL_MARK))).otherwise(
        F.concat(F.array(F.lit(LABEL_MARK), F.lit(TOTAL_MARK)), F.col("tokens"))
    )
    exploded = per_label.select("label", F.explode(words).alias("word"), F.size("tokens").alias("nt"), "nl")
    n = (
        F.when(F.col("label").isNull(), F.col("nl"))
        .when(F.col("word") == TOTAL_MARK, F.col("nt"))
        .otherwise(F.lit(1))
        .cast("bigint")
    )
    return exploded.select("label", "word", n.alias("n"))


def counter_totals(df: DataFrame, labels_col: str = "labels", tokens_col: str = "tokens") -> DataFrame:
    """(label, word, n) totals in marker form."""
    return counter_rows(df, labels_col, tokens_col).groupBy("label", "word").agg(F.sum("n").cast("bigint").alias("n"))


def counter_key(label: F.Column, word: F.Column) -> F.Column:
    """Counter names spelt ``Y=*``, ``Y=y``, ``Y=y,W=*`` and ``Y=y,W=w``."""
    return (
        F.when(label.isNull(), F.lit("Y=*"))
        .when(word == LABEL_MARK, F.concat(F.lit("Y="), label))
        .when(word == TOTAL_MARK, F.concat(F.lit("Y="), label, F.lit(",W=*")))
        .otherwise(F.concat(F.lit("Y="), label, F.lit(",W="), word))
    )


def counters_as_keys(totals: DataFrame) -> DataFrame:
    """Turn (label, word, n) totals into (key, n)."""
    return totals.select(counter_key(F.col("label"), F.col("word")).alias("key"), "n")


def nb_counters(df: DataFrame, labels_col: str = "labels", tokens_col: str = "tokens") -> DataFrame:
    """(key, n) Naive Bayes counters of rows holding a label array and a token array."""
    return counters_as_keys(counter_totals(df, labels_col, tokens_col))
