"""Readers for the line formats these jobs also accept: tab-separated text files.

Every reader has an explicit schema, never infers one, and takes ``mode='fail'`` (raise on a
malformed line) or ``mode='drop'`` (skip it). Lines are split with built-in expressions, so
the scan stays in generated code and splits across tasks like any text file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.functions.text import label_list


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


def _check(df: DataFrame, ok: F.Column, mode: str, what: str) -> DataFrame:
    if mode == "drop":
        return df.filter(ok)
    if mode != "fail":
        raise ValueError("mode must be 'fail' or 'drop'")
    bad = df.filter(~ok).limit(1).collect()
    if bad:
        raise ValueError(f"malformed {what} line: {bad[0]['value'][:200]!r}")
    return df


def read_labeled_docs(spark: SparkSession, path: str, has_id: bool = True, mode: str = "fail") -> DataFrame:
    """(doc_id, labels, text) from ``id<TAB>labels<TAB>text`` lines, or ``labels<TAB>text``
    lines with a null id when ``has_id`` is false. Labels are comma-separated; fields after
    the text are ignored."""
    parts = F.split(F.col("value"), "\t")
    need = 3 if has_id else 2
    df = _check(_lines(spark, path).withColumn("_p", parts), F.size("_p") >= need, mode, "document")
    if has_id:
        return df.select(F.col("_p")[0].alias("doc_id"), label_list(F.col("_p")[1]).alias("labels"), F.col("_p")[2].alias("text"))
    return df.select(F.lit(None).cast("string").alias("doc_id"), label_list(F.col("_p")[0]).alias("labels"), F.col("_p")[1].alias("text"))


def read_ngram_counts(spark: SparkSession, path: str, n: int, mode: str = "fail") -> DataFrame:
    """``text<TAB>period<TAB>count`` lines as (word, period, n) for n = 1 or (w1, w2, period, n)
    for n = 2, a bigram being the first two space-separated words of its text."""
    parts = F.split(F.col("value"), "\t")
    words = F.split(parts[0], " ")
    period = F.get(parts, F.lit(1)).try_cast("int")
    count = F.get(parts, F.lit(2)).try_cast("bigint")
    ok = (F.size(parts) == 3) & period.isNotNull() & count.isNotNull()
    if n == 2:
        ok = ok & (F.size(words) >= 2) & (words[0] != "") & (words[1] != "")
    df = _check(_lines(spark, path), ok, mode, "n-gram")
    if n == 1:
        return df.select(parts[0].alias("word"), period.alias("period"), count.alias("n"))
    if n == 2:
        return df.select(words[0].alias("w1"), words[1].alias("w2"), period.alias("period"), count.alias("n"))
    raise ValueError("n must be 1 or 2")


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """(word): each distinct line once."""
    return _lines(spark, path).select(F.col("value").alias("word")).distinct()


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """(src, dst) from ``node<TAB>neighbour<TAB>neighbour...`` lines, one edge per neighbour."""
    parts = F.split(F.col("value"), "\t")
    return (
        _lines(spark, path)
        .filter(F.col("value") != "")
        .select(parts[0].alias("src"), F.explode(F.slice(parts, 2, F.size(parts))).alias("dst"))
    )


def read_entities(spark: SparkSession, paths_by_split: dict[str, str], mode: str = "fail") -> DataFrame:
    """(split, row_id, entity, label) from ``entity<TAB>label`` files, row_id being the line's
    position in its file (from 0).

    Positions are computed without a global window: each task numbers its lines, and a small
    table of per-task counts (tasks x files rows) gives every task its offset in the file.
    """
    frames = []
    for split, path in paths_by_split.items():
        lines = spark.read.text(path).select(
            "value",
            F.input_file_name().alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("mid"),
        )
        frames.append(lines.withColumn("split", F.lit(split)))
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    df = df.persist()
    spans = df.groupBy("split", "file", "block").agg(F.min("mid").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("split", "file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = spans.select("split", "file", "block", "first", F.coalesce(before, F.lit(0)).alias("offset"))
    # Malformed lines are dropped only now, so that every other line keeps its position.
    parts = F.split(F.col("value"), "\t")
    df = _check(df.withColumn("_p", parts), F.size("_p") >= 2, mode, "entity")
    return df.join(offsets, ["split", "file", "block"]).select(
        "split", (F.col("offset") + F.col("mid") - F.col("first")).alias("row_id"),
        F.col("_p")[0].alias("entity"), F.col("_p")[1].alias("label")
    )
