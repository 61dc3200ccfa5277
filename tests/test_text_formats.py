"""Line-format readers round-trip the tables, reject or drop malformed lines, and keep file order."""

import math

import pytest
from pyspark.sql import functions as F

from corpusflow.functions.text import label_list
from corpusflow.operators import graph as g
from corpusflow.operators import metrics
from corpusflow.operators import phrases as ph
from corpusflow.sources import text_formats as tf
from corpusflow.sources.tables import read_table


def _write_lines(df, path):
    df.select(F.col("value")).coalesce(1).write.mode("overwrite").text(path)


def _one_line(s):
    return F.regexp_replace(s, "[\t\n\r]", " ")


def test_labeled_docs_round_trip(spark, sf_odd, tmp_path):
    nw = read_table(spark, sf_odd, "newswire").filter(F.col("body").isNotNull() & F.col("topics").isNotNull())
    lines = nw.select(
        F.concat_ws("\t", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.col("topics"), _one_line(F.col("body"))).alias("value"),
        "doc_id", "topics", _one_line(F.col("body")).alias("text"),
    )
    path = str(tmp_path / "docs")
    _write_lines(lines, path)
    got = sorted((r.doc_id, tuple(r.labels), r.text) for r in tf.read_labeled_docs(spark, path).collect())
    want = sorted(
        ("" if r.doc_id is None else str(r.doc_id), tuple(r.labels), r.text)
        for r in lines.select("doc_id", label_list("topics").alias("labels"), "text").collect()
    )
    assert [(a or "", b, c) for a, b, c in got] == want


def test_malformed_lines(spark, tmp_path):
    path = str(tmp_path / "bad")
    # made-up lines for the test; the second has too few fields
    _write_lines(spark.createDataFrame([("A,B\tx y",), ("just text",)], "value STRING"), path)
    with pytest.raises(ValueError):
        tf.read_labeled_docs(spark, path, has_id=False)
    kept = tf.read_labeled_docs(spark, path, has_id=False, mode="drop").collect()
    assert [(r.doc_id, r.labels, r.text) for r in kept] == [(None, ["A", "B"], "x y")]


def test_ngram_and_stopword_lines(spark, sf_odd, tmp_path):
    big = read_table(spark, sf_odd, "bigram_counts")
    path = str(tmp_path / "bigrams")
    _write_lines(big.filter(F.col("n").isNotNull()).select(F.concat_ws("\t", "phrase", F.col("decade").cast("string"), F.col("n").cast("string")).alias("value")), path)
    got = sorted(tuple(r) for r in tf.read_ngram_counts(spark, path, 2, mode="drop").collect())
    good, _ = ph.split_bigrams(big)
    assert got == sorted(tuple(r) for r in good.collect())
    sw = read_table(spark, sf_odd, "stopword_list")
    spath = str(tmp_path / "stop")
    _write_lines(sw.select(F.col("word").alias("value")), spath)
    assert sorted(r.word for r in tf.read_stopwords(spark, spath).collect()) == sorted(r.word for r in ph.stopword_set(sw).collect())


def test_adjacency_lines(spark, sf_odd, tmp_path):
    adj = read_table(spark, sf_odd, "adjacency")
    path = str(tmp_path / "adj")
    _write_lines(adj.select(F.concat_ws("\t", F.concat(F.array("node"), "neighbors")).alias("value")), path)
    got = sorted(tuple(r) for r in tf.read_adjacency(spark, path).collect())
    assert got == sorted(tuple(r) for r in g.adjacency_edges(adj).collect())


def test_entity_file_order_across_blocks(spark, sf_small, tmp_path):
    ent = read_table(spark, sf_small, "entity_names").filter(F.col("label").isNotNull())
    paths = {}
    for split in ("train", "test"):
        rows = ent.filter(F.col("split") == split).orderBy("row_id")
        p = str(tmp_path / split)
        rows.select(F.concat_ws("\t", _one_line(F.col("entity")), F.col("label")).alias("value")).coalesce(1).write.text(p)
        paths[split] = p
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = tf.read_entities(spark, paths).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    for split in paths:
        want = [(r.entity, r.label) for r in ent.filter(F.col("split") == split).orderBy("row_id").select(_one_line(F.col("entity")).alias("entity"), "label").collect()]
        mine = sorted((r.row_id, r.entity, r.label) for r in got if r.split == split)
        assert [m[0] for m in mine] == list(range(len(want)))
        assert [(m[1], m[2]) for m in mine] == want


def test_metrics(spark):
    df = spark.createDataFrame(
        [([0.7, 0.3], [1, 0]), ([0.5, 0.5], [0, 1]), ([0.2, 0.8], [0, 1])], "probs ARRAY<DOUBLE>, target ARRAY<INT>"
    )
    acc = metrics.argmax_accuracy(df).first()
    assert (acc.hits, acc.total) == (2, 3)
    loss = metrics.cross_entropy(df).first().loss
    assert loss == pytest.approx(-(math.log(0.7) + math.log(0.5) + math.log(0.8)) / 3)


def test_align_counts(spark):
    fg = spark.createDataFrame([("a", "b", 2), ("a", "b", 1), ("c", "d", 4)], "w1 STRING, w2 STRING, n BIGINT")
    bg = spark.createDataFrame([("a", "b", 5), ("e", "f", 1)], "w1 STRING, w2 STRING, n BIGINT")
    got = {(r.w1, r.w2): (r.fg_n, r.bg_n) for r in ph.align_counts(fg, bg).collect()}
    assert got == {("a", "b"): (3, 5), ("c", "d"): (4, 0), ("e", "f"): (0, 1)}
