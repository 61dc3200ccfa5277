"""Toxicity grades: held-out accuracy on the labelled tables, the fit itself, and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from corpusflow.llm.toxicity import fit_cumulative_link, fit_severity, grade_toxicity


def test_fit_recovers_ordered_thresholds():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 3))
    latent = x @ np.array([2.0, -1.0, 0.0]) + rng.logistic(size=4000)
    weights, thresholds = fit_cumulative_link(x, np.digitize(latent, [-1.0, 0.5, 3.0]), 4)
    assert np.allclose(weights, [2, -1, 0], atol=0.2) and np.allclose(thresholds, [-1, 0.5, 3], atol=0.25)


def test_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    labels = docs.select("doc_id", "toxic").where("doc_id % 2 = 0")
    model = fit_severity(docs.drop("toxic"), labels)
    graded = grade_toxicity(docs.where("doc_id % 2 = 1"), model).select("row.toxic", F.col("result.toxic").alias("found"))
    counts = {(r["toxic"], r["found"]): r["count"] for r in graded.groupBy("toxic", "found").count().collect()}
    toxic, clean = counts[1, True] + counts.get((1, False), 0), counts[0, False] + counts.get((0, True), 0)
    assert counts[1, True] / toxic > 0.9
    assert counts.get((0, True), 0) / clean < 0.01


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "x " * 50000, "c"), (3, "x", "c")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(1, 1), (None, 1), (2, None), (9, 0)], "doc_id long, toxic int")
    rows = grade_toxicity(docs, fit_severity(docs, labels)).collect()
    assert len(rows) == 4 and not any(r["result"]["toxic"] for r in rows) and rows[0]["row"]["toxic"] is not None
    assert grade_toxicity(docs.limit(0), fit_severity(docs.limit(0), labels.limit(0))).count() == 0
