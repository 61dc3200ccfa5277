"""Language identification: gradients against finite differences, held-out accuracy, odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from corpusflow.llm.language_id import ByteNetwork, fit_languages, held_out, identify, language_report, padded, words_in


def test_gradients():
    net = ByteNetwork.start(["a", "b", "c"], hidden=3, seed=5)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    codes, length = padded([b"abc", b"a", b"cabca"])
    language = np.array([0, 2, 1])
    _, g = net.gradients(codes, length, language)
    rng = np.random.default_rng(0)
    for name, values in net.p.items():
        for _ in range(6):
            at = tuple(rng.integers(0, s) for s in values.shape) if name[0] != "x" else (97 + rng.integers(0, 3), rng.integers(0, 9))
            before = values[at]
            values[at] = before + 1e-3
            up = net.gradients(codes, length, language)[0]
            values[at] = before - 1e-3
            down = net.gradients(codes, length, language)[0]
            values[at] = before
            assert abs((up - down) / 2e-3 - g[name][at]) < 1e-3, name


def test_long_words_are_read_whole():
    assert b"".join(words_in("x" * 100 + " y")) == b"x" * 100 + b"y"


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lang = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language_report(spark, folder).join(lang, "doc_id").where("held_out")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "a"), (3, "12 !", "a"), (4, "abc abc", "a"), (4, "xyz", "b")],
                                 "doc_id long, text string, lang string")
    rows = {(r["row"]["doc_id"], r["row"]["text"]): r["result"]["lang_pred"] for r in identify(docs, fit_languages(docs)).collect()}
    assert rows == {(1, None): "und", (2, ""): "und", (3, "12 !"): "und", (4, "abc abc"): "a", (4, "xyz"): "b"}
    assert identify(docs.limit(0), fit_languages(docs.limit(0))).count() == 0
    assert docs.select(held_out(F.col("doc_id"))).count() == 5
