"""State that jobs keep between runs is found again through a URI and from another working directory."""

import os

import pytest
from pyspark.sql import functions as F

from corpusflow.operators import graph
from corpusflow.sources import store
from corpusflow.sources.text_formats import read_entities, read_ngram_counts
from corpusflow.streaming import counters


@pytest.mark.parametrize("form", ["{}", "file://{}"])
def test_json_files(spark, tmp_path, form):
    folder = form.format(tmp_path / "state")
    assert store.names(folder) == [] and store.committed(folder, "v", "m.json") == []
    for k in (2, 10):
        store.write_json(f"{folder}/v={k}/m.json", {"k": k, "ü": [1]})
    store.write_json(f"{folder}/v=10/m.json", {"k": 11})
    assert store.committed(folder, "v", "m.json") == [2, 10]
    assert store.read_json(f"{folder}/v=10/m.json") == {"k": 11}


def test_day_merges_keep_earlier_days(spark, tmp_path, monkeypatch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    news = spark.createDataFrame([("A", "x y", "2025-01-02T03:00:00Z"), ("A", "x", "2025-01-03T23:59:59Z")], "topics string, body string, t string")
    news = news.select("topics", "body", F.to_timestamp("t").alias("received_at"))
    folder = f"file://{tmp_path}/store"
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        for day in ("2025-01-02", "2025-01-03"):
            (tmp_path / day).mkdir()
            monkeypatch.chdir(tmp_path / day)
            assert counters.merge_days(spark, news, folder, [day]) == [day]
        assert counters.merge_days(spark, news, folder) == []
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r["key"]: r["n"] for r in counters.counter_table(spark, folder).collect()}["Y=A,W=x"] == 2


def test_pagerank_resumes(spark, tmp_path):
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c"), ("c", "a")], "src string, dst string")
    seeds = spark.createDataFrame([("a",)], "seed string")
    folder = f"file://{tmp_path}/run"
    graph.personalized_pagerank(edges, seeds, run_dir=folder, stop_after=3)
    assert graph._latest_round(folder) == 3
    before = os.path.getmtime(tmp_path / "run" / "round=0" / "_SUCCESS")
    graph.personalized_pagerank(edges, seeds, run_dir=folder)
    assert os.path.getmtime(tmp_path / "run" / "round=0" / "_SUCCESS") == before


def test_seed_that_is_not_pushed_stays(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "a")], "src string, dst string")
    found = graph.local_communities(edges, spark.createDataFrame([("a",)], "seed string"), epsilon=0.9)
    assert [(r["node"], r["p"]) for r in found.collect()] == [("a", 0.0)]


def test_malformed_lines_are_dropped_alone(spark, tmp_path):
    (tmp_path / "e.txt").write_text("".join("bad\n" if k % 10 == 3 else f"name{k}\tPerson\n" for k in range(200)))
    found = {r["row_id"]: r["entity"] for r in read_entities(spark, {"train": str(tmp_path / "e.txt")}, mode="drop").collect()}
    assert found == {k: f"name{k}" for k in range(200) if k % 10 != 3}
    (tmp_path / "n.txt").write_text("a b\t1980\t3\na c\t1980\tmany\nshort\n")
    assert read_ngram_counts(spark, str(tmp_path / "n.txt"), 2, mode="drop").count() == 1
