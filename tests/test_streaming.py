"""Streams survive restarts and replays; day merges are idempotent and equal the batch result."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from corpusflow.plans import newswire
from corpusflow.sources.tables import read_table
from corpusflow.streaming import counters as sc


def _split_into_files(spark, data_dir, name, out_dir, parts):
    """Write the table as ``parts`` files in arrival order, one folder write per file."""
    df = read_table(spark, data_dir, name, spread=False)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at")))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, f"part{i}"))
    return [os.path.join(out_dir, f"part{i}") for i in range(1, parts + 1)]


def _link(files, src_dir, count):
    os.makedirs(src_dir, exist_ok=True)
    for i, folder in enumerate(files[:count]):
        for f in os.listdir(folder):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(src_dir, f"{i}-{f}")):
                os.symlink(os.path.join(folder, f), os.path.join(src_dir, f"{i}-{f}"))


@pytest.mark.parametrize("kind", ["nb", "words"])
def test_counter_stream_restart_equals_batch(spark, sf_small, tmp_path, kind):
    files = _split_into_files(spark, sf_small, "newswire", str(tmp_path / "parts"), 4)
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    _link(files, src, 2)
    sc.start_counter_stream(spark, src, run, kind).awaitTermination()
    _link(files, src, 4)
    sc.start_counter_stream(spark, src, run, kind).awaitTermination()
    got = {tuple(r)[0]: r.n for r in sc.current_counters(spark, run, kind).collect()}
    batch = newswire.nb_counter_training(spark, sf_small) if kind == "nb" else newswire.word_count(spark, sf_small)
    assert got == {tuple(r)[0]: r.n for r in batch.collect()}
    assert len(os.listdir(os.path.join(run, "updates"))) >= 4


def test_reads_start_at_the_last_compacted_version(spark, sf_small, tmp_path):
    files = _split_into_files(spark, sf_small, "newswire", str(tmp_path / "parts"), 5)
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    _link(files, src, 5)
    sc.start_counter_stream(spark, src, run, "words", compact_every=2).awaitTermination()
    assert sorted(os.listdir(os.path.join(run, "current"))) == ["version=1", "version=3"]
    latest = sc.current_counters(spark, run, "words")
    assert {os.path.basename(os.path.dirname(f)) for f in latest.inputFiles()} == {"version=3", "batch_id=4"}
    assert {r.word: r.n for r in latest.collect()} == {r.word: r.n for r in newswire.word_count(spark, sf_small).collect()}


@pytest.mark.parametrize("kind", ["nb", "words"])
def test_counter_stream_keeps_no_state_between_batches(spark, sf_small, tmp_path, kind):
    run = str(tmp_path / "run")
    sc.start_counter_stream(spark, sc.stream_source(sf_small, "newswire"), run, kind).awaitTermination()
    assert not os.path.exists(os.path.join(run, "checkpoint", "state"))


def test_day_merges(spark, sf_small, tmp_path):
    news = read_table(spark, sf_small, "newswire")
    days = sorted(r.d for r in news.select(F.date_format("received_at", "yyyy-MM-dd").alias("d")).distinct().collect())
    store = str(tmp_path / "store")
    assert sc.merge_days(spark, news, store, days[: len(days) // 2]) == days[: len(days) // 2]
    assert sc.merge_days(spark, news, store, days[:3]) == []
    sc.merge_days(spark, news, store)
    version, merged = sc.merged_state(store)
    assert merged == set(days) and version == 2
    assert sc.merge_days(spark, news, store) == []
    got = {r.key: r.n for r in sc.counter_table(spark, store).collect()}
    assert got == {r.key: r.n for r in newswire.nb_counter_training(spark, sf_small).collect()}
