"""Stream and incremental jobs, run to completion over the news and abstract tables.

Each call uses a fresh folder under the checkpoint root; pass ``run_dir`` (or ``store``) to
resume an earlier run instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusflow.plans.abstracts import CLASSES
from corpusflow.session import new_run_dir
from corpusflow.sources.tables import read_table
from corpusflow.streaming import counters as sc
from corpusflow.streaming import logreg as sl


def stream_nb_counters(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """(key, n): Naive Bayes counters maintained by a stream over the news rows."""
    run_dir = run_dir or new_run_dir(spark, "stream-nb")
    sc.start_counter_stream(spark, sc.stream_source(data_dir, "newswire"), run_dir, "nb").awaitTermination()
    return sc.current_counters(spark, run_dir, "nb")


def stream_word_count(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """(word, n): raw token counts maintained by a stream over the news bodies."""
    run_dir = run_dir or new_run_dir(spark, "stream-words")
    sc.start_counter_stream(spark, sc.stream_source(data_dir, "newswire"), run_dir, "words").awaitTermination()
    return sc.current_counters(spark, run_dir, "words")


def stream_logreg_training(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """(label, bucket, weight): online one-vs-rest weights after the abstracts stream."""
    run_dir = run_dir or new_run_dir(spark, "stream-logreg")
    sl.start_logreg_stream(spark, sc.stream_source(data_dir, "abstracts"), run_dir, CLASSES).awaitTermination()
    return sl.latest_weights(spark, run_dir, CLASSES)


def nb_counters_incremental(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """(key, n): a stored counter table with every not yet merged arrival day merged into it."""
    store = store or new_run_dir(spark, "nb-store")
    sc.merge_days(spark, read_table(spark, data_dir, "newswire"), store)
    return sc.counter_table(spark, store)
