"""Counter tables kept current by Structured Streaming, and a day-by-day batch merge.

Every micro-batch counts its own rows and writes the counts to ``updates/batch_id=<id>``, overwriting that folder
only, so a replayed micro-batch rewrites the same files and a restart neither loses nor repeats a row. The current table is
the sum of all updates. Every ``COMPACT_EVERY`` batches it is written to ``current/version=<batch id>``, and readers take the
latest version and the updates since. Nothing is held between micro-batches, whatever the number of keys.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpusflow.functions.dates import DAY, utc_day
from corpusflow.functions.text import alnum_tokens, label_list
from corpusflow.operators import counters
from corpusflow.sources.store import committed, names, read_json, write_json
from corpusflow.sources.tables import SCHEMAS

# Micro-batches after which the current table is written anew.
COMPACT_EVERY = 20


def _label_counters(docs: DataFrame) -> DataFrame:
    return counters.counter_totals(docs.select(label_list("topics").alias("labels"), alnum_tokens("body").alias("tokens")))


# What a stream counts, by its kind.
COUNTED = {"nb": _label_counters, "words": counters.word_count}


def stream_source(data_dir: str, name: str) -> str:
    """A file-stream path for ``<data_dir>/<name>.parquet`` (a glob, so a single file works too)."""
    return os.path.join(data_dir, f"{name}.{{parquet}}")


def read_news_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    return spark.readStream.schema(SCHEMAS["newswire"]).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def _sink(run_dir: str, count: Callable[[DataFrame], DataFrame], compact_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        count(batch).write.mode("overwrite").parquet(os.path.join(run_dir, "updates", f"batch_id={batch_id}"))
        if batch_id - _compacted(run_dir) >= compact_every:
            latest = latest_rows(batch.sparkSession, run_dir)
            latest.write.mode("overwrite").parquet(os.path.join(run_dir, "current", f"version={batch_id}"))

    return write


def _compacted(run_dir: str) -> int:
    """The last batch that the latest written version of the current table holds; -1 if there is none."""
    return max(committed(os.path.join(run_dir, "current"), "version", "_SUCCESS"), default=-1)


def latest_rows(spark: SparkSession, run_dir: str) -> DataFrame:
    """The total ``n`` of every key, from the last written version and the batches after it."""
    version = _compacted(run_dir)
    updates = os.path.join(run_dir, "updates")
    since = [f"{updates}/batch_id={k}" for k in committed(updates, "batch_id", "_SUCCESS") if k > version]
    rows = spark.read.option("basePath", updates).parquet(*since) if since else None
    if version >= 0:
        whole = spark.read.parquet(os.path.join(run_dir, "current", f"version={version}"))
        if rows is None:
            return whole
        rows = rows.drop("batch_id").unionByName(whole)
    if rows is None:
        raise FileNotFoundError(f"{run_dir} holds no finished micro-batch")
    keys = [c for c in rows.columns if c not in ("n", "batch_id")]
    return rows.groupBy(*keys).agg(F.sum("n").alias("n"))


def start_counter_stream(
    spark: SparkSession,
    source: str,
    run_dir: str,
    kind: str = "nb",
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the Naive Bayes counter stream (``kind='nb'``) or the raw word-count stream."""
    if kind not in COUNTED:
        raise ValueError(kind)
    writer = (
        read_news_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(_sink(run_dir, COUNTED[kind], compact_every))
        .option("checkpointLocation", os.path.join(run_dir, "checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_counters(spark: SparkSession, run_dir: str, kind: str = "nb") -> DataFrame:
    """The counter table as of the last finished micro-batch: per key, its total."""
    latest = latest_rows(spark, run_dir)
    return counters.counters_as_keys(latest) if kind == "nb" else latest


# ---------------------------------------------------------------- day-by-day merge


def _manifest_dir(store: str) -> str:
    return os.path.join(store, "_manifest")


def merged_state(store: str) -> tuple[int, set[str]]:
    """(latest version, days merged so far) from the store's manifest."""
    versions = sorted(int(n.split(".")[0]) for n in names(_manifest_dir(store)) if n.endswith(".json"))
    if not versions:
        return 0, set()
    return versions[-1], set(read_json(os.path.join(_manifest_dir(store), f"{versions[-1]}.json"))["days"])


def _on_days(received: str, days: list[str]) -> F.Column:
    """Whether a timestamp lies on one of the UTC days, as ranges of timestamps that scans can use."""
    numbers = sorted((dt.date.fromisoformat(d) - dt.date(1970, 1, 1)).days for d in days)
    starts = [n for n in numbers if n - 1 not in numbers]
    ends = [n + 1 for n in numbers if n + 1 not in numbers]
    inside = F.lit(False)
    for start, end in zip(starts, ends):
        inside = inside | ((F.col(received) >= F.timestamp_micros(F.lit(start * DAY))) & (F.col(received) < F.timestamp_micros(F.lit(end * DAY))))
    return inside


def counter_table(spark: SparkSession, store: str) -> DataFrame:
    """(key, n) of the store's latest version (empty before the first merge)."""
    version, _ = merged_state(store)
    if version == 0:
        return spark.createDataFrame([], "key STRING, n BIGINT")
    return spark.read.parquet(os.path.join(store, f"version={version}"))


def merge_days(spark: SparkSession, news: DataFrame, store: str, days: list[str] | None = None) -> list[str]:
    """Merge the counters of the given UTC days (default: every day not merged yet) into the store.

    The days' counters are added to the stored table with one full outer join on the key, the
    result is written as a new version, and the manifest -- written last -- records the merged
    days. Days already merged are skipped, so a rerun changes nothing. Returns the days merged.
    """
    version, done = merged_state(store)
    if days is None:
        days = sorted(r["d"] for r in news.where("received_at IS NOT NULL").select(utc_day("received_at").cast("string").alias("d")).distinct().collect())
    todo = sorted(set(days) - done)
    if not todo:
        return []
    rows = news.filter(_on_days("received_at", todo)).select(label_list("topics").alias("labels"), alnum_tokens("body").alias("tokens"))
    delta = counters.nb_counters(rows).withColumnRenamed("n", "dn")
    merged = (
        counter_table(spark, store)
        .join(delta, "key", "full")
        .select("key", (F.coalesce("n", F.lit(0)) + F.coalesce("dn", F.lit(0))).cast("bigint").alias("n"))
    )
    new_version = version + 1
    merged.write.mode("overwrite").parquet(os.path.join(store, f"version={new_version}"))
    write_json(os.path.join(_manifest_dir(store), f"{new_version}.json"), {"version": new_version, "days": sorted(done | set(todo))})
    return todo
