"""How well Naive Bayes would have labelled each day's documents, knowing only those of earlier days.

No model is trained per day. The words of each day's documents are counted by label once, in batches of documents, and a
running sum over the days on which a word occurs gives what was known of it the day before. Only these days are needed,
since a document can only ask for words of its own day. Each batch of documents then meets what was known of its own words.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.operators.batch_counts import BATCH_DOCS, dense, lists, positions, sparse, words_by_label
from corpusflow.session import materialize

# Scores this close to the best one tie.
TIE = 1e-6

COUNTS_SCHEMA = "day DATE, part INT, word STRING, label ARRAY<INT>, n ARRAY<BIGINT>"


def _known_before(rows: DataFrame, keys: list[str], *counts: str) -> DataFrame:
    """The ``counts`` summed over the earlier days of each key."""
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select(*keys, "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in counts])


def _batches(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``part``: each day's documents dealt into batches."""
    parts = docs.groupBy("day").agg(F.ceil(F.count("*") / BATCH_DOCS).alias("parts"))
    return docs.join(F.broadcast(parts), "day").withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int")).drop("parts")


def _word_counts(dealt: DataFrame, names: list[str]) -> DataFrame:
    """(day, part, word, label, n): for each word of a batch its occurrences by the number of the label."""

    def count(docs: pa.Table) -> pa.Table:
        words, label, n = words_by_label(docs, pa.array(names, pa.string()))
        day, part = (pa.repeat(docs.column(c)[0], len(words)) for c in ("day", "part"))
        return pa.table({"day": day, "part": part, "word": words, "label": label, "n": n})

    return dealt.select("day", "part", "labels", "tokens").groupBy("day", "part").applyInArrow(count, COUNTS_SCHEMA)


def _earlier_counts(counts: DataFrame, labels: int) -> DataFrame:
    """``counts`` with those of all earlier days in place of the day's own; words not seen before are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The word and day of the last row, all counts of that word so far, and those before that day.
        word, day, total, before = None, None, np.zeros(labels, np.int64), np.zeros(labels, np.int64)
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch])
            words, days = batch.column("word").dictionary_encode().indices.to_numpy(), batch.column("day").cast(pa.int32()).to_numpy()
            sums = np.concatenate([np.zeros((1, labels), np.int64), np.cumsum(dense(table["label"], table["n"], labels), axis=0)])
            new_word = np.concatenate([[True], words[1:] != words[:-1]])
            new_day = new_word | np.concatenate([[True], days[1:] != days[:-1]])
            rows = np.arange(len(batch))
            word_start, day_start = (np.maximum.accumulate(np.where(new, rows, 0)) for new in (new_word, new_day))
            known = sums[day_start] - sums[word_start]
            here = sums[-1] - sums[word_start[-1]]
            if batch.column("word")[0].as_py() == word:
                known[(word_start == 0) & (days == day)] += before
                known[(word_start == 0) & (days != day)] += total
                here = here + total if word_start[-1] == 0 else here
            word, day, total, before = batch.column("word")[-1].as_py(), days[-1], here, known[-1].copy()
            seen = known.any(axis=1)
            row, label = np.nonzero(known[seen])
            kept = batch.filter(pa.array(seen))
            numbers, n = sparse(row, label, known[seen][row, label], len(kept))
            yield pa.RecordBatch.from_arrays([kept.column("day"), kept.column("part"), kept.column("word"), numbers, n], names=["day", "part", "word", "label", "n"])

    return counts.repartition("word").sortWithinPartitions("word", "day").mapInArrow(run, COUNTS_SCHEMA)


def _sums(dealt: DataFrame, known: DataFrame, labels: int) -> DataFrame:
    """(day, labels, m, s): each document's known token occurrences, and by label number its sum of ln(count + 1) over them."""

    def add(docs: pa.Table, counts: pa.Table) -> pa.Table:
        tokens, ends = lists(docs.column("tokens"))
        at = positions(tokens, counts.column("word").combine_chunks())
        logs = np.log1p(dense(counts.column("label"), counts.column("n"), labels))
        found = [at[a:b][at[a:b] >= 0] for a, b in zip(ends[:-1], ends[1:])]
        return pa.table({
            "day": docs.column("day"), "labels": docs.column("labels"), "m": pa.array([len(f) for f in found], pa.int64()),
            "s": pa.array([logs[f].sum(axis=0) for f in found], pa.list_(pa.float64()))})

    return dealt.select("day", "part", "labels", "tokens").groupBy("day", "part").cogroup(known.groupBy("day", "part")).applyInArrow(
        add, "day DATE, labels ARRAY<STRING>, m BIGINT, s ARRAY<DOUBLE>")


def _label_stats(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """(day, known): for each label seen before the day its log prior and its log normaliser, as one array."""
    daily = docs.select("day", F.explode("labels").alias("label"), F.size("tokens").alias("tokens")).groupBy("day", "label").agg(
        F.count("*").alias("docs"), F.sum("tokens").alias("tokens"))
    days = docs.agg(F.array_sort(F.collect_set("day"))).scalar()
    grid = daily.select("label").distinct().select("label", F.explode(days).alias("day"))
    known = _known_before(grid.join(daily, ["label", "day"], "left").na.fill(0), ["label"], "docs", "tokens").where("docs > 0")
    first = counts.groupBy("word").agg(F.min("day").alias("day")).groupBy("day").agg(F.count("*").alias("new"))
    # One row for each day: what all words' first days say of the vocabulary.
    size = _known_before(docs.select("day").distinct().join(first, "day", "left").na.fill(0), [], "new")
    prior = F.log(F.col("docs") / F.sum("docs").over(Window.partitionBy("day")))
    return known.join(size, "day").where("new > 0").select(
        "day", F.struct("label", prior.alias("log_prior"), F.log(F.col("tokens") + F.col("new")).alias("log_norm")).alias("label")
    ).groupBy("day").agg(F.collect_list("label").alias("known"))


def daily_backtest(docs: DataFrame) -> DataFrame:
    """(day, total, hits, accuracy) of every day with labelled documents.

    ``docs`` has ``day``, ``labels`` and ``tokens``, both arrays; each row is a document of its own, and rows without labels
    play no part. Priors and counts come from all earlier days, add-one smoothed; a label counts as often as a
    document lists it. Scores within ``TIE`` of the best tie, and the smallest label wins. A document none of whose
    tokens was seen before has no prediction and is a miss.
    """
    docs = docs.where(F.size("labels") > 0).withColumn("row", F.monotonically_increasing_id())
    docs = materialize(docs.select("row", "day", "labels", "tokens"), "dated-docs")
    # One entry per class.
    names = [r.label for r in docs.select(F.explode("labels").alias("label")).distinct().orderBy("label").collect()]
    dealt = _batches(docs)
    counts = materialize(_word_counts(dealt, names), "daily-counts")
    sums = _sums(dealt, _earlier_counts(counts, len(names)), len(names))

    number = F.array_position(F.array(*[F.lit(n) for n in names]).cast("array<string>"), F.col("label.label")).cast("int") - 1
    stats = _label_stats(docs, counts).select("day", F.explode("known").alias("label")).select("day", F.struct("label.*", number.alias("number")).alias("label"))
    known = stats.groupBy("day").agg(F.collect_list("label").alias("known"))
    scores = F.transform("known", lambda y: F.struct(
        (y["log_prior"] + F.col("s")[y["number"]] - F.col("m") * y["log_norm"]).alias("score"), y["label"].alias("label")))
    best = F.array_max("scores")["score"]
    tied = F.filter("scores", lambda x: x["score"] >= best - TIE)
    predicted = sums.join(F.broadcast(known), "day", "left").withColumn("scores", F.when(F.col("m") > 0, scores)).select(
        "day", "labels", F.array_min(F.transform(tied, lambda x: x["label"])).alias("label"))

    hit = F.coalesce(F.array_contains("labels", F.col("label")), F.lit(False))
    return predicted.groupBy("day").agg(
        F.count("*").alias("total"), F.count_if(hit).alias("hits")).withColumn("accuracy", F.col("hits") / F.col("total"))
