"""The daily backtest and the topics' phrases equal plain loops over the documents."""

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from corpusflow.operators import backtest, phrases
from corpusflow.operators.backtest import daily_backtest
from corpusflow.operators.phrases import phrases_by_topic
from corpusflow.plans import newswire
from corpusflow.sources.tables import read_table

WS = re.compile(r"[ \t\n\r\f\x0b]+")


def _labels(topics):
    return [t for t in (x.strip(" \t\n\r\f\x0b") for x in (topics or "").split(",")) if t]


def plain_backtest(rows):
    """{day: (total, hits)} of (day, labels, tokens), a day at a time."""
    days = defaultdict(list)
    for day, labels, tokens in rows:
        if labels:
            days[day].append((labels, tokens))
    prior, count, size, found = Counter(), defaultdict(Counter), Counter(), {}
    for day in sorted(days):
        vocabulary = {w for c in count.values() for w in c}
        hits = 0
        for labels, tokens in days[day]:
            known = Counter(t for t in tokens if t in vocabulary)
            if known:
                scores = {y: math.log(n / sum(prior.values())) + sum(
                    k * math.log((count[y][w] + 1) / (size[y] + len(vocabulary))) for w, k in known.items()) for y, n in prior.items()}
                best = max(scores.values())
                hits += min(y for y, s in scores.items() if s >= best - 1e-6) in labels
        found[day] = len(days[day]), hits
        for labels, tokens in days[day]:
            for y in labels:
                prior[y] += 1
                count[y].update(tokens)
                size[y] += len(tokens)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backtest_equals_days_in_turn(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = read_table(spark, data_dir, "newswire").selectExpr("unix_seconds(received_at)", "topics", "body").collect()
    lower = {c: c + 32 for c in range(65, 91)}
    want = plain_backtest([(dt.date(1970, 1, 1) + dt.timedelta(days=at // 86400), _labels(topics),
                            [t for t in WS.split((body or "").translate(lower)) if t]) for at, topics, body in rows])
    got = {r.day: (r.total, r.hits) for r in newswire.nb_daily_backtest(spark, data_dir).collect()}
    assert got == want


def test_backtest_of_few_documents(spark):
    docs = [(1, ["A"], ["x", "y"]), (1, ["B"], ["z"]), (1, [], ["q"]), (2, ["A"], ["x"]), (2, ["A"], ["q"]), (2, ["A"], []), (4, ["B", "B"], ["z", "z"]), (4, ["C"], ["z"])]
    table = spark.createDataFrame([(dt.date(2024, 1, d), y, t) for d, y, t in docs], "day date, labels array<string>, tokens array<string>")
    got = {r.day.day: (r.total, r.hits, r.accuracy) for r in daily_backtest(table).collect()}
    assert got == {1: (2, 0, 0.0), 2: (3, 1, pytest.approx(1 / 3)), 4: (2, 1, 0.5)}
    assert daily_backtest(table.limit(0)).count() == 0


def test_backtest_in_small_batches(spark, monkeypatch):
    """Days of several batches, and words whose days lie in several Arrow batches, give the same; counts have one row for a word of a batch."""
    docs = [(day, ["A", "B"][: 1 + n % 2] if n % 3 else ["C"], [f"w{(day * n) % 5}", f"w{n % 7}", "all"]) for day in range(1, 9) for n in range(6)]
    table = spark.createDataFrame([(dt.date(2024, 1, d), y, t) for d, y, t in docs], "day date, labels array<string>, tokens array<string>")
    monkeypatch.setattr(backtest, "BATCH_DOCS", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        got = {r.day.day: (r.total, r.hits) for r in daily_backtest(table).collect()}
        counts = backtest._word_counts(backtest._batches(table.withColumn("row", F.monotonically_increasing_id())), ["A", "B", "C"]).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == plain_backtest(docs)
    assert len({(r.day, r.part, r.word) for r in counts}) == len(counts)
    assert sum(sum(r.n) for r in counts) == sum(len(y) * len(t) for _, y, t in docs)


def plain_topic_phrases(docs, stop, k):
    pairs, words, all_pairs, all_words = defaultdict(Counter), defaultdict(Counter), Counter(), Counter()
    for topics, tokens in docs:
        own = [t for t in tokens if t not in stop]
        both = [(a, b) for a, b in zip(tokens, tokens[1:]) if a not in stop and b not in stop]
        all_words.update(own)
        all_pairs.update(both)
        for t in set(topics):
            words[t].update(own)
            pairs[t].update(both)
    found = {}
    for topic, fg in pairs.items():
        b, u, fb, fu = len(all_pairs), len(all_words), sum(fg.values()), sum(words[topic].values())
        bb = sum(all_pairs.values()) - fb
        scores = []
        for (w1, w2), n in fg.items():
            pfg, pbg = (n + 1) / (b + fb), (all_pairs[w1, w2] - n + 1) / (b + bb)
            px, py = (words[topic][w1] + 1) / (u + fu), (all_words[w2] - words[topic][w2] + 1) / (u + fu)
            score = 50 * pfg * math.log(pfg / (px * py)) + 100 * pfg * math.log(pfg / pbg)
            scores.append((-round(score, 12), w1.encode(), w2.encode(), score))
        for rank, (_, w1, w2, score) in enumerate(sorted(scores)[:k], 1):
            found[topic, rank] = w1.decode(), w2.decode(), pytest.approx(score, abs=1e-9)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_topic_phrases_equal_plain_counts(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    stop = {r.word for r in read_table(spark, data_dir, "stopword_list").collect()}
    docs = [(_labels(r.topics), [t for t in (re.sub(r"[^A-Za-z0-9_]", "", p) for p in WS.split(r.body or "")) if t])
            for r in read_table(spark, data_dir, "newswire").collect()]
    got = {(r.topic, r.rank): (r.w1, r.w2, r.score) for r in newswire.news_topic_phrases(spark, data_dir).collect()}
    assert got == plain_topic_phrases(docs, stop, 50)


def test_topic_phrases_of_few_documents(spark):
    docs = [(["a", "a", "b"], ["red", "apple", "the", "pie"]), (["b"], ["red", "wine"]), ([], ["red", "apple"]), (["c"], ["the"]), (["d"], [])]
    table = spark.createDataFrame(docs, "topics array<string>, tokens array<string>")
    stop = spark.createDataFrame([("the",), ("the",)], "word string")
    got = {(r.topic, r.rank): (r.w1, r.w2, r.score) for r in phrases_by_topic(table, stop, 5).collect()}
    assert got == plain_topic_phrases(docs, {"the"}, 5)
    assert phrases_by_topic(table.limit(0), stop).count() == 0


def test_topic_phrases_count_few_documents_in_each_task(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TASK_DOCS", 2)
    docs = [(["a", "b"][: i % 3], ["red", f"apple{i % 7}", "the", "pie"]) for i in range(60)] + [([], []), (["b"], []), (["a"], ["red"])]
    table = spark.createDataFrame(docs, "topics array<string>, tokens array<string>")
    stop = spark.createDataFrame([("the",)], "word string")
    assert ", 32)" in phrases._topic_counts(table, stop)._jdf.queryExecution().executedPlan().toString()  # 63 documents
    got = {(r.topic, r.rank): (r.w1, r.w2, r.score) for r in phrases_by_topic(table, stop, 5).collect()}
    assert got == plain_topic_phrases(docs, {"the"}, 5)
