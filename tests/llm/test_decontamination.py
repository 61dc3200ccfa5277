"""Benchmark passages found by suffix arrays equal a plain scan for every window of every item."""

import random
import re

import pytest

from corpusflow.llm.decontamination import find_passages, without_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def _scan(text, items, window):
    words, hit, found = _words(text), set(), set()
    for item_id, body in items:
        own = _words(body)
        for at in range(max(1, len(own) - window + 1) if own else 0):
            w = own[at : at + window]
            for p in range(len(words) - len(w) + 1):
                if words[p : p + len(w)] == w:
                    hit.update(range(p, p + len(w)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


# Made-up texts: overlaps, ties, a short item, repeated rows, null and empty texts.
ITEMS = [(1, "a b c d e f"), (2, "Zwölf, b c d"), (10, "x y"), (11, "..."), (12, None), (13, "b c d e"), (14, "a a a a a")]
DOCS = [(1, "a b c d e f g"), (2, "q ZWÖLF b-c d! b c d e"), (3, "x, y x y"), (4, None), (5, ""), (6, "x"), (7, "a " * 300),
        (7, "a " * 300), (8, "b c d\ne"), (9, "x a b c"), (10, "ZWÖlf b c d")]


@pytest.mark.parametrize("block_words", [1000, 5])
def test_equals_scan(spark, block_words):
    docs = spark.createDataFrame([(i, t, i) for i, t in DOCS], "doc_id long, text string, result long")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = find_passages(docs, items, window=4, block_words=block_words).collect()
    got = sorted((r["row"]["doc_id"], r["result"]["n_words"], sum(s["stop"] - s["start"] for s in r["result"]["hits"]),
                  r["result"]["items"]) for r in rows)
    assert got == sorted((i, *_scan(t, ITEMS, 4)) for i, t in DOCS)


def test_longest_match_and_removal(spark):
    docs = spark.createDataFrame([(1, "zz a b c d e f g"), (2, "a b c x"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS[:1], "item_id long, text string")
    found = {r["row"]["doc_id"]: r["result"] for r in find_passages(docs, items, window=4).collect()}
    assert (found[1]["longest"], found[1]["longest_at"]) == (6, 1)
    assert (found[2]["longest"], found[2]["longest_at"]) == (0, None)
    assert {r["doc_id"] for r in without_passages(docs, items, window=4).collect()} == {2, 3}


def test_longest_match_among_items_that_share_a_window(spark):
    rng = random.Random(3)
    # Made-up texts of few different words, so that windows stand in many items and go on differently.
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randrange(4, 40))) for _ in range(60)]
    items, docs = list(enumerate(texts[:30])), list(enumerate(texts[30:]))

    def longest(text):
        words = f" {text} ".split()
        runs = (n for n in range(len(words), 3, -1) for at in range(len(words) - n + 1)
                if any(f" {' '.join(words[at : at + n])} " in f" {t} " for _, t in items))
        return next(runs, 0)

    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), window=4)
    assert {r["row"]["doc_id"]: r["result"]["longest"] for r in found.collect()} == {i: longest(t) for i, t in docs}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert without_passages(docs, items).count() == 1
    assert without_passages(docs.limit(0), items).count() == 0
