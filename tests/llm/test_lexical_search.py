"""Ranked documents equal those of a plain loop over all items and documents."""

import math
import random
import re
from collections import Counter

import pytest

from corpusflow.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or "")]


def plain_search(docs, items, k):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n_docs, n_words = len(counts), sum(n for _, _, n in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    found = []
    for item in {i for i, _ in items}:
        terms = {t for i, body in items if i == item for t in _terms(body)}
        scores = []
        for i, c, n in counts:
            m = 10 + 90 * n * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms if t in c)
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        found += [(item, r + 1, s[3], -s[0]) for r, s in enumerate(sorted(scores)[:k])]
    return sorted(found, key=str)


@pytest.mark.parametrize("block_entries", [10**6, 7])
def test_equals_plain_search(spark, block_entries):
    draw = random.Random(3)
    words = [f"w{k}" for k in range(40)] + ["Été", "x1", "Q"]
    docs = [(k, " ".join(draw.choice(words[: draw.randrange(1, 43)]) for _ in range(draw.randrange(0, 30)))) for k in range(300)]
    # Made-up odd rows: no text, repeated rows, equal scores, a null id, a very long text.
    docs += [(300, None), (301, "..."), (5, docs[5][1]), (5, docs[5][1]), (None, docs[7][1]), (302, "w1 Q-x1 " * 20000), (303, "été")]
    items = [(k, " ".join(draw.sample(words, 6))) for k in range(12)]
    items += [(20, None), (21, "!"), (22, "unseen"), (3, "x1"), (None, "w3, w3"), (23, "ÉTÉ été")]
    # columns named as those of the result must not clash
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score int, item_id int").repartition(5)
    wanted = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    got = rank_documents(table, wanted, k=4, block_entries=block_entries).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_search(docs, items, 4)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a")], "item_id string, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert [r["item_id"] for r in rank_documents(docs, items).collect()] == ["i"]
