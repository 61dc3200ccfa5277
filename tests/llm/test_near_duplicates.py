"""Near-duplicate components equal those of a brute-force comparison of all sets."""

import os
import random
import re

import numpy as np
import pyarrow as pa

from corpusflow.llm.components import connected_components
from corpusflow.llm.near_duplicates import _features, near_duplicates, shingles, without_near_duplicates


def _set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return frozenset(tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))) if words else frozenset()


def brute_force(rows, width=2):
    """Size and component of each (id, text)."""
    sets = {i: _set(t, width) for i, t in rows}
    above = {i: i for i in sets}

    def top(i):
        while above[i] != i:
            i = above[i]
        return i

    by_set = {}
    for i in sorted(sets):
        by_set.setdefault(sets[i], []).append(i)
    ids = sorted((own[0] for s, own in by_set.items() if s), key=lambda i: len(sets[i]))
    for s, own in by_set.items():
        for i in own if s else ():
            above[i] = own[0]
    for k, i in enumerate(ids):
        for j in ids[k + 1 :]:
            if len(sets[i]) * 100 < 80 * len(sets[j]):
                break
            shared = len(sets[i] & sets[j])
            if 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared):
                a, b = top(i), top(j)
                above[max(a, b)] = min(a, b)
    return {i: (len(s), top(i)) for i, s in sets.items()}


def test_components_of_chains(spark):
    links = [(k, k + 1) for k in range(1, 60)] + [(100, 101), (103, 100), (7, 7)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 1 for k in range(1, 61)}, 100: 100, 101: 100, 103: 100}


def test_tables_equal_brute_force(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    want = brute_force([(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == want


def test_documents_alike_only_in_word_pairs_stay(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    kept, fewer = ({i for i, (_, c) in brute_force(rows, width).items() if i == c} for width in (5, 2))
    assert len(kept) > len(fewer)
    assert {r["doc_id"] for r in without_near_duplicates(docs).collect()} == kept


def test_edited_copies_and_odd_rows(spark):
    rng = random.Random(2)

    def word():
        return "".join(rng.choice("abcdefgh") for _ in range(4))

    base = [word() for _ in range(60)]
    rows = [(1, None), (2, ""), (3, "One"), (4, "one "), (5, "two"), (6, "long " * 30000), (7, "long long")]
    for k in range(400):  # made-up copies, each with some words replaced
        own = list(base)
        for _ in range(rng.randrange(0, 9)):
            own[rng.randrange(60)] = word()
        rows.append((100 + k, " ".join(own)))
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, component long")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    want = brute_force(rows)
    assert got == want
    for width in (2, 5):
        assert {r["doc_id"] for r in without_near_duplicates(docs, width).collect()} == {
            i for i, (_, c) in brute_force(rows, width).items() if i == c}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "one text of its own", "a"), (1, "one text of its own", "a"), (1, "one text of its own", "b"), (2, "another text", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_parities_never_differ_in_more_places_than_the_sets():
    draw = random.Random(5)
    for n in (1, 2, 30, 400, 5000):
        words = [f"w{draw.randrange(3000)}" for _ in range(n)]
        other = [w if draw.random() < 0.9 else "new" for w in words]
        texts = [" ".join(words), " ".join(other)]
        a, b = (np.frombuffer(p, dtype=np.uint8) for p in _features(pa.array(texts))[3])
        x, y = (shingles(t.encode()) for t in texts)
        assert np.bitwise_count(a ^ b).sum() <= len(np.setxor1d(x, y))


def test_no_link_is_lost_among_documents_of_one_template(spark):
    """Made-up documents: a long shared opening, and an own ending. Every twentieth takes a third of the ending before it."""
    draw = random.Random(11)
    opening = [f"t{k}" for k in range(77)]
    rows, want, ending = [], {}, []
    for i in range(8000):
        before, ending = ending, [f"e{draw.randrange(1 << 40)}" for _ in range(12)]
        if i % 20 == 19:
            ending[:4] = before[:4]
        want[i] = i - 1 if i % 20 == 19 else i
        rows.append((i, " ".join(opening + ending)))
    near, far = (_set(rows[19][1], 2), _set(rows[18][1], 2)), (_set(rows[19][1], 2), _set(rows[17][1], 2))
    assert [len(a & b) / len(a | b) >= 0.8 for a, b in (near, far)] == [True, False]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == want
