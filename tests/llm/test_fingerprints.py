"""Fingerprints and their groups equal those of a comparison of all pairs."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from corpusflow.llm import fingerprints
from corpusflow.llm.fingerprints import HALVES, VantageTree, near_fingerprints, simhash, simhash_groups


def _simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    grams = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(links, nodes):
    above = {i: i for i in nodes}

    def top(i):
        while above[i] != i:
            i = above[i]
        return i

    for a, b in links:
        a, b = top(a), top(b)
        above[max(a, b)] = min(a, b)
    return {i: top(i) for i in nodes}


def _all_pairs(prints):
    values = np.array(prints, dtype=np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    return [(i, j) for i, j in zip(*np.nonzero(near)) if i < j]


def test_hash_is_the_one_spark_has(spark):
    text = "drei Wörter hier"
    assert spark.range(1).select(F.xxhash64(F.lit(text))).first()[0] == np.uint64(xxhash.xxh64_intdigest(text.encode(), 42)).astype(np.int64)


def test_groups_equal_all_pairs(spark):
    draw = random.Random(4)
    words = [f"w{k}" for k in range(500)]
    rows = [(1, None), (2, ""), (3, "One"), (4, "one"), (5, "one two"), (6, "a b c " * 40000), (7, "\x00 \x85"), (8, " \n")]
    for k in range(60):  # made-up texts with copies in which single words differ
        base = [draw.choice(words) for _ in range(draw.choice([4, 60, 400]))]
        for c in range(draw.randrange(1, 8)):
            own = list(base)
            for _ in range(c // 2):
                own[draw.randrange(len(own))] = draw.choice(words)
            rows.append((100 + 10 * k + c, " ".join(own)))
    rows += [rows[-1], rows[-1]]
    prints = [_simhash(t) for _, t in rows]
    top = _components(_all_pairs(prints), range(len(rows)))
    least = {}
    for k, (i, _) in enumerate(rows):
        least[top[k]] = min(i, least.get(top[k], i))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = sorted(tuple(r) for r in simhash_groups(docs).collect())
    assert got == sorted((i, f"{prints[k]:016x}", least[top[k]]) for k, (i, _) in enumerate(rows))
    assert simhash_groups(docs.limit(0)).count() == 0
    [alone] = simhash_groups(spark.createDataFrame([(None, "text")], "doc_id long, text string")).collect()
    assert alone["component_id"] is None


def _made_up_prints(n, seed):
    """Random fingerprints, and others a few bits away from them, many around a single one."""
    draw = random.Random(seed)
    prints = {draw.getrandbits(64) for _ in range(n)}
    hot = draw.getrandbits(64)
    for base in [*draw.sample(sorted(prints), n // 4), *[hot] * (n // 3)]:
        for _ in range(draw.randrange(1, 7)):
            base ^= 1 << draw.randrange(64)
        prints.add(base)
    return sorted(prints)


def test_no_link_is_lost_across_shards(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "SHARD", 200)
    prints = _made_up_prints(4000, 8)
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    links = near_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    place = {p: k for k, p in enumerate(signed)}
    got = _components([(place[r["a"]], place[r["b"]]) for r in links], range(len(prints)))
    assert got == _components(_all_pairs(prints), range(len(prints)))
    assert len(links) < 8 * len(prints)


def test_neighbours_meet_in_a_leaf_and_others_are_left_out():
    values = np.array(_made_up_prints(20000, 9), dtype=np.uint64)
    tree = VantageTree(values, HALVES[1], 50)
    index, leaf, home = tree.leaves(values, np.ones(len(values), dtype=bool))
    assert np.bincount(index[home], minlength=len(values)).tolist() == [1] * len(values)
    assert len(set(zip(index.tolist(), leaf.tolist()))) == len(index) < 12 * len(values)


def test_text_without_words():
    assert simhash(b"") == simhash(b" \n") == 0
