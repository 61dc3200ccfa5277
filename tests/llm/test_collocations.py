"""Collocations equal those counted phrase by phrase in plain loops."""

import random
import re
from collections import Counter

from corpusflow.llm.collocations import collocations


def plain_collocations(rows, min_count, top, carried=50):
    count, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                count.update((lang, *words[k : k + size]) for k in range(len(words) - size + 1))
    often = {p: a for p, a in count.items() if len(p) > 2 and a >= min_count}
    inside = set()
    for p, a in often.items():
        if len(p) == 4:
            inside |= {q for q in (p[:3], (p[0], *p[2:])) if 100 * a >= carried * count[q]}
    found = {}
    for p, a in often.items():
        if p not in inside:
            cuts = [(count[p[: k + 1]], count[(p[0], *p[k + 1 :])], k) for k in range(1, len(p) - 1)]
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for l, r, k in cuts)
            found.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), l, r))
    return sorted((lang, i + 1, p.decode(), -a, l, r, total[lang], -s)
                  for lang, own in found.items() for i, (s, a, p, l, r) in enumerate(sorted(own)[:top]))


def test_equals_plain_counts(spark):
    draw = random.Random(6)
    words = ["a", "B", "c", "dé", "É", "f-g", "\x00", "\x85", "h", "i"]
    rows = []
    for k in range(400):  # made-up texts with repeated passages, odd separators and missing values
        own = [draw.choice(words[: draw.randrange(2, 11)]) + draw.choice([" ", " ", " ", "\t ", ". ", "\n", ",", "\x0b", " \r"]) for _ in range(draw.randrange(0, 40))]
        rows.append(("".join(own) + draw.choice(["", "set in stone", "x Set in stone"]), draw.choice(["en", "de", None, ""])))
    rows += [(None, "en"), ("", None), ("...", "fr"), ("tick tock " * 50000, "long"), ("a a a a a a a a a a a a a a", "same")]
    docs = spark.createDataFrame([(t, l, 1, "x") for t, l in rows], "text string, lang string, n int, w1 string").repartition(7)
    for min_count, top in ((10, 2000), (3, 5)):
        got = sorted(tuple(r) for r in collocations(docs, min_count, top).collect())
        assert got == plain_collocations(rows, min_count, top)
    assert collocations(docs.limit(0)).count() == 0


def test_products_beyond_64_bits(spark):
    # one pair that occurs 5 million times: 10**6 * a * a needs 65 bits
    docs = spark.range(50).selectExpr("repeat('tick tock. ', 100000) AS text", "'en' AS lang")
    [row] = collocations(docs).collect()
    assert (row["phrase"], row["a"], row["l"], row["r"], row["n"], row["score"]) == ("tick tock", 5_000_000, 5_000_000, 5_000_000, 10_000_000, 10**6)
