"""Abstracts with doubtful classes equal those of a plain loop that trains anew for every document id."""

import math
import os
import re
from collections import Counter, defaultdict

import pytest

from corpusflow.operators import label_review
from corpusflow.plans.abstracts import mislabelled_abstracts
from corpusflow.sources.tables import read_table

WS = " \t\n\r\f\x0b"


def plain_review(rows):
    """(doc_id, classes, suggested, gap) of the doubtful ones among (doc_id, classes, body)."""
    lower = {c: c + 32 for c in range(65, 91)}
    parsed = [(i, classes, [y for y in (x.strip(WS) for x in (classes or "").split(",")) if y],
               [t for t in re.split(f"[{WS}]+", (body or "").translate(lower)) if t]) for i, classes, body in rows]
    prior, size, count = Counter(), Counter(), defaultdict(Counter)

    def learn(group, sign):
        for _, _, labels, tokens in group:
            for y in labels:
                prior[y] += sign
                size[y] += sign * len(tokens)
                for t in tokens:
                    count[t][y] += sign

    by_id = defaultdict(list)
    for row in parsed:
        by_id[row[0]].append(row)
    learn(parsed, 1)
    v, found = sum(1 for c in count.values() if any(c.values())), []
    for group in by_id.values():
        words = {t for row in group for t in row[3]}
        before = sum(any(count[t].values()) for t in words)
        learn(group, -1)
        known_words = {t for t in words if any(count[t].values())}
        n_words = v - before + len(known_words)
        for i, classes, labels, tokens in group:
            known = [t for t in tokens if t in known_words]
            if labels and known:
                scores = {y: math.log(n / sum(prior.values())) + sum(math.log((count[t][y] + 1) / (size[y] + n_words)) for t in known)
                          for y, n in prior.items() if n > 0}
                best, given = max(scores.values()), max((scores[y] for y in labels if y in scores), default=None)
                if given is None or given < best - 1e-6:
                    found.append((i, classes, min(y for y, s in scores.items() if s >= best - 1e-6), None if given is None else best - given))
        learn(group, 1)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_equals_training_without_each_document(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = plain_review(read_table(spark, data_dir, "abstracts").select("doc_id", "classes", "body").collect())
    got = [tuple(r) for r in mislabelled_abstracts(spark, data_dir).collect()]
    assert want and sorted(r[:3] for r in got) == sorted(r[:3] for r in want)
    gaps = [sorted((r[0], r[1], -1.0 if r[3] is None else r[3]) for r in rows) for rows in (got, want)]
    assert all(a[2] == pytest.approx(b[2], abs=1e-6) for a, b in zip(*gaps))


def test_small_batches_keep_rows_of_an_id_together(spark, tmp_path, monkeypatch):
    """Batches of about three rows, in which rows of one id are still left out together."""
    rows = [(n % 9, "A" if n % 4 else "B, A", f"x{n % 5} y{n % 3} z{n % 9} Z{n % 2}") for n in range(24)] + [(50, "C", "x1 only"), (50, "C", "only")]
    table = spark.createDataFrame(rows, "doc_id BIGINT, classes STRING, body STRING")
    table.selectExpr("*", "'train' AS split", "TIMESTAMP '2024-01-01' AS received_at").write.parquet(str(tmp_path / "abstracts.parquet"))
    monkeypatch.setattr(label_review, "BATCH_DOCS", 3)
    got, want = [tuple(r) for r in mislabelled_abstracts(spark, str(tmp_path)).collect()], plain_review(rows)
    assert want and sorted(r[:3] for r in got) == sorted(r[:3] for r in want)
