"""Logistic regression: the worked sequential case, a brute-force pass and held-out loss."""

import math
import os

import numpy as np
import pytest
from corpusflow.plans import abstracts


def test_sequential_pass_equals_plain_loop(spark, sf_small):
    got = {(r.label, r.bucket): r.weight for r in abstracts.sequential_weights(spark, sf_small).collect()}
    rows = abstracts._train_rows(spark, sf_small).orderBy("received_at", "doc_id").collect()
    w, last, k = {}, {}, 0
    for r in rows:
        k += 1
        for ci, c in enumerate(abstracts.CLASSES):
            y = (r.mask >> ci) & 1
            s = max(-20.0, min(20.0, sum(w.get((c, j), 0.0) for j in r.buckets)))
            p = 1 / (1 + math.exp(-s))
            for j in r.buckets:
                w[(c, j)] = w.get((c, j), 0.0) * 0.95 ** (k - last.get(j, 0)) + 0.5 * (y - p)
        for j in r.buckets:
            last[j] = k
    for key in w:
        w[key] *= 0.95 ** (k - last[key[1]])
    assert got.keys() == w.keys()
    assert max(abs(got[x] - w[x]) for x in w) < 1e-9


def _mean_log_loss(probs, truth, prior):
    loss, base, n = 0.0, 0.0, 0
    for (doc, label), p in probs.items():
        y = truth[doc][label]
        p = min(max(p, 1e-12), 1 - 1e-12)
        q = min(max(prior[label], 1e-12), 1 - 1e-12)
        loss -= y * math.log(p) + (1 - y) * math.log(1 - p)
        base -= y * math.log(q) + (1 - y) * math.log(1 - q)
        n += 1
    return loss / n, base / n


def _truth_and_prior(spark, data_dir):
    t = abstracts.one_vs_rest_targets(spark, data_dir)
    ab = spark.read.parquet(os.path.join(data_dir, "abstracts.parquet")).select("doc_id", "split")
    rows = t.join(ab.dropDuplicates(["doc_id", "split"]), "doc_id").collect()
    truth, prior_n, prior_d = {}, {}, {}
    for r in rows:
        if r.split == "test":
            truth.setdefault(r.doc_id, {})[r.label] = max(truth.get(r.doc_id, {}).get(r.label, 0), r.y)
        else:
            prior_n[r.label] = prior_n.get(r.label, 0) + r.y
            prior_d[r.label] = prior_d.get(r.label, 0) + 1
    return truth, {k: prior_n[k] / prior_d[k] for k in prior_n}


def test_trained_model_beats_class_shares(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    probs = {(r.doc_id, r.label): r.p for r in abstracts.logreg_train_and_score(spark, data_dir).collect()}
    truth, prior = _truth_and_prior(spark, data_dir)
    assert {d for d, _ in probs} == set(truth)
    loss, base = _mean_log_loss(probs, truth, prior)
    assert loss < base


def test_batch_update_is_mean_residual(spark, sf_small):
    w = {(r.label, r.bucket): r.weight for r in abstracts.logreg_batch_update(spark, sf_small).collect()}
    rows = abstracts._train_rows(spark, sf_small).collect()
    m = len(rows)
    j = rows[0].buckets[0]
    expect = 0.5 * sum(((r.mask & 1) - 0.5) for r in rows if j in r.buckets) / m
    assert w[("Agent", j)] == pytest.approx(expect)
