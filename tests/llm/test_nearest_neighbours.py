"""Neighbours found against brute force: exact scores, order, recall, and odd vectors."""

import os

import numpy as np
import pytest

from corpusflow.llm.nearest_neighbours import nearest


def _brute(rows, queries, k=5):
    good = [(i, np.array(v, dtype=np.float64)) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and any(v)]
    ids, x = np.array([i for i, _ in good]), np.array([v for _, v in good])
    size = np.linalg.norm(x, axis=1)
    out = {}
    for q in np.flatnonzero(np.isin(ids, list(queries))):
        score = x @ x[q] / (size * size[q])
        order = [j for j in np.lexsort((ids, -np.round(score, 12))) if j != q][:k]
        out[int(ids[q])] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def _found(df):
    out = {}
    for r in sorted(df.collect()):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_recall(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    want = _brute(rows, {i for i, _ in rows if i % 50 == 0})
    got = _found(nearest(table, "vec_id % 50 = 0"))
    assert got.keys() == want.keys() and all(len(v) == 5 for v in got.values())
    hit = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hit / (5 * len(want)) >= 0.93
    for q, own in got.items():
        exact = dict(_brute(rows, {q}, len(rows))[q])
        assert all(abs(exact[i] - s) < 1e-12 for i, s in own)


@pytest.mark.parametrize("kind", ["float", "double"])
def test_copies_and_odd_vectors(spark, kind, monkeypatch):
    monkeypatch.setattr("corpusflow.llm.nearest_neighbours.QUERIES", 1)
    rows = [(i, [1.0, 2.0]) for i in range(0, 300)] + [
        (300, None), (350, [0.0, 0.0]), (400, [1.0, None]), (450, [float("nan"), 1.0]), (500, [1.0, 0.0]), (501, [1.0, 0.1]), (550, [1.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], f"vec_id long, embedding array<{kind}>, id int")
    got = _found(nearest(table, "vec_id % 50 = 0"))
    assert set(got) == {0, 50, 100, 150, 200, 250, 500}
    assert [i for i, _ in got[0]] == [1, 2, 3, 4, 5] and [i for i, _ in got[100]] == [0, 1, 2, 3, 4]
    assert [i for i, _ in got[500]] == [501, 0, 1, 2, 3]
    assert len(_found(nearest(table.where("vec_id in (0, 1)"), "vec_id = 0"))[0]) == 1
    assert nearest(table.limit(0), "true").count() == 0
