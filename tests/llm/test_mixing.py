"""The mix meets its targets, keeps to whole copies and agrees with itself."""

import pytest
from pyspark.sql import functions as F

from corpusflow.llm.mixing import mix_documents, plan_mix, source_targets


def _water(sizes, weights=(1, 2, 3), most=3):
    """Targets by sharing again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full) or 1
        target = {s: most * sizes[s] if s in full else rest * weight[s] / free for s in names}
        above = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1000, "b": 1, "Z": 7, None: 50, "é": 3}, {"a": 5}, {"a": 0, "b": 9}, {"a": 0},
])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r["source"]: r["target"] for r in source_targets(rows).collect()}
    assert got == pytest.approx(_water(sizes))


def test_mix_meets_targets(spark):
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 97 == 1, None).otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"),
        (F.pmod(F.xxhash64("id"), F.lit(900)) * (1 + (F.col("id") % 50 == 0).cast("int") * 20)).alias("size"))
    rows = rows.union(rows.limit(50))
    plan = plan_mix(rows)
    first = plan.collect()
    assert len(first) == 6050
    assert sorted(map(str, first)) == sorted(map(str, plan_mix(rows.repartition(5)).collect()))
    assert {r["copies"] for r in first} <= {0, 1, 2, 3}
    taken, target = {}, {}
    for r in first:
        taken[r["source"]] = taken.get(r["source"], 0) + r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    for source in target:
        assert abs(taken[source] - target[source]) < 900, source


def test_documents_are_repeated(spark):
    docs = spark.createDataFrame(
        [(1, "a b c", "x", 1), (2, None, "y", 1), (3, "", None, 1), (4, "a " * 50, "y", 2)],
        "doc_id long, text string, source string, copies int")
    out = mix_documents(docs)
    assert out.columns == docs.columns
    assert {r["doc_id"] for r in out.collect()} <= {1, 2, 3, 4}
    assert mix_documents(docs.limit(0)).count() == 0
