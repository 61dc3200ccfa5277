"""Session helpers: input spreading and written checkpoints."""

import os

from corpusflow.session import checkpoint_root, materialize
from corpusflow.sources.tables import read_table


def test_spread_only_small_split_inputs(spark, data_root):
    big = read_table(spark, os.path.join(data_root, "sf0.1"), "documents")
    assert big.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    uri = read_table(spark, "file://" + os.path.join(data_root, "sf0.1"), "documents")
    assert uri.rdd.getNumPartitions() == big.rdd.getNumPartitions()
    same = read_table(spark, os.path.join(data_root, "sf0.1"), "documents", spread=False)
    assert same.count() == big.count()


def test_materialize_writes_under_checkpoint_root(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    out = materialize(df, "unit")
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in df.collect())
    root = checkpoint_root(spark)
    assert any(name.startswith("unit-") for name in os.listdir(root))
