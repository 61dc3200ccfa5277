"""Logistic-regression jobs over labelled encyclopedia abstracts with hashed token features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.text import label_list, lower_tokens
from corpusflow.operators import linear as lin
from corpusflow.operators.label_review import doubtful_labels
from corpusflow.plans.sql_fragments import labels_sql
from corpusflow.session import materialize, new_run_dir
from corpusflow.sources.sinks import write_label_probs
from corpusflow.sources.tables import read_table

# The seventeen model classes, in the order the models are listed and written.
CLASSES = [
    "Agent", "other", "Organisation", "TimePeriod", "Device", "Activity", "ChemicalSubstance",
    "MeanOfTransportation", "SportsSeason", "Biomolecule", "Work", "CelestialBody", "Event",
    "Person", "Species", "Place", "Location",
]
LR = 0.5
L2 = 0.1
EPOCHS = 20


def _abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "abstracts")


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _abstracts(spark, data_dir).filter(F.col("split") == "train")
    return lin.labelled_rows(df, CLASSES)


def _test_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, buckets) pooled over the test rows sharing a doc_id."""
    df = _abstracts(spark, data_dir).filter(F.col("split") == "test")
    return (
        df.select("doc_id", lin.hash_features(df).alias("buckets"))
        .groupBy("doc_id")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("buckets")))).alias("buckets"))
    )


def hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _abstracts(spark, data_dir)
    return df.select("doc_id", lin.hash_features(df).alias("buckets"))


def one_vs_rest_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _abstracts(spark, data_dir).select("doc_id", label_list("classes").alias("labels"))
    return lin.one_vs_rest_targets(df, CLASSES)


def mislabelled_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abstracts that are probably filed under the wrong class, with a better one, judged by all other abstracts."""
    docs = _abstracts(spark, data_dir).select("doc_id", "classes", label_list("classes").alias("labels"), lower_tokens("body").alias("tokens"))
    return doubtful_labels(docs).select("row.doc_id", "row.classes", "suggested", "gap")


def class_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _abstracts(spark, data_dir).filter(F.col("split") == "train").select(label_list("classes").alias("labels"))
    return lin.class_vocabulary(df)


def logreg_batch_update(spark: SparkSession, data_dir: str) -> DataFrame:
    return lin.batch_update(_train_rows(spark, data_dir), CLASSES, LR)


def sequential_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, bucket, weight) after one lazy-L2 pass over the training rows in arrival order.

    Exact sequential SGD is an ordered fold: the rows, reduced to bucket ids and a class mask,
    stream in (received_at, doc_id) order through one task. It is a check of the parallel trainer on small
    tables, not a job for large ones.
    """
    ordered = _train_rows(spark, data_dir).orderBy("received_at", "doc_id").coalesce(1)
    raw = lin.sequential_pass(ordered, len(CLASSES), LR, L2)
    return lin.weights_table(raw, CLASSES)


def train_weights(spark: SparkSession, data_dir: str, epochs: int = EPOCHS, shards: int | None = None) -> np.ndarray:
    return lin.train_sharded(_train_rows(spark, data_dir), CLASSES, epochs, LR, L2, shards)


def logreg_train_and_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int | None = None
) -> DataFrame:
    """(doc_id, label, p) for every test document and class, from sharded SGD over 20 epochs."""
    w = train_weights(spark, data_dir, EPOCHS, shards)
    probs = materialize(lin.predict(_test_docs(spark, data_dir), w, CLASSES), "class-probabilities")
    write_label_probs(probs, out_dir or new_run_dir(spark, "class-probabilities-lines"), CLASSES)
    return probs


# ---------------------------------------------------------------- reference SQL


_TOKENS = "coalesce(list_filter(regexp_split_to_array(regexp_replace(body, '[^A-Za-z0-9_ \\t\\n\\r\\f\\x0B]', '', 'g'), '[ \\t\\n\\r\\f\\x0B]+'), lambda x: x <> ''), []::VARCHAR[])"


def _bucket_sql(tok: str) -> str:
    h = f"list_reduce(list_transform(string_split({tok}, ''), lambda ch: ord(ch)::BIGINT), lambda a, b: (a * 31 + b) % 4294967296, 0::BIGINT)"
    signed = f"(CASE WHEN {h} >= 2147483648 THEN {h} - 4294967296 ELSE {h} END)"
    return f"((({signed}) % 10000 + 10000) % 10000)::INTEGER"


BUCKETS_SQL = f"list_sort(list_distinct(list_transform({_TOKENS}, lambda t: {_bucket_sql('t')})))"
HASHED_FEATURES_SQL = f"SELECT doc_id, {BUCKETS_SQL} AS buckets FROM abstracts"
_CLASS_LIST = "[" + ", ".join(f"'{c}'" for c in CLASSES) + "]"
ONE_VS_REST_TARGETS_SQL = f"""
SELECT doc_id, label, CASE WHEN list_contains(labels, label) THEN 1 ELSE 0 END AS y
FROM (SELECT doc_id, {labels_sql('classes')} AS labels, unnest({_CLASS_LIST}) AS label FROM abstracts)"""
CLASS_VOCABULARY_SQL = f"""
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_id
FROM (SELECT DISTINCT unnest({labels_sql('classes')}) AS label FROM abstracts WHERE split = 'train')"""
LOGREG_BATCH_UPDATE_SQL = f"""
WITH tr AS (SELECT {labels_sql('classes')} AS labels, {BUCKETS_SQL} AS buckets FROM abstracts WHERE split = 'train'),
m AS (SELECT count(*) AS m FROM tr),
x AS (SELECT unnest(buckets) AS bucket, labels FROM tr),
c AS (SELECT unnest({_CLASS_LIST}) AS label)
SELECT c.label, x.bucket, 0.5 * sum(CASE WHEN list_contains(x.labels, c.label) THEN 0.5 ELSE -0.5 END) / (SELECT m FROM m) AS weight
FROM x CROSS JOIN c GROUP BY c.label, x.bucket"""
