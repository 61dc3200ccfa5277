"""Readers for the input tables, each with an explicit schema (no inference, prunable scans)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Schemas of the Parquet inputs, as DDL strings.
SCHEMAS: dict[str, str] = {
    "newswire": "doc_id BIGINT, topics STRING, body STRING, split STRING, received_at TIMESTAMP",
    "abstracts": "doc_id BIGINT, classes STRING, body STRING, split STRING, received_at TIMESTAMP",
    "unigram_counts": "word STRING, decade INT, n BIGINT",
    "bigram_counts": "phrase STRING, decade INT, n BIGINT",
    "stopword_list": "word STRING",
    "adjacency": "node STRING, neighbors ARRAY<STRING>",
    "careers": "person_id BIGINT, positions ARRAY<STRUCT<role: STRING, org: STRING>>",
    "pair_requests": "item1 STRING, item2 STRING",
    "entity_names": "row_id BIGINT, split STRING, entity STRING, label STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    A file written as one large row group scans as a single task, which would leave the
    tokenizers and map-side aggregations on one core. With ``spread`` such an input is
    redistributed to the session's parallelism; inputs that already scan as enough splits
    (any large table) are returned as scanned, with no shuffle.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    if spread:
        parallelism = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < parallelism:
            df = df.repartition(parallelism)
    return df
