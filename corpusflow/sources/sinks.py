"""Text and Parquet sinks: key/value lines, label probabilities, phrases and model tables."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_key_values(df: DataFrame, key: str, value: str, path: str, num_files: int | None = None) -> None:
    """Write ``key<TAB>value`` lines. With ``num_files`` the keys are hash-partitioned into that
    many files (like reducers); otherwise each partition writes its own file, with no shuffle."""
    lines = df.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))
    if num_files:
        lines = lines.repartition(num_files, "value")
    lines.write.mode("overwrite").text(path)


def write_label_probs(probs: DataFrame, path: str, labels: list[str]) -> None:
    """One line per document: ``label<TAB>p`` pairs joined by commas, in the given label order.

    Grouping is per document (bounded by the label count), so no group grows with the data.
    """
    order = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(i))])
    line = (
        probs.groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct(order[F.col("label")].alias("o"), "label", "p"))).alias("ps"))
        .select(
            F.array_join(
                F.transform("ps", lambda s: F.concat(s["label"], F.lit("\t"), s["p"].cast("string"))), ","
            ).alias("value")
        )
    )
    line.write.mode("overwrite").text(path)


def write_phrases(top: DataFrame, path: str) -> None:
    """``w1-w2:score`` lines, best first. The input is a top-k result, so one file is fine."""
    (
        top.orderBy(F.desc("score"), "w1", "w2")
        .select(F.concat(F.col("w1"), F.lit("-"), F.col("w2"), F.lit(":"), F.col("score").cast("string")).alias("value"))
        .coalesce(1)
        .write.mode("overwrite")
        .text(path)
    )


def write_class_probs(probs: DataFrame, path: str, order_col: str = "row_id") -> None:
    """Class probabilities as Parquet, range-partitioned and sorted by the row id."""
    probs.orderBy(order_col).write.mode("overwrite").parquet(path)


def save_model_tables(spark: SparkSession, path: str, tables: dict[str, DataFrame], settings: dict) -> None:
    """Save a model: one Parquet folder per table and a JSON settings row."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(path, name))
    spark.createDataFrame([(json.dumps(settings, sort_keys=True),)], "settings STRING").coalesce(1).write.mode(
        "overwrite"
    ).json(os.path.join(path, "_settings"))


def load_model_tables(spark: SparkSession, path: str, names: list[str]) -> tuple[dict[str, DataFrame], dict]:
    """Load what :func:`save_model_tables` wrote."""
    tables = {n: spark.read.parquet(os.path.join(path, n)) for n in names}
    row = spark.read.json(os.path.join(path, "_settings")).first()
    return tables, json.loads(row["settings"])
