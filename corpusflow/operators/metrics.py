"""Evaluation metrics as DataFrame aggregates over probability and target arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Probabilities are floored before the logarithm, so a zero probability costs a finite loss.
PROB_FLOOR = 1e-300


def argmax_accuracy(df: DataFrame, probs: str = "probs", target: str = "target") -> DataFrame:
    """(hits, total, accuracy): rows whose top class (lowest index on ties) has target > 0."""
    top = F.array_position(F.col(probs), F.array_max(F.col(probs)))
    hit = F.element_at(F.col(target), top.cast("int")) > 0
    return df.agg(F.count_if(hit).cast("bigint").alias("hits"), F.count(F.lit(1)).cast("bigint").alias("total")).select(
        "hits", "total", F.when(F.col("total") > 0, F.col("hits") / F.col("total")).alias("accuracy")
    )


def cross_entropy(df: DataFrame, probs: str = "probs", target: str = "target") -> DataFrame:
    """(loss): mean over rows of -sum(target * ln p)."""
    per_row = F.aggregate(
        F.zip_with(F.col(target), F.col(probs), lambda t, p: t * F.log(F.greatest(p, F.lit(PROB_FLOOR)))),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return df.agg(F.avg(-per_row).alias("loss"))
