"""The best rows of every group, where a group may hold any part of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts of one group ranked by separate tasks before the last ranking.
PARTS = 64


def best_rows(rows: DataFrame, group: str, order: list[Column], k: int, spread_by: str) -> DataFrame:
    """The first ``k`` rows of every ``group`` by ``order``, with their ``rank`` from 1.

    The values of ``spread_by`` split each group into ``PARTS``, of which only the first ``k`` rows meet in one task.
    """
    ranked = rows.withColumn("part", F.pmod(F.xxhash64(spread_by), F.lit(PARTS)))
    for keys in ([group, "part"], [group]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return ranked.drop("part")
