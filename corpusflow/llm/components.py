"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (``a``, ``b``).

    Every round each id takes the smallest component among its own and its neighbours', and then that
    component's own component, so that chains halve in length. Rounds are written tables; they end when nothing changes.
    """
    links = links.where("a <> b")
    both = materialize(links.union(links.select("b", "a")).distinct(), "edges")
    state = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")), "component")
    while True:
        offered = both.join(state.select(F.col("id").alias("b"), "component"), "b").select(F.col("a").alias("id"), "component")
        least = state.union(offered).groupBy("id").agg(F.min("component").alias("component"))
        jumped = least.join(state.select(F.col("id").alias("component"), F.col("component").alias("next")), "component", "left")
        new = jumped.select("id", F.least("component", "next").alias("component"))
        new = materialize(new.join(state.select("id", F.col("component").alias("before")), "id"), "component")
        if new.where("component <> before").isEmpty():
            return new.select("id", "component")
        state = new.select("id", "component")
