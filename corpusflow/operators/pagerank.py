"""PageRank of every page of a link graph, with restarts spread over all pages.

The walk restarts with probability alpha, stays where it is with half of the rest, and else follows a random link; from
a page without links it moves to any page. Ranks are the only solution of

    rank(v) = alpha/N + (1-alpha) (rank(v)/2 + sum over links (u, v) of rank(u)/d(u)/2 + Z/N/2)

with Z the summed rank of pages without links. Solved for rank(v), a round shrinks what is left to move to little more than
half. Once no rank moves by more than ``tolerance`` times a restart's share, every rank is within that relative error.

Pages get numbers and links are written once, bucketed by their source, so a round shuffles ranks but no links. The
links of a hub are dealt to as many parts as it takes, each of which gets the hub's rank.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from corpusflow.session import materialize, new_run_dir

# Links of one page that are joined to its rank by one task.
PART_LINKS = 100_000


def pagerank(
    edges: DataFrame, pages: DataFrame, alpha: float = 0.3, tolerance: float = 1e-7, max_rounds: int = 500, part_links: int = PART_LINKS
) -> DataFrame:
    """(node, rank) of every page; ranks sum to 1.

    ``edges`` is (src, dst), where a repeated link counts as often as it occurs, and ``pages`` has the column node, which must
    hold every source and target; repeats don't matter. Raises if ``max_rounds`` don't suffice.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "pagerank")
    numbers = materialize(pages.select("node").distinct().withColumn("id", F.monotonically_increasing_id()), "pages")
    n = numbers.count()

    weighted = edges.groupBy("src", "dst").agg(F.count("*").alias("times"))
    for side in ("src", "dst"):
        weighted = weighted.join(numbers.withColumnRenamed("node", side), side).drop(side).withColumnRenamed("id", side)
    weighted = materialize(weighted, "links")
    sources = materialize(weighted.groupBy("src").agg(
        F.sum("times").alias("degree"), F.ceil(F.count("*") / part_links).cast("int").alias("parts")), "sources")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"links_{uuid.uuid4().hex}"
    weighted.join(sources, "src").select(
        "src", F.pmod(F.xxhash64("dst"), F.col("parts")).cast("int").alias("part"), "dst", (F.col("times") / F.col("degree")).alias("share")
    ).repartition(buckets, "src", "part").write.bucketBy(buckets, "src", "part").option("path", os.path.join(folder, "links")).saveAsTable(table)
    try:
        return _iterate(spark.table(table), numbers, sources, n, alpha, tolerance, max_rounds, folder).join(numbers, "id").select("node", "rank")
    finally:
        spark.sql(f"DROP TABLE {table}")  # its entry in the catalog; the files stay in the run's folder


def _iterate(
    links: DataFrame, numbers: DataFrame, sources: DataFrame, n: int, alpha: float, tolerance: float, max_rounds: int, folder: str
) -> DataFrame:
    """(id, rank) once all ranks are within the tolerance, each round written to ``folder``."""
    moves = (1 - alpha) / 2
    ranks = numbers.join(sources, F.col("id") == F.col("src"), "left").select(
        "id", F.coalesce("parts", F.lit(0)).alias("parts"), F.lit(1 / max(1, n)).alias("rank"))
    lost = F.coalesce(F.sum(F.when(F.col("parts") == 0, F.col("rank"))), F.lit(0.0))
    stuck = ranks.agg(lost).first()[0]
    for k in range(max_rounds):
        offered = ranks.where("parts > 0").select(F.col("id").alias("src"), F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), "rank")
        received = links.join(offered, ["src", "part"]).groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("share")).alias("received"))
        moved = F.coalesce("received", F.lit(0.0)) + stuck / max(1, n)
        new = ranks.withColumnRenamed("rank", "before").join(received, "id", "left").select(
            "id", "parts", ((alpha / max(1, n) + moves * moved) / (1 - moves)).alias("rank"), "before")
        seen = Observation(f"round-{uuid.uuid4().hex}")
        path = os.path.join(folder, f"round={k}")
        new.observe(seen, lost.alias("stuck"), F.max(F.abs(F.col("rank") - F.col("before"))).alias("change")).drop("before").write.parquet(path)
        ranks = links.sparkSession.read.schema("id BIGINT, parts INT, rank DOUBLE").parquet(path)
        stuck = seen.get["stuck"]
        if (seen.get["change"] or 0) * n <= tolerance * alpha:
            return ranks.select("id", "rank")
    raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
