"""Graph operators: edges, degrees, approximate personalised PageRank by push, and the sweep cut.

Personalised PageRank (Andersen, Chung and Lang, 2006) runs in synchronous rounds. With x the
residual r(u) at the start of a round, every u with d(u) > 0 and x / d(u) > epsilon pushes:

    p(u) += alpha x;   r(u) = (1-alpha) x / 2 + receipts;   r(v) += (1-alpha) x / (2 d(u)) per edge (u, v)

Each push moves more than alpha * epsilon * d(u) into p, and p sums to at most 1, so the total
degree of pushed nodes is below 1 / (alpha * epsilon) per seed. That bounds the frontier, the
scored set and their out-edges independently of the graph's size: the frontier is broadcast
against the edge scan and the state stays small. The run's edge table is written once,
partitioned by a hash bucket of the source, so a round reads only the buckets that hold its
frontier. Each round's state is written to the shared checkpoint folder, so a lost executor or
a stopped run resumes from the last round. The operators take an edge table (src, dst); no
node's neighbour list is ever gathered into one row.

Many seeds run at once: every state row carries its seed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.session import new_run_dir
from corpusflow.sources.store import committed, exists, read_json, write_json

STATE_SCHEMA = "seed STRING, node STRING, p DOUBLE, r DOUBLE, d BIGINT"
EDGE_SCHEMA = "src STRING, dst STRING, dst_degree BIGINT, bucket INT"
# p is compared after rounding, so that values equal in exact arithmetic tie and fall back to the node.
RANK_DECIMALS = 12


def adjacency_edges(adjacency: DataFrame) -> DataFrame:
    """(src, dst): one edge per listed neighbour, repeats and self-links kept."""
    return adjacency.select(F.col("node").alias("src"), F.explode("neighbors").alias("dst"))


def node_degrees(adjacency: DataFrame) -> DataFrame:
    """(node, degree): total list length over a node's lines (0 if all are empty)."""
    return adjacency.groupBy("node").agg(F.sum(F.size("neighbors")).cast("bigint").alias("degree"))


def edge_degrees(edges: DataFrame) -> DataFrame:
    """(node, degree): out-edges per source, repeats counted."""
    return edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree"))


def undirected_edges(adjacency: DataFrame) -> DataFrame:
    """(src, dst) of the simple undirected graph: distinct pairs of different pages, both ways."""
    e = adjacency_edges(adjacency).filter(F.col("src") != F.col("dst"))
    return e.union(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def smallest_seeds(adjacency: DataFrame, k: int, exclude_prefix: str = "Portal:") -> DataFrame:
    """(seed): the k smallest nodes (binary order) with a non-empty list, skipping a prefix."""
    return (
        adjacency.filter((F.size("neighbors") > 0) & ~F.col("node").startswith(exclude_prefix))
        .select(F.col("node").alias("seed"))
        .distinct()
        .orderBy("seed")
        .limit(k)
    )


def _bucket(col: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def edges_with_target_degree(edges: DataFrame, buckets: int) -> DataFrame:
    """(src, dst, dst_degree, bucket): every edge with the out-degree of its target (0 if it has
    no out-edge) and the hash bucket of its source.

    Built once per run with one shuffle join; push rounds then never look degrees up.
    """
    degrees = edge_degrees(edges).select(F.col("node").alias("dst"), F.col("degree").alias("dst_degree"))
    return edges.join(degrees, "dst", "left").select(
        "src", "dst", F.coalesce("dst_degree", F.lit(0)).cast("bigint").alias("dst_degree"), _bucket("src", buckets).alias("bucket")
    )


def ppr_push(state: DataFrame, edges: DataFrame, alpha: float, epsilon: float) -> DataFrame:
    """One synchronous push round.

    ``state`` is (seed, node, p, r, d) and ``edges`` is (src, dst, dst_degree); returns the
    state's columns. The frontier is joined to the edges (broadcast if its bytes allow, which adaptive
    execution decides), and one aggregation merges the receipts.
    """
    qualifies = _qualifies(epsilon)
    frontier = state.filter(qualifies).select("seed", F.col("node").alias("src"), F.col("r").alias("x"), F.col("d").alias("xd"))
    receipts = edges.join(frontier, "src").select(
        "seed",
        F.col("dst").alias("node"),
        F.lit(0.0).alias("p"),
        ((1 - alpha) * F.col("x") / (2 * F.col("xd"))).alias("r"),
        F.col("dst_degree").alias("d"),
    )
    kept = state.select(
        "seed",
        "node",
        F.when(qualifies, F.col("p") + alpha * F.col("r")).otherwise(F.col("p")).alias("p"),
        F.when(qualifies, (1 - alpha) * F.col("r") / 2).otherwise(F.col("r")).alias("r"),
        "d",
    )
    return (
        kept.unionByName(receipts)
        .groupBy("seed", "node")
        .agg(F.sum("p").alias("p"), F.sum("r").alias("r"), F.max("d").cast("bigint").alias("d"))
    )


def _qualifies(epsilon: float) -> F.Column:
    return (F.col("d") > 0) & (F.col("r") / F.col("d") > epsilon)


def _frontier_size(state: DataFrame, epsilon: float) -> int:
    return state.filter(_qualifies(epsilon)).count()


def _write_round(state: DataFrame, path: str, epsilon: float, buckets: int) -> tuple[int, list[int]]:
    """Write a round's state; return its frontier size and the edge buckets holding the frontier,
    both observed during the write (at most ``buckets`` values)."""
    obs = Observation(f"frontier-{uuid.uuid4().hex[:8]}")
    q = _qualifies(epsilon)
    state.observe(
        obs,
        F.count_if(q).alias("n"),
        F.collect_set(F.when(q, _bucket("node", buckets))).alias("b"),
    ).write.mode("overwrite").parquet(path)
    got = obs.get
    return int(got["n"] or 0), sorted(got["b"] or [])


def _buckets_of(nodes: DataFrame, buckets: int) -> list[int]:
    """The edge buckets that hold the out-edges of ``nodes``; at most ``buckets`` values."""
    return sorted(r["b"] for r in nodes.select(_bucket("node", buckets).alias("b")).distinct().collect())


def _layout(run_dir: str, alpha: float, buckets: int) -> int:
    """Number of edge buckets of a run: what it was started with, whatever the cluster that resumes it has."""
    path = os.path.join(run_dir, "layout.json")
    if not exists(path):
        write_json(path, {"edge_buckets": buckets, "alpha": alpha})
    stored = read_json(path)
    if stored["alpha"] != alpha:
        raise ValueError(f"the run in {run_dir} has alpha {stored['alpha']}, not {alpha}")
    return stored["edge_buckets"]


def _latest_round(run_dir: str) -> int | None:
    return max(committed(run_dir, "round", "_SUCCESS"), default=None)


def personalized_pagerank(
    edges: DataFrame,
    seeds: DataFrame,
    alpha: float = 0.3,
    epsilon: float = 1e-5,
    max_rounds: int = 1000,
    run_dir: str | None = None,
    stop_after: int | None = None,
    edge_buckets: int | None = None,
) -> DataFrame:
    """(seed, node, p, r, d) after pushing from each seed until no node qualifies.

    ``edges`` is (src, dst) with repeats kept; ``seeds`` is a one-column DataFrame (seed).
    Rounds are written to ``run_dir`` (a fresh folder under the checkpoint root by default); a
    rerun with the same folder resumes at the last finished round. ``stop_after`` ends after
    that many rounds instead of at convergence. Raises if ``max_rounds`` pass without
    convergence, and ValueError for a seed that no edge touches. ``edge_buckets`` sets how finely the edge table is partitioned by source;
    a resumed run keeps its own number.
    """
    spark: SparkSession = edges.sparkSession
    run_dir = run_dir or new_run_dir(spark, "ppr")
    buckets = _layout(run_dir, alpha, edge_buckets or spark.sparkContext.defaultParallelism)
    edges_path = os.path.join(run_dir, "edges")
    if not exists(os.path.join(edges_path, "_SUCCESS")):
        (
            edges_with_target_degree(edges, buckets)
            .hint("rebalance", "bucket")  # adaptive execution splits the bucket of a hub over several tasks
            .write.mode("overwrite")
            .partitionBy("bucket")
            .parquet(edges_path)
        )
    indexed = spark.read.schema(EDGE_SCHEMA).parquet(edges_path)

    start = _latest_round(run_dir)
    if start is None:
        init = seeds.join(edge_degrees(edges).withColumnRenamed("node", "seed"), "seed", "left").select(
            "seed",
            F.col("seed").alias("node"),
            F.lit(0.0).alias("p"),
            F.lit(1.0).alias("r"),
            F.coalesce("degree", F.lit(0)).cast("bigint").alias("d"),
        )
        without_edges = init.where("d = 0").select("node")
        unknown = without_edges.join(edges.select(F.col("dst").alias("node")), "node", "left_anti").first()
        if unknown:
            raise ValueError(f"seed {unknown['node']!r} is not in the graph")
        n, hit = _write_round(init, os.path.join(run_dir, "round=0"), epsilon, buckets)
        start = 0
    state = spark.read.schema(STATE_SCHEMA).parquet(os.path.join(run_dir, f"round={start}"))
    if start > 0:
        n, hit = _frontier_size(state, epsilon), _buckets_of(state.filter(_qualifies(epsilon)), buckets)
    limit = max_rounds if stop_after is None else min(stop_after, max_rounds)
    k = start
    while True:
        if n == 0 or (stop_after is not None and k >= stop_after):
            return state
        if k >= limit:
            raise RuntimeError(f"personalised PageRank did not converge in {max_rounds} rounds")
        k += 1
        path = os.path.join(run_dir, f"round={k}")
        # Partition pruning: only the folders of the frontier's buckets are read this round.
        round_edges = indexed.filter(F.col("bucket").isin(hit)).select("src", "dst", "dst_degree")
        n, hit = _write_round(ppr_push(state, round_edges, alpha, epsilon), path, epsilon, buckets)
        state = spark.read.schema(STATE_SCHEMA).parquet(path)


def scored_edges(run_dir: str, state: DataFrame) -> DataFrame:
    """(src, dst) of a finished run, read only from the buckets that hold scored nodes or seeds."""
    buckets = read_json(os.path.join(run_dir, "layout.json"))["edge_buckets"]
    hit = _buckets_of(state.filter((F.col("p") > 0) | (F.col("node") == F.col("seed"))), buckets)
    edges = state.sparkSession.read.schema(EDGE_SCHEMA).parquet(os.path.join(run_dir, "edges"))
    return edges.filter(F.col("bucket").isin(hit)).select("src", "dst")


def support_edges(edges: DataFrame, state: DataFrame) -> DataFrame:
    """(seed, src, dst): distinct out-edges of every scored node (p > 0), leaving edges included."""
    scored = state.filter(F.col("p") > 0).select("seed", F.col("node").alias("src"))
    return edges.join(scored, "src").select("seed", "src", "dst").distinct()


def sweep_profile(edges: DataFrame, state: DataFrame) -> DataFrame:
    """(seed, rank, node, p, boundary, volume, phi) over each seed's scored nodes.

    The seed is first, then p descending, ties by node. On distinct neighbours the seed starts
    the boundary at its neighbours other than itself with volume 0; each later node adds
    (outside - inside) to the boundary and its inside count to the volume, itself counting
    inside. phi = boundary / volume, null at volume 0. The window runs per seed over the
    scored set, which the push bound keeps small.
    """
    # A seed whose degree kept it from being pushed has no score, but is still its own community.
    scored = state.filter((F.col("p") > 0) | (F.col("node") == F.col("seed"))).select("seed", "node", "p")
    order = Window.partitionBy("seed").orderBy(
        F.when(F.col("node") == F.col("seed"), 0).otherwise(1), F.desc(F.round("p", RANK_DECIMALS)), "node"
    )
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("int"))
    ranks = ranked.select("seed", "node", "rank")
    support = support_edges(edges, state)
    src_rank = ranks.withColumnRenamed("node", "src").withColumnRenamed("rank", "src_rank")
    dst_rank = ranks.withColumnRenamed("node", "dst").withColumnRenamed("rank", "dst_rank")
    e = support.join(src_rank, ["seed", "src"]).join(dst_rank, ["seed", "dst"], "left")
    is_seed = F.col("src") == F.col("seed")
    inside = F.col("dst_rank").isNotNull() & (F.col("dst_rank") <= F.col("src_rank"))
    per_node = e.groupBy("seed", "src").agg(
        F.sum(
            F.when(is_seed, F.when(F.col("dst") != F.col("src"), 1).otherwise(0)).otherwise(
                F.when(inside, -1).otherwise(1)
            )
        ).alias("db"),
        F.sum(F.when(is_seed, 0).otherwise(F.when(inside, 1).otherwise(0))).alias("dv"),
    )
    running = Window.partitionBy("seed").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    prof = (
        ranked.join(per_node.withColumnRenamed("src", "node"), ["seed", "node"], "left")
        .select("seed", "rank", "node", "p", F.coalesce("db", F.lit(0)).alias("db"), F.coalesce("dv", F.lit(0)).alias("dv"))
        .withColumn("boundary", F.sum("db").over(running).cast("bigint"))
        .withColumn("volume", F.sum("dv").over(running).cast("bigint"))
    )
    return prof.select(
        "seed",
        "rank",
        "node",
        "p",
        "boundary",
        "volume",
        F.when(F.col("volume") > 0, F.col("boundary") / F.col("volume")).alias("phi"),
    )


def best_sweep_cut(profile: DataFrame) -> DataFrame:
    """(seed, node, p): the earliest least-phi prefix of each seed; the seed alone if no phi."""
    best = profile.groupBy("seed").agg(
        F.min(F.when(F.col("phi").isNotNull(), F.struct("phi", "rank"))).alias("b")
    ).select("seed", F.coalesce(F.col("b.rank"), F.lit(1)).alias("cut"))
    return profile.join(best, "seed").filter(F.col("rank") <= F.col("cut")).select(
        "seed", "node", "p"
    )


def local_communities(
    edges: DataFrame, seeds: DataFrame, alpha: float = 0.3, epsilon: float = 1e-5, run_dir: str | None = None
) -> DataFrame:
    """(seed, node, p): each seed's low-conductance community, end to end."""
    run_dir = run_dir or new_run_dir(edges.sparkSession, "ppr")
    state = personalized_pagerank(edges, seeds, alpha, epsilon, run_dir=run_dir)
    return best_sweep_cut(sweep_profile(scored_edges(run_dir, state), state))
