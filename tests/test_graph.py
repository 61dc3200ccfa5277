"""Push rounds, sweep and communities on small hand-made graphs, and bounds on real tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusflow.operators import graph as g
from corpusflow.operators.pagerank import pagerank
from corpusflow.plans import links
from corpusflow.sources.tables import read_table

# Two triangles joined by a bridge, undirected.
TRIANGLES = {"a": ["b", "c"], "b": ["a", "c"], "c": ["a", "b", "d"], "d": ["c", "e", "f"], "e": ["d", "f"], "f": ["d", "e"]}


def _adj(spark, adjacency):
    """Edge table of an adjacency dict."""
    adj = spark.createDataFrame(list(adjacency.items()), "node STRING, neighbors ARRAY<STRING>")
    return g.adjacency_edges(adj)


def _seeds(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "seed STRING")


def test_push_two_triangles(spark, tmp_path):
    adj = _adj(spark, TRIANGLES)
    state = g.personalized_pagerank(adj, _seeds(spark, "a"), alpha=0.5, epsilon=0.1, run_dir=str(tmp_path / "r"))
    got = {r.node: (r.p, r.r) for r in state.collect()}
    assert got["a"] == pytest.approx((0.625, 0.0625))
    assert got["b"][1] == pytest.approx(0.15625) and got["c"][1] == pytest.approx(0.15625)
    assert sum(p + r for p, r in got.values()) == pytest.approx(1.0)
    community = g.best_sweep_cut(g.sweep_profile(adj, state)).collect()
    assert sorted(r.node for r in community) == ["a"]


def test_sweep_profile_rows(spark):
    adj = _adj(spark, TRIANGLES)
    scores = {"a": 0.6, "b": 0.5, "c": 0.4, "d": 0.3, "e": 0.2, "f": 0.1}
    state = spark.createDataFrame([("a", n, p, 0.0, 1) for n, p in scores.items()], "seed STRING, node STRING, p DOUBLE, r DOUBLE, d BIGINT")
    prof = g.sweep_profile(adj, state).orderBy("rank").collect()
    assert [(r.node, r.boundary, r.volume) for r in prof] == [
        ("a", 2, 0), ("b", 2, 1), ("c", 1, 3), ("d", 2, 4), ("e", 2, 5), ("f", 0, 7)]
    assert prof[0].phi is None and prof[2].phi == pytest.approx(1 / 3)
    assert sorted(r.node for r in g.best_sweep_cut(g.sweep_profile(adj, state)).collect()) == list("abcdef")
    part = state.filter(F.col("node").isin("a", "b", "c", "d"))
    assert sorted(r.node for r in g.best_sweep_cut(g.sweep_profile(adj, part)).collect()) == ["a", "b", "c"]


def test_resume_from_written_rounds(spark, tmp_path):
    adj = _adj(spark, TRIANGLES)
    run = str(tmp_path / "resume")
    g.personalized_pagerank(adj, _seeds(spark, "a"), 0.3, 1e-3, run_dir=run, stop_after=2)
    full = g.personalized_pagerank(adj, _seeds(spark, "a"), 0.3, 1e-3, run_dir=run)
    fresh = g.personalized_pagerank(adj, _seeds(spark, "a"), 0.3, 1e-3, run_dir=str(tmp_path / "fresh"))
    a = {r.node: (r.p, r.r) for r in full.collect()}
    b = {r.node: (r.p, r.r) for r in fresh.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k])


def test_resume_on_another_number_of_cores(spark, tmp_path):
    adj = _adj(spark, TRIANGLES)
    states = []
    for run, counts in (("resumed", (8, 3)), ("unbroken", (8,))):
        for k, buckets in enumerate(counts):
            stop = 2 if k < len(counts) - 1 else None
            state = g.personalized_pagerank(adj, _seeds(spark, "a"), 0.3, 1e-4, run_dir=str(tmp_path / run), stop_after=stop, edge_buckets=buckets)
        states.append({r.node: (pytest.approx(r.p), pytest.approx(r.r)) for r in state.collect()})
    assert sum(p.expected + r.expected for p, r in states[0].values()) == pytest.approx(1.0)
    assert {k: (p.expected, r.expected) for k, (p, r) in states[0].items()} == states[1]
    with pytest.raises(ValueError):
        g.personalized_pagerank(adj, _seeds(spark, "a"), 0.5, 1e-4, run_dir=str(tmp_path / "resumed"))


def test_sweep_reads_only_buckets_of_scored_pages(spark, tmp_path):
    adj = _adj(spark, TRIANGLES)
    run = str(tmp_path / "run")
    state = g.personalized_pagerank(adj, _seeds(spark, "a"), 0.5, 0.1, run_dir=run, edge_buckets=64)
    edges = g.scored_edges(run, state)
    assert {r.src for r in edges.collect()} == {"a"}
    assert "PartitionFilters: [isnotnull(bucket" in edges._jdf.queryExecution().toString()


def solved_pagerank(rows, alpha=0.3):
    """Rank of every page of (node, neighbours) rows, by solving the equations."""
    links = [(n, v) for n, listed in rows for v in listed if v is not None]
    nodes = sorted({n for n, _ in rows} | {v for _, v in links})
    at = {n: k for k, n in enumerate(nodes)}
    walk = np.zeros((len(nodes), len(nodes)))
    for u, v in links:
        walk[at[v], at[u]] += 1
    total = walk.sum(axis=0)
    walk[:, total == 0] = 1
    walk /= walk.sum(axis=0)
    ranks = np.linalg.solve(np.eye(len(nodes)) * (1 + alpha) / 2 - (1 - alpha) / 2 * walk, np.full(len(nodes), alpha / len(nodes)))
    return dict(zip(nodes, ranks))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_global_pagerank_solves_the_equations(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = solved_pagerank([(r.node, r.neighbors) for r in read_table(spark, data_dir, "adjacency").collect()])
    got = {r.node: r.rank for r in links.global_pagerank(spark, data_dir).collect()}
    assert sum(got.values()) == pytest.approx(1)
    assert got == pytest.approx(want, rel=1e-6, abs=0)


def test_pagerank_of_hubs_and_dead_ends(spark):
    graph = {**{f"p{k}": ["hub", "end"][: k % 3] for k in range(40)}, "hub": [f"p{k}" for k in range(40)] * 2 + ["hub"], "alone": []}
    edges = _adj(spark, graph)
    pages = spark.createDataFrame([(n,) for n in [*graph, "end"]], "node string")
    got = {r.node: r.rank for r in pagerank(edges, pages, part_links=7).collect()}
    assert got == pytest.approx(solved_pagerank(list(graph.items())), rel=1e-6, abs=0)
    assert pagerank(edges.limit(0), pages.limit(0)).count() == 0


def test_nonconvergence_raises(spark, tmp_path):
    with pytest.raises(RuntimeError):
        g.personalized_pagerank(_adj(spark, TRIANGLES), _seeds(spark, "a"), 0.3, 1e-9, max_rounds=2, run_dir=str(tmp_path / "x"))


def test_unknown_seed_raises(spark, tmp_path):
    with pytest.raises(ValueError):
        g.personalized_pagerank(_adj(spark, TRIANGLES), _seeds(spark, "a", "nowhere"), 0.3, 1e-3, run_dir=str(tmp_path / "x"))


def test_edges_of_a_hub_are_split(spark, tmp_path):
    hub = spark.range(0, 100_000, numPartitions=8).select(F.lit("hub").alias("src"), F.sha1(F.col("id").cast("string")).alias("dst"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        state = g.personalized_pagerank(hub, _seeds(spark, "hub"), 0.3, 1e-6, run_dir=str(tmp_path / "x"), edge_buckets=4)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert state.where("r > 0").count() == 100_001
    (bucket,) = [n for n in os.listdir(tmp_path / "x" / "edges") if n.startswith("bucket=")]
    assert len([n for n in os.listdir(tmp_path / "x" / "edges" / bucket) if n.endswith(".parquet")]) > 1


def test_many_seeds_match_single_seed_runs(spark, sf_small):
    adj = read_table(spark, sf_small, "adjacency")
    seeds = [r.seed for r in g.smallest_seeds(adj, 3).collect()]
    adj = g.adjacency_edges(adj)
    together = g.local_communities(adj, _seeds(spark, *seeds))
    got = {(r.seed, r.node): r.p for r in together.collect()}
    for s in seeds:
        alone = {(s, r.node): r.p for r in g.local_communities(adj, _seeds(spark, s)).collect()}
        assert {k: v for k, v in got.items() if k[0] == s} == pytest.approx(alone)


def test_laws_on_real_graph(spark, sf_small):
    state = links.personalized_pagerank(spark, sf_small).collect()
    assert sum(r.p + r.r for r in state) == pytest.approx(1.0)
    degree = {r.node: r.degree for r in links.node_out_degrees(spark, sf_small).collect()}
    for r in state:
        if degree.get(r.node, 0) > 0:
            assert r.r / degree[r.node] <= 1e-5


def test_approximate_ppr_error_bound(spark, sf_small):
    rows = read_table(spark, sf_small, "adjacency").collect()
    nbrs = {}
    for r in rows:
        for v in r.neighbors:
            if v != r.node:
                nbrs.setdefault(r.node, set()).add(v)
                nbrs.setdefault(v, set()).add(r.node)
    seed = min(r.node for r in rows if r.neighbors and not r.node.startswith("Portal:"))
    nodes = sorted(nbrs)
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for u, vs in nbrs.items():
        w[idx[u], idx[u]] += 0.5
        for v in vs:
            w[idx[u], idx[v]] += 0.5 / len(vs)
    e = np.zeros(len(nodes))
    e[idx[seed]] = 1.0
    ppr = e.copy()
    for _ in range(3000):
        ppr = 0.3 * e + 0.7 * ppr @ w
    got = {r.node: r.p for r in links.approximate_ppr(spark, sf_small).collect()}
    for n in nodes:
        err = ppr[idx[n]] - got.get(n, 0.0)
        assert -1e-9 <= err <= 1e-5 * len(nbrs[n]) + 1e-9
