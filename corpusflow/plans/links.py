"""Link-graph jobs: edges, degrees, personalised PageRank from a seed page and local communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import graph as g
from corpusflow.operators.pagerank import pagerank
from corpusflow.session import materialize, new_run_dir
from corpusflow.sources.sinks import write_key_values
from corpusflow.sources.tables import read_table

ALPHA = 0.3
EPSILON = 1e-5
SEED_COUNT = 20


def _adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "adjacency")


def _seed(adjacency: DataFrame) -> DataFrame:
    return g.smallest_seeds(adjacency, 1)


def adjacency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.adjacency_edges(_adjacency(spark, data_dir))


def node_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.node_degrees(_adjacency(spark, data_dir))


def _ppr(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    adj = _adjacency(spark, data_dir)
    return g.personalized_pagerank(g.adjacency_edges(adj), _seed(adj), ALPHA, EPSILON, **kw)


def ppr_push_rounds(spark: SparkSession, data_dir: str, rounds: int = 3) -> DataFrame:
    """(node, p, r) after the first ``rounds`` synchronous rounds from the seed page."""
    state = _ppr(spark, data_dir, stop_after=rounds)
    return state.filter((F.col("p") > 0) | (F.col("r") > 0)).select("node", "p", "r")


def personalized_pagerank(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """(node, p, r) at convergence; rounds are kept in ``run_dir`` so a long run can resume."""
    state = _ppr(spark, data_dir, run_dir=run_dir)
    return state.filter((F.col("p") > 0) | (F.col("r") > 0)).select("node", "p", "r")


def approximate_ppr(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node, p) on the simple undirected graph, within epsilon * degree of exact PageRank."""
    adj = _adjacency(spark, data_dir)
    state = g.personalized_pagerank(g.undirected_edges(adj), _seed(adj), ALPHA, EPSILON)
    return state.filter(F.col("p") > 0).select("node", "p")


def global_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node, rank): importance of every page, of those that are only linked to as well."""
    adj = _adjacency(spark, data_dir)
    edges = g.adjacency_edges(adj).where("dst IS NOT NULL")
    return pagerank(edges, adj.select("node").union(edges.select("dst")), ALPHA)


def _scored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """State of personalised PageRank from the seed page, and the edges of the part of the graph that it scored."""
    run_dir = new_run_dir(spark, "ppr")
    state = _ppr(spark, data_dir, run_dir=run_dir)
    return state, g.scored_edges(run_dir, state)


def community_support_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    state, edges = _scored(spark, data_dir)
    return g.support_edges(edges, state).select("src", "dst")


def sweep_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    state, edges = _scored(spark, data_dir)
    return g.sweep_profile(edges, state).select("rank", "node", "p", "boundary", "volume", "phi")


def local_community(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(node, p): the seed page's low-conductance community."""
    adj = _adjacency(spark, data_dir)
    result = g.local_communities(g.adjacency_edges(adj), _seed(adj), ALPHA, EPSILON).select("node", "p")
    result = materialize(result, "community")
    write_key_values(result, "node", "p", out_dir or new_run_dir(spark, "community-lines"))
    return result


def communities_for_seeds(spark: SparkSession, data_dir: str, seeds: int = SEED_COUNT) -> DataFrame:
    """(seed, node, p): communities of the smallest ordinary pages, all seeds in one set of rounds."""
    adj = _adjacency(spark, data_dir)
    return g.local_communities(g.adjacency_edges(adj), g.smallest_seeds(adj, seeds), ALPHA, EPSILON)


# ---------------------------------------------------------------- reference SQL

ADJACENCY_EDGES_SQL = "SELECT node AS src, unnest(neighbors) AS dst FROM adjacency"
NODE_OUT_DEGREES_SQL = "SELECT node, sum(len(neighbors))::BIGINT AS degree FROM adjacency GROUP BY node"


def _push_rounds_sql(rounds: int) -> str:
    """Unrolled synchronous push rounds; rounds after convergence change nothing."""
    ctes = [
        "edges AS MATERIALIZED (SELECT node AS src, unnest(neighbors) AS dst FROM adjacency)",
        "deg AS MATERIALIZED (SELECT node, sum(len(neighbors)) AS d FROM adjacency GROUP BY node)",
        "seed AS (SELECT min(node) AS s FROM adjacency WHERE len(neighbors) > 0 AND NOT starts_with(node, 'Portal:'))",
        "r0 AS MATERIALIZED (SELECT s AS node, 0.0::DOUBLE AS p, 1.0::DOUBLE AS r FROM seed)",
    ]
    for i in range(1, rounds + 1):
        ctes.append(
            f"st{i} AS MATERIALIZED (SELECT s.node, s.p, s.r, coalesce(dg.d, 0) AS d FROM r{i-1} s LEFT JOIN deg dg USING (node))"
        )
        ctes.append(f"fr{i} AS MATERIALIZED (SELECT node, r AS x, d FROM st{i} WHERE d > 0 AND r / d > {EPSILON})")
        ctes.append(
            f"""r{i} AS MATERIALIZED (SELECT node, sum(p) AS p, sum(r) AS r FROM (
    SELECT st.node, st.p + coalesce({ALPHA} * f.x, 0) AS p,
           CASE WHEN f.x IS NULL THEN st.r ELSE {1 - ALPHA} * f.x / 2 END AS r
    FROM st{i} st LEFT JOIN fr{i} f USING (node)
    UNION ALL
    SELECT e.dst, 0.0, {1 - ALPHA} * f.x / (2 * f.d) FROM fr{i} f JOIN edges e ON e.src = f.node) GROUP BY node)"""
        )
    return "WITH " + ",\n".join(ctes)


PPR_PUSH_ROUNDS_SQL = _push_rounds_sql(3) + "\nSELECT node, p, r FROM r3 WHERE p > 0 OR r > 0"
# Convergence takes well under this many rounds on the link graphs the jobs run on.
_FULL = 30
PERSONALIZED_PAGERANK_SQL = _push_rounds_sql(_FULL) + f"\nSELECT node, p, r FROM r{_FULL} WHERE p > 0 OR r > 0"
COMMUNITY_SUPPORT_EDGES_SQL = (
    _push_rounds_sql(_FULL) + f"\nSELECT DISTINCT e.src, e.dst FROM edges e JOIN r{_FULL} s ON s.node = e.src WHERE s.p > 0"
)
_SWEEP = (
    _push_rounds_sql(_FULL)
    + f""",
scored AS (SELECT node, p, row_number() OVER (ORDER BY CASE WHEN node = (SELECT s FROM seed) THEN 0 ELSE 1 END,
                                              round(p, 12) DESC, node)::INTEGER AS rank
           FROM r{_FULL} WHERE p > 0),
se AS (SELECT DISTINCT e.src, e.dst FROM edges e JOIN scored s ON s.node = e.src),
per AS (SELECT se.src,
               sum(CASE WHEN se.src = (SELECT s FROM seed) THEN (CASE WHEN se.dst <> se.src THEN 1 ELSE 0 END)
                        WHEN d.rank IS NOT NULL AND d.rank <= a.rank THEN -1 ELSE 1 END) AS db,
               sum(CASE WHEN se.src = (SELECT s FROM seed) THEN 0
                        WHEN d.rank IS NOT NULL AND d.rank <= a.rank THEN 1 ELSE 0 END) AS dv
        FROM se JOIN scored a ON a.node = se.src LEFT JOIN scored d ON d.node = se.dst GROUP BY se.src),
prof AS (SELECT s.rank, s.node, s.p,
                sum(coalesce(db, 0)) OVER (ORDER BY s.rank)::BIGINT AS boundary,
                sum(coalesce(dv, 0)) OVER (ORDER BY s.rank)::BIGINT AS volume
         FROM scored s LEFT JOIN per ON per.src = s.node),
profile AS (SELECT rank, node, p, boundary, volume, CASE WHEN volume > 0 THEN boundary / volume END AS phi FROM prof),
cut AS (SELECT coalesce((SELECT rank FROM profile WHERE phi IS NOT NULL ORDER BY phi, rank LIMIT 1), 1) AS c)"""
)
SWEEP_PROFILE_SQL = _SWEEP + "\nSELECT rank, node, p, boundary, volume, phi FROM profile"
LOCAL_COMMUNITY_SQL = _SWEEP + "\nSELECT node, p FROM profile WHERE rank <= (SELECT c FROM cut)"
