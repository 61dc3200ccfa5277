"""Approximate nearest neighbours by cosine with inverted lists and an adaptive scan over dimensions.

Vectors are dealt to lists by their nearest centroid. A query probes the lists with the nearest centroids. There, the
randomly rotated vectors are read in blocks of columns: after each block, a candidate whose partial distance
already shows, by a hypothesis test, that it lies beyond the current nearest is given up. Those
that remain are scored exactly on the original vectors.

Centroids are fitted on at most ``SAMPLE`` vectors; every vector is indexed. Of equal vectors only the few with
the smallest ids can be among the nearest, so only those are kept, and equal queries are searched once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.llm.rows import map_rows
from corpusflow.session import materialize
from corpusflow.sources.tables import read_table

SAMPLE = 20_000
# Share of all lists that a query probes, and the fewest. Vectors without clusters need most lists; clustered ones few.
PROBED, LEAST_PROBED = 0.8, 8
# Columns read between two tests, and the test's margin in standard deviations.
COLUMNS, MARGIN = 16, 2.0
# Rows of a list, and queries of it, that one task compares.
BLOCK, QUERIES = 8192, 4096
# Vectors compared with all centroids at once.
PLACED = 512


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centroids(vectors: np.ndarray, lists: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Spherical k-means; a list left empty restarts at a random vector."""
    rng = np.random.default_rng(seed)
    unit = _unit(vectors)
    centroids = unit[rng.choice(len(unit), min(lists, len(unit)), replace=False)]
    for _ in range(rounds):
        own = (unit @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, unit)
        size = np.linalg.norm(sums, axis=1)
        sums[size < 1e-9] = unit[rng.choice(len(unit), int((size < 1e-9).sum()))]
        centroids = _unit(sums)
    return centroids


def scan(query: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows of ``vectors`` that may be among the ``k`` nearest to ``query`` (both rotated, of length 1), nearest first."""
    width = len(query)
    best, places = np.empty(0), np.empty(0, dtype=np.int64)
    start, step = 0, 4 * k
    while start < len(vectors):
        live = np.arange(start, min(len(vectors), start + step))
        start, step = start + step, 4 * step
        limit = best[-1] if len(best) == k else np.inf
        partial = np.zeros(len(live))
        for column in range(0, width, COLUMNS):
            stop = min(width, column + COLUMNS)
            partial += ((vectors[live, column:stop] - query[column:stop]) ** 2).sum(axis=1)
            # A random part of the columns holds about its share of the distance; beyond this bound it is surely farther.
            bound = limit * stop / width * (1 + MARGIN / math.sqrt(stop)) ** 2 if stop < width else limit
            near = partial <= bound + 1e-6
            live, partial = live[near], partial[near]
        best, places = np.concatenate([best, partial]), np.concatenate([places, live])
        order = np.lexsort((places, best))[:k]
        best, places = best[order], places[order]
    return places


def _usable(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors take part (of the right length, finite, not zero), and those as rows."""
    rows = [v for v in values.to_pylist()]
    good = np.array([v is not None and len(v) == width and None not in v for v in rows], dtype=bool)
    found = np.array([v for v, g in zip(rows, good) if g], dtype=np.float64).reshape(-1, width)
    fine = np.isfinite(found).all(axis=1) & (np.abs(found).sum(axis=1) > 0)
    good[good] = fine
    return good, found[fine]


def nearest(vectors: DataFrame, is_query: str, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` nearest found for each row that meets the SQL condition ``is_query``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Score is the cosine in double precision; equal scores go to the smaller id. Vectors that are null, zero, of another
    length than most, or hold null or non-finite values take no part. With fewer than ``k`` other vectors, all are returned.
    """
    spark = vectors.sparkSession
    named = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).alias("v"), F.expr(is_query).alias("is_query"))
    total = named.where("v IS NOT NULL").count()
    mixed = F.xxhash64("id", "v")
    most = min(2**63 - 1, 2**64 * 2 * SAMPLE // max(1, total) - 2**63)  # about twice as many as wanted are sorted
    sample = [r["v"] for r in named.where(F.col("v").isNotNull() & (mixed <= most)).orderBy(mixed).limit(SAMPLE).select("v").toLocalIterator()]
    widths = [len(v) for v in sample]
    width = max(set(widths), key=widths.count, default=1) or 1
    _, known = _usable(pa.array(sample, pa.list_(pa.float64())), width)
    empty = "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"
    if not len(known):
        return spark.createDataFrame([], empty)
    centroids = fit_centroids(known, max(1, round(math.sqrt(total) / 2)))
    probed = min(len(centroids), max(LEAST_PROBED, math.ceil(PROBED * len(centroids))))
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(width, width)))[0]

    def place(values: pa.Array) -> list:
        good, found = _usable(values.field("v"), width)
        asks = values.field("is_query").fill_null(False).to_numpy(zero_copy_only=False)[good]
        lists: list[list[int]] = []
        for at in range(0, len(found), PLACED):
            near = _unit(found[at : at + PLACED]) @ centroids.T
            own = asks[at : at + PLACED]
            closest = iter(near.argmax(axis=1)[~own].tolist())
            probes = iter(np.argsort(-near[own], axis=1, kind="stable")[:, :probed].tolist())
            lists += [next(probes) if a else [next(closest)] for a in own]
        each = iter(lists)
        return [[next(each) if g else None for g in good]]

    # The lists that a query probes, nearest first; of all other vectors only the nearest.
    placed = map_rows(named, F.struct("v", "is_query"), place, "lists ARRAY<INT>").select("row.*", "result.lists").where("lists IS NOT NULL")
    placed = materialize(placed, "placed")
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    kept = materialize(placed.select("id", "v", F.get("lists", F.lit(0)).alias("list"), first.alias("copy")).where(F.col("copy") <= k + 1), "indexed")
    # Equal queries are searched once, under a hash of their vector.
    asking = placed.where("is_query").select("id", "v", "lists", F.xxhash64("v").alias("q"))
    probes = asking.groupBy("q").agg(F.first("v").alias("v"), F.first("lists").alias("lists")).select("q", "v", F.explode("lists").alias("list"))
    asked_of = probes.groupBy("list").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("parts"))
    sizes = kept.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).join(asked_of, "list")
    sizes = materialize(sizes, "lists")
    rows = kept.join(sizes, "list").select(
        "list", F.pmod(F.xxhash64("v"), "blocks").cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "id", "v")
    asked = probes.join(sizes, "list").select(
        "list", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.pmod(F.xxhash64("q"), "parts").cast("int").alias("part"), "q", "v")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: dict[str, list] = {"q": [], "id": [], "score": []}
        if left.num_rows and right.num_rows:
            ids = left["id"].to_numpy()
            order = np.argsort(ids)
            ids, own = ids[order], np.array(left["v"].to_pylist(), dtype=np.float64)[order]
            turned = _unit(own) @ rotation
            for number, asked_for in zip(right["q"].to_pylist(), right["v"].to_pylist()):
                q = np.array(asked_for, dtype=np.float64)
                found = scan(q @ rotation / np.linalg.norm(q), turned, k + 1)
                score = own[found] @ q / (np.linalg.norm(own[found], axis=1) * np.linalg.norm(q))
                out["q"] += [number] * len(found)
                out["id"] += ids[found].tolist()
                out["score"] += score.tolist()
        return pa.table({"q": pa.array(out["q"], pa.int64()), "id": pa.array(out["id"], pa.int64()),
                         "score": pa.array(out["score"], pa.float64())})

    keys = ["list", "block", "part"]
    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "q BIGINT, id BIGINT, score DOUBLE")
    best = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), "id"))
    found = found.select("*", best.alias("rank")).where(F.col("rank") <= k + 1).drop("rank")
    pairs = asking.select(F.col("id").alias("query_id"), "q").join(found, "q").where("query_id <> id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return pairs.select("query_id", rank.alias("rank"), F.col("id").alias("vec_id"), "score").where(F.col("rank") <= k)


def nearest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all others."""
    return nearest(read_table(spark, data_dir, "embeddings", spread=False), "vec_id % 50 = 0")
