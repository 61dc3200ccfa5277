"""Group documents whose SimHash fingerprints nearly agree, with vantage-point trees.

Two fingerprints are linked if at most ``REACH`` of their 64 bits differ. A node of a vantage-point tree holds one
fingerprint and a radius: fingerprints within the radius go to one branch, the others to the other. By the triangle
inequality a fingerprint can only have neighbours across that border if its own distance is near the radius, so only these
visit both branches; everything else behind the border is left out.

Linked fingerprints differ in at most one bit of their upper or of their lower half. Each half therefore has a tree that
measures distances over its bits alone and looks for neighbours at distance 1, where few fingerprints are near a border.
The trees are grown from a sample, in proportion to the number of fingerprints, and their leaves are the shards that Spark
spreads over its tasks. Within a shard a smaller tree of the same kind goes on. Pairs that meet in a leaf are compared in
full, so the sample decides how even the shards are and never which links are found.

Documents with equal fingerprints are one class from the start, and a leaf gives back a chain of links that joins what
belongs together, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.components import connected_components
from corpusflow.llm.rows import map_rows, utf8
from corpusflow.session import materialize
from corpusflow.sources.tables import read_table

REACH = 3
WIDTH = 3
SEED = 42
# Fingerprints for which a shard is meant, and those of them that the sample holds. The trees that go to all tasks have at
# most MOST_SHARDS leaves (about 3 MB); beyond a billion fingerprints shards get larger instead.
SHARD, SAMPLED, MOST_SHARDS = 16384, 32, 1 << 16
# Fingerprints in a leaf of a shard's own tree.
LEAF = 192
# Shingles whose bits are counted at once, and pairs compared at once.
BLOCK = 1 << 16
PAIRS = 1 << 22
HALVES = np.array([0xFFFFFFFF00000000, 0x00000000FFFFFFFF], dtype=np.uint64)


def simhash(text: bytes, width: int = WIDTH) -> int:
    """For each of 64 bits whether over half of the shingles' hashes have it; 0 for a text without words.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased; shingles are ``width`` words joined by spaces,
    each occurrence counts, and a text of fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(width, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    held = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), BLOCK):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[at : at + BLOCK], ends[at : at + BLOCK])]
        held += np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * held > len(starts)).tobytes(), "big")


class VantageTree:
    """A vantage-point tree over the bits in ``mask``, split until a leaf holds about ``leaf`` of ``sample``."""

    def __init__(self, sample: np.ndarray, mask: np.uint64, leaf: int):
        self.mask = mask
        point, radius, inner, outer = [], [], [], []
        self.n_leaves = 0
        # (fingerprints, node above, whether the outer branch)
        todo: list[tuple[np.ndarray, int, bool]] = [(np.unique(sample & mask), -1, False)]
        while todo:
            own, above, outside = todo.pop()
            node = self._split(own) if len(own) > leaf else None
            if node is None:
                self.n_leaves += 1
                at = -self.n_leaves
            else:
                at = len(point)
                for held, value in zip((point, radius, inner, outer), (*node[:2], 0, 0)):
                    held.append(value)
                todo += [(node[2], at, False), (node[3], at, True)]
            if above >= 0:
                (outer if outside else inner)[above] = at
        self.point, self.radius = np.array(point, dtype=np.uint64), np.array(radius, dtype=np.int64)
        self.branch = np.array([inner, outer], dtype=np.int64)

    @staticmethod
    def _split(own: np.ndarray) -> tuple | None:
        """Vantage point, radius and both branches; of some points the one near whose radius the fewest others are."""
        best = None
        for point in own[:: max(1, len(own) // 8)]:
            away = np.bitwise_count(own ^ point).astype(np.int64)
            radius = int(np.partition(away, (len(own) - 1) // 2)[(len(own) - 1) // 2])
            radius -= radius == away.max()
            near = int((away <= radius).sum())
            border = int(((away == radius) | (away == radius + 1)).sum())
            if 0 < near < len(own) and (best is None or border + abs(len(own) - 2 * near) < best[0]):
                best = border + abs(len(own) - 2 * near), point, radius, away <= radius
        return best and (best[1], best[2], own[best[3]], own[~best[3]])

    def leaves(self, prints: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of a fingerprint, leaf, and whether it is at home there, for all leaves that each must visit.

        Every fingerprint has one home, and of two within distance 1 one visits the other's home, unless they share it.
        Those given as not at ``home`` only visit.
        """
        found = []
        index = np.arange(len(prints))
        node = np.zeros(len(prints), dtype=np.int64) if len(self.point) else np.full(len(prints), -1)
        while len(index):
            ended = node < 0
            found.append((index[ended], -node[ended] - 1, home[ended]))
            index, node, home = index[~ended], node[~ended], home[~ended]
            beyond = np.bitwise_count((prints[index] ^ self.point[node]) & self.mask).astype(np.int64) - self.radius[node]
            # One at home crosses the border outwards only: its neighbours further out need not come in to it.
            crosses = (beyond == 0) | ((beyond == 1) & ~home)
            outside = (beyond > 0).astype(np.int64)
            index = np.concatenate([index, index[crosses]])
            home = np.concatenate([home, np.zeros(crosses.sum(), dtype=bool)])
            node = np.concatenate([self.branch[outside, node], self.branch[1 - outside[crosses], node[crosses]]])
        return tuple(np.concatenate(c) for c in zip(*found)) if found else (index, index, home)


def _links(prints: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of one leaf between those at home and all others: enough of them to join all that is linked there."""
    own = prints[home]
    every = np.concatenate([own, prints[~home]])
    a = b = np.empty(0, dtype=np.int64)
    step = max(1, PAIRS // len(own))
    for at in range(0, len(every), step):
        i, j = np.nonzero(np.bitwise_count(every[at : at + step, None] ^ own) <= REACH)
        i += at
        new = i > j  # each pair at home once
        a, b = np.concatenate([a, i[new]]), np.concatenate([b, j[new]])
        if len(a) > len(every):
            a, b = _spanning(a, b, len(every))
    return every[a], every[b]


def _spanning(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A link from each of ``n`` fingerprints to the first one that it is joined with."""
    top = np.arange(n)
    while True:
        before = top.copy()
        low = np.minimum(top[a], top[b])
        np.minimum.at(top, a, low)
        np.minimum.at(top, b, low)
        np.minimum.at(top, before, top)
        top = top[top]
        if (top == before).all():
            joined = np.flatnonzero(top != np.arange(n))
            return joined, top[joined]


def _shard_links(prints: np.ndarray, home: np.ndarray, mask: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Links within a shard, found in the leaves of its own tree."""
    own = prints[home]
    tree = VantageTree(own, mask, LEAF)
    index, leaf, there = tree.leaves(prints, home)
    order = np.argsort(leaf, kind="stable")
    index, there = index[order], there[order]
    ends = np.searchsorted(leaf[order], np.arange(tree.n_leaves + 1))
    found = [_links(prints[index[x:y]], there[x:y]) for x, y in zip(ends[:-1], ends[1:]) if there[x:y].any() and y - x > 1]
    if not found:
        return own[:0], own[:0]
    return tuple(np.concatenate(c) for c in zip(*found))


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within reach of each other, from distinct ones in column ``print``.

    The trees need a sample of about ``SAMPLED`` fingerprints for each shard on the driver, 2 million at most.
    """
    n = prints.count()
    shards = min(MOST_SHARDS, max(1, -(-n // SHARD)))
    share = min(1.0, shards * SAMPLED / max(1, n))
    sample = prints.where(F.abs(F.xxhash64("print") % 1_000_000_007) < int(share * 1_000_000_007))
    known = sample.select("print").toArrow()["print"].to_numpy().view(np.uint64)
    leaf = max(1, round(len(known) / shards))
    trees = prints.sparkSession.sparkContext.broadcast([VantageTree(known, mask, leaf) for mask in HALVES])

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for half, tree in enumerate(trees.value):
                index, leaf, home = tree.leaves(values.view(np.uint64), np.ones(len(values), dtype=bool))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(2 * leaf + half), pa.array(values[index]), pa.array(home)], names=["shard", "print", "home"])

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        values, home = table["print"].to_numpy().view(np.uint64), table["home"].to_numpy()
        a, b = _shard_links(values, home, HALVES[key[0].as_py() % 2])
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    visited = prints.select("print").mapInArrow(visits, "shard BIGINT, print BIGINT, home BOOLEAN")
    return visited.groupBy("shard").applyInArrow(compare, "a BIGINT, b BIGINT")


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (the smallest id reachable over links) of every row.

    A text without words, null included, has the fingerprint 0 and is linked like any other. Rows that repeat an id each get
    a row, from their own text. A row without id gets its component too, null if no other row in it has an id.
    """
    found = map_rows(docs, F.col(text), lambda texts: [[_signed(simhash(t, width)) for t in utf8(texts)]], "print BIGINT", [doc_id])
    rows = materialize(found.select(F.col(f"row.`{doc_id}`").alias("id"), "result.print"), "fingerprints")
    classes = materialize(rows.groupBy("print").agg(F.min("id").alias("id")), "distinct-fingerprints")
    links = materialize(near_fingerprints(classes), "links")
    joined = classes.join(connected_components(links).withColumnRenamed("id", "print"), "print", "left").select(
        "print", "id", F.coalesce("component", "print").alias("component"))
    least = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    named = joined.join(least, "component").select("print", "component_id")
    return rows.join(named, "print").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _signed(value: int) -> int:
    return value - (value >> 63 << 64)


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return simhash_groups(read_table(spark, data_dir, "documents", spread=False))
