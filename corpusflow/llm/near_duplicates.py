"""Group near-duplicate documents with an LSH forest of MinHash signatures.

A document's set holds its distinct shingles of ``width`` words. Equal sets are merged first. The forest is ``TREES`` sorted orders
of the documents, each by ``DEPTH`` MinHash values from its own place in the signature on. Documents of at least the wanted
similarity stand near each other in some order, so candidates are neighbours with the longest common prefixes: in a
sparse region all documents that share the first ``SHALLOW`` values, in a dense region those that share more. Sorting
deals rows evenly to tasks, so a region with a large part of all documents is spread over many. A document takes part only
in the orders in which another one shares its first values.

Neighbours are candidates if their signatures agree enough and their parities do not differ too much. A set's parities say for
each of ``BUCKETS`` buckets whether it has an odd number of shingles there. Each shingle that only one of two sets has
changes one parity, so parities never differ in more places than the sets do, and no link is lost by them. Candidates
are confirmed on their full sets, and confirmed links are joined into components.

The search runs twice. The first time each document proposes only its most similar neighbour in a few orders,
which joins large groups of copies without listing their pairs; the second time it proposes all neighbours that are
not yet in its component.

A document looks at ``REACH`` neighbours on either side. Components that meet in a region with more are compared once more, by
their documents' rare shingles: if each set is put in the same order, rarest shingles first, two sets of the wanted similarity share a
shingle among the first fifth of each. No link between such documents depends on their places in the orders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.llm.components import connected_components
from corpusflow.llm.rows import map_rows
from corpusflow.session import materialize
from corpusflow.sources.tables import read_table

SIMILARITY = 80  # per cent
TREES, STRIDE, DEPTH, SHALLOW = 16, 6, 12, 3
VALUES = TREES * STRIDE
BUCKETS = 1024
# Neighbours looked at on either side in each order; documents with more are compared by their rare shingles too.
REACH = 256
# Counters from which shingles are judged rare. More of them make that search faster, not more exact.
COUNTERS = 1 << 20
# Orders of the first search, in each of which a document proposes only its most similar neighbour.
FIRST_TREES = 4
# Share of equal signature values that a candidate needs; nearly 5 standard errors below the similarity of links.
LIKELY = 0.6

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_B = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(1 << 16, _B, dtype=np.uint64))
_rng = np.random.default_rng(42)
_XOR = _rng.integers(0, 1 << 32, VALUES, dtype=np.uint64).astype(np.uint32)
_TIMES = _rng.integers(0, 1 << 31, VALUES, dtype=np.uint64).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes, width: int = 2) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``width`` words; one for a shorter text, none without words.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    data = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    length = np.fromiter(map(len, words), np.int64, len(words))
    start = np.cumsum(length) - length
    offset = np.arange(len(data)) - np.repeat(start, length)
    value = _mix(np.add.reduceat(data * _POWERS[offset & 0xFFFF] * (offset // 65536 * 2 + 1).astype(np.uint64), start) + length.astype(np.uint64))
    n = min(width, len(value))
    joined = value[: len(value) - n + 1]
    for k in range(1, n):
        joined = joined * np.uint64(3) + value[k : len(value) - n + 1 + k]
    return np.unique(_mix(joined if n == width else joined ^ _B))


def _features(texts: pa.Array, width: int = 2) -> list:
    """Size of each set, a 128-bit fingerprint of it, its MinHash signature and its parities."""
    sizes, prints, signatures, parities = [], [], [], []
    for text in texts.to_pylist():
        own = shingles((text or "").encode(), width)
        sizes.append(len(own))
        if not len(own):
            prints.append(None)
            signatures.append(None)
            parities.append(None)
            continue
        prints.append(own.sum(dtype=np.uint64).tobytes() + _mix(own ^ _B).sum(dtype=np.uint64).tobytes())
        short = (own >> np.uint64(32)).astype(np.uint32)
        least = np.full(VALUES, 0xFFFFFFFF, dtype=np.uint32)
        for k in range(0, len(short), 1024):
            least = np.minimum(least, ((short[k : k + 1024, None] ^ _XOR) * _TIMES).min(axis=0))
        signatures.append(least.astype(">u4").tobytes())
        held = np.bincount((own % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        parities.append(np.packbits((held & 1).astype(np.uint8)).tobytes())
    return [sizes, prints, signatures, parities]


def _crowded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a sorted run of (tree, start, id) beside which another has the same start; the ends of a batch count as such."""
    for batch in batches:
        if not batch.num_rows:
            continue
        tree, start = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(2))
        same = np.concatenate([[True], (tree[1:] == tree[:-1]) & (start[1:] == start[:-1]), [True]])
        keep = pa.array(same[1:] | same[:-1])
        yield pa.RecordBatch.from_arrays([batch.column(2).filter(keep), batch.column(0).filter(keep)], names=["id", "tree"])


def _neighbours(batches: Iterator[pa.RecordBatch], best: bool) -> Iterator[pa.RecordBatch]:
    """Likely pairs among neighbours of one sorted run of (tree, key, id, size, values, parities, component).

    Unless only the best are wanted, rows with a ``region`` name, as ``a``, the components of documents that have more neighbours there than are looked at.
    """
    held = None
    for batch in batches:
        new = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(batch.num_columns)]
        if not len(new[0]):
            continue
        known = 0 if held is None else len(held[0])
        held = new if held is None else [np.concatenate(p) for p in zip(held, new)]
        tree, key, ids, size, values, parities, component = held
        held = [c[-REACH:] for c in held]
        prefix = np.frombuffer(b"".join(key), dtype=">u4").reshape(len(key), DEPTH)
        low = np.frombuffer(b"".join(values), dtype=np.uint8).reshape(len(key), VALUES)
        odd = np.frombuffer(b"".join(parities), dtype=np.uint64).reshape(len(key), BUCKETS // 64)
        left, right, alike, more = [], [], [], None
        near = (tree[1:] == tree[:-1]) & (prefix[1:, :SHALLOW] == prefix[:-1, :SHALLOW]).all(axis=1)
        region = np.concatenate([[0], np.cumsum(~near)])
        for step in range(1, REACH + 1):
            i = np.flatnonzero(region[step:] == region[:-step])
            if not len(i):
                break
            i = i[i + step >= known]
            j = i + step
            if step == REACH and not best:
                more = np.unique(np.concatenate([i, j]))
            fits = (component[i] != component[j]) & (100 * np.minimum(size[i], size[j]) >= SIMILARITY * np.maximum(size[i], size[j]))
            i, j = i[fits], j[fits]
            differ = np.bitwise_count(odd[i] ^ odd[j]).sum(axis=1, dtype=np.int64)
            fits = (100 + SIMILARITY) * differ <= (100 - SIMILARITY) * (size[i].astype(np.int64) + size[j])
            i, j = i[fits], j[fits]
            same = (low[i] == low[j]).mean(axis=1)
            keep = same >= LIKELY
            left.append(i[keep])
            right.append(j[keep])
            alike.append(same[keep])
        if not left:
            continue
        i, j, same = map(np.concatenate, (left, right, alike))
        if best:
            order = np.lexsort((-same, j))
            j, first = np.unique(j[order], return_index=True)
            i = i[order][first]
        a, b = np.minimum(ids[i], ids[j]), np.maximum(ids[i], ids[j])
        names = ["a", "b", "region"]
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.nulls(len(a), pa.int64())], names=names)
        if more is not None:
            place = tree[more].astype(np.uint64)
            for k in range(SHALLOW):
                place = _mix(place * _B + prefix[more, k])
            met = np.unique(np.stack([component[more], place.view(np.int64)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(met[0]), pa.nulls(met.shape[1], pa.int64()), pa.array(met[1])], names=names)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets are similar enough."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            x, y = np.frombuffer(x, dtype=np.uint32), np.frombuffer(y, dtype=np.uint32)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * shared >= SIMILARITY * (len(x) + len(y) - shared))
        yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep, pa.bool_())) for c in batch.columns[:2]], names=["a", "b"])


def _with_neighbours(sets: DataFrame) -> DataFrame:
    """The ``sets`` that share their first values with another in some order, and ``trees``, those orders."""
    rows = sets.select("id", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select(
        "tree", F.expr(f"substring(signature, tree * {4 * STRIDE} + 1, {4 * SHALLOW})").alias("start"), "id")
    order = ["tree", "start", "id"]
    crowded = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_crowded, "id BIGINT, tree INT")
    return materialize(sets.join(crowded.groupBy("id").agg(F.collect_set("tree").alias("trees")), "id"), "crowded")


def _candidates(sets: DataFrame, n_trees: int, best: bool) -> DataFrame:
    """One search of the forest over ``sets`` (id, n, signature, parities, trees, component): what ``_neighbours`` finds."""
    low = F.concat(*[F.substring("signature", 4 * k + 4, 1) for k in range(VALUES)])
    around = F.concat("signature", F.substring("signature", 1, 4 * DEPTH))
    rows = sets.select("*", low.alias("values"), around.alias("around"), F.explode("trees").alias("tree")).where(F.col("tree") < n_trees).select(
        "tree", F.expr(f"substring(around, tree * {4 * STRIDE} + 1, {4 * DEPTH})").alias("key"), "id", "n", "values", "parities", "component")
    order = ["tree", "key", "id"]
    pairs = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        lambda batches: _neighbours(batches, best), "a BIGINT, b BIGINT, region BIGINT")
    return materialize(pairs.distinct(), "candidates")


def _unsettled(found: DataFrame, sets: DataFrame, joined: DataFrame) -> DataFrame:
    """``id`` and ``component`` of the ``sets`` whose component meets another in a region too large to be looked at whole."""
    met = found.where("region IS NOT NULL").select(F.col("a").alias("id"), "region").join(joined, "id", "left").select(
        "region", F.coalesce("component", "id").alias("component"))
    mixed = met.groupBy("region").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    components = met.join(mixed, "region", "left_semi").select("component").distinct()
    named = sets.select("id").join(joined, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    return materialize(named.join(components, "component", "left_semi"), "unsettled")


def _rare_pairs(texts: DataFrame, width: int) -> DataFrame:
    """Pairs (a, b) of ``texts`` (id, text, component) of different components that share a rare shingle and can be similar enough."""
    spark = texts.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(held, (shingles((text.as_py() or "").encode(), width) % np.uint64(COUNTERS)).astype(np.int64), 1)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], names=["counter", "n"])

    counted = texts.select("text").mapInArrow(count, "counter BIGINT, n BIGINT").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(COUNTERS, dtype=np.int64)
    totals[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    shared = spark.sparkContext.broadcast(totals)

    def rarest(found: pa.Array) -> list:
        sizes, first = [], []
        for text in found.to_pylist():
            own = shingles((text or "").encode(), width)
            order = np.lexsort((own, shared.value[(own % np.uint64(COUNTERS)).astype(np.int64)]))
            sizes.append(len(own))
            first.append(own[order[: len(own) * (100 - SIMILARITY) // 100 + 1]].view(np.int64))
        return [sizes, first]

    found = map_rows(texts, F.col("text"), rarest, "n BIGINT, first ARRAY<BIGINT>", ["id", "component"])
    rows = materialize(found.select("row.*", "result.n", F.posexplode("result.first").alias("place", "shingle")), "rare-shingles")
    # Documents of one component need no comparison, so the largest component of a shingle meets only the others.
    largest = rows.groupBy("shingle", "component").count().groupBy("shingle").agg(
        F.count("*").alias("components"), F.max_by("component", F.struct("count", "component")).alias("largest")).where("components > 1")
    rows = rows.join(largest, "shingle").withColumn("common", F.col("component") == F.col("largest"))
    # The first shingle that two sets share bounds how many they share; for the smaller set it is among the first ninth.
    smaller = rows.where(f"{100 + SIMILARITY} * (n - place) >= {2 * SIMILARITY} * n").withColumn(
        "other", F.explode(F.when(F.col("common"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    x, y = smaller.alias("x"), rows.alias("y")
    pairs = x.join(y, F.expr(f"""x.shingle = y.shingle AND x.other = y.common AND x.component <> y.component AND x.n <= y.n
        AND {100 + SIMILARITY} * least(x.n - x.place, y.n - y.place) >= {SIMILARITY} * (x.n + y.n)"""))
    return materialize(pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct(), "rare-pairs")


def _confirmed(pairs: DataFrame, docs: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """The links among the candidate ``pairs``."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()

    def full(texts: pa.Array) -> list:
        sets = (shingles((t or "").encode(), width) >> np.uint64(32) for t in texts.to_pylist())  # 32 bits tell one pair's shingles apart
        return [[np.unique(s.astype(np.uint32)).tobytes() for s in sets]]

    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(wanted, "id", "left_semi")
    whole = map_rows(texts, F.col("text"), full, "whole BINARY", ["id"]).select("row.id", "result.whole").groupBy("id").agg(F.first("whole").alias("whole"))
    whole = materialize(whole, "sets")
    both = pairs.join(whole.select(F.col("id").alias("a"), F.col("whole").alias("x")), "a").join(
        whole.select(F.col("id").alias("b"), F.col("whole").alias("y")), "b").select("a", "b", "x", "y")
    return materialize(both.mapInArrow(_confirm, "a BIGINT, b BIGINT"), "links")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 2) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id reachable over links) of every document.

    Documents are linked if their sets of ``width``-word shingles have at least 80 % of their union in common. A document without words is
    linked with nothing. Ids must not be null; rows that repeat an id each get a row, from their own text.
    """
    found = map_rows(docs, F.col(text), lambda texts: _features(texts, width), "n INT, print BINARY, signature BINARY, parities BINARY", [doc_id])
    rows = materialize(found.select(F.col(f"row.`{doc_id}`").alias("id"), "result.*"), "signatures")
    sets = materialize(rows.where("n > 0").groupBy("print").agg(
        F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("n", "signature", "parities")]), "distinct-sets")
    near = _with_neighbours(sets.drop("print"))
    links = _confirmed(_candidates(near.withColumn("component", F.col("id")), FIRST_TREES, True), docs, doc_id, text, width)
    joined = connected_components(links)
    again = near.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    found = _candidates(again, TREES, False)
    links = links.union(_confirmed(found.where("region IS NULL"), docs, doc_id, text, width))
    joined = connected_components(links)
    unsettled = _unsettled(found, near, joined)
    if not unsettled.isEmpty():
        texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(unsettled, "id")
        joined = connected_components(links.union(_confirmed(_rare_pairs(texts, width), docs, doc_id, text, width)))
    classes = sets.select("print", "id").join(joined, "id", "left").select("print", F.coalesce("component", "id").alias("component"))
    return rows.select("id", "n", "print").join(classes, "print", "left").select(
        F.col("id").alias("doc_id"), F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """The documents, with only the one of smallest id left of each component.

    Of rows that repeat an id, the one whose columns have the smallest hash stays.
    """
    kept = near_duplicates(docs, width=width).where("doc_id = component_id").select("doc_id").distinct()
    order = Window.partitionBy("doc_id").orderBy(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    rows = docs.join(kept, "doc_id", "left_semi").select(F.struct("*").alias("row"), F.row_number().over(order).alias("copy"))
    return rows.where("copy = 1").select("row.*")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate component, and whether it is the one of it to keep."""
    found = near_duplicates(read_table(spark, data_dir, "documents", spread=False))
    return found.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))
