"""Word sequences that occur together far more often than their parts would by chance, for every language.

All counts come from one weighted de Bruijn graph. Its nodes are pairs of words, its edges the triples that lead from one
pair to the next overlapping one, weighted by their occurrences. Only edges are counted in the text. What flows through
a node is the count of its pair: the weights of the edges that leave it, plus the pieces of text that end there. The
count of a word follows from its pairs in the same way. Edges are dealt to tasks by groups of the nodes they leave, many in
one row, so nodes need no shuffle of their own, and rare ones are merged into their words' totals before the next shuffle.

Paths are compacted: a node most of whose flow runs on through one edge says nothing that the edge does not say, and is
dropped. What is left is scored by its weakest cut into two parts.

Texts are lower-cased (A-Z) and split at punctuation and line ends into pieces, those at spaces and tabs into words.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.ranking import best_rows
from corpusflow.llm.rows import SLICE_BYTES, slices
from corpusflow.session import materialize
from corpusflow.sources.tables import read_table

MIN_COUNT = 10
TOP = 2000
# Per cent of a pair's flow that one edge must carry to stand for it.
CARRIED = 50

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_KIND = np.zeros(256, dtype=np.int8)  # 0 part of a word, 1 between words, 2 between pieces
_KIND[[9, 32]] = 1
_KIND[[10, 11, 12, 13, *b".,;:!?"]] = 2

# Groups of nodes for each shuffle partition.
GROUPS = 16


def _edges(langs: pa.Array, texts: pa.Array, groups: int) -> pa.RecordBatch:
    """How often each word is followed by which two others, or by fewer at the end of a piece.

    A row holds, in lines, all such phrases of one language whose first two words are in one of the ``groups``, and that
    occur equally often.
    """
    bodies = [t.translate(_LOWER) for t in pc.fill_null(texts, "").cast(pa.large_binary()).to_pylist()]
    joined = np.frombuffer(b"\n".join([*bodies, b""]), dtype=np.uint8)
    kind = _KIND[joined]
    inside = kind == 0
    change = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = change[::2], change[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(joined[inside])).dictionary_encode()
    code = words.indices.to_numpy()
    piece = np.cumsum(kind == 2)[starts]
    row = np.searchsorted(np.cumsum([len(b) + 1 for b in bodies]), starts, side="right")
    following = [code]
    for k in (1, 2):
        after = np.full(len(code), -1, dtype=code.dtype)
        after[:-k] = np.where(piece[k:] == piece[:-k], code[k:], -1)
        following.append(after)
    lang = pc.fill_null(langs, "und").dictionary_encode()
    names = ["lang", "w1", "w2", "w3"]
    counted = pa.table([lang.indices.to_numpy()[row], *following], names=names).group_by(names, use_threads=False).aggregate([([], "count_all")])
    of, *parts, n = (counted[c].to_numpy() for c in (*names, "count_all"))

    hashes = np.array([*map(crc32, words.dictionary.cast(pa.large_binary()).to_pylist()), 0], dtype=np.int64)  # the last for no word
    group = (hashes[parts[0]] * 31 + hashes[parts[1]]) % groups
    order = np.lexsort((n, group, of))
    of, group, n = of[order], group[order], n[order]
    new = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(group, prepend=-1) != 0) | (np.diff(n, prepend=-1) != 0))
    spelled = [words.dictionary.take(pa.array(c[order], mask=c[order] < 0)) for c in parts]
    phrases = pc.binary_join_element_wise(*spelled, pa.scalar(" ", pa.large_string()), null_handling="skip")
    lines = pc.binary_join(pa.LargeListArray.from_arrays(np.append(new, len(n)), phrases), pa.scalar("\n", pa.large_string()))
    return pa.RecordBatch.from_arrays(
        [lang.dictionary.take(pa.array(of[new])), pa.array(group[new]), pa.array(n[new]), lines.cast(pa.string())],
        names=["lang", "node_group", "n", "phrases"])


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, ``phrase``, ``n_words`` and ``n``: all words, and all phrases of two or three that occur ``min_count`` times."""
    groups = GROUPS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, SLICE_BYTES) if batch.num_rows else ():
                yield _edges(part.column(0), part.column(1), groups)

    def total(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys, "phrase").agg(F.sum("n").alias("n"))

    often = F.col("n") >= min_count
    word, pair = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", 2)
    packed = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).mapInArrow(
        count, "lang STRING, node_group BIGINT, n BIGINT, phrases STRING").repartition("lang", "node_group")
    edges = total(packed.select("lang", "node_group", "n", F.explode(F.split("phrases", "\n")).alias("phrase")), "lang", "node_group")

    # An edge's weight flows to the node it leaves, which already has the pieces that end there.
    flows = F.when((pair != F.col("phrase")) & often, F.array("phrase", pair)).otherwise(F.array(pair))
    nodes = total(edges.select("lang", "node_group", "n", F.explode(flows).alias("phrase")), "lang", "node_group")
    # A node's flow goes to its first word in the same way.
    flows = F.when(pair != F.col("phrase"), F.array("phrase")).when((word != F.col("phrase")) & often, F.array("phrase", word)).otherwise(F.array(word))
    counts = total(nodes.select("lang", "n", F.explode(flows).alias("phrase")), "lang")
    return counts.select("lang", "phrase", F.size(F.split("phrase", " ")).alias("n_words"), "n")


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, carried: int = CARRIED, text: str = "text", lang: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of two or three words of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the language. The score is a
    million times ``a * a / (l * r)``, rounded down; ties rank by ``a``, then by phrase. Pairs are left out if a frequent
    triple around them has at least ``carried`` per cent of their count. A null language is ``und``, a null text is empty, and
    repeated rows count again. Other columns play no part.
    """
    counts = materialize(phrase_counts(docs, min_count, text, lang), "phrase-counts")
    triples, pairs = counts.where("n_words = 3"), counts.where("n_words = 2")
    first, last, head, tail = (F.substring_index("phrase", " ", k) for k in (1, -1, 2, -2))
    strongest = triples.select("lang", F.explode(F.array(head, tail)).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("through"))
    open_pairs = pairs.join(strongest, ["lang", "phrase"], "left").where(
        F.col("through").isNull() | (F.col("through") * 100 < F.col("n") * carried)).select(*counts.columns)

    def cut(k: int, left: Column, right: Column) -> Column:
        return F.struct(F.lit(k).alias("k"), left.alias("left"), right.alias("right"))

    cuts = F.when(F.col("n_words") == 2, F.array(cut(1, first, last))).otherwise(F.array(cut(1, first, tail), cut(2, head, last)))
    cuts = open_pairs.union(triples).select("lang", "phrase", F.col("n").alias("a"), F.explode(cuts).alias("cut")).select("lang", "phrase", "a", "cut.*")
    parts = counts.where((F.col("n_words") < 3) & (F.col("n") >= min_count))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    a, l, r = (f"CAST({c} AS DECIMAL(19, 0))" for c in "alr")
    scored = cuts.withColumn("score", F.expr(f"(1000000 * ({a} * {a})) DIV ({l} * {r})"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    best = best_rows(weakest, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "phrase")
    totals = counts.where("n_words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language of the corpus."""
    return collocations(read_table(spark, data_dir, "documents", spread=False))
