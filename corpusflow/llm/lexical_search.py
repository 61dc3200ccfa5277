"""The documents that rank highest for each of many items, in one pass over the corpus.

The search is reversed: not the documents but the items' terms are indexed. The inverted index goes to every task, and the
term counts of each document stream through it. A task keeps the ``k`` best documents of each item so far, so its memory
and its output do not depend on how many documents it reads. The tasks' lists are merged in two steps.

A score is a sum of term weights, rarer terms weighing more, each times a share that rises with the term's occurrences and
falls with the document's length. Weights are whole numbers, so scores do not depend on the order of additions.

Terms are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from corpusflow.llm.decontamination import words_of
from corpusflow.llm.ranking import best_rows
from corpusflow.llm.rows import map_rows, utf8
from corpusflow.session import materialize
from corpusflow.sources.tables import read_table, table_path

# Entries (item, term) of the index that one pass over the documents carries; larger sets of items take more passes.
BLOCK_ENTRIES = 2_000_000
# Scores held at once while a task goes through its documents.
SCORES = 1 << 21
_NO_ID = np.iinfo(np.int64).max


class ItemIndex:
    """Inverted index of a block of items: for every term the items that have it."""

    def __init__(self, items: list[tuple[object, set[bytes]]]):
        self.names = [name for name, _ in items]
        self.terms: dict[bytes, int] = {}
        coded = [[self.terms.setdefault(t, len(self.terms)) for t in sorted(own)] for _, own in items]
        term = np.array([t for own in coded for t in own], dtype=np.int64)
        item = np.repeat(np.arange(len(items)), [len(own) for own in coded])
        self.items = item[np.argsort(term, kind="stable")]
        self.count = np.bincount(term, minlength=len(self.terms))
        self.first = np.cumsum(self.count) - self.count


def _blocks(items: DataFrame, item_id: str, text: str, most: int) -> Iterator[list[tuple[object, set[bytes]]]]:
    """The items with their terms, in blocks of at most ``most`` entries (or one item), fetched a partition at a time."""
    block, size = [], 0
    whole = items.groupBy(F.col(item_id).alias("name")).agg(F.array_join(F.collect_set(text), " ").alias("text"))
    for name, body in whole.toLocalIterator():
        terms = set(words_of(body.encode()))
        if block and size + len(terms) > most:
            yield block
            block, size = [], 0
        block.append((name, terms))
        size += len(terms)
    yield block


def _term_counts(texts: pa.Array, terms: dict[bytes, int]) -> list:
    """Each text's number of terms, and which indexed terms it has how often."""
    words = [words_of(t) for t in utf8(texts)]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    code = np.fromiter((c for own in words for c in map(terms.get, own, repeat(-1))), np.int64, sizes.sum())
    key = (np.repeat(np.arange(len(words)), sizes) * len(terms) + code)[code >= 0]
    key, times = np.unique(key, return_counts=True)
    text, term = np.divmod(key, max(1, len(terms)))
    ends = np.searchsorted(text, np.arange(len(words) + 1)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (term, times)]
    return [sizes, *lists]


def _document_frequencies(batches: Iterator[pa.RecordBatch], n_terms: int) -> Iterator[pa.RecordBatch]:
    """In how many documents of this task each indexed term occurs."""
    held = np.zeros(n_terms, dtype=np.int64)
    for batch in batches:
        held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
    term = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held[term])], names=["term", "df"])


class _Best:
    """The ``k`` highest-scoring documents of every item so far; of equal scores the smallest ids stay."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.item = self.score = self.doc = np.empty(0, dtype=np.int64)
        self.least = np.ones(n_items, dtype=np.int64)

    def offer(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of some documents (rows) for all items (columns)."""
        row, item = np.nonzero(scores >= self.least)
        item, score, doc = (np.concatenate(p) for p in (
            (self.item, item), (self.score, scores[row, item]), (self.doc, docs[row])))
        order = np.lexsort((doc, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        keep = place < self.k
        self.item, self.score, self.doc = item[keep], score[order][keep], doc[order][keep]
        full = place[keep] == self.k - 1
        self.least[self.item[full]] = self.score[full]


def _search(batches: Iterator[pa.RecordBatch], index: ItemIndex, weight: np.ndarray, n_docs: int, n_words: int, k: int,
            names: pa.DataType) -> Iterator[pa.RecordBatch]:
    """The best documents of this task for every item, from rows of (doc, n, terms, times)."""
    best = _Best(len(index.names), k)
    for batch in batches:
        ids = batch.column(0).fill_null(_NO_ID).to_numpy()
        length = np.array([10 + 90 * n * n_docs // max(1, n_words) for n in batch.column(1).to_pylist()], dtype=np.int64)
        ends = np.concatenate([[0], np.cumsum(batch.column(2).value_lengths().to_numpy())])
        all_terms, all_times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
        entries = np.concatenate([[0], np.cumsum(index.count[all_terms])])[ends]
        start = 0
        while start < len(ids):
            stop = int(np.searchsorted(entries, entries[start] + SCORES, "right")) - 1
            stop = max(start + 1, min(stop, start + SCORES // max(1, len(index.names)), len(ids)))
            part = slice(ends[start], ends[stop])
            term, times = all_terms[part], all_times[part]
            row = np.repeat(np.arange(stop - start), np.diff(ends[start : stop + 1]))
            gain = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * length[start:stop][row]))
            many = index.count[term]
            entry = np.arange(many.sum()) + np.repeat(index.first[term] - np.cumsum(many) + many, many)
            scores = np.zeros((stop - start, len(index.names)), dtype=np.int64)
            np.add.at(scores.reshape(-1), np.repeat(row * len(index.names), many) + index.items[entry], np.repeat(gain, many))
            best.offer(ids[start:stop], scores)
            start = stop
    yield pa.RecordBatch.from_arrays([
        pa.array([index.names[i] for i in best.item], names), pa.array(best.doc, mask=best.doc == _NO_ID), pa.array(best.score),
    ], names=["item_id", "doc_id", "score"])


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` documents that score highest for each item.

    Only documents with a score above 0 rank; equal scores rank by id, a null id last. Null and empty texts have no terms:
    such documents are found by nothing and do not count, such items find nothing. Each of several rows with one document id
    ranks for itself. Rows that share an item id, null included, are one item with the terms of all.
    """
    spark = docs.sparkSession
    ranked = None
    for block in _blocks(items, item_id, item_text, block_entries):
        index = spark.sparkContext.broadcast(ItemIndex(block))
        n_terms = len(index.value.terms)

        def count(texts: pa.Array, index=index) -> list:
            return _term_counts(texts, index.value.terms)

        counted = map_rows(docs, F.col(text), count, "n BIGINT, terms ARRAY<INT>, times ARRAY<INT>", [doc_id])
        counts = materialize(counted.select(F.col(f"row.`{doc_id}`").cast("bigint").alias("doc"), "result.*"), "term-counts")
        n_docs, n_words = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        found = counts.select("terms").mapInArrow(
            lambda batches, n=n_terms: _document_frequencies(batches, n), "term BIGINT, df BIGINT").groupBy("term").agg(F.sum("df"))
        weight = np.zeros(n_terms, dtype=np.int64)
        for term, df in found.toLocalIterator():
            weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        schema = StructType([
            StructField("item_id", items.schema[item_id].dataType), StructField("doc_id", LongType()), StructField("score", LongType())])

        def search(batches: Iterator[pa.RecordBatch], index=index, weight=weight, n_docs=n_docs, n_words=n_words, schema=schema):
            from pyspark.sql.pandas.types import to_arrow_type

            return _search(batches, index.value, weight, n_docs, n_words, k, to_arrow_type(schema[0].dataType))

        best = counts.where("size(terms) > 0").mapInArrow(search, schema)
        ranked = best if ranked is None else ranked.union(best)
    ranked = best_rows(ranked, "item_id", [F.desc("score"), F.asc_nulls_last("doc_id")], k, "doc_id")
    return ranked.select("item_id", "rank", "doc_id", "score")


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents", spread=False), spark.read.parquet(table_path(data_dir, "benchmark")))
