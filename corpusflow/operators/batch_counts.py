"""Label counts of words, and Naive Bayes sums, for a batch of documents at a time.

Spark deals documents into batches of bounded size and brings each together with the counts of its own words. In a
batch these are small matrices, so no row is made for every word, document and label.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Documents of a batch, about.
BATCH_DOCS = 8192


def lists(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The values of a list column in one array, and the offsets of its rows in them; a null is an empty list."""
    column = column.combine_chunks()
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return column.flatten(), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions(values: pa.Array, among: pa.Array) -> np.ndarray:
    """Where each value stands in ``among``; -1 if it does not."""
    return pc.fill_null(pc.index_in(values, value_set=among), -1).to_numpy(zero_copy_only=False).astype(np.int64)


def words_by_label(docs: pa.Table, names: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """The distinct words of a batch, and for each the numbers of its labels and its occurrences under them, as lists.

    A word counts once for every time that its document lists the label.
    """
    tokens, ends = lists(docs.column("tokens"))
    labels, label_ends = lists(docs.column("labels"))
    coded = tokens.dictionary_encode()
    words, label = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), positions(labels, names)
    # A document's words, once for each of its labels.
    doc = np.repeat(np.arange(len(docs)), np.diff(label_ends))
    sizes = np.diff(ends)[doc]
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keys, n = np.unique(words[np.repeat(ends[:-1][doc], sizes) + within] * len(names) + np.repeat(label, sizes), return_counts=True)
    return coded.dictionary, *sparse(keys // len(names), keys % len(names), n, len(coded.dictionary))


def sparse(row: np.ndarray, label: np.ndarray, n: np.ndarray, rows: int) -> tuple[pa.Array, pa.Array]:
    """Label numbers and counts, ordered by row, as one list each for every row."""
    offsets = pa.array(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32))
    return (pa.ListArray.from_arrays(offsets, pa.array(label.astype(np.int32))),
            pa.ListArray.from_arrays(offsets, pa.array(n.astype(np.int64))))


def dense(label: pa.ChunkedArray, n: pa.ChunkedArray, labels: int) -> np.ndarray:
    """A matrix of rows x labels from two list columns as ``sparse`` makes them."""
    numbers, ends = lists(label)
    table = np.zeros((len(ends) - 1, labels), dtype=np.int64)
    table[np.repeat(np.arange(len(table)), np.diff(ends)), numbers.to_numpy()] = lists(n)[0].to_numpy()
    return table
