"""Find and remove training documents that hold passages of benchmark items, with suffix arrays.

Each slice of the corpus becomes a shard with a suffix array over its words: the sorted order of the
places from which benchmark text can run on for a whole window. Every suffix of every benchmark item
is looked up in it by binary search, which gives all places where the item's words stand verbatim.
A place is left out of the array only if a word that no item has comes too soon after it, so
nothing that could match is lost and the arrays stay small.

Words: A-Z lower-cased, runs of digits, letters and non-ASCII characters. An item is contained through
any ``window`` consecutive words of it; an item with fewer words is one window, an item without words none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpusflow.llm.rows import map_rows, utf8
from corpusflow.session import materialize
from corpusflow.sources.tables import read_table, table_path

WINDOW = 10
# Benchmark words looked up in one pass over the corpus; larger benchmarks take more passes.
BLOCK_WORDS = 2_000_000

# Bytes of words keep their lower-case value, all others become a space; bytes from 0x80 belong to words.
_TO_WORDS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

MATCHES = "n_words BIGINT, hits ARRAY<STRUCT<start: INT, stop: INT>>, items ARRAY<STRING>, longest BIGINT, longest_at BIGINT"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


class ItemSuffixes:
    """The suffixes of a block of benchmark items in sorted order, and the distinct windows that start them."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.ids: dict[bytes, int] = {}
        coded = [(name, [self.ids.setdefault(w, len(self.ids) + 1) for w in words]) for name, words in items if words]
        held: dict[tuple[int, ...], set[str]] = {}
        flat: list[int] = []
        for name, codes in coded:
            for at in range(max(1, len(codes) - window + 1)):
                owners = held.setdefault(tuple(codes[at : at + window]), set())
                if name is not None:
                    owners.add(name)
            flat += [*codes, 0]
        self.text = np.array(flat + [0], dtype=np.int32)
        self.owners = [sorted(owners) for owners in held.values()]
        self.length = np.array([len(codes) for codes in held], dtype=np.int64)
        padded = np.zeros((len(held), window), dtype=">u4")
        for k, codes in enumerate(held):
            padded[k, : len(codes)] = codes
        self.low = _sortable(padded)
        self.high = _sortable(np.where(np.arange(window) < self.length[:, None], padded, 0xFFFFFFFF).astype(">u4"))
        self.order = _sorted_suffixes(self.text, max((len(codes) for _, codes in coded), default=0))
        starts = _sortable(np.append(self.text, np.zeros(window, dtype=np.int32))[self.order[:, None] + np.arange(window)].astype(">u4"))
        #: by window, which of the sorted suffixes start with it
        self.first, self.last = np.searchsorted(starts, self.low, "left"), np.searchsorted(starts, self.high, "right")
        #: by first word, the fewest words that a match starting there needs
        self.least = np.full(len(self.ids) + 1, np.iinfo(np.int32).max, dtype=np.int64)
        if held:
            np.minimum.at(self.least, padded[:, 0].astype(np.int64), self.length)

    def going_on(self, first: np.ndarray, last: np.ndarray, length: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the sorted suffixes from ``first`` to ``last``, alike in ``length`` words, those whose next word is ``word``."""
        bounds = []
        for least in (word, word + 1):
            low, high = first.copy(), last.copy()
            while len(todo := np.flatnonzero(low < high)):
                middle = (low[todo] + high[todo]) // 2
                before = self.text[self.order[middle] + length[todo]] < least[todo]
                low[todo[before]], high[todo[~before]] = middle[before] + 1, middle[~before]
            bounds.append(low)
        return bounds[0], bounds[1]


def _sorted_suffixes(text: np.ndarray, longest: int) -> np.ndarray:
    """Where the suffixes of ``text`` start, in sorted order of their first ``longest`` numbers or more."""
    rank, known = text.astype(np.int64), 1
    while known <= longest:
        following = np.append(rank[known:], np.zeros(min(known, len(rank)), dtype=np.int64))
        _, rank = np.unique(rank * (len(text) + 1) + following, return_inverse=True)
        known *= 2
    return np.argsort(rank, kind="stable")


def _sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian numbers as byte strings, which sort in the same order."""
    return np.ascontiguousarray(rows).view(f"S{4 * rows.shape[1]}").ravel()


def _match(texts: pa.Array, suffixes: ItemSuffixes) -> list:
    """Suffix array of one shard, and what binary search finds in it: a row of ``MATCHES`` per text."""
    words = [words_of(t) for t in utf8(texts)]
    counts = np.array([len(w) for w in words], dtype=np.int64)
    firsts = np.concatenate([[0], np.cumsum(counts + 1)])  # a zero ends every document
    code = np.zeros(firsts[-1] + suffixes.window, dtype=np.int64)
    for at, own in zip(firsts, words):
        code[at : at + len(own)] = np.fromiter(map(suffixes.ids.get, own, (0 for _ in own)), np.int64, len(own))
    unknown = np.flatnonzero(code == 0)
    places = np.flatnonzero(code)
    run = unknown[np.searchsorted(unknown, places)] - places
    places = places[run >= suffixes.least[code[places]]]

    keys = _sortable(code[places[:, None] + np.arange(suffixes.window)].astype(">u4")) if len(places) else np.empty(0, "S1")
    order = np.argsort(keys, kind="stable")
    places, keys = places[order], keys[order]
    low, high = np.searchsorted(keys, suffixes.low, "left"), np.searchsorted(keys, suffixes.high, "right")
    found = np.flatnonzero(high > low)
    sizes = high[found] - low[found]
    window_of = np.repeat(found, sizes)
    places = places[np.repeat(low[found], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)]

    length = suffixes.length[window_of].copy()
    first, last = suffixes.first[window_of], suffixes.last[window_of]
    going = np.arange(len(places))
    while len(going):
        word = code[places[going] + length[going]]
        going, word = going[word > 0], word[word > 0]
        first[going], last[going] = suffixes.going_on(first[going], last[going], length[going], word)
        going = going[first[going] < last[going]]
        length[going] += 1

    edge = np.zeros(len(code) + 1, dtype=np.int64)
    np.add.at(edge, places, 1)
    np.add.at(edge, places + suffixes.length[window_of], -1)
    hit = np.diff(np.concatenate([[0], (np.cumsum(edge) > 0).astype(np.int8)]))
    starts, stops = np.flatnonzero(hit == 1), np.flatnonzero(hit == -1)
    n = len(words)
    spans: list[list] = [[] for _ in range(n)]
    for doc, a, b in zip(np.searchsorted(firsts, starts, "right") - 1, starts, stops):
        spans[doc].append({"start": int(a - firsts[doc]), "stop": int(b - firsts[doc])})
    owner = np.searchsorted(firsts, places, "right") - 1
    items: list[set] = [set() for _ in range(n)]
    for doc, k in {*zip(owner.tolist(), window_of.tolist())}:
        items[doc].update(suffixes.owners[k])
    longest, where = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    for k in np.lexsort((-places, length)):
        longest[owner[k]], where[owner[k]] = length[k], places[k] - firsts[owner[k]]
    return [counts, spans, [sorted(i) for i in items], longest, pa.array(where, mask=longest == 0)]


def _blocks(items: DataFrame, item_id: str, text: str, most: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The benchmark in blocks of at most ``most`` words (or one item), one partition at a time."""
    block, size = [], 0
    for name, body in items.select(F.col(item_id).cast("string"), text).toLocalIterator():
        words = words_of((body or "").encode())
        if block and size + len(words) > most:
            yield block
            block, size = [], 0
        block.append((name, words))
        size += len(words)
    yield block


def _joined_spans(spans: Column) -> Column:
    """Overlapping and touching stretches as one, in order."""
    def add(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        wider = F.struct(last["start"].alias("start"), F.greatest(last["stop"], s["stop"]).alias("stop"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["stop"] >= s["start"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(wider))).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start:int,stop:int>>"), add)


def find_passages(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, text: str = "text", item_id: str = "item_id",
    item_text: str = "text", block_words: int = BLOCK_WORDS, keep: list[str] | None = None,
) -> DataFrame:
    """``row`` (each document, or its columns in ``keep``) and ``result``: where items' windows stand in it.

    ``n_words``; ``hits``, the stretches of words inside any occurrence (start, stop); ``items``, the ids with
    occurring windows; ``longest`` and ``longest_at``, the longest verbatim match and its first word. Null and
    empty texts have no words and no hits. An item without id marks words but is not listed. Repeated rows
    are all kept. A benchmark of several blocks takes one pass over the documents for each, and
    every pass is written before the next.
    """
    state = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("doc"),
        F.col(text).alias("body"),
        F.lit(None).cast(StructType.fromDDL(MATCHES)).alias("before"),
    )
    blocks = _blocks(items, item_id, item_text, block_words)
    block = next(blocks)
    while True:
        following = next(blocks, None)
        suffixes = docs.sparkSession.sparkContext.broadcast(ItemSuffixes(block, window))

        def look(texts: pa.Array, suffixes=suffixes) -> list:
            return _match(texts, suffixes.value)

        found = map_rows(state, F.col("body"), look, MATCHES, ["doc", "before", *["body"] * (following is not None)])
        both = _merged(F.col("row.before"), F.col("result")).alias("result")
        if following is None:
            return found.select(F.col("row.doc").alias("row"), both)
        state = materialize(found.select("row.doc", "row.body", both.alias("before")), "passages")
        block = following


def _merged(before: Column, new: Column) -> Column:
    """What two blocks of the benchmark found in a document, as one result."""
    longer = before["longest"] >= new["longest"]
    return F.when(before.isNull(), new).otherwise(F.struct(
        new["n_words"].alias("n_words"),
        _joined_spans(F.concat(before["hits"], new["hits"])).alias("hits"),
        F.array_sort(F.array_union(before["items"], new["items"])).alias("items"),
        F.greatest(before["longest"], new["longest"]).alias("longest"),
        F.when(longer, before["longest_at"]).otherwise(new["longest_at"]).alias("longest_at"),
    ))


def without_passages(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """The documents that hold no window of any item, with their own columns."""
    return find_passages(docs, items, **settings).where(F.size("result.hits") == 0).select("row.*")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and a digest of the items' ids.

    One row per document: words, words inside any occurrence of ten consecutive item words, number of items
    found, SHA-256 of their comma-joined ids, whether anything was found, and the longest verbatim match.
    """
    found = find_passages(read_table(spark, data_dir, "documents", spread=False),
                          spark.read.parquet(table_path(data_dir, "benchmark")), keep=["doc_id"])
    hit = F.aggregate("result.hits", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "row.doc_id",
        "result.n_words",
        hit.alias("n_hit"),
        F.size("result.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("result.items", ","), 256).alias("items_sha256"),
        (F.size("result.hits") > 0).alias("contaminated"),
        F.col("result.longest").alias("longest_match"),
        F.col("result.longest_at").alias("longest_match_at"),
    )
