"""Delete passages that stood earlier in the corpus, in whole lines or inside longer ones.

Texts are winnowed: of the hashes of every ``GRAM_WORDS`` consecutive words, the smallest of each ``WINDOW`` neighbours is a
fingerprint. Two texts that share ``GRAM_WORDS + WINDOW - 1`` words in a row, wherever these stand, share a fingerprint inside them.
Whole lines and whole texts of ``GRAM_WORDS`` words or more are fingerprints too, so repeated ones are found at any length.

Places with equal fingerprints are joined: each later one is matched with the first. Neighbouring fingerprints overlap or touch, so
the later places that follow each other cover a repeated passage but for fewer than ``WINDOW`` words at either end. There the match
is extended word by word, as far as the words around the first place are the same. Covered words are deleted.

Every deleted word has an equal one at an earlier place. If the outermost fingerprint of a passage first stood in other surroundings
than the rest of the passage, fewer than ``WINDOW`` words stay at that end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.llm.rows import map_rows
from corpusflow.session import materialize
from corpusflow.sources.tables import read_table

# Words of a fingerprint, and of a passage that is found wherever it stands.
GRAM_WORDS, RUN_WORDS = 25, 50
WINDOW = RUN_WORDS - GRAM_WORDS
# Rows sent on together, and bytes of a text hashed together.
ROWS, HASHED = 1 << 17, 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _hashes(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of each ``values[start:stop]``, the same wherever it stands."""
    power, inverse = (np.cumprod(np.full(len(values), b, dtype=np.uint64)) for b in (_BASE, _INVERSE))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values * power)])
    x = (sums[stop] - sums[start]) * inverse[start]
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_of(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, byte after the last, and hash of each word; words are runs of bytes other than ASCII white space."""
    data = np.frombuffer(text, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(~_SPACE[data], prepend=False, append=False))
    start, stop = edges[::2], edges[1::2]
    parts = np.unique(np.append(np.searchsorted(start, np.arange(0, len(data), HASHED)), len(start)))
    hashes = [np.empty(0, dtype=np.uint64)]
    for a, b in zip(parts[:-1], parts[1:]):
        own = data[start[a] : stop[b - 1]].astype(np.uint64) + np.uint64(1)
        hashes.append(_hashes(own, start[a:b] - start[a], stop[a:b] - start[a]))
    return start, stop, np.concatenate(hashes)


def fingerprints(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Place (first word and word after the last, in one number) and hash of each fingerprint of a text."""
    start, _, words = words_of(text)
    n = len(words)
    if n < GRAM_WORDS:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    first = np.arange(n - GRAM_WORDS + 1)
    grams = _hashes(words, first, first + GRAM_WORDS)
    width = min(WINDOW, len(grams))
    least = np.lib.stride_tricks.sliding_window_view(grams, width).argmin(axis=1) + np.arange(len(grams) - width + 1)
    breaks = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 10)
    lines = np.unique(np.concatenate([[0], np.searchsorted(start, breaks), [n]]))
    long = np.diff(lines) >= GRAM_WORDS
    i = np.concatenate([least, lines[:-1][long], [0]])
    j = np.concatenate([least + GRAM_WORDS, lines[1:][long], [n]])
    at = np.unique(i << 32 | j)
    return at, _hashes(words, at >> 32, at & 0xFFFFFFFF)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (id, row, text) become the places of their fingerprints: id, row, at and gram."""
    names = ["id", "row", "at", "gram"]
    for batch in batches:
        found, of, size = [], [], 0
        for k, text in enumerate(batch.column(2)):
            at, grams = fingerprints((text.as_py() or "").encode())
            found.append((at, grams.view(np.int64)))
            of.append(np.full(len(at), k))
            size += len(at)
            if size and (size >= ROWS or k == batch.num_rows - 1):
                rows = pa.array(np.concatenate(of))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), *(pa.array(np.concatenate(c)) for c in zip(*found))], names=names)
                found, of, size = [], [], 0


ENDS = "row BIGINT, edge BIGINT, room BIGINT, first_row BIGINT, first_edge BIGINT"


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both ends of each stretch that a row's matches cover, beside the same edge at the first place of the outermost match.

    An edge is twice the number of words before it, plus one for the end of a stretch. ``room`` is how far a match inside one
    text can grow before it reaches its own first place.
    """
    for batch in batches:
        found: list[tuple[int, int, int, int, int]] = []
        for row, matches in zip(*(c.to_pylist() for c in batch.columns)):
            def end(match: dict, side: int) -> tuple[int, int, int, int, int]:
                edges = [((at & 0xFFFFFFFF if side else at >> 32) << 1) | side for at in (match["at"], match["first_at"])]
                room = WINDOW if match["first_row"] != row else (match["at"] >> 32) - (match["first_at"] & 0xFFFFFFFF)
                return row, edges[0], room, match["first_row"], edges[1]

            last = None
            for match in sorted(matches, key=lambda m: m["at"]):
                if last is None or match["at"] >> 32 > last["at"] & 0xFFFFFFFF:
                    found += [end(last, 1)] if last else []
                    found.append(end(match, 0))
                    last = match
                elif match["at"] & 0xFFFFFFFF > last["at"] & 0xFFFFFFFF:
                    last = match
            found.append(end(last, 1))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=[c.split()[0] for c in ENDS.split(", ")])


def _around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (row, text, edges) become one row per edge with the hashes of the words beyond it, the closest first."""
    for batch in batches:
        rows, edges, beyond = [], [], []
        for row, text, wanted in zip(*batch.columns):
            words = words_of(text.as_py().encode())[2].astype(np.uint32)
            for edge in wanted.as_py():
                rows.append(row.as_py())
                edges.append(edge)
                beyond.append(_beyond(words, edge).tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int64()), pa.array(edges, pa.int64()), pa.array(beyond, pa.binary())], names=["first_row", "first_edge", "beyond"])


def _beyond(words: np.ndarray, edge: int) -> np.ndarray:
    at = edge >> 1
    return words[at : at + WINDOW - 1] if edge & 1 else words[max(0, at - WINDOW + 1) : at][::-1]


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """``row`` and ``ends`` (edge, room and the words beyond the first place) of the rows of (id, row, text) with matches."""
    places = materialize(docs.select("id", "row", "text").mapInArrow(_places, "id BIGINT, row BIGINT, at BIGINT, gram BIGINT"), "places")
    firsts = places.groupBy("gram").agg(F.min(F.struct("id", "row", "at")).alias("first"), F.count("*").alias("n")).where("n > 1").select(
        "gram", F.col("first.row").alias("first_row"), F.col("first.at").alias("first_at"))
    later = places.select("row", "at", "gram").join(firsts, "gram").where("row <> first_row OR shiftright(at, 32) >= (first_at & 4294967295)")
    matches = later.groupBy("row").agg(F.collect_set(F.struct("at", "first_row", "first_at")).alias("matches"))
    ends = materialize(matches.mapInArrow(_ends, ENDS), "ends")
    wanted = ends.groupBy(F.col("first_row").alias("of")).agg(F.collect_set("first_edge").alias("edges"))
    around = docs.join(wanted, F.col("row") == F.col("of")).select("row", "text", "edges").mapInArrow(
        _around, "first_row BIGINT, first_edge BIGINT, beyond BINARY")
    around = around.groupBy("first_row", "first_edge").agg(F.first("beyond").alias("beyond"))  # rows may repeat
    return ends.join(around, ["first_row", "first_edge"]).groupBy("row").agg(F.collect_list(F.struct("edge", "room", "beyond")).alias("ends"))


def extended(text: bytes, ends: list[dict]) -> list[int]:
    """The stretches between ``ends``, each extended both ways: first byte and byte after the last, in one number."""
    start, stop, words = words_of(text)
    words = words.astype(np.uint32)
    reached = []
    for end in sorted(ends, key=lambda e: e["edge"]):
        own, other = _beyond(words, end["edge"]), np.frombuffer(end["beyond"], dtype=np.uint32)
        most = min(len(own), len(other), end["room"])
        same = int(np.argmin(np.append(own[:most] == other[:most], False)))
        reached.append((end["edge"] >> 1) + (same if end["edge"] & 1 else -same))
    return [int(start[i]) << 32 | int(stop[j - 1]) for i, j in zip(reached[::2], reached[1::2])]


def without_runs(text: bytes, runs: list[int]) -> bytes:
    """The text without the given runs. Lines that are left without words by it go whole."""
    merged: list[list[int]] = []
    for run in sorted(runs):
        start, stop = run >> 32, run & 0xFFFFFFFF
        if merged and (start <= merged[-1][1] or not text[merged[-1][1] : start].strip()):
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    pieces, done = [], 0
    for start, stop in merged:
        line = text.rfind(b"\n", 0, start) + 1
        end = text.find(b"\n", stop)
        end = len(text) if end < 0 else end
        opens, closes = not text[max(line, done) : start].strip() and line >= done, not text[stop:end].strip()
        between = b""
        if opens and closes:
            start, stop = (line, end + 1) if end < len(text) else (max(line - 1, done), end)
        elif closes:
            start, stop = done + len(text[done:start].rstrip(b" \t")), end
        else:
            if not opens and b"\n" in text[start:stop]:
                start, between = done + len(text[done:start].rstrip(b" \t")), b"\n"
            stop = end - len(text[stop:end].lstrip())
        pieces += [text[done:start], between]
        done = stop
    return b"".join([*pieces, text[done:]])


def _row(docs: DataFrame, doc_id: str, text: str) -> tuple[Column, Column]:
    """The id as a number, and what tells rows with other ids or texts apart."""
    number = F.col(f"`{doc_id}`").cast("bigint")
    return number, F.xxhash64(number, F.col(f"`{text}`"))


def without_repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``row`` (each document) beside ``result``: ``text`` without repeated runs, ``n_lines`` and ``n_deleted``, by how many lines it is shorter.

    Rows with smaller ids are earlier, those without an id first of all. Rows that share an id but not the text are documents of their
    own. Of rows with equal id and text one counts as the earliest; in the others a text of ``GRAM_WORDS`` words or more goes whole.
    Null texts stay null.
    """
    number, row = _row(docs, doc_id, text)
    found = repeated_stretches(docs.select(number.alias("id"), row.alias("row"), F.col(f"`{text}`").alias("text"))).withColumnRenamed("row", "of")
    both = docs.select(F.struct("*").alias("row"), row.alias("key")).join(found, F.col("key") == F.col("of"), "left")
    both = both.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("key")))

    def left(values: pa.Array) -> list:
        texts, lines, deleted = [], [], []
        for value in values:
            own, ends, copy = value["text"].as_py(), value["ends"].as_py(), value["copy"].as_py()
            kept = own
            if own and copy > 1 and len(own.encode().split()) >= GRAM_WORDS:
                kept = ""
            elif ends:
                kept = without_runs(own.encode(), extended(own.encode(), ends)).decode()
            texts.append(kept)
            lines.append(0 if own is None else own.count("\n") + 1)
            deleted.append(0 if kept == own else lines[-1] - (kept.count("\n") + 1 if kept else 0))
        return [texts, lines, deleted]

    value = F.struct(F.col(f"row.`{text}`").alias("text"), "ends", "copy")
    return map_rows(both, value, left, "text STRING, n_lines INT, n_deleted INT", ["row"]).select("row.row", "result")


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stood at an earlier place."""
    docs = read_table(spark, data_dir, "documents", spread=False).select("doc_id", "text")
    return without_repeated_runs(docs).select("row.doc_id", "result.*")
