"""Identify the language of texts with a bidirectional gated recurrent network over bytes.

The network reads the bytes of each word in both directions and gives every position a probability for each
language; a text's probabilities are the mean over all its positions. As the network sees one word at a time,
a word is computed once for all its occurrences in a slice of texts. It is trained in NumPy by
backpropagation through time on words of at most ``SAMPLE`` documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.rows import map_rows
from corpusflow.sources.tables import read_table

# Training documents, and words drawn from them for each language.
SAMPLE = 4_000
WORDS = 12_000
HIDDEN = 16
# Bytes of a word read at once; longer words are read in pieces, all of which count.
PIECE = 24

_WORD = re.compile(r"[^\W\d_]+")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def words_in(text: str) -> list[bytes]:
    """The runs of letters, lower-cased, as UTF-8 pieces of at most ``PIECE`` bytes."""
    found = [w.encode() for w in _WORD.findall(text.lower())]
    if max(map(len, found), default=0) <= PIECE:
        return found
    return [w[k : k + PIECE] for w in found for k in range(0, len(w), PIECE)]


def padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of byte codes (0 after the end), and their lengths."""
    length = np.fromiter(map(len, words), np.int64, len(words))
    width = int(length.max(initial=1))
    return np.array(words, dtype=f"S{width}").view(np.uint8).reshape(len(words), width), length


@dataclass
class ByteNetwork:
    """Parameters of the network: for each direction byte inputs (256 x 3H), recurrence (H x 3H), bias; and the output layer."""

    languages: list[str]
    p: dict[str, np.ndarray]

    @classmethod
    def start(cls, languages: list[str], hidden: int = HIDDEN, seed: int = 0) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        p = {}
        for side in "fb":
            p["x" + side] = rng.normal(0, 0.3, (256, 3 * hidden))
            p["h" + side] = rng.normal(0, 1 / np.sqrt(hidden), (hidden, 3 * hidden))
            p["c" + side] = np.zeros(3 * hidden)
        p["o"] = rng.normal(0, 0.3, (2 * hidden, len(languages)))
        p["d"] = np.zeros(len(languages))
        return cls(languages, {k: v.astype(np.float32) for k, v in p.items()})

    def states(self, codes: np.ndarray, length: np.ndarray, side: str, trace: list | None = None) -> np.ndarray:
        """Hidden state at every position (time x words x H), read forwards (f) or backwards (b)."""
        x, h, c = self.p["x" + side], self.p["h" + side], self.p["c" + side]
        n, width = codes.shape
        size = h.shape[0]
        out = np.zeros((width, n, size), dtype=np.float32)
        state = np.zeros((n, size), dtype=np.float32)
        inputs = x + c
        for t in range(width) if side == "f" else range(width - 1, -1, -1):
            given, back = inputs[codes[:, t]], state @ h
            gates = _sigmoid(given[:, : 2 * size] + back[:, : 2 * size])
            reset, keep = gates[:, :size], gates[:, size:]
            new = np.tanh(given[:, 2 * size :] + reset * back[:, 2 * size :])
            live = (length > t)[:, None]
            after = np.where(live, keep * state + (1 - keep) * new, state)
            if trace is not None:
                trace.append((t, state, back, reset, keep, new, live))
            out[t] = state = after
        return out

    def positions(self, codes: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Probability of each language at every position (time x words x languages)."""
        both = np.concatenate([self.states(codes, length, "f"), self.states(codes, length, "b")], axis=2)
        scores = both @ self.p["o"] + self.p["d"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True)

    def word_sums(self, words: list[bytes]) -> np.ndarray:
        """For each word the sum of its positions' probabilities."""
        sums = np.zeros((len(words), len(self.languages)), dtype=np.float32)
        order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
        for part in np.array_split(order, max(1, len(order) // 2048)):
            codes, length = padded([words[k] for k in part])
            found = self.positions(codes, length)
            found *= (np.arange(codes.shape[1])[:, None] < length)[:, :, None]
            sums[part] = found.sum(axis=0)
        return sums

    def gradients(self, codes: np.ndarray, length: np.ndarray, language: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all positions, and its gradients by backpropagation through time."""
        traces: dict[str, list] = {"f": [], "b": []}
        both = np.concatenate([self.states(codes, length, s, traces[s]) for s in "fb"], axis=2)
        scores = both @ self.p["o"] + self.p["d"]
        scores -= scores.max(axis=2, keepdims=True)
        p = np.exp(scores)
        p /= p.sum(axis=2, keepdims=True)
        live = (np.arange(codes.shape[1])[:, None] < length)[:, :, None]
        total = float(length.sum())
        rows = np.arange(len(language))
        loss = -float((np.log(p[:, rows, language] + 1e-12) * live[:, :, 0]).sum()) / total
        p[:, rows, language] -= 1
        p *= live / total
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        g["o"] = np.einsum("tnh,tnl->hl", both, p)
        g["d"] = p.sum(axis=(0, 1))
        to_states = p @ self.p["o"].T
        size = self.p["hf"].shape[0]
        for side, own in (("f", to_states[:, :, :size]), ("b", to_states[:, :, size:])):
            h = self.p["h" + side]
            later = np.zeros(own.shape[1:], dtype=np.float32)
            for t, state, back, reset, keep, new, on in reversed(traces[side]):
                d = own[t] + later
                d_new = np.where(on, d * (1 - keep), 0) * (1 - new * new)
                d_keep = np.where(on, d * (state - new), 0) * keep * (1 - keep)
                d_reset = d_new * back[:, 2 * size :] * reset * (1 - reset)
                to_inputs = np.hstack([d_reset, d_keep, d_new])
                to_back = np.hstack([d_reset, d_keep, d_new * reset])
                g["x" + side] += (np.arange(256)[:, None] == codes[:, t]).astype(np.float32) @ to_inputs
                g["c" + side] += to_inputs.sum(axis=0)
                g["h" + side] += state.T @ to_back
                later = np.where(on, d * keep, d) + to_back @ h.T
        return loss, g


def train_network(words: list[bytes], language: np.ndarray, languages: list[str], epochs: int = 4, batch: int = 256, seed: int = 0) -> ByteNetwork:
    """Train on words and the number of each one's language, with Adam."""
    net = ByteNetwork.start(languages, seed=seed)
    rng = np.random.default_rng(seed)
    sums = {k: np.zeros_like(v) for k, v in net.p.items()}
    squares = {k: np.zeros_like(v) for k, v in net.p.items()}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(words))
        for start in range(0, len(order), batch):
            step += 1
            part = order[start : start + batch]
            codes, length = padded([words[k] for k in part])
            _, g = net.gradients(codes, length, language[part])
            rate = 0.01 / (1 + epoch)
            for k, own in g.items():
                sums[k] = 0.9 * sums[k] + 0.1 * own
                squares[k] = 0.99 * squares[k] + 0.01 * own * own
                net.p[k] -= (rate * (sums[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def fit_languages(docs: DataFrame, sample: int = SAMPLE, words: int = WORDS) -> ByteNetwork:
    """Train on documents with a text and a ``lang``: at most ``sample`` of them, spread evenly over the languages.

    Without any such document the network knows no language.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("mixed"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    rng = np.random.default_rng(0)
    drawn: list[bytes] = []
    numbers: list[int] = []
    each = max(1, sample // max(1, len(languages)))
    for number, language in enumerate(languages):
        found: list[bytes] = []
        # About twice as many as wanted are sorted, not all of the language.
        most = min(2**63 - 1, 2**64 * (2 * each + 100) // counts[language] - 2**63)
        chosen = known.where((F.col("lang") == language) & (F.col("mixed") <= most)).orderBy("mixed").limit(each)
        for (text,) in chosen.select("text").toLocalIterator():
            own = words_in(text)
            found += [own[k] for k in rng.choice(len(own), min(len(own), 1 + 4 * words // each), replace=False)] if own else []
        if found:
            drawn += [found[k] for k in rng.choice(len(found), words)]
            numbers += [number] * words
    return train_network(drawn, np.array(numbers, dtype=np.int64), languages)


def identify(docs: DataFrame, net: ByteNetwork, keep: list[str] | None = None) -> DataFrame:
    """``row`` (each document, or its columns in ``keep``) and ``result``: ``lang_pred`` and its probability ``score``.

    A text that is null or has no letter is ``und`` with score 0. Nothing but the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def predict(texts: pa.Array) -> list:
        net = shared.value
        place: dict[bytes, int] = {}
        numbers = [np.array([place.setdefault(w, len(place)) for w in words_in(t or "")], dtype=np.int64) for t in texts.to_pylist()]
        sums = net.word_sums(list(place)) if place and net.languages else np.zeros((len(place), 1))
        names, scores = [], []
        for own in numbers:
            total = sums[own].sum(axis=0, dtype=np.float64) if len(own) and net.languages else np.zeros(1)
            best = int(total.argmax())
            names.append(net.languages[best] if total[best] > 0 else "und")
            scores.append(total[best] / total.sum() if total[best] > 0 else 0.0)
        return [names, scores]

    return map_rows(docs, F.col("text"), predict, "lang_pred STRING, score DOUBLE", keep)


def held_out(doc_id: Column) -> Column:
    """Every fifth document, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a network that has not seen the documents marked ``held_out``."""
    docs = read_table(spark, data_dir, "documents", spread=False)
    net = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs, net, keep=["doc_id"])
    return found.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "result.*")
