"""Grade the toxicity of texts with a cumulative-link (ordinal) regression on sparse word-stem features.

Grades run from 0 (not toxic) to 3. Labels only say toxic or not, so the grades of toxic training texts come from how
densely they hold stems typical of toxic texts. A stem is the first 4 to 8 letters of a word. Typical stems
are those whose rate in toxic texts is clearly above their rate in others, by a log-likelihood test; occurrences
count once for each different word and preceding word, so that many copies of one text do not make its words
typical. A text's features are the densities of these stems, so long texts are judged like short ones. All grades share
one weight per stem; ordered thresholds part them: P(grade <= k) = sigmoid(threshold_k - weights . features).

The model is fitted on at most ``SAMPLE`` labelled documents (those with the smallest hashed ids) and scores
every document on all its words.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.decontamination import words_of
from corpusflow.llm.rows import map_rows, utf8
from corpusflow.session import materialize
from corpusflow.sources.tables import read_table, table_path

SAMPLE = 10_000
# Lengths of stems, most stems, and the log-likelihood ratio that a stem needs.
STEM_LETTERS = range(4, 9)
FEATURES = 1_000
EVIDENCE = 16.0
GRADES = 4


class StemCounter(dict):
    """Which feature each word belongs to (-1: none), worked out once per word."""

    def __init__(self, stems: list[bytes]):
        super().__init__()
        self.place = {stem: k for k, stem in enumerate(stems)}
        self.lengths = sorted({len(stem) for stem in stems}, reverse=True)

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        found = next((self.place[word[:n]] for n in self.lengths if word[:n] in self.place), -1)
        self[word] = found
        return found

    def densities(self, text: bytes) -> dict[int, float]:
        """The stems in a text and how densely they stand, on a logarithmic scale."""
        words = words_of(text)
        counts = Counter(k for k in map(self.__getitem__, words) if k >= 0)
        return {k: float(np.log1p(300 * n / (len(words) + 30))) for k, n in counts.items()}


@dataclass
class SeverityModel:
    """Stems, their weights, and ordered thresholds."""

    stems: list[bytes]
    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """P(grade = k) for every text's sum of weights."""
        below = 1 / (1 + np.exp(np.clip(scores[:, None] - self.thresholds, -500, 500)))
        return np.diff(np.hstack([np.zeros((len(scores), 1)), below, np.ones((len(scores), 1))]), axis=1)


def fit_cumulative_link(x: np.ndarray, grades: np.ndarray, n_grades: int, l2: float = 0.1, steps: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of an ordinal regression by accelerated gradient descent on the penalized likelihood.

    Thresholds are kept in order through their gaps, which are exponentials of free values.
    """
    n, d = x.shape
    share = np.clip(np.cumsum(np.bincount(grades, minlength=n_grades))[:-1] / max(n, 1), 0.01, 0.99)
    start = np.log(share / (1 - share))
    gaps = np.log(np.maximum(np.diff(start), 0.05))
    p = np.concatenate([np.zeros(d), start[:1], gaps])
    sums, squares = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1):
        thresholds = np.concatenate([p[d : d + 1], p[d] + np.cumsum(np.exp(p[d + 1 :]))])
        edge = np.concatenate([[-np.inf], thresholds, [np.inf]])
        score = x @ p[:d]
        with np.errstate(over="ignore"):
            high, low = 1 / (1 + np.exp(score - edge[grades + 1])), 1 / (1 + np.exp(score - edge[grades]))
        mass = np.maximum(high - low, 1e-12)
        d_high, d_low = high * (1 - high) / mass, low * (1 - low) / mass
        g_edge = np.bincount(grades + 1, d_high, n_grades + 1) - np.bincount(grades, d_low, n_grades + 1)
        g_threshold = g_edge[1:n_grades]
        later = np.cumsum(g_threshold[::-1])[::-1]
        g = np.concatenate([-x.T @ (d_high - d_low) - l2 * p[:d], later[:1], later[1:] * np.exp(p[d + 1 :])]) / max(n, 1)
        sums, squares = 0.9 * sums + 0.1 * g, 0.999 * squares + 0.001 * g * g
        p = p + 0.05 * (sums / (1 - 0.9**step)) / (np.sqrt(squares / (1 - 0.999**step)) + 1e-9)
    return p[:d], np.concatenate([p[d : d + 1], p[d] + np.cumsum(np.exp(p[d + 1 :]))])


def _typical_stems(sample: DataFrame) -> list[bytes]:
    """The stems with the most evidence of toxic texts, none of them the start of another."""

    def contexts(texts: pa.Array) -> list:
        found = []
        for text in utf8(texts):
            words = words_of(text)
            found.append([{"word": w.decode(errors="replace"), "before": b.decode(errors="replace")}
                          for w, b in {*zip(words, [b"", *words])}])
        return [found]

    pairs = map_rows(sample, F.col("text"), contexts, "pairs ARRAY<STRUCT<word: STRING, before: STRING>>", ["toxic"])
    words = pairs.select("row.toxic", F.explode("result.pairs").alias("p")).select("toxic", "p.*").groupBy("word", "before").agg(
        F.max("toxic").alias("a"), F.max(1 - F.col("toxic")).alias("b")).groupBy("word").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    words = materialize(words, "words")
    total = words.agg(F.sum("a").alias("a"), F.sum("b").alias("b")).first()
    share = (total["a"] or 0) / max(1, (total["a"] or 0) + (total["b"] or 0))
    if not 0 < share < 1:
        return []
    stems = words.select(F.explode(F.array_distinct(F.array(*[F.substring("word", 1, n) for n in STEM_LETTERS]))).alias("stem"), "a", "b")
    stems = stems.where(F.char_length("stem") >= STEM_LETTERS[0]).groupBy("stem").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    a, b = F.col("a"), F.col("b")
    ratio = 2 * (a * F.log(a / ((a + b) * share)) + F.when(b > 0, b * F.log(b / ((a + b) * (1 - share)))).otherwise(0.0))
    strong = stems.where((a > 0) & (a > 3 * share * (a + b))).select("stem", ratio.alias("evidence")).where(F.col("evidence") >= EVIDENCE)
    chosen: list[str] = []
    for (stem,) in strong.orderBy(F.desc("evidence"), "stem").limit(FEATURES).select("stem").collect():
        if not any(stem.startswith(s) or s.startswith(stem) for s in chosen):
            chosen.append(stem)
    return [stem.encode() for stem in chosen]


def fit_severity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SeverityModel:
    """Fit on documents (``doc_id``, ``text``) with a label (``doc_id``, ``toxic`` 0 or 1).

    Labels without id or value are ignored. With labels of one kind only, or no typical stem, everything is graded 0.
    """
    chosen = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample)
    known = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "labelled")
    stems = _typical_stems(known)
    if not stems:
        return SeverityModel([], np.zeros(0), np.full(GRADES - 1, 500.0))

    def features(texts: pa.Array) -> list:
        counter = StemCounter(stems)
        found = [counter.densities(t) for t in utf8(texts)]
        return [[list(f) for f in found], [list(f.values()) for f in found]]

    rows = map_rows(known, F.col("text"), features, "stems ARRAY<INT>, densities ARRAY<DOUBLE>", ["toxic"]).select("row.toxic", "result.*").collect()
    x = np.zeros((len(rows), len(stems)))
    for k, r in enumerate(rows):
        x[k, r["stems"]] = r["densities"]
    toxic, held = np.array([r["toxic"] for r in rows]), x.sum(axis=1)
    bounds = np.quantile(held[toxic == 1], [1 / 3, 2 / 3])
    grades = np.where(toxic == 1, 1 + (held > bounds[0]) + (held > bounds[1]), 0).astype(np.int64)
    return SeverityModel(stems, *fit_cumulative_link(x, grades, GRADES))


def grade_toxicity(docs: DataFrame, model: SeverityModel, keep: list[str] | None = None) -> DataFrame:
    """``row`` (each document, or its columns in ``keep``) and ``result``: ``severity`` (expected grade), ``grade``
    (most probable) and ``toxic`` (whether a grade above 0 is more probable than not).

    A null or empty text holds no words and gets the grade of a text without typical stems.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(texts: pa.Array) -> list:
        model = shared.value
        counter = model.__dict__.setdefault("counter", StemCounter(model.stems))
        scores = np.array([sum(model.weights[k] * v for k, v in counter.densities(t).items()) for t in utf8(texts)], dtype=float)
        p = model.probabilities(scores)
        return [p @ np.arange(p.shape[1]), p.argmax(axis=1), p[:, 0] < 0.5]

    return map_rows(docs, F.col("text"), grade, "severity DOUBLE, grade INT, toxic BOOLEAN", keep)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity (0 to 3), most probable grade and toxic or not, for every document."""
    docs = read_table(spark, data_dir, "documents", spread=False)
    model = fit_severity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return grade_toxicity(docs, model, keep=["doc_id"]).select("row.doc_id", "result.*")
