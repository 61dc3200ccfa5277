"""Multinomial Naive Bayes with add-one smoothing and an unsmoothed prior, as sparse joins.

score(d, y) = ln(n(y)/sum n) + sum_w tf(d,w) ln(c(y,w)+1) - m(d) ln(T(y)+V)

where m(d) counts d's token occurrences whose word is in the vocabulary. Zero counts add nothing
to the middle term, so no documents x words x labels table is ever built: test words join the
per-word label counts (one row per word), each document's words are brought together and summed per
label there, and only the final, label-count-bounded densification touches every label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.session import materialize

# Scores equal to this many decimals tie.
SCORE_DECIMALS = 9


def label_token_pairs(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(doc_id, label, word): every label occurrence paired with every token occurrence."""
    return (
        docs.select(id_col, F.explode("labels").alias("label"), "tokens")
        .select(id_col, "label", F.explode("tokens").alias("word"))
    )


def event_counts(docs: DataFrame) -> DataFrame:
    """(label, word, n): token occurrences per label, once per label occurrence."""
    return (
        docs.select(F.explode("labels").alias("label"), "tokens")
        .select("label", F.explode("tokens").alias("word"))
        .groupBy("label", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def label_stats(docs: DataFrame) -> DataFrame:
    """(label, n_docs, n_tokens, log_prior) over label occurrences; the prior is unsmoothed."""
    per_label = (
        docs.select(F.explode("labels").alias("label"), F.size("tokens").alias("nt"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.sum("nt").cast("bigint").alias("n_tokens"))
    )
    # The label table is small; a global window over it is one task on a bounded input.
    total = F.sum("n_docs").over(Window.partitionBy())
    return per_label.select(
        "label", "n_docs", "n_tokens", F.log(F.col("n_docs") / total).alias("log_prior")
    )


def vocabulary_size(counts: DataFrame) -> DataFrame:
    """(v): exact number of distinct words with a positive count."""
    return counts.agg(F.count_distinct("word").cast("bigint").alias("v"))


def word_label_counts(counts: DataFrame) -> DataFrame:
    """(word, counts map<label, n>), labels in ascending order; one row per word."""
    return counts.groupBy("word").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("label", "n")))).alias("counts")
    )


@dataclass
class NBModel:
    """A fitted model: sparse counts, per-word maps, label statistics and vocabulary size."""

    counts: DataFrame
    word_maps: DataFrame
    stats: DataFrame
    vocab: DataFrame

    def stats_with_norm(self) -> DataFrame:
        """(label, log_prior, log_norm) with log_norm = ln(T(y) + V); V enters as a scalar subquery."""
        v = self.vocab.select("v").scalar()
        return self.stats.select("label", "log_prior", F.log(F.col("n_tokens") + v).alias("log_norm"))

    def label_array(self) -> F.Column:
        """Every label's statistics as one array value (a scalar subquery), in label order.

        Rows expand it with a generator instead of a join; there is one entry per class.
        """
        return self.stats_with_norm().agg(F.array_sort(F.collect_list(F.struct("label", "log_prior", "log_norm")))).scalar()


# Marker word of the rows counting label occurrences; tokens are never empty.
_LABEL_MARK = ""


def nb_train(docs: DataFrame) -> NBModel:
    """Fit on rows with ``labels`` and ``tokens`` arrays.

    One aggregation yields both the event counts and, under an empty-word marker, each
    label's occurrences. That table is checkpointed to the shared folder, so the model's
    other tables and the size checks before broadcasting read it instead of the documents.
    """
    marked = F.concat(F.array(F.lit(_LABEL_MARK)), F.col("tokens"))
    agg = (
        docs.select(F.explode("labels").alias("label"), "tokens")
        .select("label", F.explode(marked).alias("word"))
        .groupBy("label", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    agg = materialize(agg, "nb-counts")
    counts = agg.filter(F.col("word") != _LABEL_MARK)
    per_label = agg.groupBy("label").agg(
        F.sum(F.when(F.col("word") == _LABEL_MARK, F.col("n"))).cast("bigint").alias("n_docs"),
        F.coalesce(F.sum(F.when(F.col("word") != _LABEL_MARK, F.col("n"))), F.lit(0)).cast("bigint").alias("n_tokens"),
    )
    total = F.sum("n_docs").over(Window.partitionBy())
    stats = per_label.select("label", "n_docs", "n_tokens", F.log(F.col("n_docs") / total).alias("log_prior"))
    return NBModel(counts, word_label_counts(counts), stats, vocabulary_size(counts))


def term_frequencies(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(doc_id, word, tf), pooling the tokens of rows that share an id."""
    return (
        docs.select(id_col, F.explode("tokens").alias("word"))
        .groupBy(id_col, "word")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def _known_terms(test: DataFrame, words: DataFrame, id_col: str) -> DataFrame:
    # Shuffle join on word; AQE splits a hot word's partition (skew join) if one dominates.
    return term_frequencies(test, id_col).join(words, "word")


def token_likelihoods(test: DataFrame, model: NBModel, id_col: str = "doc_id") -> DataFrame:
    """(doc_id, word, label, tf, log_p) for every known test word and every training label."""
    labels = model.label_array()
    return (
        _known_terms(test, model.word_maps, id_col)
        .select(id_col, "word", "tf", "counts", F.explode(labels).alias("st"))
        .select(
            id_col,
            "word",
            F.col("st.label").alias("label"),
            "tf",
            (F.log(F.coalesce(F.col("counts")[F.col("st.label")], F.lit(0)) + 1) - F.col("st.log_norm")).alias("log_p"),
        )
    )


def known_term_sums(known: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(doc_id, m, s): a document's known token occurrences, and by label its sum of tf ln(count + 1).

    ``known`` is (doc_id, word, tf, places, n), one row per known word of a document: ``n`` has the word's counts under the
    labels numbered in ``places``. The keys of ``s`` are these numbers.
    """
    # A document's words meet before they are spread over the labels. Spread where they lie, nearly every place would
    # send on a sum for each document and label. A label-less row per word carries tf, so m(d) comes out of the same aggregation.
    parts = known.select(id_col, "tf", "places", "n").repartition(id_col).select(
        id_col,
        "tf",
        F.inline(F.arrays_zip(F.concat(F.array(F.lit(None).cast("int")), "places").alias("place"), F.concat(F.array(F.lit(0)), "n").alias("n"))),
    )
    value = F.when(F.col("place").isNull(), F.col("tf").cast("double")).otherwise(F.col("tf") * F.log(F.col("n") + 1))
    per_label = parts.groupBy(id_col, "place").agg(F.sum(value).alias("v"))
    return per_label.groupBy(id_col).agg(
        F.sum(F.when(F.col("place").isNull(), F.col("v"))).alias("m"),
        F.map_from_entries(F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "v")))).alias("s"),
    )


def nb_scores(test: DataFrame, model: NBModel, id_col: str = "doc_id") -> DataFrame:
    """(doc_id, label, score) for every document with a known token and every training label."""
    labels = model.label_array()
    # Labels are numbered once for each word, so that documents gather short numbers instead of names.
    places = F.transform(F.map_keys("counts"), lambda y: F.array_position("names", y).cast("int"))
    words = model.word_maps.select("*", labels["label"].alias("names")).select("word", places.alias("places"), F.map_values("counts").alias("n"))
    per_doc = known_term_sums(_known_terms(test, words, id_col), id_col)
    return per_doc.select(id_col, "m", "s", F.posexplode(labels).alias("place", "st")).select(
        id_col,
        F.col("st.label").alias("label"),
        (F.col("st.log_prior") + F.coalesce(F.col("s")[F.col("place") + 1], F.lit(0.0)) - F.col("m") * F.col("st.log_norm")).alias(
            "score"
        ),
    )


def nb_predict(scores: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(doc_id, label, score): the best label per document, ties to the smallest label.

    Scores are compared after rounding, since sums taken in another order differ in their last digits.
    """
    best = F.min(F.struct((-F.round("score", SCORE_DECIMALS)).alias("neg"), "label", "score")).alias("best")
    return scores.groupBy(id_col).agg(best).select(id_col, "best.label", "best.score")


def accuracy(gold: DataFrame, predictions: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(hits, total, accuracy) over **all** gold rows; rows without a prediction are misses."""
    joined = gold.select(id_col, "labels").join(
        predictions.select(id_col, F.col("label").alias("pred")), id_col, "left"
    )
    hits = F.count_if(F.coalesce(F.array_contains("labels", F.col("pred")), F.lit(False)))
    total = F.count(F.lit(1))
    return joined.agg(hits.cast("bigint").alias("hits"), total.cast("bigint").alias("total")).select(
        "hits", "total", F.when(F.col("total") > 0, F.col("hits") / F.col("total")).alias("accuracy")
    )
