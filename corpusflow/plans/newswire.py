"""Jobs over labelled news documents: count training, word counts, Naive Bayes and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.dates import utc_day
from corpusflow.functions.text import alnum_tokens as alnum_expr
from corpusflow.functions.text import label_list, lower_tokens as lower_expr
from corpusflow.operators import counters, naive_bayes as nb
from corpusflow.operators.backtest import daily_backtest
from corpusflow.operators.phrases import phrases_by_topic
from corpusflow.plans.sql_fragments import alnum_tokens_sql, labels_sql, lower_tokens_sql, raw_tokens_sql
from corpusflow.session import materialize, new_run_dir
from corpusflow.sources.sinks import write_key_values
from corpusflow.sources.tables import read_table


def _newswire(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "newswire")


# ---------------------------------------------------------------- ingest and row-level views


def ingest_labeled_docs(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw news rows into parsed documents and a quarantine with a reason.

    A row is usable when it has at least one label and a body. Both outputs come from one
    projection, so writing them reads the input once per output without any shuffle.
    """
    parsed = raw.select(
        "doc_id",
        label_list("topics").alias("labels"),
        F.col("body").alias("text"),
        "split",
        "received_at",
        "topics",
    )
    reason = (
        F.when((F.size("labels") == 0) & F.col("text").isNull(), F.lit("no labels and no body"))
        .when(F.size("labels") == 0, F.lit("no labels"))
        .when(F.col("text").isNull(), F.lit("no body"))
    )
    tagged = parsed.withColumn("reason", reason)
    docs = tagged.filter(F.col("reason").isNull()).select("doc_id", "labels", "text", "split", "received_at")
    quarantine = tagged.filter(F.col("reason").isNotNull()).select(
        "doc_id", "topics", "text", "split", "received_at", "reason"
    )
    return docs, quarantine


def labeled_docs_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Parsed news documents (doc_id, labels, text, split, received_at), as written to ``out_dir``.

    Bad rows go to ``quarantine_dir`` with a reason. Both are fresh folders in the work folder by default.
    """
    docs, quarantine = ingest_labeled_docs(_newswire(spark, data_dir))
    out_dir = out_dir or new_run_dir(spark, "labeled-docs")
    docs.write.mode("overwrite").parquet(out_dir)
    quarantine.write.mode("overwrite").parquet(quarantine_dir or new_run_dir(spark, "labeled-docs-quarantine"))
    return spark.read.schema(docs.schema).parquet(out_dir)


def alnum_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, tokens) with the count-training tokenizer."""
    return _newswire(spark, data_dir).select("doc_id", alnum_expr("body").alias("tokens"))


def lower_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, tokens) with the classifier's tokenizer."""
    return _newswire(spark, data_dir).select("doc_id", lower_expr("body").alias("tokens"))


def cat_label_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, labels) keeping only top-level codes ending in CAT."""
    return _newswire(spark, data_dir).select("doc_id", label_list("topics", suffix="CAT").alias("labels"))


ALNUM_TOKENS_SQL = f"SELECT doc_id, {alnum_tokens_sql('body')} AS tokens FROM newswire"
LOWER_TOKENS_SQL = f"SELECT doc_id, {lower_tokens_sql('body')} AS tokens FROM newswire"
CAT_LABEL_FILTER_SQL = (
    f"SELECT doc_id, list_filter({labels_sql('topics')}, lambda x: suffix(x, 'CAT')) AS labels FROM newswire"
)
LABELED_DOCS_INGEST_SQL = f"""
SELECT doc_id, labels, body AS text, split, received_at
FROM (SELECT *, {labels_sql('topics')} AS labels FROM newswire)
WHERE len(labels) > 0 AND body IS NOT NULL
"""

# ---------------------------------------------------------------- counting


def word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(word, n): raw white-space tokens of every news body."""
    result = materialize(counters.word_count(_newswire(spark, data_dir), "body"), "word-count")
    write_key_values(result, "word", "n", out_dir or new_run_dir(spark, "word-count-lines"))
    return result


def _counter_docs(spark: SparkSession, data_dir: str, suffix: str | None = None) -> DataFrame:
    return _newswire(spark, data_dir).select(
        label_list("topics", suffix=suffix).alias("labels"), alnum_expr("body").alias("tokens")
    )


def nb_counter_training(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_files: int | None = None
) -> DataFrame:
    """(key, n): the four counter families over every news row, both splits."""
    result = materialize(counters.nb_counters(_counter_docs(spark, data_dir)), "nb-counters")
    write_key_values(result, "key", "n", out_dir or new_run_dir(spark, "nb-counters-lines"), num_files)
    return result


def nb_local_counter_training(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(key, n): the same counters keeping only labels that end in CAT; ids are not needed."""
    result = materialize(counters.nb_counters(_counter_docs(spark, data_dir, suffix="CAT")), "nb-cat-counters")
    write_key_values(result, "key", "n", out_dir or new_run_dir(spark, "nb-cat-counters-lines"))
    return result


WORD_COUNT_SQL = f"""
SELECT w AS word, count(*)::BIGINT AS n
FROM (SELECT unnest({raw_tokens_sql('body')}) AS w FROM newswire)
GROUP BY w
"""


def _counters_sql(label_expr: str) -> str:
    return f"""
WITH d AS (SELECT {label_expr} AS labels, {alnum_tokens_sql('body')} AS tokens FROM newswire),
lab AS (SELECT unnest(labels) AS y, tokens FROM d)
SELECT 'Y=*' AS key, sum(len(labels))::BIGINT AS n FROM d HAVING sum(len(labels)) > 0
UNION ALL SELECT 'Y=' || y, count(*)::BIGINT FROM lab GROUP BY y
UNION ALL SELECT 'Y=' || y || ',W=*', sum(len(tokens))::BIGINT FROM lab GROUP BY y
UNION ALL SELECT 'Y=' || y || ',W=' || w, count(*)::BIGINT
          FROM (SELECT y, unnest(tokens) AS w FROM lab) GROUP BY y, w
"""


NB_COUNTERS_SQL = _counters_sql(labels_sql("topics"))
NB_CAT_COUNTERS_SQL = _counters_sql(f"list_filter({labels_sql('topics')}, lambda x: suffix(x, 'CAT'))")

# ---------------------------------------------------------------- Naive Bayes


def _train_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _newswire(spark, data_dir)
        .filter(F.col("split") == "train")
        .select("doc_id", label_list("topics").alias("labels"), lower_expr("body").alias("tokens"))
    )


def _test_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _newswire(spark, data_dir)
        .filter((F.col("split") == "test") & F.col("doc_id").isNotNull())
        .select("doc_id", label_list("topics").alias("labels"), lower_expr("body").alias("tokens"))
    )


def train_news_model(spark: SparkSession, data_dir: str) -> nb.NBModel:
    return nb.nb_train(_train_docs(spark, data_dir))


def label_token_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, label, word) for every label and token occurrence of training rows."""
    return nb.label_token_pairs(_train_docs(spark, data_dir))


def nb_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.event_counts(_train_docs(spark, data_dir))


def nb_label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.label_stats(_train_docs(spark, data_dir))


def nb_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.vocabulary_size(nb.event_counts(_train_docs(spark, data_dir)))


def word_label_count_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.word_label_counts(nb.event_counts(_train_docs(spark, data_dir)))


def nb_token_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    model = train_news_model(spark, data_dir)
    return nb.token_likelihoods(_test_docs(spark, data_dir), model)


def nb_label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    model = train_news_model(spark, data_dir)
    return nb.nb_scores(_test_docs(spark, data_dir), model)


def nb_classify(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(doc_id, label, score): the best topic of each held-out document."""
    model = train_news_model(spark, data_dir)
    pred = materialize(nb.nb_predict(nb.nb_scores(_test_docs(spark, data_dir), model)), "nb-predictions")
    write_key_values(pred.select("doc_id", F.concat_ws("\t", "label", F.col("score").cast("string")).alias("v")),
                     "doc_id", "v", out_dir or new_run_dir(spark, "nb-predictions-lines"))
    return pred


def nb_train_classify_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hits, total, accuracy) of the classifier over all test rows with an id."""
    test = _test_docs(spark, data_dir)
    model = train_news_model(spark, data_dir)
    pred = nb.nb_predict(nb.nb_scores(test, model))
    return nb.accuracy(test, pred)


_NB_TRAIN_CTES = f"""
train AS (SELECT {labels_sql('topics')} AS labels, {lower_tokens_sql('body')} AS tokens
          FROM newswire WHERE split = 'train'),
lt AS (SELECT unnest(labels) AS label, tokens FROM train),
ev AS (SELECT label, word, count(*)::BIGINT AS c FROM (SELECT label, unnest(tokens) AS word FROM lt) GROUP BY ALL),
st AS (SELECT label, count(*)::BIGINT AS n_docs, sum(len(tokens))::BIGINT AS n_tokens FROM lt GROUP BY label),
vv AS (SELECT count(DISTINCT word)::BIGINT AS v FROM ev),
stn AS (SELECT label, ln(n_docs / (SELECT sum(n_docs) FROM st)) AS log_prior, ln(n_tokens + v) AS log_norm
        FROM st CROSS JOIN vv),
test_rows AS (SELECT doc_id, {labels_sql('topics')} AS labels, {lower_tokens_sql('body')} AS tokens
              FROM newswire WHERE split = 'test' AND doc_id IS NOT NULL),
tf AS (SELECT doc_id, word, count(*)::BIGINT AS tf
       FROM (SELECT doc_id, unnest(tokens) AS word FROM test_rows)
       WHERE word IN (SELECT word FROM ev) GROUP BY ALL)"""

_NB_SCORES_CTES = f"""{_NB_TRAIN_CTES},
m AS (SELECT doc_id, sum(tf) AS m FROM tf GROUP BY doc_id),
sp AS (SELECT doc_id, label, sum(tf * ln(c + 1)) AS s FROM tf JOIN ev USING (word) GROUP BY ALL),
scores AS (SELECT m.doc_id, stn.label, stn.log_prior + coalesce(sp.s, 0) - m.m * stn.log_norm AS score
           FROM m CROSS JOIN stn LEFT JOIN sp ON sp.doc_id = m.doc_id AND sp.label = stn.label),
pred AS (SELECT doc_id, arg_min(label, (-score, label)) AS label, max(score) AS score FROM scores GROUP BY doc_id)"""

NB_LABEL_SCORES_SQL = f"WITH {_NB_SCORES_CTES}\nSELECT doc_id, label, score FROM scores"
NB_CLASSIFY_SQL = f"WITH {_NB_SCORES_CTES}\nSELECT doc_id, label, score FROM pred"
NB_ACCURACY_SQL = f"""WITH {_NB_SCORES_CTES}
SELECT count_if(coalesce(list_contains(t.labels, p.label), false))::BIGINT AS hits, count(*)::BIGINT AS total,
       CASE WHEN count(*) > 0 THEN count_if(coalesce(list_contains(t.labels, p.label), false)) / count(*) END AS accuracy
FROM test_rows t LEFT JOIN pred p USING (doc_id)"""
NB_TOKEN_LIKELIHOODS_SQL = f"""WITH {_NB_TRAIN_CTES}
SELECT tf.doc_id, tf.word, stn.label, tf.tf, ln(coalesce(ev.c, 0) + 1) - stn.log_norm AS log_p
FROM tf CROSS JOIN stn LEFT JOIN ev ON ev.word = tf.word AND ev.label = stn.label"""
NB_EVENT_COUNTS_SQL = f"WITH {_NB_TRAIN_CTES}\nSELECT label, word, c AS n FROM ev"
NB_LABEL_STATS_SQL = f"""WITH {_NB_TRAIN_CTES}
SELECT label, n_docs, n_tokens, ln(n_docs / (SELECT sum(n_docs) FROM st)) AS log_prior FROM st"""
NB_VOCABULARY_SIZE_SQL = f"WITH {_NB_TRAIN_CTES}\nSELECT v FROM vv"
LABEL_TOKEN_PAIRS_SQL = f"""
SELECT doc_id, label, unnest(tokens) AS word FROM (
  SELECT doc_id, unnest(labels) AS label, tokens FROM (
    SELECT doc_id, {labels_sql('topics')} AS labels, {lower_tokens_sql('body')} AS tokens
    FROM newswire WHERE split = 'train'))"""
WORD_LABEL_COUNT_MAPS_SQL = f"""WITH {_NB_TRAIN_CTES}
SELECT word, map_from_entries(list(struct_pack(k := label, v := c) ORDER BY label)) AS counts
FROM ev GROUP BY word"""


# ---------------------------------------------------------------- over time, and by topic


def nb_daily_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """(day, total, hits, accuracy): each UTC day's news labelled by what was known the day before."""
    return daily_backtest(_newswire(spark, data_dir).select(
        utc_day("received_at").alias("day"), label_list("topics").alias("labels"), lower_expr("body").alias("tokens")))


def news_topic_phrases(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """(topic, rank, w1, w2, score): the most cohesive and most typical word pairs of every topic."""
    docs = _newswire(spark, data_dir).select(label_list("topics").alias("topics"), alnum_expr("body").alias("tokens"))
    return phrases_by_topic(docs, read_table(spark, data_dir, "stopword_list"), k)
