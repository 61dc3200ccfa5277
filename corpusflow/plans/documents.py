"""Language identification of the shared documents with the Naive Bayes operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.text import lower_tokens
from corpusflow.operators import naive_bayes as nb
from corpusflow.plans.sql_fragments import lower_tokens_sql
from corpusflow.sources.tables import read_table


def doc_language_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, label, score): the most likely language of each held-out document.

    Documents with doc_id % 5 = 0 are held out; the others with a language train the model.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.when(F.col("lang").isNotNull(), F.array("lang")).otherwise(F.array().cast("array<string>")).alias("labels"),
        lower_tokens("text").alias("tokens"),
    )
    held_out = F.pmod(F.col("doc_id"), F.lit(5)) == 0
    train = docs.filter(~held_out & (F.size("labels") > 0))
    test = docs.filter(held_out)
    return nb.nb_predict(nb.nb_scores(test, nb.nb_train(train)))


DOC_LANGUAGE_NB_SQL = f"""
WITH d AS (SELECT doc_id, lang, {lower_tokens_sql('text')} AS tokens FROM documents),
train AS (SELECT lang AS label, tokens FROM d WHERE doc_id % 5 <> 0 AND lang IS NOT NULL),
ev AS (SELECT label, word, count(*) AS c FROM (SELECT label, unnest(tokens) AS word FROM train) GROUP BY ALL),
st AS (SELECT label, count(*) AS n_docs, sum(len(tokens)) AS n_tokens FROM train GROUP BY label),
vv AS (SELECT count(DISTINCT word) AS v FROM ev),
stn AS (SELECT label, ln(n_docs / (SELECT sum(n_docs) FROM st)) AS log_prior, ln(n_tokens + v) AS log_norm FROM st, vv),
tf AS (SELECT doc_id, word, count(*) AS tf FROM (SELECT doc_id, unnest(tokens) AS word FROM d WHERE doc_id % 5 = 0)
       WHERE word IN (SELECT word FROM ev) GROUP BY ALL),
m AS (SELECT doc_id, sum(tf) AS m FROM tf GROUP BY doc_id),
sp AS (SELECT doc_id, label, sum(tf * ln(c + 1)) AS s FROM tf JOIN ev USING (word) GROUP BY ALL),
scores AS (SELECT m.doc_id, stn.label, stn.log_prior + coalesce(sp.s, 0) - m.m * stn.log_norm AS score
           FROM m CROSS JOIN stn LEFT JOIN sp ON sp.doc_id = m.doc_id AND sp.label = stn.label)
SELECT doc_id, arg_min(label, (-score, label)) AS label, max(score) AS score FROM scores GROUP BY doc_id"""
