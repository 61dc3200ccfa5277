"""Phrase-finding jobs over per-decade unigram and bigram counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import phrases as ph
from corpusflow.session import materialize, new_run_dir
from corpusflow.sources.sinks import write_phrases
from corpusflow.sources.tables import read_table

FOREGROUND_DECADE = 1980
W_INFO = 100.0
W_PHRASE = 50.0


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    stop = read_table(spark, data_dir, "stopword_list")
    uni = ph.kept_unigrams(read_table(spark, data_dir, "unigram_counts"), stop)
    big = ph.kept_bigrams(read_table(spark, data_dir, "bigram_counts"), stop)
    return uni, big


def stopword_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return ph.stopword_set(read_table(spark, data_dir, "stopword_list"))


def bigram_counts_ingest(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """(w1, w2, decade, n) of well-formed rows; malformed ones go to ``quarantine_dir`` with a reason
    (a fresh folder in the work folder by default)."""
    good, bad = ph.split_bigrams(read_table(spark, data_dir, "bigram_counts"))
    bad.write.mode("overwrite").parquet(quarantine_dir or new_run_dir(spark, "bigrams-quarantine"))
    return good


def stopword_filtered_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir)[1]


def period_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ph.period_counts(_inputs(spark, data_dir)[1], FOREGROUND_DECADE)


def phrase_corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    uni, big = _inputs(spark, data_dir)
    return ph.corpus_stats(uni, ph.period_counts(big, FOREGROUND_DECADE), FOREGROUND_DECADE)


def phrase_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    uni, big = _inputs(spark, data_dir)
    pc = ph.period_counts(big, FOREGROUND_DECADE)
    return ph.attach_word_counts(pc, ph.word_period_counts(uni, FOREGROUND_DECADE)).select("w1", "w2", "x_n", "y_n")


def phrase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    uni, big = _inputs(spark, data_dir)
    return ph.phrase_scores(uni, big, FOREGROUND_DECADE, W_INFO, W_PHRASE)


def phrase_scores_fg_second_word(spark: SparkSession, data_dir: str) -> DataFrame:
    uni, big = _inputs(spark, data_dir)
    return ph.phrase_scores(uni, big, FOREGROUND_DECADE, W_INFO, W_PHRASE, second_word="foreground")


def phrase_finding(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stats_dir: str | None = None,
    k: int = 100,
    fg_period: int = FOREGROUND_DECADE,
    w_info: float = W_INFO,
    w_phrase: float = W_PHRASE,
) -> DataFrame:
    """The k best phrases of the foreground decade; statistics are written apart from them."""
    uni, big = _inputs(spark, data_dir)
    scores = ph.phrase_scores(uni, big, fg_period, w_info, w_phrase)
    top = ph.top_phrases(scores, k).select("w1", "w2", "score", "phraseness", "informativeness")
    top = materialize(top, "phrases")
    write_phrases(top, out_dir or new_run_dir(spark, "phrases-lines"))
    ph.corpus_stats(uni, ph.period_counts(big, fg_period), fg_period).coalesce(1).write.mode("overwrite").json(
        stats_dir or new_run_dir(spark, "phrases-stats")
    )
    return top


def phrases_every_decade(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    uni, big = _inputs(spark, data_dir)
    return ph.phrases_every_period(uni, big, k, W_INFO, W_PHRASE)


def phrase_finding_decades_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus statistics behind ``phrases_every_decade``, a row for each decade as foreground."""
    uni, big = _inputs(spark, data_dir)
    return ph.every_period_stats(uni, big, big.groupBy("w1", "w2").agg(F.sum("n").alias("total")))


# ---------------------------------------------------------------- reference SQL

def word_company_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """When did words change their company? Each word's following words in a decade against those in all other decades."""
    return ph.company_shift(ph.kept_bigrams(read_table(spark, data_dir, "bigram_counts"), read_table(spark, data_dir, "stopword_list")))


_KEPT = """
sw AS (SELECT DISTINCT word FROM stopword_list),
uni AS (SELECT word, decade, n FROM unigram_counts WHERE n IS NOT NULL AND word NOT IN (SELECT word FROM sw)),
parsed AS (SELECT string_split(phrase, ' ') AS p, decade, n FROM bigram_counts),
big AS (SELECT p[1] AS w1, p[2] AS w2, decade, n FROM parsed
        WHERE n IS NOT NULL AND len(p) >= 2 AND p[1] <> '' AND p[2] <> ''
          AND p[1] NOT IN (SELECT word FROM sw) AND p[2] NOT IN (SELECT word FROM sw))"""

STOPWORD_SET_SQL = "SELECT DISTINCT word FROM stopword_list"
BIGRAM_COUNTS_INGEST_SQL = """
SELECT p[1] AS w1, p[2] AS w2, decade, n FROM (SELECT string_split(phrase, ' ') AS p, decade, n FROM bigram_counts)
WHERE n IS NOT NULL AND len(p) >= 2 AND p[1] <> '' AND p[2] <> ''"""
STOPWORD_FILTERED_BIGRAMS_SQL = f"WITH {_KEPT}\nSELECT w1, w2, decade, n FROM big"


def _scores_ctes(fg: int, second_word: str) -> str:
    y_col = "bg" if second_word == "background" else "fg"
    return f"""{_KEPT},
pc AS (SELECT w1, w2, sum(CASE WHEN decade = {fg} THEN n ELSE 0 END)::BIGINT AS fg_n,
              sum(CASE WHEN decade = {fg} THEN 0 ELSE n END)::BIGINT AS bg_n FROM big GROUP BY w1, w2),
wc AS (SELECT word, sum(CASE WHEN decade = {fg} THEN n ELSE 0 END)::BIGINT AS fg,
              sum(CASE WHEN decade = {fg} THEN 0 ELSE n END)::BIGINT AS bg FROM uni GROUP BY word),
st AS (SELECT (SELECT count(*) FROM pc)::BIGINT AS b, (SELECT count(DISTINCT word) FROM uni)::BIGINT AS u,
              (SELECT coalesce(sum(fg_n), 0) FROM pc)::BIGINT AS fg_bigram_total,
              (SELECT coalesce(sum(bg_n), 0) FROM pc)::BIGINT AS bg_bigram_total,
              (SELECT coalesce(sum(n), 0) FROM uni WHERE decade = {fg})::BIGINT AS fg_unigram_total),
pw AS (SELECT pc.w1, pc.w2, fg_n, bg_n, coalesce(x.fg, 0)::BIGINT AS x_n, coalesce(y.{y_col}, 0)::BIGINT AS y_n
       FROM pc LEFT JOIN wc x ON x.word = pc.w1 LEFT JOIN wc y ON y.word = pc.w2),
pr AS (SELECT w1, w2, (fg_n + 1) / (b + fg_bigram_total) AS pfg, (bg_n + 1) / (b + bg_bigram_total) AS pbg,
              (x_n + 1) / (u + fg_unigram_total) AS px, (y_n + 1) / (u + fg_unigram_total) AS py FROM pw, st),
sc AS (SELECT w1, w2, pfg * ln(pfg / (px * py)) AS phraseness, pfg * ln(pfg / pbg) AS informativeness,
              {W_PHRASE} * pfg * ln(pfg / (px * py)) + {W_INFO} * pfg * ln(pfg / pbg) AS score FROM pr)"""


PERIOD_SPLIT_COUNTS_SQL = f"WITH {_scores_ctes(FOREGROUND_DECADE, 'background')}\nSELECT w1, w2, fg_n, bg_n FROM pc"
PHRASE_CORPUS_STATS_SQL = f"WITH {_scores_ctes(FOREGROUND_DECADE, 'background')}\nSELECT * FROM st"
PHRASE_WORD_COUNTS_SQL = f"WITH {_scores_ctes(FOREGROUND_DECADE, 'background')}\nSELECT w1, w2, x_n, y_n FROM pw"
PHRASE_SCORES_SQL = (
    f"WITH {_scores_ctes(FOREGROUND_DECADE, 'background')}\nSELECT w1, w2, phraseness, informativeness, score FROM sc"
)
PHRASE_SCORES_FG_SECOND_WORD_SQL = (
    f"WITH {_scores_ctes(FOREGROUND_DECADE, 'foreground')}\nSELECT w1, w2, phraseness, informativeness, score FROM sc"
)
PHRASE_FINDING_SQL = f"""WITH {_scores_ctes(FOREGROUND_DECADE, 'background')}
SELECT w1, w2, score, phraseness, informativeness FROM sc ORDER BY score DESC, w1, w2 LIMIT 100"""
PHRASE_FINDING_DECADES_STATS_SQL = f"""WITH {_KEPT},
fg AS (SELECT decade, sum(n) AS n FROM big GROUP BY decade)
SELECT decade, (SELECT count(*) FROM (SELECT DISTINCT w1, w2 FROM big)) AS b, (SELECT count(DISTINCT word) FROM uni) AS u,
       n::BIGINT AS fg_bigram_total, ((SELECT sum(n) FROM big) - n)::BIGINT AS bg_bigram_total,
       coalesce((SELECT sum(n) FROM uni WHERE uni.decade = fg.decade), 0)::BIGINT AS fg_unigram_total
FROM fg"""
PHRASES_EVERY_DECADE_SQL = f"""WITH {_KEPT},
ds AS (SELECT DISTINCT decade AS d FROM big),
tot AS (SELECT w1, w2, sum(n) AS total FROM big GROUP BY w1, w2),
bd AS (SELECT w1, w2, decade, sum(n) AS n FROM big GROUP BY ALL),
ud AS (SELECT word, decade, sum(n) AS n FROM uni GROUP BY ALL),
ut AS (SELECT word, sum(n) AS total FROM uni GROUP BY word),
g AS (SELECT (SELECT count(*) FROM tot) AS b, (SELECT count(DISTINCT word) FROM uni) AS u,
             (SELECT sum(total) FROM tot) AS all_b),
ps AS (SELECT d, coalesce((SELECT sum(n) FROM big WHERE decade = d), 0) AS fb,
              coalesce((SELECT sum(n) FROM uni WHERE decade = d), 0) AS fu FROM ds),
c AS (SELECT ds.d, t.w1, t.w2, coalesce(f.n, 0) AS fg_n, t.total - coalesce(f.n, 0) AS bg_n,
             coalesce(x.n, 0) AS x_n, coalesce(yt.total, 0) - coalesce(yd.n, 0) AS y_n,
             g.b, g.u, ps.fb, g.all_b - ps.fb AS bb, ps.fu
      FROM tot t CROSS JOIN ds CROSS JOIN g JOIN ps ON ps.d = ds.d
      LEFT JOIN bd f ON f.w1 = t.w1 AND f.w2 = t.w2 AND f.decade = ds.d
      LEFT JOIN ud x ON x.word = t.w1 AND x.decade = ds.d
      LEFT JOIN ut yt ON yt.word = t.w2
      LEFT JOIN ud yd ON yd.word = t.w2 AND yd.decade = ds.d),
pr AS (SELECT d, w1, w2, (fg_n + 1) / (b + fb) AS pfg, (bg_n + 1) / (b + bb) AS pbg,
              (x_n + 1) / (u + fu) AS px, (y_n + 1) / (u + fu) AS py FROM c),
sc AS (SELECT d, w1, w2, {W_PHRASE} * pfg * ln(pfg / (px * py)) + {W_INFO} * pfg * ln(pfg / pbg) AS score FROM pr),
rk AS (SELECT d, row_number() OVER (PARTITION BY d ORDER BY score DESC, w1, w2) AS rank, w1, w2, score FROM sc)
SELECT d AS decade, rank::INTEGER AS rank, w1, w2, score FROM rk WHERE rank <= 50"""
WORD_COMPANY_SHIFT_SQL = f"""WITH {_KEPT},
c AS (SELECT w1, w2, decade, sum(n)::DOUBLE AS n FROM big WHERE n > 0 GROUP BY ALL),
w AS (SELECT w1, decade, sum(n) AS n FROM c GROUP BY ALL),
d AS (SELECT a.w1, a.decade, a.n AS n, sum(b.n) AS other_n FROM w a JOIN w b ON a.w1 = b.w1 AND a.decade <> b.decade GROUP BY ALL),
f AS (SELECT w1, w2, sum(n) AS n FROM c GROUP BY ALL),
pq AS (SELECT d.*, coalesce(c.n, 0) / d.n AS p, (f.n - coalesce(c.n, 0)) / d.other_n AS q
       FROM d JOIN f USING (w1) LEFT JOIN c ON c.w1 = d.w1 AND c.w2 = f.w2 AND c.decade = d.decade)
SELECT w1 AS word, decade, n::BIGINT AS n, other_n::BIGINT AS other_n,
       round(sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END) / 2, 9) AS shift
FROM pq GROUP BY ALL"""
