"""Phrase finding: bigrams that are cohesive (phraseness) and typical of one period (informativeness).

Both scores are pointwise KL terms with add-one smoothing (Tomokiyo and Hurst, 2003):

    Pfg = (fg_n+1)/(B+FB)   Pbg = (bg_n+1)/(B+BB)   Px = (x_n+1)/(U+FU)   Py = (y_n+1)/(U+FU)
    phraseness = Pfg ln(Pfg/(Px Py))     informativeness = Pfg ln(Pfg/Pbg)
    score = w_phrase * phraseness + w_info * informativeness

Foreground and background sums come from one conditional aggregation, never from a join of two
count tables. Word counts are attached by joins on the word; a very common first word makes
that join skewed, which adaptive execution splits. Top-k uses TakeOrderedAndProject. The top k of every
period or topic are ranked in a window that gets only the rows which can be among them (see ``in_reach``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.session import materialize

# Scores equal to this many decimals tie.
RANK_DECIMALS = 12

# Parts into which a group's rows are dealt to find out how high its k best lie, for each of the k.
PARTS_PER_PLACE = 4

# Pairs that are scored first to know how high the best lie, for each one wanted: frequent pairs of frequent words score low.
FIRST_SCORED = 10

# Documents whose word pairs one task counts by topic. Most pairs are different, so a task holds nearly all that it counts.
TASK_DOCS = 2048


def stopword_set(stopwords: DataFrame) -> DataFrame:
    """(word): each distinct entry once, compared exactly."""
    return stopwords.select("word").distinct()


def split_bigrams(bigrams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse (phrase, decade, n) into (w1, w2, decade, n) and a quarantine with a reason.

    w1 and w2 are the first two pieces of the phrase split at single spaces.
    """
    pieces = F.split(F.col("phrase"), " ")
    parsed = bigrams.select(
        "phrase",
        pieces.getItem(0).alias("w1"),
        F.when(F.size(pieces) >= 2, pieces.getItem(1)).alias("w2"),
        "decade",
        "n",
    )
    reason = (
        F.when(F.col("n").isNull(), F.lit("null count"))
        .when(F.col("w2").isNull(), F.lit("fewer than two words"))
        .when((F.col("w1") == "") | (F.col("w2") == ""), F.lit("empty word"))
    )
    tagged = parsed.withColumn("reason", reason)
    good = tagged.filter(F.col("reason").isNull()).select("w1", "w2", "decade", "n")
    bad = tagged.filter(F.col("reason").isNotNull()).select("phrase", "decade", "n", "reason")
    return good, bad


def remove_stopwords(bigrams: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Drop bigrams whose first or second word is exactly a stopword (anti joins)."""
    sw = stopword_set(stopwords)
    return (
        bigrams.join(sw.withColumnRenamed("word", "w1"), "w1", "left_anti")
        .join(sw.withColumnRenamed("word", "w2"), "w2", "left_anti")
        .select("w1", "w2", "decade", "n")
    )


def kept_unigrams(unigrams: DataFrame, stopwords: DataFrame) -> DataFrame:
    """(word, decade, n) with a count and not a stopword."""
    sw = stopword_set(stopwords)
    return unigrams.filter(F.col("n").isNotNull()).join(sw, "word", "left_anti").select("word", "decade", "n")


def kept_bigrams(bigrams: DataFrame, stopwords: DataFrame) -> DataFrame:
    good, _ = split_bigrams(bigrams)
    return remove_stopwords(good, stopwords)


def align_counts(fg: DataFrame, bg: DataFrame, keys: tuple[str, ...] = ("w1", "w2")) -> DataFrame:
    """(keys..., fg_n, bg_n) from two separate count tables (keys..., n), missing as 0.

    For counts that come from one table, period_counts avoids this full outer join.
    """
    f = fg.groupBy(*keys).agg(F.sum("n").alias("fg_n"))
    b = bg.groupBy(*keys).agg(F.sum("n").alias("bg_n"))
    return f.join(b, list(keys), "full").select(
        *keys, F.coalesce("fg_n", F.lit(0)).cast("bigint").alias("fg_n"), F.coalesce("bg_n", F.lit(0)).cast("bigint").alias("bg_n")
    )


def period_counts(bigrams: DataFrame, fg_period: int) -> DataFrame:
    """(w1, w2, fg_n, bg_n): sums in the foreground period and in all other periods."""
    in_fg = F.col("decade") == fg_period
    return bigrams.groupBy("w1", "w2").agg(
        F.sum(F.when(in_fg, F.col("n")).otherwise(0)).cast("bigint").alias("fg_n"),
        F.sum(F.when(in_fg, 0).otherwise(F.col("n"))).cast("bigint").alias("bg_n"),
    )


def word_period_counts(unigrams: DataFrame, fg_period: int) -> DataFrame:
    """(word, fg_n, bg_n) of kept unigrams."""
    in_fg = F.col("decade") == fg_period
    return unigrams.groupBy("word").agg(
        F.sum(F.when(in_fg, F.col("n")).otherwise(0)).cast("bigint").alias("fg_n"),
        F.sum(F.when(in_fg, 0).otherwise(F.col("n"))).cast("bigint").alias("bg_n"),
    )


def corpus_stats(unigrams: DataFrame, pcounts: DataFrame, fg_period: int) -> DataFrame:
    """One row: b, u, fg_bigram_total, bg_bigram_total, fg_unigram_total."""
    big = pcounts.agg(
        F.count(F.lit(1)).cast("bigint").alias("b"),
        F.coalesce(F.sum("fg_n"), F.lit(0)).cast("bigint").alias("fg_bigram_total"),
        F.coalesce(F.sum("bg_n"), F.lit(0)).cast("bigint").alias("bg_bigram_total"),
    )
    uni = unigrams.agg(
        F.count_distinct("word").cast("bigint").alias("u"),
        F.coalesce(F.sum(F.when(F.col("decade") == fg_period, F.col("n"))), F.lit(0)).cast("bigint").alias(
            "fg_unigram_total"
        ),
    )
    u = uni.select(F.struct("u", "fg_unigram_total")).scalar()
    return big.select("b", u["u"].alias("u"), "fg_bigram_total", "bg_bigram_total", u["fg_unigram_total"].alias("fg_unigram_total"))


def attach_word_counts(pcounts: DataFrame, wcounts: DataFrame, second_word: str = "background") -> DataFrame:
    """+x_n (w1's foreground count) and +y_n (w2's background count, or foreground), missing as 0."""
    if second_word not in ("background", "foreground"):
        raise ValueError("second_word must be 'background' or 'foreground'")
    x = wcounts.select(F.col("word").alias("w1"), F.col("fg_n").alias("x_n"))
    y = wcounts.select(
        F.col("word").alias("w2"), F.col("bg_n" if second_word == "background" else "fg_n").alias("y_n")
    )
    return (
        pcounts.join(x, "w1", "left")
        .join(y, "w2", "left")
        .select(
            "w1",
            "w2",
            "fg_n",
            "bg_n",
            F.coalesce("x_n", F.lit(0)).cast("bigint").alias("x_n"),
            F.coalesce("y_n", F.lit(0)).cast("bigint").alias("y_n"),
        )
    )


def _score_columns(w_info: float, w_phrase: float) -> list:
    pfg = (F.col("fg_n") + 1) / (F.col("b") + F.col("fg_bigram_total"))
    pbg = (F.col("bg_n") + 1) / (F.col("b") + F.col("bg_bigram_total"))
    px = (F.col("x_n") + 1) / (F.col("u") + F.col("fg_unigram_total"))
    py = (F.col("y_n") + 1) / (F.col("u") + F.col("fg_unigram_total"))
    phraseness = pfg * F.log(pfg / (px * py))
    informativeness = pfg * F.log(pfg / pbg)
    return [
        phraseness.alias("phraseness"),
        informativeness.alias("informativeness"),
        (F.lit(w_phrase) * phraseness + F.lit(w_info) * informativeness).alias("score"),
    ]


def phrase_scores(
    unigrams: DataFrame,
    bigrams: DataFrame,
    fg_period: int,
    w_info: float = 100.0,
    w_phrase: float = 50.0,
    second_word: str = "background",
) -> DataFrame:
    """(w1, w2, phraseness, informativeness, score) of every kept bigram, background-only ones too.

    ``unigrams`` and ``bigrams`` are already cleaned (see kept_unigrams, kept_bigrams).
    """
    pcounts = period_counts(bigrams, fg_period)
    stats = corpus_stats(unigrams, pcounts, fg_period)
    with_words = attach_word_counts(pcounts, word_period_counts(unigrams, fg_period), second_word)
    st = stats.select(F.struct(*stats.columns)).scalar()
    return with_words.select(
        "w1", "w2", "fg_n", "bg_n", "x_n", "y_n", *[st[c].alias(c) for c in stats.columns]
    ).select("w1", "w2", *_score_columns(w_info, w_phrase))


def top_phrases(scores: DataFrame, k: int) -> DataFrame:
    """The k best by score, ties by w1 then w2; fewer if fewer exist."""
    return scores.orderBy(F.desc("score"), "w1", "w2").limit(k)


def in_reach(rows: DataFrame, group: str, k: int, upper: str, scores: DataFrame | None = None, score: str = "score") -> DataFrame:
    """The rows of which ``upper``, the most that their score can be, reaches the k best scores known of their ``group``.

    Rows are dealt to parts by a hash of their words. The k-th highest of the parts' best scores is reached by k rows
    at least, so no row below it is among the k best, and all others stay, ties too. Only maxima are kept for this, however many
    rows there are. ``scores`` are known scores of some rows of each group (by default ``upper`` itself is the score).
    """
    known = rows.withColumnRenamed(upper, "best") if scores is None else scores.withColumnRenamed(score, "best")
    part = F.pmod(F.xxhash64("w1", "w2"), F.lit(PARTS_PER_PLACE * k)).alias("part")
    maxima = known.groupBy(group, part).agg(F.max("best").alias("best"))
    place = F.row_number().over(Window.partitionBy(group).orderBy(F.desc("best")))
    floors = maxima.select(group, "best", place.alias("place")).where(F.col("place") == k).select(group, F.col("best").alias("floor"))
    # One row for each group. Written first, its size is known, so that the rows need not be dealt and sorted by group to join it.
    floors = materialize(floors, "floors")
    slack = 10.0 ** (1 - RANK_DECIMALS)  # scores that tie by rounding differ by less
    return rows.join(floors, group, "left").where(F.col("floor").isNull() | (F.col(upper) >= F.col("floor") - slack)).drop("floor")


def every_period_stats(unigrams: DataFrame, bigrams: DataFrame, totals: DataFrame) -> DataFrame:
    """(decade, b, u, fg_bigram_total, bg_bigram_total, fg_unigram_total) with each bigram period as foreground.

    ``totals`` has one row per bigram with its ``total`` over all periods.
    """
    fg_bigrams = bigrams.groupBy("decade").agg(F.sum("n").alias("fg_bigram_total"))
    fg_unigrams = unigrams.groupBy("decade").agg(F.sum("n").alias("fu"))
    overall = totals.agg(F.struct(F.count(F.lit(1)).alias("b"), F.sum("total").alias("bigrams"))).scalar()
    words = unigrams.agg(F.count_distinct("word")).scalar()
    return (
        fg_bigrams.join(fg_unigrams, "decade", "left")
        .select("*", overall.alias("overall"), words.alias("u"))
        .select(
            "decade",
            "overall.b",
            "u",
            "fg_bigram_total",
            (F.col("overall.bigrams") - F.col("fg_bigram_total")).alias("bg_bigram_total"),
            F.coalesce("fu", F.lit(0)).cast("bigint").alias("fg_unigram_total"),
        )
    )


def phrases_every_period(
    unigrams: DataFrame, bigrams: DataFrame, k: int = 50, w_info: float = 100.0, w_phrase: float = 50.0
) -> DataFrame:
    """(decade, rank, w1, w2, score): the k best bigrams with each period taken as foreground.

    One row per bigram carries its per-period counts as a map (periods are few); each word gets
    one row with its per-period counts, so only two joins are needed for all periods together.
    Scores for every (bigram, period) come from a generator, once to find out how high the k best of each period lie and once
    to rank those that reach as high.
    """
    per_bigram = (
        bigrams.groupBy("w1", "w2", "decade")
        .agg(F.sum("n").alias("n"))
        .groupBy("w1", "w2")
        .agg(F.map_from_entries(F.collect_list(F.struct("decade", "n"))).alias("by_period"), F.sum("n").alias("total"))
    )
    per_word = (
        unigrams.groupBy("word", "decade")
        .agg(F.sum("n").alias("n"))
        .groupBy("word")
        .agg(F.map_from_entries(F.collect_list(F.struct("decade", "n"))).alias("by_period"), F.sum("n").alias("total"))
    )
    period_stats = every_period_stats(unigrams, bigrams, per_bigram)
    # Periods are few: their statistics travel as one array value (a scalar subquery).
    periods_arr = period_stats.agg(F.collect_list(F.struct(*period_stats.columns))).scalar()
    x = per_word.select(F.col("word").alias("w1"), F.col("by_period").alias("x_map"))
    y = per_word.select(F.col("word").alias("w2"), F.col("by_period").alias("y_map"), F.col("total").alias("y_total"))
    joined = materialize(per_bigram.join(x, "w1", "left").join(y, "w2", "left"), "bigrams-with-words")
    exploded = joined.select("w1", "w2", "by_period", "total", "x_map", "y_map", "y_total", F.explode(periods_arr).alias("s"))
    d = F.col("s.decade")
    fg_n = F.coalesce(F.col("by_period")[d], F.lit(0))
    y_fg = F.coalesce(F.col("y_map")[d], F.lit(0))
    scored = exploded.select(
        d.alias("decade"),
        "w1",
        "w2",
        fg_n.alias("fg_n"),
        (F.col("total") - fg_n).alias("bg_n"),
        F.coalesce(F.col("x_map")[d], F.lit(0)).alias("x_n"),
        (F.coalesce(F.col("y_total"), F.lit(0)) - y_fg).alias("y_n"),
        F.col("s.b").alias("b"),
        F.col("s.u").alias("u"),
        F.col("s.fg_bigram_total").alias("fg_bigram_total"),
        F.col("s.bg_bigram_total").alias("bg_bigram_total"),
        F.col("s.fg_unigram_total").alias("fg_unigram_total"),
    ).select("decade", "w1", "w2", *_score_columns(w_info, w_phrase)[2:])
    w = Window.partitionBy("decade").orderBy(F.desc("score"), "w1", "w2")
    return (
        in_reach(scored, "decade", k, "score").withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("decade", F.col("rank").cast("int").alias("rank"), "w1", "w2", "score")
    )


def _topic_counts(docs: DataFrame, stopwords: DataFrame) -> DataFrame:
    """(topic, w1, w2, n): tokens that are no stopwords by the token after them, per topic and under a null topic over all documents.

    w2 is null at the end of a document and before a stopword, where no word pair begins.
    """
    stop = stopword_set(stopwords)
    parts = -(-docs.count() // TASK_DOCS)
    if parts > docs.sparkSession.sparkContext.defaultParallelism:
        # Dealt by a number, as dealing rows out in turn would first sort them.
        docs = docs.withColumn("row", F.monotonically_increasing_id()).repartition(parts, "row").drop("row")
    following = F.slice("tokens", 2, F.size("tokens")).alias("w2")
    tokens = docs.select("topics", F.col("tokens").alias("w1"), following).select("topics", F.inline(F.arrays_zip("w1", "w2")))
    # Stopwords are many of all tokens, so they go before anything is counted.
    kept = tokens.join(stop.withColumnRenamed("word", "w1"), "w1", "left_anti").join(stop, F.col("w2") == F.col("word"), "left")
    topics = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("topics"))).alias("topic")
    return kept.select(topics, "w1", F.when(F.col("word").isNull(), F.col("w2")).alias("w2")).groupBy("topic", "w1", "w2").agg(F.count("*").alias("n"))


def phrases_by_topic(docs: DataFrame, stopwords: DataFrame, k: int = 50, w_info: float = 100.0, w_phrase: float = 50.0) -> DataFrame:
    """(topic, rank, w1, w2, score): the k best word pairs with each topic's documents taken as foreground.

    ``docs`` has the arrays ``topics`` and ``tokens``. Documents may have several topics, so foregrounds overlap; what is
    background for one is all that was counted less its foreground. Scores rank after rounding to ``RANK_DECIMALS``.

    A pair's score is highest if its words occur nowhere else. So the most frequent pairs are scored first, and then
    those that could score as high; only these are joined with the counts of their words. Weights must not be negative.
    """
    counts = materialize(_topic_counts(docs, stopwords), "topic-counts")
    pairs, words = counts.where("w2 IS NOT NULL"), materialize(counts.groupBy("topic", "w1").agg(F.sum("n").alias("n")), "topic-words")
    all_pairs, all_words = (c.where("topic IS NULL").drop("topic").withColumnRenamed("n", "total") for c in (pairs, words))
    pairs, words = pairs.where("topic IS NOT NULL"), words.where("topic IS NOT NULL")
    first = words.select("topic", "w1", F.col("n").alias("x_n"))
    second = words.select("topic", F.col("w1").alias("w2"), F.col("n").alias("y_fg"))
    overall = all_pairs.agg(F.struct(F.count("*").alias("b"), F.sum("total").alias("pairs"))).scalar()
    stats = pairs.groupBy("topic").agg(F.sum("n").alias("fg_bigram_total")).join(
        words.groupBy("topic").agg(F.sum("n").alias("fg_unigram_total")), "topic").select(
        "*", overall.alias("overall"), all_words.agg(F.count("*")).scalar().alias("u")).select(
        "topic", "overall.b", "u", "fg_bigram_total", (F.col("overall.pairs") - F.col("fg_bigram_total")).alias("bg_bigram_total"), "fg_unigram_total")
    score = _score_columns(w_info, w_phrase)[2]

    def scored(some: DataFrame) -> DataFrame:
        return (
            some.join(all_pairs, ["w1", "w2"])
            .withColumn("bg_n", F.col("total") - F.col("fg_n"))
            .drop("total")
            .join(first, ["topic", "w1"])
            .join(second, ["topic", "w2"])
            .join(all_words.withColumnRenamed("w1", "w2"), "w2")
            .withColumn("y_n", F.col("total") - F.col("y_fg"))
            .join(stats, "topic")
            .select("topic", "w1", "w2", score)
        )

    stats = materialize(stats, "topic-stats")
    alone = {"fg_n": F.col("n"), "x_n": F.col("n"), "y_n": F.lit(0), "bg_n": F.lit(0)}
    pairs = pairs.join(stats, "topic").withColumns(alone).select("topic", "w1", "w2", "fg_n", score.alias("most"))
    frequent = materialize(in_reach(pairs, "topic", FIRST_SCORED * k, "most"), "frequent-pairs")
    found = scored(materialize(in_reach(pairs, "topic", k, "most", scored(frequent)), "pairs-in-reach"))
    best = Window.partitionBy("topic").orderBy(F.desc(F.round("score", RANK_DECIMALS)), "w1", "w2")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("topic", "rank", "w1", "w2", "score")


def company_shift(bigrams: DataFrame) -> DataFrame:
    """(word, decade, n, other_n, shift): how far the words that follow a word in a decade differ from those of all others.

    ``bigrams`` is (w1, w2, decade, n). ``shift`` is the Jensen-Shannon divergence in bits between the shares of the
    following words: 0 if they are equal, 1 if none is common to both. A follower that the decade lacks adds half its share elsewhere,
    so these enter as one sum and no table of every word, follower and decade is built.
    """
    counts = bigrams.where("n > 0").groupBy("w1", "w2", "decade").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "followers")
    in_decade = counts.groupBy("w1", "decade").agg(F.sum("n").alias("n_in"))
    words = in_decade.groupBy("w1").agg(F.sum("n_in").alias("n_all"), F.collect_list(F.struct("decade", "n_in")).alias("parts")).select(
        "w1", "n_all", F.inline("parts")).where("n_all > n_in")
    everywhere = counts.groupBy("w1", "w2").agg(F.sum("n").alias("n_pair"), F.collect_list(F.struct("decade", "n")).alias("parts"))
    pairs = everywhere.select("w1", "w2", "n_pair", F.inline("parts")).join(words, ["w1", "decade"])
    here, there = F.col("n") / F.col("n_in"), (F.col("n_pair") - F.col("n")) / (F.col("n_all") - F.col("n_in"))
    middle = (F.col("here") + F.col("there")) / 2
    gain = F.col("here") * F.log2(F.col("here") / middle) + F.when(
        F.col("there") > 0, F.col("there") * F.log2(F.col("there") / middle)).otherwise(0.0)
    other = F.col("n_all") - F.col("n_in")
    summed = pairs.select("*", here.alias("here"), there.alias("there")).groupBy("w1", "decade", "n_in", "n_all").agg(
        F.sum(gain).alias("gain"), F.sum(F.col("n_pair") - F.col("n")).alias("met"))
    return summed.select(F.col("w1").alias("word"), "decade", F.col("n_in").alias("n"), other.alias("other_n"),
                         F.round((F.col("gain") + (other - F.col("met")) / other) / 2, 9).alias("shift"))
