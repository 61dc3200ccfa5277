"""Co-occurrence of items within one record (ordered pairs, self-pairs and repeats included).

A record with k items gives k^2 ordered pairs. Counting works on per-record item counts, so
a record contributes cnt(a) * cnt(b) to (a, b) from its distinct items only, and the global
sum is a partial-then-final aggregation. Pair queries never build the pair table: only requested items are
counted, and each record's counts of these are probed with the requested pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Association scores equal to this many decimals tie.
SCORE_DECIMALS = 6


def record_items(records: DataFrame, list_col: str = "positions", field: str = "org") -> F.Column:
    """The non-null ``field`` of each element of ``list_col``, in order."""
    return F.coalesce(
        F.filter(F.transform(list_col, lambda p: p[field]), lambda x: x.isNotNull()),
        F.array().cast("array<string>"),
    )


def item_counts(items: F.Column) -> F.Column:
    """array<struct<item, cnt>> of the distinct items of one record (bounded by its length)."""
    return F.transform(
        F.array_distinct(items),
        lambda d: F.struct(d.alias("item"), F.size(F.filter(items, lambda x: x == d)).cast("bigint").alias("cnt")),
    )


def cooccurrence_pairs(records: DataFrame, id_col: str = "person_id", items: F.Column | None = None) -> DataFrame:
    """(id, item1, item2): every ordered pair of positions of each record, from a generator."""
    items = record_items(records) if items is None else items
    with_items = records.select(id_col, items.alias("items"))
    return with_items.select(id_col, F.explode("items").alias("item1"), "items").select(
        id_col, "item1", F.explode("items").alias("item2")
    )


def all_pair_counts(records: DataFrame, items: F.Column | None = None) -> DataFrame:
    """(item1, item2, n): sum over records of cnt(a) * cnt(b), pairs with a positive total."""
    items = record_items(records) if items is None else items
    counted = records.select(item_counts(items).alias("c"))
    pairs = counted.select(F.explode("c").alias("a"), "c").select("a", F.explode("c").alias("b"))
    return (
        pairs.groupBy(F.col("a.item").alias("item1"), F.col("b.item").alias("item2"))
        .agg(F.sum(F.col("a.cnt") * F.col("b.cnt")).cast("bigint").alias("n"))
        .filter(F.col("n") > 0)
    )


def count_pair_queries(records: DataFrame, requests: DataFrame, items: F.Column | None = None) -> DataFrame:
    """(item1, item2, n) for requested pairs; a pair requested k times counts k times.

    Requests with a null item are ignored; pairs matching nothing give no row. Items that no request names are
    dropped before anything is counted, so the work follows the requested items and not the length of records.
    """
    items = record_items(records) if items is None else items
    asked = (
        requests.filter(F.col("item1").isNotNull() & F.col("item2").isNotNull())
        .groupBy("item1", "item2")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    named = asked.select(F.explode(F.array("item1", "item2")).alias("item")).distinct()
    numbered = records.select(F.monotonically_increasing_id().alias("record"), items.alias("items"))
    found = numbered.select("record", F.explode("items").alias("item")).join(named, "item", "left_semi")
    counted = (
        found.groupBy("record", "item")
        .agg(F.count("*").alias("cnt"))
        .groupBy("record")
        .agg(F.collect_list(F.struct("item", "cnt")).alias("c"))
        .select(F.map_from_entries("c").alias("m"), F.explode("c").alias("a"))
    )
    probed = counted.join(asked, F.col("a.item") == F.col("item1"))
    return (
        probed.select("item1", "item2", (F.col("a.cnt") * F.coalesce(F.col("m")[F.col("item2")], F.lit(0)) * F.col("k")).alias("n"))
        .groupBy("item1", "item2")
        .agg(F.sum("n").cast("bigint").alias("n"))
        .filter(F.col("n") > 0)
    )


def related_items(records: DataFrame, id_col: str = "person_id", k: int = 10, items: F.Column | None = None) -> DataFrame:
    """(item, rank, related, n, score): for each item the ``k`` others found with it most beyond chance.

    Items belong to an id, whichever of its records name them and how often. ``n`` ids have both items, and the
    score is the log-likelihood ratio of having one against having the other. Only items found together more
    often than by chance are related. Each pair is counted and scored once, so it scores alike from both sides.
    """
    items = record_items(records) if items is None else items
    held = records.select(F.col(id_col).alias("id"), F.explode(items).alias("item")).groupBy("id").agg(
        F.array_sort(F.collect_set("item")).alias("items"))
    single = held.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    after = F.expr("slice(items, place + 2, size(items))")
    pairs = held.select("items", F.posexplode("items").alias("place", "a")).select("a", F.explode(after).alias("b")).groupBy(
        "a", "b").agg(F.count("*").alias("n"))
    counted = pairs.join(single.select(F.col("item").alias("a"), F.col("n").alias("n_a")), "a").join(
        single.select(F.col("item").alias("b"), F.col("n").alias("n_b")), "b").withColumn("total", held.agg(F.count("*")).scalar())
    beyond = counted.where("CAST(n AS DECIMAL(19)) * total > CAST(n_a AS DECIMAL(19)) * n_b")

    def cell(both: str, row: str, column: str) -> F.Column:
        both, row, column = map(F.expr, (both, row, column))
        return F.when(both > 0, both * F.log(both.cast("double") * F.col("total") / (row.cast("double") * column))).otherwise(0.0)

    score = 2 * (cell("n", "n_a", "n_b") + cell("n_a - n", "n_a", "total - n_b") + cell("n_b - n", "total - n_a", "n_b")
                 + cell("total - n_a - n_b + n", "total - n_a", "total - n_b"))
    scored = beyond.select("a", "b", "n", score.alias("score"))
    both = scored.select(F.explode(F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("related")),
                                           F.struct(F.col("b").alias("item"), F.col("a").alias("related")))).alias("p"), "n", "score")
    order = Window.partitionBy("item").orderBy(F.round("score", SCORE_DECIMALS).desc(), "related")
    ranked = both.select("p.*", "n", "score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item", "rank", "related", "n", "score")
