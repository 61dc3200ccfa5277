"""Mix sources to target weights: how many copies of each document, by pivotal dependent rounding.

A source whose target is ``f`` times its size needs ``f`` copies of each document, which is rarely a whole
number. Every document gets the whole part; the fractions are settled by the pivotal method: two documents
meet, and words move at random from one fraction to the other until one of them is 0 or 1, so that the
expected copies stay as they are and the words taken do not change. The other goes on to meet the next.
Documents meet within small groups of like size, and what a group leaves unsettled (one document)
moves up a tree of groups, so no group holds more than a few hundred rows, however large a source is. The last
few documents of each range of sizes are settled from large to small, each against the words still owed.

Only DataFrame expressions are used. All random draws come from document ids, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.session import materialize
from corpusflow.sources.tables import read_table

# Source weights, repeated over the sources in order of their names.
WEIGHTS = (1, 2, 3)
# Most copies of a document that a mix may take.
MOST_COPIES = 3
# Documents that meet in one group of the tree, on average.
GROUP = 256
# Documents of each range of sizes that a source keeps to its last group.
LAST = 8

_UNIT = "struct<id:bigint,size:bigint,p:double,draw:double>"
_DONE = "array<struct<id:bigint,up:int>>"


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target``: all words shared by weight, none above ``most`` times its size.

    Sources are ordered by code point, null last. What a full source cannot take is shared again by
    weight among the others. That ends at one level (words per unit of weight) for all that are not full:
    with sources sorted by the level at which they fill up, it is the first that the next source does not reach.
    """
    ranked = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size",
        F.get(F.array(*map(F.lit, weights)),
              (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)).alias("weight"))
    fills = (most * F.col("source_size") / F.col("weight")).alias("fills")
    rest = Window.orderBy("fills", F.col("source").asc_nulls_last()).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    full = most * (total - F.sum("source_size").over(rest))
    levels = ranked.select("*", fills).select("*", ((total - full) / F.sum("weight").over(rest)).alias("level"))
    level = F.min_by(F.when(F.col("level") <= F.col("fills"), F.col("level")),
                     F.when(F.col("level") <= F.col("fills"), F.col("fills"))).over(Window.partitionBy())
    return levels.select("source", "source_size",
                         F.least(F.lit(most) * F.col("source_size"), level * F.col("weight")).cast("double").alias("target"))


def _meet(state: Column, new: Column) -> Column:
    """The carried document meets ``new``: one is settled (added to ``done``), the other is carried on."""
    old, done = state["carry"], state["done"]
    # Words that could move from the new document to the carried one, and back.
    taken = F.least(new["p"] * new["size"], (1 - old["p"]) * old["size"])
    given = F.least(old["p"] * old["size"], (1 - new["p"]) * new["size"])
    to_old = new["draw"] * (taken + given) < given

    def settle(loser: Column, up: int, other: Column, words: Column) -> Column:
        return F.struct(
            F.struct(other["id"].alias("id"), other["size"].alias("size"),
                     F.least(F.lit(1.0), F.greatest(F.lit(0.0), other["p"] + words / other["size"])).alias("p"),
                     other["draw"].alias("draw")).alias("carry"),
            F.concat(done, F.array(F.struct(loser["id"].alias("id"), F.lit(up).alias("up")))).alias("done"))

    return (
        F.when(old.isNull(), F.struct(new.alias("carry"), done.alias("done")))
        .when(to_old & (new["p"] * new["size"] <= (1 - old["p"]) * old["size"]), settle(new, 0, old, new["p"] * new["size"]))
        .when(to_old, settle(old, 1, new, -(1 - old["p"]) * old["size"]))
        .when(old["p"] * old["size"] <= (1 - new["p"]) * new["size"], settle(old, 0, new, old["p"] * old["size"]))
        .otherwise(settle(new, 1, old, -(1 - new["p"]) * new["size"])))


def _owed(state: Column, new: Column) -> Column:
    """The last documents, from large to small: one is taken if that brings the words taken nearer the target."""
    owed = state["owed"] + new["p"] * new["size"]
    up = (2 * owed >= new["size"]).cast("int")
    return F.struct((owed - up * new["size"]).alias("owed"),
                    F.concat(state["done"], F.array(F.struct(new["id"].alias("id"), up.alias("up")))).alias("done"))


def _branches(count: Column, group: int) -> Column:
    """Groups for so many units; small counts keep ``LAST`` units apart, which are settled together at the end."""
    return F.greatest(F.ceil(count / group), F.least(count, F.lit(LAST)))


def settle_fractions(units: DataFrame, group: int = GROUP, seed: int = 0) -> DataFrame:
    """``source``, ``id`` and ``up`` (0 or 1) for units of ``source``, ``id``, ``size`` above 0 and fraction ``p``."""
    draw = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)).alias("draw")
    units = units.select("source", "id", F.struct("id", "size", "p", draw).cast(_UNIT).alias("unit"),
                         F.floor(F.log2("size")).alias("range"), F.xxhash64("id", F.lit(seed + 1)).alias("mixed"))
    counts = units.groupBy("source", "range").count()
    most = counts.agg(F.max("count")).first()[0] or 0
    # Branches of the tree at its lowest level: enough that a group has about ``group`` units.
    units = units.join(counts.select(F.col("source").alias("s"), F.col("range").alias("r"), "count"),
                       F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
    units = units.select("source", "range", "unit", "mixed", _branches(F.col("count"), group).alias("branches"))
    settled = []
    start = F.struct(F.lit(None).cast(_UNIT).alias("carry"), F.array().cast(_DONE).alias("done"))
    while True:
        met = units.groupBy("source", "range", "branches", F.pmod("mixed", "branches").alias("branch")).agg(
            F.array_sort(F.collect_list("unit")).alias("units"))
        met = materialize(met.select("source", "range", "branches", "branch", F.aggregate("units", start, _meet).alias("met")), "mix")
        settled.append(met.select("source", F.explode("met.done").alias("one")))
        units = met.select("source", "range", F.col("met.carry").alias("unit"), F.col("branch").alias("mixed"),
                           _branches(F.col("branches"), group).alias("branches"))
        most = max(-(-most // group), LAST)
        if most == LAST:
            break
    last = units.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("unit.size", "unit.id", "unit.p")), asc=False).alias("units"))
    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast(_DONE).alias("done"))
    settled.append(last.select("source", F.explode(F.aggregate("units", start, _owed)["done"]).alias("one")))
    both = settled[0]
    for part in settled[1:]:
        both = both.union(part)
    return both.select("source", "one.id", "one.up")


def plan_mix(sizes: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` (0 to 3) for rows of the first three.

    Rows that repeat an id within a source share its copies. Rows without words count for nothing and get the whole part of
    their source's copies. Each source's words taken come within about one small document of its target.
    """
    targets = source_targets(sizes).select(F.col("source").alias("of"), "source_size", "target")
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    factor = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(factor).cast("int")
    rows = rows.select("*", whole.alias("whole"), (factor - whole).alias("p"))
    units = rows.where((F.col("p") > 0) & (F.col("size") > 0)).groupBy("source", F.col("doc_id").alias("id")).agg(
        F.sum("size").alias("size"), F.first("p").alias("p"))
    ups = settle_fractions(units, seed=seed).select(F.col("source").alias("of"), "id", "up")
    return rows.join(ups, F.col("source").eqNullSafe(F.col("of")) & F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") + F.when(F.col("size") > 0, F.coalesce("up", F.lit(0))).otherwise(0)).alias("copies"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents, each as often as the mix takes it."""
    sizes = materialize(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "sizes")
    copies = plan_mix(sizes).where("copies > 0").groupBy(F.col("doc_id").alias("id"), F.col("source").alias("of")).agg(
        F.max("copies").alias("copies"))
    taken = docs.select(F.struct("*").alias("row"), "doc_id", "source").join(
        copies, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("of")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: each one's words, its source's words and target, and the words that the mix takes of it."""
    docs = read_table(spark, data_dir, "documents", spread=False)
    sizes = materialize(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "sizes")
    return plan_mix(sizes).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
