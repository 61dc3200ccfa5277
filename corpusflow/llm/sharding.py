"""Cut a corpus into shards of near equal bytes without parting equal texts.

Equal texts form an atomic group. Groups are put in order by the hash of their text, in ``BUCKETS`` ranges, so
that the sizes to cut fit on the driver whatever the corpus. The smallest capacity with which the ordered sizes
fit into the shards is found by binary search, each candidate being checked greedily; the cuts are then
made at that capacity, as near to equal shares as it allows. Only DataFrame functions touch the rows.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.session import materialize
from corpusflow.sources.tables import read_table

SHARDS = 16
# Ranges of text hashes, which are the atoms to cut between.
BUCKETS = 16384
# Parts of a shard that are numbered apart from each other.
PARTS = 256


def _fits(ends: list[int], start: int, shards: int, capacity: int) -> bool:
    """Whether the groups from ``start`` fit into so many shards, filling each as far as it goes."""
    for _ in range(shards):
        if start == len(ends) - 1:
            return True
        stop = bisect_right(ends, ends[start] + capacity) - 1
        if stop == start:
            return False
        start = stop
    return start == len(ends) - 1


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """Where each shard ends in the ordered ``sizes``, with the smallest possible largest shard.

    Later shards may be empty if there are fewer groups than shards.
    """
    ends = [0, *accumulate(sizes)]
    low, high = max([0, *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _fits(ends, 0, shards, middle) else (middle + 1, high)
    cuts, start = [], 0
    for left in range(shards, 0, -1):
        aim = ends[start] + (ends[-1] - ends[start]) / left
        near = max(bisect_right(ends, aim) - 1, min(bisect_right(ends, ends[start]), len(ends) - 1))  # not an empty shard
        stop = near + (near + 1 < len(ends) and abs(ends[near + 1] - aim) < abs(aim - ends[near]))
        while stop > start and ends[stop] - ends[start] > low:
            stop -= 1
        while not _fits(ends, stop, left - 1, low):
            stop += 1
        cuts.append(stop)
        start = stop
    return cuts


def _order(large: list[int]) -> Column:
    """Place of a row's bucket in the order to cut: the buckets in ``large`` first, then the others by hash."""
    place = F.col("bucket") + len(large)
    for k, bucket in enumerate(large):
        place = F.when(F.col("bucket") == bucket, k).otherwise(place)
    return place


def assign_shards(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 within each shard) to rows of ``doc_id``, ``size`` and ``bucket``.

    ``rows`` is read three times, so it should be a written table. Buckets above an equal share (a text with
    very many copies) come first in the order, so that the others share out the rest evenly. Repeated rows are all placed.
    """
    sizes = [0] * BUCKETS
    for bucket, size in rows.groupBy("bucket").agg(F.sum("size")).collect():  # BUCKETS rows at most
        sizes[bucket] = size
    large = [b for b in range(BUCKETS) if sizes[b] * shards > sum(sizes)]  # fewer than ``shards``
    ordered = [sizes[b] for b in large] + [0 if b in large else sizes[b] for b in range(BUCKETS)]
    cuts = cut_points(ordered, shards)
    place = _order(large)
    shard = sum(((place >= cut).cast("int") for cut in cuts[:-1]), F.lit(0))
    placed = rows.select("*", shard.alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part"))
    parts = placed.groupBy("shard", "part").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "bucket"))
    return placed.select("*", within.alias("within")).join(
        parts.select("shard", "part", before.alias("before")), ["shard", "part"]).select(
        *rows.columns, "shard", (F.col("before") + F.col("within") - 1).cast("bigint").alias("slot"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document: ``doc_id``, ``size`` (UTF-8 bytes and 1), ``text_crc32``, ``shard``, ``slot``.

    A null text has no bytes; it is a group of its own.
    """
    text = F.col("text")
    rows = materialize(docs.select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(BUCKETS)).cast("int").alias("bucket"),
    ), "sharding")
    return assign_shards(rows, shards).drop("bucket")


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, equal texts together; ``law`` names what is held equal."""
    placed = shard_documents(read_table(spark, data_dir, "documents", spread=False).select("doc_id", "text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
