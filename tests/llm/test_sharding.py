"""Contiguous cuts are the best there are; shards keep equal texts together and number their rows without gaps."""

import random
import zlib
from itertools import combinations_with_replacement

from corpusflow.llm.sharding import cut_points, shard_documents


def test_cuts_are_minimax():
    rng = random.Random(3)
    for _ in range(60):
        sizes = [rng.randrange(0, 20) for _ in range(rng.randrange(0, 9))]
        cuts = cut_points(sizes, 3)
        assert cuts == sorted(cuts) and cuts[-1] == len(sizes) and len(cuts) == 3
        largest = max(sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts))
        best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:]))
                   for a, b in combinations_with_replacement(range(len(sizes) + 1), 2))
        assert largest == best


def test_shards(spark):
    texts = ["copy " * 30] * 300 + [None, None, "", "ü"] + [f"text {k} " * (k % 40) for k in range(1500)]
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)] + [(5, texts[5], 5)], "doc_id long, text string, shard long")
    rows = shard_documents(docs).collect()
    assert len(rows) == len(texts) + 1
    shards, slots, texts_in = {}, {}, {}
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        shards[r["shard"]] = shards.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        texts_in.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert set(shards) == set(range(16))
    assert all(len(s) == 1 for s in texts_in.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    own = sorted(shards.values())
    assert own[-2] < 1.1 * own[0]  # the large group fills one shard, the others are near equal


def test_empty(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
