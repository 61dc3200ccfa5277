"""Find rows whose labels look wrong: each is judged by Naive Bayes trained on all rows but its own.

No model is trained per row. One set of counts covers all rows, and a row is scored after the counts
that rows of its id put in are taken out again. Rows that share an id are left out together, since copies would vouch for each other.
Rows are judged in batches, each of which meets the counts of its own words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.operators.batch_counts import BATCH_DOCS, dense, lists, positions
from corpusflow.operators.naive_bayes import nb_train
from corpusflow.session import materialize

# Scores this close are equal.
TIE = 1e-6


def doubtful_labels(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(row, suggested, gap): the labelled rows none of whose labels scores best among the rows of other ids.

    ``docs`` has ``labels`` and ``tokens`` arrays. ``suggested`` is the best label, the smallest of equals. ``gap``
    is its lead over the best of the row's own labels, null if no other row has any of these. Rows without a word that
    labelled rows of other ids know aren't judged.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "tokens"])
    rows = materialize(docs.where(F.size("labels") > 0).select(F.col(id_col).alias("id"), "labels", "tokens", row.alias("row")), "labelled")
    model = nb_train(rows)
    # One entry per class, in the order of labels.
    classes = model.stats.orderBy("label").collect()
    names = [c.label for c in classes]
    n_docs, n_tokens = (np.array([c[k] for c in classes], dtype=np.int64) for k in ("n_docs", "n_tokens"))
    n_words = model.vocab.first().v

    def judge(batch: pa.Table, counts: pa.Table) -> pa.Table:
        tokens, ends = lists(batch.column("tokens"))
        labels, label_ends = lists(batch.column("labels"))
        known = dense(counts.column("label"), counts.column("n"), len(names))
        at, label = positions(tokens, counts.column("word").combine_chunks()), positions(labels, pa.array(names, pa.string()))
        ids = batch.column("id").combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        order = np.argsort(ids, kind="stable")
        kept, suggested, gaps = [], [], []
        for group in np.split(order, np.flatnonzero(np.diff(ids[order])) + 1) if len(order) else []:
            own = [(at[ends[i] : ends[i + 1]], np.bincount(label[label_ends[i] : label_ends[i + 1]], minlength=len(names))) for i in group]
            words, where = np.unique(np.concatenate([w for w, _ in own]), return_inverse=True)
            left, docs_left, tokens_left, start = known[words], n_docs.copy(), n_tokens.copy(), 0
            places = []
            for w, given in own:
                places.append(where[start : start + len(w)])
                start += len(w)
                left -= np.bincount(places[-1], minlength=len(words))[:, None] * given
                docs_left -= given
                tokens_left -= len(w) * given
            others = left.any(axis=1)
            some = docs_left > 0
            if not others.any():
                continue
            with np.errstate(divide="ignore"):
                prior, norm, logs = np.log(docs_left / docs_left.sum()), np.log(tokens_left + n_words - (~others).sum()), np.log1p(left)
            for i, place, (_, given) in zip(group, places, own):
                place = place[others[place]]
                if not len(place):
                    continue
                scores = np.where(some, prior + logs[place].sum(axis=0) - len(place) * norm, -np.inf)
                best, mine = scores.max(), scores[given > 0].max()
                if mine < best - TIE:
                    kept.append(i)
                    suggested.append(names[int(np.argmax(scores >= best - TIE))])
                    gaps.append(None if np.isinf(mine) else best - mine)
        return pa.table({"row": batch.column("row").take(pa.array(kept, pa.int64())),
                         "suggested": pa.array(suggested, pa.string()), "gap": pa.array(gaps, pa.float64())})

    # Rows of one id are in one batch, as they are judged together.
    parts = max(1, -(-rows.count() // BATCH_DOCS))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).repartition("part")
    asked = dealt.select(F.col("part").alias("asking"), F.explode("tokens").alias("word")).distinct()
    counts = asked.join(model.word_maps, "word").select("asking", "word", F.map_keys("counts").alias("names"), F.map_values("counts").alias("n"))
    number = F.create_map(*[F.lit(v) for i, n in enumerate(names) for v in (n, i)]) if names else F.create_map().cast("map<string,int>")
    counts = counts.select("asking", "word", F.transform("names", lambda y: number[y]).alias("label"), "n")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, suggested STRING, gap DOUBLE"
    return dealt.groupBy("part").cogroup(counts.groupBy("asking")).applyInArrow(judge, schema)
