"""Licence detections: plain phrases against a scan, suppression, and odd texts."""

import re

from corpusflow.llm.licenses import PHRASES, _families, detect_licenses, license_report
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Made-up notices and odd texts.
TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "Released under the MIT License. mit\nlicense! The permit license and mit licenses do not count.",
    "GNU Lesser General Public License version 3",
    "Licensed under CC BY-NC 4.0.",
    "nothing here", "", None, "...", "MIT-License " * 400, "Ömit license apache license",
    "licensed under the bsd license", "permission is hereby granted, free of charge, to any person obtaining a copy",
]


def _scan(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    at = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
          if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in at]
    return len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at}))


def test_report(spark, tmp_path):
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    found = license_report(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == _scan(TEXTS[r["doc_id"]])
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == (r["labels"] != "")
    labels = {r["doc_id"]: r["labels"] for r in found}
    assert labels[0] == "apache,apache-2.0"
    assert labels[2] == "gpl,lgpl-3"
    assert labels[3] == "cc-by-nc-4.0"
    assert (labels[4], labels[10], labels[11]) == ("", "bsd", "mit")


def test_hundreds_of_rules(spark):
    rules = spark.range(1).select(F.aggregate(_families(), F.lit(0), lambda n, f: n + F.size(f["rules"]))).first()[0]
    assert 300 < rules < 1000


def _examples(pattern):
    """The shortest text for each choice of names in a rule's pattern."""
    texts, done = [pattern.removeprefix("(?<![^ ])")], []
    while texts:
        text = texts.pop()
        group = re.search(r"\(\?:([^()]*)\)(\??)", text)
        if group:
            texts += [text[: group.start()] + own + text[group.end() :] for own in ([""] if group[2] else group[1].split("|"))]
        else:
            done.append(re.sub(r".\?", "", re.sub(r"\[(.)[^]]*\]", r"\1", text)).strip())
    return done


def test_every_rule_runs_on_what_it_matches(spark):
    families = spark.range(1).select(_families().alias("all")).first()["all"]
    rows = [(text, rule["label"], rule["priority"]) for f in families for rule in f["rules"] for text in _examples(rule["pattern"])]
    found = detect_licenses(spark.createDataFrame(rows, "text string, label string, priority int")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["row"]["label"], -r["row"]["priority"]) in {(d["label"], d["minus_priority"]) for d in r["detections"] or ()}, r["row"]
