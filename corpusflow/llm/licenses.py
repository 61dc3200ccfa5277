"""Find licence notices in texts with ordered signature rules, as DataFrame expressions only.

A rule is a pattern over a text's words with a label, a priority and a confidence. The rules of a family
run only on texts that hold one of its keywords. Where detections overlap, one whose words all lie inside
another's is suppressed, and of detections of the same words the highest priority stays: "general public
license" inside "gnu lesser general public license version 3" adds no second label. The plain phrases
(``PHRASES``) are reported with all their places and always keep their labels.

Words: A-Z lower-cased, runs of digits, letters and non-ASCII characters.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.text import ASCII_LOWER, ASCII_UPPER
from corpusflow.sources.tables import read_table

# Phrases that name a licence by themselves, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Families: label, the names people write (patterns over words), versions.
FAMILIES = [
    ("apache", "apache (?:software )?licen[sc]e|apache", ["1 0", "1 1", "2 0"]),
    ("gpl", "(?:gnu )?general public licen[sc]e|gnu gpl|gpl", ["1", "2", "3"]),
    ("lgpl", "(?:gnu )?(?:lesser|library) general public licen[sc]e|lgpl", ["2", "2 1", "3"]),
    ("agpl", "(?:gnu )?affero general public licen[sc]e|agpl", ["1", "3"]),
    ("mpl", "mozilla public licen[sc]e|mpl", ["1 0", "1 1", "2 0"]),
    ("epl", "eclipse public licen[sc]e|epl", ["1 0", "2 0"]),
    ("cddl", "common development and distribution licen[sc]e|cddl", ["1 0", "1 1"]),
    ("eupl", "european union public licen[sc]e|eupl", ["1 1", "1 2"]),
    ("artistic", "artistic licen[sc]e", ["1 0", "2 0"]),
    ("bsl", "boost software licen[sc]e|bsl", ["1 0"]),
    ("mit", "mit licen[sc]e|expat licen[sc]e|mit", []),
    ("isc", "isc licen[sc]e|isc", []),
    ("zlib", "zlib licen[sc]e|zlib", []),
    ("bsd", "bsd licen[sc]e|[234] clause bsd|bsd [234] clause", []),
    ("cc0", "cc0|creative commons zero", ["1 0"]),
    *((f"cc-{short.replace(' ', '-')}", f"cc {short}|creative commons {long}",
       ["1 0", "2 0", "2 5", "3 0", "4 0"])
      for short, long in [
          ("by", "attribution"),
          ("by sa", "attribution share ?alike"),
          ("by nd", "attribution no ?deriv(?:ative)?s"),
          ("by nc", "attribution non ?commercial"),
          ("by nc sa", "attribution non ?commercial share ?alike"),
          ("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s")]),
]
# Wordings that put a text under a licence; with each family's names and versions they make its rules.
GRANTS = ["licen[sc]ed under", "released under", "distributed under", "available under", "subject to",
          "spdx license identifier"]
# Sentences of the licences themselves.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

_RULE = "array<struct<pattern:string,label:string,priority:int,confidence:double>>"


def _shortest(keywords: set[str]) -> list[str]:
    """The keywords that hold no other one."""
    return sorted(k for k in keywords if not any(other != k and other in k for other in keywords))


def _keywords(patterns: list[str]) -> list[str]:
    """Plain strings of which each match of a pattern, and the space after it, holds at least one."""
    found = set()
    for pattern in patterns:
        for name in re.split(r"\|(?![^(]*\))", pattern):
            found.add(max(re.split(r"\(\?:[^()]*\)\??|\[[^]]*\]|.\?", f"{name} "), key=len))
    return _shortest(found)


def _rule(pattern: str, label: str, priority: int, confidence: float) -> Column:
    return F.struct(F.lit(f"(?<![^ ])(?:{pattern}) ").alias("pattern"), F.lit(label).alias("label"),
                    F.lit(priority).alias("priority"), F.lit(confidence).alias("confidence"))


def _rules() -> list[tuple[list[str], list[Column]]]:
    """Keywords and rules of each family. Every text that a rule matches holds one of its family's keywords."""
    families = [(_keywords([phrase]), [_rule(phrase, label, 0, 0.5)]) for phrase, label in PHRASES.items()]
    families += [(_keywords([sentence]), [_rule(sentence, label, 3, 0.95)]) for sentence, label in SENTENCES.items()]
    for label, names, versions in FAMILIES:
        rules, by_name = [], True
        for version in [*versions, ""]:
            named = f"(?:{names})" + (f" (?:version |v )?v?{version}(?: or later| only)?" if version else "")
            tag = f"{label}-{version.replace(' ', '.')}" if version else label
            if version or "|" not in names or label in ("gpl", "lgpl", "agpl", "bsd", "cc0") or label.startswith("cc-"):
                rules.append(_rule(named, tag, 2 if version else 1, 0.8 if version else 0.6))
            elif not versions:
                by_name = False  # "mit" and the like are also common words, so all rules of the family hold a grant
            rules += [_rule(f"{grant} (?:the )?(?:terms of the )?{named}", tag, 4 if version else 3, 1.0 if version else 0.9)
                      for grant in GRANTS]
        families.append((_keywords([names] if by_name else GRANTS), rules))
    return families


def _families() -> Column:
    """All rules as one constant: an array of families, each with its keywords and rules."""
    return F.array(*[F.struct(F.array(*map(F.lit, keywords)).alias("keywords"), F.array(*rules).cast(_RULE).alias("rules"))
                     for keywords, rules in _rules()])


def spaced_words(text: Column) -> Column:
    """The text's words, each followed by one space."""
    words = F.trim(F.regexp_replace(F.translate(text, ASCII_UPPER, ASCII_LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    return F.when(F.coalesce(words, F.lit("")) == "", "").otherwise(F.concat(words, F.lit(" ")))


def _n_words(words: Column) -> Column:
    return F.length(words) - F.length(F.replace(words, F.lit(" ")))


def _places(words: Column, rule: Column) -> Column:
    """Where a rule's pattern stands: first word, word after the last, and the rule's own values."""
    found = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
    marked = F.split(F.regexp_replace(words, rule["pattern"], F.lit("\x01$0")), " ")
    starts = F.filter(F.transform(marked, lambda w, i: F.when(w.startswith("\x01"), i)), lambda i: i.isNotNull())
    return F.when(F.size(found) > 0, F.transform(starts, lambda start, k: F.struct(
        start.alias("start"),
        (-start - _n_words(F.get(found, k))).alias("minus_stop"),
        (-rule["priority"]).alias("minus_priority"),
        rule["label"].alias("label"),
        rule["confidence"].alias("confidence"),
    )))


def detect_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (the document) beside ``words`` (how many) and ``detections``, in order of place, longest first.

    Each detection has ``start`` (its first word, from 0), ``minus_stop`` and ``minus_priority`` (negative, so
    that the array's natural order is the order of suppression), ``label`` and ``confidence``. Null and empty
    texts have no words and no detections; repeated rows are all kept. Everything is computed within the row.
    """
    words = F.col("spaced")
    keywords = _shortest({k for own, _ in _rules() for k in own})
    hit = reduce(lambda a, b: a | b, [words.contains(k) for k in keywords])
    families = F.filter(_families(), lambda f: F.exists(f["keywords"], lambda k: F.contains(words, k)))
    found = F.flatten(F.transform(families, lambda f: F.flatten(
        F.filter(F.transform(f["rules"], lambda r: _places(words, r)), lambda places: places.isNotNull()))))
    return docs.select(F.struct("*").alias("row"), spaced_words(F.col(text)).alias("spaced")).select(
        "row", _n_words(words).cast("bigint").alias("words"), F.when(hit, F.array_sort(found)).alias("detections"))


def summarize(detections: Column) -> Column:
    """Labels that stay after suppression, and the highest confidence among them."""
    start = F.struct(F.lit(0).alias("reach"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))

    def step(done: Column, d: Column) -> Column:
        stays = -d["minus_stop"] > done["reach"]
        return F.struct(
            F.greatest(done["reach"], -d["minus_stop"]).alias("reach"),
            F.when(stays, F.array_union(done["labels"], F.array(d["label"]))).otherwise(done["labels"]).alias("labels"),
            F.when(stays, F.greatest(done["score"], d["confidence"])).otherwise(done["score"]).alias("score"),
        )

    return F.aggregate(detections, start, step)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the plain phrases.

    One row per document: words, places of the phrases (number, first and last start), their labels,
    all labels after suppression, and a confidence from 0 (none) to 1.
    """
    docs = read_table(spark, data_dir, "documents", spread=False).select("doc_id", "text")
    none = F.array().cast("array<struct<start:int,minus_stop:int,minus_priority:int,label:string,confidence:double>>")
    found = detect_licenses(docs).select("row.doc_id", "words", F.coalesce("detections", none).alias("all"))
    parts = found.select("doc_id", "words", F.filter("all", lambda d: d["minus_priority"] == 0).alias("base"),
                         summarize(F.col("all")).alias("kept"))
    base_labels = F.array_distinct(F.col("base.label"))
    return parts.select(
        "doc_id",
        F.col("words").alias("n_words"),
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").cast("bigint").alias("first_word"),
        F.array_max("base.start").cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, F.col("kept.labels"))), ",").alias("labels"),
        F.col("kept.score").alias("score"),
    )
