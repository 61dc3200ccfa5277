"""Repeated runs of lines are deleted, all others stay."""

import itertools
import random

from corpusflow.llm.line_dedup import GRAM_WORDS, RUN_WORDS, WINDOW, without_repeated_runs, without_runs, words_of


def _texts(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, runs string")
    return {r["row"]["doc_id"]: r["result"]["text"] for r in without_repeated_runs(docs).collect()}


def test_planted_runs(spark):
    rng = random.Random(4)

    def line(n):
        return " ".join("w%d" % rng.randrange(10**6) for _ in range(n))

    # Made-up passages of over 50 words, in lines of different length, between lines of their own.
    passages = ["\n".join(line(n) for n in own) for own in ([60], [20, 20, 20], [5] * 12, [30, 30])]
    rows, expected = [], {}
    for k in range(80):
        before, after = "\n".join(line(8) for _ in range(k % 3 + 1)), line(9)
        rows.append((k, f"{before}\n{passages[k % 4]}\n{after}"))
        expected[k] = rows[-1][1] if k < 4 else f"{before}\n{after}"
    assert _texts(spark, rows) == expected


def _words(rng, n):
    return " ".join("w%d" % rng.randrange(10**6) for _ in range(n))


def test_passages_inside_longer_lines(spark):
    rng = random.Random(6)
    # Made-up passages: one of sentences, and one of 50 words without any sentence end.
    sentences, plain = " ".join(_words(rng, 9) + "." for _ in range(6)), _words(rng, RUN_WORDS)
    around = [[_words(rng, 40) for _ in range(2)] for _ in range(20)]
    rows = [(k, f"{a}. {sentences} {b}" if k % 2 else f"{a} {plain} {b}") for k, (a, b) in enumerate(around)]
    got = _texts(spark, rows)
    for k, (a, b) in enumerate(around):
        if k < 2:
            assert got[k] == rows[k][1]
        elif k % 2:
            assert got[k] == f"{a}. {b}"
        else:
            assert got[k].startswith(a) and got[k].endswith(b)
            assert len(got[k].split()) <= 80 + RUN_WORDS - GRAM_WORDS


def test_passage_whose_first_line_stood_alone_before(spark):
    rng = random.Random(7)
    x, y = _words(rng, 30), _words(rng, 30)
    own = [_words(rng, 8) for _ in range(3)]
    got = _texts(spark, [(1, f"{x}\n{own[0]}"), (2, f"{x}\n{y}\n{own[1]}"), (3, f"{x}\n{y}\n{own[2]}")])
    assert got == {1: f"{x}\n{own[0]}", 2: f"{y}\n{own[1]}", 3: own[2]}


def _earlier_words(rows, width):
    """By row, which words stand in a run of ``width`` words that another place before it has; plain search."""
    seen, found = {}, []
    for k, words in enumerate(rows):
        marks = [False] * len(words)
        for at in range(len(words) - width + 1):
            of, first = seen.setdefault(tuple(words[at : at + width]), (k, at))
            if of < k or first + width <= at:
                marks[at : at + width] = [True] * width
        found.append(marks)
    return found


def test_deleted_words_equal_brute_force(spark):
    rng, number = random.Random(8), itertools.count()

    def new(n):
        return [f"w{next(number)}" for _ in range(n)]

    # Made-up passages, used whole and in slices, between words that no other row has.
    pool = [new(n) for n in (50, 64, 90, 200)]
    whole, slices = [], []
    for k in range(120):
        passage = pool[k % 4]
        around = [new(rng.randrange(1, 40)) for _ in range(2)]
        whole.append([*around[0], *passage, *around[1]])
        start = rng.randrange(len(passage) // 2)
        slices.append([*around[0], *passage[start : start + rng.randrange(10, 120)], *around[1]])
    for rows, slack in ((whole, 0), (slices, WINDOW - 1)):
        got = _texts(spark, [(k, " ".join(w)) for k, w in enumerate(rows)])
        for k, (words, may, must) in enumerate(zip(rows, _earlier_words(rows, GRAM_WORDS), _earlier_words(rows, RUN_WORDS))):
            left = set(got[k].split())
            assert all(gone <= m for gone, m in zip([w not in left for w in words], may))
            assert sum(w in left for w, m in zip(words, must) if m) <= 2 * slack


def test_rows_that_share_an_id_do_not_affect_each_other(spark):
    rng = random.Random(9)
    copied, own, other = (_words(rng, 80) for _ in range(3))
    rows = [(0, copied), (1, own), (1, copied), (1, own), (None, other), (2, other), (3, "short"), (3, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r["row"]["doc_id"], r["result"]["text"]) for r in without_repeated_runs(docs).collect()), key=str)
    want = [(0, copied), (1, own), (1, ""), (1, ""), (None, other), (2, ""), (3, "short"), (3, "short")]
    assert got == sorted(want, key=str)


def test_words_of_long_texts_are_hashed_in_parts(monkeypatch):
    text = b" one two  three\nfour " * 40
    whole = words_of(text)
    monkeypatch.setattr("corpusflow.llm.line_dedup.HASHED", 7)
    assert all((a == b).all() for a, b in zip(whole, words_of(text)))
    assert [text[a:b] for a, b in zip(*whole[:2])] == text.split()


def test_line_breaks_around_deleted_runs():
    def cut(text, *parts):
        return without_runs(text, [text.index(p) << 32 | text.index(p) + len(p) for p in parts])

    assert cut(b"a\nP\nb", b"P") == b"a\nb"
    assert cut(b"a P b", b"P") == b"a b"
    assert cut(b"a P\nb", b"P") == b"a\nb"
    assert cut(b"a\nP b", b"P") == b"a\nb"
    assert cut(b"a P\nQ b", b"P\nQ") == b"a\nb"
    assert cut(b"a\nP\nQ", b"P", b"Q") == b"a"
    assert cut(b"a P b Q c", b"P", b"Q") == b"a b c"
    assert cut(b"P\nQ", b"P\nQ") == b""


def test_odd_rows(spark):
    long = "\n".join(f"same {'x ' * 30}" for _ in range(50))
    rows = [(1, None), (2, ""), (3, "a short line\n" * 3), (4, "a short line\n" * 3), (5, long)]
    got = _texts(spark, rows)
    assert got == {**dict(rows), 5: long.split("\n")[0]}
    assert _texts(spark, []) == {}
    assert GRAM_WORDS < RUN_WORDS
