"""Main texts of small made-up pages."""

import time

import pytest

from corpusflow.llm.html_text import extract_text, main_text

P = "A sentence, with commas, that is long enough to count as the text of an article."

PAGES = [
    (f"<nav><a href='/'>Home</a></nav><div class=\"ad\">Buy, now, this</div><article><h1>Title</h1><p>{P}<p><b>Two &amp; 3 &lt;4"
     "<br><p>  x\n y&nbsp;z</article><footer>&copy; me</footer>", f"Title\n{P}\nTwo & 3 <4\nx y z"),
    (f"<body><div id=menu><ul><li><a>One</a><li><a>Two</a></ul></div><div><p>{P}</p><p>Short.</p></div>"
     f"<div class='comments'><p>{P}, {P}</p></div></body>", f"{P}\nShort."),
    (f"<main><section><p>{P}</p></section><section><p>More <i>in</i>line.</p><form><label>Mail</label></form></section></main>",
     f"{P}\nMore inline."),
    (f"<article><script>var a='<p>no</p>';</script><p>{P}<!-- <p>no</p> --></p><aside>no</aside><table><tr><td>a<td>b</table></article>",
     f"{P}\na\nb"),
    ("<article><p>Hi.</p></article>", "Hi."),
    (f"<div><section>{f'<p>{P}</p>' * 30}</section><section><h2>Short</h2><p>One sentence.</p></section>"
     "<section><h2>More</h2><ul><li><a href='/a'>A page.</a><li><a href='/b'>Another</a></ul></section></div>",
     "\n".join([P] * 30 + ["Short", "One sentence."])),
    (f"<div class='content has-sidebar'><p>{P}</p><div class=sidebar><p>Beside.</p></div></div>", P),
    (f"<div class='sidebar-layout'><div><p>{P}</p><p>{P}</p></div><div class=sidebar><p>Beside.</p></div></div>", f"{P}\n{P}"),
    (f"<article><p>{P}</p><p>{P}</p></article><div><p>Beside.</p></div><article><p>Second, here.</p></article><article><a href='/c'>Elsewhere.</a></article>",
     f"{P}\n{P}\nSecond, here."),
    ("<p title=\"a > b\" don't>It's <i class=x\">one</i> <b title='>text</b>.</p>", "It's one text."), ("a <!-- b", "a"), ("1 < 2 <y", "1 < 2 <y"),
    ("plain text", "plain text"), ("", ""), (None, ""), ("<div", "<div"), ("<article></article>", ""), ("<p title='a>b'>c</p>", "c"),
]


@pytest.mark.parametrize("page,text", PAGES)
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", [
    "<a", "<a ", "x<y ", "<a href=\"", "<x a=\">\"", "<div>a", "<div></p>", "<div class=ad>a ", "<p>a", "<!", "</", "<!-- ", "<b class=ad>", "<a =",
    "<script>", "<li><p>", "<a b='\"'>", "<i class=ad>a<p>"])
def test_long_broken_pages_take_time_in_proportion(part):
    for page in (part * (1_000_000 // len(part)), part * (1_000_000 // len(part)) + ">"):
        start = time.process_time()
        main_text(page)
        assert time.process_time() - start < 10


def test_rows_are_kept(spark):
    pages = spark.createDataFrame([(k, p, "t") for k, (p, _) in enumerate(PAGES * 2)], "page_id long, html string, text string")
    assert sorted((r["row"]["page_id"], r["result"]["text"]) for r in extract_text(pages).collect()) == [
        (k, t) for k, (_, t) in enumerate(PAGES * 2)]
    assert extract_text(pages.limit(0)).count() == 0
