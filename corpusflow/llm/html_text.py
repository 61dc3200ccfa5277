"""Extract the main text of web pages by scoring their element tree.

Every block of text passes points for its length and commas to its container and, halved, to the one above,
discounted by the share of its text inside links. The best container is kept with those of its siblings that
hold sentences and few links. If it belongs to an article, that whole article is kept, with articles beside it. Menus, headers, footers, sidebars, notices,
adverts, forms, scripts, styles and reader comments are left out by element or by class and id; but apart from comments,
no element is left out by its class or id that holds most of the page's text.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.rows import map_rows
from corpusflow.sources.tables import table_path

_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)")
_STEP = re.compile(r"[>=]")
_QUOTE = re.compile(r"\s*+([\"'])")
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not parsed.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
# Elements that are never part of the main text.
LEFT_OUT = frozenset(
    "nav header footer aside form script style template noscript iframe button select option textarea input label "
    "fieldset dialog head title menu svg math canvas object audio video".split()
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q ruby rb rt rp s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Start tags that end an open element of these kinds.
ENDS_P = frozenset(
    "address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "menu nav ol p pre section table ul".split()
)
ENDS_OWN = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th"), "option": ("option",)}
# Words in a class, id or role that mark what is not the main text.
UNWANTED = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo sidebar comment comments disqus respond reply replies "
    "cookie cookies consent notice notices alert menu nav navbar navigation breadcrumb breadcrumbs footer header masthead share "
    "sharing social related recommended subscribe newsletter signup login popup modal widget pagination pager".split()
)
COMMENTS = frozenset("comment comments disqus respond reply replies".split())
# Names such as "has-sidebar" tell what stands in or beside an element, not what it is.
_BESIDE = re.compile(r"(?<![a-z])(?:has|with|no|without)[-_][a-z]+")
# Largest share of text inside links, and length that counts as a paragraph without a sentence end, of a sibling that is kept.
LINKED, PARAGRAPH = 0.25, 80
MAIN = frozenset(["article", "main"])


class _Markup:
    """The markup of a page from start to end. Each part of the page is passed a bounded number of times, however broken it is."""

    def __init__(self, page: str):
        self.page, self.last = page, page.rfind(">")
        self.last_quote = {q: page.rfind(q) for q in "\"'"}
        # Equals signs from which no end of a tag is reached.
        self.endless: set[int] = set()

    def tag_end(self, at: int) -> int:
        """Where the tag with attributes from ``at`` on ends: at the first ``>`` outside quoted values, or else at the first one."""
        passed, here = [], at
        while here <= self.last:
            step = _STEP.search(self.page, here)
            if step[0] == ">":
                return step.start()
            if step.start() in self.endless:
                break
            passed.append(step.start())
            here = step.end()
            quote = _QUOTE.match(self.page, here)
            if quote:
                if quote.start(1) >= self.last_quote[quote[1]]:
                    break
                here = self.page.index(quote[1], quote.end()) + 1
        self.endless.update(passed)
        return self.page.index(">", at)

    def after(self, at: int) -> tuple[int, int, bool, str, str] | None:
        """Start and end of the next markup, whether it is an end tag, its name (empty for comments and the like) and attributes."""
        page = self.page
        while (at := page.find("<", at)) >= 0:
            if page.startswith("<!--", at):
                end = page.find("-->", at + 4)
                return at, len(page) if end < 0 else end + 3, False, "", ""
            if at > self.last:
                at = page.find("<!--", at)  # no tag ends from here on
                if at < 0:
                    return None
                continue
            name = _NAME.match(page, at)
            if name:
                end = self.tag_end(name.end())
                return at, end + 1, bool(name[1]), name[2].lower(), page[name.end() : end]
            if page[at + 1 : at + 2] in ("!", "?", "/"):
                return at, page.index(">", at) + 1, False, "", ""
            at += 1
        return None


class _Node:
    __slots__ = ("tag", "parent", "out", "score", "named")

    def __init__(self, tag: str, parent: _Node | None, out: bool, unwanted: bool = False):
        self.tag, self.parent, self.out, self.score = tag, parent, out, 0.0
        # The closest element from here up whose class or id is unwanted.
        self.named: _Node | None = self if unwanted else parent.named if parent else None


def _blocks(page: str) -> list[tuple[_Node, str, float]]:
    """The page's blocks of text outside unwanted elements: their element, text and share inside links."""
    root = node = _Node("body", None, False)
    blocks: list[tuple[_Node, str, float]] = []
    pieces: list[str] = []
    linked, in_link, at = 0, 0, 0
    markup, marked = _Markup(page), []
    opened: Counter[str] = Counter()

    def end_block(owner: _Node) -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append((owner, text, min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not node.out:
            pieces.append(text)
            linked += len(text) if in_link else 0

    def close(until: _Node) -> _Node:
        inner = node
        while inner is not until.parent:
            opened[inner.tag] -= 1
            inner = inner.parent
        return inner

    size = len(page)
    while at < size:
        found = markup.after(at)
        if not found:
            add(page[at:])
            break
        add(page[at : found[0]])
        _, at, shut, tag, names = found
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if shut else 1
            elif tag == "br":
                add(" ")
            if shut or tag in VOID or not _unwanted(names):
                if not (shut and node.tag == tag):
                    continue
                node = close(node)  # the end of an unwanted inline element
                continue
            node = _Node(tag, node, True)
            opened[tag] += 1
            continue
        if not node.out:
            end_block(node)
        if shut:
            if opened[tag]:
                open_one = node
                while open_one.tag != tag:
                    open_one = open_one.parent
                node, in_link = close(open_one), 0
            continue
        if tag in VOID:
            continue
        if tag in ENDS_P or tag in ENDS_OWN:
            ends = ENDS_OWN.get(tag, ("p",))
            open_one = node
            while open_one.parent and open_one.tag not in ends and (open_one.tag in INLINE or open_one.tag == "p"):
                open_one = open_one.parent
            if open_one.parent and open_one.tag in ends:
                node, in_link = close(open_one), 0
        marks = _unwanted(names) if tag not in ("html", "body") else frozenset()
        node = _Node(tag, node, node.out or tag in LEFT_OUT or not COMMENTS.isdisjoint(marks), bool(marks))
        opened[tag] += 1
        if marks:
            marked.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}", re.I).search(page, at)
            at = end.start() if end else size
    if not node.out:
        end_block(node)
    return _wanted(blocks, marked)


def _unwanted(names: str) -> frozenset[str]:
    """The unwanted words in an element's class, id and role."""
    if not names or "=" not in names:
        return frozenset()
    return UNWANTED.intersection(w for found in _NAMES.findall(names) for w in re.split(r"[^a-z]+", _BESIDE.sub("", found.lower())))


def _points(text: str, linked: float) -> float:
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked)


def _wanted(blocks: list[tuple[_Node, str, float]], marked: list[_Node]) -> list[tuple[_Node, str, float]]:
    """The blocks outside the ``marked`` elements, those with unwanted names, unless such an element holds most of the page's points."""
    total, held = 0.0, dict.fromkeys(marked, 0.0)
    for node, text, linked in blocks:
        points = _points(text, linked)
        total += points
        if node.named:
            held[node.named] += points
    for named in reversed(marked):  # inner elements come after those around them
        if named.parent.named:
            held[named.parent.named] += held[named]
    dropped: set[_Node] = set()
    for named in marked:
        if 2 * held[named] <= total or named.parent.named in dropped:
            dropped.add(named)
    return [block for block in blocks if block[0].named not in dropped]


def _places(blocks: list[tuple[_Node, str, float]], best: _Node) -> list[_Node | None]:
    """For each block the element that holds it: ``best`` or one beside that; none for blocks elsewhere."""
    known: dict[_Node | None, _Node | None] = {best: best, best.parent: None, None: None}
    places = []
    for node, _, _ in blocks:
        if node is best.parent and best.parent:
            places.append(node)
            continue
        line = []
        while node not in known:
            line.append(node)
            node = node.parent
        place = line[-1] if line and node is best.parent and node else known[node]
        known.update(dict.fromkeys(line, place))
        places.append(place)
    return places


def main_text(page: str | None) -> str:
    """The main text of one page: its blocks in page order, joined by newlines; empty if there is none."""
    blocks = _blocks(page or "")
    own: dict[_Node, float] = {}
    for node, text, linked in blocks:
        points = _points(text, linked)
        container = node.parent if node.parent and node.tag not in ("div", "section", "body", *MAIN) else node
        for weight, above in zip((1.0, 0.5), (container, container.parent)):
            if above:
                above.score += weight * points * (1.25 if above.tag in MAIN else 1)
                own[above] = above.score
    if not own:
        return ""
    best = max(own, key=own.get)
    article, above = None, best
    while above:
        article = above if above.tag in MAIN else article
        above = above.parent
    best = article or best
    # Beside an article only other articles are looked at.
    places = [p if p is best or not article or p and p.tag in MAIN else None for p in _places(blocks, best)]
    # Of each element beside the best: length, length inside links, and whether it has a sentence or paragraph.
    beside: dict[_Node, tuple[int, float, bool]] = {}
    for (_, text, linked), place in zip(blocks, places):
        if place and place is not best:
            size, inside, tells = beside.get(place, (0, 0.0, False))
            tells = tells or linked < 0.5 and (len(text) >= PARAGRAPH or text.rstrip("\"')”’»")[-1:] in tuple(".!?…。"))
            beside[place] = (size + len(text), inside + linked * len(text), tells)

    def kept(node: _Node, place: _Node | None, linked: float) -> bool:
        if place is None or place is best:
            return place is best
        size, inside, tells = beside[place]
        return linked < 0.5 and (tells and inside <= LINKED * size or place is node and node.tag in ("p", "h1", "h2", "h3"))

    return "\n".join(text for (node, text, linked), place in zip(blocks, places) if kept(node, place, linked))


def extract_text(pages: DataFrame, html_column: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``row`` (each page, or its columns in ``keep``) beside ``result.text``. Null and empty pages give an empty text."""

    def texts(values: pa.Array) -> list:
        return [[main_text(v) for v in values.to_pylist()]]

    return map_rows(pages, F.col(html_column), texts, "text STRING", keep)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    found = extract_text(spark.read.parquet(table_path(data_dir, "pages")), keep=["page_id", "url"])
    return found.select("row.page_id", "row.url", "result.text", F.char_length("result.text").cast("bigint").alias("n_chars"))
