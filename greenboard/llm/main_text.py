"""The main text of a web page, by a minimum cut between content and boilerplate.

A page is read into blocks of text. A small additive classifier says for each
block how far its surroundings and its own look speak for content or against
it. One side of that becomes a capacity from the source, the other one to the
sink. Blocks that follow each other and blocks with the same parent are tied
by edges, so that a short line in the middle of an article goes with its
neighbours. The minimum cut is the cheapest labelling of all blocks together.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements without text of the page, elements without an end tag, and elements
#: inside a line. All others begin and end a block.
SILENT = {"script", "style", "template", "noscript", "svg", "annotation", "annotation-xml", "iframe", "object", "canvas", "audio", "video",
          "head", "title", "select", "datalist", "textarea"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr", "input",
          "math", "semantics", "mrow", "mi", "mn", "mo", "ms", "mtext", "mspace", "mstyle", "mfrac", "msqrt", "mroot", "msub",
          "msup", "msubsup", "munder", "mover", "munderover", "mtable", "mtr", "mtd"}
#: Elements that may stand in the head of a page. Anything else ends it, also without an end tag.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title", "head"}
#: Elements that an open paragraph may stand in; others end it.
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "th", "li", "dd", "blockquote", "aside", "nav",
              "header", "footer", "form", "figure", "table", "ul", "ol", "dl", "details", "dialog", "fieldset"}

#: Evidence for content (over 0) or boilerplate (under 0), in hundredths. That
#: of all elements around a block is added up, but for layout elements: what
#: speaks against an element counts for nothing if it holds at least LAYOUT_SHARE
#: of the page's text and all of its LANDMARKS. Reader comments never do.
LAYOUT_SHARE, LANDMARKS, COMMENTS = 0.8, {"h1", "main", "article"}, -1500
BY_ELEMENT = {"article": 500, "main": 300, "nav": -1200, "footer": -1200, "aside": -1200, "header": -900, "menu": -1200,
              "dialog": -1200, "form": -700, "button": -1200, "fieldset": -500, "address": -200}
BY_ROLE = {"navigation": -1200, "banner": -900, "contentinfo": -1200, "complementary": -1200, "search": -1200,
           "dialog": -1200, "alertdialog": -1200, "alert": -900, "main": 300, "article": 500, "menu": -1200}
#: Words in class and id attributes.
BY_WORD = {word: value for value, words in {
    COMMENTS: "comment comments disqus reply replies respond discussion",
    -1200: "ad ads advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion sidebar "
           "cookie cookies consent gdpr notice notification popup modal overlay newsletter subscribe subscription signup "
           "nav navbar navigation menu breadcrumb breadcrumbs footer masthead topbar toolbar share sharing social related "
           "recommended recommendations trending widget pagination pager login paywall skip",
    300: "article content post entry story main body text",
}.items() for word in words.split()}
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: A class that begins so tells what the page has elsewhere, not what the element is.
ABOUT_LAYOUT = {"has", "no", "with", "without"}
#: A block's own look: for text as such, for each word up to a limit, and for
#: text that is all links.
ANY_TEXT, PER_WORD, MOST_WORDS, ALL_LINKS = -50, 15, 40, -800
#: What it costs to part neighbours, and blocks with the same parent.
NEXT, SIBLINGS = 60, 120


def word_evidence(value: str) -> int:
    """What the words of a class or id attribute say."""
    names = [[w.lower() for w in WORDS.findall(name)] for name in value.split()]
    return min((BY_WORD[w] for words in names if words and words[0] not in ABOUT_LAYOUT for w in words if w in BY_WORD), default=0)


class Blocks(HTMLParser):
    """Reads a page into blocks: text, evidence for content, and parent."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int]] = []
        self.inside: list[int] = []  # each block's innermost element
        self.open: list[tuple[str, int]] = [("", 0)]  # element and its number
        self.counts: Counter = Counter()
        #: For each element its parent, evidence, and the characters and landmarks inside.
        self.parent, self.evidence, self.size, self.landmarks = [0], [0], [0], [0]
        self.text: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()
        self.add_surroundings()

    def parse_html_declaration(self, i: int) -> int:
        if self.rawdata.startswith("<![", i) and not self.rawdata.startswith("<![CDATA[", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.end_head()
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE and tag != "br":
            self.end_block()
            if self.counts["p"]:
                self.end_paragraph()
        if tag in VOID:
            return
        evidence = BY_ELEMENT.get(tag, 0)
        if tag == "header" and self.counts["article"]:
            evidence = 0  # the head of the article itself
        for name, value in attrs:
            if value and name in ("class", "id") and tag not in ("html", "body"):  # theirs tell of the layout, not of a block
                evidence += word_evidence(value)
            elif value and name == "role":
                evidence += BY_ROLE.get(value.lower(), 0)
        self.counts[tag] += 1
        self.parent.append(self.open[-1][1])
        self.evidence.append(evidence)
        self.size.append(0)
        self.landmarks.append(int(tag in LANDMARKS))
        self.open.append((tag, len(self.parent) - 1))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # outside of void elements, the slash means nothing

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.counts[tag]:
            while self.pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.end_head()
        if not any(self.counts[tag] for tag in SILENT):
            self.text.append(data)
            if self.counts["a"]:
                self.linked += len(data)

    def pop(self) -> str:
        tag = self.open.pop()[0]
        self.counts[tag] -= 1
        return tag

    def end_head(self) -> None:
        while self.counts["head"]:
            self.pop()

    def end_paragraph(self) -> None:
        at = len(self.open) - 1
        while self.open[at][0] not in CONTAINERS and self.open[at][0] not in ("p", ""):
            at -= 1
        if self.open[at][0] == "p":
            while len(self.open) > at:
                self.pop()

    def end_block(self) -> None:
        raw = "".join(self.text)
        text = " ".join(raw.split())
        if text:
            at = len(self.open) - 1
            while self.open[at][0] and self.open[at][0] not in CONTAINERS:
                at -= 1
            look = ANY_TEXT + PER_WORD * min(text.count(" ") + 1, MOST_WORDS) + ALL_LINKS * self.linked // len(raw)
            self.blocks.append((text, look, self.open[at][1]))
            self.inside.append(self.open[-1][1])
            self.size[self.open[-1][1]] += len(text)
        self.text, self.linked = [], 0

    def add_surroundings(self) -> None:
        """Add to each block's look what the elements around it say. If no block
        has much text, those that nothing speaks against stand for content."""
        for element in range(len(self.parent) - 1, 0, -1):
            self.size[self.parent[element]] += self.size[element]
            self.landmarks[self.parent[element]] += self.landmarks[element]
        around = [0]
        for parent, evidence, size, landmarks in zip(self.parent[1:], self.evidence[1:], self.size[1:], self.landmarks[1:]):
            layout = COMMENTS < evidence < 0 and size >= LAYOUT_SHARE * self.size[0] and landmarks == self.landmarks[0]
            around.append(around[parent] + (0 if layout else evidence))
        few = all(look + around[element] <= 0 for (_, look, _), element in zip(self.blocks, self.inside))
        self.blocks = [(text, max(look, 1) if few and around[element] >= 0 and look > ALL_LINKS // 2 else look + around[element], parent)
                       for (text, look, parent), element in zip(self.blocks, self.inside)]


def content_side(evidence: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """The nodes on the source's side of a minimum cut. Positive evidence is a
    node's capacity from the source, negative its capacity to the sink;
    `edges` are (node, node, capacity in both directions).

    Flow goes from a node with some left to the nearest one that still takes
    some. Once none can be reached, what was searched is on the source's side
    for good: all edges out of it are full."""
    left = list(evidence)
    room: list[dict[int, int]] = [{} for _ in evidence]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity

    def push(path: list[int]) -> None:
        steps = list(zip(path, path[1:]))
        flow = min(left[path[0]], -left[path[-1]], *(room[a][b] for a, b in steps))
        left[path[0]] -= flow
        left[path[-1]] += flow
        for a, b in steps:
            room[a][b] -= flow
            room[b][a] += flow

    for a, b, _ in edges:  # most of the flow needs one step only
        for start, end in ((a, b), (b, a)):
            if left[start] > 0 > left[end] and room[start][end]:
                push([start, end])
    content = [False] * len(evidence)
    for start in range(len(evidence)):
        while left[start] > 0 and not content[start]:
            came_from = {start: start}
            waiting = deque([start])
            end = None
            while waiting and end is None:
                node = waiting.popleft()
                for other, capacity in room[node].items():
                    if capacity and other not in came_from and not content[other]:
                        came_from[other] = node
                        if left[other] < 0:
                            end = other
                            break
                        waiting.append(other)
            if end is None:
                for node in came_from:
                    content[node] = True
            else:
                path = [end]
                while path[-1] != start:
                    path.append(came_from[path[-1]])
                push(path[::-1])
    return content


def main_text(html: str | None) -> str:
    """The text of the blocks that the cut leaves on the content side, in page order."""
    blocks = Blocks(html or "").blocks
    edges = [(i, i + 1, NEXT) for i in range(len(blocks) - 1)]
    last_of: dict[int, int] = {}
    for i, (_, _, parent) in enumerate(blocks):
        if parent in last_of:
            edges.append((last_of[parent], i, SIBLINGS))
        last_of[parent] = i
    content = content_side([evidence for _, evidence, _ in blocks], edges)
    return " ".join(text for (text, _, _), keep in zip(blocks, content) if keep)


def extracted(html: Column) -> Column:
    """The main text of an html column; null counts as an empty page."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract(html)


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of `pages`: its id, url and the `text` of its whole html.
    Pages that are null, empty or all boilerplate have an empty text; ids and
    urls may be null or repeat; other columns are ignored."""
    return pages.select(id_col, url_col, extracted(F.col(html_col)).alias("text"))
