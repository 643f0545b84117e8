"""Extract the main text of web pages with a tree-structured graphical model.

Every element of a page is either content or not. An element mostly is what its
parent is; how likely it differs depends on its cue, such as a class name or tag
that sidebars have. The text that stands in an element (its links, length and full
stops) speaks for one of the two, by the share of the page's text that it is, so
short cells and lists of links stay with the article around them. Sum-product
messages from the leaves to the root and back combine both into each element's
probability of being content. The model is trained on pages that mark their main
text with an ``article`` or ``main`` element.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KINDS = {
    "landmark": "article main",
    "outer": "nav footer aside header form menu dialog button select fieldset label",
    "text": "p blockquote pre figcaption dd",
    "heading": "h1 h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol li dl dt table thead tbody tfoot tr td th caption figure",
    "box": "html body div section address details summary center hr",
}
KIND = {tag: kind for kind, tags in _KINDS.items() for tag in tags.split()}
UNSEEN = frozenset("script style noscript noframes template title svg iframe textarea object canvas head select annotation".split())
#: Tags that leave a head open; any other, or text, ends it where its end tag is left out.
IN_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that name what surrounds an article, and what holds one.
AROUND = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
                   "consent disqus footer form header login masthead menu meta modal nav navbar navigation newsletter "
                   "notice notices pagination popup promo promotion related reply respond search share sharing sidebar "
                   "social sponsor sponsored subscribe tags toolbar widget".split())
WITHIN = frozenset("article body content entry main post story text".split())
#: A name that begins with one of these tells what a page has or lacks, not what the element is.
STATES = frozenset("has have no not is with without hide show".split())
#: Log odds that a page's whole text can speak for or against content.
TEXT_ODDS = 8.0

#: Small made-up pages that show surroundings many sites have and few mark up.
EXAMPLES = [
    "<body><div class=menu><a>Home</a> <a>News</a></div><article><h1>Head</h1><p>First words of a story, told here.</p>"
    "<div class=ad>Buy now</div><p>More words of it, and then some more.</p><div class=comments><p>I liked this story."
    "</p><p>So did I, it was very well written indeed.</p></div></article><div class=sidebar><p>Related</p></div></body>",
    "<body><header><p>Site</p></header><main><div class=content><p>A long text stands here, with commas, and ends.</p>"
    "<ul><li>one point</li></ul></div><form><p>Your name</p></form></main><footer><p>About us</p></footer></body>",
    "<body><div><div class=header><a>Home</a></div><div><div class=banner>Sale</div><div><div class=share>Send</div>"
    "<div><div><a>One</a> <a>Two</a></div><article><h2>Head</h2><p>The story begins here, and it goes on for a while.</p>"
    "<table><tr><td>1</td></tr></table></article><div>Since 1990</div></div></div></div><div class=footer>About us</div>"
    "</div></body>",
    "<body><div><div class=menu><a>Home</a></div><div class=content><main class=content><article><h1>Head</h1><div>"
    "<div class=ad>Buy now</div><p>A story, told in a box that holds an advert.</p></div><div><a>Source</a></div></article>"
    "</main></div><div>All the news</div></div></body>",
]


def names_surroundings(name: str) -> bool:
    """Whether a class, id or role names surroundings: ``site-footer`` does, ``no-footer`` does not."""
    parts = re.findall("[a-z]+", name)
    if not parts or parts[0] in STATES or (parts[-1] == "header" and parts[0] in WITHIN):
        return False
    return parts[-1] in AROUND or (len(parts) == 2 and parts[0] in AROUND)


class Element:
    """One element and the text that stands in it but in no smaller element.

    ``around`` tells whether it, or an element that holds it, belongs to the
    surroundings by name or tag; ``links_only`` whether it is a box of links; ``mixed``
    whether it holds one of either kind itself.
    """

    __slots__ = ("tag", "parent", "around", "within", "mixed", "links_only", "letters", "linked", "gaps", "stops", "share")

    def __init__(self, tag: str, parent: int, names: list[str]):
        self.tag, self.parent = tag, parent
        self.around = KIND[tag] == "outer" or any(map(names_surroundings, names))
        self.within = any(part in WITHIN for name in names for part in name.split("-"))
        self.mixed = self.links_only = False
        self.letters = self.linked = self.gaps = self.stops = 0
        self.share = 0.0


class PageTree(HTMLParser):
    """Elements in page order, parents first, and text blocks as ``(element, text)``."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", -1, [])]
        self.open = [0]
        self.open_tags = Counter()
        self.blocks: list[tuple[int, str]] = []
        self.parts: list[str] = []
        self.hidden: list[str] = []
        self.links = 0
        self.feed(html or "")
        self.close()
        self._end_block()
        self._settle_surroundings()

    def _settle_surroundings(self):
        """Free what holds the main text from names and tags of surroundings; pass these on to all below the others."""
        held = [element.letters - element.linked for element in self.elements]
        for i in range(len(self.elements) - 1, 0, -1):
            held[self.elements[i].parent] += held[i]
        main, least = self._first("article", "main"), 0.0
        self.marked = main is not None
        if main is None:
            main, least = self._first("h1"), held[0] / 2
        at = self.elements[main].parent if main is not None else -1
        while at >= 0:
            if held[at] >= least:
                self.elements[at].around = False
            at = self.elements[at].parent
        letters = max(1, sum(element.letters for element in self.elements))
        inside = [False] * len(self.elements)
        for i, element in enumerate(self.elements):
            element.share = element.letters / letters
            if i:
                parent = self.elements[element.parent]
                if element.tag == "header" and inside[element.parent]:
                    element.around = False
                element.links_only = KIND[element.tag] == "box" and 0 < element.linked == element.letters - element.gaps
                parent.mixed |= (element.around or element.links_only) and not parent.around
                element.around |= parent.around
                inside[i] = inside[element.parent]
            inside[i] |= KIND[element.tag] == "landmark"

    def _first(self, *tags: str) -> int | None:
        """The first element of these tags that is no surroundings itself nor within a menu, aside or footer."""
        apart = [False] * len(self.elements)
        for i, element in enumerate(self.elements):
            apart[i] = element.tag in ("nav", "aside", "footer") or (i > 0 and apart[element.parent])
            if element.tag in tags and not apart[i] and not element.around:
                return i
        return None

    def _end_block(self):
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.blocks.append((self.open[-1], text))

    def _pop(self) -> str:
        tag = self.elements[self.open.pop()].tag
        self.open_tags[tag] -= 1
        return tag

    def _close(self, tag: str):
        if self.open_tags[tag] > 0:
            while self._pop() != tag:
                pass

    def handle_starttag(self, tag, attrs):
        if self.hidden == ["head"]:
            if tag == "head":
                return
            if tag not in IN_HEAD:
                self.hidden.clear()
        if tag in UNSEEN and tag not in VOID:
            self.hidden.append(tag)
        elif self.hidden:
            return
        elif tag == "a":
            self.links += 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag in KIND:
            self._end_block()
            if self.elements[self.open[-1]].tag == "p":
                self._pop()
            if tag in ("li", "dd", "dt", "tr", "td", "th") and self.elements[self.open[-1]].tag == tag:
                self._pop()
            if tag in VOID or tag in ("html", "body"):
                return
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            self.elements.append(Element(tag, self.open[-1], names.lower().replace("_", "-").split()))
            self.open.append(len(self.elements) - 1)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag):
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag):]
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in KIND:
            self._end_block()
            self._close(tag)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in self.hidden:
            self.hidden.remove(tag)

    def handle_data(self, data):
        if self.hidden == ["head"] and data.strip():
            self.hidden.clear()
        if self.hidden:
            return
        self.parts.append(data)
        element = self.elements[self.open[-1]]
        element.letters += len(data)
        element.linked += len(data) if self.links else 0
        element.gaps += len(data) if not self.links and data.isspace() else 0
        element.stops += data.count(".") + data.count(",")


def _cue(element: Element, marked: bool) -> str:
    """What tells how likely an element differs from its parent, on pages that mark their main text and on others."""
    if element.around:
        return "around"
    if marked and KIND[element.tag] == "landmark":
        return "landmark"
    cue = "links" if element.links_only else "mixed" if element.mixed else "within" if element.within else "plain"
    return cue if marked else f"{cue}, unmarked"


def _looks(element: Element) -> Iterator[tuple[str, int]]:
    """Traits of the text in an element; those of headings, lists and tables say nothing."""
    if element.letters and KIND[element.tag] not in ("heading", "list"):
        yield "length", min(int(math.log2(1 + element.letters)), 12) // 2
        yield "links", round(4 * element.linked / element.letters)
        yield "stops", min(4, int(100 * element.stops / element.letters))


def landmark_labels(tree: PageTree) -> list[bool] | None:
    """Which elements are content, if the page marks its main text; else None."""
    labels, found = [], False
    for element in tree.elements:
        inside = element.parent >= 0 and labels[element.parent]
        landmark = KIND[element.tag] == "landmark"
        found |= landmark
        labels.append((inside or landmark) and not element.around)
    return labels if found else None


def _count(html: str | None, seen: Counter) -> None:
    tree = PageTree(html)
    labels = landmark_labels(tree)
    if labels is None:
        return
    for marked in (True, False):
        for element, label in zip(tree.elements, labels):
            for trait, value in _looks(element):
                seen[trait, str(value), label] += 1
            if element.parent >= 0:
                parent = "in" if labels[element.parent] else "out"
                seen[parent, _cue(element, marked), label] += 1


class ContentModel:
    """Evidence for content by looks, in log odds, and how an element follows its parent, by cue."""

    def __init__(self, seen: Counter):
        totals = Counter()
        for (trait, _, label), count in seen.items():
            totals[trait, label] += count
        self.evidence = {
            (trait, value): math.log((seen[trait, value, True] + 1) / (totals[trait, True] + 10))
            - math.log((seen[trait, value, False] + 1) / (totals[trait, False] + 10))
            for trait, value, _ in list(seen)}
        self.follow = {}
        boxes = ("links", "mixed", "within", "plain")
        for cue in ("around", "landmark", *boxes, *(f"{box}, unmarked" for box in boxes)):
            chances = []
            for parent in ("out", "in"):
                yes, no = seen[parent, cue, True] + 0.01, seen[parent, cue, False] + 0.01
                chances.append((no / (yes + no), yes / (yes + no)))
            self.follow[cue] = tuple(chances)

    def probabilities(self, tree: PageTree) -> list[float]:
        """Probability of being content of every element, by one pass up the tree and one down."""
        elements = tree.elements
        follow = [self.follow[_cue(element, tree.marked)] for element in elements]
        own = []
        for element in elements:
            looks = sum(self.evidence.get((t, str(v)), 0.0) for t, v in _looks(element))
            odds = TEXT_ODDS * element.share * max(-1.0, min(1.0, looks))
            own.append(1 / (1 + math.exp(-odds)))
        own[0] = 1e-6
        up, message = own[:], [(1.0, 1.0)] * len(elements)
        for i in range(len(elements) - 1, 0, -1):
            (yes, no), (off, on) = (up[i], 1 - up[i]), follow[i]
            message[i] = off[0] * no + off[1] * yes, on[0] * no + on[1] * yes
            parent = elements[i].parent
            a, b = (1 - up[parent]) * message[i][0], up[parent] * message[i][1]
            up[parent] = min(max(b / (a + b), 1e-12), 1 - 1e-12)
        result = up[:]
        for i in range(1, len(elements)):
            parent, (off, on) = result[elements[i].parent], follow[i]
            a, b = (1 - parent) / message[i][0], parent / message[i][1]
            b /= a + b
            yes, no = up[i] * (off[1] * (1 - b) + on[1] * b), (1 - up[i]) * (off[0] * (1 - b) + on[0] * b)
            result[i] = min(max(yes / (yes + no), 1e-12), 1 - 1e-12)
        return result

    def text(self, html: str | None) -> str:
        tree = PageTree(html)
        content = self.probabilities(tree)
        return "\n".join(text for element, text in tree.blocks if content[element] > 0.5)


def learn_content(pages: DataFrame, sample: int = 4000) -> ContentModel:
    """Train on about ``sample`` pages, chosen by a hash of page_id, and on the built-in examples."""
    share = min(1.0, sample / max(1, pages.count()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for html in batch.column(0):
                _count(html.as_py(), seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.string()),
             pa.array([k[2] for k in seen], pa.bool_()), pa.array(list(seen.values()), pa.int64())],
            ["trait", "value", "content", "times"])
    rows = (pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < share * 1_000_000).select("html")
            .mapInArrow(count, "trait string, value string, content boolean, times long")
            .groupBy("trait", "value", "content").agg(F.sum("times")).collect())
    seen = Counter({(t, v, c): n for t, v, c, n in rows})
    for html in EXAMPLES * (50 + sum(seen.values()) // 20_000):
        _count(html, seen)
    return ContentModel(seen)


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Blocks of
    the main text stand on lines of their own, white space inside a block is one space,
    and character references are decoded. A null or empty page, and one without content,
    has an empty text. Repeated rows are read each. An empty table gives an empty table.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [model.text(html.as_py()) for html in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()),
                     pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")
                        ).mapInArrow(extract, "page_id long, url string, text string, n_chars long")
