"""Elements of a web page with the features that a classifier judges them by."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSHOWN = frozenset("head title script style noscript template svg iframe object textarea select".split())
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
FOREIGN = frozenset(("svg", "math"))  # only these and what is in them can end at their own slash
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
# Elements that a new one of the same kind closes, up to the listed container.
CLOSES_LIKE = {"li": ("ul", "ol", "menu"), "dd": ("dl",), "dt": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",), "option": ("select",)}

KINDS = (
    ("html", "body"), ("div", "section"), ("article", "main"), ("p", "blockquote", "pre"), ("h1", "h2", "h3", "h4", "h5", "h6"),
    ("ul", "ol", "dl", "li", "dt", "dd"), ("table", "tr", "td", "th", "tbody", "thead"), ("nav", "menu"), ("header",), ("footer",),
    ("aside",), ("form", "fieldset", "button", "input"), ("figure", "figcaption"),
)
KIND = {tag: i for i, tags in enumerate(KINDS) for tag in tags}
# Words in class, id and role that name what an element is for.
PURPOSES = (
    ("ad", "ads", "advert", "advertisement", "adsense", "banner", "promo", "promotion", "sponsor", "sponsored"),
    ("nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toc", "tabs"),
    ("comment", "comments", "commentlist", "disqus", "discussion", "replies", "reply", "respond"),
    ("footer", "copyright", "colophon", "legal", "credits"),
    ("sidebar", "aside", "related", "recommended", "widget", "popular", "trending", "tags", "social", "share"),
    ("form", "search", "newsletter", "subscribe", "signup", "login", "contact"),
    ("cookie", "cookies", "notice", "consent", "gdpr", "alert", "popup", "modal", "overlay"),
    ("header", "masthead", "topbar", "logo", "branding"),
    ("article", "content", "post", "entry", "story", "body", "text", "main", "page"),
)
PURPOSE = {word: i for i, words in enumerate(PURPOSES) for word in words}
N_FEATURES = len(KINDS) + 3 * len(PURPOSES) + 14


class Page(HTMLParser):
    """Elements in page order; ``parents`` come before their children.

    ``texts`` lists pieces of shown text with the element they stand in.  Inline elements
    belong to the block around them, so that a block's text stays together.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.words, self.marks = ["#page"], [-1], [()], [0]
        self.texts: list[tuple[int, str]] = []
        self.linked: list[bool] = []
        self.open: list[tuple[str, int]] = [("#page", 0)]
        self.hidden = 0
        self.apart = False  # whether a block began or ended since the last text
        self.links = 0
        self.feed(html)
        self.close()

    def _close(self, tag: str, within: tuple[str, ...] = ()) -> None:
        """Close the nearest open element of this name, and what is open inside it."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                for name, _ in self.open[i:]:
                    self.apart |= name not in INLINE
                    self.hidden -= name in UNSHOWN
                    self.links -= name == "a"
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._close("head")  # </head> and <body> may be left out
        if tag == "br" or tag == "hr":
            self._add(" ")
        if tag in VOID:
            return
        if tag == "body":
            self._close("head")
        if tag in ENDS_PARAGRAPH:
            self._close("p", ("td", "th", "li", "div", "section", "article", "aside", "blockquote"))
        if tag in CLOSES_LIKE:
            self._close(tag, CLOSES_LIKE[tag])
        node = self.open[-1][1]
        if tag not in INLINE:
            self.apart = True
            found = dict(attrs)
            names = " ".join(found.get(a) or "" for a in ("class", "id", "role"))
            words = tuple({PURPOSE[w] for w in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower()) if w in PURPOSE})
            self.tags.append(tag)
            self.parents.append(node)
            self.words.append(words)
            self.marks.append({"yes": 1, "no": -1}.get(found.get("data-article"), 0))
            node = len(self.tags) - 1
        self.open.append((tag, node))
        self.hidden += tag in UNSHOWN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash of <div/>
        if tag not in VOID and (tag in FOREIGN or any(name in FOREIGN for name, _ in self.open)):
            self._close(tag)

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._close("head")
        self._add(data)

    def _add(self, data: str) -> None:
        if not self.hidden:
            self.texts.append((self.open[-1][1], " " + data if self.apart else data))
            self.apart = False
            self.linked.append(self.links > 0)


def node_features(page: Page) -> np.ndarray:
    """One row per element: its kind and purpose, those around it, and its text and place."""
    n = len(page.tags)
    parents = np.array(page.parents)
    own = np.zeros((n, 5))  # characters, characters of links, words, sentence ends, pieces of text
    for (node, text), linked in zip(page.texts, page.linked):
        if text.strip():
            own[node] += (len(text), len(text) * linked, text.count(" ") + 1, text.count(". ") + text.count(", ") + text.endswith("."), 1)
    whole, elements = own.copy(), np.ones(n)
    depth, order = np.zeros(n), np.zeros(n)
    children: list[int] = [0] * n
    purposes, kinds = np.zeros((n, len(PURPOSES))), np.zeros((n, len(KINDS)))
    for i in range(n):
        purposes[i, list(page.words[i])] = 1
        if page.tags[i] in KIND:
            kinds[i, KIND[page.tags[i]]] = 1
    above = np.zeros((n, len(PURPOSES)))
    below = purposes.copy()
    outer = np.zeros(n)  # inside an element that stands for menus, headers, footers or forms
    side = kinds[:, 7:12].any(axis=1)
    for i in range(1, n):
        p = parents[i]
        depth[i], order[i] = depth[p] + 1, children[p]
        children[p] += 1
        above[i] = np.maximum(above[p], purposes[p])
        outer[i] = max(outer[p], side[p])
    for i in range(n - 1, 0, -1):
        whole[parents[i]] += whole[i]
        elements[parents[i]] += elements[i]
        below[parents[i]] = np.maximum(below[parents[i]], below[i])
    siblings = np.array(children)[np.maximum(parents, 0)]
    around = whole[np.maximum(parents, 0), 0]
    size = np.maximum(whole[:, 0], 1)
    place = np.cumsum(own[:, 0]) / max(own[:, 0].sum(), 1)
    numbers = [
        np.log1p(whole[:, 0]), np.log1p(own[:, 0]), whole[:, 1] / size, 100 * whole[:, 3] / size, whole[:, 0] / elements,
        whole[:, 2] / np.maximum(whole[:, 4], 1), whole[:, 0] / np.maximum(around, 1), depth, siblings, order / np.maximum(siblings, 1),
        place, outer, np.log(elements), whole[:, 0] / max(whole[0, 0], 1),
    ]
    return np.column_stack([kinds, purposes, above, below, *numbers]).astype(np.float32)
