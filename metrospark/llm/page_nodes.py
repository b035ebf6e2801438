"""Parse a web page into nodes with the figures that tell article text from the rest."""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np

#: Elements without end tag, and elements whose content is never text of the page.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset(
    "head title script style noscript template svg math iframe object canvas button select option textarea".split()
)
#: Elements that may stand in a head; any other one ends it.
_IN_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes script style template".split())
#: Elements that stand inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
#: Elements that end an open one of the second set, up to the nearest of the third.
_CLOSES = {
    **dict.fromkeys(["li"], ({"li"}, {"ul", "ol", "menu"})),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["tr"], ({"tr"}, {"table"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"tr", "table"})),
}
_CONTAINERS = frozenset({"body", "div", "section", "article", "main", "td", "th", "li", "aside", "blockquote", "form"})

TAG_GROUPS = (
    "article main",
    "nav menu",
    "header",
    "footer address",
    "aside",
    "form fieldset dialog",
    "ul ol dl",
    "li dt dd",
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "table tbody thead tr td th",
    "figure figcaption",
    "blockquote pre",
    "section div",
)
_GROUP = {t: k for k, tags in enumerate(TAG_GROUPS) for t in tags.split()}
#: Words in class, id, role and similar attributes that hint at a node's part.
TOKEN_GROUPS = (
    "article articlebody body content copy entry main post prose story text",
    "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip tabs toc",
    "ad ads adsense advert advertisement banner promo promotion sponsor sponsored",
    "comment comments disqus discussion reply replies respond reader readers",
    "related recommended recommendations sidebar side rail widget more trending popular aside",
    "footer foot copyright legal colophon contentinfo",
    "header masthead head branding logo banner topbar",
    "share sharing social follow facebook twitter tools",
    "alert consent cookie cookies gdpr modal notice overlay popup privacy subscribe paywall",
    "form login newsletter search signup register subscription",
)
_TOKEN = {t: 1 << k for k, words in enumerate(TOKEN_GROUPS) for t in words.split()}
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(maxsize=10_000)
def token_mask(names: str) -> int:
    """One bit for each group of TOKEN_GROUPS that a name belongs to."""
    mask = 0
    for word in _WORD.findall(names):
        mask |= _TOKEN.get(word.lower(), 0)
    return mask


class Page(HTMLParser):
    """The nodes of a page in order, and its text in pieces.

    ``rows`` has for each node: parent, depth, tag group, attribute groups, place among
    its siblings, and its ``data-article`` label if the page is for training.  ``pieces`` has (node, text); a
    text of None ends a block.
    """

    def __init__(self, html: str, training: bool = False):
        super().__init__(convert_charrefs=True)
        self.training = training
        self.rows: list[tuple[int, ...]] = [(-1, 0, -1, 0, 0, 1)]
        self.ends = [0]
        self.children = [0]
        self.pieces: list[tuple[int, str | None]] = []
        #: Tag, node, and whether the element hides its text.
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        self.links, self.hidden = 0, 0
        self.linked: list[bool] = []
        self.feed(html)
        self.close()
        while self.open:
            self._pop()

    def _pop(self) -> None:
        tag, node, hides = self.open.pop()
        self.links -= tag == "a"
        self.hidden -= hides
        if tag not in INLINE:
            self.ends[node] = len(self.rows)
            self._piece(None)

    def _piece(self, text: str | None) -> None:
        self.pieces.append((self.open[-1][1] if self.open else 0, text))
        self.linked.append(self.links > 0)

    def _close_to(self, tags, stops) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                while len(self.open) > k:
                    self._pop()
                return
            if self.open[k][0] in stops:
                return

    def _end_head(self) -> None:
        """End an open head, as pages may leave out both ``</head>`` and ``<body>``."""
        while self.open[-1][0] == "head":
            self._pop()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` up to the first ``>``, as browsers do."""
        return self.parse_bogus_comment(i, 0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self._end_head()
        if tag in INLINE:
            if tag == "br":
                self._piece(" ")
            elif tag not in VOID:
                self.links += tag == "a"
                self.open.append((tag, self.open[-1][1], False))
            return
        self._close_to({"p", "h1", "h2", "h3", "h4", "h5", "h6"} if tag != "body" else {"head"}, _CONTAINERS)
        if tag in _CLOSES:
            self._close_to(*_CLOSES[tag])
        self._piece(None)
        if tag in VOID:
            return
        given = dict(attrs)
        names = " ".join(filter(None, (given.get(a) for a in ("class", "id", "role", "itemprop", "aria-label"))))
        parent = self.open[-1][1]
        label = int(given.get("data-article") or 0) if self.training else 0
        self.rows.append((parent, len(self.open), _GROUP.get(tag, -1), token_mask(names), self.children[parent], label))
        self.children[parent] += 1
        self.children.append(0)
        self.ends.append(0)
        hides = tag in HIDDEN or "hidden" in given
        self.open.append((tag, len(self.rows) - 1, hides))
        self.hidden += hides

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self._piece(" ")
        elif tag not in VOID:
            self._close_to({tag}, () if tag not in INLINE else _CONTAINERS)

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\f\r"):
            self._end_head()
        if not self.hidden:
            self._piece(data)


def features(page: Page) -> np.ndarray:
    """One row of figures for each node."""
    n = len(page.rows)
    parent, depth, group, mask, place, _ = np.array(page.rows, np.int64).T
    ends, children = np.array(page.ends), np.array(page.children)
    own = np.zeros((n, 4))
    for (node, text), linked in zip(page.pieces, page.linked, strict=True):
        if text:
            row = own[node]
            size = len(text)
            row[0] += size
            row[1] += size * linked
            row[2] += text.count(",") + text.count(".")
            row[3] += 1
    sums = np.concatenate((np.zeros((1, 4)), np.cumsum(own, axis=0)))
    size, linked, stops, parts = (sums[ends] - sums[np.arange(n)]).T
    paragraph = np.concatenate(([0], np.cumsum((group == 8) & (own[:, 0] > 60))))
    paragraphs = paragraph[ends] - paragraph[np.arange(n)]
    nodes = ends - np.arange(n)
    above = np.zeros(n, np.int64)
    for k in range(1, n):  # attribute groups of all nodes above
        above[k] = above[parent[k]] | mask[parent[k]] | (1 << 20 if group[parent[k]] == 0 else 0)
    # Semantic elements and telling names of unwanted parts, here or above.
    hint = ((group >= 1) & (group <= 5)) | (mask >> 1 > 0)
    hints = hint.copy()
    for k in range(1, n):
        hints[k] |= hints[parent[k]]
    up = np.maximum(parent, 0)
    bits = lambda m, count: ((m[:, None] >> np.arange(count)) & 1).astype(float)
    figures = (
        np.log1p(size),
        linked / (size + 1),
        stops / (size + 1),
        size / (parts + 1),
        size / nodes,
        size / (size[up] + 1),
        size / (size[0] + 1),
        np.log1p(paragraphs),
        depth,
        place / (children[up] + 1),
        children[up],
        children,
        above >> 20 & 1,
        hint,
        hints,
        hints | (above >> 20 & 1 == 0),
    )
    return np.column_stack((*figures, group[:, None] == np.arange(len(TAG_GROUPS)), bits(mask, len(TOKEN_GROUPS)), bits(above, len(TOKEN_GROUPS))))


def kept_nodes(page: Page, gain: np.ndarray) -> np.ndarray:
    """The most likely set of article nodes in which every node's parent is kept too.

    ``gain``: log-odds that a node belongs to the article.  A node stays if it and the
    best choice among what it holds are worth more than leaving all of it out.
    """
    n = len(page.rows)
    total = gain.astype(float).copy()
    parents = [r[0] for r in page.rows]
    for k in range(n - 1, 0, -1):
        if total[k] > 0:
            total[parents[k]] += total[k]
    kept = total > 0
    kept[0] = True
    for k in range(1, n):
        kept[k] &= kept[parents[k]]
    return kept


def text_of(page: Page, kept: np.ndarray) -> str:
    """The blocks of the kept nodes, one to a line, white space made single spaces."""
    blocks, block = [], []
    for node, text in page.pieces:
        if text is None:
            blocks.append(" ".join("".join(block).split()))
            block = []
        elif kept[node]:
            block.append(text)
    blocks.append(" ".join("".join(block).split()))
    return "\n".join(filter(None, blocks))
