"""Web pages as trees of block elements with their text, and features of every element."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

# Elements that never hold page text.
SILENT = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "canvas", "textarea", "select"}
# Of these, some cannot hold the blocks of a page: such a block ends them, closed or not.
NO_BLOCKS, BLOCKS = {"svg", "select"}, {"address", "article", "aside", "blockquote", "div", "dl", "figure", "footer", "form",
                                        "h1", "h2", "h3", "h4", "h5", "h6", "header", "main", "nav", "ol", "p", "pre", "section",
                                        "table", "ul"}
# Elements that flow with the text around them and so are no blocks of their own.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# A new block closes an open paragraph; these also close an open element of their own kind.
CLOSES_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
TAGS = ("html", "body", "article", "main", "section", "div", "p", "h1", "h2", "h3", "ul", "ol", "li", "table", "td",
        "blockquote", "pre", "figure", "nav", "header", "footer", "aside", "form", "button", "address", "dialog")
# An element may lie anywhere below one of these.
ABOVE = ("article", "main", "nav", "header", "footer", "aside", "form", "ul", "table")
# Beginnings of class, id and role tokens that often mark the article, or everything around it.
ARTICLE_TOKENS = ("article", "body", "content", "entry", "main", "page", "post", "story", "text")
OTHER_TOKENS = ("ad", "alert", "author", "banner", "bread", "button", "comment", "consent", "cookie", "copyright",
                "discuss", "disqus", "feedback", "foot", "form", "gdpr", "head", "login", "masthead", "menu", "modal",
                "nav", "newsletter", "notice", "overlay", "pager", "pagination", "popup", "privacy", "promo",
                "recommend", "related", "reply", "respon", "search", "share", "sharing", "side", "signup", "skip",
                "social", "sponsor", "subscribe", "tag", "toolbar", "widget")
_TOKENS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")


class Page(HTMLParser):
    """The block elements of one page in page order, and its text in segments that belong to them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.ends = [-1], ["html"], [0]
        self.main, self.depths = [False], [0]
        # Tokens of the element itself and of all above it; and which of ABOVE it is or lies in, as bits.
        self.tokens, self.tokens_above, self.inside = [(0, 0)], [(0, 0)], [0]
        self.open, self.links = [0], 0
        # The silent element the parser is in, and what is open inside it.
        self.silent, self.hidden = None, []
        self.segments: list[tuple[int, str, int]] = []
        self._text: list[str] = []
        self._linked = 0
        self.feed(_CUT_TAG.sub("", html))
        self.close()
        self._end_segment()
        while self.open:
            self.ends[self.open.pop()] = len(self.tags)

    def _end_segment(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            if text:
                self.segments.append((self.open[-1], text, min(self._linked, len(text))))
            self._text, self._linked = [], 0

    def _leave(self, depth: int) -> None:
        self._end_segment()
        while len(self.open) > depth:
            self.ends[self.open.pop()] = len(self.tags)
        self.links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent in NO_BLOCKS and tag in BLOCKS and "foreignobject" not in self.hidden:
            self.silent = None
        if self.silent:
            self.hidden += [tag] if tag not in VOID else []
        elif tag in SILENT:
            self.silent, self.hidden = tag, []
        elif tag == "br":
            self._text.append(" ")
        elif tag == "a":
            self.links = 1
        elif tag not in INLINE and tag not in VOID and tag not in ("html", "head"):
            self._end_segment()
            last = self.tags[self.open[-1]]
            if len(self.open) > 1 and (last == "p" or last == tag and tag in CLOSES_ITSELF):
                self._leave(len(self.open) - 1)
            named = dict(attrs)
            tokens = [t.lower() for name in ("class", "id", "role") for t in _TOKENS.findall(named.get(name) or "")]
            parent = self.open[-1]
            self.parents.append(parent)
            self.tags.append(tag)
            self.ends.append(0)
            own, above = self.tokens[parent], self.tokens_above[parent]
            self.tokens.append((sum(t.startswith(ARTICLE_TOKENS) for t in tokens),
                                sum(t.startswith(OTHER_TOKENS) for t in tokens)) if tokens else (0, 0))
            self.tokens_above.append((own[0] + above[0], own[1] + above[1]))
            self.inside.append(self.inside[parent] | (1 << ABOVE.index(tag) if tag in ABOVE else 0))
            self.depths.append(self.depths[parent] + 1)
            self.main.append("data-main" in named)
            self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in self.hidden:
                while self.hidden.pop() != tag:
                    pass
                return
            # Its own end tag ends it, and so does that of an element around it.
            around = tag not in INLINE and any(self.tags[k] == tag for k in self.open[1:])
            if tag != self.silent and not around:
                return
            self.silent = None
            if not around:
                return
        if tag == "a":
            self.links = 0
        elif tag not in INLINE and tag not in VOID:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[depth]] == tag:
                    self._leave(depth)
                    break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self._text.append(data)
            self._linked += len(data) * self.links


def features(pages: list[Page]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all elements of some pages, one row each; parents (-1 at the top) and depths."""
    sizes = np.array([len(p.tags) for p in pages])
    first = np.cumsum(sizes) - sizes
    n, page = int(sizes.sum()), np.repeat(np.arange(len(pages)), sizes)
    parents = np.concatenate([np.array(p.parents) + np.where(np.array(p.parents) < 0, 0, f) for p, f in zip(pages, first)])
    ends = np.concatenate([np.array(p.ends) + f for p, f in zip(pages, first)])
    at = np.arange(n)
    own = np.zeros((n, 5))  # characters, linked characters, sentence marks, segments, elements
    own[:, 4] = 1
    for p, f in zip(pages, first):
        for node, text, linked in p.segments:
            own[f + node, :4] += (len(text), linked, text.count(".") + text.count(","), 1)
    running = np.vstack([np.zeros(5), np.cumsum(own, axis=0)])
    below = running[ends] - running[at]
    whole = below[first[page]]
    depth, inside = np.concatenate([p.depths for p in pages]), np.concatenate([p.inside for p in pages])
    children = np.bincount(parents[parents >= 0], minlength=n)
    up = np.maximum(parents, 0)
    before = running[at, 0] - running[first[page], 0]
    tag = np.concatenate([[TAGS.index(t) if t in TAGS else len(TAGS) for t in p.tags] for p in pages])
    chars = below[:, 0]
    table = np.column_stack([
        np.log1p(chars), below[:, 1] / np.maximum(chars, 1), below[:, 2] / np.maximum(chars, 1) * 100,
        chars / np.maximum(below[:, 3], 1), chars / below[:, 4], chars / np.maximum(whole[:, 0], 1),
        before / np.maximum(whole[:, 0], 1), depth, children, children[up], np.log1p(own[:, 0]),
        chars / np.maximum(below[up, 0], 1), np.concatenate([p.tokens for p in pages]),
        np.concatenate([p.tokens_above for p in pages]), inside[:, None] >> np.arange(len(ABOVE)) & 1,
        tag[:, None] == np.arange(len(TAGS))])
    return table, parents, depth
