"""Parse the block structure of HTML pages into one flat tree, tolerating malformed markup.

Nodes are block-level elements, with the text blocks between them as leaves. Content that browsers
don't render as body text, such as scripts, form controls and hidden elements, is omitted.
"""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

import numpy as np

# Block-level tags grouped by role. A text block inherits the role of its parent element.
ROLES = {
    "container": "div section body html center details dialog hgroup search",
    "main": "article main",
    "header": "header",
    "margin": "nav aside footer menu",
    "form": "form fieldset legend",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "paragraph": "p address",
    "list": "ul ol dl li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "inset": "blockquote pre figure figcaption",
}
# Keywords in ids, classes and ARIA attributes that indicate main content or boilerplate.
MAIN_WORDS = "article body content entry main post prose story text".split()
NOISE_WORDS = {
    "menu": "breadcrumb crumb menu nav navbar navigation pager pagination skip toolbar topnav",
    "header": "banner brand header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary rail side sidebar widget",
    "related": "popular recommended related share sharing social tags teaser trending",
    "notice": "alert consent cookie disclaimer gdpr modal notice notification overlay popup",
    "advert": "ad adsbygoogle advert advertisement advertising promo promotion sponsor sponsored",
    "form": "form login newsletter search signup subscribe subscription",
    "comments": "comment discussion disqus feedback replies reply respond response",
}

# Matches a comment, tag or declaration. As in browsers, an unterminated one consumes the rest of
# the page, which avoids rescanning; the standard library parser takes quadratic time on such input.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# End patterns for raw text elements, whose content isn't parsed as markup.
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea")
}
# Python rejects very long integer strings, and eight digits already exceed the Unicode range.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_ROLE_OF_TAG = {
    tag: role for role, tags in enumerate(ROLES.values()) for tag in tags.split()
}
_MAIN_WORDS = frozenset(MAIN_WORDS)
# Alongside one of these keywords, "header" refers to the article header, not the site header.
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})
_NOISE_WORDS = frozenset(
    word + s
    for words in NOISE_WORDS.values()
    for word in words.split()
    for s in ("", "s")
)
_NAMING_ATTRIBUTES = frozenset({"id", "class", "role", "itemprop", "aria-label"})
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as `has-sidebar` or `tag-cookies` don't describe the element's own role.
_MODIFIER = re.compile(r"(?<![\w-])(?:has|with|no|is|show|tag|category)[_-][\w-]*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROLS = frozenset("button input select textarea".split())
_NON_RENDERED_TAGS = _CONTROLS | frozenset(
    "audio canvas datalist iframe noscript object script style svg template title video".split()
)
# A start tag closes the last open element in the first list, unless one in the second intervenes.
_IMPLIED_END_TAGS = {
    "a": (["a"], []),
    "li": (["li"], ["ul", "ol", "menu"]),
    "tr": (["tr"], ["table"]),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
    **dict.fromkeys(["dt", "dd"], (["dt", "dd"], ["dl"])),
}


class Tree(NamedTuple):
    """The nodes of multiple pages in document order. Node i's subtree spans `[i, end[i])`.

    A page's root is its own parent. `texts` is empty for elements. `link_chars` counts a text
    block's characters inside links, labels and inline elements with boilerplate keywords. `tags`
    and `controls` count the tags and form controls directly within an element.
    """

    texts: list[str]
    roots: np.ndarray
    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    role: np.ndarray
    main_words: np.ndarray
    noise_words: np.ndarray
    link_chars: np.ndarray
    tags: np.ndarray
    controls: np.ndarray


# During parsing, each node is a list of its values for the tree's per-node arrays.
_END, _DEPTH, _ROLE, _TAGS, _CONTROL_COUNT = map(
    Tree._fields[2:].index, ("end", "depth", "role", "tags", "controls")
)


def parse_pages(pages: list[str]) -> Tree:
    """Parse pages into a tree, decoding character references and collapsing whitespace."""
    nodes, texts, roots = [], [], []
    for html in pages:
        roots.append(len(nodes))
        _PageParser(nodes, texts).read(html)
    return Tree(texts, np.array(roots), *np.array(nodes, np.int64).T)


class _OpenElement(NamedTuple):
    """An open element. `node` is its own block-level node or the nearest enclosing one."""

    tag: str
    node: int
    linked: bool
    hidden: bool


class _PageParser:
    """Appends one page's nodes. Avoids recursion and stack scans, so deep nesting adds no cost."""

    def __init__(self, nodes: list[list[int]], texts: list[str]):
        self._nodes, self._texts = nodes, texts
        self._open = [_OpenElement("", len(nodes), False, False)]
        self._levels = defaultdict(list)
        self._pending, self._link_chars = [], 0
        nodes.append([len(nodes), 0, 0, 0, 0, 0, 0, 0, 0])
        texts.append("")

    def read(self, html: str) -> None:
        html, pos = (
            _LONG_NUMERIC_ENTITY.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}")),
            0,
        )
        while markup := _MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            (closing_slash, name, attributes), pos = markup.groups(), markup.end()
            if closing_slash:
                self._end_tag(name.lower())
            elif name:
                self._start_tag(tag := name.lower(), attributes)
                if tag in _NON_RENDERED_TAGS and attributes.endswith("/"):
                    self._end_tag(tag)
                elif tag in _RAW_TEXT_END:
                    pos = _RAW_TEXT_END[tag].search(html, pos).start()
        self._add_text(html[pos:])
        self._close_from(1)
        self._end_text()
        self._nodes[self._open[0].node][_END] = len(self._nodes)

    def _start_tag(self, tag: str, attributes: str) -> None:
        parent = self._nodes[self._open[-1].node]
        parent[_TAGS] += 1
        parent[_CONTROL_COUNT] += tag in _CONTROLS
        if tag in _VOID:
            if tag == "br":
                self._add_text(" ")
            elif tag == "hr":
                self._end_text()
            return
        role = _ROLE_OF_TAG.get(tag)
        self._close_implied(tag, role is not None)
        main_words, noise_words, hidden = _read_attributes(attributes)
        _, node, linked, parent_hidden = self._open[-1]
        hidden = (
            (hidden and tag not in ("html", "body"))
            or parent_hidden
            or tag in _NON_RENDERED_TAGS
        )
        if role is None or hidden:
            linked = linked or noise_words > 0 or tag in ("a", "label")
        else:
            self._end_text()
            node = self._add_node(role, main_words, noise_words)
        self._levels[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, node, linked, hidden))

    def _end_tag(self, tag: str) -> None:
        if level := self._last_level([tag]):
            # An inline element's end tag can't close a block that was opened inside it.
            if tag in _ROLE_OF_TAG or self._open[level].node == self._open[-1].node:
                self._close_from(level)
        elif tag == "p" and not self._open[-1].hidden:
            self._end_text()

    def _add_text(self, data: str) -> None:
        current = self._open[-1]
        if data and not current.hidden:
            self._pending.append(unescape(data))
            self._link_chars += len(self._pending[-1]) * current.linked

    def _last_level(self, tags: list[str]) -> int:
        return max(
            [levels[-1] for tag in tags if (levels := self._levels[tag])], default=0
        )

    def _close_implied(self, tag: str, is_block: bool) -> None:
        if is_block and (level := self._last_level(["p"])):
            if self._open[level].hidden == self._open[-1].hidden:
                self._close_from(level)
        if tag in _IMPLIED_END_TAGS:
            level, scope_level = map(self._last_level, _IMPLIED_END_TAGS[tag])
            if level > scope_level and (
                is_block or self._open[level].node == self._open[-1].node
            ):
                self._close_from(level)

    def _close_from(self, level: int) -> None:
        while len(self._open) > level:
            element = self._open[-1]
            if element.node != self._open[-2].node:
                self._end_text()
                self._nodes[element.node][_END] = len(self._nodes)
            self._levels[self._open.pop().tag].pop()

    def _end_text(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                role = self._nodes[self._open[-1].node][_ROLE]
                self._add_node(role, 0, 0, text, min(self._link_chars, len(text)))
            self._pending, self._link_chars = [], 0

    def _add_node(
        self,
        role: int,
        main_words: int,
        noise_words: int,
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        node = len(self._nodes)
        parent = self._open[-1].node
        depth = self._nodes[parent][_DEPTH] + 1
        self._nodes.append(
            [parent, node + 1, depth, role, main_words, noise_words, link_chars, 0, 0]
        )
        self._texts.append(text)
        return node


def _read_attributes(attributes: str) -> tuple[int, int, bool]:
    """Return an element's main-content and boilerplate keyword counts, and whether it is hidden."""
    words, hidden = set(), False
    for raw_name, value in _ATTRIBUTE.findall(attributes):
        if (name := raw_name.lower()) in _NAMING_ATTRIBUTES:
            words.update(map(str.lower, _NAME_WORD.findall(_MODIFIER.sub("", value))))
        elif name == "hidden" or (name == "style" and _INVISIBLE_STYLE.search(value)):
            hidden = True
    if words & _ARTICLE_WORDS:
        words.discard("header")
    return len(words & _MAIN_WORDS), len(words & _NOISE_WORDS), hidden
