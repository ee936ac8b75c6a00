"""Lenient HTML parser that builds a tree of blocks with character, tag and link counts.

Inline markup is merged into the text of its enclosing block, unless it is hidden or flagged as
boilerplate. The parser never recurses or backtracks, so nesting depth is unlimited and unclosed
tags add no cost. The standard library's parser takes quadratic time on unclosed tags.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

from tallyshelf.llm.page_names import BoilerplateSignal, classify_names

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that hold part of an article, never the whole. The empty tag denotes a text node.
TEXT_TAGS = HEADING_TAGS | {
    "",
    "blockquote",
    "dd",
    "dl",
    "dt",
    "li",
    "ol",
    "p",
    "pre",
    "ul",
}

# Elements that start a new block of text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Elements whose content is not readable text.
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Raw text elements: their content is not markup, so it ends only at the matching end tag.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?: (?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
# Eight digits already exceed the Unicode range, and thousands would make decoding fail.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Node:
    """A text node or element. Element counts are computed by :func:`aggregate_subtree_counts`."""

    tag: str
    parent: "Node | None"
    names: str = ""
    is_unread: bool = False
    children: list["Node"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    breaks: int = 0


@dataclass
class Page:
    """A parsed page: its ``nodes``, body first, and (leaf, text) ``runs``, in document order."""

    nodes: list[Node]
    runs: list[tuple[Node, str]]


def parse_page(html: str) -> Page:
    html, builder, pos = _OVERLONG_REFERENCE.sub(r"&#\1", html), _TreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        builder.text(html[pos : markup.start()])
        tag = (markup["tag"] or "").lower()
        pos = markup.end()
        if markup["end"]:
            builder.end_tag(tag)
        elif tag:
            attrs = _ATTRIBUTE.findall(markup["attributes"])
            builder.start_tag(
                tag, {name.lower(): value.strip("\"'") for name, value in attrs}
            )
            if markup[0].endswith("/>") and builder.may_close_itself(tag):
                builder.end_tag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    builder.text(html[pos:])
    return builder.finish()


def aggregate_subtree_counts(nodes: list[Node]) -> None:
    """Recompute subtree counts and child lists in place. ``nodes`` must be in document order."""
    for node in nodes:
        if node.tag:
            node.chars = node.link_chars = node.links = 0
            node.children, node.tags = [], node.breaks
        if node.parent:
            node.parent.children.append(node)
    for node in reversed(nodes[1:]):
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + bool(node.tag)
        parent.links += node.links


def path_to_body(node: Node) -> list[Node]:
    path = [node]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def collect_subtrees(roots: Iterable[Node], nodes: list[Node]) -> set[Node]:
    """Return ``roots`` and their descendants in ``nodes``, which must be in document order."""
    collected = set(roots)
    for node in nodes:
        if node.parent in collected:
            collected.add(node)
    return collected


def with_ancestors(nodes: Iterable[Node]) -> set[Node]:
    visited = set()
    for node in nodes:
        while node and node not in visited:
            visited.add(node)
            node = node.parent
    return visited


class _TreeBuilder:
    """Build a page tree from parser events. Each text run becomes a leaf with an empty tag."""

    def __init__(self):
        self._open = Node("body", None)
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = self._in_code = False
        self._links = self._link_chars = 0
        self._page = Page([self._open], [])

    def start_tag(self, tag: str, attrs: dict[str, str]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._open.is_unread:
                self._end_run()
                self._open.breaks += 1
        elif tag in _BLOCK_TAGS or (
            "-" in tag and classify_names(_element_names(tag, attrs))
        ):
            self._end_run()
            while tag in _BLOCK_TAGS and self._open.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close()
            self._start(tag, attrs, _is_hidden(attrs))
        elif (
            tag in _IGNORED_TAGS
            or self._open.is_unread
            or self._is_passed_over(tag, attrs)
        ):
            self._start(tag, attrs, True)
        elif tag == "code":
            self._in_code = True
        elif tag == "a" and "href" in attrs:
            self._in_link = True
            self._links += 1

    def may_close_itself(self, tag: str) -> bool:
        """Return whether ``tag`` can be self-closing.

        Browsers ignore the trailing slash in ``<script src=/js/>``, except inside SVG.
        """
        return tag != "a" and (
            tag not in _RAW_TEXT_END_PATTERNS or self._open_tags["svg"] > 0
        )

    def end_tag(self, tag: str) -> None:
        self._in_code &= tag != "code"
        if tag in _BLOCK_TAGS:
            self._end_run()
        if tag == "a" or tag in ("li", "p", "td", "ul", "nav"):
            self._in_link = False
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def text(self, raw: str) -> None:
        if raw and not self._open.is_unread:
            self._pieces.append(text := unescape(raw))
            self._link_chars += len(text.strip()) if self._in_link else 0

    def finish(self) -> Page:
        while self._open.parent:
            self._close()
        self._end_run()
        return self._page

    def _is_passed_over(self, tag: str, attrs: dict[str, str]) -> bool:
        """Return whether to skip an inline element because it is hidden or boilerplate.

        Names are ignored in code blocks, where a class like "comment" is just syntax highlighting.
        """
        if not attrs or _is_hidden(attrs):
            return bool(attrs)
        in_code_block = self._in_code or self._open_tags["pre"]
        return (
            not in_code_block
            and classify_names(_element_names(tag, attrs))
            >= BoilerplateSignal.FURNITURE
        )

    def _end_run(self) -> None:
        if self._open.is_unread:
            return
        if text := " ".join("".join(self._pieces).split()):
            leaf = Node(
                "", self._open, chars=len(text), tags=self._links, links=self._links
            )
            leaf.link_chars = min(self._link_chars, len(text))
            self._page.nodes.append(leaf)
            self._page.runs.append((leaf, text))
        self._pieces.clear()
        self._links = self._link_chars = 0

    def _start(self, tag: str, attrs: dict[str, str], is_ignored: bool) -> None:
        self._open = Node(
            tag,
            self._open,
            _element_names(tag, attrs),
            is_ignored or self._open.is_unread,
        )
        self._open_tags[tag] += 1
        self._page.nodes.append(self._open)

    def _close(self) -> str:
        self._end_run()
        closed, self._open = self._open, self._open.parent
        self._open_tags[closed.tag] -= 1
        return closed.tag


def _element_names(tag: str, attrs: dict[str, str]) -> str:
    """Join an element's class, id and role, plus its tag if it is a custom element.

    The id of a heading, link or span is skipped because it serves as an anchor.
    """
    is_anchor = tag in HEADING_TAGS or tag in ("a", "span")
    keys = ("class", "role") if is_anchor else ("class", "id", "role")
    return " ".join([tag] * ("-" in tag) + [attrs[key] for key in keys if key in attrs])


def _is_hidden(attrs: dict[str, str]) -> bool:
    has_hidden_attr = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    return has_hidden_attr or bool(_HIDING_STYLE.search(attrs.get("style", "")))
