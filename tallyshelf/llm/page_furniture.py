"""Remove boilerplate that can be as dense as the main content: notices, sidebars, user comments.

Boilerplate is often identifiable by its tag, class, id or role. Unlabelled comments and teasers are
detected structurally, as a series of similar containers that each have a byline.

Names can be misleading, so text density takes precedence. The densest subtree and its ancestors are
kept regardless of their names, unless they are clearly flagged as boilerplate and the page also has
an unflagged article.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterable
from typing import NamedTuple

from tallyshelf.llm.page_density import find_dense_subtrees
from tallyshelf.llm.page_names import (
    BoilerplateSignal,
    classify_names,
    has_header_name,
    tokenize_names,
)
from tallyshelf.llm.page_tree import (
    HEADING_TAGS,
    TEXT_TAGS,
    Node,
    Page,
    path_to_body,
    collect_subtrees,
    with_ancestors,
)

# Minimum link count and link text ratio for a block to count as a menu.
MENU_LINKS, LINK_SHARE = 3, 0.8

# Semantic HTML elements that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# Comment thread headings in English, German, French and Spanish.
_THREAD_TITLE = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments?|replies|kommentare?|commentaires?|comentarios?)[\d ():]*",
    re.IGNORECASE,
)
_DATE_OR_COLON = re.compile(r"\d[-./:]\d|\b(?:19|20)\d\d\b|\bago\b|:$")
_MAX_BYLINE_LENGTH = 80
_CONTAINER_TAGS = frozenset("article div li section".split())


class ArticleLead(NamedTuple):
    """A page's headline and the first prose text node after it."""

    headline: Node
    lead: Node

    @property
    def holder(self) -> Node:
        """The lowest common ancestor of the headline and the lead."""
        ancestors = set(path_to_body(self.headline))
        return next(node for node in path_to_body(self.lead) if node in ancestors)


def remove_boilerplate(page: Page) -> tuple[list[Node], ArticleLead | None]:
    """Return the candidate content nodes in document order, and the article lead if found."""
    excluded = (
        node for node in page.nodes if node.is_unread or node.tag in _BOILERPLATE_TAGS
    )
    nodes = _remove_subtrees(excluded, page.nodes)
    signals = _marks(nodes, page)
    nodes = _remove_subtrees(
        signals.keys() - _find_protected_nodes(signals, nodes, page), nodes
    )
    texts = _texts_by_leaf(nodes, page)
    if not (article_lead := _find_article_lead(texts, ["h1"])):
        return nodes, None
    return (
        _remove_subtrees(_find_comment_threads(nodes, texts, article_lead), nodes),
        article_lead,
    )


def _remove_subtrees(roots: Iterable[Node], nodes: list[Node]) -> list[Node]:
    removed = collect_subtrees(roots, nodes)
    return [node for node in nodes if node not in removed]


def _texts_by_leaf(nodes: list[Node], page: Page) -> dict[Node, str]:
    remaining = set(nodes)
    return {leaf: text for leaf, text in page.runs if leaf in remaining}


def _marks(nodes: list[Node], page: Page) -> dict[Node, BoilerplateSignal]:
    """Return the boilerplate signal of each node flagged by its tag or names.

    A content section may be named with its heading's slug, so a match can weaken the signal.
    """
    headings = (
        (leaf.parent, text)
        for leaf, text in page.runs[::-1]
        if leaf.parent.tag in HEADING_TAGS
    )
    slugs = {heading.parent: tokenize_names(text) for heading, text in headings}
    article_nodes = collect_subtrees(
        (node for node in nodes if node.tag in ("article", "main")), nodes
    )
    signals = {}
    for node in nodes:
        is_header = node.tag == "header" or (node.names and has_header_name(node.names))
        if node.tag == "form" or (is_header and node not in article_nodes):
            signals[node] = BoilerplateSignal.FURNITURE
        elif node.names and (signal := classify_names(node.names)):
            is_slug = tokenize_names(node.names) == slugs.get(node)
            if (
                is_slug
                and node.tag == "section"
                and signal == BoilerplateSignal.FURNITURE
            ):
                signals[node] = BoilerplateSignal.DOUBTFUL
            elif not (
                is_slug
                and signal == BoilerplateSignal.DOUBTFUL
                and node in article_nodes
            ):
                signals[node] = signal
    return signals


def _find_protected_nodes(
    signals: dict[Node, BoilerplateSignal], nodes: list[Node], page: Page
) -> set[Node]:
    """Return the nodes to keep even if flagged as boilerplate.

    These are the path to the densest subtree, plus ambiguously flagged sections and prose within
    the main content.
    """
    headline_ancestors = with_ancestors(
        node for node in nodes if node.tag in ("h1", "main")
    )
    threads = (
        node
        for node in signals
        if signals[node] == BoilerplateSignal.THREAD and node not in headline_ancestors
    )
    path = _path_to_densest_subtree(_remove_subtrees(threads, nodes)) if signals else []
    if not signals.keys().isdisjoint(path):
        has_headline = path[0] in headline_ancestors and path[0].tag != "header"
        if not has_headline and _has_better_candidate(path, signals, nodes, page):
            path = _path_to_densest_subtree(_remove_subtrees(signals, nodes))

    enclosing_articles = [node for node in path if node.tag == "article"]
    content_nodes = collect_subtrees(
        enclosing_articles or [node for node in path[:-1] if node.tag != "section"][:1],
        nodes,
    )
    prose_ancestors = with_ancestors(
        leaf for leaf, _ in page.runs if leaf in content_nodes and _is_prose(leaf)
    )
    ambiguous = (
        node
        for node in content_nodes & prose_ancestors
        if signals.get(node) == BoilerplateSignal.DOUBTFUL
    )
    return {*path, *(node for node in ambiguous if node.tag != "div")}


def _has_better_candidate(
    path: list[Node],
    signals: dict[Node, BoilerplateSignal],
    nodes: list[Node],
    page: Page,
) -> bool:
    """Return whether unflagged text is more likely the main content than the flagged ``path``."""
    unflagged_texts = _texts_by_leaf(_remove_subtrees(signals, nodes), page)
    is_boilerplate = [
        signals.get(node, BoilerplateSignal.NONE) >= BoilerplateSignal.FURNITURE
        for node in path
    ]
    has_heading = any(
        node.tag in HEADING_TAGS for node in collect_subtrees(path[:1], nodes)
    )
    article_lead = _find_article_lead(unflagged_texts, ["h1"]) or _find_article_lead(
        unflagged_texts, HEADING_TAGS
    )
    if is_boilerplate[0] or (any(is_boilerplate) and not has_heading):
        return bool(article_lead) or sum(map(_is_prose, unflagged_texts)) > 1
    if not article_lead or (
        article_lead.holder in path[:-1] and not any(is_boilerplate)
    ):
        return False
    path_in_article, lead_in_article = (
        any(node.tag == "article" for node in ancestors)
        for ancestors in (path, path_to_body(article_lead.holder))
    )
    return lead_in_article > path_in_article or (
        lead_in_article == path_in_article and article_lead.headline.tag == "h1"
    )


def _path_to_densest_subtree(nodes: list[Node]) -> list[Node]:
    return path_to_body(subtrees[0]) if (subtrees := find_dense_subtrees(nodes)) else []


def _is_prose(leaf: Node) -> bool:
    in_text_element = leaf.parent.tag in TEXT_TAGS or leaf.parent.tag in ("td", "th")
    return in_text_element and leaf.link_chars < LINK_SHARE * leaf.chars


def _find_article_lead(
    texts: dict[Node, str], headline_tags: Collection[str]
) -> ArticleLead | None:
    """Find the first headline that is followed by prose.

    A site name may also be a headline, but then a menu or another headline precedes the prose.
    """
    headline, link_count = None, 0
    for leaf, text in texts.items():
        link_count += leaf.links * (leaf.link_chars >= LINK_SHARE * leaf.chars)
        if leaf.parent.tag in headline_tags:
            headline, link_count = leaf.parent, 0
        elif headline and link_count < MENU_LINKS:
            if leaf.parent.tag not in HEADING_TAGS and not _is_byline(leaf, text):
                return ArticleLead(headline, leaf)
    return None


def _is_byline(leaf: Node, text: str) -> bool:
    if leaf.chars > _MAX_BYLINE_LENGTH or (
        text[-1] in ".!?" and leaf.link_chars < leaf.chars
    ):
        return False
    return bool(leaf.links or _DATE_OR_COLON.search(text))


def _find_comment_threads(
    nodes: list[Node], texts: dict[Node, str], article_lead: ArticleLead
) -> set[Node]:
    """Find comment threads by heading or by structure.

    A thread either starts with a comments heading, or lies outside the article and consists only of
    similar containers with bylines.
    """
    first_leaf = {leaf: leaf for leaf in texts}
    last_leaf = {leaf: leaf for leaf in texts}
    for node in reversed(nodes[1:]):
        if node in first_leaf:
            first_leaf[node.parent] = first_leaf[node]
            last_leaf.setdefault(node.parent, last_leaf[node])

    article_nodes = collect_subtrees([article_lead.holder], nodes)
    titled_threads = set()
    child_counts = Counter()
    pattern_counts = Counter()
    for node in filter(first_leaf.get, nodes[1:]):
        end_leaves = first_leaf[node], last_leaf[node]
        is_container = (
            node.tag in _CONTAINER_TAGS and end_leaves[0] is not end_leaves[1]
        )
        if (
            is_container
            and end_leaves[0].parent.tag in HEADING_TAGS
            and _THREAD_TITLE.fullmatch(texts[end_leaves[0]])
        ):
            titled_threads.add(node)
        if node.parent not in article_nodes and node.tag not in HEADING_TAGS:
            child_counts[node.parent] += 1
            if is_container and any(
                _is_byline(leaf, texts[leaf]) for leaf in end_leaves
            ):
                pattern_counts[
                    node.parent, node.tag, *(leaf.parent.tag for leaf in end_leaves)
                ] += 1
    byline_threads = {
        parent
        for (parent, *_), count in pattern_counts.items()
        if 2 <= count == child_counts[parent]
    }
    return (titled_threads | byline_threads).difference(
        *map(path_to_body, article_lead)
    )
