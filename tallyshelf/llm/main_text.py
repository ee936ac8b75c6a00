"""Extract the main text of web pages using composite text density.

:mod:`tallyshelf.llm.page_density` selects the content. Density alone cannot distinguish a long
reader comment or cookie notice from an article, so :mod:`tallyshelf.llm.page_furniture` removes
that boilerplate. Density also misses headlines, tables and short sections that belong to the
surrounding text, so the selection is expanded to the enclosing article.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyshelf.functions.text import ColumnOrName
from tallyshelf.llm.frames import sanitize_text
from tallyshelf.llm.page_density import find_dense_subtrees
from tallyshelf.llm.page_furniture import (
    LINK_SHARE,
    MENU_LINKS,
    ArticleLead,
    remove_boilerplate,
)
from tallyshelf.llm.page_tree import (
    HEADING_TAGS,
    TEXT_TAGS,
    Node,
    parse_page,
    path_to_body,
    collect_subtrees,
    with_ancestors,
)

_COPYRIGHT_MARKERS = ("©", "Copyright ")


def main_text(html: ColumnOrName) -> Column:
    """Return a page's main content as plain text, with blocks trimmed and joined by one space.

    A null, empty or boilerplate-only page returns an empty string. Pages of any size and depth are
    parsed in full, and malformed markup is repaired roughly as a browser would. Density ties go to
    the outer subtree, then the earlier one. This is a column expression, so it preserves other
    columns and all rows, including duplicates and rows with a null id. Empty input produces an
    empty result.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page.as_py()) for page in pages], pa.string()
        )

    return extract(sanitize_text(html))


def extract_main_text(html: str) -> str:
    page = parse_page(html)
    nodes, article_lead = remove_boilerplate(page)
    roots = _find_content_roots(nodes, article_lead, dict(page.runs))
    if article_lead and roots:
        roots = _expand_to_headline_container(roots, article_lead, nodes)
    content = _expand_to_articles(roots, nodes)
    headline_path = set(path_to_body(article_lead.headline)) if article_lead else set()
    tables = (
        set(filter(_is_data_table, nodes)) - headline_path - with_ancestors(roots[:1])
    )
    protected = headline_path | collect_subtrees(tables, nodes) | with_ancestors(tables)
    for node in nodes:
        if node.parent in content and (node in protected or not _is_link_list(node)):
            content.add(node)
    return " ".join(text for leaf, text in page.runs if leaf in content)


def _find_content_roots(
    nodes: list[Node], article_lead: ArticleLead | None, texts: dict
) -> list[Node]:
    """Return the dense subtrees, main root first, and any headline whose parent is on its path.

    Notices are as dense as prose, so they are detected by structure, never by length. A notice is
    a container with a single text run that lacks the article's paragraph markup, contains a link,
    or starts with a copyright marker.
    """
    if not (dense_roots := find_dense_subtrees(nodes)):
        return []

    def is_notice(node: Node) -> bool:
        while len(non_empty := [child for child in node.children if child.chars]) == 1:
            node = non_empty[0]
        if node.tag or node.parent in path:
            return False
        is_bare_text = node.parent.tag not in content_tags
        return (
            is_bare_text or node.links > 0 or texts[node].startswith(_COPYRIGHT_MARKERS)
        )

    main_root, *other_roots = dense_roots
    path, content_tags = set(path_to_body(main_root)), TEXT_TAGS | {"td", "th"}
    if article_lead:
        content_tags |= {article_lead.lead.parent.tag}
        # A short article surrounded by notices scores lower than their common parent.
        article = next(
            (n for n in path_to_body(article_lead.holder) if n.parent is main_root),
            None,
        )
        siblings = (
            child
            for child in main_root.children
            if child.chars and child is not article
        )
        if article and all(
            is_notice(sibling) or _is_link_list(sibling) for sibling in siblings
        ):
            main_root = article
    headlines = (n for n in nodes if n.tag == "h1" and n.parent in path and not n.links)
    return [
        main_root,
        *headlines,
        *(root for root in other_roots if not is_notice(root)),
    ]


def _expand_to_headline_container(
    roots: list[Node], article_lead: ArticleLead, nodes: list[Node]
) -> list[Node]:
    """Expand roots inside the headline's container to the rest of it, excluding unrelated divs.

    Text outside the container counts as a continuation only if it follows the container and is not
    a single paragraph next to a menu.
    """
    container = article_lead.holder
    main_root = roots[0]
    subtree = collect_subtrees([container], nodes)
    with_menu = with_ancestors(
        n for n in nodes if n.links >= MENU_LINKS and _is_link_list(n)
    )
    is_site_header = container in with_menu and main_root not in subtree
    if not container.parent or subtree.isdisjoint(roots) or is_site_header:
        return roots

    selected = with_ancestors([article_lead.headline, *roots])
    div_keys = {(node.parent, node.names) for node in selected if node.tag == "div"}
    with_table = with_ancestors(node for node in nodes if node.tag in ("table", "pre"))
    ancestors = set(path_to_body(container))
    following = set(nodes[nodes.index(container) :])

    def is_related_sibling(node: Node) -> bool:
        is_unrelated = node.tag == "div" and (node.parent, node.names) not in div_keys
        is_sibling = (
            node.parent in subtree and node.parent in selected and node not in selected
        )
        return is_sibling and (not is_unrelated or node in with_table)

    def is_continuation(root: Node) -> bool:
        blocks = [
            child
            for child in root.children
            if child.chars and child.tag not in HEADING_TAGS
        ]
        is_aside = (
            root in with_menu and sum(not _is_link_list(block) for block in blocks) < 2
        )
        return (
            root in following
            and root.names in (main_root.names, container.names)
            and not is_aside
        )

    valid_roots = [
        root
        for root in roots
        if root in subtree or root in ancestors or is_continuation(root)
    ]
    return [article_lead.headline, *valid_roots, *filter(is_related_sibling, nodes)]


def _expand_to_articles(roots: list[Node], nodes: list[Node]) -> set[Node]:
    """Expand roots to their outermost ``article`` elements, which mark the content's boundaries.

    Comments and teasers may also use ``article``, so if any selected article contains a headline,
    only those that do are returned.
    """
    enclosing = {None: None}
    for node in nodes:
        enclosing[node] = enclosing[node.parent] or (
            node if node.tag == "article" else None
        )
    is_wrapped = roots and enclosing[roots[0]]
    candidates = (
        root for root in roots if enclosing[root] or root.tag == "h1" or not is_wrapped
    )
    expanded = {enclosing[root] or root for root in candidates}
    return (
        expanded & {enclosing[node] for node in nodes if node.tag == "h1"} or expanded
    )


def _is_data_table(node: Node) -> bool:
    """Check whether a node is a data table. A link-only table directly under the body is a menu."""
    return node.tag == "table" and bool(
        node.parent.parent or node.chars > node.link_chars
    )


def _is_link_list(node: Node) -> bool:
    """Check whether a node is a link list. One link is enough for a div but not for a paragraph."""
    min_links = 1 if node.tag == "div" else MENU_LINKS
    return node.links >= min_links and node.link_chars >= LINK_SHARE * node.chars
