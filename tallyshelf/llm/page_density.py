"""Select a page's content subtrees by composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). A node's
density is its characters per tag, penalized by its link ratio. The node with the largest sum of
child densities is the main content node. The minimum density on the path from the body to that node
is the threshold for including additional content.
"""

import math
from itertools import pairwise

from tallyshelf.llm.page_tree import (
    TEXT_TAGS,
    Node,
    aggregate_subtree_counts,
    path_to_body,
)


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, penalized for link text and tags. Zero divisors count as 1."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    link_penalty = node.chars / non_link_chars * node.link_chars
    expected_link_chars = max(body.link_chars, 1) / body.chars * node.chars
    text_to_link_ratio = (
        node.chars / max(node.link_chars, 1) * tags / max(node.links, 1)
    )
    return (
        node.chars
        / tags
        * math.log(
            text_to_link_ratio, math.log(link_penalty + expected_link_chars + math.e)
        )
    )


def find_dense_subtrees(nodes: list[Node]) -> list[Node]:
    """Return the subtree with the largest density sum, followed by any other content subtrees.

    Each sibling branch along its path to the body contributes its own best subtree if the branch
    meets the density threshold. Ties prefer the outer node, then the earlier one.
    """
    aggregate_subtree_counts(nodes)
    body = nodes[0]
    density = {node: composite_density(node, body) for node in nodes}
    density_sums = {
        node: sum(density[child] for child in node.children) for node in nodes
    }
    best_subtree: dict[Node, Node] = {}
    for node in reversed(nodes):
        self_candidate = [] if node.tag in TEXT_TAGS else [node]
        if candidates := self_candidate + [
            best_subtree[child] for child in node.children if child in best_subtree
        ]:
            best_subtree[node] = max(candidates, key=density_sums.get)
    if not density_sums[best_subtree[body]] and body.chars == body.link_chars:
        return []

    path = path_to_body(best_subtree[body])
    threshold = min(density[node] for node in path)
    siblings = (
        child
        for node, parent in pairwise(path)
        for child in parent.children
        if child is not node
    )
    return [
        path[0],
        *(
            best_subtree.get(node, node)
            for node in siblings
            if density[node] >= threshold
        ),
    ]
