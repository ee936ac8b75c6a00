"""Batched longest common extension (LCE) queries using suffix trees.

The common prefix length of two suffixes is the string depth of their leaves' lowest common
ancestor, which is the shallowest node between the two leaves in an Euler tour.
"""

from itertools import chain

import numpy as np

# Sentinel that terminates every sequence and must not occur anywhere else.
END = 0

_BLOCK_BITS = 4


class SuffixForest:
    """One suffix tree per ``END``-terminated sequence in ``symbols``."""

    def __init__(self, symbols: np.ndarray):
        children, depths = _grow_trees(symbols.tolist())
        tour = _euler_tour(len(symbols), children)
        del children
        leaf_visits = np.flatnonzero(tour < len(symbols))
        self._symbols = symbols
        self._visit = np.empty(len(symbols), np.int32)
        self._visit[tour[leaf_visits]] = leaf_visits
        depths = np.concatenate(
            [np.full(len(symbols), len(symbols)), depths], dtype=np.int32
        )
        self._least_depth = _RangeMinimumQuery(depths[tour])

    @property
    def ranks(self) -> np.ndarray:
        """Sort keys that order the suffixes of each sequence lexicographically."""
        return self._visit

    def common_extension(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions in the same sequence."""
        lengths = np.zeros(len(first), np.int64)
        matching = np.flatnonzero(self._symbols[first] == self._symbols[second])
        pos_a = self._visit[first[matching]]
        pos_b = self._visit[second[matching]]
        lengths[matching] = self._least_depth(
            np.minimum(pos_a, pos_b), np.maximum(pos_a, pos_b)
        )
        return lengths


def _grow_trees(symbols: list[int]) -> tuple[list[dict[int, int]], list[int]]:
    """Run Ukkonen's algorithm (1995) and return each internal node's children and string depth.

    A leaf's id is the start position of its suffix. Internal node ids follow, and the last node is
    the parent of all roots. A node's path label is the ``depths[node]`` symbols beginning at
    ``starts[node]``. Leaves are open-ended.
    """
    size = len(symbols)
    roots = []
    children = [None] * size
    depths = [size] * size
    starts = [*range(size)]
    links = {}
    suffix = 0
    while suffix < size:
        node = root = len(depths)
        roots.append(root)
        children.append(root_children := {})
        depths.append(0)
        starts.append(suffix)
        for end, symbol in enumerate(
            symbols[suffix : symbols.index(END, suffix) + 1], suffix
        ):
            pending_link = None
            while suffix < end:
                length, depth = end - suffix, depths[node]
                while depth < length:
                    child = children[node][symbols[suffix + depth]]
                    if depths[child] > length:
                        break
                    node, depth = child, depths[child]
                if depth == length:
                    if pending_link:
                        links[pending_link], pending_link = node, None
                    if children[node].setdefault(symbol, suffix) != suffix:
                        break
                else:
                    edge_symbol = symbols[starts[child] + length]
                    if edge_symbol == symbol:
                        break
                    split_node = children[node][symbols[suffix + depth]] = len(depths)
                    children.append({edge_symbol: child, symbol: suffix})
                    depths.append(length)
                    starts.append(suffix)
                    if pending_link:
                        links[pending_link] = split_node
                    pending_link = split_node
                suffix += 1
                node = links.get(node, root)
            else:
                # Only the single-symbol suffix remains, and it starts at the root.
                if root_children.setdefault(symbol, end) == end:
                    suffix += 1
    return [*children[size:], dict(enumerate(roots))], [*depths[size:], 0]


def _euler_tour(n_leaves: int, children: list[dict[int, int]]) -> np.ndarray:
    """Return the node reached at each Euler tour step, visiting children in symbol order.

    Each step has a known successor, so pointer jumping builds the tour in O(log n) passes.
    """
    n_edges = n_leaves + len(children) - 1
    counts = np.fromiter(map(len, children), np.int64)
    parents = np.repeat(np.arange(n_leaves, n_edges + 1), counts)
    symbols = np.fromiter(chain.from_iterable(children), np.int64, n_edges)
    nodes = np.fromiter(
        chain.from_iterable(map(dict.values, children)), np.int64, n_edges
    )
    nodes = nodes[np.argsort(parents << 32 | symbols)]

    # Step n descends to node n, and step n_edges + n returns to its parent.
    last_child = np.cumsum(counts) - 1
    targets = np.arange(2 * n_edges)
    successors = np.zeros(2 * n_edges + 1, np.int64)
    targets[n_edges + nodes] = parents
    successors[:n_leaves] = np.arange(n_edges, n_edges + n_leaves)
    successors[n_leaves:n_edges] = nodes[last_child - counts + 1][:-1]
    successors[n_edges + nodes[:-1]] = nodes[1:]
    successors[n_edges + nodes[last_child]] = n_edges + parents[last_child]

    steps = nodes[[-counts[-1]]]
    while len(steps) < 2 * n_edges:
        steps = np.concatenate([steps, successors[steps[: 2 * n_edges - len(steps)]]])
        successors = successors[successors]
    return targets[steps]


class _RangeMinimumQuery:
    """Range minimum queries in constant time and near-linear space.

    One sparse table covers the two ends of a range, and another covers the full blocks in between.
    """

    def __init__(self, values: np.ndarray):
        self._ends = _build_sparse_table(values, _BLOCK_BITS + 1)
        block_minima = self._ends[-1, :: 1 << _BLOCK_BITS]
        self._blocks = _build_sparse_table(block_minima, len(block_minima).bit_length())

    def __call__(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        minima = _query_sparse_table(self._ends, low, high)
        start_block = -(-low >> _BLOCK_BITS)
        end_block = high >> _BLOCK_BITS
        spans_block = start_block < end_block
        middle = _query_sparse_table(
            self._blocks, start_block[spans_block], end_block[spans_block]
        )
        minima[spans_block] = np.minimum(minima[spans_block], middle)
        return minima


def _build_sparse_table(values: np.ndarray, levels: int) -> np.ndarray:
    """Build a table whose row k holds the minimum of the 2**k values starting at each position."""
    table = np.tile(values, (levels, 1))
    for level in range(1, levels):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table


def _query_sparse_table(
    table: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    level = np.minimum(np.frexp(high - low)[1], len(table)) - 1
    return np.minimum(table[level, low], table[level, high - (1 << level)])
