"""Link similar members within groups without materializing all pairs.

Members are compared in tiles of bounded size, and each tile emits only a spanning forest of its
links. A group too large for one tile is split into blocks, each of which is compared with the
first. Members linked to the first block's largest component are already connected and need no
further comparison with each other, so a huge group of near duplicates takes linear work. Unmatched
members are then compared only with blocks in which an exact prefix filter finds a candidate, so a
huge group just below the similarity threshold also takes linear work.
"""

from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.frames import join_lookup, materialize
from tallyshelf.operators.components import connected_components
from tallyshelf.operators.joins import lookup

# A matcher takes a tile's payloads and returns a predicate that tests which candidates are linked
# to a given member.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
Matcher = Callable[[list[bytes]], LinkPredicate]

# Computing the components of this many links takes about 100 MB in one task.
LINKS_PER_TASK = 1_000_000

_LINK_SCHEMA = pa.schema(
    {"node": pa.int64(), "root": pa.int64(), "is_loose": pa.bool_()}
)
_ROWS_PER_BATCH = 10_000


def find_small_group_links(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Return (``node``, ``root``) pairs with the same connectivity as the links within each group.

    ``members`` must have ``group``, ``node`` and ``payload``, and each group must fit in one task.
    """
    return _search_tiles(members, F.lit(0), matcher).drop("is_loose")


def find_spanning_links(
    members: DataFrame,
    matcher: Matcher,
    get_prefixes: Callable[[DataFrame], DataFrame],
    block_bytes: int,
) -> DataFrame:
    """Find links like :func:`find_small_group_links`, but for disjoint groups of any size.

    ``members`` must be materialized and also have ``group_bytes``, the group's total payload size,
    and ``is_central``, which marks the one member per group most likely to link to the others.
    ``get_prefixes`` applies :func:`tallyshelf.llm.prefixes.rare_prefixes` to a subset of members.
    """
    members = members.withColumn("blocks", F.ceil(F.col("group_bytes") / block_bytes))
    block = F.when(F.col("is_central"), 0).otherwise(_hash_block_id("blocks"))
    members = members.withColumn("block", block).drop("is_central", "group_bytes")
    later_blocks = F.sequence(
        F.lit(1).cast("bigint"), F.greatest(F.col("blocks") - 1, F.lit(1))
    )
    is_first_block = F.col("block") == 0
    tiles = F.when(is_first_block, later_blocks).otherwise(F.array("block"))
    role = F.when(
        F.col("blocks") > 2, F.when(is_first_block, "anchor").otherwise("guest")
    )
    links = _search_tiles(members, F.explode(tiles), matcher, role)

    unmatched = links.filter("is_loose").drop("root")
    if unmatched.isEmpty():
        return links.drop("is_loose")

    non_anchors = members.filter("blocks > 2 AND block > 0").join(
        unmatched, "node", "left"
    )
    non_anchors = materialize(non_anchors, "guests")
    n_unmatched_blocks = F.ceil(F.sum(F.octet_length("payload")) / block_bytes).alias(
        "loose_blocks"
    )
    block_counts = (
        non_anchors.filter("is_loose").groupBy("group").agg(n_unmatched_blocks)
    )
    unmatched_block = F.when(F.col("is_loose"), _hash_block_id("loose_blocks")).alias(
        "loose_block"
    )
    pending = join_lookup(
        non_anchors, materialize(block_counts, "loose_groups"), ["group"], "inner"
    )
    tokens = get_prefixes(
        pending.select("group", "node", "payload", "block", unmatched_block)
    )
    probes = tokens.filter("loose_block IS NOT NULL")
    assignments = _assign_tiles(probes, tokens, "block").union(
        _assign_tiles(tokens, probes, "loose_block")
    )
    candidates = assignments.distinct().join(non_anchors.drop("block"), "node")
    extra_links = _search_tiles(
        candidates, F.expr("loose_block * blocks + block"), matcher
    )
    return links.union(extra_links).drop("is_loose")


def component_roots(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each linked ``node`` with its ``root``, the smallest node in its connected component.

    ``links`` must be materialized. Each task first reduces about ``links_per_task`` links to star
    graphs, then distributed connected components merges the stars that overlap.
    """
    links = links.filter("node != root")
    partitioned = links.repartition(links.count() // links_per_task + 1, "node", "root")
    components = connected_components(
        partitioned.mapInArrow(_compute_local_components, "node bigint, root bigint")
    )
    return components.union(components.select("root", "root").distinct())


def _assign_tiles(
    tokens: DataFrame, other_tokens: DataFrame, block_col: str
) -> DataFrame:
    """Assign each node to a tile for every block in ``block_col`` that may contain a match."""
    bounds = other_tokens.groupBy("token", block_col).agg(
        F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    )
    candidates = lookup(tokens.drop(block_col), bounds, ["token"], "inner")
    candidates = candidates.filter("reach >= least_size AND size <= most_reach")
    return candidates.select("node", "block", "loose_block")


def _hash_block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("group", "node"), block_count_col)


def _search_tiles(
    members: DataFrame, tile: Column, matcher: Matcher, role: Column | None = None
) -> DataFrame:
    """Return the links of every tile, with an ``is_loose`` row for each unmatched member.

    A member with role ``guest`` is unmatched if it is not connected to the largest component of
    the ``anchor`` members.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        tiles = (list(tile) for _, tile in groupby(rows, itemgetter(0, 1)))
        links = chain.from_iterable(_search_tile(tile, matcher) for tile in tiles)
        while chunk := list(islice(links, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), _LINK_SCHEMA)

    role = F.lit(role).cast("string").alias("role")
    tiled = members.select("group", tile.alias("tile"), "node", "payload", role)
    tiled = tiled.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "role", "node"
    )
    schema = "node bigint, root bigint, is_loose boolean"
    return materialize(tiled.mapInArrow(search_partition, schema), "tile_links")


def _search_tile(rows: list[tuple], matcher: Matcher) -> Iterator[tuple]:
    _, _, nodes, payloads, roles = zip(*rows)
    predicate = matcher(list(payloads))
    roots = _spanning_forest(len(nodes), predicate)
    anchor_root = None
    if n_anchors := roles.count("anchor"):
        anchor_root = roots[
            np.bincount(_spanning_forest(n_anchors, predicate)).argmax()
        ]
    for node, root, role in zip(nodes, roots.tolist(), roles):
        is_unmatched = role == "guest" and bool(root != anchor_root)
        if is_unmatched or node != nodes[root]:
            yield node, nodes[root], is_unmatched


def _spanning_forest(n_members: int, predicate: LinkPredicate) -> np.ndarray:
    """Return the lowest index in each member's component, comparing only with unvisited members."""
    roots = np.arange(n_members)
    unvisited = np.arange(n_members)
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_linked = predicate(frontier.pop(), unvisited)
            neighbours = unvisited[is_linked]
            unvisited = unvisited[~is_linked]
            roots[neighbours] = root
            frontier += neighbours.tolist()
    return roots


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pairs = [np.stack([batch["node"], batch["root"]]) for batch in batches]
    nodes, edges = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *pairs]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (edges := roots[edges][:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})
