"""Pairwise comparison within groups of any size, without materializing the pairs.

A large group is split into blocks of bounded weight. A *tile* is one block, or two blocks of the
same group. Each tile is compared within a single task, which emits at most one edge per member.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    signum,
    struct,
    transform,
    when,
    xxhash64,
)

from nextoffer.llm.batches import run_start_mask
from nextoffer.operators.accounts import connected_components
from nextoffer.operators.joins import lookup_join
from nextoffer.session import stored

# A task contracts this many Arrow batches at once: by default a million edges of 16 bytes each.
_LINK_BATCHES = 100
_ANCHORS = 16
# Above this many blocks, pairwise comparison costs more than trying a finer grouping.
_REGROUP_BLOCKS = 16
_NEAR_NEIGHBOURS = 8
_BATCH_BYTES = 2**20
_LINKS = "high long, low long"

# Builds a predicate for a batch that maps two arrays of row indices to a mask of matching pairs.
MatcherFactory = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


def find_components_within_groups(
    members: DataFrame,
    enrich: Callable[[DataFrame], DataFrame],
    judge: MatcherFactory,
    block_weight: int,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the connected components of all within-group matches, as in ``find_components``.

    ``members`` has ``group, id, weight`` and must be cheap to rescan. ``enrich`` joins the columns
    that ``judge`` needs onto rows with an ``id``. The first pass compares within each block, adding
    a few anchors shared by all blocks of the group, which merges a cluster of near-duplicates in
    linear time. The second pass compares members outside the group's largest component against
    every block, so no match is missed.

    If too many members remain outside that component, ``regroup`` receives the members of those
    groups. It may assign each any number of new ``group`` values, provided that every matching
    pair shares one.
    """
    sizes = members.groupBy("group").agg(
        count("*").alias("size"), ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    sizes = stored(sizes.filter(col("size") > 1), "groups")
    members = stored(
        lookup_join(members, sizes, ["group"], facts_stored=True), "members"
    )
    components = find_components(
        _compare_tiles(enrich(_assign_diagonal_tiles(members)), judge)
    )
    if sizes.filter(col("blocks") > 1).count() == 0:
        return components

    labelled = members.filter(col("blocks") > 1).join(
        components, expr("id = high"), "left"
    )
    labelled = labelled.select(
        "group", "id", "weight", coalesce("low", "id").alias("label")
    )
    labelled = stored(labelled, "split-groups")
    unresolved = stored(
        _find_multi_component_groups(labelled, block_weight), "divided-groups"
    )
    if unresolved.count() == 0:
        return components
    if regroup and (
        regrouped := _split_large_groups(labelled, unresolved, regroup, block_weight)
    ):
        labelled, unresolved = regrouped
    tiles = non_core_pair_tiles(
        expr("label = core"), col("stray_blocks"), col("core_blocks")
    )
    placed = lookup_join(labelled, unresolved, ["group"], facts_stored=True)
    placed = placed.select("id", "label", tiles.alias("tiles"))
    return find_components(components.union(_compare_tiles(enrich(placed), judge)))


def find_components(links: DataFrame) -> DataFrame:
    """Find the connected components of the ``high, low`` edges.

    Returns each id as ``high`` with its component's minimum id as ``low``. The minimum id has no
    row of its own.
    """
    links = stored(links.filter(col("high") != col("low")).distinct(), "links")
    # Contract edges within each partition first to reduce the work in the distributed iterations.
    return connected_components(links.mapInArrow(_contract, _LINKS)).select(
        "high", "low"
    )


def non_core_pair_tiles(
    in_core: Column, non_core_blocks: Column, core_blocks: Column
) -> Column:
    """Return a member's tiles, covering every pair in its group except pairs within the core."""
    core_block = non_core_blocks + _assign_block(core_blocks)
    block = when(in_core, core_block).otherwise(_assign_block(non_core_blocks))
    num_tiles = when(in_core, non_core_blocks).otherwise(non_core_blocks + core_blocks)
    other_blocks = when(num_tiles > 0, sequence(lit(0), num_tiles - 1))
    return transform(other_blocks, lambda other_block: _make_tile(block, other_block))


def map_tiles(
    placed: DataFrame, compare: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Shuffle each row to its ``tiles`` and run ``compare`` on batches of whole, consecutive tiles.

    Adds ``tile`` and ``side`` columns. ``side`` is 0 in a single-block tile. In a two-block tile
    it is -1 for the first block and 1 for the second, and rows arrive in that order.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(compare, _rebatch_by_tile(batches))

    partitioned = placed.select("*", inline("tiles")).drop("tiles").repartition("tile")
    return partitioned.sortWithinPartitions("tile", "side").mapInArrow(
        process_partition, schema
    )


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each node pair. ``roots`` maps a node to its component's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents := roots[roots], roots):
            roots = parents
    return roots


def _assign_block(blocks: Column) -> Column:
    """Hash a member into one of ``blocks`` blocks, deterministically across task retries."""
    return pmod(xxhash64("group", "id"), blocks)


def _make_tile(block: Column, other_block: Column) -> Column:
    tile = xxhash64("group", least(block, other_block), greatest(block, other_block))
    return struct(
        tile.alias("tile"), signum(block - other_block).cast("byte").alias("side")
    )


def _assign_diagonal_tiles(members: DataFrame) -> DataFrame:
    size, blocks = col("size"), col("blocks")
    is_anchor = pmod(xxhash64("id", "group"), size) < least(
        lit(_ANCHORS), size / blocks
    )
    all_blocks = sequence(lit(0), blocks - 1)
    block_ids = when(is_anchor, all_blocks).otherwise(array(_assign_block(blocks)))
    # Replicate the lowest-weight member to every block: an empty template can match all of its
    # filled-in variants even when no two of them match each other.
    min_weight_id = min_by("id", struct("weight", "id")).alias("id")
    hubs = members.filter(blocks > 1).groupBy("group", "blocks").agg(min_weight_id)
    assigned = members.select("group", "id", block_ids.alias("own")).union(
        hubs.select("group", "id", all_blocks)
    )
    tiles = transform("own", lambda block: _make_tile(block, block))
    return assigned.select("id", col("id").alias("label"), tiles.alias("tiles"))


def _find_multi_component_groups(labelled: DataFrame, block_weight: int) -> DataFrame:
    """Return the groups that still contain multiple components.

    ``core`` is the highest-weight component. ``load`` is the total weight across the group's tiles.
    """
    core = F.max("weight")
    non_core = F.sum("weight") - F.max("weight")
    core_blocks = ceil(core / block_weight)
    non_core_blocks = ceil(non_core / block_weight)
    load = (
        non_core.cast("double") * (non_core_blocks + core_blocks)
        + core.cast("double") * non_core_blocks
    )
    return (
        labelled.groupBy("group", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            max_by("label", "weight").alias("core"),
            core_blocks.alias("core_blocks"),
            non_core_blocks.alias("stray_blocks"),
            load.alias("load"),
        )
        .filter(col("stray_blocks") > 0)
    )


def _split_large_groups(
    labelled: DataFrame,
    unresolved: DataFrame,
    regroup: Callable[[DataFrame], DataFrame],
    block_weight: int,
) -> tuple[DataFrame, DataFrame] | None:
    """Split oversized groups into subgroups and return the updated ``labelled, unresolved``.

    Returns ``None`` if no group is oversized or splitting would not reduce the total load.
    """
    is_large = col("stray_blocks") > _REGROUP_BLOCKS
    large = unresolved.filter(is_large)
    if large.isEmpty():
        return None
    members = lookup_join(labelled, large, ["group"], "left_semi", facts_stored=True)
    regrouped = stored(regroup(members.drop("group").distinct()), "regrouped")
    subgroups = stored(
        _find_multi_component_groups(regrouped, block_weight), "divided-groups"
    )
    before, after = (
        groups.agg(F.sum("load")).first()[0] or 0 for groups in (large, subgroups)
    )
    if after >= before:
        return None
    return labelled.unionByName(regrouped), unresolved.filter(~is_large).union(
        subgroups
    )


def _compare_tiles(placed: DataFrame, judge: MatcherFactory) -> DataFrame:
    return map_tiles(placed, partial(_find_edges_in_tiles, judge=judge), _LINKS)


def _find_edges_in_tiles(rows: pa.RecordBatch, judge: MatcherFactory) -> pa.RecordBatch:
    """Compare the row pairs of each tile, skipping pairs already in the same component.

    A first pass over nearby rows merges most of a dense cluster. Only rows outside the largest
    component then need comparing against the whole tile.
    """
    is_match = judge(rows)
    tiles = rows["tile"].to_numpy()
    sides = rows["side"].to_numpy()
    tile_ends = np.searchsorted(tiles, tiles, "right")
    labels, nodes = np.unique(rows["label"].to_numpy(), return_inverse=True)

    def sweep(
        roots: np.ndarray, order: np.ndarray, indices: np.ndarray, window: int
    ) -> np.ndarray:
        for offset in range(1, window + 1):
            indices = indices[indices + offset < tile_ends[indices]]
            if not len(indices):
                break
            left = order[indices]
            right = order[indices + offset]
            comparable = sides[left] * sides[right] <= 0
            candidates = np.flatnonzero(
                comparable & (roots[nodes[left]] != roots[nodes[right]])
            )
            if len(candidates):
                matches = candidates[is_match(left[candidates], right[candidates])]
                roots = union_components(
                    roots, nodes[left[matches]], nodes[right[matches]]
                )
        return roots

    all_indices = np.arange(len(rows))
    roots = sweep(np.arange(len(labels)), all_indices, all_indices, _NEAR_NEIGHBOURS)
    in_largest = _in_largest_component(tiles, roots[nodes])
    largest_last = np.lexsort((in_largest, tiles))
    roots = sweep(
        roots, largest_last, np.flatnonzero(~in_largest[largest_last]), len(rows)
    )
    return _star_edges(labels, roots)


def _in_largest_component(tiles: np.ndarray, roots: np.ndarray) -> np.ndarray:
    is_tile_start = run_start_mask(tiles)
    tile_idx = np.cumsum(is_tile_start) - 1
    _, component, sizes = np.unique(
        tile_idx << 32 | roots, return_inverse=True, return_counts=True
    )
    rank_key = sizes[component] << 32 | roots
    return (
        rank_key
        == np.maximum.reduceat(rank_key, np.flatnonzero(is_tile_start))[tile_idx]
    )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = (
        np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()])
        for batch in batches
    )
    while edges := list(islice(pairs, _LINK_BATCHES)):
        ids, nodes = np.unique(np.hstack(edges), return_inverse=True)
        yield _star_edges(
            ids, union_components(np.arange(len(ids)), *nodes.reshape(2, -1))
        )


def _star_edges(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    non_root = roots != np.arange(len(ids))
    return pa.record_batch({"high": ids[non_root], "low": ids[roots[non_root]]})


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no tile spans batches and only small tiles share a batch."""
    pending = []
    for batch in filter(len, batches):
        step = max(1, len(batch) * _BATCH_BYTES // batch.nbytes)
        for chunk in (batch.slice(start, step) for start in range(0, len(batch), step)):
            tiles = chunk["tile"].to_numpy()
            last_start = np.flatnonzero(run_start_mask(tiles))[-1]
            if last_start or (pending and pending[-1]["tile"][-1].as_py() != tiles[0]):
                yield pa.concat_batches([*pending, chunk.slice(0, last_start)])
                pending = []
            pending.append(chunk.slice(last_start))
    if pending:
        yield pa.concat_batches(pending)
