"""Exact comparison of shingle sets in a tile: a pair of size-bounded blocks handled by one task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vacantia.llm.partenum import PartEnum

_COLUMNS_PER_CHUNK = 2048


def _count_overlaps(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each left-right pair by multiplying indicator matrices."""
    set_ids = pc.list_parent_indices(sets).to_numpy()
    elements = pc.dictionary_encode(sets.flatten()).indices.to_numpy()
    in_left, in_right = (
        np.bincount(elements, side[set_ids]) > 0 for side in (left, right)
    )
    common = in_left & in_right & (np.bincount(elements) > 1)
    set_ids, columns = (
        set_ids[common[elements]],
        np.cumsum(common)[elements[common[elements]]] - 1,
    )

    overlaps = np.zeros((left.sum(), right.sum()), np.int64)
    for start in range(0, common.sum(), _COLUMNS_PER_CHUNK):
        width = min(common.sum() - start, _COLUMNS_PER_CHUNK)
        in_chunk = (columns >= start) & (columns < start + width)
        indicators = np.zeros((len(sets), width), np.float32)
        indicators[set_ids[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (indicators[left] @ indicators[right].T).astype(np.int64)
    return overlaps


def _spanning_links(
    src: np.ndarray, dst: np.ndarray, n_sets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the links to at most one per set, preserving the connected components."""
    roots = np.arange(n_sets)
    while (unmerged := roots[src] != roots[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(n_sets))
    return non_roots, roots[non_roots]


def _linked_rows(tile: pa.Table, scheme: PartEnum) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of similar pairs between a tile's ``low`` and ``high`` blocks."""
    sets = tile["shingles"].combine_chunks()
    left, right = (
        pc.equal(tile["block"], tile[side]).to_numpy() for side in ("low", "high")
    )
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    is_similar = scheme.similar(
        _count_overlaps(sets, left, right), sizes[left, None], sizes[right]
    )
    if (left & right).any():
        is_similar = np.triu(is_similar, 1)
    src, dst = np.nonzero(is_similar)
    return np.flatnonzero(left)[src], np.flatnonzero(right)[dst]


def find_tile_links(tile: pa.Table, scheme: PartEnum, every_link: bool) -> pa.Table:
    """Return similarity links (``node``, ``other``) between a tile's ``low`` and ``high`` blocks.

    Unless ``every_link`` is set, return only enough links to preserve the connected components.
    """
    # Sort so that a retried task produces the same links regardless of input row order.
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    src, dst = _linked_rows(tile, scheme)
    if not every_link:
        src, dst = _spanning_links(src, dst, len(nodes))
    return pa.table({"node": nodes[src], "other": nodes[dst]})


def count_tile_partners(tile: pa.Table, scheme: PartEnum) -> pa.Table:
    """Return each linked ``node`` with ``partners``, the sum of its neighbours' ``copies``."""
    src, dst = _linked_rows(tile, scheme)
    copies = tile["copies"].to_numpy()
    partner_counts = np.zeros(len(tile), np.int64)
    np.add.at(partner_counts, src, copies[dst])
    np.add.at(partner_counts, dst, copies[src])
    return pa.table({"node": tile["node"], "partners": partner_counts}).filter(
        partner_counts > 0
    )
