"""Multiply blocks of a sparse row-by-item incidence matrix, within one task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapstand.llm.batches import sizes_to_offsets, slice_by_size

# A dense product accumulates this many cells in the time the sparse path takes for one pair.
_DENSE_SPEEDUP = 400
_DENSE_BLOCK_COLUMNS = 2048
_PAIRS_PER_BATCH = 1 << 20


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between the left and right sets.

    Frequent items use a dense matrix product, and the rest are accumulated entry by entry.
    Both paths work in batches of bounded size.
    """
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    items = np.split(encoded.indices.to_numpy(), [len(left.flatten())])
    rows = [_item_row_indices(side) for side in (left, right)]
    n_pairs = np.multiply(
        *[np.bincount(ids, minlength=len(encoded.dictionary)) for ids in items]
    )
    product = np.zeros((len(left), len(right)), np.int64)

    def build_postings(item_mask: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each side's row indices grouped by selected item, and the group offsets."""
        postings = []
        for side_rows, side_items in zip(rows, items):
            selected = np.flatnonzero(item_mask[side_items])
            selected = selected[np.argsort(side_items[selected])]
            sizes = np.bincount(side_items[selected], minlength=len(item_mask))[
                item_mask
            ]
            postings.append((side_rows[selected], sizes_to_offsets(sizes)))
        return postings

    is_dense = n_pairs * _DENSE_SPEEDUP > product.size
    _add_dense(product, *build_postings(is_dense))
    _add_sparse(product, *build_postings(~is_dense & (n_pairs > 0)))
    return product


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its component, given edges ``src`` to ``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _item_row_indices(sets: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(sets)), pc.list_value_length(sets).to_numpy())


def _add_dense(product: np.ndarray, left: tuple, right: tuple) -> None:
    def build_dense_block(
        n_rows: int, rows: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        block = np.zeros((len(offsets) - 1, n_rows), np.float32)
        block[
            np.repeat(np.arange(len(block)), np.diff(offsets)),
            rows[offsets[0] : offsets[-1]],
        ] = 1
        return block

    for start in range(0, len(left[1]) - 1, _DENSE_BLOCK_COLUMNS):
        left_block, right_block = (
            build_dense_block(
                n_rows, rows, offsets[start : start + _DENSE_BLOCK_COLUMNS + 1]
            )
            for n_rows, (rows, offsets) in zip(product.shape, (left, right))
        )
        product += (left_block.T @ right_block).astype(np.int64)


def _add_sparse(product: np.ndarray, left: tuple, right: tuple) -> None:
    (left_rows, left_offsets), (right_rows, right_offsets) = left, right
    starts = np.repeat(right_offsets[:-1], np.diff(left_offsets))
    n_matches = np.repeat(np.diff(right_offsets), np.diff(left_offsets))
    for chunk in slice_by_size(n_matches, _PAIRS_PER_BATCH):
        offsets = sizes_to_offsets(n_matches[chunk])
        matches = np.arange(offsets[-1]) + np.repeat(
            starts[chunk] - offsets[:-1], n_matches[chunk]
        )
        cells = (
            np.repeat(left_rows[chunk], n_matches[chunk]) * product.shape[1]
            + right_rows[matches]
        )
        np.add.at(product.reshape(-1), cells, 1)
