"""Order vectors along randomly projected and shifted Hilbert curves."""

from typing import NamedTuple

import numpy as np

AXES = 8
BITS = 7

# Half-width of the grid, in standard deviations of the projected data.
_EXTENT = 3.0


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    levels = [1 << bit for bit in range(bits - 1, 0, -1)]
    for level in levels:
        for axis in axes:
            is_bit_set = axis & level > 0
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & (level - 1))
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, level - 1, swap_mask)
    axes = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros(len(cells), np.int64)
    for level in levels:
        flip_mask ^= np.where(axes[-1] & level > 0, level - 1, 0)
    axes ^= flip_mask

    keys = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys


def project_to_unit_sphere(
    vectors: np.ndarray, norms: np.ndarray | float
) -> np.ndarray:
    """Divide by ``norms`` and append the coordinate that makes each row a unit vector.

    With items divided by the largest item norm and queries by their own norm, maximum inner
    product search reduces to nearest neighbour search (Neyshabur and Srebro, 2015).
    """
    scaled = np.nan_to_num(vectors / np.reshape(norms, (-1, 1))).clip(-1, 1)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


class Curves(NamedTuple):
    """A low-dimensional projection and a grid shift for each Hilbert curve."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int) -> "Curves":
        """Draw random projection axes biased towards the sample's high-variance directions."""
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        centred = sample - centre
        projections = np.zeros((n_curves, len(centre), AXES))
        for projection in projections:
            axes, _ = np.linalg.qr(centred.T @ rng.normal(size=(len(sample), AXES)))
            projection[:, : axes.shape[1]] = axes / (
                (centred @ axes).std(axis=0).max() or 1
            )
        return cls(centre, projections, rng.random((n_curves, AXES)))

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return Hilbert keys with one row per point and one column per curve."""
        scaled = ((points - self.centre) @ self.projections / (2 * _EXTENT) + 0.5).clip(
            0, 1
        )
        cells = ((scaled + self.shifts[:, None]) * (1 << BITS - 1)).clip(
            max=(1 << BITS) - 1
        )
        return np.column_stack(
            [hilbert_keys(curve_cells, BITS) for curve_cells in cells]
        )
