"""Hilbert curve indices for randomly projected and shifted vectors."""

from dataclasses import dataclass
from typing import Self

import numpy as np

AXES, BITS = 12, 5

# Half-width of the grid before shifting, in standard deviations of the projected values.
_GRID_HALF_WIDTH = 3.0
_MAX_SHIFT = 1.0


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `cells`, with `bits` bits per coordinate and at most 63 bits in total.

    Bits are processed from most to least significant. Each level reflects and swaps the axes of all lower levels.
    See Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.T.astype(np.int64, order="C")
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            level_bit = axis >> level & 1
            # Subcells are visited in Gray code order.
            keys = keys << 1 | (keys ^ level_bit) & 1
            swap_mask = (axes[0] ^ axis) & low_bits_mask * (1 - level_bit)
            axes[0] ^= swap_mask | low_bits_mask * level_bit
            axis ^= swap_mask
    return keys


@dataclass(frozen=True)
class HilbertCurves:
    """Hilbert curves, each with a projection to `AXES` dimensions and an offset that centres and shifts its grid.

    Neighbours separated by a cell boundary on one curve are likely to be close on another.
    """

    projections: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int = 0) -> Self:
        """Generate `num_curves` random curves and scale their grids to the spread of `sample`."""
        rng = np.random.default_rng(seed)
        input_dim = sample.shape[1]
        num_axes = min(AXES, input_dim)
        # Orthogonal directions are more informative than independent ones, so several curves share each rotation.
        rotations = [
            np.linalg.qr(rng.normal(size=(input_dim, input_dim))).Q
            for _ in range(-(-num_curves // (input_dim // num_axes)))
        ]
        directions = np.vstack(
            [rotation[: input_dim // num_axes * num_axes] for rotation in rotations]
        )[: num_curves * num_axes]
        projections = directions.reshape(num_curves, num_axes, input_dim).transpose(
            0, 2, 1
        )

        # Use quantiles rather than moments for robustness to outliers.
        low, median, high = np.quantile(
            sample @ projections, [0.16, 0.5, 0.84], axis=1, keepdims=True
        )
        scale = np.mean(high - low) / 2 or 1.0
        shifts = rng.uniform(-_MAX_SHIFT, _MAX_SHIFT, median.shape)
        return cls(projections / scale, shifts - median / scale)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return Hilbert indices with one row per vector and one column per curve."""
        normalized = (vectors @ self.projections + self.offsets) / (
            2 * (_GRID_HALF_WIDTH + _MAX_SHIFT)
        ) + 0.5
        cells = np.clip(normalized * (1 << BITS), 0, (1 << BITS) - 1)
        return (
            hilbert_keys(cells.reshape(-1, cells.shape[2]), BITS)
            .reshape(len(cells), -1)
            .T
        )
