"""Split rotated unit vectors into low-dimensional blocks, each with a grid index for range joins.

The squared distance between two vectors is the sum over their blocks. If it is within a distance
budget, then by the pigeonhole principle at least one block is within its proportional share of that
budget. The rotation spreads the variance evenly, so all blocks have similar selectivity.

Rotated coordinates are quantised to small integers and each budget is padded by the rounding error.
Per-block distances are then exact in single precision, so they are identical across tasks.
"""

import math
from dataclasses import dataclass

import numpy as np

from wakeline.llm.arrays import enumerate_lists, mix64

UNIT_LENGTH = 1024


@dataclass(frozen=True)
class SubspaceBlock:
    """A subset of dimensions with a squared-distance budget and per-dimension grid boundaries."""

    columns: np.ndarray
    budget: int
    cuts: list[np.ndarray]

    def within_budget(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the ``as_left`` and ``as_right`` pairs within this block's budget."""
        return left @ right <= self.budget

    def as_left(self, points: np.ndarray) -> np.ndarray:
        """Build the matrix whose product with ``as_right`` gives this block's squared distances."""
        coords = points[:, self.columns]
        return np.column_stack(
            [-2 * coords, np.square(coords).sum(axis=1), np.ones_like(coords[:, 0])]
        )

    def as_right(self, points: np.ndarray) -> np.ndarray:
        """Build the right-hand matrix of the distance product, with one column per point."""
        coords = points[:, self.columns].T
        return np.vstack(
            [coords, np.ones_like(coords[0]), np.square(coords).sum(axis=0)]
        )

    def cells(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row indices, cell ids and is-home flags for each point's home and probe cells.

        A point probes the cells within its budget. For any two cells, probing runs in only one
        direction, chosen by a hash, so each nearby pair is compared exactly once.
        """
        row = np.arange(len(points))
        cell, home_cell = np.zeros((2, len(points)), np.int64)
        remaining_budget = np.full(len(points), float(self.budget))
        for column, cuts in zip(self.columns, self.cuts):
            value, radius = points[row, column], np.floor(np.sqrt(remaining_budget))
            first_bin, last_bin = (
                np.searchsorted(cuts, value + sign * radius, "right")
                for sign in (-1, 1)
            )
            parent_idx, bin_offset = enumerate_lists(last_bin - first_bin + 1)
            bin_idx, value = first_bin[parent_idx] + bin_offset, value[parent_idx]
            edges = np.concatenate([[-np.inf], cuts, [np.inf]])
            delta = value - np.clip(value, edges[bin_idx], edges[bin_idx + 1] - 1)
            row = row[parent_idx]
            remaining_budget = remaining_budget[parent_idx] - delta**2
            cell = cell[parent_idx] * (len(cuts) + 1) + bin_idx
            home_cell = home_cell * (len(cuts) + 1) + np.searchsorted(
                cuts, points[:, column], "right"
            )

        home_cell = home_cell[row]
        probe_higher = (
            mix64(mix64(home_cell.view(np.uint64)) + mix64(cell.view(np.uint64))) % 2
            == 0
        )
        mask = (home_cell == cell) | ((home_cell < cell) == probe_higher)
        return row[mask], cell[mask], (home_cell == cell)[mask]


@dataclass(frozen=True)
class Subspaces:
    """A random rotation and the blocks of the rotated space."""

    rotation: np.ndarray
    blocks: list[SubspaceBlock]

    @classmethod
    def fit(
        cls, sample: np.ndarray, min_cosine: float, block_size: int, num_cells: float
    ) -> "Subspaces":
        """Fit grids of about ``num_cells`` cells, split at the sample's quantiles.

        The choice of sample does not affect recall.
        """
        dim = sample.shape[1]
        rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(dim, dim)))[0]
        points = cls(rotation, []).project(sample)
        num_splits = math.ceil(math.log2(num_cells))
        blocks = []
        for columns in np.array_split(np.arange(dim), math.ceil(dim / block_size)):
            radius = UNIT_LENGTH * math.sqrt((2 - 2 * min_cosine) * len(columns) / dim)
            budget = math.ceil((radius + math.sqrt(len(columns))) ** 2) + 1
            bins_per_axis = [
                2 ** len(range(axis, num_splits, len(columns)))
                for axis in range(len(columns))
            ]
            cuts = [
                np.unique(
                    np.ceil(
                        np.quantile(
                            points[:, column], np.arange(1, num_bins) / num_bins
                        )
                    )
                )
                for column, num_bins in zip(columns, bins_per_axis)
            ]
            blocks.append(SubspaceBlock(columns, budget, cuts))
        return cls(rotation, blocks)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise, rotate and quantise vectors."""
        scaled, norms = rescale_vectors(vectors)
        return np.rint(scaled @ self.rotation * (UNIT_LENGTH / norms)[:, None]).astype(
            np.float32
        )


def rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled float64 vectors and their L2 norms.

    Scaling by powers of two avoids overflow without changing cosine similarities.
    """
    exponents = np.frexp(np.abs(vectors).max(axis=1))[1]
    scaled = np.ldexp(vectors.astype(np.float64), -exponents[:, None])
    return scaled, np.sqrt(np.einsum("ij,ij->i", scaled, scaled))
