"""Locality-sensitive hashing that maps similar unit vectors to a shared cell with high probability.

Each vector is assigned to the random direction with the largest projection, and to any others
within a margin of it. The difference between two vectors' projections on a Gaussian direction is
normally distributed, with a standard deviation equal to their distance. The probability of
separating a pair therefore depends only on that distance, and no training is needed.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from kithstars.llm.arrays import expand_ranges, to_list_array, lengths_to_offsets

# Target vectors per cell and maximum directions per level. If one level cannot provide enough
# cells, each cell is a combination of directions from several levels.
CELL_VECTORS = 64
LEVEL_DIRECTIONS = 2_048

# Allowed gap to the largest projection, as a multiple of the maximum distance between matching
# vectors. Each level then separates under 1% of the pairs at exactly that distance.
MARGIN = 1.75


@dataclass(frozen=True)
class DirectionCells:
    """Cell layout defined by the number of levels, directions per level and projection margin."""

    n_levels: int
    n_directions: int
    margin: float
    seed: int

    @classmethod
    def sized_for(
        cls, n_vectors: int, min_cosine: float, seed: int
    ) -> "DirectionCells":
        """Size cells to stay small for ``n_vectors`` and keep pairs at ``min_cosine`` together."""
        n_cells = math.ceil(n_vectors / CELL_VECTORS)
        n_levels = max(1, math.ceil(math.log(n_cells, LEVEL_DIRECTIONS)))
        margin = MARGIN * math.sqrt(2 - 2 * min_cosine)
        return cls(n_levels, math.ceil(n_cells ** (1 / n_levels)), margin, seed)

    def of(self, unit_vectors: np.ndarray) -> pa.ListArray:
        """Return the cell ids assigned to each unit vector."""
        vector_idx = np.arange(len(unit_vectors))
        cell_ids = np.zeros(len(unit_vectors), np.int64)
        for directions in _generate_random_directions(self, unit_vectors.shape[1]):
            projections = unit_vectors @ directions
            within_margin = (
                projections >= projections.max(axis=1, keepdims=True) - self.margin
            )
            n_selected = within_margin.sum(axis=1)
            selected = np.nonzero(within_margin)[1]
            row_idx, selected_idx = expand_ranges(
                lengths_to_offsets(n_selected)[vector_idx], n_selected[vector_idx]
            )
            vector_idx = vector_idx[row_idx]
            cell_ids = cell_ids[row_idx] * self.n_directions + selected[selected_idx]
        return to_list_array(cell_ids, lengths_to_offsets(np.bincount(vector_idx)))


@lru_cache(maxsize=4)
def _generate_random_directions(cells: DirectionCells, dimension: int) -> np.ndarray:
    shape = (cells.n_levels, dimension, cells.n_directions)
    return np.random.default_rng([cells.seed, 1]).standard_normal(shape)
