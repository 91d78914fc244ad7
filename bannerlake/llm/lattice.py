"""Locality-sensitive hashing on the E8 lattice (Jégou et al., 2008), using the Conway and Sloane (1982) decoder.

Each hash table randomly projects a unit vector onto one or more blocks of eight coordinates and quantises
each block to the nearest E8 point. These points identify the vector's home cell. Multi-probe lookup also
checks the closest neighbouring cells, out of the 240 adjacent to each point.
"""

import math
from dataclasses import dataclass, replace
from itertools import combinations, product

import numpy as np

# The shortest vectors of E8: the offsets from any lattice point to its neighbours.
E8_ROOTS = np.array(
    [
        a * np.eye(8)[i] + b * np.eye(8)[j]
        for i, j in combinations(range(8), 2)
        for a in (1, -1)
        for b in (1, -1)
    ]
    + [signs for signs in product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0]
)

# Collision probability bounds for unrelated vectors: the maximum per cell and the minimum per block.
_COARSEST_CELL = 1 / 128
_FINEST_BLOCK = 1 / 1024
_TRIALS = 20_000


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Return the nearest even-sum integer points. Fix odd sums by re-rounding the coordinate with the largest error."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    flip_cols = np.abs(points - rounded)[odd_rows].argmax(axis=1)
    rounded[odd_rows, flip_cols] += np.where(
        points[odd_rows, flip_cols] < rounded[odd_rows, flip_cols], -1, 1
    )
    return rounded


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row: eight all-integer or all-half-integer coordinates with an even sum."""
    integers = _nearest_d8(points)
    half_integers = _nearest_d8(points - 0.5) + 0.5
    is_integer_nearer = np.square(points - integers).sum(axis=1) <= np.square(
        points - half_integers
    ).sum(axis=1)
    return np.where(is_integer_nearer[:, None], integers, half_integers)


def _round_to_fixed_point(values: np.ndarray, bits: int) -> np.ndarray:
    """Round to `bits` fractional bits. This makes dot products exact, and so deterministic across tasks."""
    return np.ldexp(np.rint(np.ldexp(values, bits)), -bits)


@dataclass(frozen=True)
class LatticeIndex:
    """LSH index parameters. They fully determine the hash functions, so each task can rebuild those locally."""

    blocks: int
    scale: float
    probes: int
    tables: int
    seed: int

    @classmethod
    def tuned(
        cls,
        num_vectors: int,
        cell_size: int,
        threshold: float,
        recall: float,
        probes: int,
        seed: int,
    ):
        """Create an index with at most about `cell_size` vectors per cell, given `num_vectors` unrelated vectors.

        Uses enough tables to find a pair with cosine similarity `threshold` with probability `recall`.
        """
        collision_prob = min(_COARSEST_CELL, cell_size / max(num_vectors, 1))
        blocks = math.ceil(math.log(collision_prob) / math.log(_FINEST_BLOCK))
        # Unrelated unit vectors collide in a block's unit-volume cell with probability (4 pi scale^2)^-4.
        index = cls(
            blocks,
            math.sqrt(collision_prob ** (-0.25 / blocks) / (4 * math.pi)),
            probes,
            1,
            seed,
        )
        rng = np.random.default_rng(seed)
        points = rng.uniform(0, 2, (_TRIALS, 8 * blocks))
        perturbed_points = rng.normal(
            points, index.scale * math.sqrt(2 - 2 * threshold)
        )
        hits = is_candidate_pair(
            index._cells_around(points, 0), index._cells_around(perturbed_points, 0)
        ).sum()
        return replace(
            index,
            tables=math.ceil(
                math.log1p(-recall) / math.log1p(-max(hits, 1) / (_TRIALS + 1))
            ),
        )

    def _cells_around(self, points: np.ndarray, table_id: int) -> np.ndarray:
        """Return the cell keys to probe. Keys are random linear hashes, so each neighbour's key costs one addition."""
        coefficients = np.random.default_rng([self.seed, table_id, 1]).integers(
            -(2**63), 2**63, (self.blocks, 8)
        )
        centres = nearest_e8(points.reshape(-1, 8))
        scores = ((points.reshape(-1, 8) - centres) @ E8_ROOTS.T).reshape(
            len(points), self.blocks * len(E8_ROOTS)
        )
        key_offsets = (coefficients @ (2 * E8_ROOTS.T).astype(np.int64)).ravel()
        keys = [
            (2 * centres).astype(np.int64).reshape(points.shape) @ coefficients.ravel()
            + table_id
        ]
        for _ in range(self.probes - 1):
            nearest = scores.argmax(axis=1)
            scores[np.arange(len(points)), nearest] = -np.inf
            keys.append(keys[0] + key_offsets[nearest])
        return np.column_stack(keys)

    def cells(self, unit_vectors: np.ndarray, table_id: int) -> np.ndarray:
        """Return the keys of the cells that each vector probes in a hash table, home cell first."""
        rng = np.random.default_rng([self.seed, table_id, 0])
        projection = _round_to_fixed_point(
            rng.normal(0, self.scale, (unit_vectors.shape[1], 8 * self.blocks)), 12
        )
        points = _round_to_fixed_point(unit_vectors, 20) @ projection + rng.uniform(
            0, 2, 8 * self.blocks
        )
        return self._cells_around(_round_to_fixed_point(points, 20), table_id)


def probes_home_cell(query_cells: np.ndarray, target_cells: np.ndarray) -> np.ndarray:
    """Return, for each row, whether the query's probed cells include the target's home cell."""
    return (query_cells == target_cells[:, :1]).any(axis=1)


def is_candidate_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return, for each row, whether either vector probes the other's home cell."""
    return probes_home_cell(left, right) | probes_home_cell(right, left)
