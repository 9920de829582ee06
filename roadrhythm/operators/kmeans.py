"""k-means whose result does not depend on how a group's points are partitioned.

A fit is a generator that yields `BlockAggregation`s and is sent their results. Each aggregation
runs on one block of points at a time, and the partial results can be merged in any order:

* Coordinates are quantised to a grid just coarse enough for all their sums to be exact.
* Random sampling picks the point with the smallest draw, derived from a hash of its ID (``place``).
* Ties resolve to the first centre, or to the point with the smallest ID.

`label_points` runs the aggregations within one task, and `large_groups` runs them as Spark jobs.
"""

from collections.abc import Callable, Generator, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import Any, NamedTuple

import numpy as np

from roadrhythm.functions.numbers import COMPARE_DECIMALS
from roadrhythm.operators.numerics import deterministic_uniform, squared_distances

# Iteration limits. The repeatable fit stops at its limit by design; the seeded fit raises an error
# if it has not converged.
REPEATABLE_ITERATIONS = 300
SEEDED_ITERATIONS = 5_000
RESTARTS = 10

_TRIALS_PER_CENTRE = 3
_BLOCK_POINTS = 2048
# Rounding error allowed for in a matrix product, relative to the squared norms of its inputs.
_MATMUL_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Block:
    """A subset of a group's quantised ``points``, sorted by their IDs in ``places``."""

    points: np.ndarray
    places: np.ndarray

    @cached_property
    def counted(self) -> np.ndarray:
        """The points with a column of ones appended, so that summing them also gives a count."""
        return np.column_stack([self.points, np.ones(len(self.points))])

    @cached_property
    def lifted(self) -> np.ndarray:
        """One column per point: its offset from the first point, 1, and the offset's squared norm."""
        offsets = (self.points - self.points[0]).T
        return np.vstack(
            [offsets, np.ones(len(self.points)), (offsets**2).sum(axis=0)]
        ).copy()


class BlockAggregation(NamedTuple):
    """A map-reduce step: ``measure`` aggregates a block and ``merge`` combines two results."""

    measure: Callable[[Block], Any]
    merge: Callable[[Any, Any], Any] = np.add


FitGenerator = Generator[BlockAggregation, Any, list[np.ndarray]]


class InitMethod(NamedTuple):
    """k-means++ with restarts if ``seed`` is set, otherwise farthest-first (Gonzalez 1985)."""

    seed: int | None

    def fit(self, k_values: Sequence[int]) -> FitGenerator:
        """Fit k centres for each k, or fewer if the group has fewer than k distinct points."""
        return (
            _fit_repeatable(k_values)
            if self.seed is None
            else _fit_seeded(k_values, self.seed)
        )

    def assign(self, block: Block, centres: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centre."""
        mask = _membership_mask(
            block, centres[None], [len(centres)], rounded=self.seed is None
        )
        return mask[0].argmax(axis=0)


def magnitude(points: np.ndarray) -> float:
    """Return an integer upper bound on any coordinate sum, additive across a group's partitions."""
    return np.ceil(np.abs(points).max(axis=1, initial=1)).sum()


def split_into_blocks(
    points: np.ndarray, places: np.ndarray, group_magnitude: float
) -> Iterator[Block]:
    """Quantise the points and split them into blocks. They must already be sorted by ``places``."""
    grid_step = 2.0 ** (int(group_magnitude).bit_length() - 52)
    for start in range(0, len(points), _BLOCK_POINTS):
        block_slice = slice(start, start + _BLOCK_POINTS)
        yield Block(
            np.rint(points[block_slice] / grid_step) * grid_step, places[block_slice]
        )


def label_points(
    points: np.ndarray,
    k_values: Sequence[int],
    method: InitMethod,
    places: np.ndarray | None = None,
) -> list[np.ndarray]:
    """Return an in-memory group's labels for each k. ``places`` defaults to the row indices."""
    places = np.arange(len(points)) if places is None else places
    blocks = list(split_into_blocks(points, places, magnitude(points)))
    fit, result = method.fit(k_values), None
    try:
        while True:
            aggregation = fit.send(result)
            result = reduce(aggregation.merge, map(aggregation.measure, blocks))
    except StopIteration as stop:
        return [
            np.hstack([method.assign(b, centres) for b in blocks])
            for centres in stop.value
        ]


def _fit_repeatable(k_values: Sequence[int]) -> FitGenerator:
    _, _, initial_centres = yield _argmin_aggregation(
        lambda block: np.zeros((1, len(block.points)))
    )
    while len(initial_centres) < max(k_values):
        neg_sq_dists, _, farthest = yield _farthest_point_aggregation(
            [initial_centres], rounded=True
        )
        if neg_sq_dists[0] == 0:
            break
        initial_centres = np.vstack([initial_centres, farthest])
    sizes = np.minimum(k_values, len(initial_centres))
    means = np.stack([initial_centres] * len(k_values))
    for _ in range(REPEATABLE_ITERATIONS):
        centres = means
        means = _update_centres(
            (yield BlockAggregation(partial(_cluster_totals, centres, sizes, True))),
            centres,
        )
        if np.array_equal(means, centres):
            break
    return [model_centres[:size] for model_centres, size in zip(centres, sizes)]


def _fit_seeded(k_values: Sequence[int], seed: int) -> FitGenerator:
    """Fit all runs in lockstep, starting each k from the first k of the same initial centres."""
    initial_centres = yield from _init_kmeans_plus_plus(max(k_values), seed)
    sizes = np.repeat(np.minimum(k_values, initial_centres.shape[1]), RESTARTS)
    centres, counts = yield from _run_lloyd(
        np.tile(initial_centres, (len(k_values), 1, 1)), sizes
    )
    # Maximising the between-cluster sum of squares minimises the within-cluster sum of squares.
    overall_mean = counts[0] @ centres[0] / counts[0].sum()
    between_ss = (
        (counts * ((centres - overall_mean) ** 2).sum(axis=2))
        .sum(axis=1)
        .reshape(-1, RESTARTS)
    )
    best_runs = _argmin_with_tolerance(-between_ss, 1e-13) + RESTARTS * np.arange(
        len(k_values)
    )
    return [centres[run, : sizes[run]] for run in best_runs]


def _init_kmeans_plus_plus(
    k: int, seed: int
) -> Generator[BlockAggregation, Any, np.ndarray]:
    """Choose initial centres with greedy k-means++ (Arthur and Vassilvitskii 2007).

    The result has shape (run, centre, coordinate). Weighted sampling divides each point's
    exponential draw by its weight and picks the minimum.
    """
    stream_ids = np.arange(RESTARTS * _TRIALS_PER_CENTRE).reshape(RESTARTS, -1, 1) + (
        seed << 32
    )

    def compute_sampling_keys(centres: np.ndarray, block: Block) -> np.ndarray:
        weights = _refined_squared_distances(block, centres).min(axis=1, keepdims=True)
        draws = -np.log(
            deterministic_uniform(
                block.places, stream_ids + stream_ids.size * centres.shape[1]
            )
        )
        with np.errstate(divide="ignore"):
            return (draws / weights).reshape(stream_ids.size, -1)

    def compute_inertia(
        centres: np.ndarray, candidates: np.ndarray, block: Block
    ) -> np.ndarray:
        min_sq_dists = _refined_squared_distances(block, centres).min(
            axis=1, keepdims=True
        )
        return np.minimum(
            min_sq_dists, _refined_squared_distances(block, candidates)
        ).sum(axis=2)

    _, _, first_centres = yield _argmin_aggregation(
        lambda block: deterministic_uniform(block.places, stream_ids[:, 0])
    )
    centres = first_centres[:, None]
    while centres.shape[1] < k:
        sampling_keys, _, candidates = yield _argmin_aggregation(
            partial(compute_sampling_keys, centres)
        )
        if np.isinf(sampling_keys).any():
            break
        candidates = candidates.reshape(RESTARTS, _TRIALS_PER_CENTRE, -1)
        best = _argmin_with_tolerance(
            (yield BlockAggregation(partial(compute_inertia, centres, candidates))),
            1e-9,
        )
        centres = np.concatenate(
            [centres, candidates[np.arange(RESTARTS), best, None]], axis=1
        )
    return centres


def _run_lloyd(
    centres: np.ndarray, sizes: np.ndarray
) -> Generator[BlockAggregation, Any, tuple]:
    """Iterate Lloyd's algorithm until every run converges.

    An empty cluster is relocated to the point farthest from its nearest centre.
    """
    counts, active = np.zeros(centres.shape[:2]), np.arange(len(centres))
    for _ in range(SEEDED_ITERATIONS):
        prev_centres = centres[active]
        totals = yield BlockAggregation(
            partial(_cluster_totals, prev_centres, sizes[active], False)
        )
        centres[active], counts[active] = (
            _update_centres(totals, prev_centres),
            totals[:, :, -1],
        )
        is_empty = (counts[active] == 0) & (
            np.arange(centres.shape[1]) < sizes[active, None]
        )
        if len(runs_with_empty := np.flatnonzero(is_empty.any(axis=1))):
            used_centres = [
                prev_centres[run, : sizes[active[run]]] for run in runs_with_empty
            ]
            _, _, farthest = yield _farthest_point_aggregation(
                used_centres, rounded=False
            )
            centres[
                active[runs_with_empty], is_empty[runs_with_empty].argmax(axis=1)
            ] = farthest
        active = active[(centres[active] != prev_centres).any(axis=(1, 2))]
        if not len(active):
            return centres, counts
    raise ArithmeticError(f"k-means did not settle in {SEEDED_ITERATIONS} iterations")


def _argmin_aggregation(key_func: Callable[[Block], np.ndarray]) -> BlockAggregation:
    """Build an aggregation for the minimum of each key row, with its point's ID and coordinates."""

    def find_block_min(block: Block) -> tuple:
        keys = key_func(block)
        min_indices = keys.argmin(axis=1)
        return keys.min(axis=1), block.places[min_indices], block.points[min_indices]

    def merge(left: tuple, right: tuple) -> tuple:
        keys, places, _ = stacked = [np.stack(pair) for pair in zip(left, right)]
        min_indices = np.lexsort((places, keys), axis=0)[0]
        return tuple(
            values[min_indices, np.arange(len(min_indices))] for values in stacked
        )

    return BlockAggregation(find_block_min, merge)


def _farthest_point_aggregation(
    models: Sequence[np.ndarray], rounded: bool
) -> BlockAggregation:
    def compute_neg_sq_dists(block: Block) -> np.ndarray:
        sq_dists = np.array(
            [squared_distances(centres, block.points).min(axis=0) for centres in models]
        )
        return -(sq_dists.round(COMPARE_DECIMALS) if rounded else sq_dists)

    return _argmin_aggregation(compute_neg_sq_dists)


def _cluster_totals(
    centres: np.ndarray, sizes: np.ndarray, rounded: bool, block: Block
) -> np.ndarray:
    """Return the coordinate sums followed by the point count for each model and centre."""
    mask = _membership_mask(block, centres, sizes, rounded).reshape(
        -1, len(block.points)
    )
    return (mask.astype(float) @ block.counted).reshape(*centres.shape[:2], -1)


def _update_centres(totals: np.ndarray, centres: np.ndarray) -> np.ndarray:
    sums = totals[:, :, :-1]
    counts = totals[:, :, -1:]
    return np.divide(sums, counts, out=centres.copy(), where=counts > 0)


def _argmin_with_tolerance(values: np.ndarray, tolerance: float) -> np.ndarray:
    row_min = values.min(axis=1, keepdims=True)
    return (values <= row_min + tolerance * np.abs(row_min)).argmax(axis=1)


def _approx_squared_distances(
    block: Block, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate squared distances with a single matrix product.

    Returns the distances, with shape (model, centre, point), and their rounding error bounds.
    """
    offsets = centres - block.points[0]
    factors = np.ones((*centres.shape[:2], len(block.lifted)))
    factors[:, :, :-2], factors[:, :, -2] = -2 * offsets, np.vecdot(offsets, offsets)
    sq_dists = factors.reshape(-1, len(block.lifted)) @ block.lifted
    error_bound = _MATMUL_TOLERANCE * (block.lifted[-1] + factors[:, :, -2].max())
    return sq_dists.reshape(*centres.shape[:2], -1), error_bound


def _refined_squared_distances(block: Block, centres: np.ndarray) -> np.ndarray:
    """Return `_approx_squared_distances` with near-zero values recomputed directly.

    This ensures that identical points have a distance of exactly 0.
    """
    points, (sq_dists, error_bound) = block.points, _approx_squared_distances(
        block, centres
    )
    model, centre, point = np.unravel_index(
        np.flatnonzero(sq_dists <= error_bound), sq_dists.shape
    )
    sq_dists[model, centre, point] = (
        (centres[model, centre] - points[point]) ** 2
    ).sum(axis=1)
    return sq_dists


def _membership_mask(
    block: Block, centres: np.ndarray, sizes: Sequence[int], rounded: bool
) -> np.ndarray:
    """Return a mask of each point's nearest centre. Model i uses its first ``sizes[i]`` centres.

    Near-ties are recomputed directly, and rounded to `COMPARE_DECIMALS` if ``rounded``.
    """
    centre_indices = np.arange(centres.shape[1])
    is_unused = centre_indices >= np.asarray(sizes)[:, None]
    points, (sq_dists, error_bound) = block.points, _approx_squared_distances(
        block, centres
    )
    sq_dists[is_unused] = np.inf
    margin = error_bound + rounded * 2 * 10.0**-COMPARE_DECIMALS
    mask = sq_dists <= sq_dists.min(axis=1, keepdims=True) + margin
    if np.count_nonzero(mask) > len(centres) * len(points):
        model, point = np.nonzero(mask.sum(axis=1) > 1)
        offsets = (centres[model, centre] - points[point] for centre in centre_indices)
        exact_sq_dists = np.column_stack(
            [(offset**2).sum(axis=1) for offset in offsets]
        )
        exact_sq_dists[is_unused[model]] = np.inf
        nearest = (
            exact_sq_dists.round(COMPARE_DECIMALS) if rounded else exact_sq_dists
        ).argmin(axis=1)
        mask[model, :, point] = centre_indices == nearest[:, None]
    return mask
