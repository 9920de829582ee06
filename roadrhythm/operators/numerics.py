"""NumPy routines for one bounded block of points inside a Spark task.

``points`` is always a matrix with one row per point, in the group's sort order, and ``places``
holds the point IDs.
"""

from collections.abc import Collection, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadrhythm.functions.numbers import COMPARE_DECIMALS


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 finaliser to distribute them uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def deterministic_uniform(places: np.ndarray, stream_ids: np.ndarray) -> np.ndarray:
    """A number between 0 and 1 for each place in each numbered lottery, fixed by the two alone."""
    bits = mix_hash64(
        places.astype(np.uint64) ^ mix_hash64(stream_ids.astype(np.uint64) + 1)
    )
    return ((bits >> 12).view(np.int64) + 0.5) * 2.0**-52


def is_probe(
    places: np.ndarray, group_size: np.ndarray | int, sample_size: int | None
) -> np.ndarray:
    """Return a mask that deterministically samples about ``sample_size`` of a group's points.

    All points are selected if ``sample_size`` is None or at least the group size.
    """
    return deterministic_uniform(places, np.array([1 << 31])) * group_size < (
        sample_size or np.inf
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // len(vectors))


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_distances(query_points: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances from a small set of ``query_points`` to all ``points``.

    Identical points have a distance of exactly 0.
    """
    diffs = (points - point for point in query_points)
    return np.array([np.einsum("ij,ij->i", diff, diff) for diff in diffs])


def relabel_by_first_appearance(labels: np.ndarray) -> np.ndarray:
    """Renumber clusters from 0 in the order in which they first occur."""
    _, first_indices, inverse = np.unique(
        labels, return_index=True, return_inverse=True
    )
    return first_indices.argsort().argsort()[inverse].astype(np.int32)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster. Labels must be consecutive integers starting at 0."""
    mask = labels == np.arange(labels.max() + 1)[:, None]
    return mask @ points / mask.sum(axis=1, keepdims=True)


def ward_labels(points: np.ndarray, k_values: Collection[int]) -> list[np.ndarray]:
    """Run agglomerative clustering (Ward 1963) once and cut the dendrogram at each k.

    Ties resolve to the clusters with the lowest indices.
    """
    num_points = len(points)
    num_distinct = len(np.unique(points, axis=0))
    means = points.copy()
    counts = np.ones(num_points)
    labels = np.arange(num_points)
    costs = (squared_distances(points, points) / 2).round(COMPARE_DECIMALS)
    np.fill_diagonal(costs, np.inf)
    labels_by_k = {num_points: labels}
    for num_clusters in range(num_points - 1, min(*k_values, num_distinct) - 1, -1):
        target, source = divmod(costs.argmin(), num_points)
        counts[target] += counts[source]
        means[target] += (means[source] - means[target]) * (
            counts[source] / counts[target]
        )
        counts[source] = 0
        labels_by_k[num_clusters] = labels = np.where(labels == source, target, labels)
        factor = counts * counts[target] / (counts + counts[target])
        new_costs = (factor * squared_distances(means[[target]], means)[0]).round(
            COMPARE_DECIMALS
        )
        costs[target] = costs[:, target] = np.where(counts > 0, new_costs, np.inf)
        costs[source] = costs[:, source] = costs[target, target] = np.inf
    return [labels_by_k[min(k, num_distinct)] for k in k_values]


def distance_sums(
    query_points: np.ndarray, points: np.ndarray, labellings: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Sum the Euclidean distances from each query point to each cluster's points, per labelling."""
    indicators = [np.eye(labels.max() + 1)[labels] for labels in labellings]
    sums = [[indicator[:0]] for indicator in indicators]
    chunk_size = max(1, 1_000_000 // len(points))
    for start in range(0, len(query_points), chunk_size):
        distances = np.sqrt(
            squared_distances(query_points[start : start + chunk_size], points)
        )
        for chunks, indicator in zip(sums, indicators):
            chunks.append(distances @ indicator)
    return [np.vstack(chunks) for chunks in sums]
