"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

import csv
import heapq
import html
import io
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime
from itertools import combinations

import numpy as np
import pandas as pd

from roadrhythm.schemas import CSV_HEADERS
from tests.builders import read_rows


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def renumber_labels(labels) -> list[int]:
    return list(pd.factorize(np.asarray(labels))[0])


def count_distinct(points: np.ndarray) -> int:
    return len(set((pairwise_distances(points, points) < 1e-9).argmax(axis=1)))


def spread(points: np.ndarray) -> float:
    return float(((points - points.mean(axis=0)) ** 2).sum())


def compute_silhouettes(points: np.ndarray, labels) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's mean distance to the nearest other cluster and its silhouette score."""
    labels, distances = np.asarray(labels), pairwise_distances(points, points)
    nearest_distances, scores = [], []
    for row, label in zip(distances, labels):
        inter_dist = min(row[labels == other].mean() for other in set(labels) - {label})
        cluster_size = (labels == label).sum()
        intra_dist = row[labels == label].sum() / max(cluster_size - 1, 1)
        nearest_distances.append(inter_dist)
        is_defined = cluster_size > 1 and inter_dist + intra_dist > 0
        scores.append(
            (inter_dist - intra_dist) / max(inter_dist, intra_dist) if is_defined else 0
        )
    return np.array(nearest_distances), np.array(scores)


def ward(points: np.ndarray) -> dict[int, list[int]]:
    """Return Ward linkage labels for each cluster count, evaluating every candidate merge."""
    clusters, labels_by_k, costs = [(i,) for i in range(len(points))], {}, {}
    while True:
        label_by_point = {
            i: label for label, members in enumerate(clusters) for i in members
        }
        labels_by_k[len(clusters)] = [label_by_point[i] for i in range(len(points))]
        if len(clusters) == 1:
            return labels_by_k
        for a, b in combinations(clusters, 2):
            if (a, b) not in costs:
                unmerged_inertia = spread(points[list(a)]) + spread(points[list(b)])
                costs[a, b] = round(spread(points[list(a + b)]) - unmerged_inertia, 9)
        a, b = min(combinations(clusters, 2), key=costs.get)
        clusters = sorted({*clusters, tuple(sorted(a + b))} - {a, b})


def fit_farthest_first_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Return labels from Lloyd's algorithm, initialised farthest-first from the first point."""

    def squared_distances() -> np.ndarray:
        return (pairwise_distances(points, np.array(centroids)) ** 2).round(9)

    centroids, labels = [points[0]], None
    while len(centroids) < k and squared_distances().min(axis=1).any():
        centroids.append(points[squared_distances().min(axis=1).argmax()])
    while not np.array_equal(labels, labels := squared_distances().argmin(axis=1)):
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    return np.array(renumber_labels(labels))


def find_min_inertia(points: np.ndarray, k: int, num_restarts: int = 40) -> float:
    """Return the lowest within-cluster sum of squares across random k-means++ restarts."""
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(num_restarts):
        centroids = points[[rng.integers(len(points))]]
        while (
            len(centroids) < k
            and (
                sq_dists := pairwise_distances(points, centroids).min(axis=1) ** 2
            ).any()
        ):
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_dists / sq_dists.sum())]
            )
        labels = None
        while not np.array_equal(
            labels, labels := pairwise_distances(points, centroids).argmin(axis=1)
        ):
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        best = min(best, sum(spread(points[labels == label]) for label in set(labels)))
    return best


def assert_kmeans_fit(points: np.ndarray, labels, reported_distances, k: int) -> None:
    """Assert that the labels are a converged k-means solution, numbered by first appearance."""
    labels = np.asarray(labels)
    assert list(labels) == renumber_labels(labels)
    assert labels.max() + 1 == min(k, count_distinct(points))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    centroid_distances = pairwise_distances(points, centroids)
    assigned_distances = centroid_distances[np.arange(len(points)), labels]
    np.testing.assert_allclose(reported_distances, assigned_distances, atol=1e-7)
    assert (assigned_distances <= centroid_distances.min(axis=1) + 1e-6).all()
    assert (
        labels == labels[(pairwise_distances(points, points) < 1e-12).argmax(axis=1)]
    ).all()


def fit_pca(features: np.ndarray, variance_ratio: float = 0.9):
    """Return the retained variances, total variance, loadings (one column each) and scores."""
    centred = features - features.mean(axis=0)
    variances, loadings = np.linalg.eigh(centred.T @ centred / (len(features) - 1))
    variances = variances[::-1]
    loadings = loadings[:, ::-1]
    is_constant = (features == features[0]).all()
    k = (
        0
        if is_constant
        else int((variances.cumsum() > variance_ratio * variances.sum()).argmax()) + 1
    )
    return variances[:k], variances.sum(), loadings[:, :k], centred @ loadings[:, :k]


def dijkstra(edges: list[tuple], source) -> list[tuple]:
    """Return shortest paths ``(node, cost, hops, previous)`` over ``(src, dst, length)`` edges."""
    queue, visited = [(0.0, 0, None, source)], {}
    while queue:
        cost, hops, previous, node = heapq.heappop(queue)
        if node not in visited:
            visited[node] = (node, cost, hops, previous)
            for _, neighbour, length in (edge for edge in edges if edge[0] == node):
                heapq.heappush(queue, (cost + length, hops + 1, node, neighbour))
    return list(visited.values())


def read_delivery_lines(
    folder: str, feed: str
) -> Iterator[tuple[str, str | None, dict]]:
    """Yield ``(file name, error, fields by header)`` per line, parsed with Python's csv module."""
    for file in read_rows(folder, "csv_delivery"):
        if file["feed"] == feed:
            header, *lines = csv.reader(
                re.split("\r?\n", file["content"].removeprefix("\ufeff"))
            )
            for fields in filter(None, lines):
                error = "bad_shape" if len(fields) != len(header) else None
                error = (
                    "missing_column" if set(CSV_HEADERS[feed]) - set(header) else error
                )
                yield file["file_name"], error, dict(zip(header, fields))


def parse_time(text: str | None, *formats: str) -> datetime | None:
    """Parse ``text`` with the first format that round-trips exactly, or return ``None``."""
    for fmt in formats:
        try:
            parsed = datetime.strptime(text or "", fmt)
        except ValueError:
            continue
        if parsed.strftime(fmt) == text:
            return parsed
    return None


def read_sheet_records(
    content: bytes, headers: list[str]
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield ``(row number, values)`` for the ``headers`` columns of the RSE sheet.

    The XML is parsed with regular expressions, so only simple workbooks are supported.
    """
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    sheets = re.findall('<sheet name="(.*?)"', parts["xl/workbook.xml"])
    xml = (
        parts[f"xl/worksheets/sheet{sheets.index('RSE') + 1}.xml"]
        if "RSE" in sheets
        else ""
    )
    rows = defaultdict(dict)
    for column, row_number, attrs, body in re.findall(
        r'<c r="([A-Z]+)(\d+)"(.*?)>(.*?)</c>', xml
    ):
        text = re.sub("<.*?>", "", body)
        if attrs == ' t="s"':
            text = re.sub("<.*?>", "", shared_strings[int(text)])
        rows[int(row_number)][column] = (
            html.unescape(text) if attrs else str(int(float(text)))
        )
    columns = {name: column for column, name in rows.pop(1, {}).items()}
    if set(headers) <= set(columns):
        for row_number, cells in rows.items():
            if any(values := [cells.get(columns[name]) or None for name in headers]):
                yield row_number, values
