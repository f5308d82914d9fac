"""Brute-force reference implementations for verifying the distributed algorithms."""

from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def close_pairs(texts: Iterable[str], candidates: Iterable[str]) -> list[tuple]:
    return [
        (a, b, distance)
        for a in texts
        for b in candidates
        if abs(len(a) - len(b)) <= 2 and (distance := edit_distance(a, b)) <= 2
    ]


def find_connected_components(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def unit_effects(rows: list[tuple]) -> list[tuple]:
    """Fit ``(unit, weight, effect)`` by dense least squares on ``(unit, item, value, weight)``."""
    edges = [(("unit", unit), ("item", item)) for unit, item, _, _ in rows]
    components = find_connected_components(edges)
    col_index = {node: index for index, node in enumerate(components)}
    design = np.zeros((len(rows), len(col_index)))
    for design_row, (unit, item) in zip(design, edges):
        design_row[[col_index[unit], col_index[item]]] = 1
    values, weights = np.array([row[2:] for row in rows], float).T
    coefs = np.linalg.lstsq(
        design * np.sqrt(weights)[:, None], values * np.sqrt(weights)
    )[0]
    node_weights = weights @ design
    units = [node for node in components if node[0] == "unit"]

    def center_effect(unit: tuple) -> float:
        peers = [
            col_index[other] for other in units if components[other] == components[unit]
        ]
        return float(
            coefs[col_index[unit]]
            - np.average(coefs[peers], weights=node_weights[peers])
        )

    return [
        (unit[1], int(node_weights[col_index[unit]]), center_effect(unit))
        for unit in units
    ]


def rake_cells(cells: dict[tuple, int], iterations: int = 10) -> dict[tuple, float]:
    """Apply iterative proportional fitting to cells keyed by year, area and sector."""

    def sum_margins(values: dict, axis: int) -> Counter:
        sums = Counter()
        for key, value in values.items():
            sums[key[0], key[axis]] += value
        return sums

    controls = defaultdict(list)
    for axis in (1, 2):
        for (_, name), total in sum_margins(cells, axis).items():
            controls[axis, name].append(total)
    for axis in (1, 2) * iterations:
        factors = {
            key: np.mean(controls[axis, key[1]]) / n
            for key, n in sum_margins(cells, axis).items()
        }
        cells = {
            key: float(value * factors[key[0], key[axis]])
            for key, value in cells.items()
        }
    return cells


def min_kmeans_inertia(points: np.ndarray, k: int, starts: int = 300) -> float:
    """Return the lowest within-cluster sum of squares across ``starts`` runs of k-means."""
    rng = np.random.default_rng(7)
    best_inertia = np.inf
    for _ in range(starts):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            sq_dists = ((points[:, None] - centroids) ** 2).sum(2).min(1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_dists / sq_dists.sum())]
            )
        for _ in range(25):
            sq_dists = ((points[:, None] - centroids) ** 2).sum(2)
            labels = sq_dists.argmin(1)
            centroids = np.array(
                [points[labels == c].mean(0) for c in np.unique(labels)]
            )
        best_inertia = min(best_inertia, sq_dists.min(1).sum())
    return best_inertia


def bootstrap_interval(
    weights: np.ndarray, values: np.ndarray, draws: int = 4000
) -> np.ndarray:
    indices = np.random.default_rng(7).integers(len(values), size=(draws, len(values)))
    return np.quantile(
        (weights * values)[indices].sum(1) / weights[indices].sum(1), [0.025, 0.975]
    )
