"""Brute-force reference implementations for verifying the library's results."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence

import numpy as np


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], Hashable]
) -> dict[Hashable, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def zone_of(boxes: Sequence[tuple], lat: float | None, lon: float | None) -> str:
    for name, _, lat_min, lat_max, lon_min, lon_max in sorted(
        boxes, key=lambda box: box[1]
    ):
        if (
            None not in (lat, lon)
            and lat_min <= lat <= lat_max
            and lon_min <= lon <= lon_max
        ):
            return name
    return "Unknown"


def nearest_zone_of(
    boxes: Sequence[tuple], lat: float | None, lon: float | None
) -> str:
    zone = zone_of(boxes, lat, lon)
    if zone != "Unknown" or None in (lat, lon) or not boxes:
        return zone
    distances = {
        b: math.hypot(lat - (b[2] + b[3]) / 2, lon - (b[4] + b[5]) / 2) for b in boxes
    }
    threshold = min(distances.values()) + 1e-9
    return min(
        (box for box in boxes if distances[box] <= threshold), key=lambda box: box[1]
    )[0]


def solve_stationary_shares(
    nodes: Iterable[Hashable], trips: Iterable[tuple]
) -> dict[Hashable, float]:
    """Compute PageRank on the trip graph (damping factor 0.85) by solving the linear system."""
    node_index = {node: i for i, node in enumerate(nodes)}
    n = len(node_index)
    counts = np.zeros((n, n))
    for source, target in trips:
        counts[node_index[target], node_index[source]] += 1
    counts[:, counts.sum(axis=0) == 0] = 1
    transitions = 0.85 * counts / counts.sum(axis=0)
    return dict(
        zip(node_index, np.linalg.solve(np.eye(n) - transitions, np.full(n, 0.15 / n)))
    )
