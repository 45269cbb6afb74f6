"""Planar geometry on bounded batches of points, for use on executors."""

import math

import numpy as np

Corner = tuple[int, int]


def convex_hull(points: np.ndarray) -> list[Corner]:
    """Return the hull vertices of an n x 2 array of integer points, in anticlockwise order. Uses exact arithmetic."""
    points = points[np.lexsort((points[:, 1], points[:, 0]))]
    # A hull vertex must be a running minimum or maximum of y when sweeping from the left or the right.
    y = points[:, 1]
    is_candidate = np.zeros(len(points), dtype=bool)
    for ufunc in (np.minimum, np.maximum):
        is_candidate |= (y == ufunc.accumulate(y)) | (
            y == ufunc.accumulate(y[::-1])[::-1]
        )
    candidates = list(dict.fromkeys(map(tuple, points[is_candidate].tolist())))
    if len(candidates) < 3:
        return candidates
    return _build_half_hull(candidates)[:-1] + _build_half_hull(candidates[::-1])[:-1]


def _build_half_hull(points: list[Corner]) -> list[Corner]:
    chain: list[Corner] = []
    for point in points:
        while len(chain) > 1 and _cross(chain[-2], chain[-1], point) <= 0:
            chain.pop()
        chain.append(point)
    return chain


def _cross(origin: Corner, a: Corner, b: Corner) -> int:
    return (a[0] - origin[0]) * (b[1] - origin[1]) - (a[1] - origin[1]) * (
        b[0] - origin[0]
    )


def polygon_area(vertices: list[Corner]) -> float:
    """Return the area of a polygon with vertices in anticlockwise order, or 0 for fewer than three vertices."""
    return (
        sum(_cross(vertices[0], a, b) for a, b in zip(vertices[1:], vertices[2:])) / 2
    )


def geometric_median(
    points: np.ndarray,
    weights: np.ndarray,
    tolerance: float,
    max_iterations: int = 2000,
) -> tuple[np.ndarray, float]:
    """Return the point that minimises the weighted mean distance, and a guaranteed lower bound on that distance.

    Uses the ellipsoid method because its convergence does not slow down when the optimum is one of the input
    points, or when the points are collinear.
    """
    normalised_weights = weights / weights.sum()
    centre = best_point = normalised_weights @ points
    ellipsoid = np.eye(2) * np.hypot(*(points - centre).T).max()
    best_distance, lower_bound = math.inf, 0.0
    for _ in range(max_iterations):
        offsets = centre - points
        distances = np.sqrt(np.einsum("ij,ij->i", offsets, offsets))
        mean_distance = float(normalised_weights @ distances)
        if mean_distance < best_distance:
            best_point, best_distance = centre, mean_distance
        gradient_weights = np.divide(
            normalised_weights,
            distances,
            out=np.zeros_like(distances),
            where=distances > 0,
        )
        gradient = ellipsoid.T @ (gradient_weights @ offsets)
        gradient_norm = math.hypot(*gradient)
        lower_bound = max(lower_bound, mean_distance - gradient_norm)
        if best_distance - lower_bound <= tolerance * best_distance:
            break
        step = ellipsoid @ gradient / gradient_norm
        centre = centre - step / 3
        ellipsoid = (
            ellipsoid
            + (1 / math.sqrt(3) - 1) * np.outer(step, gradient / gradient_norm)
        ) * (2 / math.sqrt(3))
    return best_point, lower_bound
