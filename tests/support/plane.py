"""Brute-force reference implementations for verifying the library's geometry operations."""

import re

import numpy as np


def distances_to_segment(points, start, end):
    """Return the distance from each point to a segment."""
    offsets = np.asarray(points, float) - start
    direction = np.subtract(end, start)
    fractions = np.clip(offsets @ direction / (direction @ direction or 1), 0, 1)
    return np.linalg.norm(offsets - np.outer(fractions, direction), axis=1)


def douglas_peucker(points, tolerance):
    """Return the indices of the points retained by recursive Douglas-Peucker simplification."""
    distances = distances_to_segment(points, points[0], points[-1])
    if distances.max() <= tolerance:
        return sorted({0, len(points) - 1})
    split = int(distances.argmax())
    right_indices = [
        split + index for index in douglas_peucker(points[split:], tolerance)
    ]
    return douglas_peucker(points[: split + 1], tolerance) + right_indices[1:]


def assemble_rings(pieces):
    """Yield each ring's first piece together with the ordered points of all its pieces."""
    remaining = {piece.piece_id: piece for piece in pieces}
    while remaining:
        first = next(iter(remaining.values()))
        next_id, points = first.piece_id, []
        while piece := remaining.pop(next_id, None):
            line = [
                point.split()
                for point in re.search(r"\((.*)\)", piece.wkt)[1].split(", ")
            ]
            assert piece.ring_id == first.ring_id and points[-1:] in ([], line[:1])
            next_id = piece.next_piece_id
            points = points[:-1] + line
        assert points[0] == points[-1]
        yield first, np.array(points, float)


def winding_numbers(points, ring):
    """Return the ring's winding number around each point (counter-clockwise is positive)."""
    total = np.zeros(len(points), int)
    x, y = points.T
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        side = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        total += (y1 <= y) & (y < y2) & (side > 0)
        total -= (y2 <= y) & (y < y1) & (side < 0)
    return total
