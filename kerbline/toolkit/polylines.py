"""Polyline simplification to the minimum number of vertices within a distance tolerance.

The optimal simplification is a shortest path through the graph of valid shortcuts (Imai and Iri,
1988). It is found by breadth-first search, vectorized across polylines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from kerbline.functions.geo import METRES_PER_DEGREE

_EPSILON_M = 1e-6


def flag_kept(
    batches: Iterator[pa.RecordBatch], tolerance_m: float
) -> Iterator[pa.RecordBatch]:
    """Add a ``kept`` flag to consecutive polylines given as ``lat``, ``lon``, ``is_first`` rows.

    Endpoints are always kept. Each dropped vertex is within ``tolerance_m`` of the segment that
    replaces it, measured in a planar projection centred on that vertex. A polyline that may continue
    in the next batch is buffered, so memory use is limited to one batch and one polyline.
    """

    def simplify_batches(chunks: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(chunks)
        lat, lon, is_first = (
            table[name].to_numpy() for name in ("lat", "lon", "is_first")
        )
        keep_mask = simplify_polylines(
            lat, lon, np.flatnonzero(np.append(is_first, True)), tolerance_m
        )
        return table.append_column("kept", pa.array(keep_mask)).to_batches()

    buffer = []
    for batch in batches:
        starts = np.flatnonzero(batch["is_first"].to_numpy(zero_copy_only=False))
        if starts.size:
            yield from simplify_batches([*buffer, batch[: starts[-1]]])
            buffer, batch = [], batch[starts[-1] :]
        buffer.append(batch)
    if buffer:
        yield from simplify_batches(buffer)


def simplify_polylines(
    lat: np.ndarray, lon: np.ndarray, offsets: np.ndarray, tolerance_m: float
) -> np.ndarray:
    """Return a mask of the vertices to keep in concatenated polylines delimited by ``offsets``."""
    starts, ends = offsets[:-1], offsets[1:] - 1
    polyline_end = np.repeat(ends, np.diff(offsets))
    parent = np.full(lat.size, -1)
    parent[starts] = starts
    # Try the end-to-end shortcut first to avoid enumerating all of them for a stationary bus.
    direct_is_valid = _shortcuts_within_tolerance(lat, lon, starts, ends, tolerance_m)
    parent[ends[direct_is_valid]] = starts[direct_is_valid]
    frontier = starts
    while (frontier := frontier[parent[polyline_end[frontier]] < 0]).size:
        frontier = _expand_shortcuts(
            lat, lon, frontier, polyline_end, parent, tolerance_m
        )

    keep_mask = np.zeros(lat.size, dtype=bool)
    vertices = ends
    while (vertices := vertices[~keep_mask[vertices]]).size:
        keep_mask[vertices] = True
        vertices = parent[vertices]
    return keep_mask


def _expand_shortcuts(
    lat: np.ndarray,
    lon: np.ndarray,
    starts: np.ndarray,
    polyline_end: np.ndarray,
    parent: np.ndarray,
    tolerance_m: float,
) -> np.ndarray:
    """Return the unvisited vertices one shortcut from ``starts`` and set their ``parent`` in place.

    Each scanned vertex narrows the cone of feasible directions for longer shortcuts, and a scan
    stops when its cone is empty. Directions are computed in the lon/lat plane shared by all
    vertices, and each cone spans ``min_angle`` to ``max_angle`` relative to its ``axis``.
    """
    next_frontier = []
    ends = starts + 1
    axis = np.ones(starts.size, dtype=complex)
    min_angle = np.full(starts.size, -np.inf)
    max_angle = np.full(starts.size, np.inf)
    while starts.size:
        heading = lon[ends] - lon[starts] + 1j * (lat[ends] - lat[starts])
        axis = np.where(np.isinf(min_angle), heading, axis)
        angle = np.angle(heading * axis.conj())

        candidates = np.flatnonzero(
            (min_angle <= angle) & (angle <= max_angle) & (parent[ends] < 0)
        )
        accepted = candidates[
            _shortcuts_within_tolerance(
                lat, lon, starts[candidates], ends[candidates], tolerance_m
            )
        ]
        parent[ends[accepted]] = starts[accepted]
        next_frontier.append(ends[accepted])

        min_delta, max_delta = _angular_tolerance(heading, lat[ends], tolerance_m)
        min_angle = np.maximum(min_angle, angle + min_delta)
        max_angle = np.minimum(max_angle, angle + max_delta)
        active = (
            (min_angle <= max_angle)
            & (ends < polyline_end[starts])
            & (parent[polyline_end[starts]] < 0)
        )
        starts, ends = starts[active], ends[active] + 1
        axis = axis[active]
        min_angle = min_angle[active]
        max_angle = max_angle[active]
    return np.concatenate(next_frontier)


def _angular_tolerance(
    heading: np.ndarray, lat: np.ndarray, tolerance_m: float
) -> list[np.ndarray]:
    """Return the angle limits around ``heading`` that keep a ray within tolerance of its vertex."""
    lon_scale = np.cos(np.radians(lat))
    heading_m = METRES_PER_DEGREE * (heading.real * lon_scale + 1j * heading.imag)
    half_angle = np.arcsin(tolerance_m / np.maximum(np.abs(heading_m), tolerance_m))
    limits = []
    for sign in (-1, 1):
        tangent = heading_m * np.exp(1j * sign * half_angle)
        angle = np.angle(
            (tangent.real / lon_scale + 1j * tangent.imag) * heading.conj()
        )
        limits.append(np.where(np.abs(heading_m) > tolerance_m, angle, sign * np.inf))
    return limits


def _shortcuts_within_tolerance(
    lat: np.ndarray,
    lon: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    tolerance_m: float,
) -> np.ndarray:
    """Check, for each shortcut, that every vertex it drops is within ``tolerance_m`` of it."""
    n_dropped = np.maximum(ends - starts - 1, 0)
    shortcut_idx = np.repeat(np.arange(starts.size), n_dropped)
    dropped_idx = (
        np.arange(shortcut_idx.size) + (ends - np.cumsum(n_dropped))[shortcut_idx]
    )
    start_offset = _offset_m(lat, lon, dropped_idx, starts[shortcut_idx])
    segment = _offset_m(lat, lon, dropped_idx, ends[shortcut_idx]) - start_offset
    fraction = np.clip((-start_offset / np.where(segment == 0, 1, segment)).real, 0, 1)
    exceeds_tolerance = (
        np.abs(start_offset + fraction * segment) > tolerance_m - _EPSILON_M
    )
    return np.bincount(shortcut_idx[exceeds_tolerance], minlength=starts.size) == 0


def _offset_m(
    lat: np.ndarray, lon: np.ndarray, origin: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the offsets in metres from ``origin`` to ``target`` as ``east + 1j * north``."""
    east = (lon[target] - lon[origin]) * np.cos(np.radians(lat[origin]))
    return METRES_PER_DEGREE * (east + 1j * (lat[target] - lat[origin]))
