"""Stopping boundaries for tests that are looked at several times while data come in."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np

MAX_BOUNDARY = 8.0
REACH = 10.0  # standard deviations of a step beyond which it carries nothing
NODES, WEIGHTS = np.polynomial.legendre.leggauss(8)
CHUNK = 2_000_000


def alpha_spent(information: float, alpha: float) -> float:
    """False-alarm chance used up once this share of the information is in: little early, all at the end."""
    if information <= 0:
        return 0.0
    c = -NormalDist().inv_cdf(alpha / 4)
    return 2 * math.erfc(c / math.sqrt(2 * information))


def stopping_boundaries(information: Sequence[float], spent: Sequence[float]) -> list[float]:
    """How large |Z| must be at each look to stop there, so that `spent` is the chance of a false alarm so far.

    Z times the root of the information is a sum of independent normal steps. Its density
    among tests not stopped yet is carried from look to look by numerical integration, on
    panels no wider than the steps before and after.
    """
    boundaries = []
    at, mass = np.zeros(1), np.ones(1)
    before, spent_before = 0.0, 0.0
    for look, (now, spent_now) in enumerate(zip(information, spent)):
        rise = spent_now - spent_before
        if now <= before:
            boundaries.append(MAX_BOUNDARY)
            continue
        step, scale = math.sqrt(now - before), math.sqrt(now)
        boundary = MAX_BOUNDARY if rise <= 0 else _boundary(at, mass, step, scale, rise)
        boundaries.append(boundary)
        following = next((math.sqrt(t - now) for t in information[look + 1 :] if t > now), None)
        if following is None:
            before, spent_before = now, spent_now
            continue
        points, widths = _panels(boundary * scale, min(step, following))
        at, mass = points, widths * _density(points, at, mass, step)
        before, spent_before = now, spent_now
    return boundaries


def _boundary(at: np.ndarray, mass: np.ndarray, step: float, scale: float, rise: float) -> float:
    def crossing(boundary: float) -> float:
        far = (boundary * scale - at) / (step * math.sqrt(2))
        near = far < 27  # beyond it the tail is below the smallest number
        return float(mass[near] @ np.array([math.erfc(x) for x in far[near]]))  # both sides alike

    low, high = 0.0, MAX_BOUNDARY
    if crossing(high) >= rise:
        return MAX_BOUNDARY
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (middle, high) if crossing(middle) >= rise else (low, middle)
    return (low + high) / 2


def _panels(edge: float, width: float) -> tuple[np.ndarray, np.ndarray]:
    """Points and weights that integrate from -edge to edge."""
    ends = np.linspace(-edge, edge, math.ceil(2 * edge / width) + 1)
    half = np.diff(ends)[:, None] / 2
    return (ends[:-1, None] + half * (1 + NODES)).ravel(), (half * WEIGHTS).ravel()


def _density(points: np.ndarray, at: np.ndarray, mass: np.ndarray, step: float) -> np.ndarray:
    """Density at `points` after a normal step from the masses, of which only those within reach count."""
    first = np.searchsorted(at, points - REACH * step)
    reached = int((np.searchsorted(at, points + REACH * step) - first).max())
    sums = np.zeros(len(points))
    rows = max(1, CHUNK // max(reached, 1))
    for i in range(0, len(points), rows):
        part = slice(i, i + rows)
        source = first[part, None] + np.arange(reached)
        inside = source < len(at)
        source = np.minimum(source, len(at) - 1)
        sums[part] = (inside * mass[source] * np.exp(-(((points[part, None] - at[source]) / step) ** 2) / 2)).sum(axis=1)
    return sums / (step * math.sqrt(2 * math.pi))
