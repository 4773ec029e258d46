"""Leading eigenvalues and eigenvectors of a real symmetric matrix.

Householder reflections make the matrix tridiagonal. Counting sign changes of
its Sturm sequence tells how many eigenvalues lie below a number, so bisection
finds any of them. Inverse iteration then gives their vectors, which are kept
at right angles where eigenvalues lie close together.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
#: Eigenvalues closer than this share of the largest have vectors that need separating.
CLOSE = 1e-3


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(q, diagonal, beside) with ``a = q t q'`` for the tridiagonal t of these entries."""
    a, q = a.astype(float), np.eye(len(a))
    beside = np.zeros(max(len(a) - 1, 0))
    for k in range(len(beside)):
        v = a[k + 1 :, k].copy()
        beside[k] = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= beside[k]
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v /= size
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = 2 * (p - (p @ v) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return q, np.diag(a).copy(), beside


def count_below(diagonal: np.ndarray, beside: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each of ``x``."""
    least = _EPS * max(np.abs(beside).max(initial=0), np.abs(diagonal).max()) * _EPS + np.finfo(float).tiny
    turn, count = np.ones(len(x)), np.zeros(len(x), int)
    for d, e in zip(diagonal, np.concatenate([[0.0], beside])):
        turn = d - x - e * e / turn
        turn[np.abs(turn) < least] = -least
        count += turn < 0
    return count


def leading_values(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, largest first."""
    reach = np.abs(np.concatenate([[0.0], beside])) + np.abs(np.concatenate([beside, [0.0]]))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    most = len(diagonal) - 1 - np.arange(k)  # so many lie below the wanted one
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= _EPS * np.abs(middle))).all():
            return middle
        below = count_below(diagonal, beside, middle) > most
        low, high = np.where(below, low, middle), np.where(below, middle, high)


def _solve(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """The solution of a tridiagonal system, by elimination with row exchange; pivots count as ``least`` at least."""
    n = len(diagonal)
    rows = np.zeros((n, 3))  # of the triangular system: pivot and two entries beside it
    x = right.copy()
    now = [diagonal[0], beside[0] if n > 1 else 0.0, 0.0]
    for i in range(n - 1):
        below = [beside[i], diagonal[i + 1], beside[i + 1] if i + 2 < n else 0.0]
        if abs(below[0]) > abs(now[0]):
            now, below = below, now
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(now[0]) < least:
            now[0] = least
        part = below[0] / now[0]
        rows[i] = now
        x[i + 1] -= part * x[i]
        now = [below[1] - part * now[1], below[2] - part * now[2], 0.0]
    rows[-1] = now if abs(now[0]) >= least else [least, 0.0, 0.0]
    for i in range(n - 1, -1, -1):
        x[i] = (x[i] - sum(rows[i, j] * x[i + j] for j in (1, 2) if i + j < n)) / rows[i, 0]
    return x


def leading(a: np.ndarray, k: int, rounds: int = 4, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """(values, vectors): the ``k`` largest eigenvalues of ``a``, largest first, and unit vectors as columns."""
    size = float(np.abs(a).max(initial=0))
    if not size:
        return np.zeros(k), np.eye(len(a))[:, :k]
    q, diagonal, beside = tridiagonal(a / size)
    values = leading_values(diagonal, beside, k)
    draw, vectors = np.random.default_rng(seed), np.zeros((len(a), k))
    for i, value in enumerate(values):
        near = vectors[:, :i][:, values[:i] - value <= CLOSE * np.abs(values).max()]
        x = draw.normal(size=len(a))
        for _ in range(rounds):
            x = _solve(diagonal - value, beside, x / np.linalg.norm(x), _EPS * np.abs(diagonal).max())
            x /= np.linalg.norm(x)
            for _ in range(3):  # again, as rounding leaves more the smaller the rest is
                x -= near @ (near.T @ x)
                x /= np.linalg.norm(x)
        vectors[:, i] = x
    return values * size, q @ vectors
