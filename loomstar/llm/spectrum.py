"""Leading eigenvectors of a symmetric matrix by contour integration, interval by interval.

The resolvent of a matrix, integrated along a circle in the complex plane, projects onto the
eigenvectors whose eigenvalues lie inside. With a few points of a Gauss-Legendre rule, each one
solve of the complex shifted matrix, a random block of vectors is filtered so sharply that a few
rounds, each followed by a Rayleigh-Ritz step, give the eigenvectors of the interval to full
precision. The inertia of the shifted matrix says how many there must be, so none is missed.
"""

from __future__ import annotations

import numpy as np

#: Points on the upper half of the circle.
POINTS = 8


class Inertia:
    """Counts the eigenvalues of a symmetric matrix below any value, by the signs of pivots."""

    def __init__(self, matrix: np.ndarray):
        """Reduce to tridiagonal form by reflections, so that pivots without exchanges are safe."""
        a = matrix.copy()
        n = len(a)
        for k in range(n - 2):
            v = a[k + 1:, k].copy()
            size = np.linalg.norm(v)
            if size > 0:
                v[0] += np.copysign(size, v[0])
                v /= np.linalg.norm(v)
                a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
                a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        self.diagonal, self.beside = a.diagonal().tolist(), (a.diagonal(-1) ** 2).tolist()
        self.least = np.finfo(float).eps * (abs(a).max() or 1.0)

    def below(self, value: float) -> int:
        count, pivot = 0, 1.0
        for diagonal, beside in zip(self.diagonal, [0.0, *self.beside], strict=True):
            pivot = diagonal - value - beside / pivot
            if abs(pivot) < self.least:
                pivot = -self.least
            count += pivot < 0
        return count


def project(matrix: np.ndarray, low: float, high: float, block: np.ndarray) -> np.ndarray:
    """``block`` filtered to the eigenvectors whose eigenvalues lie between ``low`` and ``high``."""
    radius = (high - low) / 2
    total = np.zeros_like(block)
    for place, weight in zip(*np.polynomial.legendre.leggauss(POINTS), strict=True):
        turn = np.exp(1j * np.pi / 2 * (1 - place))
        shifted = (low + radius + radius * turn) * np.eye(len(matrix)) - matrix
        total += weight / 2 * (radius * turn * np.linalg.solve(shifted, block.astype(complex))).real
    return total


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, rising, and their eigenvectors as columns."""
    n, scale = len(matrix), np.abs(matrix).sum(axis=1).max()
    width = min(n, count * 3 // 2 + 8)
    block = np.random.default_rng(0).standard_normal((n, width))
    settled = False
    for turn in range(1, 100):
        basis, _ = np.linalg.qr(project(matrix, low, high, block))
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ inner
        inside = np.flatnonzero((values > low) & (values <= high))
        misses = np.linalg.norm(matrix @ block[:, inside] - block[:, inside] * values[inside], axis=0)
        found = len(inside) == count and misses.max(initial=0) <= 1e-14 * n * scale
        if found and settled:
            return values[inside], block[:, inside]
        settled = found  # One more round takes the last digits.
        if turn % 10 == 0 and width < n:
            width = min(n, 2 * width)
            block = np.random.default_rng(turn).standard_normal((n, width))
    raise ArithmeticError(f"found {len(inside)} of {count} eigenvalues between {low} and {high}")


def leading_eigenpairs(matrix: np.ndarray, wanted: int, at_once: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their eigenvectors as columns.

    The range of eigenvalues is halved until no interval holds more than ``at_once``, unless they are too
    close to tell apart. Each interval is then solved by itself.
    """
    inertia = Inertia(matrix)
    reach = np.abs(matrix).sum(axis=1).max() * 1.01 or 1.0
    n = len(matrix)
    waiting, values, vectors = [(-reach, reach, 0, n)], [], []
    while waiting and sum(map(len, values)) < wanted:
        low, high, under, upto = waiting.pop()
        if upto == under:
            continue
        if upto - under > at_once and high - low > 1e-9 * reach:
            # No eigenvalue may lie on the border between two intervals.
            edge = (high - low) * 1e-4
            for part in (0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65, 0.3, 0.7):
                cut = low + part * (high - low)
                if inertia.below(cut - edge) == inertia.below(cut + edge):
                    waiting += [(low, cut, under, inertia.below(cut)), (cut, high, inertia.below(cut), upto)]
                    break
            else:
                part = None
            if part:
                continue
        some, columns = eigenpairs_between(matrix, low, high, upto - under)
        values.append(some)
        vectors.append(columns)
    # A last step over all intervals makes vectors of different ones exactly perpendicular.
    basis, _ = np.linalg.qr(np.concatenate(vectors, axis=1))
    found, inner = np.linalg.eigh(basis.T @ matrix @ basis)
    return found[::-1][:wanted], (basis @ inner)[:, ::-1][:, :wanted]
