"""Leading singular values and right singular vectors of a triangular factor.

Householder reflections bring the factor to upper bidiagonal form.  The qd
transform with shifts (dqds) then finds the squared singular values without
subtractions that lose digits, and a twisted factorisation at each value gives
its vector.  The matrix is as wide as the vectors it was made from, whatever
their number.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor V of ``matrix`` = U B V^T."""
    work, right = np.array(matrix, dtype=float), np.eye(len(matrix))

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        norm = np.linalg.norm(v)
        return v / norm if norm else v

    for k in range(len(work)):
        v = reflector(work[k:, k])
        work[k:, k:] -= 2 * np.outer(v, v @ work[k:, k:])
        if k < len(work) - 2:
            v = reflector(work[k, k + 1:])
            work[k:, k + 1:] -= 2 * np.outer(work[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds step; None where ``shift`` exceeds the smallest value."""
    new_q, new_e, d = [], [], q[0] - shift
    for k, off in enumerate(e):
        if d < 0:
            return None
        total = d + off
        ratio = q[k + 1] / total if total else 0.0
        new_q.append(total)
        new_e.append(off * ratio)
        d = (d * ratio if total else q[k + 1]) - shift
    return (new_q + [d], new_e) if d >= 0 else None


def squared_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, largest first."""
    blocks, found = [(list(diagonal ** 2), list(above ** 2), 0.0)], []
    while blocks:
        q, e, moved = blocks.pop()
        if q[0] < q[-1]:  # the smallest value appears soonest at the end
            q, e = q[::-1], e[::-1]
        while len(q) > 1:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= _EPS ** 2 * (moved + q[k])
                        or e[k] <= _EPS ** 2 * (moved + q[k + 1])), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            # The smaller value of the last two rows is the next shift, or a part of it where that is too much.
            a, b, c = q[-2] + e[-1], q[-1], e[-1] * q[-1]
            shift = max(0.0, (a + b) / 2 - np.hypot((a - b) / 2, np.sqrt(c)))
            for part in (1.0, 0.9, 0.25, 0.0):
                step = _transform(q, e, shift * part)
                if step:
                    break
            q, e = step
            moved += shift * part
        found.append(moved + q[0])
    return np.sort(np.maximum(found, 0.0))[::-1]


class _Twisted:
    """B^T B - value * I, factorised from both ends to the row where they meet with the smallest pivot."""

    def __init__(self, diagonal: np.ndarray, above: np.ndarray, value: float):
        q, e, off, n = diagonal ** 2, above ** 2, diagonal[:-1] * above, len(diagonal)
        tiny = _EPS ** 2 * max(value, np.finfo(float).tiny)
        down, up, s, p = np.empty(n), np.empty(n), np.full(n, -value), np.full(n, q[-1] - value)
        for k in range(n - 1):
            down[k] = q[k] + s[k] or tiny
            s[k + 1] = e[k] / down[k] * s[k] - value
        for k in range(n - 2, -1, -1):
            up[k + 1] = e[k] + p[k + 1] or tiny
            p[k] = q[k] / up[k + 1] * p[k + 1] - value
        meeting = s + p + value
        self.row = r = int(np.argmin(np.abs(meeting)))
        self._pivots = np.concatenate((down[:r], [meeting[r] or tiny], up[r + 1:]))
        self._down, self._up = off[:r] / down[:r], off[r:] / up[r + 1:]

    def solve(self, z: np.ndarray) -> np.ndarray:
        r, y = self.row, z.copy()
        for k in range(r):
            y[k + 1] -= self._down[k] * y[k]
        for k in range(len(y) - 1, r, -1):
            y[k - 1] -= self._up[k - 1 - r] * y[k]
        y /= self._pivots
        for k in range(r - 1, -1, -1):
            y[k] -= self._down[k] * y[k + 1]
        for k in range(r + 1, len(y)):
            y[k] -= self._up[k - 1 - r] * y[k - 1]
        return y


def leading_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values, largest first, and up to ``count`` right singular vectors as columns.

    Values that rounding can't tell from zero get no vector.  Equal values get
    orthogonal vectors.
    """
    diagonal, above, right = bidiagonalise(matrix)
    values = squared_values(diagonal, above)
    kept = values[:count][values[:count] > (len(values) * _EPS) ** 2 * values[0]]
    found, spread = np.zeros((len(values), 0)), np.random.default_rng(1).standard_normal(len(values))
    scale = np.sqrt(values[0]) if len(kept) else 1.0
    for value in kept:
        factors = _Twisted(diagonal / scale, above / scale, value / scale ** 2)
        z = np.zeros(len(values))
        z[factors.row] = 1.0
        for turn in range(4):
            z = factors.solve(z)
            z /= np.linalg.norm(z)
            left = z - found @ (found.T @ z)
            if np.linalg.norm(left) < 1e-4:  # an equal value's vector again: start from another one
                left = spread - found @ (found.T @ spread)
            left -= found @ (found.T @ left)
            z = left / np.linalg.norm(left)
        found = np.column_stack((found, z))
    return values, right @ found
