"""Singular values and right singular vectors of a small matrix, to high relative accuracy.

Householder reflections bidiagonalise it, the differential qd algorithm with
shifts finds the singular values, and a twisted factorisation of the bidiagonal's
normal matrix gives each one its vector.
"""

from __future__ import annotations

import math

import numpy as np

_TINY = 1e-290
_EPS = np.finfo(float).eps


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and V of a square matrix A = U B V'."""
    a, size = a.astype(float), len(a)
    v = np.eye(size)

    def mirror(x: np.ndarray) -> np.ndarray | None:
        """The unit normal whose reflection leaves only the first entry of ``x``."""
        norm = np.linalg.norm(x)
        if norm <= _TINY:
            return None
        u = x.copy()
        u[0] += math.copysign(norm, x[0])
        return u / np.linalg.norm(u)

    for k in range(size):
        if (u := mirror(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k < size - 2 and (u := mirror(a[k, k + 1:])) is not None:
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ u, u)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential qd transform with a shift; None when the shift is above the least eigenvalue."""
    new_q, new_e, d = [], [], q[0] - shift
    for i, off in enumerate(e):
        if d < 0:
            return None
        new_q.append(d + off)
        ratio = q[i + 1] / max(new_q[-1], _TINY)
        new_e.append(off * ratio)
        d = d * ratio - shift
    return None if d < 0 else (new_q + [d], new_e)


def _shift(q: list[float], e: list[float]) -> float:
    """The last two rows' smaller eigenvalue, less what couples them to the others."""
    a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
    low = (a * b - c) / max((a + b) / 2 + math.sqrt(((a - b) / 2) ** 2 + c), _TINY)
    return low - (math.sqrt(q[-3] * e[-2]) if len(q) > 2 else 0.0)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> list[float]:
    """Squares of a bidiagonal's singular values, in no order (dqds)."""
    found, todo = [], [(list(diagonal ** 2), list(above ** 2), 0.0)]
    while todo:
        q, e, moved = todo.pop()
        while len(q) > 1:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= _EPS ** 2 * (moved + q[i + 1]) + _TINY), None)
            if cut is not None:
                todo.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            if 2 * q[0] < q[-1]:  # small values come out at the end
                q, e = q[::-1], e[::-1]
            shift = max(_shift(q, e), 0.0)
            while (step := _qd_step(q, e, shift)) is None:
                shift = shift / 2 if shift > _EPS * q[-1] else 0.0
            (q, e), moved = step, moved + shift
        found.append(q[0] + moved)
    return found


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """Unit eigenvector of B'B for an eigenvalue.

    B'B less the value is factorised from the top and from the bottom; both meet in
    the row where the vector is largest, and it is read off from there.
    """
    size, cross = len(diagonal), diagonal[:-1] * above
    q, e = diagonal ** 2, above ** 2

    def safe(x: float) -> float:
        return x if abs(x) > _TINY else _TINY

    down, up = np.empty(size - 1), np.empty(size - 1)
    top, bottom = np.empty(size), np.empty(size)
    top[0], bottom[-1] = -value, q[-1] - value
    for i in range(size - 1):
        pivot = safe(top[i] + q[i])
        down[i], top[i + 1] = cross[i] / pivot, e[i] * top[i] / pivot - value
    for i in reversed(range(size - 1)):
        pivot = safe(e[i] + bottom[i + 1])
        up[i], bottom[i] = cross[i] / pivot, bottom[i + 1] * q[i] / pivot - value
    twist = int(np.argmin(np.abs(top + bottom + value)))
    z = np.zeros(size)
    z[twist] = 1
    for i in reversed(range(twist)):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, size - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def right_singular(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of a square matrix, falling, and their right vectors as columns.

    Values that are zero but for rounding are left out.  Of each vector the largest entry is positive.
    """
    diagonal, above, v = bidiagonalise(a)
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    # Where a superdiagonal entry vanishes, the matrix falls into blocks with vectors of their own.
    ends = [*(np.flatnonzero(np.abs(above) <= _EPS * scale) + 1), len(diagonal)]
    found, start = [], 0
    for end in ends:
        d, f = diagonal[start:end], above[start:end - 1]
        found += [(value, start, end) for value in squared_singular_values(d, f)]
        start = end
    found = sorted((x for x in found if x[0] > (len(a) * _EPS * scale) ** 2), reverse=True)[:count]
    vectors = np.zeros((len(a), len(found)))
    for i, (value, start, end) in enumerate(found):
        vectors[start:end, i] = twisted_vector(diagonal[start:end], above[start:end - 1], value)
        for j in range(i):  # neighbours of nearly the same value may lean towards each other
            if found[j][0] - value < 1e-3 * value:
                vectors[:, i] -= (vectors[:, j] @ vectors[:, i]) * vectors[:, j]
        vectors[:, i] /= np.linalg.norm(vectors[:, i])
    vectors = v @ vectors
    largest = np.abs(vectors).argmax(axis=0) if found else []
    return np.array([x[0] for x in found]), vectors * np.sign(vectors[largest, np.arange(len(found))])
