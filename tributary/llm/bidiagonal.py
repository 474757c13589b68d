"""Singular values and right singular vectors of small matrices: Householder, qd transforms, twisted factorisations."""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def _mirror(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection maps ``x`` onto the first axis; zero where ``x`` lies there already."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B and the rotation W, where ``r`` = U B W' with some rotation U."""
    a, size = r.astype(float), len(r)
    w = np.eye(size)
    for k in range(size):
        v = _mirror(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < size - 2:
            v = _mirror(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            w[:, k + 1:] -= 2 * np.outer(w[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), w


def _qd(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One differential qd transform; the squares of the singular values fall by ``shift``. Also its pivots."""
    new_q, new_e, pivots = np.empty_like(q), np.empty_like(e), np.empty_like(q)
    pivot = q[0] - shift
    for i in range(len(e)):
        pivots[i] = pivot
        new_q[i] = pivot + e[i]
        part = q[i + 1] / new_q[i]
        new_e[i] = e[i] * part
        pivot = pivot * part - shift
    pivots[-1] = new_q[-1] = pivot
    return new_q, new_e, pivots


def squared_singular_values(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """All squared singular values, each to high relative accuracy, from the squared entries of a bidiagonal matrix.

    The pivots of an unshifted transform give a number that no remaining value is below; shifting by
    it keeps every quantity positive and converges like Newton's method.
    """
    found, blocks = [], [(np.maximum(q, np.finfo(float).tiny), e, 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        if len(q) == 1:
            found.append(shifted + q[0])
            continue
        cut = np.flatnonzero(e <= _EPS**2 * (shifted + np.minimum(q[:-1], q[1:])))
        if cut.size:
            at = cut[0]
            blocks += [(q[:at + 1], e[:at], shifted), (q[at + 1:], e[at + 1:], shifted)]
            continue
        q, e, pivots = _qd(q, e, 0.0)
        shift = (1 - 1e-12) / np.sum(1 / pivots)
        while shift > _EPS * shifted:
            lower = _qd(q, e, shift)
            if np.all(lower[0] > 0):
                q, e, shifted = *lower[:2], shifted + shift
                break
            shift /= 2
        blocks.append((np.maximum(q, np.finfo(float).tiny), e, shifted))
    return np.sort(found)[::-1]


def _twisted(d: np.ndarray, low: np.ndarray, value: float) -> np.ndarray:
    """The vector that L D L' scales by ``value``, for unit lower bidiagonal L with ``low`` below its diagonal.

    The matrix less ``value`` is factorised from the top and from the bottom; they are joined where the pivot is least.
    """
    size, tiny = len(d), np.finfo(float).tiny
    safe = lambda x: x if abs(x) > tiny else tiny
    top, bottom, down, up = np.empty(size), np.empty(size), np.empty(size - 1), np.empty(size - 1)
    top[0], bottom[-1] = -value, d[-1] - value
    for i in range(size - 1):
        down[i] = d[i] * low[i] / safe(top[i] + d[i])
        top[i + 1] = down[i] * low[i] * top[i] - value
    for i in range(size - 2, -1, -1):
        part = d[i] / safe(d[i] * low[i] ** 2 + bottom[i + 1])
        up[i] = low[i] * part
        bottom[i] = bottom[i + 1] * part - value
    joint = int(np.argmin(np.abs(top + bottom + value)))
    z = np.zeros(size)
    z[joint] = 1
    for i in range(joint - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(joint, size - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def principal_axes(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues of ``r``' ``r``, largest first, and its unit eigenvectors as columns."""
    diagonal, upper, w = bidiagonal(r)
    largest = np.abs(np.concatenate([diagonal, upper])).max(initial=0)
    if not largest:
        return np.zeros(len(r)), np.eye(len(r))
    values, vectors = np.zeros(0), np.zeros((len(r), 0))
    diagonal = np.where(np.abs(diagonal) > _EPS**2 * largest, diagonal, _EPS**2 * largest)
    cuts = [0, *(np.flatnonzero(np.abs(upper) <= _EPS * largest) + 1), len(r)]
    for a, b in zip(cuts[:-1], cuts[1:]):  # parts that don't touch each other have vectors of their own
        d, u = diagonal[a:b], upper[a:b - 1]
        own = squared_singular_values(d**2, u**2)
        block = np.zeros((len(r), b - a))
        for i, value in enumerate(own):
            block[a:b, i] = _twisted(d**2, u / d[:-1], value)
            near = [j for j in range(i) if own[j] - value < 1e-3 * own[j]]
            for j in near * 2:  # vectors of close values are only nearly at right angles
                block[:, i] -= (block[:, j] @ block[:, i]) * block[:, j]
            block[:, i] /= np.linalg.norm(block[:, i])
        values, vectors = np.append(values, own), np.hstack([vectors, block])
    order = np.argsort(-values, kind="stable")
    return values[order], w @ vectors[:, order]
