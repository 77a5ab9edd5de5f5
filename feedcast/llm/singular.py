"""Right singular vectors and squared singular values of a small square matrix, accurate to the last digits.

The matrix is brought to bidiagonal form by Householder reflections. The differential quotient-difference
algorithm with shifts (dqds) finds the squared singular values, and a twisted factorisation gives the vector of each:
the tridiagonal matrix is factorised from both ends, and where the two meet with the smallest
remainder the vector starts.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Squared singular values closer than this share count as a cluster, whose vectors need to be separated.
CLUSTER = 1e-3


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal ``a``, upper diagonal ``b`` and orthogonal ``right``: ``matrix = left @ (a, b) @ right.T``."""
    work, size = np.array(matrix, float), len(matrix)
    right = np.eye(size)

    def reflector(column: np.ndarray) -> np.ndarray:
        scale = np.abs(column).max(initial=0)
        if scale == 0:
            return np.zeros_like(column)
        mirror = column / scale
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        return mirror / np.linalg.norm(mirror)

    for k in range(size):
        mirror = reflector(work[k:, k].copy())
        work[k:, k:] -= 2 * np.outer(mirror, mirror @ work[k:, k:])
        if k + 2 <= size:
            mirror = reflector(work[k, k + 1:].copy())
            work[k:, k + 1:] -= 2 * np.outer(work[k:, k + 1:] @ mirror, mirror)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ mirror, mirror)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _dqds_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One transform of the qd array; the last list holds the differences, all positive if the shift was small enough."""
    d, new_q, new_e, seen = q[0] - shift, [], [], []
    for k in range(len(e)):
        seen.append(d)
        if d < 0:
            return new_q, new_e, seen
        total = d + e[k]
        new_q.append(total)
        ratio = q[k + 1] / total if total > 0 else 0.0
        new_e.append(e[k] * ratio)
        d = d * ratio - shift if total > 0 else q[k + 1] - shift
    seen.append(d)
    new_q.append(d)
    return new_q, new_e, seen


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared singular values of one unreduced bidiagonal block by dqds, in no order."""
    q, e, moved, found, guess = list(np.square(a)), list(np.square(b)), 0.0, [], 0.0
    while q:
        if not e:
            found.append(moved + q.pop())
        elif e[-1] <= (4 * EPS) ** 2 * (moved + q[-1]) or e[-1] <= np.finfo(float).tiny:
            found.append(moved + q.pop())
            e.pop()
            guess = 0.0
        else:
            shift = guess
            new_q, new_e, seen = _dqds_step(q, e, shift)
            if seen[-1] < 0 and len(seen) == len(q):
                # Only the last difference is negative: added to the shift it gives a close lower bound.
                shift = max(0.0, (shift + seen[-1]) * (1 - 4 * EPS))
                new_q, new_e, seen = _dqds_step(q, e, shift)
            while seen[-1] < 0:
                shift = shift / 4 if shift > EPS * (moved + max(q)) else 0.0
                new_q, new_e, seen = _dqds_step(q, e, shift)
            q, e, moved, guess = new_q, new_e, moved + shift, min(seen)
    return np.array(found)


def _twisted_vector(a: np.ndarray, b: np.ndarray, value: float, start: np.ndarray | None) -> np.ndarray:
    """Eigenvector of ``B.T @ B`` for ``value``, from the factorisations of ``B.T @ B - value`` from both ends.

    With ``start`` it solves for that right-hand side instead of the unit vector of the smallest remainder.
    """
    size, q = len(a), a * a
    least = EPS * EPS * max(q.max(), np.finfo(float).tiny)
    nonzero = lambda x: x if abs(x) > least else least
    down, up, low, high = np.zeros(size), np.zeros(size), np.zeros(size), np.zeros(size)
    s = -value
    for k in range(size - 1):  # L+ D+ L+.T
        down[k] = nonzero(s + q[k])
        low[k] = a[k] * b[k] / down[k]
        high[k] = s
        s = low[k] * b[k] / a[k] * s - value if a[k] else b[k] ** 2 - value
    high[-1] = s
    p = q[-1] - value
    remainder = np.zeros(size)
    remainder[-1] = high[-1] + q[-1]
    back = np.zeros(size)
    for k in range(size - 2, -1, -1):  # U- D- U-.T
        up[k + 1] = nonzero(b[k] ** 2 + p)
        back[k] = a[k] * b[k] / up[k + 1]
        p = p / up[k + 1] * q[k] - value
        remainder[k] = high[k] + p + value
    twist = int(np.argmin(np.abs(remainder)))
    vector = np.zeros(size)
    rest = np.zeros(size) if start is None else start.copy()
    if start is None:
        vector[twist] = 1.0
    else:
        for k in range(twist):
            rest[k + 1] -= low[k] * rest[k]
        for k in range(size - 1, twist, -1):
            rest[k - 1] -= back[k - 1] * rest[k]
        vector[twist] = rest[twist] / nonzero(remainder[twist])
    for k in range(twist - 1, -1, -1):
        vector[k] = rest[k] / down[k] - low[k] * vector[k + 1]
    for k in range(twist + 1, size):
        vector[k] = rest[k] / up[k] - back[k - 1] * vector[k - 1]
    return vector / np.linalg.norm(vector)


def right_singular_vectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values, falling, and the right singular vectors as columns."""
    a, b, right = bidiagonalise(matrix)
    size, scale = len(a), max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    values, vectors = np.zeros(size), np.zeros((size, size))
    cuts = [0, *(np.flatnonzero(np.abs(b) <= EPS * scale) + 1), size]
    rng = np.random.default_rng(1)
    for low, high in zip(cuts[:-1], cuts[1:]):
        block, over = a[low:high], b[low: high - 1]
        found = np.sort(squared_singular_values(block, over))[::-1]
        values[low:high] = found
        for k, value in enumerate(found):
            vector = _twisted_vector(block, over, value, None)
            near = [j for j in range(k) if found[j] - value <= CLUSTER * found[j] or found[j] <= EPS * scale * scale]
            if near:
                # Neighbours in a cluster: repeat without the parts that belong to the vectors found before.
                others = vectors[low:high, [low + j for j in near]]
                for attempt in range(4):
                    vector -= others @ (others.T @ vector)
                    if np.linalg.norm(vector) < 0.1:
                        vector = rng.normal(size=high - low)
                        vector -= others @ (others.T @ vector)
                    vector /= np.linalg.norm(vector)
                    if attempt < 3:
                        vector = _twisted_vector(block, over, value, vector)
                vector -= others @ (others.T @ vector)
                vector /= np.linalg.norm(vector)
            vectors[low:high, low + k] = vector
    order = np.argsort(-values, kind="stable")
    return values[order], (right @ vectors)[:, order]
