"""Right singular vectors of a triangular matrix: bidiagonal form, qd steps for the values, twisted factors for the vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

EPS = float(np.finfo(float).eps)


def reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector u for which x - 2 u (u.x) has only its first entry; zero if x has no other."""
    u = x.astype(float).copy()
    if not np.any(u[1:]):
        return np.zeros_like(u)
    u /= np.abs(u).max()
    u[0] += np.copysign(np.linalg.norm(u), u[0])
    return u / np.linalg.norm(u)


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right basis of the bidiagonal form of a square matrix."""
    b, basis = r.astype(float).copy(), np.eye(len(r))
    for i in range(len(b)):
        u = reflector(b[i:, i])
        b[i:, i:] -= 2 * np.outer(u, u @ b[i:, i:])
        if i + 2 < len(b):
            u = reflector(b[i, i + 1 :])
            b[i:, i + 1 :] -= 2 * np.outer(b[i:, i + 1 :] @ u, u)
            basis[:, i + 1 :] -= 2 * np.outer(basis[:, i + 1 :] @ u, u)
    return np.diag(b).copy(), np.diag(b, 1).copy(), basis


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential quotient-difference step; also its pivots, all non-negative if ``shift`` was no more than the least value."""
    d = q[0] - shift
    new_q, new_e, pivots = [], [], [d]
    for i, link in enumerate(e):
        top = d + link
        new_q.append(top)
        if top == 0:
            new_e.append(0.0)
            d = q[i + 1] - shift
        else:
            ratio = q[i + 1] / top
            new_e.append(link * ratio)
            d = d * ratio - shift
        pivots.append(d)
    return [*new_q, d], new_e, pivots


def least_shift(q: list[float], e: list[float]) -> float:
    """The smaller eigenvalue of the last two rows, at or slightly above the least of all."""
    above = q[-2] + (e[-2] if len(e) > 1 else 0.0)
    last, off = q[-1] + e[-1], q[-2] * e[-1]
    half = (above - last) / 2
    root = (half * half + off) ** 0.5
    return max(0.0, last - off / (half + root)) if half > 0 else max(0.0, last + half - root if half + root else last)


def squared_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """All squared singular values of a bidiagonal matrix, largest first, each to high relative accuracy."""
    found, blocks = [], [([float(a) ** 2 for a in diagonal], [float(b) ** 2 for b in above], 0.0)]
    while blocks:
        q, e, base = blocks.pop()
        while q:
            if not e or e[-1] <= EPS**2 * (base + q[-1]):
                found.append(base + q.pop())
                e = e[:-1]
                continue
            cut = next((i for i, link in enumerate(e) if link <= EPS**2 * (base + min(q[i], q[i + 1]))), None)
            if cut is not None:
                blocks.append((q[: cut + 1], e[:cut], base))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            if q[0] < q[-1]:
                q, e = q[::-1], e[::-1]
            shift = least_shift(q, e)
            for shift in (shift, None, shift / 4, 0.0):
                if shift is None:  # the last pivot tells by how much the shift was too large
                    shift = max(0.0, (tried + pivots[-1]) * (1 - 4 * EPS))
                new_q, new_e, pivots = qd_step(q, e, shift)
                tried = shift
                if min(pivots) >= 0:
                    break
            q, e, base = [max(x, 0.0) for x in new_q], new_e, base + shift
    return np.sort(np.array(found))[::-1]


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, Callable[[int], np.ndarray]]:
    """Twist places of the normal matrix less ``value``, best first, and the vector of a place; entries are of order 1.

    Factors run from the top and from the bottom; where they meet with the smallest
    pivot, the vector follows by products alone.
    """
    a = np.where(np.abs(diagonal) < EPS, EPS, diagonal)
    d, link, n = a**2, above / a[:-1], len(a)
    small = EPS**2
    down, up, s, p = np.zeros(n - 1), np.zeros(n - 1), np.full(n, -value), np.full(n, d[-1] - value)
    for i in range(n - 1):
        pivot = s[i] + d[i] or small
        down[i] = d[i] * link[i] / pivot
        s[i + 1] = down[i] * link[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        pivot = d[i] * link[i] ** 2 + p[i + 1] or small
        up[i] = link[i] * d[i] / pivot
        p[i] = p[i + 1] * d[i] / pivot - value

    def vector(place: int) -> np.ndarray:
        z = np.zeros(n)
        z[place] = 1.0
        for i in range(place - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(place, n - 1):
            z[i + 1] = -up[i] * z[i]
        return z / np.linalg.norm(z)

    return np.argsort(np.abs(s + p + value), kind="stable"), vector


def principal_axes(r: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of ``r``, largest first, and its first ``k`` right singular vectors as columns.

    Vectors of values that are equal or nearly so are made orthogonal; of several twist
    places the first is taken whose vector is not already spanned.
    """
    scale = float(np.abs(r).max(initial=0))
    if scale == 0:
        return np.zeros(len(r)), np.eye(len(r))[:, :k]
    diagonal, above, basis = bidiagonalise(r / scale)
    values = squared_values(diagonal, above)
    chosen: list[np.ndarray] = []
    for value in values[:k]:
        places, vector = twisted_vectors(diagonal, above, value)
        best, best_left = None, -1.0
        for place in places:
            z = vector(int(place))
            left = z.copy()
            for _ in range(2):
                for old in chosen:
                    left -= (old @ left) * old
            size = float(np.linalg.norm(left))
            if np.isfinite(size) and size > best_left:
                best, best_left = left / max(size, 1e-300), size
            if best_left > 0.5:
                break
        chosen.append(best)
    return values * scale**2, basis @ np.array(chosen).reshape(-1, len(r)).T
