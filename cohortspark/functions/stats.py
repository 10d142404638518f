"""Vectorised distribution functions for association statistics.

Used inside Arrow batches on executors. Only NumPy and the standard library
are needed.
"""

from __future__ import annotations

import math

import numpy as np

def normal_two_sided_p(z: np.ndarray) -> np.ndarray:
    """Two-sided p-value of a standard normal statistic."""
    z = np.asarray(z, dtype=float)
    out = np.full(z.shape, np.nan)
    ok = np.isfinite(z)
    out[ok] = [math.erfc(abs(v) / math.sqrt(2.0)) for v in z[ok]]
    return out


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularised incomplete beta (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def student_t_two_sided_p(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    t = np.asarray(t, dtype=float)
    dof = np.broadcast_to(np.asarray(dof, dtype=float), t.shape)
    out = np.full(t.shape, np.nan)
    for i in np.ndindex(t.shape):
        ti, di = t[i], dof[i]
        if np.isfinite(ti) and di > 0:
            out[i] = betainc(di / 2.0, 0.5, di / (di + ti * ti))
    return out


def chi_square_upper_p(x: float, dof: int) -> float:
    """Upper tail of the chi-square distribution with ``dof`` degrees of freedom.

    Starts at the tail for one or two degrees of freedom, which have closed
    forms, and adds one term for every two more.
    """
    half = x / 2
    tail = math.erfc(math.sqrt(half)) if dof % 2 else math.exp(-half)
    for k in range(2 + dof % 2, dof + 1, 2):
        tail += math.exp((k / 2 - 1) * math.log(half) - half - math.lgamma(k / 2)) if half and k > 2 else 0.0
    return min(1.0, tail)
