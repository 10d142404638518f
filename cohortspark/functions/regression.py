"""Regression of a trait on the dosage of many variants at once.

All functions work on sums over samples. The sums of several blocks of samples
add up to those of all samples, so a fit never needs a variant's samples in one
place. In every fit the first coefficient is that of the dosage, followed by
those of the columns of ``x``.
"""

from __future__ import annotations

import math

import numpy as np

from cohortspark.functions.stats import normal_two_sided_p, student_t_two_sided_p

Z_95 = 1.959964
RUNNING, DONE, FAILED, SKIPPED = range(4)
# A fit ends once no coefficient moves by more than this, relative to the largest.
TOLERANCE = 1e-7
# Outcomes count as separated where the information on some combination of
# coefficients has fallen to this share of what it is without any effect.
FLAT = 1e-9
# Variants are handled in lots of this size, to bound the memory of a step.
LOT = 16


def sums_type(terms: int) -> np.dtype:
    """What one pass over samples sums up per variant, for a fit with ``terms`` coefficients."""
    return np.dtype([("n", float), ("alleles", float), ("fit", float), ("gradient", float, terms), ("information", float, (terms, terms))])


def fit_type(terms: int) -> np.dtype:
    """State of a logistic fit: the next point to look at is ``beta + scale * step``."""
    return np.dtype([("status", float), ("n", float), ("scale", float), ("fit", float), ("variance", float),
                     ("beta", float, terms), ("step", float, terms), ("base", float, (terms, terms))])


def summed(dosages: np.ndarray, x: np.ndarray, y: np.ndarray, beta: np.ndarray | None = None) -> np.ndarray:
    """Sums over the samples whose dosage [variant, sample] isn't NaN.

    With ``beta`` [variant, term], the log likelihood of the logistic model
    there, its gradient and its information; without, the sum of squares of
    ``y`` and the normal equations of least squares.
    """
    terms = x.shape[1] + 1
    products = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
    out = np.zeros(len(dosages), sums_type(terms))
    for low in range(0, len(dosages), LOT):
        rows, lot = out[low:low + LOT], dosages[low:low + LOT].astype(float)
        called = ~np.isnan(lot)
        lot = np.where(called, lot, 0)
        if beta is None:
            weight, residual = called.astype(float), called * y
            rows["fit"] = residual @ y
        else:
            at = beta[low:low + LOT]
            score = at[:, :1] * lot + at[:, 1:] @ x.T
            mean = 1 / (1 + np.exp(-score))
            weight, residual = called * mean * (1 - mean), called * (y - mean)
            rows["fit"] = (called * (y * score - np.logaddexp(0, score))).sum(axis=1)
        rows["n"], rows["alleles"] = called.sum(axis=1), lot.sum(axis=1)
        rows["gradient"][:, 0], rows["gradient"][:, 1:] = (residual * lot).sum(axis=1), residual @ x
        rows["information"][:, 0, 0] = (weight * lot * lot).sum(axis=1)
        rows["information"][:, 0, 1:] = rows["information"][:, 1:, 0] = (weight * lot) @ x
        rows["information"][:, 1:, 1:] = (weight @ products).reshape(len(lot), terms - 1, terms - 1)
    return out


def common(sums: np.void, min_maf: float) -> bool:
    """Whether the rarer allele is frequent enough among the called samples."""
    share = sums["alleles"] / (2 * sums["n"]) if sums["n"] else math.nan
    return min(share, 1 - share) >= min_maf


def started(variants: int, start: np.ndarray) -> np.ndarray:
    """Logistic fits that begin at the coefficients ``start``."""
    fits = np.zeros(variants, fit_type(len(start)))
    fits["beta"] = start
    return fits


def _inverse(information: np.ndarray) -> np.ndarray:
    """Inverse, by way of unit diagonals, so that columns of any scale do."""
    scale = np.sqrt(np.diag(information))
    return np.linalg.inv(information / np.outer(scale, scale)) / np.outer(scale, scale)


def _information_left(information: np.ndarray, base: np.ndarray) -> float:
    """The smallest ratio of two information matrices along any direction."""
    scale = np.sqrt(np.diag(base))
    root = np.linalg.inv(np.linalg.cholesky(base / np.outer(scale, scale))) / scale
    return float(np.linalg.eigvalsh(root @ information @ root.T)[0])


def advance(fits: np.ndarray, sums: np.ndarray, min_maf: float) -> None:
    """One Newton step of every running fit, in place.

    ``sums`` belong to the points that the fits asked for. A step that lowers
    the likelihood is halved. A fit fails where no finite maximum exists: the
    steps then don't shrink, while the information on them vanishes.
    """
    for fit, found in zip(fits, sums):
        if fit["status"] != RUNNING:
            continue
        if not fit["scale"]:
            if not common(found, min_maf):
                fit["status"] = SKIPPED
                continue
            fit["n"], fit["base"] = found["n"], found["information"]
        elif not found["fit"] >= fit["fit"] - 1e-12 * abs(fit["fit"]) and fit["scale"] > 1e-6:
            fit["scale"] /= 2
            continue
        moved = fit["scale"] * fit["step"]
        fit["beta"] += moved
        # Coefficients in units of the intercept, so that the scale of a column has no say.
        unit = np.sqrt(np.diag(fit["base"]) / fit["base"][1, 1])
        try:
            if not _information_left(found["information"], fit["base"]) > FLAT:
                fit["status"] = FAILED
            elif fit["scale"] and np.abs(moved * unit).max() < TOLERANCE * max(1, np.abs(fit["beta"] * unit).max()):
                fit["status"], fit["variance"] = DONE, _inverse(found["information"])[0, 0]
            else:
                fit["step"], fit["scale"], fit["fit"] = _inverse(found["information"]) @ found["gradient"], 1, found["fit"]
        except np.linalg.LinAlgError:
            fit["status"] = FAILED


def logistic_wald(beta: float, se: float) -> dict[str, float]:
    """Odds ratio, 95% confidence interval, z and two-sided p of one term."""
    z = beta / se
    return {
        "beta": beta, "se": se, "odds_ratio": math.exp(beta),
        "ci_low": math.exp(beta - Z_95 * se), "ci_high": math.exp(beta + Z_95 * se),
        "z": z, "p": float(normal_two_sided_p(np.array([z]))[0]),
    }


def least_squares(sums: np.void) -> dict[str, float]:
    """Coefficient of the dosage with standard error, t statistic and two-sided
    p-value; empty for a singular design or without residual freedom."""
    n, information = int(sums["n"]), sums["information"]
    dof = n - len(information)
    scale = np.sqrt(np.diag(information))
    if dof <= 0 or not scale.all() or np.linalg.matrix_rank(information / np.outer(scale, scale), hermitian=True) < len(scale):
        return {}
    inverse = _inverse(information)
    coefficients = inverse @ sums["gradient"]
    variance = float(sums["fit"] - coefficients @ sums["gradient"]) / dof * inverse[0, 0]
    # What rounding leaves of a perfect fit is no variance.
    if not variance > 1e-14 * sums["fit"] * inverse[0, 0]:
        return {}
    t = float(coefficients[0]) / math.sqrt(variance)
    return {"beta": float(coefficients[0]), "se": math.sqrt(variance), "t": t,
            "p": float(student_t_two_sided_p(np.array([t]), np.array([dof]))[0])}
