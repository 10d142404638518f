"""Fits from sums over samples, against closed forms and dense NumPy solutions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortspark.functions import regression
from cohortspark.functions.stats import normal_two_sided_p, student_t_two_sided_p


def logistic(dosage, covariates, y, blocks=1):
    """Fit one variant, its samples dealt to so many blocks."""
    x, fits = np.column_stack([np.ones(len(y)), *covariates]), regression.started(1, np.zeros(len(covariates) + 2))
    while fits["status"][0] == regression.RUNNING:
        at = fits["beta"] + fits["scale"][:, None] * fits["step"]
        parts = [regression.summed(dosage[None, i::blocks], x[i::blocks], y[i::blocks], at).view(float) for i in range(blocks)]
        regression.advance(fits, np.sum(parts, axis=0).view(regression.sums_type(x.shape[1] + 1)), 0.0)
    return fits[0]


@pytest.mark.parametrize("blocks", [1, 7])
def test_logistic_two_by_two_closed_form(blocks):
    # Dosage 1: 30 cases, 20 controls. Dosage 0: 10 cases, 40 controls.
    g, y = np.repeat([1.0, 0.0], 50), np.repeat([1.0, 0.0, 1.0, 0.0], [30, 20, 10, 40])
    fit = logistic(g, [], y, blocks)
    stats = regression.logistic_wald(float(fit["beta"][0]), math.sqrt(fit["variance"]))
    assert abs(stats["beta"] - math.log(6.0)) < 1e-6
    assert abs(stats["se"] - math.sqrt(1 / 30 + 1 / 20 + 1 / 10 + 1 / 40)) < 1e-6
    assert abs(stats["odds_ratio"] - 6.0) < 1e-5
    assert abs(stats["ci_low"] - 2.4526) < 1e-3 and abs(stats["ci_high"] - 14.6781) < 1e-3
    assert abs(stats["p"] - 8.653e-5) < 1e-7


def test_logistic_separation_fails():
    g = np.array([0.0, 0.0, 0.0, 1.0, 1.0, 1.0])
    assert logistic(g, [], g)["status"] == regression.FAILED


@pytest.mark.parametrize("n", [1_000, 20_000])
def test_logistic_without_cases_among_carriers_fails(n):
    rng = np.random.default_rng(n)
    carrier, covariates = rng.random(n) < 0.01, list(rng.normal(size=(12, n)))
    y = ((rng.random(n) < 0.3) & ~carrier).astype(float)
    assert logistic(carrier.astype(float), covariates, y)["status"] == regression.FAILED
    y[np.flatnonzero(carrier)[0]] = 1
    assert logistic(carrier.astype(float), covariates, y)["status"] == regression.DONE


def test_scales_have_no_say_in_whether_a_fit_fails():
    rng = np.random.default_rng(2)
    g, c = rng.integers(0, 3, 500).astype(float), rng.normal(size=500)
    y = (rng.random(500) < 1 / (1 + np.exp(-(0.4 * g + c)))).astype(float)
    fits = [logistic(g, [c * scale], y) for scale in (1, 1e-5, 1e5)]
    assert all(fit["status"] == regression.DONE for fit in fits)
    assert np.allclose([fit["beta"][0] for fit in fits], fits[0]["beta"][0], rtol=1e-5)


def test_least_squares_matches_lstsq():
    rng = np.random.default_rng(3)
    dosages, covariate = rng.normal(size=(3, 60)), rng.normal(size=60)
    dosages[1, ::7] = np.nan
    y = 1 + 0.5 * dosages[0] - 2 * covariate + rng.normal(size=60)
    x = np.column_stack([np.ones(60), covariate])
    for dosage, sums in zip(dosages, regression.summed(dosages, x, y)):
        called = ~np.isnan(dosage)
        full = np.column_stack([dosage, x])[called]
        coefficients, rss, *_ = np.linalg.lstsq(full, y[called], rcond=None)
        se = math.sqrt(rss[0] / (called.sum() - 3) * np.linalg.inv(full.T @ full)[0, 0])
        fit = regression.least_squares(sums)
        assert abs(fit["beta"] - coefficients[0]) < 1e-10 and abs(fit["se"] - se) < 1e-10


def test_singular_designs_and_constant_traits_have_no_statistics():
    x, y = np.ones((10, 1)), np.arange(10.0)
    assert regression.least_squares(regression.summed(np.ones((1, 10)), x, y)[0]) == {}
    assert regression.least_squares(regression.summed(y[None], x, np.ones(10))[0]) == {}
    assert regression.least_squares(regression.summed(y[None, :2], x[:2], y[:2])[0]) == {}


def test_distribution_tails():
    assert abs(normal_two_sided_p(np.array([1.959964]))[0] - 0.05) < 1e-6
    assert abs(student_t_two_sided_p(np.array([2.0]), np.array([10]))[0] - 0.073388) < 1e-5
