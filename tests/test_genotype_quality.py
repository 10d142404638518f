"""Quality control and meta-analysis against plain Python and worked examples."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from cohortspark.functions.stats import chi_square_upper_p
from cohortspark.operators.genotype_quality import hardy_weinberg_p
from cohortspark.operators.meta_analysis import combined
from cohortspark.plans import genetic_quality
from tests.conftest import data_root


def call(dosage) -> int | None:
    if dosage is None or math.isnan(dosage):
        return None
    return next((g for g in range(3) if round(abs(float(dosage) - g), 4) <= 0.1), None)


def exact_p(hom_ref: int, het: int, hom_alt: int) -> float:
    n, alt = hom_ref + het + hom_alt, het + 2 * hom_alt
    ways = {h: 2 ** h * math.factorial(n) // (math.factorial(h) * math.factorial((alt - h) // 2) * math.factorial(n - h - (alt - h) // 2))
            for h in range(alt % 2, min(alt, 2 * n - alt) + 1, 2)}
    return sum(w for w in ways.values() if w <= ways[het]) / sum(ways.values())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_sample_and_variant_quality(spark, folder):
    root = os.path.join(data_root(), folder)
    genotypes = {(r.sample_id, r.chrom): r.dosages for r in pd.read_parquet(os.path.join(root, "genotypes.parquet")).itertuples()}
    variants = list(pd.read_parquet(os.path.join(root, "variants.parquet")).itertuples())
    at = lambda sample, v: call(genotypes[sample, v.chrom][v.array_index]) if v.array_index < len(genotypes.get((sample, v.chrom), ())) else None
    autosomal = [v for v in variants if v.chrom != "X"]
    called = {s: [g for v in autosomal if (g := at(s, v)) is not None] for s in {s for s, _ in genotypes}}
    rates = {s: g.count(1) / len(g) for s, g in called.items() if g}
    mean, sd = np.mean(list(rates.values())), np.std(list(rates.values()), ddof=1)
    good = set()
    found = genetic_quality.sample_qc(spark, root).collect()
    assert {r.sample_id for r in found} == set(called)
    for r in found:
        missing = 1 - len(called[r.sample_id]) / len(autosomal)
        assert r.n_called == len(called[r.sample_id]) and abs(r.missing_rate - missing) < 1e-12
        assert r.het_rate == pytest.approx(rates.get(r.sample_id))
        assert r.outlier == (missing > 0.05 or r.sample_id in rates and abs(rates[r.sample_id] - mean) > 3 * sd)
        good |= set() if r.outlier else {r.sample_id}
    rows = {r.variant_id: r for r in genetic_quality.variant_qc(spark, root).collect()}
    assert len(rows) == len(variants)
    for v in variants:
        r, seen = rows[v.variant_id], [at(s, v) for s in good]
        counts = tuple(seen.count(g) for g in range(3))
        p = exact_p(*counts) if sum(counts) and v.chrom != "X" else None
        assert (r.n_hom_ref, r.n_het, r.n_hom_alt) == counts and (r.hwe_p is None if p is None else r.hwe_p == pytest.approx(p, rel=1e-9))
        assert r.keep == (sum(counts) / len(good) >= 0.95 and (p is None or p >= 1e-6))


@pytest.mark.parametrize("counts, p", [((0, 2, 0), 1.0), ((1, 0, 1), 1 / 3), ((9, 0, 0), 1.0), ((0, 0, 9), 1.0)])
def test_hardy_weinberg_examples(counts, p):
    assert hardy_weinberg_p(*counts) == pytest.approx(p)


def test_hardy_weinberg_against_whole_numbers():
    for counts in np.random.default_rng(1).integers(0, 40, (200, 3)).tolist():
        if sum(counts):
            assert hardy_weinberg_p(*counts) == pytest.approx(exact_p(*counts), rel=1e-9)
            assert hardy_weinberg_p(*counts) == pytest.approx(hardy_weinberg_p(*counts[::-1]), rel=1e-12)


def test_combination_of_cohorts(spark):
    rows = [("v", 2, 0.5, 0.1), ("v", 0, 0.1, 0.2), ("v", 1, 0.3, 0.1), ("one", 0, -0.2, 0.1), ("none", 0, None, None)]
    found = {r.id: r for r in combined(spark.createDataFrame(rows, "id string, cohort int, beta double, se double"), ["id"], "cohort").collect()}
    assert set(found) == {"v", "one"}
    # Weights 100, 25 and 100.
    v = found["v"]
    assert (v.n_cohorts, round(v.beta, 9), round(v.se, 9)) == (3, round(82.5 / 225, 9), round(1 / 15, 9))
    assert v.q == pytest.approx(100 * (0.5 - v.beta) ** 2 + 25 * (0.1 - v.beta) ** 2 + 100 * (0.3 - v.beta) ** 2)
    assert v.q_p == pytest.approx(math.exp(-v.q / 2))
    assert (round(found["one"].beta, 12), found["one"].q, found["one"].q_p) == (-0.2, None, None)


@pytest.mark.parametrize("x, dof, p", [(3.841459, 1, 0.05), (5.991465, 2, 0.05), (7.814728, 3, 0.05), (18.307038, 10, 0.05), (24.995790, 15, 0.05), (0, 4, 1)])
def test_chi_square_tail(x, dof, p):
    assert chi_square_upper_p(x, dof) == pytest.approx(p, abs=1e-7)


def test_cohorts_of_the_study(spark):
    found = genetic_quality.cohort_meta_analysis(spark, os.path.join(data_root(), "sf0.01")).collect()
    assert {r.phenotype for r in found} == {"severe", "mod_severe"} and {r.n_cohorts for r in found} <= {1, 2, 3}
    assert len({(r.phenotype, r.variant_id) for r in found}) == len(found) > 300
