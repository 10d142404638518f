"""The distributed mixed-model fit and scan agree with dense NumPy solutions."""

from __future__ import annotations

import numpy as np
import pytest

from cohortspark.operators import genotypes, mixed_model, sample_blocks
from cohortspark.session import materialize
from cohortspark.sources.tables import SCHEMAS


def test_null_fit_matches_dense_solution(spark):
    rng = np.random.default_rng(5)
    n, m = 80, 12
    covariates = rng.normal(size=(n, 2))
    project, _ = mixed_model.covariate_projector(covariates)
    z = np.column_stack([project(rng.normal(size=n)) for _ in range(m)])
    chroms = ["1"] * 5 + ["2"] * 7
    rows = spark.createDataFrame([(f"v{j}", chroms[j], [float(v) for v in z[:, j]]) for j in range(m)],
                                 mixed_model.MODEL_ROW_SCHEMA).repartition(3)
    y = z @ rng.normal(scale=0.3, size=m) + rng.normal(size=n)
    model = mixed_model.fit_null_model(rows, y, covariates, tol=1e-12)
    yr = project(y)
    k = z @ z.T / m
    v = model["sigma_g"] * k + model["sigma_e"] * np.eye(n)
    alpha = np.linalg.solve(v, yr)
    for chrom in ("1", "2"):
        cols = [j for j in range(m) if chroms[j] == chrom]
        expected = model["sigma_g"] * (z[:, cols] @ z[:, cols].T / m) @ alpha
        assert np.allclose(model["predictions"][chrom], expected, atol=1e-6)
    loco = mixed_model.loco_residual(model, "1")
    assert np.allclose(loco, yr - model["predictions"]["2"], atol=1e-9)
    assert 0.0 <= model["sigma_g"] and model["sigma_e"] > 0


def test_scan_matches_least_squares_on_the_residual(spark):
    rng = np.random.default_rng(7)
    n = 60
    covariates, y = rng.normal(size=(n, 2)), rng.normal(size=n)
    project, _ = mixed_model.covariate_projector(covariates)
    model = {"y": project(y), "predictions": {"1": project(rng.normal(size=n)), "2": project(rng.normal(size=n))}}
    dosages = rng.integers(0, 3, size=(3, n)).astype(float)
    dosages[2] = 0.0
    rows = [(f"v{j}", str(j + 1), j, "A", [float(d) for d in dosages[j]]) for j in range(3)]
    store = spark.createDataFrame(rows, "variant_id string, chrom string, pos long, alt string, dosages array<float>")
    found = {r.variant_id: r for r in mixed_model.lmm_scan(store, {"idx": np.arange(n), "covariates": covariates}, model, 0.01).collect()}
    assert set(found) == {"v0", "v1"}
    for j, other in enumerate(("2", "1")):
        x = np.column_stack([dosages[j], np.ones(n), covariates])
        target = model["y"] - model["predictions"][other]
        beta, rss, *_ = np.linalg.lstsq(x, target, rcond=None)
        se = np.sqrt(rss[0] / (n - 4) * np.linalg.inv(x.T @ x)[0, 0])
        assert np.isclose(found[f"v{j}"].beta, beta[0]) and np.isclose(found[f"v{j}"].se, se)


@pytest.mark.parametrize("samples_in_tile, numbers", [(32_768, 4 << 20), (70, 300)])
def test_blocks_of_samples_give_the_same_fit_and_scan(spark, samples_in_tile, numbers):
    """On made-up dosages with a heritable trait; the driver gets no number per sample."""
    rng = np.random.default_rng(3)
    n, m = 200, 12
    dosages = rng.integers(0, 3, size=(n, m)).astype(float)
    dosages[rng.random((n, m)) < 0.02] = np.nan
    covariates = rng.normal(size=(n, 2))
    filled = np.where(np.isnan(dosages), 1, dosages)
    traits = np.column_stack([filled @ rng.normal(scale=0.4, size=m) + rng.normal(size=n), rng.normal(size=n)])
    names, chroms = [f"s{i:03d}" for i in range(n)], ["1"] * 5 + ["2"] * 7
    value = lambda v: None if np.isnan(v) else float(v)
    geno = spark.createDataFrame([(s, chrom, [value(v) for v in row[own]]) for s, row in zip(names, dosages) for chrom, own in (("1", slice(5)), ("2", slice(5, m)))], SCHEMAS["genotypes"])
    samples = spark.createDataFrame([(s, *map(float, c), *map(float, y)) for s, c, y in zip(names, covariates, traits)], "sample_id string, c1 double, c2 double, a double, b double")
    variants = [(f"v{j}", chroms[j], j if j < 5 else j - 5) for j in range(m)]
    order = genotypes.sample_order(geno)
    tiles = materialize(genotypes.dosage_tiles(geno, order, 4, samples_in_tile), "tiles", 4)
    design = sample_blocks.trait_blocks(samples, order, ["c1", "c2"], ["a", "b"], samples_in_tile)
    basis = sample_blocks.Basis(tiles, design, spark.createDataFrame([v[1:] for v in variants[::2]], "chrom string, array_index int"), 3, 2, numbers)
    fits = sample_blocks.fit(basis)
    found = {(r.phenotype, r.chrom, r.array_index): r for r in sample_blocks.scan(tiles, basis, fits, ["a", "b"], ["1", "2"], 0.01).collect()}

    store = spark.createDataFrame([(name, chrom, 0, "A", [value(v) for v in dosages[:, j]]) for j, (name, chrom, _) in enumerate(variants)],
                                  "variant_id string, chrom string, pos long, alt string, dosages array<double>").select("variant_id", "chrom", "pos", "alt", "dosages")
    whole = {"idx": np.arange(n), "covariates": covariates}
    rows = mixed_model.model_rows(store.where(f"variant_id in {tuple(v[0] for v in variants[::2])}"), whole)
    assert fits[0]["sigma_g"] > 0.1 and fits[0]["iterations"] > 2
    for t, fit in enumerate(fits):
        expected = mixed_model.fit_null_model(rows, traits[:, t], covariates)
        assert np.allclose([fit["sigma_g"], fit["sigma_e"]], [expected["sigma_g"], expected["sigma_e"]]) and fit["iterations"] == expected["iterations"]
        scanned = {r.variant_id: r for r in mixed_model.lmm_scan(store, whole, expected, 0.01).collect()}
        assert len(scanned) == m and len(found) == 2 * m
        for name, chrom, index in variants:
            row = found["ab"[t], chrom, index]
            assert row.n == scanned[name].n and np.allclose([row.beta, row.se, row.chi2, row.p], [scanned[name][c] for c in ("beta", "se", "chi2", "p")], atol=1e-9)


def test_residuals_are_stored_without_covariates(spark, monkeypatch):
    """Covariates are the same for every chromosome and would repeat with each; here on made-up dosages."""
    rng = np.random.default_rng(4)
    names, covariates = [f"s{i:03d}" for i in range(90)], [f"c{i}" for i in range(6)]
    geno = spark.createDataFrame([(s, chrom, [float(d) for d in rng.integers(0, 3, 4)]) for s in names for chrom in "12"], SCHEMAS["genotypes"])
    samples = spark.createDataFrame([(s, *map(float, rng.normal(size=7))) for s in names], ["sample_id", *covariates, "a"])
    order, written = genotypes.sample_order(geno), {}

    def kept(df, name, *rest):
        written[name] = materialize(df, name, *rest)
        return written[name]

    monkeypatch.setattr(sample_blocks, "materialize", kept)
    tiles = materialize(genotypes.dosage_tiles(geno, order, 4, 40), "tiles", 4)
    design = sample_blocks.trait_blocks(samples, order, covariates, ["a"], 40)
    basis = sample_blocks.Basis(tiles, design, spark.createDataFrame([("1", 0), ("2", 1)], "chrom string, array_index int"), 7, 1)
    assert sample_blocks.scan(tiles, basis, sample_blocks.fit(basis), ["a"], ["1", "2"], 0.01).count() == 8
    rows = written["residuals"].collect()
    assert sum(len(r.y) for r in rows) == 2 * len(names) and not any(r.x for r in rows)
