"""Counts, tiles and scans against brute-force versions on rows
built by the test, including repeated rows, missing dosages, a sample without
a chromosome and a variant no array reaches."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortspark.operators import association, genotypes
from cohortspark.plans.association import GeneticData, write_genotype_store
from cohortspark.session import materialize
from cohortspark.sources.tables import SCHEMAS

GENOTYPES = [
    ("s1", "1", [0.0, 1.0, 2.0]), ("s1", "1", [0.0, 1.0, 2.0]),
    ("s2", "1", [1.0, None, 0.5]), ("s3", "1", [2.0, 2.0, None]),
    ("s1", "2", [1.0]), ("s3", "2", [None]),
]
VARIANTS = [
    ("1:10:A:G", "1", 10, "A", "G", 0, 0.9, True), ("1:20:C:T", "1", 20, "C", "T", 1, 0.8, False),
    ("1:30:G:A", "1", 30, "G", "A", 2, 1.0, True), ("2:10:T:C", "2", 10, "T", "C", 0, 0.7, True),
    ("2:20:A:C", "2", 20, "A", "C", 5, 0.5, True),
]


def brute_force_counts():
    seen = {}
    for sample, chrom, values in GENOTYPES:
        seen[(sample, chrom)] = values
    out = {}
    for vid, chrom, _, _, _, idx, _, _ in VARIANTS:
        called = missing = 0
        total = 0.0
        for (sample, c), values in seen.items():
            if c == chrom and idx < len(values):
                if values[idx] is None:
                    missing += 1
                else:
                    called += 1
                    total += values[idx]
        out[vid] = (called, missing, round(total, 6))
    return out


def expected_vectors(samples):
    values = {(sample, chrom): dosages for sample, chrom, dosages in GENOTYPES}
    at = lambda sample, chrom, i: (values.get((sample, chrom), []) + [None] * 9)[i]
    return {v[0]: [at(sample, v[1], v[5]) for sample in samples] for v in VARIANTS[:4]} | {VARIANTS[4][0]: None}


def test_counts_equal_brute_force(spark):
    counted = genotypes.counted_variants(spark.createDataFrame(GENOTYPES, SCHEMAS["genotypes"]), spark.createDataFrame(VARIANTS, SCHEMAS["variants"]))
    rows = {r.variant_id: r for r in counted.collect()}
    assert {k: (r.n_called, r.n_missing, round(r.dosage_sum, 6)) for k, r in rows.items()} == brute_force_counts()
    assert (rows["1:30:G:A"].n_hom_ref, rows["1:30:G:A"].n_het, rows["1:30:G:A"].n_hom_alt) == (0, 0, 1)


@pytest.mark.parametrize("variants_in_tile, samples_in_tile", [(128, 32_768), (2, 2), (1, 1)])
def test_tiles_hold_every_dosage(spark, variants_in_tile, samples_in_tile):
    geno = spark.createDataFrame(GENOTYPES, SCHEMAS["genotypes"])
    order = genotypes.sample_order(geno)
    tiles = genotypes.dosage_tiles(geno, order, variants_in_tile, samples_in_tile)
    vectors = genotypes.variant_vectors(tiles, spark.createDataFrame(VARIANTS, SCHEMAS["variants"]), order, samples_in_tile)
    found = {r.variant_id: r.dosages and [None if math.isnan(v) else v for v in r.dosages] for r in vectors.collect()}
    assert found == expected_vectors(["s1", "s2", "s3"])


@pytest.fixture(scope="module")
def cohort(spark):
    """Made-up dosages of three variants, the last without cases among carriers."""
    rng = np.random.default_rng(11)
    n = 300
    dosages = rng.integers(0, 3, size=(n, 3)).astype(float)
    dosages[5, 0] = np.nan
    covariate = rng.normal(size=n)
    y = (rng.random(n) < 1 / (1 + np.exp(-(0.3 * dosages[:, 1] + 0.5 * covariate - 0.2)))).astype(float)
    dosages[:, 2] = np.where((y == 0) & (np.arange(n) % 3 == 0), 1, 0)
    samples = [f"s{i:03d}" for i in range(n)]
    geno = spark.createDataFrame([(s, "1", [None if np.isnan(v) else float(v) for v in row]) for s, row in zip(samples, dosages)], SCHEMAS["genotypes"])
    rows = spark.createDataFrame([(series, s, float(a), float(b)) for series, part in (("all", 1), ("half", 2)) for s, a, b in
                                  list(zip(samples, y, covariate))[::part]], "series string, sample_id string, y double, c1 double")
    return dosages, covariate, y, geno, rows


@pytest.mark.parametrize("samples_in_tile", [32_768, 70])
def test_scans_match_dense_fits_in_one_block_and_in_many(spark, cohort, samples_in_tile):
    dosages, covariate, y, geno, rows = cohort
    order = genotypes.sample_order(geno)
    tiles = materialize(genotypes.dosage_tiles(geno, order, 2, samples_in_tile), "tiles")
    design = association.design_blocks(rows, order, ["c1"], samples_in_tile)
    scans = [{(r.series, r.array_index): r for r in scan(tiles, design, 0.01).collect()} for scan in (association.logistic_scan, association.linear_scan)]
    assert all(len(found) == 6 for found in scans)
    for (series, j), row in scans[0].items():
        part = np.arange(0, 300, 1 if series == "all" else 2)
        part = part[~np.isnan(dosages[part, j])]
        x = np.column_stack([dosages[part, j], np.ones(len(part)), covariate[part]])
        assert row.n == len(part)
        assert row.status == ("failed" if j == 2 else "ok")
        if j < 2:
            beta = np.zeros(3)
            for _ in range(30):
                p = 1 / (1 + np.exp(-(x @ beta)))
                information = x.T @ (x * (p * (1 - p))[:, None])
                beta += np.linalg.solve(information, x.T @ (y[part] - p))
            assert abs(row.beta - beta[0]) < 1e-6 and abs(row.se - math.sqrt(np.linalg.inv(information)[0, 0])) < 1e-6
        linear = scans[1][series, j]
        beta, rss, *_ = np.linalg.lstsq(x, y[part], rcond=None)
        assert abs(linear.beta - beta[0]) < 1e-9
        assert abs(linear.se - math.sqrt(rss[0] / (len(part) - 3) * np.linalg.inv(x.T @ x)[0, 0])) < 1e-9


def test_tiles_are_stored_in_small_row_groups(spark, small_dir, tmp_path):
    """Readers hold a row group at a time, and tiles are large."""
    write_genotype_store(spark, small_dir, str(tmp_path))
    files = [*GeneticData(spark, small_dir).tiles().inputFiles(), *(str(path) for path in tmp_path.glob("variants/*/*.parquet"))]
    groups = [found.row_group(i).num_rows for found in (pq.ParquetFile(file.removeprefix("file://")).metadata for file in files) for i in range(found.num_row_groups)]
    assert sum(groups) == 2 * 23 and max(groups) <= genotypes.TILES_IN_GROUP


def test_design_blocks_are_stored_in_small_row_groups(spark, cohort):
    """A block's design takes megabytes, and a reader holds a row group at a time."""
    design = association.design_blocks(cohort[4], genotypes.sample_order(cohort[3]), ["c1"], 10)
    files = [pq.ParquetFile(file.removeprefix("file://")).metadata for file in design.inputFiles()]
    groups = [found.row_group(i).num_rows for found in files for i in range(found.num_row_groups)]
    assert sum(groups) == 60 and max(groups) <= genotypes.TILES_IN_GROUP
