"""Association scans on the tables against per-variant fits computed
directly with NumPy from the raw dosage arrays."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from cohortspark.plans import analysis, association, quality
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def dosage_table(folder: str) -> dict[tuple[str, str], list]:
    geno = pd.read_parquet(os.path.join(folder, "genotypes.parquet"))
    return {(r.sample_id, r.chrom): r.dosages for r in geno.itertuples(index=False)}


def direct_inputs(spark, folder, trait_query):
    design = association.design_matrix(spark, folder).toPandas().set_index("sample_id")
    trait = trait_query(spark, folder).toPandas().dropna().drop_duplicates("iid").set_index("iid")["severe"]
    design = design.join(trait.rename("y"), how="inner")
    variants = pd.read_parquet(os.path.join(folder, "variants.parquet"))
    return design, variants, dosage_table(folder)


def variant_arrays(design, dosages, chrom, index):
    g = np.array([np.nan if (d := dosages.get((s, chrom))) is None or index >= len(d) or d[index] is None
                  else float(d[index]) for s in design.index])
    keep = ~np.isnan(g)
    covariates = design.drop(columns=["y"]).to_numpy(dtype=float)
    x = np.column_stack([covariates[keep, :1], g[keep], covariates[keep, 1:]])
    return x, design["y"].to_numpy(dtype=float)[keep], g[keep]


def newton(x, y):
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ beta)))
        info = x.T @ (x * (p * (1 - p))[:, None])
        step = np.linalg.solve(info, x.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-(x @ beta)))
    return beta, np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))


def test_logistic_scan_matches_direct_fits(spark, folder):
    design, variants, dosages = direct_inputs(spark, folder, analysis.phenotype_file)
    got = {r.variant_id: r for r in association.logistic_scan(spark, folder).collect()}
    checked = 0
    for v in variants.itertuples(index=False):
        x, y, g = variant_arrays(design, dosages, v.chrom, v.array_index)
        af = g.sum() / (2 * len(g)) if len(g) else float("nan")
        if not len(g) or min(af, 1 - af) < 0.01:
            assert v.variant_id not in got
            continue
        row = got[v.variant_id]
        assert row.n == len(g)
        if row.status != "ok":
            continue
        beta, cov = newton(x, y)
        assert abs(row.beta - beta[1]) < 1e-5 * max(1.0, abs(beta[1]))
        assert abs(row.se - math.sqrt(cov[1, 1])) < 1e-5 * max(1.0, math.sqrt(cov[1, 1]))
        checked += 1
    assert checked > 0


def test_linear_scan_matches_least_squares(spark, folder):
    design, variants, dosages = direct_inputs(spark, folder, analysis.mod_severe_phenotype_file)
    got = {r.variant_id: r for r in association.linear_scan(spark, folder).collect()}
    for v in variants.itertuples(index=False):
        if v.variant_id not in got or got[v.variant_id].beta is None:
            continue
        x, y, _ = variant_arrays(design, dosages, v.chrom, v.array_index)
        coef, rss, *_ = np.linalg.lstsq(x, y, rcond=None)
        dof = len(y) - x.shape[1]
        se = math.sqrt(float(np.sum((y - x @ coef) ** 2)) / dof * np.linalg.inv(x.T @ x)[1, 1])
        row = got[v.variant_id]
        assert abs(row.beta - coef[1]) < 1e-8 and abs(row.se - se) < 1e-8 and row.n == len(y)


def test_trial_scan_equals_genome_wide_rows(spark, folder):
    trial = sorted(association.chromosome_trial_scan(spark, folder, "1").collect())
    full = sorted(r for r in association.logistic_scan(spark, folder).collect() if r.chrom == "1")
    assert len(trial) == len(full) > 0
    for a, b in zip(trial, full):
        assert a.variant_id == b.variant_id and a.status == b.status and a.n == b.n
        if a.status == "ok":
            assert abs(a.beta - b.beta) < 1e-9 and abs(a.p - b.p) < 1e-9


def test_code_match_against_brute_force(spark, folder):
    rx = pd.read_parquet(os.path.join(folder, "prescriptions.parquet"))
    names = rx[rx.drug_name.notna() & (rx.drug_name != "")].copy()
    masked = {r.drug_name: r.masked for r in quality.dose_masking(spark, folder).collect()}
    stems = {r.masked: r.stem for r in quality.drug_stem(spark, folder).collect()}
    names["stem"] = names.drug_name.map(lambda n: stems[masked[n]])
    names["bnf"] = names.bnf_code.where(names.bnf_code.notna() & (names.bnf_code != ""), "-")
    codes = set(names.loc[names.stem == "Methotrexate", "bnf"]) - {"-"}
    hits = names[names.bnf.isin(codes) & names.drug_name.str.contains("Methotrexate", regex=False)]
    distinct = hits.assign(read_2=hits.read_2.where(hits.read_2.notna() & (hits.read_2 != ""), "-"),
                           dmd=hits.dmd_code.where(hits.dmd_code.notna() & (hits.dmd_code != ""), "-"))
    distinct = distinct[["eid", "issue_date", "drug_name", "read_2", "bnf", "dmd"]].drop_duplicates()
    expected = distinct.groupby("eid").size()
    got = {r.eid: r.n for r in quality.gp_code_match_repeat(spark, folder).collect()}
    assert got == expected.to_dict()
    repeat = {r.eid: r.n for r in quality.gp_code_match_repeat(spark, folder, repeat=True).collect()}
    assert repeat == {e: n for e, n in expected.items() if n >= 2}


def test_extract_disagreement_against_brute_force(spark):
    folder = os.path.join(data_root(), "odd")
    rx = pd.read_parquet(os.path.join(folder, "prescriptions.parquet"))
    expected = set()
    for r in rx.itertuples(index=False):
        review = {
            "issue_date": r.issue_date,
            "read_2": "-" if r.read_2 in (None, "") else r.read_2,
            "bnf_code": {"8020200": "08020200", "8020100": "08020100"}.get(
                "-" if r.bnf_code in (None, "") else r.bnf_code, "-" if r.bnf_code in (None, "") else r.bnf_code),
            "dmd_code": "-" if r.dmd_code in (None, "") else r.dmd_code,
            "drug_name": "[missing]" if r.drug_name in (None, "") else r.drug_name,
        }
        for column, value in review.items():
            raw = getattr(r, column)
            raw = None if raw is None or (isinstance(raw, float) and math.isnan(raw)) else raw
            if raw != value:
                expected.add((r.eid, column, raw, value))
    got = {(r.eid, r.column_name, r.left_value, r.right_value)
           for r in quality.extract_disagreement(spark, folder).collect()}
    assert got == expected
