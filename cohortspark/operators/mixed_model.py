"""Relatedness-adjusting mixed model over the variant-major genotype store.

The infinitesimal model ``y = C b + g + e`` with ``g ~ N(0, s_g K)``,
``K = Z Z' / M`` built from ``M`` standardised model variants ``Z``, and
``e ~ N(0, s_e I)``. The ``N x N`` relationship matrix is never formed: every
product ``K U`` is one distributed pass over the variant rows, each row adding
``z_j (z_j' U) / M`` to a partial sum that is tree-reduced across partitions.
Variance components come from moment equations (Haseman-Elston style, with
randomised trace estimates); ``V^-1 y`` from conjugate gradients, one pass per
iteration; leave-one-chromosome-out (LOCO) predictions from the per-variant
effects ``s_g / M * z_j' V^-1 y``, summed per chromosome in one more pass.

The association test regresses each variant's covariate-adjusted dosage on
the phenotype minus the LOCO prediction of its chromosome, so relatedness and
polygenic background captured by other chromosomes are removed without
refitting per chromosome.
"""

from __future__ import annotations

import math
import sys
from itertools import batched

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortspark.functions.stats import normal_two_sided_p
from cohortspark.session import ship_by_value

ship_by_value(sys.modules[__name__])

MODEL_ROW_SCHEMA = T.StructType([
    T.StructField("variant_id", T.StringType()), T.StructField("chrom", T.StringType()),
    T.StructField("z", T.ArrayType(T.DoubleType())),
])


def collect_design(design: DataFrame, trait: DataFrame, order: DataFrame) -> dict[str, np.ndarray]:
    """The design of the analysed samples as NumPy arrays for broadcasting.

    ``trait`` is ``(sample_id, y, ...)``; every trait column is returned under
    ``traits`` and the first also as ``y``. Rows are sorted by ``sample_idx`` so the
    model can gather each variant's dosages with one index array. The design
    grows with samples, not variants.
    """
    rows = design.join(trait, "sample_id").join(order, "sample_id").persist(StorageLevel.MEMORY_AND_DISK)
    cols = [c for c in design.columns if c not in ("sample_id", "intercept")]
    trait = trait.select("sample_id", *[c for c in trait.columns if c != "sample_id" and c not in cols])
    pdf = rows.orderBy("sample_idx").toPandas()
    rows.unpersist()
    covariates = pdf[cols].to_numpy(dtype=float)
    # Centre and scale continuous covariates: the dosage coefficient and its
    # standard error are unchanged (an intercept is present), and the Newton
    # steps are better conditioned.
    continuous = [i for i, c in enumerate(cols) if c != "sex_1"]
    for i in continuous:
        sd = covariates[:, i].std()
        covariates[:, i] = (covariates[:, i] - covariates[:, i].mean()) / (sd if sd > 0 else 1.0)
    trait_cols = [c for c in trait.columns if c != "sample_id"]
    traits = {c: pdf[c].to_numpy(dtype=float) for c in trait_cols}
    return {"idx": pdf["sample_idx"].to_numpy(dtype=np.int64), "y": traits[trait_cols[0]], "traits": traits,
            "covariates": covariates}


def covariate_projector(covariates: np.ndarray):
    """Function removing the span of the covariates (with intercept) from vectors."""
    c = np.column_stack([np.ones(covariates.shape[0]), covariates])
    q, _ = np.linalg.qr(c)

    def project(v: np.ndarray) -> np.ndarray:
        return v - q @ (q.T @ v)

    return project, c.shape[1]


def impute_standardise(dosages, idx: np.ndarray) -> np.ndarray | None:
    """Dosages of the analysed samples, missing values set to the mean,
    centred and scaled to unit variance; ``None`` for a constant variant."""
    g = np.asarray(dosages, dtype=float)[idx]
    called = ~np.isnan(g)
    if not called.any():
        return None
    mean = g[called].mean()
    g = np.where(called, g, mean) - mean
    sd = g.std()
    return g / sd if sd > 0 else None


def model_rows(store: DataFrame, design: dict) -> DataFrame:
    """Standardised, covariate-projected model-variant vectors ``z``, persisted
    because every iteration of the fit reads them."""
    shared = store.sparkSession.sparkContext.broadcast(design)

    def build(batches):
        d = shared.value
        project, _ = covariate_projector(d["covariates"])
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                if row.dosages is None:
                    continue
                z = impute_standardise(row.dosages, d["idx"])
                if z is not None:
                    out.append({"variant_id": row.variant_id, "chrom": row.chrom, "z": project(z)})
            yield pd.DataFrame(out, columns=["variant_id", "chrom", "z"])

    return (store.select("variant_id", "chrom", "dosages").mapInPandas(build, MODEL_ROW_SCHEMA)
            .persist(StorageLevel.MEMORY_AND_DISK))


def kernel_products(rows: DataFrame, u: np.ndarray, n_variants: int, by_chrom: bool = False):
    """``K U`` for the columns of ``u`` (``N x P``), as one pass over the model
    rows; with ``by_chrom`` the sums are kept per chromosome. Also returns
    ``tr(K)``."""
    shared = rows.sparkSession.sparkContext.broadcast(u)

    def partial(it):
        v = shared.value
        acc: dict[str, np.ndarray] = {}
        trace = 0.0
        # Few rows at a time: one matrix product each, in about 32 MB.
        for lot in batched(it, max(1, (4 << 20) // len(v))):
            keys = [row.chrom if by_chrom else "" for row in lot]
            z = np.array([row.z for row in lot])
            for key in set(keys):
                own = z[[k == key for k in keys]]
                acc[key] = acc.get(key, 0.0) + own.T @ (own @ v)
            trace += float(np.sum(z * z))
        yield acc, trace

    def merge(a, b):
        out = dict(a[0])
        for k, v in b[0].items():
            out[k] = out.get(k, 0.0) + v
        return out, a[1] + b[1]

    sums, trace = rows.rdd.mapPartitions(partial).treeReduce(merge)
    shared.destroy()
    scaled = {k: np.asarray(v) / n_variants for k, v in sums.items()}
    return (scaled if by_chrom else scaled.get("", np.zeros_like(u))), trace / n_variants


def fit_null_model(rows: DataFrame, y: np.ndarray, covariates: np.ndarray, probes: int = 20, seed: int = 1,
                   tol: float = 1e-8) -> dict:
    """Variance components, ``V^-1 y`` and per-chromosome genetic predictions.

    Raises an error where the conjugate gradients don't converge within as
    many steps as there are samples, which suffice in exact arithmetic.
    """
    project, q = covariate_projector(covariates)
    yr = project(np.asarray(y, dtype=float))
    n = yr.shape[0]
    m = rows.count()
    if m == 0:
        raise ValueError("no model variants")
    rng = np.random.default_rng(seed)
    u = project(rng.choice([-1.0, 1.0], size=(n, probes)))
    ku, trace_k = kernel_products(rows, np.column_stack([yr, u]), m)
    yky = float(yr @ ku[:, 0])
    # Projected probes keep E[u' K^2 u] = tr(K^2), because K already lies in
    # the space orthogonal to the covariates.
    trace_k2 = float(np.mean(np.sum(ku[:, 1:] ** 2, axis=0)))
    yy = float(yr @ yr)
    moments = np.array([[trace_k2, trace_k], [trace_k, n - q]])
    sigma_g, sigma_e = np.linalg.solve(moments, np.array([yky, yy]))
    total = yy / (n - q)
    # Keep the components inside the parameter space: heritability in [0, 0.99].
    sigma_g = min(max(float(sigma_g), 0.0), 0.99 * total)
    sigma_e = max(total - sigma_g, 0.01 * total)

    # Conjugate gradients for V alpha = yr, V = sigma_g K + sigma_e I.
    alpha = yr / (sigma_g + sigma_e)
    residual = yr - (sigma_g * kernel_products(rows, alpha[:, None], m)[0][:, 0] + sigma_e * alpha)
    direction = residual.copy()
    rs = float(residual @ residual)
    iterations = 0
    norm_y = float(yr @ yr)
    while rs > tol * tol * norm_y:
        if iterations >= n:
            raise RuntimeError(f"the mixed model has not converged after {iterations} steps")
        vd = sigma_g * kernel_products(rows, direction[:, None], m)[0][:, 0] + sigma_e * direction
        step = rs / float(direction @ vd)
        alpha = alpha + step * direction
        residual = residual - step * vd
        rs_new = float(residual @ residual)
        direction = residual + (rs_new / rs) * direction
        rs = rs_new
        iterations += 1
    per_chrom, _ = kernel_products(rows, alpha[:, None], m, by_chrom=True)
    predictions = {c: sigma_g * v[:, 0] for c, v in per_chrom.items()}
    return {"y": yr, "sigma_g": float(sigma_g), "sigma_e": float(sigma_e), "n_variants": int(m),
            "iterations": iterations, "predictions": predictions, "covariates": covariates}


def loco_residual(model: dict, chrom: str) -> np.ndarray:
    """Phenotype minus the genetic prediction from every other chromosome."""
    total = sum(model["predictions"].values(), np.zeros_like(model["y"]))
    return model["y"] - (total - model["predictions"].get(chrom, 0.0))


LMM_SCHEMA = T.StructType([
    T.StructField("variant_id", T.StringType()), T.StructField("chrom", T.StringType()),
    T.StructField("pos", T.LongType()), T.StructField("alt", T.StringType()), T.StructField("n", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in ("beta", "se", "chi2", "p")],
])


def lmm_scan(store: DataFrame, design: dict, model: dict, min_maf: float) -> DataFrame:
    """Per-variant test of the covariate-adjusted dosage against the LOCO
    residual of its chromosome; variants below ``min_maf`` give no row."""
    chroms = sorted(model["predictions"]) or [""]
    residuals = {c: loco_residual(model, c) for c in set(chroms)}
    residuals[None] = model["y"] - sum(model["predictions"].values(), np.zeros_like(model["y"]))
    shared = store.sparkSession.sparkContext.broadcast({"residuals": residuals, "idx": design["idx"],
                                                        "covariates": design["covariates"]})

    def scan(batches):
        d = shared.value
        project, q = covariate_projector(d["covariates"])
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                if row.dosages is None:
                    continue
                g = np.asarray(row.dosages, dtype=float)[d["idx"]]
                called = ~np.isnan(g)
                n = int(called.sum())
                if n == 0:
                    continue
                af = g[called].sum() / (2.0 * n)
                if min(af, 1.0 - af) < min_maf:
                    continue
                x = project(np.where(called, g, g[called].mean()))
                xx = float(x @ x)
                r = d["residuals"].get(row.chrom, d["residuals"][None])
                record = {"variant_id": row.variant_id, "chrom": row.chrom, "pos": row.pos, "alt": row.alt, "n": n}
                dof = len(r) - q - 1
                if xx > 1e-12 and dof > 0:
                    beta = float(x @ r) / xx
                    s2 = float(np.sum((r - beta * x) ** 2)) / dof
                    se = math.sqrt(s2 / xx)
                    chi2 = (beta / se) ** 2
                    record.update(beta=beta, se=se, chi2=chi2,
                                  p=float(normal_two_sided_p(np.array([math.sqrt(chi2)]))[0]))
                out.append(record)
            yield pd.DataFrame(out, columns=LMM_SCHEMA.fieldNames())

    return store.select("variant_id", "chrom", "pos", "alt", "dosages").mapInPandas(scan, LMM_SCHEMA)
