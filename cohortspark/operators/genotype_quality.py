"""Quality control of genotyped samples and variants before association."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.operators import genotypes as dosages
from cohortspark.session import materialize, ship_by_value

ship_by_value(dosages, sys.modules[__name__])


def sample_counts(genotypes: DataFrame, variants: DataFrame) -> DataFrame:
    """Per sample, how many genotypes of ``variants`` are called, and how many
    of those are heterozygous. Every sample gets a row.

    Which array elements belong to a variant goes to the tasks as one bit per
    element, 12 MB for a hundred million variants.
    """
    listed = variants.select("chrom", "array_index").toArrow()
    chroms, places = listed["chrom"].to_numpy(), listed["array_index"].to_numpy()
    bits = {chrom: np.packbits(np.bincount(places[chroms == chrom]) > 0) for chrom in set(chroms)}
    shared = genotypes.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chrom, rows in dosages.by_chromosome(batch):
                called = dosages.called_genotypes(dosages.dosage_matrix(rows["dosages"])[0])
                known = np.flatnonzero(np.unpackbits(shared.value.get(chrom, np.zeros(1, np.uint8))))
                called = called[:, known[known < called.shape[1]]]
                yield pa.RecordBatch.from_arrays([rows["sample_id"], pa.array((called >= 0).sum(axis=1)), pa.array((called == 1).sum(axis=1))],
                                                 ["sample_id", "n_called", "n_het"])

    return dosages.without_copies(genotypes).select("sample_id", "chrom", "dosages") \
        .mapInArrow(count, "sample_id string, n_called long, n_het long").groupBy("sample_id").agg(F.sum("n_called").alias("n_called"), F.sum("n_het").alias("n_het"))


def sample_quality(genotypes: DataFrame, variants: DataFrame, max_missing: float = 0.05, het_sd: float = 3.0) -> DataFrame:
    """Missingness and heterozygosity per sample over the autosomes.

    Returns sample_id, n_called, missing_rate, het_rate (null where nothing is
    called) and outlier: more missing than ``max_missing``, or a het_rate more
    than ``het_sd`` standard deviations away from the mean of all samples.
    """
    variants = variants.where(F.col("chrom").isin(*dosages.AUTOSOMES))
    total = variants.count()
    rated = materialize(sample_counts(genotypes, variants).select(
        "sample_id", "n_called", (1 - F.col("n_called") / F.lit(total)).alias("missing_rate"),
        F.when(F.col("n_called") > 0, F.col("n_het") / F.col("n_called")).alias("het_rate")), "sample_quality")
    mean, sd = rated.agg(F.avg("het_rate"), F.stddev_samp("het_rate")).first()
    far = F.abs(F.col("het_rate") - F.lit(mean)) > het_sd * F.lit(sd)
    return rated.withColumn("outlier", F.coalesce(F.col("missing_rate") > max_missing, F.lit(False)) | F.coalesce(far, F.lit(False)))


def hardy_weinberg_p(hom_ref: int, het: int, hom_alt: int) -> float:
    """Exact test of Hardy-Weinberg equilibrium.

    The total probability, given the allele counts, of all numbers of
    heterozygotes that are no more probable than the observed one.
    """
    rare = 2 * min(hom_ref, hom_alt) + het
    common = 2 * max(hom_ref, hom_alt) + het
    hets = np.arange(rare % 2, rare + 1, 2)
    # From each number of heterozygotes to the next, a homozygote of either kind goes.
    ratios = (rare - hets[:-1]) * (common - hets[:-1]) / ((hets[:-1] + 2.0) * (hets[:-1] + 1.0))
    logs = np.concatenate([[0.0], np.cumsum(np.log(ratios))])
    chances = np.exp(logs - logs.max())
    observed = chances[(het - hets[0]) // 2]
    return min(1.0, float(chances[chances <= observed * (1 + 1e-9)].sum() / chances.sum()))


@F.pandas_udf(T.DoubleType())
def _hardy_weinberg(hom_ref: pd.Series, het: pd.Series, hom_alt: pd.Series) -> pd.Series:
    return pd.Series([hardy_weinberg_p(*counts) for counts in zip(hom_ref, het, hom_alt)], dtype=float)


def variant_quality(genotypes: DataFrame, variants: DataFrame, samples: DataFrame, min_call_rate: float = 0.95,
                    min_hwe_p: float = 1e-6) -> DataFrame:
    """Call rate and Hardy-Weinberg equilibrium per variant among ``samples``.

    Returns variant_id, n_hom_ref, n_het, n_hom_alt, call_rate (null without
    samples), hwe_p (null where nothing is called, and on chromosome X, where
    men carry one copy) and keep.
    """
    total = samples.count()
    counted = dosages.counted_variants(genotypes.join(samples.select("sample_id"), "sample_id", "left_semi"), variants)
    called = F.col("n_hom_ref") + F.col("n_het") + F.col("n_hom_alt")
    return counted.select("variant_id", "n_hom_ref", "n_het", "n_hom_alt", F.when(F.lit(total) > 0, called / F.lit(total)).alias("call_rate"),
                          F.when((called > 0) & (F.col("chrom") != "X"), _hardy_weinberg("n_hom_ref", "n_het", "n_hom_alt")).alias("hwe_p")) \
        .withColumn("keep", F.coalesce((F.col("call_rate") >= min_call_rate) & (F.col("hwe_p").isNull() | (F.col("hwe_p") >= min_hwe_p)), F.lit(False)))
