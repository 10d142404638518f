"""Calibration of association statistics against linkage-disequilibrium scores.

A variant's LD score says how much of its neighbourhood it speaks for. Where
a trait has many small causes, chi-square statistics rise with the LD score;
inflation by population structure does not. The intercept of the regression
of one on the other measures that inflation, and dividing by it removes it.
The scores come from a reference panel, matched by chromosome and position.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.functions import stats
from cohortspark.session import ship_by_value

ship_by_value(stats, sys.modules[__name__])

# Median of the chi-square distribution with one degree of freedom.
CHI2_MEDIAN = 0.454936


def with_ld_scores(results: DataFrame, scores: DataFrame) -> DataFrame:
    """``results`` with the ``ld_score`` of their position, null without one.
    Variants that share a position share its score."""
    return results.join(scores.select("chrom", "pos", "ld_score").dropDuplicates(["chrom", "pos"]), ["chrom", "pos"], "left")


def ld_regression(scored: DataFrame, *by: str) -> DataFrame:
    """Per group: variants with both values, mean ``chi2``, genomic-control
    lambda, and the weighted least-squares line of ``chi2`` on ``ld_score``
    (weights ``1 / max(ld_score, 1)``). Intercept and slope are null with
    fewer than two distinct scores."""
    weight, score, chi2 = F.lit(1.0) / F.greatest("ld_score", F.lit(1.0)), F.col("ld_score"), F.col("chi2")
    sums = scored.where("chi2 is not null and ld_score is not null").groupBy(*by).agg(
        F.count("*").alias("n_variants"), F.avg("chi2").alias("mean_chi2"),
        (F.percentile_approx("chi2", 0.5, 100000) / F.lit(CHI2_MEDIAN)).alias("lambda_gc"),
        (F.min("ld_score") < F.max("ld_score")).alias("varied"), F.sum(weight).alias("w"),
        F.sum(weight * score).alias("x"), F.sum(weight * score * score).alias("xx"),
        F.sum(weight * chi2).alias("y"), F.sum(weight * score * chi2).alias("xy"))
    slope = F.when(F.col("varied"), F.expr("(w * xy - x * y) / (w * xx - x * x)"))
    return sums.withColumn("slope", slope).select(*by, "n_variants", "mean_chi2", "lambda_gc",
                                                  F.expr("(y - slope * x) / w").alias("intercept"), "slope")


@F.pandas_udf(T.DoubleType())
def chi2_p(chi2: pd.Series) -> pd.Series:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return pd.Series(stats.normal_two_sided_p(np.sqrt(chi2.to_numpy(dtype=float))))


def calibrated(results: DataFrame, scores: DataFrame, group: str) -> DataFrame:
    """Results with ``ld_score``, the ``intercept`` of their group, ``chi2``
    divided by it and its p-value; both are null unless the intercept is
    positive. ``results`` is read twice and should be a written table."""
    scored = with_ld_scores(results, scores)
    # One row per group, that is, per analysed trait.
    intercepts = F.broadcast(ld_regression(scored, group).select(group, "intercept"))
    fixed = F.when(F.col("intercept") > 0, F.col("chi2") / F.col("intercept"))
    return scored.join(intercepts, group, "left").withColumn("chi2_calibrated", fixed) \
        .withColumn("p_calibrated", F.when(F.col("chi2_calibrated").isNotNull(), chi2_p("chi2_calibrated")))
