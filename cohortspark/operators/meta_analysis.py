"""Fixed-effect combination of association results from several cohorts."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.functions import stats
from cohortspark.session import ship_by_value

ship_by_value(stats, sys.modules[__name__])


@F.pandas_udf(T.DoubleType())
def _normal_p(z: pd.Series) -> pd.Series:
    return pd.Series(stats.normal_two_sided_p(z.to_numpy(dtype=float)))


@F.pandas_udf(T.DoubleType())
def _heterogeneity_p(q: pd.Series, cohorts: pd.Series) -> pd.Series:
    return pd.Series([None if math.isnan(x) else stats.chi_square_upper_p(x, int(n) - 1) for x, n in zip(q, cohorts)], dtype=float)


def combined(results: DataFrame, keys: Sequence[str], cohort: str) -> DataFrame:
    """Combine ``beta`` and ``se`` of the cohorts that have a row for a key.

    Effects are weighted by the inverse of their variance. Returns the keys,
    n_cohorts, beta, se, p, and q with its p-value q_p: whether the cohorts
    differ by more than chance. Both are null for a single cohort. Cohorts are
    added up in the order of their names, so the order of rows has no say.
    """
    known = results.where("beta is not null and se > 0").groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(cohort, "beta", "se"))).alias("found"))
    total = lambda value: F.aggregate(F.transform("found", value), F.lit(0.0), lambda all_, part: all_ + part)
    weight = lambda one: 1 / (one["se"] * one["se"])
    pooled = known.withColumn("w", total(weight)).withColumn("beta", total(lambda one: weight(one) * one["beta"]) / F.col("w"))
    q = F.when(F.size("found") > 1, total(lambda one: weight(one) * (one["beta"] - F.col("beta")) * (one["beta"] - F.col("beta"))))
    return pooled.select(*keys, F.size("found").alias("n_cohorts"), "beta", F.sqrt(1 / F.col("w")).alias("se"), q.alias("q")) \
        .select(*keys, "n_cohorts", "beta", "se", _normal_p(F.col("beta") / F.col("se")).alias("p"), "q",
                F.when(F.col("q").isNotNull(), _heterogeneity_p("q", "n_cohorts")).alias("q_p"))
