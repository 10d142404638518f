"""Results of other cohorts on the variant panel of this one.

Cohorts differ in which allele an effect belongs to and in the strand they read
alleles from. Effects are matched by position and alleles, never by name.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_SCHEMA = "name string, chrom string, pos long, effect_allele string, other_allele string, beta double, se double, cohort string"


def other_strand(allele: str | Column) -> Column:
    """The allele as read from the opposite strand."""
    return F.translate(allele, "ATCG", "TAGC")


def write_results(results: DataFrame, path: str) -> None:
    """Results as compressed tab-separated text, a folder per cohort."""
    results.write.mode("errorifexists").partitionBy("cohort").option("sep", "\t").option("header", "true") \
        .option("nullValue", "NA").option("compression", "gzip").csv(path)


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Result files of all cohorts that lie in folders ``cohort=<name>`` under ``path``."""
    return spark.read.schema(RESULT_SCHEMA).option("sep", "\t").option("header", "true").option("nullValue", "NA") \
        .option("enforceSchema", "false").csv(path)


def harmonised(results: DataFrame, variants: DataFrame) -> DataFrame:
    """Every row of ``results`` with the panel variant it is about.

    A row fits a variant at its position that has its two alleles, in either
    order, on either strand. Returns cohort, name, status, variant_id, beta (per
    copy of the variant's alternative allele) and se. status is ``matched``;
    ``ambiguous`` where the two alleles are each other's opposite, so that the
    strand can't be told, or where several variants fit; else ``unknown``. Only
    matched rows have variant_id and beta. Rows without position or alleles are
    unknown; repeated rows stay repeated.
    """
    # A position has few variants.
    panel = variants.groupBy("chrom", "pos").agg(F.collect_list(F.struct("variant_id", "ref", "alt")).alias("panel"))
    effect, other = F.col("effect_allele"), F.col("other_allele")

    def fits(variant: Column) -> Column:
        pair = lambda one, two: (variant["ref"] == one) & (variant["alt"] == two)
        return pair(effect, other) | pair(other, effect) | pair(other_strand(effect), other_strand(other)) | pair(other_strand(other), other_strand(effect))

    found = results.join(panel, ["chrom", "pos"], "left").withColumn("panel", F.coalesce(F.filter("panel", fits), F.array()))
    status = F.when((other_strand(effect) == other) | (F.size("panel") > 1), "ambiguous").when(F.size("panel") == 1, "matched").otherwise("unknown")
    variant = F.when(F.col("status") == "matched", F.get("panel", F.lit(0)))
    same = (variant["alt"] == effect) | (variant["alt"] == other_strand(effect))
    return found.withColumn("status", status).select("cohort", "name", "status", variant["variant_id"].alias("variant_id"),
                                                     F.when(same, F.col("beta")).when(~same, -F.col("beta")).alias("beta"), "se")


def harmonise_files(spark: SparkSession, path: str, variants: DataFrame, out: str) -> DataFrame:
    """Harmonise the result files under ``path``.

    Writes all rows to ``out``, a new folder with one subfolder per status, so
    that a meta-analysis reads ``status=matched`` and the others are set aside
    for review. Returns what was written.
    """
    harmonised(read_results(spark, path), variants).write.mode("errorifexists").partitionBy("status").parquet(out)
    return spark.read.schema("cohort string, name string, variant_id string, beta double, se double, status string").parquet(out) \
        .select("cohort", "name", "status", "variant_id", "beta", "se")
