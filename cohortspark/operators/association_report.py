"""Report of association results: expected significance, inflation and loci."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.session import materialize

# Median of the chi-square distribution with one degree of freedom.
MEDIAN_CHI_SQUARE = 0.454936


def ranked(results: DataFrame) -> DataFrame:
    """``results`` with rank (1 for the largest chisq of a phenotype, ties by
    variant_id) and total, the phenotype's number of rows.

    A distributed sort gives every part a range of ranks, so no task sees all
    variants of a phenotype.
    """
    order = [F.desc("chisq"), F.asc("variant_id")]
    parts = materialize(results.repartitionByRange("phenotype", *order).withColumn("part", F.spark_partition_id()), "ranked")
    # One row per part and phenotype.
    counts = parts.groupBy("phenotype", "part").agg(F.count("*").alias("n"))
    phenotype = Window.partitionBy("phenotype")
    before = F.sum("n").over(phenotype.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("phenotype", "part", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(phenotype).alias("total"))
    return parts.join(F.broadcast(counts), ["phenotype", "part"]) \
        .withColumn("rank", F.col("before") + F.row_number().over(Window.partitionBy("phenotype", "part").orderBy(*order))).drop("part", "before")


def association_report(results: DataFrame, max_p: float = 5e-8, max_gap: int = 500_000) -> DataFrame:
    """Expected p-values, inflation and significant loci per phenotype.

    ``results`` has phenotype, variant_id, chrom, pos, chisq and p; rows without
    chisq are left out. Adds p_expected = rank / (rows + 1), lambda (median
    chisq over that expected without any effect) and lead. Variants with p below
    ``max_p`` are hits. Hits of a chromosome that lie at most ``max_gap`` apart,
    or are joined by a chain of such hits, are one locus; lead is the variant_id
    of its most significant hit, null for other variants.
    """
    rows = materialize(ranked(results.select("phenotype", "variant_id", "chrom", "pos", "chisq", "p").where("chisq is not null")), "report")
    middle = F.abs(2 * F.col("rank") - F.col("total") - 1) <= 1
    inflation = rows.where(middle).groupBy("phenotype").agg((F.avg("chisq") / MEDIAN_CHI_SQUARE).alias("lambda"))
    along = Window.partitionBy("phenotype", "chrom").orderBy("pos", "rank")
    starts = F.coalesce((F.col("pos") - F.lag("pos").over(along) > max_gap).cast("int"), F.lit(0))
    # Hits are few among the variants.
    hits = rows.where(F.col("p") < max_p).withColumn("starts", starts).withColumn("locus", F.sum("starts").over(along.rowsBetween(Window.unboundedPreceding, 0))) \
        .select("phenotype", "variant_id", F.min_by("variant_id", "rank").over(Window.partitionBy("phenotype", "chrom", "locus")).alias("lead"))
    return rows.join(F.broadcast(inflation), "phenotype").join(hits, ["phenotype", "variant_id"], "left") \
        .select("phenotype", "variant_id", "chrom", "pos", "chisq", "p", (F.col("rank") / (F.col("total") + 1)).alias("p_expected"), "lambda", "lead")
