"""Named queries around the association scans: quality control of samples and
variants, and the combination of several cohorts' results.

Every function takes ``(spark, root)``; optional keyword parameters follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import study
from cohortspark.operators import association, genotype_quality, meta_analysis
from cohortspark.plans.association import DESIGN_COLUMNS, GeneticData, scan_samples
from cohortspark.session import materialize


def sample_qc(spark: SparkSession, root: str, max_missing: float = 0.05, het_sd: float = 3.0) -> DataFrame:
    """Missingness and heterozygosity of every genotyped sample, outliers marked."""
    tables = GeneticData(spark, root).tables
    return genotype_quality.sample_quality(tables.genotypes, tables.variants, max_missing, het_sd)


def variant_qc(spark: SparkSession, root: str, min_call_rate: float = 0.95, min_hwe_p: float = 1e-6) -> DataFrame:
    """Call rate and Hardy-Weinberg equilibrium of every variant, among the
    samples that are no outliers."""
    tables = GeneticData(spark, root).tables
    return genotype_quality.variant_quality(tables.genotypes, tables.variants, sample_qc(spark, root).where("not outlier"), min_call_rate, min_hwe_p)


def cohort_results(spark: SparkSession, root: str, cohorts: int = 3, as_of_year: int = study.DEFAULT_AS_OF_YEAR,
                   min_maf: float = study.DEFAULT_MIN_MAF) -> DataFrame:
    """Linear scans of both phenotypes in every cohort: phenotype, cohort,
    variant_id, n, beta and se.

    People belong to cohorts by the number of their assessment centre; all
    cohorts and phenotypes go through one scan.
    """
    data = GeneticData(spark, root)
    t = data.tables
    cohort = t.linker.join(t.participants.where("assessment_centre is not null"), "eid") \
        .select("sample_id", F.pmod("assessment_centre", F.lit(cohorts)).alias("cohort"))
    both = [scan_samples(data, phenotype, as_of_year) for phenotype in study.ANALYSED_PHENOTYPES]
    samples = materialize(both[0].unionByName(both[1]).join(cohort, "sample_id").withColumn("series", F.concat_ws(":", "series", "cohort")).drop("cohort"), "cohorts")
    tiles, order = data.tiles_of(samples)
    found = association.linear_scan(tiles, association.design_blocks(samples, order, DESIGN_COLUMNS), min_maf)
    parts = F.split("series", ":")
    return t.variants.select("variant_id", "chrom", "array_index").join(found, ["chrom", "array_index"]).where("beta is not null") \
        .select(parts[0].alias("phenotype"), parts[1].cast("int").alias("cohort"), "variant_id", "n", "beta", "se")


def write_cohort_results(results: DataFrame, out: str) -> None:
    """Every cohort's own results as compressed text, a folder per phenotype and cohort."""
    results.write.mode("overwrite").partitionBy("phenotype", "cohort").option("sep", "\t").option("header", "true") \
        .option("nullValue", "NA").option("compression", "gzip").csv(out)


def cohort_meta_analysis(spark: SparkSession, root: str, cohorts: int = 3, as_of_year: int = study.DEFAULT_AS_OF_YEAR,
                         min_maf: float = study.DEFAULT_MIN_MAF, out: str | None = None) -> DataFrame:
    """Per phenotype and variant, the combined effect in all cohorts with a test
    of heterogeneity. With ``out``, each cohort's own results are also written
    there as text."""
    results = materialize(cohort_results(spark, root, cohorts, as_of_year, min_maf), "cohort_results")
    if out:
        write_cohort_results(results, out)
    return meta_analysis.combined(results, ["phenotype", "variant_id"], "cohort")
