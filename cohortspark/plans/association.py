"""Named genetic queries: genotype store, allele frequencies, sample
alignment, design matrix and per-variant association scans.

Every function takes ``(spark, root)``; optional keyword parameters follow.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import study
from cohortspark.operators import association, genotypes
from cohortspark.plans.analysis import AnalysisData
from cohortspark.session import materialize
from cohortspark.sources import writers
from cohortspark.sources.tables import PC_COLUMNS

COVARIATE_COLUMNS = ("sex", "age", *PC_COLUMNS)
DESIGN_COLUMNS = ("sex_1", "age", *PC_COLUMNS)


class GeneticData(AnalysisData):
    """Analysis tables plus the genotypes of one table folder.

    ``store`` names a folder that ``write_genotype_store`` made; without one,
    tiles are built and written for the session that asks for them.
    """

    def __init__(self, spark: SparkSession, root: str, store: str | None = None):
        super().__init__(spark, root)
        self.stored = store
        self.rows_by_reasons: dict[tuple[str, ...], DataFrame] = {}

    def analysis_rows(self, reasons: Sequence[str] = study.DEFAULT_EXCLUSIONS) -> DataFrame:
        """Severity rows after exclusions, written once: phenotypes and covariates both need them."""
        key = tuple(reasons)
        if key not in self.rows_by_reasons:
            self.rows_by_reasons[key] = materialize(super().analysis_rows(reasons), "analysis_rows")
        return self.rows_by_reasons[key]

    @cached_property
    def order(self) -> DataFrame:
        """Samples as the tiles number them, over all chromosomes."""
        return self.spark.read.parquet(os.path.join(self.stored, "samples")) if self.stored else \
            materialize(genotypes.sample_order(self.tables.genotypes), "samples")

    def tiles(self, chroms: Sequence[str] | None = None, order: DataFrame | None = None) -> DataFrame:
        """Tiles of the samples of ``order``, by default of all."""
        wanted = (lambda df: df.where(F.col("chrom").isin(list(chroms)))) if chroms else (lambda df: df)
        if self.stored:
            return wanted(self.spark.read.schema("first int, block int, n_samples int, dosages array<float>, chrom string")
                          .parquet(os.path.join(self.stored, "variants")))
        return materialize(genotypes.dosage_tiles(wanted(self.tables.genotypes), order or self.order), "tiles", genotypes.TILES_IN_GROUP)

    def tiles_of(self, samples: DataFrame, chroms: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
        """Tiles for an analysis of ``samples`` and the order that they follow.

        Without a store they hold these samples only, as most genotyped people
        may have no part in an analysis. ``samples`` should be a written table.
        """
        order = self.order if self.stored else materialize(genotypes.sample_order(samples), "samples")
        return self.tiles(chroms, order), order

    def counts(self) -> DataFrame:
        """Every variant with its counts, straight from the genotypes."""
        return genotypes.counted_variants(self.tables.genotypes, self.tables.variants)

    def samples(self, phenotype: str = "severe", as_of_year: int = study.DEFAULT_AS_OF_YEAR) -> DataFrame:
        """Analysed samples with trait and covariates, one small row each."""
        return association.analysed_samples(self.tables.genotypes, self.phenotype(phenotype),
                                            self.covariates(as_of_year), COVARIATE_COLUMNS)


def genotype_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Per variant: samples called, samples missing and the dosage sum."""
    return GeneticData(spark, root).counts().select("variant_id", "chrom", "pos", "ref", "alt", "n_called", "n_missing", "dosage_sum")


def write_genotype_store(spark: SparkSession, root: str, out: str) -> None:
    """Write every variant's dosage vector, in tiles partitioned by chromosome,
    and the sample order that the vectors follow, under ``out``."""
    data = GeneticData(spark, root)
    writers.write_partitioned_parquet(genotypes.dosage_tiles(data.tables.genotypes, data.order), os.path.join(out, "variants"), "chrom",
                                      rows_in_group=genotypes.TILES_IN_GROUP)
    data.order.write.mode("overwrite").parquet(os.path.join(out, "samples"))


def allele_frequency_filter(spark: SparkSession, root: str, min_maf: float = study.DEFAULT_MIN_MAF) -> DataFrame:
    """Allele and minor allele frequency per variant, and whether it passes ``min_maf``."""
    return association.allele_frequencies(GeneticData(spark, root).counts(), min_maf)


def model_snp_selection(spark: SparkSession, root: str, min_maf: float = study.DEFAULT_MIN_MAF) -> DataFrame:
    """Directly genotyped variants passing the frequency filter: the inputs of
    the relatedness model."""
    counted = GeneticData(spark, root).counts().where("genotyped")
    return association.allele_frequencies(counted, min_maf, "pos").where("keep").select("variant_id", "chrom", "pos")


def sample_alignment(spark: SparkSession, root: str, as_of_year: int = study.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Genotyped samples with a trait and complete covariates."""
    return GeneticData(spark, root).samples("severe", as_of_year).select("sample_id", "severe", "sex", "age")


def design_matrix(spark: SparkSession, root: str, as_of_year: int = study.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Covariate design of the analysed samples: intercept, sex indicator, age, PCs."""
    return association.design_matrix(GeneticData(spark, root).samples("severe", as_of_year), PC_COLUMNS)


def scan_samples(data: GeneticData, phenotype: str, as_of_year: int) -> DataFrame:
    """Analysed samples of one phenotype as the scans take them."""
    samples = materialize(data.samples(phenotype, as_of_year), "samples")
    return association.design_matrix(samples, PC_COLUMNS).drop("intercept").join(
        samples.select("sample_id", F.lit(phenotype).alias("series"), F.col("severe").cast("double").alias("y")), "sample_id")


def _scan(data: GeneticData, phenotype: str, kind: Callable, as_of_year: int, min_maf: float, chroms: Sequence[str] | None = None) -> DataFrame:
    samples = materialize(scan_samples(data, phenotype, as_of_year), "analysed")
    tiles, order = data.tiles_of(samples, chroms)
    design = association.design_blocks(samples, order, DESIGN_COLUMNS)
    variants = data.tables.variants.select("variant_id", "chrom", "pos", "alt", "array_index")
    found = kind(tiles, design, min_maf)
    return variants.join(found, ["chrom", "array_index"]).select("variant_id", "chrom", "pos", "alt", *[c for c in found.columns if c not in ("series", "chrom", "array_index")])


def logistic_scan(spark: SparkSession, root: str, as_of_year: int = study.DEFAULT_AS_OF_YEAR,
                  min_maf: float = study.DEFAULT_MIN_MAF, store: str | None = None) -> DataFrame:
    """Logistic regression of severe AD (d4) on each variant's dosage with covariates."""
    return _scan(GeneticData(spark, root, store), "severe", association.logistic_scan, as_of_year, min_maf)


def chromosome_trial_scan(spark: SparkSession, root: str, chrom: str = "1", as_of_year: int = study.DEFAULT_AS_OF_YEAR,
                          min_maf: float = study.DEFAULT_MIN_MAF, store: str | None = None) -> DataFrame:
    """The logistic scan of one chromosome only; the chromosome filter reaches
    the genotype scan, so other chromosomes are never read."""
    return _scan(GeneticData(spark, root, store), "severe", association.logistic_scan, as_of_year, min_maf, [chrom])


def linear_scan(spark: SparkSession, root: str, as_of_year: int = study.DEFAULT_AS_OF_YEAR,
                min_maf: float = study.DEFAULT_MIN_MAF, store: str | None = None) -> DataFrame:
    """Least-squares regression of moderate-to-severe AD (d9) on each variant's dosage."""
    return _scan(GeneticData(spark, root, store), "mod_severe", association.linear_scan, as_of_year, min_maf)


def write_scan_by_chromosome(spark: SparkSession, root: str, out: str, chroms: Sequence[str],
                             as_of_year: int = study.DEFAULT_AS_OF_YEAR,
                             min_maf: float = study.DEFAULT_MIN_MAF, store: str | None = None) -> list[str]:
    """Run the logistic scan one chromosome at a time, writing
    ``out/chrom=<c>``; a chromosome whose results are complete is skipped, so
    a rerun after a stop resumes at the first chromosome without results.
    Returns the chromosomes written in this run."""
    written = []
    for chrom in chroms:
        target = os.path.join(out, f"chrom={chrom}")
        if writers.path_exists(spark, os.path.join(target, "_SUCCESS")):
            continue
        chromosome_trial_scan(spark, root, chrom, as_of_year, min_maf, store).drop("chrom") \
            .write.mode("overwrite").parquet(target)
        written.append(chrom)
    return written


def write_linear_results(spark: SparkSession, root: str, out: str, as_of_year: int = study.DEFAULT_AS_OF_YEAR,
                         min_maf: float = study.DEFAULT_MIN_MAF, store: str | None = None) -> None:
    """Linear scan results per phenotype as gzip-compressed delimited text."""
    result = linear_scan(spark, root, as_of_year, min_maf, store)
    (result.write.mode("overwrite").option("sep", "\t").option("header", "true").option("nullValue", "NA")
     .option("compression", "gzip").csv(os.path.join(out, "phenotype=mod_severe")))
