"""Named queries of the relatedness-adjusted analysis: the mixed-model null
fit, the mixed-model scan of both phenotypes and the calibration of
association statistics against linkage-disequilibrium (LD) scores.

Every function takes ``(spark, root)``; optional keyword parameters follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import study
from cohortspark.operators import association, association_report as report, ld_scores, sample_blocks
from cohortspark.plans.association import DESIGN_COLUMNS, GeneticData, logistic_scan
from cohortspark.session import materialize
from cohortspark.sources.tables import PC_COLUMNS


def _fit_all(gd: GeneticData, as_of_year: int, min_maf: float, model_variants: DataFrame | None = None):
    """Tiles, model basis, one null model per analysed phenotype and the chromosomes.

    ``model_variants`` lists the ids of the variants of the relatedness model;
    by default these are the genotyped variants that pass ``min_maf``.
    Both phenotypes cover the same people, so the analysed samples, the
    design and the standardised model variants are built once and only the
    trait differs between the fits.
    """
    samples = materialize(gd.samples("severe", as_of_year), "samples")
    mod = gd.phenotype("mod_severe").select(F.col("iid").alias("sample_id"), F.col("severe").alias("mod_severe")).dropDuplicates(["sample_id"])
    traits = association.design_matrix(samples, PC_COLUMNS).join(samples.select("sample_id", "severe"), "sample_id").join(mod, "sample_id", "left")
    traits = materialize(traits, "analysed")
    tiles, order = gd.tiles_of(traits)
    design = sample_blocks.trait_blocks(traits, order, DESIGN_COLUMNS, list(study.ANALYSED_PHENOTYPES))
    if model_variants is None:
        model_variants = association.allele_frequencies(gd.counts().where("genotyped"), min_maf).where("keep")
    variants = gd.tables.variants
    basis = sample_blocks.Basis(tiles, design, variants.join(model_variants.select("variant_id"), "variant_id", "left_semi"),
                                len(DESIGN_COLUMNS) + 1, len(study.ANALYSED_PHENOTYPES))
    chroms = sorted((r.chrom for r in variants.select("chrom").where("chrom is not null").distinct().collect()), key=lambda c: (len(c), c))
    return tiles, basis, sample_blocks.fit(basis), chroms


def mixed_model_fit(spark: SparkSession, root: str, as_of_year: int = study.DEFAULT_AS_OF_YEAR,
                    min_maf: float = study.DEFAULT_MIN_MAF, store: str | None = None,
                    model_variants: DataFrame | None = None) -> DataFrame:
    """Null-model fit for each analysed phenotype on the genotyped, common
    model variants: one row per phenotype and chromosome with the variance
    components, heritability, conjugate-gradient iterations and the variance
    of the leave-one-chromosome-out residual used by the scan."""
    _, basis, models, chroms = _fit_all(GeneticData(spark, root, store), as_of_year, min_maf, model_variants)
    rows = []
    for phenotype, model in zip(study.ANALYSED_PHENOTYPES, models):
        h2 = model["sigma_g"] / (model["sigma_g"] + model["sigma_e"])
        # The residuals have mean 0, as the covariates include an intercept.
        lengths = basis.products(sample_blocks.loco_weights(basis, model, chroms))[1]
        rows += [(phenotype, chrom, basis.n_samples, len(basis.chroms), model["sigma_g"], model["sigma_e"], h2, model["iterations"], float(length) / basis.n_samples)
                 for chrom, length in zip(chroms, lengths)]
    basis.rows.unpersist()
    return spark.createDataFrame(rows, "phenotype string, chrom string, n_samples bigint, n_model_variants bigint, "
                                       "sigma_g double, sigma_e double, h2 double, cg_iterations int, "
                                       "loco_residual_var double")


def lmm_scan(spark: SparkSession, root: str, as_of_year: int = study.DEFAULT_AS_OF_YEAR,
             min_maf: float = study.DEFAULT_MIN_MAF, store: str | None = None,
             model_variants: DataFrame | None = None) -> DataFrame:
    """Mixed-model association scan of every variant for both analysed phenotypes."""
    gd = GeneticData(spark, root, store)
    tiles, basis, models, chroms = _fit_all(gd, as_of_year, min_maf, model_variants)
    found = sample_blocks.scan(tiles, basis, models, list(study.ANALYSED_PHENOTYPES), chroms, min_maf)
    basis.rows.unpersist()
    return gd.tables.variants.select("variant_id", "chrom", "pos", "alt", "array_index").join(found, ["chrom", "array_index"]) \
        .select("phenotype", "variant_id", "chrom", "pos", "alt", "n", "beta", "se", "chi2", "p")


def ld_score_calibration(spark: SparkSession, root: str, as_of_year: int = study.DEFAULT_AS_OF_YEAR,
                         min_maf: float = study.DEFAULT_MIN_MAF) -> DataFrame:
    """LD-score regression of the logistic scan's chi-square statistics: how
    much of their inflation is due to population structure (intercept)."""
    gd = GeneticData(spark, root)
    results = logistic_scan(spark, root, as_of_year, min_maf).withColumn("chi2", F.col("z") * F.col("z"))
    return ld_scores.ld_regression(ld_scores.with_ld_scores(results, gd.tables.ld_scores))


def lmm_calibrated_results(spark: SparkSession, root: str, as_of_year: int = study.DEFAULT_AS_OF_YEAR,
                           min_maf: float = study.DEFAULT_MIN_MAF, store: str | None = None,
                           model_variants: DataFrame | None = None) -> DataFrame:
    """Mixed-model statistics of both phenotypes, corrected for the inflation
    that their regression on reference LD scores shows."""
    results = materialize(lmm_scan(spark, root, as_of_year, min_maf, store, model_variants), "mixed_model_results")
    return ld_scores.calibrated(results, GeneticData(spark, root).tables.ld_scores, "phenotype").select(
        "phenotype", "variant_id", F.col("chi2").alias("chisq"), "ld_score", "intercept",
        F.col("chi2_calibrated").alias("chisq_calibrated"), "p_calibrated")


def association_report(spark: SparkSession, root: str, max_p: float = 5e-8, max_gap: int = 500_000, as_of_year: int = study.DEFAULT_AS_OF_YEAR,
                       min_maf: float = study.DEFAULT_MIN_MAF, store: str | None = None, model_variants: DataFrame | None = None) -> DataFrame:
    """Mixed-model results of both phenotypes with expected significance,
    inflation and the lead variants of significant loci."""
    results = lmm_scan(spark, root, as_of_year, min_maf, store, model_variants).withColumnRenamed("chi2", "chisq")
    return report.association_report(results, max_p, max_gap)


def write_mixed_model_results(spark: SparkSession, root: str, out: str, as_of_year: int = study.DEFAULT_AS_OF_YEAR,
                              min_maf: float = study.DEFAULT_MIN_MAF, store: str | None = None,
                              model_variants: DataFrame | None = None) -> None:
    """Calibrated mixed-model results as gzip-compressed text, a folder per phenotype."""
    (lmm_calibrated_results(spark, root, as_of_year, min_maf, store, model_variants).write.mode("overwrite").partitionBy("phenotype")
     .option("sep", "\t").option("header", "true").option("nullValue", "NA").option("compression", "gzip").csv(out))
