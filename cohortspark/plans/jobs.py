"""Batch jobs that run the study end to end and write its files.

``phenotyping_job`` goes from raw records to case lists, review vocabularies,
per-class reports and the severity table; ``analysis_job`` from the
severity table to eligibility lists, phenotype and covariate files;
``association_job`` writes the genotype store and the scan results. Both
read ``spark.checkpoint.dir`` (a folder shared by all executors) to persist
the merged evidence that several reports reuse.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortspark import study
from cohortspark.operators import analysis as analysis_ops
from cohortspark.operators import quality, vocabulary
from cohortspark.plans import association, phenotyping, relatedness
from cohortspark.plans.analysis import AnalysisData
from cohortspark.plans.study_data import StudyData
from cohortspark.session import materialize
from cohortspark.sources import writers

log = logging.getLogger("cohortspark")


def write_merged_evidence(sd: StudyData) -> DataFrame:
    """Write the merged evidence table and check that no source lost any.

    What each source shows about a person is counted from the source's own
    records, what is left of it in the same pass that writes the merged table.
    Repeat use is made while merging, so it has no count before.
    """
    sources = {"gp": sd.gp_classified.select("eid", "drug_class"), "sr": sd.sr_classified.select("eid", "drug_class"),
               "hospital": sd.hospital.join(sd.universe, "eid", "left_semi").select("eid", "code")}
    before = None
    for name, rows in sources.items():
        count = rows.distinct().agg(F.count("*").alias("n")).select(F.lit(name).alias("source"), "n")
        before = count if before is None else before.unionByName(count)
    after = Observation("merged evidence")
    found = (F.col("positive") == 1) & ~F.col("variable").isin(*study.REPEAT_CRITERIA)
    merged = materialize(sd.merged.observe(after, *(F.count_if(found & (F.col("source") == name)).alias(name) for name in sources)), "merged_evidence")
    for row in before.collect():
        log.info("evidence of %s: %d before merging, %d after", row.source, row.n, after.get[row.source])
        if row.n != after.get[row.source]:
            raise ValueError(f"merging changed the evidence of {row.source} from {row.n} to {after.get[row.source]}")
    return merged


def phenotyping_job(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write case lists, the case prescription extract, vocabularies, class
    reports, the merged evidence and the severity table under ``out``.
    Returns the written paths by name."""
    sd = AnalysisData(spark, root)
    sd.write_shared()
    paths = {name: os.path.join(out, name) for name in (
        "gp_diagnosis_ids", "case_ids", "case_prescriptions", "prescription_data_ids", "unnamed_prescriptions",
        "prescription_vocabulary", "self_report_vocabulary", "gp_class_reports", "gp_class_codelists",
        "sr_class_reports", "definition_reports", "severity")}
    writers.write_id_list(sd.gp_diagnosed, "eid", paths["gp_diagnosis_ids"])
    writers.write_id_list(sd.cases, "eid", paths["case_ids"])
    writers.write_delimited(vocabulary.review_extract(sd.case_rx), paths["case_prescriptions"])
    writers.write_id_list(sd.universe, "eid", paths["prescription_data_ids"])
    writers.write_delimited(vocabulary.unnamed(sd.case_rx), paths["unnamed_prescriptions"])

    vocab = vocabulary.drug_vocabulary(sd.masked_rx)
    writers.write_delimited(vocab.orderBy("drug"), paths["prescription_vocabulary"])
    missing_codes = quality.orphan_keys(
        vocabulary.expand_code_lists(vocab).select(F.struct("code_type", "code").alias("k")),
        sd.masked_rx.select(F.explode(F.array(*[F.struct(F.lit(c).alias("code_type"), F.col(c).alias("code"))
                                                for c in vocabulary.CODE_COLUMNS])).alias("k")),
        "k")
    if not missing_codes.isEmpty():
        raise ValueError("expanded vocabulary codes missing from the prescriptions they came from")
    writers.write_delimited(phenotyping.self_report_vocabulary(spark, root, sd), paths["self_report_vocabulary"])

    # Curated keys that match nothing are reported before classification; the
    # class sheet is a curated table of bounded size, so its orphans are few.
    orphans = phenotyping.orphan_class_keys(spark, root, sd).where("member").collect()
    for row in orphans:
        log.warning("class sheet %s key matches no record: %s", row.source, row.drug_key)

    merged = write_merged_evidence(sd)
    writers.write_delimited(sd.severity, paths["severity"])
    writers.write_by_group(phenotyping.gp_class_drug_report(spark, root, sd), "drug_class", paths["gp_class_reports"])
    writers.write_by_group(phenotyping.gp_class_codelist(spark, root, sd), "drug_class", paths["gp_class_codelists"])
    writers.write_by_group(phenotyping.sr_class_code_report(spark, root, sd), "drug_class", paths["sr_class_reports"])
    writers.write_by_group(phenotyping.definition_report(spark, root, sd), "definition", paths["definition_reports"])
    paths["merged_evidence"] = merged.inputFiles()[0].rsplit("/", 1)[0] if merged.inputFiles() else ""
    return paths


def analysis_job(spark: SparkSession, root: str, out: str,
                 as_of_year: int = study.DEFAULT_AS_OF_YEAR) -> dict[str, bool]:
    """Write eligibility lists, phenotype and covariate files (plain and
    recoded to 1/2) under ``out``. Phenotype files identical to existing ones
    are not rewritten. Returns, per file, whether it was written."""
    ad = AnalysisData(spark, root)
    ad.write_shared()
    t = ad.tables
    status = analysis_ops.eligibility(t.linker, t.withdrawals, t.exclusions, study.DEFAULT_EXCLUSIONS)
    for name in ("excluded", "included"):
        writers.write_id_list(status.where(F.col("status") == name), "eid", os.path.join(out, f"{name}_ids"))
    written = {}
    for name in study.ANALYSED_PHENOTYPES:
        pheno = ad.phenotype(name)
        written[name] = writers.write_delimited_once(pheno, os.path.join(out, f"{name}.pheno"))
        written[f"{name}_coded"] = writers.write_delimited_once(analysis_ops.recode_binary(pheno),
                                                                os.path.join(out, f"{name}_coded.pheno"))
    long = analysis_ops.phenotype_long(ad.analysis_rows(), study.ANALYSED_PHENOTYPES)
    long.write.mode("overwrite").partitionBy("phenotype").option("sep", " ").option("header", "true") \
        .option("nullValue", "NA").csv(os.path.join(out, "phenotypes_by_name"))
    covariates = ad.covariates(as_of_year)
    written["covariates"] = writers.write_delimited_once(covariates, os.path.join(out, "covariates.txt"))
    written["covariates_coded"] = writers.write_delimited_once(analysis_ops.recode_binary(covariates),
                                                               os.path.join(out, "covariates_coded.txt"))
    return written


def association_job(spark: SparkSession, root: str, out: str, chroms: list[str],
                    as_of_year: int = study.DEFAULT_AS_OF_YEAR,
                    min_maf: float = study.DEFAULT_MIN_MAF, model_variants: DataFrame | None = None) -> list[str]:
    """Write the genotype store (partitioned by chromosome, with its sample
    order), which every scan reads, the logistic scan one chromosome at a time (resuming
    at the first chromosome without results) and the compressed results of
    the linear scan and, per phenotype, of the calibrated mixed
    model. ``model_variants`` lists the variants of the relatedness model, if
    given. Returns the chromosomes scanned in this run."""
    store_path = os.path.join(out, "genotype_store")
    if not writers.path_exists(spark, os.path.join(store_path, "samples", "_SUCCESS")):
        association.write_genotype_store(spark, root, store_path)
    done = association.write_scan_by_chromosome(spark, root, os.path.join(out, "logistic"), chroms,
                                                as_of_year, min_maf, store_path)
    linear_path = os.path.join(out, "linear")
    if not writers.path_exists(spark, os.path.join(linear_path, "phenotype=mod_severe", "_SUCCESS")):
        association.write_linear_results(spark, root, linear_path, as_of_year, min_maf, store_path)
    mixed_path = os.path.join(out, "mixed_model")
    if not writers.path_exists(spark, os.path.join(mixed_path, "_SUCCESS")):
        relatedness.write_mixed_model_results(spark, root, mixed_path, as_of_year, min_maf, store_path, model_variants)
    return done
