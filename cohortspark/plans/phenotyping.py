"""Named phenotyping queries: cases, vocabularies, exposures and severity.

Every function takes ``(spark, root)``, where ``root`` is a folder holding
the cohort tables as ``<name>.parquet``, and returns a DataFrame plan. The
report functions also accept ``data``, an existing ``StudyData`` whose
persisted intermediates they then reuse, as the batch jobs do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import study
from cohortspark.operators import cohort, codes as codes_ops, definitions, exposure, vocabulary
from cohortspark.plans.study_data import StudyData

# -- cases ---------------------------------------------------------------------


def gp_diagnosis_match(spark: SparkSession, root: str) -> DataFrame:
    """Distinct people with a primary-care diagnosis on the case code lists."""
    return StudyData(spark, root).gp_diagnosed


def case_ascertainment(spark: SparkSession, root: str) -> DataFrame:
    """Cases with one flag per criterion (ICD-10, self-report, primary care)."""
    return StudyData(spark, root).cases


def case_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cases per criterion code, the primary-care criterion and two totals."""
    sd = StudyData(spark, root)
    dictionary = codes_ops.dictionary_for_fields(
        sd.tables.codings, {f: study.FIELD_CODING_SYSTEM[f] for f in study.CASE_CODES})
    return cohort.case_summary(sd.case_evidence, study.CASE_CODES, dictionary)


def case_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per participant, slots holding each case code, zeros included."""
    t = StudyData(spark, root).tables
    return codes_ops.count_codes(t.participants, t.coded_slots, study.CASE_CODES)


def severity_universe(spark: SparkSession, root: str) -> DataFrame:
    """Cases with at least one primary-care prescription row."""
    return StudyData(spark, root).universe


def cohort_set_operations(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of the intersection, both differences and the union of cases and
    people with prescription data."""
    sd = StudyData(spark, root)
    return cohort.set_sizes(sd.cases, sd.tables.prescriptions,
                            ["cases_and_rx", "cases_without_rx", "rx_without_case", "cases_or_rx"])


# -- vocabularies ----------------------------------------------------------------


def case_prescription_extract(spark: SparkSession, root: str) -> DataFrame:
    """Cases' prescription rows with blank codes and names as review sentinels."""
    return vocabulary.review_extract(StudyData(spark, root).case_rx)


def prescription_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Cases' named prescriptions grouped by dose-masked name with aligned code lists."""
    return vocabulary.drug_vocabulary(StudyData(spark, root).masked_counts)


def code_tuple_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cases' named prescriptions per (read_2, bnf_code, dmd_code, masked name)."""
    return vocabulary.code_tuple_counts(StudyData(spark, root).masked_rx)


def code_list_expansion(spark: SparkSession, root: str) -> DataFrame:
    """Distinct codes per masked name and code type from the joined code lists."""
    return vocabulary.expand_code_lists(prescription_vocabulary(spark, root))


def drug_search(spark: SparkSession, root: str, pattern: str = "[Cc]lobetasol") -> DataFrame:
    """Masked names of cases' prescriptions matching ``pattern``, ranked."""
    return vocabulary.search_drugs(StudyData(spark, root).masked_rx, pattern)


def unnamed_prescriptions(spark: SparkSession, root: str) -> DataFrame:
    """Per data provider: cases' prescription rows, unnamed, named and the
    people with an unnamed row."""
    return vocabulary.naming_by_provider(StudyData(spark, root).case_rx)


def self_report_vocabulary(spark: SparkSession, root: str, data: StudyData | None = None) -> DataFrame:
    """Self-reported medication codes of cases with people counts and meanings."""
    sd = data or StudyData(spark, root)
    dictionary = codes_ops.system_dictionary(sd.tables.codings, "self_report_medication")
    return vocabulary.code_vocabulary(sd.case_medication_slots, dictionary)


def sr_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per case and medication code, the slots holding it."""
    slots = StudyData(spark, root).case_medication_slots
    return slots.groupBy("eid", "code").agg(F.count_distinct("instance", "slot").alias("n"))


# -- exposures -----------------------------------------------------------------


def hospital_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Per participant, slots holding each hospital severity code."""
    return StudyData(spark, root).hospital


def class_sheet_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One row per curated key and class it belongs to."""
    return StudyData(spark, root).class_pairs.select("source", "drug_key", "drug_class")


def gp_class_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per universe person and class, whether primary care ever prescribed it."""
    return StudyData(spark, root).gp_exposure


def gp_repeat_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per universe person, potent/super-potent steroids on two or more dates."""
    return StudyData(spark, root).gp_repeat


def sr_class_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per universe person and class, whether they self-reported it."""
    return StudyData(spark, root).sr_exposure


def sr_repeat_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per universe person, potent/super-potent steroids in two or more slots."""
    return StudyData(spark, root).sr_repeat


def gp_class_drug_report(spark: SparkSession, root: str, data: StudyData | None = None) -> DataFrame:
    """Per class, raw names with the people count of their masked name, a class
    total, then the two repeat totals."""
    sd = data or StudyData(spark, root)
    rx = sd.gp_class_extract
    by_masked = rx.groupBy("drug_class", "drug").agg(F.count_distinct("eid").alias("n"))
    detail = (rx.select("drug_class", "drug", "drug_name").distinct()
              .join(by_masked, ["drug_class", "drug"])
              .select("drug_class", F.col("drug_name").alias("drug"), "n", F.lit(False).alias("is_total")))
    per_class = rx.groupBy("drug_class").agg(F.count_distinct("eid").alias("n"))
    repeat = sd.gp_repeat.where("repeat").groupBy("drug_class").agg(F.count("*").alias("n"))
    return vocabulary.class_report(spark, detail, per_class, repeat, study.DRUG_CLASSES,
                                   study.class_report_label, study.REPEAT_REPORT_LABELS)


def gp_class_codelist(spark: SparkSession, root: str, data: StudyData | None = None) -> DataFrame:
    """Per class, distinct raw names and code combinations that fall in it."""
    rx = (data or StudyData(spark, root)).gp_class_extract
    return rx.select("drug_class", F.col("drug_name").alias("drug"), "read_2", "bnf_code", "dmd_code").distinct()


def sr_class_code_report(spark: SparkSession, root: str, data: StudyData | None = None) -> DataFrame:
    """Per class, each self-report key with its people count (zeros kept), a
    class total, then the two repeat totals."""
    sd = data or StudyData(spark, root)
    keys = sd.class_pairs.where(F.col("source") == "sr").select("drug_class", F.col("drug_key").alias("code"), "drug")
    detail = (keys.join(sd.sr_code_people(), "code", "left")
              .select("drug_class", "code", "drug", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                      F.lit(False).alias("is_total")))
    per_class = sd.sr_classified.groupBy("drug_class").agg(F.count_distinct("eid").alias("n"))
    repeat = sd.sr_repeat.where("repeat").groupBy("drug_class").agg(F.count("*").alias("n"))
    return vocabulary.class_report(spark, detail, per_class, repeat, study.DRUG_CLASSES,
                                   lambda c: c, {k: k for k in study.REPEAT_CRITERIA}, code_column=True)


def source_concordance(spark: SparkSession, root: str) -> DataFrame:
    """Per systemic drug, universe people positive in primary care, self-report and both."""
    sd = StudyData(spark, root)
    return definitions.source_concordance(sd.flags, study.SYSTEMIC_CLASSES)


# -- evidence and severity ---------------------------------------------------------


def merged_evidence(spark: SparkSession, root: str) -> DataFrame:
    """One row per universe person, source and criterion; missing evidence is 0."""
    return StudyData(spark, root).merged


def severity_definitions(spark: SparkSession, root: str) -> DataFrame:
    """d1..d10 flags for every universe person."""
    return StudyData(spark, root).severity


def severity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Universe size and people severe under each definition."""
    return definitions.flag_counts(StudyData(spark, root).severity, list(study.DEFINITIONS))


def definition_report(spark: SparkSession, root: str, data: StudyData | None = None) -> DataFrame:
    """Per definition, people meeting each criterion by source, with totals."""
    sd = data or StudyData(spark, root)
    return definitions.definition_report(sd.flags, sd.severity, sd.rules, study.evidence_variables(),
                                         list(study.DEFINITIONS))


def orphan_class_keys(spark: SparkSession, root: str, data: StudyData | None = None) -> DataFrame:
    """Curated keys that occur nowhere in the cases' data they classify."""
    sd = data or StudyData(spark, root)
    gp = exposure.sheet_keys(sd.tables.class_sheet, study.DRUG_CLASSES, "gp")
    sr = exposure.sheet_keys(sd.tables.class_sheet, study.DRUG_CLASSES, "sr")
    gp_orphans = gp.join(sd.masked_rx.select(F.col("drug").alias("drug_key")), "drug_key", "left_anti")
    sr_orphans = sr.join(sd.case_medication_slots.select(F.col("code").alias("drug_key")), "drug_key", "left_anti")
    return (gp_orphans.select(F.lit("gp").alias("source"), "drug_key", "member")
            .unionByName(sr_orphans.select(F.lit("sr").alias("source"), "drug_key", "member")))
