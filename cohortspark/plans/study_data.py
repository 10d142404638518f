"""The derived tables of the atopic dermatitis severity study over one folder.

``StudyData`` builds, lazily and once per instance, every intermediate the
named queries share: cases, the severity universe, classified prescriptions
and self-reports, exposure and repeat flags, hospital evidence, the merged
evidence and the severity flags. Each property is a DataFrame plan; nothing
runs until an action, so Catalyst sees whole queries and reuses exchanges
where a subplan occurs twice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import study
from cohortspark.functions.joins import reference_table
from cohortspark.operators import codes as codes_ops
from cohortspark.operators import cohort, definitions, exposure, vocabulary
from cohortspark.session import materialize
from cohortspark.sources.tables import CohortTables


class StudyData:
    """Shared intermediates of the study for the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = CohortTables(spark, root)

    # -- cases -----------------------------------------------------------------

    @cached_property
    def gp_code_list(self) -> DataFrame:
        return codes_ops.clean_code_list(self.tables.codings, study.GP_DIAGNOSIS_LIST, study.GP_CODE_SYSTEMS)

    @cached_property
    def gp_diagnosed(self) -> DataFrame:
        """Distinct eids with a primary-care diagnosis on the case lists."""
        return codes_ops.match_codelists(self.tables.gp_clinical, self.gp_code_list, study.GP_CODE_SYSTEMS)

    @cached_property
    def case_evidence(self) -> DataFrame:
        return cohort.case_evidence(self.tables.participants, self.tables.coded_slots, self.gp_diagnosed,
                                    study.CASE_CODES)

    @cached_property
    def cases(self) -> DataFrame:
        """``(eid, icd10, self_report, gp_diagnosis)`` per case.

        Not cached: Spark would answer later queries on the same folder from
        the cache, even after new records have arrived.
        """
        return cohort.ascertain_cases(self.case_evidence, study.CASE_FIELD_FLAGS)

    @cached_property
    def case_ids(self) -> DataFrame:
        """Case IDs; adaptive execution broadcasts them at run time when small."""
        return self.cases.select("eid")

    @cached_property
    def case_rx(self) -> DataFrame:
        """All prescription rows of cases, repeats kept."""
        return self.tables.prescriptions.join(self.case_ids, "eid", "left_semi")

    @cached_property
    def universe(self) -> DataFrame:
        """Cases with at least one prescription row, whatever its content."""
        return self.case_rx.select("eid").distinct()

    @cached_property
    def universe_ids(self) -> DataFrame:
        return self.universe

    # -- prescriptions -----------------------------------------------------------

    @cached_property
    def masked_rx(self) -> DataFrame:
        """Cases' named prescriptions, codes sentinel-filled, name masked as ``drug``."""
        return vocabulary.masked_prescriptions(self.case_rx)

    @cached_property
    def masked_counts(self) -> DataFrame:
        """``masked_rx`` as distinct names and codes with their number of rows, ``n``.

        Cases' prescriptions are counted before they meet the masked names, and
        these come from all prescriptions, so those of cases are found once.
        Each task looks them up in its share of the case IDs, which are distinct
        and far fewer, instead of sorting prescriptions.
        """
        rx = self.tables.prescriptions
        case_rx = cohort.restrict_to(rx, self.case_ids.hint("shuffle_hash"))
        return vocabulary.masked_prescriptions(vocabulary.counted_prescriptions(case_rx), vocabulary.masked_names(rx))

    @cached_property
    def class_pairs(self) -> DataFrame:
        return exposure.class_pairs(self.tables.class_sheet, study.DRUG_CLASSES)

    @cached_property
    def gp_classified(self) -> DataFrame:
        """Universe prescriptions with one row per class of their masked name."""
        return exposure.classify(self.masked_rx, self.class_pairs, "gp", "drug")

    # -- self-report -------------------------------------------------------------

    @cached_property
    def case_medication_slots(self) -> DataFrame:
        """Non-null self-reported medication slots of cases."""
        slots = self.tables.coded_slots.where(
            (F.col("field_id") == F.lit(study.SELF_REPORT_MEDICATION_FIELD)) & F.col("code").isNotNull())
        return slots.join(self.case_ids, "eid", "left_semi")

    @cached_property
    def universe_medication_slots(self) -> DataFrame:
        return self.case_medication_slots.join(self.universe_ids, "eid", "left_semi")

    @cached_property
    def sr_classified(self) -> DataFrame:
        return exposure.classify(self.universe_medication_slots, self.class_pairs, "sr", "code")

    # -- hospital codes ----------------------------------------------------------

    @cached_property
    def hospital(self) -> DataFrame:
        """``(eid, field_id, code, n)`` of participants holding a severity code."""
        return cohort.hospital_evidence(self.tables.participants, self.tables.coded_slots,
                                        study.HOSPITAL_SEVERITY_CODES)

    # -- evidence and definitions ------------------------------------------------

    @cached_property
    def tagged_evidence(self) -> DataFrame:
        """Evidence rows ``(eid, source, variable, value)`` of cases.

        A case with any prescription has a 'gp' row without class (so the
        person is in the universe), and one per prescription and class of its
        masked name; the classes are looked up once per distinct name. Most
        prescriptions have no class: they are reduced to distinct people where
        they are read, so only classified ones are shuffled. One scan of the
        coded slots gives the classified self-reported medications ('sr',
        value = slot position) and the hospital severity codes ('hospital').
        """
        gp_keys = self.class_pairs.where(F.col("source") == "gp").select(F.col("drug_key").alias("drug"), "drug_class")
        rx = self.tables.prescriptions
        # The strengths in which the sheet's drugs are prescribed.
        name_classes = F.broadcast(vocabulary.masked_names(rx).join(reference_table(gp_keys), "drug")
                                   .select("drug_name", "drug_class"))
        gp = definitions.tagged_rows(rx.join(name_classes, "drug_name"), "gp", F.col("drug_class"), F.col("issue_date")) \
            .unionByName(definitions.tagged_rows(rx.select("eid").distinct(), "gp", None, None))

        medication = F.col("field_id") == F.lit(study.SELF_REPORT_MEDICATION_FIELD)
        sr_keys = (self.class_pairs.where(F.col("source") == "sr")
                   .select(F.lit(study.SELF_REPORT_MEDICATION_FIELD).alias("field_id"),
                           F.col("drug_key").alias("code"), "drug_class"))
        slots = (self.tables.coded_slots
                 .where((medication & F.col("code").isNotNull())
                        | codes_ops.field_code_filter(study.HOSPITAL_SEVERITY_CODES))
                 .join(reference_table(sr_keys), ["field_id", "code"], "left")
                 .where(~medication | F.col("drug_class").isNotNull()))
        coded = slots.select(
            "eid",
            F.when(medication, F.lit("sr")).otherwise(F.lit("hospital")).alias("source"),
            F.when(medication, F.col("drug_class")).otherwise(F.col("code")).alias("variable"),
            F.when(medication, F.concat_ws(":", F.col("instance").cast("string"), F.col("slot").cast("string")))
            .alias("value"))
        # Cases are distinct. Spark would move a semi join below the look-up of
        # classes and shuffle all prescriptions.
        return gp.unionByName(coded).join(self.case_ids, "eid")

    @cached_property
    def flags(self) -> DataFrame:
        """One row per universe person with a 0/1 column per criterion.

        The evidence, severity, exposure and report tables are all projections
        of it; jobs that write several of them call ``write_shared`` first.
        """
        class_variables = [(s, v) for s, v in study.evidence_variables() if v not in study.REPEAT_CRITERIA]
        flags = definitions.person_flags(self.tagged_evidence, "gp", class_variables, study.REPEAT_CRITERIA,
                                         list(study.SOURCE_LABELS))
        return flags.where(F.col(definitions.PRESENT) == 1).drop(definitions.PRESENT)

    def write_shared(self) -> None:
        """Write the cases, the universe and the flags once, for a job that
        makes several tables from them."""
        for name in ("cases", "universe", "flags"):
            setattr(self, name, materialize(getattr(self, name), name))

    def flag_table(self, source: str, variables, out: str) -> DataFrame:
        """Dense ``(eid, drug_class, <out>)`` for one source's variables."""
        return (definitions.expand_flags(self.flags, [(source, v) for v in variables], out, as_boolean=True,
                                         with_source=False)
                .withColumnRenamed("variable", "drug_class"))

    @cached_property
    def gp_exposure(self) -> DataFrame:
        return self.flag_table("gp", study.DRUG_CLASSES, "exposed")

    @cached_property
    def gp_repeat(self) -> DataFrame:
        return self.flag_table("gp", list(study.REPEAT_CRITERIA), "repeat")

    @cached_property
    def sr_exposure(self) -> DataFrame:
        return self.flag_table("sr", study.DRUG_CLASSES, "exposed")

    @cached_property
    def sr_repeat(self) -> DataFrame:
        return self.flag_table("sr", list(study.REPEAT_CRITERIA), "repeat")

    @cached_property
    def merged(self) -> DataFrame:
        """``(eid, source, variable, positive)`` for every universe person and criterion."""
        return definitions.expand_flags(self.flags, study.evidence_variables(), "positive", as_boolean=False)

    @cached_property
    def severity(self) -> DataFrame:
        """``eid, d1..d10`` for every universe person."""
        return definitions.evaluate_definitions(self.flags, study.definition_criteria())

    @cached_property
    def rules(self) -> DataFrame:
        return definitions.rules_table(
            self.spark, list(study.DEFINITIONS), study.expand_definition, study.criterion_phenotype,
            study.SOURCE_LABELS, study.OTHER, study.hospital_variables())

    # -- reports -----------------------------------------------------------------

    @cached_property
    def gp_class_extract(self) -> DataFrame:
        """Classified universe prescriptions with raw name and sentinel codes."""
        return self.gp_classified.select("eid", "drug_class", "drug_name", "drug", "read_2", "bnf_code", "dmd_code")

    def sr_code_people(self) -> DataFrame:
        """``(code, n)``: distinct universe people holding each medication code."""
        return self.universe_medication_slots.groupBy("code").agg(F.count_distinct("eid").alias("n"))

