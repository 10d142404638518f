"""Named data-quality queries and single-column transforms of the
prescription and coded-field tables.

Every function takes ``(spark, root)``; optional keyword parameters follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import study
from cohortspark.functions.text import drug_stem as stem_of
from cohortspark.functions.text import fill_sentinel, is_blank, mask_doses, repair_codes
from cohortspark.operators import codes as codes_ops
from cohortspark.operators import quality, vocabulary
from cohortspark.plans.study_data import StudyData
from cohortspark.sources.tables import CohortTables

RX_CHECK_COLUMNS = ("issue_date", "read_2", "bnf_code", "dmd_code", "drug_name")
PARTICIPANT_CHECK_COLUMNS = ("sex", "birth_year", "age_at_assessment")


def dose_masking(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct prescription name with its dose-masked form."""
    rx = CohortTables(spark, root).prescriptions
    names = rx.where(~is_blank("drug_name")).select("drug_name").distinct()
    return names.select("drug_name", mask_doses("drug_name").alias("masked"))


def drug_stem(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct masked name with its leading word stem."""
    masked = dose_masking(spark, root).select("masked").distinct()
    return masked.select("masked", stem_of("masked").alias("stem"))


def bnf_code_repair(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct BNF code with the two whole values that lost a leading zero restored."""
    codes = CohortTables(spark, root).prescriptions.where(F.col("bnf_code").isNotNull()).select("bnf_code").distinct()
    return codes.select("bnf_code", repair_codes("bnf_code").alias("repaired"))


def code_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every coded field value with its dictionary meaning and number of holders."""
    t = CohortTables(spark, root)
    return codes_ops.code_labels(t.coded_slots, t.codings, study.FIELD_CODING_SYSTEM)


def melt_wide_fields(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of the coded fields through a wide per-participant extract
    (one column per field, instance and slot) back to long coded rows."""
    t = CohortTables(spark, root)
    wide = codes_ops.widen_fields(t.coded_slots, t.participants)
    return codes_ops.melt_fields(wide, list(study.FIELD_CODING_SYSTEM))


def unexpected_parent_codes(spark: SparkSession, root: str) -> DataFrame:
    """Procedure slots holding the bare parent code that exact matching of
    phototherapy codes misses."""
    field, code = study.PHOTOTHERAPY_PARENT
    return quality.code_slot_count(CohortTables(spark, root).coded_slots, field, code)


def column_missingness(spark: SparkSession, root: str) -> DataFrame:
    """Nulls and sentinel values per column of prescriptions and participants."""
    t = CohortTables(spark, root)
    return (quality.missingness(t.prescriptions, "prescriptions", RX_CHECK_COLUMNS)
            .unionByName(quality.missingness(t.participants, "participants", PARTICIPANT_CHECK_COLUMNS)))


def extract_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Where the review extract of the prescriptions (sentinel-filled codes and
    names, repaired BNF codes) differs from the raw records.

    Identical rows are one record with a ``copies`` count; both extracts key
    each record by its raw content and are compared column by column, so a
    record present in one extract only would show on every column. The content
    is also what copies are counted by, so counting and comparing share one
    shuffle.
    """
    content = ["data_provider", *RX_CHECK_COLUMNS]
    key = ["eid", *(f"raw_{c}" for c in content)]
    rx = CohortTables(spark, root).prescriptions.select("eid", *(quality.marked(c).alias(f"raw_{c}") for c in content))
    raw = quality.distinct_rows_keyed(rx, key).select(*key, "copies", *(quality.unmarked(f"raw_{c}").alias(c) for c in RX_CHECK_COLUMNS))
    review = raw.select(
        *key, "copies", "issue_date",
        fill_sentinel("read_2").alias("read_2"), repair_codes(fill_sentinel("bnf_code")).alias("bnf_code"),
        fill_sentinel("dmd_code").alias("dmd_code"), fill_sentinel("drug_name", "[missing]").alias("drug_name"))
    return quality.compare_columns(raw, review, key, RX_CHECK_COLUMNS, ["copies"]).select(
        "eid", quality.row_digest([F.col("eid"), *(quality.unmarked(c) for c in key[1:])]).alias("row_key"), "copies", "column_name", "left_value", "right_value")


def gp_code_match_repeat(spark: SparkSession, root: str, code_type: str = "bnf_code", stem: str = "Methotrexate",
                         repeat: bool = False) -> DataFrame:
    """People whose prescriptions carry a code of ``code_type`` from the
    vocabulary of drugs with masked-name stem ``stem``, on a row whose name
    contains the stem; with ``repeat``, on at least two distinct rows.

    The code list is derived from the data: every code of that type seen on
    a named prescription whose masked name has that stem. Codes match as
    whole values; the stem matches literally, never as a pattern.
    """
    rx = CohortTables(spark, root).prescriptions
    named = vocabulary.masked_prescriptions(rx)
    codes = (named.where(stem_of("drug") == F.lit(stem)).select(F.col(code_type).alias("code"))
             .where(F.col("code") != F.lit("-")).distinct())
    return vocabulary.match_by_code(named, codes, code_type, stem, 2 if repeat else 1)
