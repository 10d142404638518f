"""The study from raw text extracts instead of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import study
from cohortspark.plans.analysis import AnalysisData
from cohortspark.session import scratch_path
from cohortspark.sources import extracts
from cohortspark.sources.tables import SCHEMAS

# Extracts with one file per table; the wide participant file and the exclusion lists have forms of their own.
PLAIN_EXTRACTS = ("gp_clinical", "codings", "prescriptions", "class_sheet", "linker", "withdrawals")


def import_extracts(spark: SparkSession, folder: str, out: str) -> None:
    """Parse every extract once and write it as a table under ``out``.

    ``folder`` holds one extract per name in ``PLAIN_EXTRACTS``, the wide
    extract ``participants`` and the id lists ``exclusions``.
    """
    wide = f"{folder}/participants"
    fields = {*study.CASE_CODES, *study.HOSPITAL_SEVERITY_CODES, study.SELF_REPORT_MEDICATION_FIELD}
    schema = SCHEMAS["participants"]
    known = [field for field in schema.fields if field.name in ("eid", "sex", "birth_year")]
    people = extracts.read_extract(spark, wide, type(schema)(known)).distinct()
    tables = {name: extracts.read_extract(spark, f"{folder}/{name}", SCHEMAS[name]) for name in PLAIN_EXTRACTS}
    tables["participants"] = people.select(*(F.col(f.name) if f in known else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields))
    tables["coded_slots"] = extracts.read_repeated_fields(spark, wide, "eid", fields)
    tables["exclusions"] = extracts.read_id_lists(spark, f"{folder}/exclusions", "exc_reason", "sample_id")
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{out}/{name}.parquet")


def study_from_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every person who remains after withdrawals and the default
    exclusions: eid, sample_id, severe, mod_severe, sex and birth_year.

    People without a genetic sample have no sample_id. Repeated lines and the
    order of lines change nothing.
    """
    imported = scratch_path(spark, "extracts")
    import_extracts(spark, folder, imported)
    data = AnalysisData(spark, imported)
    flags = [F.col(flag).cast("int").alias(name) for name, flag in study.ANALYSED_PHENOTYPES.items()]
    return data.analysis_rows().distinct().select("eid", "sample_id", *flags) \
        .join(data.tables.participants.select("eid", "sex", "birth_year"), "eid", "left")
