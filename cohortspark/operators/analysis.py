"""Analysis tables for genetic association: exclusions, ID linkage,
phenotype and covariate files, and their recoding for association software.

Phenotype rows are keyed by the phenotype ID ``eid``; genetic tables by the
sample ID. Withdrawals are applied on ``eid`` before linkage and sample
exclusions on ``sample_id`` after it. People absent from the linker are kept
with a null sample ID: an anti join on a null key never matches, so they pass
the exclusions, and they drop out later where genotypes are matched.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.session import materialize


def excluded_samples(exclusions: DataFrame, reasons: Sequence[str]) -> DataFrame:
    """Distinct sample IDs listed under any of ``reasons``."""
    return (exclusions.where(F.col("exc_reason").isin(list(reasons)))
            .select("sample_id").distinct())


def apply_exclusions(rows: DataFrame, withdrawals: DataFrame, linker: DataFrame, exclusions: DataFrame,
                     reasons: Sequence[str]) -> DataFrame:
    """Drop withdrawn ``eid``s, attach ``sample_id`` from the linker (left
    join), then drop rows whose sample is excluded for one of ``reasons``.

    Repeated list entries change nothing. The lists are small next to the
    cohort; adaptive execution broadcasts them when their measured size allows.
    """
    kept = rows.join(withdrawals.select("eid").distinct(), "eid", "left_anti")
    linked = kept.join(linker.select("eid", "sample_id"), "eid", "left")
    return linked.join(excluded_samples(exclusions, reasons), "sample_id", "left_anti")


def phenotype_table(analysis_rows: DataFrame, flag: str, name: str = "severe") -> DataFrame:
    """``fid, iid, <name>``: both IDs are the sample ID (null when unlinked)."""
    return analysis_rows.select(F.col("sample_id").alias("fid"), F.col("sample_id").alias("iid"),
                                F.col(flag).cast("int").alias(name))


def phenotype_long(analysis_rows: DataFrame, phenotypes: Mapping[str, str]) -> DataFrame:
    """``fid, iid, phenotype, value``: one row per row and named phenotype."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("phenotype"), F.col(flag).cast("int").alias("value"))
        for name, flag in phenotypes.items()
    ])).alias("p")
    return analysis_rows.select(F.col("sample_id").alias("fid"), F.col("sample_id").alias("iid"), pairs) \
        .select("fid", "iid", "p.phenotype", "p.value")


def covariate_table(pcs: DataFrame, phenotype: DataFrame, linker: DataFrame, participants: DataFrame,
                    as_of_year: int, pc_columns: Sequence[str]) -> DataFrame:
    """Principal components of phenotyped samples with sex and age.

    Rows are the ``pcs`` rows whose ``iid`` is a non-null ``iid`` of
    ``phenotype``; sex and birth year come through the linker to the
    participants; age is ``as_of_year - birth_year``. Missing links give nulls.
    """
    ids = phenotype.where(F.col("iid").isNotNull()).select("iid").distinct()
    people = (linker.select(F.col("sample_id").alias("iid"), "eid")
              .join(participants.select("eid", "sex", "birth_year"), "eid", "left"))
    return (pcs.join(ids, "iid", "left_semi")
            .join(people, "iid", "left")
            .select("fid", "iid", *pc_columns, F.col("sex").cast("int").alias("sex"),
                    (F.lit(int(as_of_year)) - F.col("birth_year")).cast("int").alias("age")))


def binary_columns(df: DataFrame, exempt: Sequence[str]) -> list[str]:
    """Columns outside ``exempt`` whose non-null values are all 0 or 1.

    One aggregate scans the table; its result is one boolean per column.
    """
    candidates = [f.name for f in df.schema.fields if f.name not in exempt
                  and f.dataType.typeName() in ("integer", "long", "short", "byte", "double", "float")]
    if not candidates:
        return []
    row = df.agg(*[F.coalesce(F.bool_and(F.col(c).isNull() | F.col(c).isin(0, 1)), F.lit(True)).alias(c)
                   for c in candidates]).first()
    return [c for c in candidates if row[c]]


def recode_binary(df: DataFrame, exempt: Sequence[str] = ("fid", "iid")) -> DataFrame:
    """Binary columns become the 1/2 convention (0 -> 1, 1 -> 2); nulls and
    other columns are unchanged. The table is written first, as finding the
    binary columns and recoding them both read it."""
    df = materialize(df, "recoded")
    binary = set(binary_columns(df, exempt))
    return df.select(*[
        (F.when(F.col(c) == 1, F.lit(2)).when(F.col(c) == 0, F.lit(1)).cast(df.schema[c].dataType).alias(c)
         if c in binary else F.col(c))
        for c in df.columns
    ])


def eligibility(linker: DataFrame, withdrawals: DataFrame, exclusions: DataFrame,
                reasons: Sequence[str]) -> DataFrame:
    """``eid, status``: 'excluded' for linked people with an excluded sample and
    for every withdrawn eid, 'included' for the other linked people."""
    flagged = (linker.join(excluded_samples(exclusions, reasons).withColumn("_x", F.lit(True)), "sample_id", "left")
               .select("eid", F.coalesce("_x", F.lit(False)).alias("_x")))
    withdrawn = withdrawals.select("eid", F.lit(True).alias("_x"))
    return (flagged.unionByName(withdrawn).groupBy("eid").agg(F.max("_x").alias("_x"))
            .select("eid", F.when(F.col("_x"), F.lit("excluded")).otherwise(F.lit("included")).alias("status")))


def reason_counts(exclusions: DataFrame, linker: DataFrame) -> DataFrame:
    """Per reason: list entries, distinct samples and distinct linked people."""
    entries = exclusions.groupBy("exc_reason").agg(F.count("*").alias("entries"),
                                                   F.count_distinct("sample_id").alias("samples"))
    linked = (exclusions.select("exc_reason", "sample_id").distinct()
              .join(linker.select("sample_id", "eid"), "sample_id")
              .groupBy("exc_reason").agg(F.count_distinct("eid").alias("linked")))
    return (entries.join(linked, "exc_reason", "left")
            .select("exc_reason", "entries", "samples", F.coalesce("linked", F.lit(0)).cast("long").alias("linked"))
            .orderBy("exc_reason"))


def scenario_counts(linked_rows: DataFrame, exclusions: DataFrame, scenarios: Mapping[str, Sequence[str]],
                    flags: Sequence[str]) -> DataFrame:
    """Cases and controls per exclusion scenario and flag.

    ``linked_rows`` are analysis rows after withdrawals and linkage
    (``sample_id`` may be null). Each row is repeated once per scenario (a
    fixed, small fan-out) and anti-joined to that scenario's excluded
    samples, so all scenarios cost one join and one aggregate.
    """
    spark = linked_rows.sparkSession
    pairs = spark.createDataFrame([(s, r) for s, rs in scenarios.items() for r in rs],
                                  "scenario string, exc_reason string")
    excluded = (exclusions.join(F.broadcast(pairs), "exc_reason")
                .select("scenario", "sample_id").distinct())
    fanned = linked_rows.select("sample_id", *flags,
                                F.explode(F.array(*[F.lit(s) for s in scenarios])).alias("scenario"))
    kept = fanned.join(excluded, ["scenario", "sample_id"], "left_anti")
    agg = kept.groupBy("scenario").agg(*[x for f in flags for x in (
        F.sum(F.col(f)).alias(f"{f}_cases"), F.count_if(F.col(f) == 0).alias(f"{f}_controls"))])
    order = spark.createDataFrame([(s, i) for i, s in enumerate(scenarios)], "scenario string, _o int")
    out = F.explode(F.array(*[
        F.struct(F.lit(f).alias("definition"),
                 F.coalesce(F.col(f"{f}_cases"), F.lit(0)).cast("long").alias("cases"),
                 F.coalesce(F.col(f"{f}_controls"), F.lit(0)).cast("long").alias("controls"))
        for f in flags
    ])).alias("r")
    return (F.broadcast(order).join(agg, "scenario", "left").select("scenario", "_o", out)
            .orderBy("_o", "r.definition").select("scenario", "r.definition", "r.cases", "r.controls"))


def stage_sums(stages: Sequence[tuple[str, DataFrame]], flags: Sequence[str]) -> DataFrame:
    """One row per named stage: its rows and the sum of each flag."""
    parts = [df.agg(F.count("*").alias("rows"), *[F.coalesce(F.sum(f), F.lit(0)).cast("long").alias(f) for f in flags])
             .select(F.lit(name).alias("stage"), F.lit(i).alias("_o"), "rows", *flags)
             for i, (name, df) in enumerate(stages)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_o").drop("_o")


def leaked_ids(output: DataFrame, linker: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Rows of ``output`` whose ``iid`` is the sample of a withdrawn eid."""
    withdrawn_samples = (linker.join(withdrawals.select("eid").distinct(), "eid", "left_semi")
                         .select(F.col("sample_id").alias("iid")))
    return output.join(withdrawn_samples, "iid", "left_semi")
