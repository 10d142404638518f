"""Case ascertainment and cohort sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.joins import reference_table
from cohortspark.operators.codes import field_code_filter, slot_code_counts


def case_evidence(participants: DataFrame, slots: DataFrame, gp_ids: DataFrame,
                  case_codes: Mapping[int, Sequence[str]]) -> DataFrame:
    """``(eid, field_id, code)`` per piece of case evidence of a participant.

    Coded-field evidence keeps its field and exact code; a primary-care
    diagnosis match (``gp_ids``) has null field and code. Only eids in
    ``participants`` are kept. Repeated rows give repeated evidence; callers
    aggregate.
    """
    coded = slots.where(field_code_filter(case_codes)).select("eid", "field_id", "code")
    gp = gp_ids.select("eid", F.lit(None).cast("int").alias("field_id"), F.lit(None).cast("string").alias("code"))
    # Participants are the whole cohort, so they are never sent to every executor.
    return coded.unionByName(gp).join(participants.select("eid").hint("merge"), "eid", "left_semi")


def ascertain_cases(evidence: DataFrame, field_flags: Mapping[int, str]) -> DataFrame:
    """One row per case with a boolean per criterion (``gp_diagnosis`` for the
    primary-care lists)."""
    flags = [F.max(F.col("field_id") == F.lit(f)).alias(name) for f, name in field_flags.items()]
    flags.append(F.max(F.col("field_id").isNull()).alias("gp_diagnosis"))
    return (evidence.groupBy("eid").agg(*flags)
            .select("eid", *[F.coalesce(F.col(n), F.lit(False)).alias(n)
                             for n in list(field_flags.values()) + ["gp_diagnosis"]]))


def restrict_to(records: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``records`` whose eid is in ``ids``, duplicates preserved.

    Adaptive execution broadcasts the ID set when its measured size is small,
    so the large record table is filtered where it is scanned and never
    shuffled; beyond that the semi join stays a shuffle join on eid.
    """
    return records.join(ids.select("eid"), "eid", "left_semi")


def with_any_row(ids: DataFrame, records: DataFrame) -> DataFrame:
    """People of ``ids`` having at least one row in ``records``.

    The records are first cut to the ID set, and
    their distinct IDs are aggregated map-side before the shuffle, so a
    person with many rows sends at most one row per input partition.
    """
    return restrict_to(records.select("eid"), ids).distinct()


def case_summary(evidence: DataFrame, case_codes: Mapping[int, Sequence[str]], dictionary: DataFrame) -> DataFrame:
    """Cases per criterion code, the primary-care criterion and two totals.

    Rows: one per case code (n distinct cases with that exact code in that
    field), ``gp_diagnosis``, ``unique_cases`` (distinct cases) and
    ``non_unique_cases`` (sum of the criterion counts). ``code_meaning`` and
    ``field_id`` are filled for code rows; ``dictionary`` is
    ``(field_id, code, meaning)``.
    """
    spark = evidence.sparkSession
    variables = [(code, field) for field, codes in case_codes.items() for code in codes]
    variables.append(("gp_diagnosis", None))
    spine = spark.createDataFrame([(v, f, i) for i, (v, f) in enumerate(variables)],
                                  "variable string, field_id int, ord int")
    counts = (evidence.select("eid", F.coalesce("code", F.lit("gp_diagnosis")).alias("variable"), "field_id")
              .groupBy("variable", "field_id").agg(F.count_distinct("eid").alias("n")))
    detail = (spine.join(counts, (spine.variable == counts.variable) & spine.field_id.eqNullSafe(counts.field_id),
                         "left")
              .select(spine.variable, spine.field_id, spine.ord, F.coalesce(counts.n, F.lit(0)).alias("n")))
    unique = evidence.agg(F.count_distinct("eid").alias("n")).select(
        F.lit("unique_cases").alias("variable"), F.lit(None).cast("int").alias("field_id"),
        F.lit(len(variables)).alias("ord"), "n")
    non_unique = detail.agg(F.sum("n").alias("n")).select(
        F.lit("non_unique_cases").alias("variable"), F.lit(None).cast("int").alias("field_id"),
        F.lit(len(variables) + 1).alias("ord"), F.coalesce("n", F.lit(0)).alias("n"))
    rows = detail.unionByName(unique).unionByName(non_unique)
    meanings = dictionary.select("field_id", F.col("code").alias("variable"), F.col("meaning").alias("code_meaning"))
    return (rows.join(reference_table(meanings), ["field_id", "variable"], "left")
            .orderBy("ord")
            .select("variable", F.col("n").cast("long").alias("n"), "code_meaning", "field_id"))


def set_sizes(a: DataFrame, b: DataFrame, names: Sequence[str]) -> DataFrame:
    """Sizes of ``a ∩ b``, ``a − b``, ``b − a`` and ``a ∪ b`` of two eid sets.

    One full outer join of the two distinct sets and one aggregate give all
    four counts.
    """
    sa = a.select("eid").distinct().withColumn("in_a", F.lit(True))
    sb = b.select("eid").distinct().withColumn("in_b", F.lit(True))
    both = sa.join(sb, "eid", "full")
    ina, inb = F.col("in_a").isNotNull(), F.col("in_b").isNotNull()
    row = both.agg(
        F.count_if(ina & inb).alias("n0"), F.count_if(ina & ~inb).alias("n1"),
        F.count_if(~ina & inb).alias("n2"), F.count("*").alias("n3"),
    )
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("set_name"), F.col(f"n{i}").alias("n")) for i, name in enumerate(names)
    ])).alias("s")).select("s.set_name", "s.n")


def hospital_evidence(participants: DataFrame, slots: DataFrame, codes: Mapping[int, Sequence[str]]) -> DataFrame:
    """``(eid, field_id, code, n)`` for participants holding a listed code."""
    return slot_code_counts(slots.join(participants.select("eid"), "eid", "left_semi"), codes)


def flag_membership(spine: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Spine rows with a boolean ``name``: whether the eid is in ``ids``."""
    marks = ids.select("eid").distinct().withColumn(name, F.lit(True))
    return spine.join(marks, "eid", "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def combine_cohorts(a: DataFrame, b: DataFrame, how: str) -> DataFrame:
    """Distinct eids of ``a`` and ``b`` combined by 'union', 'intersect' or
    'difference' (in ``a``, not in ``b``)."""
    left, right = a.select("eid"), b.select("eid")
    if how == "union":
        return left.union(right).distinct()
    if how == "intersect":
        return left.distinct().join(right, "eid", "left_semi")
    if how == "difference":
        return left.distinct().join(right, "eid", "left_anti")
    raise ValueError(f"unknown combination {how!r}")


def first_per_key(df: DataFrame, key: str, order: list[Column | str], keep: str = "first") -> DataFrame:
    """The first row per key in ``order`` ('first'), or every later row ('rest').

    Ties in ``order`` are broken by the remaining columns, so the choice does
    not depend on partitioning.
    """
    tie_break = [F.col(c) for c in df.columns if c != key]
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order, *tie_break))
    ranked = df.withColumn("_rank", rank)
    kept = ranked.where(F.col("_rank") == 1) if keep == "first" else ranked.where(F.col("_rank") > 1)
    return kept.drop("_rank")
