"""Operators over coded fields, code lists and code dictionaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.functions.joins import reference_table
from cohortspark.functions.text import strip_one_trailing_cr

def code_pairs(codes: Mapping[int, Sequence[str]]) -> list[tuple[int, str]]:
    return [(field, code) for field, values in codes.items() for code in values]


def field_code_filter(codes: Mapping[int, Sequence[str]]) -> Column:
    """Predicate ``(field_id = f AND code IN (...)) OR ...`` for literal lists.

    A literal predicate (rather than a join) reaches the Parquet scan as a
    pushed filter.
    """
    terms = [(F.col("field_id") == F.lit(f)) & F.col("code").isin(list(v)) for f, v in codes.items()]
    return reduce(lambda a, b: a | b, terms)


def clean_code_list(codings: DataFrame, list_name: str, systems: Sequence[str]) -> DataFrame:
    """Codes of a named code list as ``(coding_system, code)``.

    One trailing carriage return is removed; blank codes are dropped so that
    empty event codes can never match.
    """
    return (
        codings.where((F.col("code_list") == F.lit(list_name)) & F.col("coding_system").isin(list(systems)))
        .select("coding_system", strip_one_trailing_cr("code").alias("code"))
        .where(F.col("code").isNotNull() & (F.trim(F.col("code")) != F.lit("")))
        .distinct()
    )


def match_codelists(events: DataFrame, code_list: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct ``eid`` of events whose code in any of ``columns`` is on that
    column's list (``code_list.coding_system`` names the column).

    The event columns are unpivoted to ``(coding_system, code)`` so the match
    is a single equi-join against the small list instead of an OR of two
    conditions, which Spark could only run as a nested loop.
    """
    stacked = events.select(
        "eid",
        F.explode(F.array(*[F.struct(F.lit(c).alias("coding_system"), F.col(c).alias("code")) for c in columns]))
        .alias("e"),
    ).select("eid", "e.coding_system", "e.code").where(F.col("code").isNotNull())
    return (stacked.join(reference_table(code_list), ["coding_system", "code"], "left_semi")
            .select("eid").distinct())


def slot_code_counts(slots: DataFrame, codes: Mapping[int, Sequence[str]]) -> DataFrame:
    """``(eid, field_id, code, n)``: distinct (instance, slot) positions per
    person holding exactly each listed code; only positive counts."""
    return (
        slots.where(field_code_filter(codes))
        .groupBy("eid", "field_id", "code")
        .agg(F.count_distinct("instance", "slot").alias("n"))
    )


def count_codes(spine: DataFrame, slots: DataFrame, codes: Mapping[int, Sequence[str]]) -> DataFrame:
    """Every spine ``eid`` gets one row per listed (field, code), zeros included.

    Positive counts are folded into one small map per person, joined once to
    the spine on eid and expanded to the listed pairs, so no person-by-code
    product is ever shuffled.
    """
    pairs = code_pairs(codes)
    counts = slot_code_counts(slots.join(spine.select("eid"), "eid", "left_semi"), codes)
    maps = counts.groupBy("eid").agg(
        F.map_from_entries(F.collect_list(F.struct(F.struct("field_id", "code"), "n"))).alias("_m"))
    keys = F.array(*[F.struct(F.lit(f).alias("field_id"), F.lit(c).alias("code")) for f, c in pairs])
    return (spine.select("eid").join(maps, "eid", "left")
            .select("eid", "_m", F.explode(keys).alias("k"))
            .select("eid", "k.field_id", "k.code",
                    F.coalesce(F.element_at("_m", F.col("k")), F.lit(0)).cast("long").alias("n")))


def dictionary_for_fields(codings: DataFrame, field_systems: Mapping[int, str]) -> DataFrame:
    """``(field_id, code, meaning)`` by mapping each field to its coding system."""
    mapping = codings.sparkSession.createDataFrame(
        list(field_systems.items()),
        T.StructType([T.StructField("field_id", T.IntegerType()), T.StructField("coding_system", T.StringType())]),
    )
    return (codings.join(F.broadcast(mapping), "coding_system")
            .select("field_id", "code", "meaning")
            .dropDuplicates(["field_id", "code"]))


def system_dictionary(codings: DataFrame, coding_system: str) -> DataFrame:
    """``(code, meaning)`` of one coding system, one row per code."""
    return (codings.where(F.col("coding_system") == F.lit(coding_system))
            .select("code", "meaning").dropDuplicates(["code"]))


def label_codes(df: DataFrame, dictionary: DataFrame, on: Sequence[str] = ("field_id", "code")) -> DataFrame:
    """Attach ``meaning``; unmatched rows keep a null meaning."""
    return df.join(reference_table(dictionary), list(on), "left")


def code_labels(slots: DataFrame, codings: DataFrame, field_systems: Mapping[int, str]) -> DataFrame:
    """Every distinct (field_id, code) with its meaning and number of holders."""
    held = (slots.where(F.col("code").isNotNull())
            .groupBy("field_id", "code").agg(F.count_distinct("eid").alias("n")))
    return label_codes(held, dictionary_for_fields(codings, field_systems)).select("field_id", "code", "meaning", "n")


def melt_fields(wide: DataFrame, field_ids: Sequence[int], key: str = "eid") -> DataFrame:
    """Flatten ``f_<field>_<instance>_<slot>`` columns into long coded rows.

    Columns are cast to string before the unpivot so mixed types line up;
    null cells give no row.
    """
    wanted = []
    for name in wide.columns:
        parts = name.split("_")
        if len(parts) == 4 and parts[0] == "f" and all(p.isdigit() for p in parts[1:]) and int(parts[1]) in field_ids:
            wanted.append((name, int(parts[1]), int(parts[2]), int(parts[3])))
    if not wanted:
        schema = "eid long, field_id int, instance int, slot int, code string"
        return wide.sparkSession.createDataFrame([], schema)
    cells = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field_id"), F.lit(i).alias("instance"), F.lit(s).alias("slot"),
                 F.col(n).cast("string").alias("code"))
        for n, f, i, s in wanted
    ])).alias("c")
    return (wide.select(F.col(key).alias("eid"), cells)
            .select("eid", "c.field_id", "c.instance", "c.slot", "c.code")
            .where(F.col("code").isNotNull()))


def widen_fields(slots: DataFrame, spine: DataFrame) -> DataFrame:
    """Wide ``f_<field>_<instance>_<slot>`` extract of ``slots`` for the spine.

    One row per spine eid; where copies of a position disagree the smallest
    code in binary order is kept. The column set comes from the data, so this
    is meant for extracts of bounded width, as in a participant export.
    """
    positions = (slots.select("field_id", "instance", "slot").distinct()
                 .orderBy("field_id", "instance", "slot").collect())
    names = [f"f_{r.field_id}_{r.instance}_{r.slot}" for r in positions]
    cells = (slots.where(F.col("code").isNotNull())
             .withColumn("col", F.format_string("f_%d_%d_%d", "field_id", "instance", "slot"))
             .groupBy("eid").pivot("col", names).agg(F.min("code")))
    return spine.select("eid").distinct().join(cells, "eid", "left")


def any_positive(columns: Sequence[str]) -> Column:
    """1 when any column is above 0, 0 when all are 0, null when none is
    positive and some are null (three-valued, as counts with gaps are)."""
    return F.exists(F.array(*[F.col(c) for c in columns]), lambda x: x > 0).cast("int")
