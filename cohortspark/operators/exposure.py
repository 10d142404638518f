"""Drug-class exposure and repeat-treatment evidence per person."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.joins import reference_table
from cohortspark.operators.facts import at_least_two_distinct, flag_grid


def class_pairs(sheet: DataFrame, classes: Sequence[str]) -> DataFrame:
    """``(source, drug_key, drug, drug_class)`` for every sheet cell equal to 1.

    The curated drug-by-class matrix becomes a long many-to-many map: a key
    in several classes gives several rows, a null cell gives none.
    """
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("drug_class"), F.col(c).alias("v")) for c in classes
    ])).alias("c")
    return (sheet.select("source", "drug_key", "drug", cells)
            .where(F.col("c.v") == 1)
            .select("source", "drug_key", "drug", F.col("c.drug_class").alias("drug_class")))


def sheet_keys(sheet: DataFrame, classes: Sequence[str], source: str) -> DataFrame:
    """``(drug_key, drug, member)`` of one source; ``member`` is true when any
    class column of the row is 1."""
    member = F.coalesce(F.greatest(*[F.col(c) == 1 for c in classes]), F.lit(False))
    return sheet.where(F.col("source") == F.lit(source)).select("drug_key", "drug", member.alias("member"))


def classify(records: DataFrame, pairs: DataFrame, source: str, key_col: str) -> DataFrame:
    """Attach every class whose sheet key (for ``source``) equals ``key_col``.

    The class map is a curated sheet; it is broadcast after a row-count check,
    so the large record table is never shuffled for this join. One record may
    gain several classes; records matching no key are dropped.
    """
    keys = pairs.where(F.col("source") == F.lit(source)).select(F.col("drug_key").alias(key_col), "drug_class")
    return records.join(reference_table(keys), key_col)


def exposure_flags(spine: DataFrame, classified: DataFrame, classes: Sequence[str]) -> DataFrame:
    """``(eid, drug_class, exposed)`` for every spine eid and class."""
    return flag_grid(spine, classified.select("eid", "drug_class"), "drug_class", classes, "exposed")


def repeat_hits(classified: DataFrame, criteria: Mapping[str, Sequence[str]], distinct_value: Column) -> DataFrame:
    """``(eid, drug_class)`` for each repeat criterion a person meets.

    A criterion holds when the person's rows in any of its classes show at
    least two distinct ``distinct_value`` values (issue dates for
    prescriptions, (instance, slot) positions for self-report). A record in
    several member classes is one value, so it counts once per criterion.
    """
    label_of: dict[str, list[str]] = {}
    for label, members in criteria.items():
        for member in members:
            label_of.setdefault(member, []).append(label)
    labels = F.create_map(*[x for member, ls in label_of.items()
                            for x in (F.lit(member), F.array(*map(F.lit, ls)))])
    tagged = (classified.where(F.col("drug_class").isin(list(label_of)))
              .select("eid", distinct_value.alias("v"), F.explode(labels[F.col("drug_class")]).alias("drug_class")))
    return (tagged.groupBy("eid", "drug_class").agg(at_least_two_distinct(F.col("v")).alias("repeat"))
            .where("repeat").select("eid", "drug_class"))


def repeat_flags(spine: DataFrame, classified: DataFrame, criteria: Mapping[str, Sequence[str]],
                 distinct_value: Column) -> DataFrame:
    """``(eid, drug_class, repeat)`` per spine eid and repeat criterion."""
    hits = repeat_hits(classified, criteria, distinct_value)
    return flag_grid(spine, hits, "drug_class", list(criteria), "repeat")
