"""Dense per-person grids built from sparse facts.

Evidence is kept sparse, as ``(eid, key)`` facts. Reports need one row per
person and key with zeros kept. Building that grid by joining a
person-by-key cross product to the facts would shuffle the product; instead
the facts are folded into one small collection per person (bounded by the
number of keys), joined once to the spine on ``eid`` and expanded locally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key_array(keys: Sequence[str]) -> Column:
    return F.array(*[F.lit(k) for k in keys])


def key_sets(facts: DataFrame, key_col: str) -> DataFrame:
    """``(eid, _keys)``: the distinct keys of each person's facts."""
    return facts.groupBy("eid").agg(F.collect_set(key_col).alias("_keys"))


def flag_grid(spine: DataFrame, facts: DataFrame, key_col: str, keys: Sequence[str], flag: str) -> DataFrame:
    """``(eid, key_col, flag)`` for every spine eid and key, in key order.

    ``flag`` is true where ``facts`` holds ``(eid, key)`` and false otherwise,
    never null. Facts whose key is not listed are ignored.
    """
    sets = key_sets(facts.where(F.col(key_col).isin(list(keys))), key_col)
    return (spine.select("eid").join(sets, "eid", "left")
            .select("eid", "_keys", F.explode(_key_array(keys)).alias(key_col))
            .select("eid", key_col,
                    F.coalesce(F.array_contains("_keys", F.col(key_col)), F.lit(False)).alias(flag)))


def count_grid(spine: DataFrame, facts: DataFrame, key_col: str, value_col: str, keys: Sequence[str],
               out_col: str = "n") -> DataFrame:
    """``(eid, key_col, out_col)`` for every spine eid and key; 0 where the
    person has no fact for the key. ``facts`` holds one ``value_col`` per
    ``(eid, key)``."""
    maps = (facts.where(F.col(key_col).isin(list(keys)))
            .groupBy("eid")
            .agg(F.map_from_entries(F.collect_list(F.struct(key_col, value_col))).alias("_m")))
    return (spine.select("eid").join(maps, "eid", "left")
            .select("eid", "_m", F.explode(_key_array(keys)).alias(key_col))
            .select("eid", key_col,
                    F.coalesce(F.element_at(F.col("_m"), F.col(key_col)), F.lit(0)).cast("long").alias(out_col)))


def people_with(facts: DataFrame, key_col: str, keys: Sequence[str]) -> DataFrame:
    """Distinct eids having a fact for any of ``keys``."""
    return facts.where(F.col(key_col).isin(list(keys))).select("eid").distinct()


def at_least_two_distinct(c: Column) -> Column:
    """Aggregate: the group holds at least two distinct values of ``c``,
    counting null as one further value.

    Built from min, max and null counts, which all combine partially before
    the shuffle, instead of an exact distinct count.
    """
    has_null = F.max(c.isNull().cast("int")) == 1
    return F.coalesce((F.min(c) < F.max(c)) | (has_null & (F.count(c) > 0)), F.lit(False))
