"""Data-quality operators: missingness, disagreement between extracts,
unexpected codes and orphaned curated keys.

Each check is a single distributed aggregate or join whose result is small
(one row per column, per key or per disagreement); nothing is collected
unless the caller asks for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.text import CODE_SENTINEL, NAME_SENTINEL


def missingness(df: DataFrame, table_name: str, columns: Sequence[str],
                sentinels: Sequence[str] = ("", CODE_SENTINEL, NAME_SENTINEL)) -> DataFrame:
    """``table_name, column_name, rows, nulls, empties`` per column.

    ``empties`` counts values equal to a sentinel for string columns and
    nulls for other columns. All columns are counted in one pass.
    """
    aggs = [F.count("*").alias("_rows")]
    for c in columns:
        is_string = df.schema[c].dataType.typeName() == "string"
        empty = F.col(c).isin(list(sentinels)) if is_string else F.col(c).isNull()
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"), F.count_if(empty).alias(f"{c}__empties")]
    row = df.agg(*aggs)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                 F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__empties").alias("empties"))
        for c in columns
    ])).alias("m")).select("m.*")


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 digest of a row's content, nulls marked."""
    return F.sha2(F.concat_ws("\u0001", *[F.coalesce(c.cast("string"), F.lit("\u0000")) for c in columns]), 256)


def marked(column: str) -> Column:
    """A value as a string that is never null, so that it can be a join key."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def unmarked(column: str) -> Column:
    """The string that ``marked`` was given."""
    return F.when(F.col(column) != "", F.substr(column, F.lit(2)))


def distinct_rows_keyed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows of ``columns`` with ``copies`` (how often each occurs) and
    ``row_key``, a SHA-256 digest of the content (nulls marked), so identical
    rows share one key.

    Copies are counted by an aggregate that combines map-side, so even when
    one row is repeated across a large share of the table no single task
    has to hold or sort the copies.
    """
    return (df.groupBy(*columns).agg(F.count("*").alias("copies"))
            .withColumn("row_key", row_digest([F.col(c) for c in columns])))


def compare_columns(a: DataFrame, b: DataFrame, key: Sequence[str], columns: Sequence[str], also: Sequence[str] = ()) -> DataFrame:
    """Rows of two extracts keyed alike where a column disagrees.

    One row per key and disagreeing column: ``column_name, left_value,
    right_value``; a key present on one side only disagrees on every column.
    Values are compared as strings, null-safely. Columns ``also`` say the same of
    a key in both extracts; they are returned and not compared.
    """
    left = a.select(*key, F.struct(*[F.col(c).cast("string").alias(c) for c in columns], *also).alias("_l"))
    right = b.select(*key, F.struct(*[F.col(c).cast("string").alias(c) for c in columns], *also).alias("_r"))
    joined = left.join(right, list(key), "full")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_l")[c].alias("left_value"), F.col("_r")[c].alias("right_value"),
                 (F.col("_l").isNull() | F.col("_r").isNull()).alias("one_sided"))
        for c in columns
    ])).alias("p")
    return (joined.select(*key, *(F.coalesce(F.col("_l")[c], F.col("_r")[c]).alias(c) for c in also), pairs)
            .where(F.col("p.one_sided") | ~F.col("p.left_value").eqNullSafe(F.col("p.right_value")))
            .select(*key, *also, "p.column_name", "p.left_value", "p.right_value"))


def code_slot_count(slots: DataFrame, field_id: int, code: str) -> DataFrame:
    """One row: distinct (eid, instance, slot) positions holding exactly
    ``code`` in ``field_id``, and the distinct people among them."""
    hits = slots.where((F.col("field_id") == F.lit(field_id)) & (F.col("code") == F.lit(code))) \
        .select("eid", "instance", "slot").distinct()
    return hits.agg(F.count("*").alias("slots"), F.count_distinct("eid").alias("people"))


def flag_any(columns: Sequence[str]) -> Column:
    """True when any of ``columns`` equals 1 (nulls count as not 1)."""
    return F.coalesce(F.greatest(*[F.col(c) == 1 for c in columns]), F.lit(False))


def restore_from_source(curated: DataFrame, original: DataFrame, key: str, column: str) -> DataFrame:
    """Overwrite ``column`` of a curated sheet with the value of the original
    table for the same ``key``; keys absent from the original give null.

    The original must hold each key once (checked by one aggregate), so the
    left join can neither drop nor repeat curated rows. The curated value is
    kept beside the restored one as ``<column>_curated``.
    """
    repeated = original.groupBy(key).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError(f"the original table holds some {key} more than once")
    return (curated.withColumnRenamed(column, f"{column}_curated")
            .join(original.select(key, column), key, "left"))


def orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Distinct ``key`` values of ``child`` that occur nowhere in ``parent``."""
    return child.select(key).distinct().join(parent.select(key), key, "left_anti")
