"""Readers for the delimited text files biobank extracts arrive as.

Every reader takes a declared schema or yields a fixed one, so a file whose
layout drifts fails at the scan instead of silently changing join keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.functions.text import strip_one_trailing_cr


def read_table(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t", header: bool = True,
               null_value: str = "NA") -> DataFrame:
    """Tab, comma or space separated text with or without a header; ``NA`` is null."""
    return (spark.read.schema(schema).option("sep", sep).option("header", str(header).lower())
            .option("nullValue", null_value).option("mode", "FAILFAST").csv(path))


def read_key_list(spark: SparkSession, path: str, column: str = "eid",
                  key_type: T.DataType = T.LongType()) -> DataFrame:
    """Distinct keys of a one-key-per-line file.

    A trailing carriage return is removed and only the first tab-separated
    field is kept; blank lines, and lines that are not a valid key of
    ``key_type`` (such as a header), are dropped.
    """
    first = F.split(strip_one_trailing_cr(F.col("value")), "\t").getItem(0)
    keys = spark.read.text(path).select(first.alias("raw")).where(F.trim(F.col("raw")) != F.lit(""))
    if not isinstance(key_type, T.StringType):
        keys = keys.select(F.expr(f"try_cast(raw AS {key_type.simpleString()})").alias(column))
    else:
        keys = keys.select(F.col("raw").alias(column))
    return keys.where(F.col(column).isNotNull()).distinct()


def load_exclusions(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """``exc_reason, sample_id`` stacked from one ID file per reason; repeated
    entries are kept, as they are in the source lists."""
    parts = []
    for reason, path in paths.items():
        first = F.split(strip_one_trailing_cr(F.col("value")), "\t").getItem(0)
        parts.append(spark.read.text(path).select(F.lit(reason).alias("exc_reason"), first.alias("sample_id"))
                     .where(F.trim(F.col("sample_id")) != F.lit("")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
