"""Delimited text extracts that keep every value as it is.

One line per record, fields separated by tabs. ``\\N`` is null, so that an
empty field can be an empty string; a tab, line feed, carriage return or
backslash inside a value is written ``\\t``, ``\\n``, ``\\r`` or ``\\s``. Every
record is thus one line and large files can be read in pieces. A header line
begins with ``#``, which is written ``\\h`` inside values, so a header is told
from data in whatever file and place it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL = "\\N"
# The backslash comes first when writing and last when reading.
ESCAPES = (("\\", "\\s"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"), ("#", "\\h"))
# Name of a repeated field's column: field, instance and slot.
FIELD_COLUMN = re.compile(r"f\.(\d+)\.(\d+)\.(\d+)")
# Files whose first line is looked at before a header is searched for in all lines.
FIRST_FILES = 10


def to_text(value: Column) -> Column:
    """A value as it stands in an extract."""
    text = value.cast("string")
    for character, escape in ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(escape))
    return F.coalesce(text, F.lit(NULL))


def from_text(text: Column) -> Column:
    """The string that a field of an extract stands for."""
    value = text
    for character, escape in reversed(ESCAPES):
        value = F.replace(value, F.lit(escape), F.lit(character))
    # Most values have no escapes, and looking for each of them takes time.
    return F.when(~F.contains(text, F.lit("\\")), text).when(text != NULL, value)


def write_lines(fields: DataFrame, header: Sequence[str], path: str) -> None:
    """Write an array column of finished fields under a header."""
    top = fields.sparkSession.createDataFrame([("#" + "\t".join(header),)], "value string")
    top.unionByName(fields.select(F.array_join(fields.columns[0], "\t").alias("value"))).write.mode("errorifexists").text(path)


def write_extract(table: DataFrame, path: str) -> None:
    """Write a table of plain columns as an extract."""
    texts = (to_text(F.col(f"`{c}`")) if kind == "string" else F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(NULL)) for c, kind in table.dtypes)
    write_lines(table.select(F.array(*texts).alias("fields")), table.columns, path)


def _header(lines: DataFrame) -> str | None:
    """A header line of an extract.

    One of the first files nearly always begins with it. Only extracts where
    none does are searched through.
    """
    for name in sorted({file.rpartition("/")[2] for file in lines.inputFiles()})[:FIRST_FILES]:
        first = lines.where(F.col("_metadata.file_name") == name).first()
        if first and first[0].startswith("#"):
            return first[0]
    found = lines.where(F.col("value").startswith("#")).first()
    return found and found[0]


def _records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Column names of an extract, and its records as arrays of fields."""
    lines = spark.read.text(path)
    header = _header(lines)
    if header is None:
        raise ValueError(f"{path} has no header line")
    return header[1:].split("\t"), lines.where(~F.col("value").startswith("#")).select(F.split("value", "\t").alias("fields"))


def _places(names: Sequence[str], wanted: Iterable[str], path: str) -> list[int]:
    missing = set(wanted) - set(names)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return [names.index(name) for name in wanted]


def read_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, picked by name, in its types. Missing columns
    and values that aren't of their type raise an error."""
    names, records = _records(spark, path)
    places = _places(names, schema.fieldNames(), path)
    return records.select(*(from_text(F.col("fields")[at]).cast(field.dataType).alias(field.name) for at, field in zip(places, schema.fields)))


def read_repeated_fields(spark: SparkSession, path: str, key: str, field_ids: Iterable[int]) -> DataFrame:
    """Coded fields of a wide extract, in long form without nulls.

    The extract has one row per person and a column ``f.<field>.<instance>.<slot>``
    for every repeat of every field; only the columns of ``field_ids`` are
    parsed. Returns key, field_id, instance, slot and code.
    """
    names, records = _records(spark, path)
    wanted = set(field_ids)
    columns = [(at, *map(int, match.groups())) for at, name in enumerate(names) if (match := FIELD_COLUMN.fullmatch(name)) and int(match[1]) in wanted]
    kind = "array<struct<at:int,field_id:int,instance:int,slot:int>>"
    layout = F.from_json(F.lit("[" + ",".join(f'{{"at":{a},"field_id":{f},"instance":{i},"slot":{s}}}' for a, f, i, s in columns) + "]"), kind)
    filled = F.filter(layout, lambda column: F.get(F.col("fields"), column["at"]) != NULL)
    return records.select(from_text(F.col("fields")[_places(names, [key], path)[0]]).cast("long").alias(key), "fields", F.explode(filled).alias("c")) \
        .select(key, "c.field_id", "c.instance", "c.slot", from_text(F.get("fields", F.col("c.at"))).alias("code"))


def read_id_lists(spark: SparkSession, path: str, group: str, column: str) -> DataFrame:
    """Bare lists of ids, one folder ``<group>=<name>`` per list, stacked with their names."""
    lists = spark.read.schema(f"value string, {group} string").text(path)
    return lists.select(group, from_text(F.col("value")).alias(column))
