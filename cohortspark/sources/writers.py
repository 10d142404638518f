"""Sinks: delimited text files, ID lists, per-group reports and Parquet stores.

Association software reads unquoted delimited text with a header and ``NA``
for missing values; ID lists are one ID per line. Every writer is a
distributed Spark write: nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.text import slug


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = True, null_value: str = "NA",
                    mode: str = "overwrite") -> None:
    """Unquoted delimited text with a header; nulls are written as ``null_value``."""
    (df.write.mode(mode)
     .option("sep", sep).option("header", str(header).lower())
     .option("nullValue", null_value).option("emptyValue", "")
     .option("quote", "\u0000").option("escape", "\u0000")
     .csv(path))


def write_id_list(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """One ID per line, no header, nulls left out."""
    df.where(F.col(column).isNotNull()).select(F.col(column).cast("string")).write.mode(mode).text(path)


def write_by_group(df: DataFrame, group: str | Column, path: str, sep: str = "\t", mode: str = "overwrite") -> None:
    """One delimited report, a single sorted file, per group, in a folder named by the group's slug
    (lower case, ``_`` for spaces)."""
    group_col = F.col(group) if isinstance(group, str) else group
    grouped = df.withColumn("group", slug(group_col)).repartition("group").sortWithinPartitions("group", *df.columns)
    (grouped.write.mode(mode).partitionBy("group")
     .option("sep", sep).option("header", "true").option("nullValue", "NA")
     .option("quote", "\u0000").option("escape", "\u0000")
     .csv(path))


def content_fingerprint(df: DataFrame) -> str:
    """Order-independent fingerprint of a table: column names, row count and the
    sum of 64-bit row hashes, computed in one distributed aggregate. Hashing
    skips nulls, so each column also says whether it is null."""
    values = [value for c in df.columns for value in (F.col(c).isNull(), F.col(c))]
    row = df.agg(F.count("*").alias("n"),
                 F.coalesce(F.sum(F.xxhash64(*values).cast("decimal(38,0)")),
                            F.lit(0)).alias("h")).first()
    return f"{','.join(df.columns)}:{row['n']}:{row['h']}"


def write_delimited_once(df: DataFrame, path: str, sep: str = " ", null_value: str = "NA") -> bool:
    """Write ``df`` unless an identical output already exists at ``path``.

    After a successful write a fingerprint of the content is stored beside the
    output (``<path>.fingerprint``). A rerun after a restart compares the new
    content with it and skips the write when both agree. Returns whether it
    wrote.
    """
    spark = df.sparkSession
    marker = f"{path}.fingerprint"
    fingerprint = f"{content_fingerprint(df)}:{sep!r}:{null_value!r}"
    if path_exists(spark, f"{path}/_SUCCESS") and path_exists(spark, marker):
        previous = spark.read.text(marker).first()
        if previous is not None and previous[0] == fingerprint:
            return False
    write_delimited(df, path, sep=sep, null_value=null_value)
    spark.createDataFrame([(fingerprint,)], "value string").coalesce(1).write.mode("overwrite").text(marker)
    return True


def write_partitioned_parquet(df: DataFrame, path: str, by: str | list[str], mode: str = "overwrite", rows_in_group: int | None = None) -> None:
    """Parquet store partitioned by ``by`` (for example ``chrom``), so readers
    of one partition prune the rest. ``rows_in_group`` is for rows of many megabytes."""
    writer = df.write.mode(mode)
    (writer.option("parquet.block.row.count.limit", rows_in_group) if rows_in_group else writer).partitionBy(*([by] if isinstance(by, str) else by)).parquet(path)
