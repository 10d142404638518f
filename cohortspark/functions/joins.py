"""Join helpers: broadcasting of reference tables and literal lookup tables.

Two kinds of small join side occur:

* Reference tables whose size is fixed by what they describe, not by the
  cohort: code lists, code dictionaries, the curated drug-class sheet, rule
  and label tables. They are broadcast explicitly with ``reference_table``,
  which first checks their row count against a bound, so a dictionary that
  unexpectedly grows falls back to a shuffle join instead of exhausting
  executor memory.
* ID sets derived from the data (cases, the severity universe, withdrawals,
  excluded samples). Their size grows with the cohort, so no static hint is
  given: adaptive query execution measures the materialised side at run time
  and turns the sort-merge join into a broadcast hash join only when it is
  below ``spark.sql.adaptive.autoBroadcastJoinThreshold``, keeping the
  shuffle join beyond it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest total size on disk of the files behind a reference table that is
# broadcast explicitly. Derived reference tables (filters, projections, the
# long form of the class sheet) stay within a small multiple of their inputs.
REFERENCE_MAX_INPUT_BYTES = 64 << 20


def _input_bytes(spark: SparkSession, files: Sequence[str]) -> int:
    """Total size of ``files`` now, from file-system metadata (no Spark job)."""
    total = 0
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name in files:
        path = jvm.org.apache.hadoop.fs.Path(name)
        total += int(path.getFileSystem(conf).getFileStatus(path).getLen())
    return total


def reference_table(df: DataFrame, max_input_bytes: int = REFERENCE_MAX_INPUT_BYTES) -> DataFrame:
    """Mark a reference table for broadcast when the files it reads are small.

    The check reads file sizes from the file system, without running a job;
    tables built from literal rows have no input files and are broadcast.
    Above the bound the table is left to the shuffle join.
    """
    if _input_bytes(df.sparkSession, df.inputFiles()) <= max_input_bytes:
        return F.broadcast(df)
    return df


def literal_table(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType | str) -> DataFrame:
    """A small DataFrame of constants (code lists, rule rows, labels)."""
    return spark.createDataFrame(list(rows), schema)
