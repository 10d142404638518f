"""Removal of people who withdrew consent from every stored table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.session import materialize, scratch_path
from cohortspark.sources.tables import CohortTables

# The column that says whom a row is about, as phenotype ID or as sample ID.
BY_PERSON = {"participants": "eid", "coded_slots": "eid", "gp_clinical": "eid", "prescriptions": "eid", "linker": "eid"}
BY_SAMPLE = {"exclusions": "sample_id", "genotypes": "sample_id", "pcs": "iid"}


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def withdrawal_purge(spark: SparkSession, root: str, out: str | None = None, withdrawals: DataFrame | None = None) -> DataFrame:
    """Write all tables about people without those who withdrew, and account for it.

    The purged tables go to ``out``, a new folder (by default one under the
    checkpoint folder), with all their columns; every other row stays as it is,
    rows without an ID too. ``withdrawals`` lists eids and defaults to the table
    of that name. Samples are found through the linker as it was before.

    Returns, per table: table_name, rows_before, rows_removed and ids_removed.
    Raises an error where a written table still holds a withdrawn ID or lacks
    another row.
    """
    tables = CohortTables(spark, root)
    out = out or scratch_path(spark, "purged")
    people = (tables.withdrawals if withdrawals is None else withdrawals).select(F.col("eid").alias("id")).where("id is not null").distinct()
    people = materialize(people, "withdrawn_people")
    samples = materialize(tables.linker.join(people, F.col("eid") == F.col("id"), "left_semi").select(F.col("sample_id").alias("id"))
                          .where("id is not null").distinct(), "withdrawn_samples")
    listed = [(name, column, people) for name, column in BY_PERSON.items()] + [(name, column, samples) for name, column in BY_SAMPLE.items()]

    def counts(folder: str) -> DataFrame:
        """Only the ID columns are read for this."""
        gone = F.col("id").isNotNull()
        return _union([spark.read.parquet(os.path.join(folder, f"{name}.parquet")).select(F.col(column).alias("own"))
                       .join(ids, F.col("own") == F.col("id"), "left")
                       .agg(F.count("*").alias("rows_before"), F.count_if(gone).alias("rows_removed"), F.countDistinct("id").alias("ids_removed"))
                       .select(F.lit(name).alias("table_name"), "*") for name, column, ids in listed])

    removed = materialize(counts(root), "purge_counts")
    for name, column, ids in listed:
        spark.read.parquet(tables.path(name)).join(ids.select(F.col("id").alias("__withdrawn")), F.col(column) == F.col("__withdrawn"), "left_anti") \
            .write.mode("errorifexists").parquet(os.path.join(out, f"{name}.parquet"))
    expected = {row.table_name: row.rows_before - row.rows_removed for row in removed.collect()}
    for row in counts(out).collect():
        if row.rows_removed or row.rows_before != expected[row.table_name]:
            raise ValueError(f"purged {row.table_name}: {row.rows_removed} rows of withdrawn people, {row.rows_before} rows instead of {expected[row.table_name]}")
    return removed
