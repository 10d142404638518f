"""Incremental review extract of new primary-care prescription drops.

Biobanks release primary-care records in drops. This job watches a folder of
prescription Parquet files and appends, for each new file, the cases' rows
with review sentinels (the same rows as the batch extract) to an output
table. The case list is a static table joined to each micro-batch; progress
is kept in a checkpoint under the cluster's shared checkpoint folder, so a
restarted job resumes after the last committed file and never repeats one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortspark.operators.vocabulary import review_extract
from cohortspark.session import checkpoint_root
from cohortspark.sources.tables import SCHEMAS


def case_rows_of_drops(spark: SparkSession, drops_path: str, cases: DataFrame) -> DataFrame:
    """Streaming rows of new prescription files that belong to ``cases``,
    with blank codes and names replaced by the review sentinels."""
    drops = spark.readStream.schema(SCHEMAS["prescriptions"]).option("maxFilesPerTrigger", 16).parquet(drops_path)
    return review_extract(drops.join(cases.select("eid"), "eid", "left_semi"))


def start_case_extract(spark: SparkSession, drops_path: str, cases: DataFrame, out_path: str,
                       name: str = "case_prescription_drops", available_now: bool = False) -> StreamingQuery:
    """Start the append-only extract; with ``available_now`` it processes the
    files present and stops."""
    writer = (case_rows_of_drops(spark, drops_path, cases).writeStream.format("parquet")
              .option("checkpointLocation", os.path.join(checkpoint_root(spark), "streams", name))
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_path)
