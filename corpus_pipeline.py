"""Corpus preparation: from raw documents to packed training sequences.

    from corpus_pipeline import run
    sequences = run(spark, "/data/tables")

Each stage reads what its predecessor kept, as a written table in the shared
checkpoint folder, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.decontamination import passage_finder
from cohortspark.llm.jaccard_join import similar_documents
from cohortspark.llm.language_id import UNKNOWN, language_detector
from cohortspark.llm.packing import packed_sequences
from cohortspark.llm.queries import contaminated, tokenizer_file
from cohortspark.llm.secret_scan import redacted
from cohortspark.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language; give those without a label theirs."""
    found = docs.withColumn("__lang", language_detector(docs)("text")["lang"])
    return found.where(F.col("__lang") != UNKNOWN).withColumn("lang", F.coalesce("lang", "__lang")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Documents without an id are in no group. Rows that are equal in all columns stay once.
    """
    groups = similar_documents(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns).distinct()


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    find = passage_finder(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = docs.withColumn("__found", find("text")).withColumns({"__hit": F.col("__found.n_hit"), "__words": F.col("__found.n_words")})
    return found.where(~contaminated("__hit", "__words")).select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return redacted(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return packed_sequences(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
