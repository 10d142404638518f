"""The corpus operators applied to whole tables of a folder.

Each function takes a Spark session and the folder of the tables, runs one
operator over every row, and returns its decisions with digests of the texts,
spans or files that the operator makes, so that two runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.chat_format import formatted_conversations, formatted_text, learned_texts, parsed_turns
from cohortspark.llm.decontamination import passage_finder
from cohortspark.llm.jaccard_join import similar_documents
from cohortspark.llm.language_id import language_detector
from cohortspark.llm.merkle_manifest import merkle_manifest, root_of, row_digest
from cohortspark.llm.nearest_neighbours import nearest
from cohortspark.llm.packing import packed_sequences
from cohortspark.llm.quality_rules import judged_documents
from cohortspark.llm.secret_scan import STRONG, find_secrets
from cohortspark.llm.substring_dedup import without_repeats
from cohortspark.llm.token_alignment import token_alignments, with_link_counts
from cohortspark.llm.toxicity import toxicity_scorer
from cohortspark.llm.url_filter import judged_urls

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# Verdicts by host and path; the longest that fits a URL decides.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
TOXIC_FROM = 0.3
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document, by its id, for learning on some and testing on others."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return similar_documents(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    documents = _table(spark, folder, "documents")
    detect = language_detector(documents.where(_fold(5) != 0))
    return documents.select("doc_id", (_fold(5) == 0).alias("held_out"), detect("text").alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def tokenizer_file() -> str:
    """The tokenizer that documents are packed with, in the folder $TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of a document in training sequences of 1024 tokens."""
    return packed_sequences(_table(spark, folder, "documents"), tokenizer_file()) \
        .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: turns and learned texts of each, as digests."""
    formatted = formatted_conversations(conversations).select("conv_id", formatted_text(F.col("segments")).alias("formatted"),
                                                              F.array_join(learned_texts(F.col("segments")), "").alias("loss"))
    turns = formatted.withColumn("turns", parsed_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of twenty or more words that occur earlier."""
    return without_repeats(_table(spark, folder, "documents")) \
        .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    return judged_urls(_table(spark, folder, "pages"), URL_RULES)


def contaminated(n_hit: str | Column, n_words: str | Column) -> Column:
    """Whether benchmark passages make up a twentieth of a text or more."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in passages of benchmark items."""
    find = passage_finder(_table(spark, folder, "benchmark"))
    found = _table(spark, folder, "documents").select("doc_id", find("text").alias("found")).select("doc_id", "found.*")
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contaminated("n_hit", "n_words").alias("contaminated"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts of each kind, and their places."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*STRONG))
    return find_secrets(_table(spark, folder, "documents")) \
        .select("doc_id", *map(count, STRONG), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, folder, "documents")
    score = toxicity_scorer(documents, _table(spark, folder, "labels").where(_fold(4) != 2))
    return documents.select("doc_id", (_fold(4) == 2).alias("held_out"), score("text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def manifest_digests(documents: DataFrame) -> DataFrame:
    """Digests and proofs of all documents, and whether a proof notices lost line ends.

    Half of the documents, by id, are checked without their line ends; their
    proofs must then lead elsewhere than to the root.
    """
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    checked = documents.select(*DOCUMENT_COLUMNS, row_digest(*DOCUMENT_COLUMNS[:-1], altered).alias("checked"))
    siblings = F.array_join(F.transform("proof", lambda step: step["siblings"]), "")
    return merkle_manifest(checked, DOCUMENT_COLUMNS, also=["checked"]) \
        .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), root_of(F.col("checked"), F.col("proof")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle manifest of the documents: one root, and a proof for each."""
    return manifest_digests(_table(spark, folder, "documents"))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens by two tokenizers, and how well they match."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    aligned = token_alignments(_table(spark, folder, "documents"), os.path.join(tokenizers, TOKENIZER_FILE), os.path.join(tokenizers, PIECE_FILE))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups")) \
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it is worth keeping."""
    trusted = _table(spark, folder, "labels").where("quality = 1")
    return judged_documents(_table(spark, folder, "documents"), trusted) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
