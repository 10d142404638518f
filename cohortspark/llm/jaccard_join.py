"""Join of documents whose sets of word shingles are similar.

Two sets with Jaccard similarity of at least t share a token among the first
n - ceil(t * n) + 1 tokens of each, whatever order all tokens are put in. The
join uses several orders at once: the first finds the candidates, the others
have to confirm them, and only pairs that pass every order are compared in
full. All orders put the most frequent shingles last, so a line or passage
that very many documents share brings no candidates together.

Groups of similar documents are not expanded into all pairs. Documents with
equal sets are one from the start. For every token, documents are first
compared with the one that has it earliest; only documents that are in
different groups after that are compared with each other.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm import token_blocks
from cohortspark.llm.graph import connected_components
from cohortspark.llm.token_blocks import blank_separated, lower_ascii, text_blocks, windows, words
from cohortspark.session import materialize, ship_by_value

# At most this many of the most frequent shingles are put last in the orders;
# the table of them is what is broadcast. It decides speed, never results.
FREQUENT_SHINGLES = 1 << 19
ORDERS = 3
# Up to this many ids are broadcast to the documents; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
# Copies of one text are dealt into so many parts.
COPY_PARTS = 64


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer words
    than ``width`` has its whole sequence as one, one without words has none."""
    inside, values = blank_separated()
    for low, high, data, offsets in text_blocks(column):
        hashes, firsts = words(data, offsets, (inside, lower_ascii(values)))
        starts, shingles = windows(hashes, firsts, width)
        bounds = np.searchsorted(starts, firsts)
        for row in range(high - low):
            if bounds[row] < bounds[row + 1]:
                yield np.unique(shingles[bounds[row]:bounds[row + 1]])
            else:
                short = hashes[firsts[row]:firsts[row + 1]].tobytes()
                yield np.frombuffer(hashlib.blake2b(short, digest_size=8).digest() if short else b"", np.uint64)


def _frequent(documents: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and their counts of documents.

    Tasks count within each Arrow batch and pass on what occurs there twice or
    more, so counts of rare shingles are missing; they need none.
    """
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Sorted in place, and only what repeats is counted: a batch holds millions of shingles.
            shingles = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column(0), width)])
            shingles.sort()
            equal = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
            found, counts = np.unique(shingles[equal[1:len(shingles) + 1] | equal[:len(shingles)]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))], ["shingle", "n"])

    counts = materialize(documents.select("text").mapInArrow(repeated, "shingle long, n long")
                         .groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 7"), "frequent")
    sizes = counts.groupBy(F.floor(F.log2("n") * 4).alias("size")).count().orderBy(F.desc("size")).collect()
    least, total = None, 0
    for row in sizes:
        total += row["count"]
        if total > FREQUENT_SHINGLES:
            break
        least = row["size"]
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    top = counts.where(F.floor(F.log2("n") * 4) >= least).toArrow()
    shingles, n = top["shingle"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], n[order]


def _prefix(tokens: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], percent: int, order: int) -> np.ndarray:
    """The tokens of a set that are first in one of the global orders."""
    shingles, counts = frequent
    weight = np.zeros(len(tokens), np.int64)
    if len(shingles):
        at = np.minimum(np.searchsorted(shingles, tokens), len(shingles) - 1)
        weight = np.where(shingles[at] == tokens, counts[at], 0)
    length = len(tokens) - -(-percent * len(tokens) // 100) + 1 if len(tokens) else 0
    return tokens[np.lexsort((token_blocks.mixed(tokens + np.uint64(order)), weight))[:length]]


def _prefixes(documents: DataFrame, frequent: Broadcast, width: int, percent: int) -> DataFrame:
    """Per document: set size, fingerprint of the set, and its prefix in the first order."""
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, found = [], [], []
            for tokens in shingle_sets(batch.column(1), width):
                sizes.append(len(tokens))
                prints.append(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest())
                found.append(_prefix(tokens, frequent.value, percent, 0).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int32()), pa.array(prints, pa.binary()),
                                              pa.array(found, pa.list_(pa.int64()))], ["id", "n", "fingerprint", "prefix"])

    return documents.mapInArrow(prefixes, "id long, n int, fingerprint binary, prefix array<long>")


def _few(ids: DataFrame) -> DataFrame:
    """Send ids to where the documents are, unless they are too many for that."""
    ids = materialize(ids.distinct(), "ids")
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _linked(pairs: DataFrame, documents: DataFrame, frequent: Broadcast, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose prefixes meet in every order and whose sets are similar."""
    pairs = materialize(pairs, "pairs")

    @F.arrow_udf("array<array<int>>")
    def other_prefixes(texts: pa.Array) -> pa.Array:
        # Half the bits are enough to rule pairs out.
        return pa.array([[_prefix(tokens, frequent.value, percent, order).astype(np.uint32).view(np.int32) for order in range(1, ORDERS)]
                         for tokens in shingle_sets(texts, width)], pa.list_(pa.list_(pa.int32())))

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for one, other in zip(shingle_sets(left, width), shingle_sets(right, width)):
            shared = len(np.intersect1d(one, other, assume_unique=True))
            found.append(shared > 0 and 100 * shared >= percent * (len(one) + len(other) - shared))
        return pa.array(found, pa.bool_())

    involved = _few(pairs.select(F.explode(F.array("a", "b")).alias("id")))
    texts = materialize(documents.join(involved, "id", "left_semi").withColumn("others", other_prefixes("text")), "texts")
    for end in "ab":
        pairs = pairs.join(texts.select(F.col("id").alias(end), F.col("others").alias(f"others_{end}")), end)
    for k in range(ORDERS - 1):
        pairs = pairs.where(F.arrays_overlap(F.col("others_a")[k], F.col("others_b")[k]))
    pairs = materialize(pairs.select("a", "b").distinct(), "candidates")
    for end in "ab":
        pairs = pairs.join(texts.select(F.col("id").alias(end), F.col("text").alias(f"text_{end}")), end)
    return materialize(pairs.where(similar("text_a", "text_b")).select("a", "b").distinct(), "links")


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar sets of ``width``-word shingles.

    Returns (id_column, n_shingles, component_id), one row per input row:
    the size of the text's set and the smallest id reachable by links, its own
    included. Words are separated by blanks; A-Z count as a-z. Two documents
    link when 100 * shared >= ``percent`` * united shingles.

    A text with fewer words than ``width`` is one shingle. A null text or one
    without words has an empty set and no links. Rows that repeat an id count
    as one document that has all their texts. A row without an id gets its
    size and no component. Other columns are ignored.
    """
    ship_by_value(token_blocks, sys.modules[__name__])
    documents = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    frequent = documents.sparkSession.sparkContext.broadcast(_frequent(documents, width))
    prefixes = materialize(_prefixes(documents, frequent, width, percent), "prefixes")
    known = prefixes.where("id is not null and n > 0").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(COPY_PARTS)))
    # The copies of one text may be a large share of all rows, so they meet their first in parts.
    parts = known.groupBy("fingerprint", "part").agg(F.min("id").alias("least"), F.max("id").alias("most"))
    first = parts.groupBy("fingerprint").agg(F.min("least").alias("first"), F.max("most").alias("last")).where("first < last")
    first = parts.select("fingerprint", "part").join(first, "fingerprint")
    equal = materialize(known.select("id", "fingerprint", "part").join(first, ["fingerprint", "part"]).where("id <> first")
                        .select(F.col("first").alias("a"), F.col("id").alias("b")), "equal")
    # An id whose set equals that of a smaller id needs no comparison of its own, unless it has other texts too.
    repeated = materialize(known.groupBy("id").count().where("count > 1").select("id"), "repeated")
    distinct = known.join(_few(equal.select(F.col("b").alias("id")).unionByName(repeated)), "id", "left_anti") \
        .unionByName(known.join(repeated, "id", "left_semi").dropDuplicates(["id", "fingerprint"]))
    tokens = distinct.select("id", "n", F.posexplode("prefix").alias("at", "token"))
    # Sorts by place, then id; one number is cheaper to compare than two.
    place = F.shiftleft(F.col("at").cast("long"), 40) + F.pmod("id", F.lit(1 << 40))
    earliest = materialize(tokens.groupBy("token").agg(F.min_by("id", place).alias("first_id"), F.min_by("n", place).alias("first_n"), F.min("at").alias("first_at"),
                                                       F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"), "earliest")
    shared = materialize(tokens.join(earliest, "token"), "shared")

    def may_link(n, at, other_n, other_at):
        return (100 + percent) * F.least(F.col(n) - F.col(at), F.col(other_n) - F.col(other_at)) >= percent * (F.col(n) + F.col(other_n))

    starred = materialize(shared.where((F.col("id") != F.col("first_id")) & may_link("n", "at", "first_n", "first_at"))
                          .select(F.least("id", "first_id").alias("a"), F.greatest("id", "first_id").alias("b")).distinct(), "starred")
    links = equal.unionByName(_linked(starred, documents, frequent, width, percent))
    groups = materialize(connected_components(links), "groups")

    # Tokens of documents that are in different groups still.
    labelled = shared.select("token", "id", "n", "at").join(groups.withColumnRenamed("vertex", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = labelled.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("token")
    labelled = materialize(labelled.join(mixed, "token"), "mixed")
    other = labelled.select("token", *(F.col(c).alias(f"other_{c}") for c in ("id", "n", "at", "component")))
    rest = labelled.join(other, "token").where((F.col("component") < F.col("other_component")) & may_link("n", "at", "other_n", "other_at")) \
        .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()
    late = _linked(rest.join(starred, ["a", "b"], "left_anti"), documents, frequent, width, percent)
    labels = prefixes.select("id", "n").join(groups.withColumnRenamed("vertex", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    # Late links join whole groups, so only the groups' own ids have to be followed up.
    for end in "ab":
        late = late.join(groups.select(F.col("vertex").alias(end), F.col("component").alias(f"{end}_in")), end, "left")
    merged = connected_components(late.select(F.coalesce("a_in", "a").alias("a"), F.coalesce("b_in", "b").alias("b")))
    return labels.join(merged.select(F.col("vertex").alias("component"), F.col("component").alias("merged")), "component", "left") \
        .select(F.col("id").alias(id_column), F.col("n").cast("long").alias("n_shingles"), F.coalesce("merged", "component").alias("component_id"))
