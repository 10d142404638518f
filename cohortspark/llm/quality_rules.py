"""Quality rules: text statistics, and likeness to trusted texts.

Words and pairs of neighbouring words are hashed into a fixed number of slots.
Counting the slots in trusted texts and in the whole corpus gives two
multinomial distributions; a text's score is the mean, over its words and
pairs, of the logarithm of their ratio. It doesn't depend on the length of the
text, and the same text always gets the same verdict.

Everything here is a built-in function of Spark: no text leaves the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# The weights of all slots travel with the query as one constant.
SLOTS = 1 << 15
# Bound of the sample of trusted texts, on average.
TRUSTED_TEXTS = 200_000
# Fewer words than this, or a larger percentage of words in repeated windows, fail a text.
LEAST_WORDS = 50
MOST_REPEATED = 50


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words between blanks, as an array."""
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(inner != "", F.split(inner, r"[ \t-\r]+")).otherwise(F.array().cast("array<string>"))


def slot(*gram: Column) -> Column:
    """Slot of a word or of a pair of words; after the last word comes null, which the hash leaves out."""
    return F.xxhash64(*gram).bitwiseAND(F.lit(SLOTS - 1)).cast("int")


def repeated_words(found: Column) -> Column:
    """How many words stand in three-word windows that occur twice or more.

    Where windows repeat, one number holds a window's hash and, in as many low
    bits as the text needs, its place. In sorted order equal windows are
    neighbours; their places are sorted again and united. The hash keeps 64
    bits less those of the place, so even in a text of a million words two
    different windows are hardly ever taken for equal.
    """
    windows = F.transform(F.slice(found, 1, F.greatest(F.size(found) - 2, F.lit(0))), lambda word, i:
                          F.xxhash64(word, F.get(found, i + 1), F.get(found, i + 2)))
    low = F.pow(F.lit(2), F.ceil(F.log2(F.size(found) + F.lit(1)))).cast("long") - 1

    def places(hashes: Column, low: Column) -> Column:
        same = lambda one, other: one.bitwiseXOR(other).bitwiseAND(F.bitwise_not(low)) == 0
        equal = lambda ordered: F.filter(ordered, lambda window, i: same(window, F.get(ordered, i - 1)) | same(window, F.get(ordered, i + 1)))
        placed = F.transform(hashes, lambda window, i: window.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))
        return F.sort_array(F.transform(bound(F.sort_array(placed), equal), lambda window: window.bitwiseAND(low)))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda place, i: F.least(F.coalesce(F.get(at, i + 1) - place, F.lit(3)), F.lit(3)))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, part: total + part)

    return bound(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), bound(
        bound(low, lambda low: places(hashes, low)), covered)).otherwise(F.lit(0).cast("long")))


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics that need no list of words: symbols, and lines with a word
    that repeat an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return {"n_symbols": F.size(F.split(text, f"[{SYMBOLS}]")) - 1,
            "n_dup_lines": bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))}


def slot_weights(documents: DataFrame, trusted: DataFrame, id_column: str, text_column: str) -> list[float]:
    """Per slot, the logarithm of its probability in trusted texts over that in all texts."""
    trusted = trusted.select(F.col(id_column).alias("id"), F.lit(1).alias("trusted")).where("id is not null")
    share = TRUSTED_TEXTS / max(1, trusted.count())
    # The sample is bounded, so it can go to where the documents are.
    sample = F.broadcast(trusted.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).distinct())
    pairs = bound(words(F.coalesce(text_column, F.lit(""))), lambda found: F.arrays_zip(
        found.alias("word"), F.slice(found, 2, F.greatest(F.size(found), F.lit(1))).alias("next")))
    counts = documents.select(F.col(id_column).alias("id"), text_column).join(sample, "id", "left") \
        .select("trusted", F.explode(pairs).alias("pair")) \
        .select("trusted", F.explode(F.array(slot("pair.word"), slot("pair.word", "pair.next"))).alias("slot")) \
        .groupBy("slot").agg(F.count(F.lit(1)).alias("n"), F.count("trusted").alias("n_trusted")).collect()
    n, n_trusted = sum(row["n"] for row in counts), sum(row["n_trusted"] for row in counts)
    weights = [0.0] * SLOTS
    for row in counts if n_trusted else ():
        weights[row["slot"]] = math.log((row["n_trusted"] + 0.5) / (row["n"] * n_trusted / n + 0.5))
    return weights


def judged_documents(documents: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     least_score: float = -0.06) -> DataFrame:
    """Judge every document by fixed rules and by its likeness to trusted ones.

    ``trusted`` lists the ids of trusted documents. Returns, per input row:
    id_column, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    score, base_failed and kept. A document is kept unless it fails the rules
    (fewer than ``LEAST_WORDS`` words, or more than ``MOST_REPEATED`` percent of
    them in repeated three-word windows) or scores less than ``least_score``.

    Null, empty and blank texts have no words and fail. Without trusted
    documents every score is 0. Repeated rows are judged alike; ids that are
    null or unknown mark nothing as trusted. Other columns are ignored. Counts
    cover the whole corpus and about ``TRUSTED_TEXTS`` trusted documents.
    """
    weights = F.split(F.lit(",".join(f"{w:.4f}" for w in slot_weights(documents, trusted, id_column, text_column))), ",").cast("array<double>")

    def by_words(found: Column) -> Column:
        weight = F.transform(found, lambda word, i: F.get(weights, slot(word)) + F.get(weights, slot(word, F.get(found, i + 1))))
        return F.struct(F.size(found).cast("long").alias("n_words"), F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
                        repeated_words(found).alias("n_repeat_words"),
                        (F.aggregate(weight, F.lit(0.0), lambda total, part: total + part) / F.greatest(2 * F.size(found), F.lit(1))).alias("score"))

    text = F.coalesce(F.col(text_column), F.lit(""))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return documents.select(F.col(id_column), bound(words(text), by_words).alias("found"),
                            *(value.cast("long").alias(name) for name, value in text_statistics(text).items())) \
        .select(id_column, "found.n_words", "found.word_chars", "n_symbols", "n_dup_lines", "found.n_repeat_words", "found.score") \
        .select("*", failed.alias("base_failed"), (~failed & (F.col("score") >= least_score)).alias("kept"))
