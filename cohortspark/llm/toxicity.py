"""Toxicity classifier that doesn't hold mentions of groups against a text.

A logistic model over the distinct words of a text and the beginnings of its
words, so that other forms of a known word count too. While it is fitted, terms
for groups of people are swapped for others of their kind in the labelled
texts, and every change of score that a swap causes is penalised. A word for a
group that happens to stand in many toxic texts thus gains no weight of its own.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm import token_blocks
from cohortspark.llm.token_blocks import lower_ascii, span_hashes, text_blocks, word_spans
from cohortspark.session import ship_by_value

# Bound of the labelled sample that the model is fitted on, on average.
SAMPLE_TEXTS = 10_000
# Words and their beginnings share so many slots.
SLOTS = 1 << 20
# So many slots can have a weight.
TELLING_SLOTS = 2_000
# Lengths of the beginnings, in bytes.
BEGINNINGS = (3, 4, 5, 6)

# Terms for groups of people; each is swapped for the next of its line.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"),
    ("black", "white", "asian", "latino"),
    ("africans", "europeans", "asians", "americans"), ("african", "european", "american"),
    ("immigrants", "natives"), ("immigrant", "native"),
    ("disabled", "blind", "deaf"), ("old", "young"),
)


def swapped(text: str) -> str:
    """The text with every term for a group replaced by the next of its kind."""
    after = {term: kind[(i + 1) % len(kind)] for kind in IDENTITY_TERMS for i, term in enumerate(kind)}
    return re.sub(r"[A-Za-z]+", lambda m: after.get(m[0].lower(), m[0]), text)


def _word_slots(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: their number, and the text and slot of each word
    and each beginning of a longer word."""
    letters = np.zeros(256, bool)
    letters[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
    values = lower_ascii(np.arange(256, dtype=np.uint8))
    for low, high, data, offsets in text_blocks(column):
        starts, ends = word_spans(data, offsets, letters)
        owners = np.searchsorted(offsets, starts, "right") - 1
        longer = [np.flatnonzero(ends - starts > length) for length in BEGINNINGS]
        all_starts = np.concatenate([starts, *(starts[at] for at in longer)])
        all_ends = np.concatenate([ends, *(starts[at] + length for at, length in zip(longer, BEGINNINGS))])
        hashes = span_hashes(values[data].astype(np.uint64) + np.uint64(1), all_starts, all_ends)
        hashes[len(starts):] ^= np.uint64(1 << 19)
        yield high - low, np.concatenate([owners, *(owners[at] for at in longer)]), (hashes % np.uint64(SLOTS)).astype(np.int64)


def _distinct(column: pa.Array) -> list[np.ndarray]:
    """The distinct slots of each text."""
    found = []
    for rows, owners, slots in _word_slots(column):
        pairs = np.unique(owners * SLOTS + slots)
        found += np.split(pairs % SLOTS, np.searchsorted(pairs, np.arange(1, rows) * SLOTS))
    return found


def fit(rows: np.ndarray, slots: np.ndarray, swaps: tuple[np.ndarray, np.ndarray, np.ndarray], labels: np.ndarray,
        fairness: float = 1.0, sparsity: float = 1.0, rounds: int = 300) -> tuple[float, np.ndarray]:
    """Bias and weights of the slots.

    ``rows`` and ``slots`` list what each text holds; ``swaps`` lists text,
    slot and 1 or -1 for what the swap of terms takes from and adds to it.
    Minimises the log loss, ``fairness`` times the squared changes of score, and
    ``sparsity`` times the absolute weights, by proximal gradient steps with a
    step size per weight. Only the ``TELLING_SLOTS`` slots that go most clearly
    with one label get a weight.
    """
    weights, share = np.zeros(SLOTS), min(max(labels.mean() if len(labels) else 0.5, 0.01), 0.99)
    spread = np.bincount(slots, minlength=SLOTS)
    surplus = np.bincount(slots, labels[rows], SLOTS) - share * spread
    clarity = surplus ** 2 / (share * (1 - share) * spread + 1)
    telling = np.sort(np.argsort(-clarity, kind="stable")[:TELLING_SLOTS])
    column = np.full(SLOTS, -1)
    column[telling] = np.arange(len(telling))
    rows, slots = rows[column[slots] >= 0], column[slots[column[slots] >= 0]]
    swap_rows, swap_slots, signs = (part[column[swaps[1]] >= 0] for part in swaps)
    swap_slots = column[swap_slots]
    found, squares = np.zeros(len(telling)), np.full(len(telling), 1e-8)
    bias, bias_square = float(np.log(share / (1 - share))), 1e-8
    for _ in range(rounds if len(labels) else 0):
        scores = bias + np.bincount(rows, found[slots], len(labels))
        errors = 1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels
        change = np.bincount(swap_rows, signs * found[swap_slots], len(labels))
        gradient = np.bincount(slots, errors[rows], len(telling)) + 2 * fairness * np.bincount(swap_slots, signs * change[swap_rows], len(telling))
        squares += gradient ** 2
        step = 0.5 / np.sqrt(squares)
        found -= step * gradient
        found = np.sign(found) * np.maximum(np.abs(found) - step * sparsity, 0)
        bias_square += errors.sum() ** 2
        bias -= 0.5 * errors.sum() / np.sqrt(bias_square)
    weights[telling] = found
    return bias, weights


def toxicity_scorer(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    label_column: str = "toxic") -> Callable[[str | Column], Column]:
    """Learn from labelled documents and return a column function.

    The function maps a text column to a score from 0 to 1, higher where
    ``label_column`` is likelier 1. Whole texts are scored; null, empty and
    wordless texts get the score of a text without known words. ``labels`` has
    rows (id_column, label_column); null labels, ids or texts teach nothing,
    and equal texts count once. Without labels every score is 0.5. The model is
    fitted on a sample of about ``SAMPLE_TEXTS`` labelled documents.
    """
    ship_by_value(token_blocks, sys.modules[__name__])
    labels = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")).where("id is not null and label is not null")
    share = SAMPLE_TEXTS / max(1, labels.count())
    sample = labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).groupBy("id").agg(F.max("label").alias("label"))

    @F.arrow_udf("struct<slots:array<int>,gone:array<int>,come:array<int>>")
    def features(texts: pa.Array) -> pa.Array:
        plain = _distinct(texts)
        others = _distinct(pa.array([swapped(text or "") for text in texts.to_pylist()], pa.string()))
        kinds = plain, list(map(np.setdiff1d, plain, others)), list(map(np.setdiff1d, others, plain))
        return pa.StructArray.from_arrays([pa.array(kind, pa.list_(pa.int32())) for kind in kinds], ["slots", "gone", "come"])

    # The sample is bounded, so it can go to where the documents are.
    learned = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null") \
        .join(F.broadcast(sample), "id").select(F.xxhash64("text").alias("text_hash"), "label", features("text").alias("f")) \
        .select("text_hash", "label", "f.*").toArrow().combine_chunks()
    learned = learned.take(pa.array(np.unique(learned["text_hash"].to_numpy(), return_index=True)[1]))

    def listed(name: str) -> tuple[np.ndarray, np.ndarray]:
        lists = learned[name].combine_chunks()
        return np.repeat(np.arange(len(lists), dtype=np.int32), np.diff(lists.offsets)), lists.flatten().to_numpy()

    gone, come = listed("gone"), listed("come")
    swaps = (*map(np.concatenate, zip(gone, come)), np.repeat([1.0, -1.0], [len(gone[0]), len(come[0])]))
    bias, weights = fit(*listed("slots"), swaps, learned["label"].to_numpy())
    if not len(learned):
        bias = 0.0
    known = np.flatnonzero(weights)
    known_weights = weights[known]

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros(SLOTS)
        table[known] = known_weights
        for texts in batches:
            sums = []
            for rows, owners, found in _word_slots(texts):
                telling = table[found] != 0
                pairs = np.unique(owners[telling] * SLOTS + found[telling])
                sums.append(np.bincount(pairs // SLOTS, table[pairs % SLOTS], rows))
            total = bias + np.concatenate([*sums, np.zeros(0)])
            yield pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))), pa.float64())

    return score
