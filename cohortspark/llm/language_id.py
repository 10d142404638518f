"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a reference text
of a language. Text in the same language needs few, long phrases, other text
many short ones. Phrases grow with the logarithm of the reference text they are
found in, so their number times that logarithm compares languages whose
reference texts differ in length; the lowest wins. A suffix automaton of each
reference text finds the phrases in one pass.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm import token_blocks
from cohortspark.llm.token_blocks import text_blocks
from cohortspark.session import ship_by_value

# Bound of the labelled sample: about so many whole texts per language, none longer than so many bytes.
SAMPLE_TEXTS = 20
SAMPLE_TEXT_BYTES = 20_000
UNKNOWN = "und"

# Texts are parsed in pieces of ``_PIECE`` bytes, all pieces of a block side by side.
BLOCK_BYTES = 1 << 21
_PIECE = 256
# Letters keep their bytes (A-Z as a-z); everything else in ASCII is one blank.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def suffix_automaton(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The suffix automaton of ``text``: each byte's column, and transitions
    [state, column] -> state, -1 where no such substring exists. Bytes that
    don't occur in the text share the last column."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in text:
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        new, at, last = len(moves) - 1, last, len(moves) - 1
        while at >= 0 and byte not in moves[at]:
            moves[at][byte] = new
            at = link[at]
        if at < 0:
            continue
        target = moves[at][byte]
        if length[target] != length[at] + 1:
            copy = len(moves)
            moves.append(dict(moves[target]))
            link.append(link[target])
            length.append(length[at] + 1)
            while at >= 0 and moves[at].get(byte) == target:
                moves[at][byte] = copy
                at = link[at]
            link[target] = copy
            target = copy
        link[new] = target
    letters = sorted(moves[0])
    columns = np.full(256, len(letters), np.int32)
    columns[letters] = np.arange(len(letters))
    table = np.full((len(moves), len(letters) + 1), -1, np.int32)
    for state, out in enumerate(moves):
        table[state, columns[list(out)]] = list(out.values())
    return columns, table


def phrase_counts(column: pa.Array, automata: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
    """For each block of texts: phrases needed, [text, language]."""
    for low, high, data, offsets in text_blocks(column, BLOCK_BYTES):
        # Runs of blanks count once, so that layout has no say.
        data = _FOLD[data]
        keep = np.ones(len(data), bool)
        keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
        kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
        data = data[keep]
        lengths = np.diff(kept)
        pieces = -(-lengths // _PIECE)
        owner = np.repeat(np.arange(high - low), pieces)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = kept[owner] + within * _PIECE
        sizes = np.minimum(_PIECE, kept[owner + 1] - starts)
        order = np.argsort(-sizes, kind="stable")
        owner, starts, sizes = owner[order], starts[order], sizes[order]
        open_pieces = np.searchsorted(-sizes, -np.arange(_PIECE), "left")
        counts = np.zeros((high - low, len(automata)))
        for language, (columns, table) in enumerate(automata):
            flat, first, width = table.reshape(-1), np.maximum(table[0], 0), table.shape[1]
            letters = columns[data]
            state = np.zeros(len(owner), np.int32)
            phrases = np.ones(len(owner), np.int32)
            for at in range(int(sizes[0]) if len(sizes) else 0):
                n = open_pieces[at]
                letter = letters[starts[:n] + at]
                then = flat[state[:n] * width + letter]
                ends = then < 0
                phrases[:n] += ends
                state[:n] = np.where(ends, first[letter], then)
            counts[:, language] = np.bincount(owner, phrases, high - low)
        yield counts


def _references(labelled: DataFrame) -> dict[str, bytes]:
    """Reference text per language, from a bounded sample picked by hash."""
    labelled = labelled.where(f"lang is not null and octet_length(text) between 1 and {SAMPLE_TEXT_BYTES}")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_TEXTS / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    texts: dict[str, list[str]] = {}
    for row in labelled.where(draw < share[F.col("lang")]).select("lang", "text").distinct().orderBy(F.xxhash64("text"), "lang").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return {lang: b" ".join(" ".join(found).encode().translate(_FOLD.tobytes()).split()) for lang, found in sorted(texts.items())}


def language_detector(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> Callable[[str | Column], Column]:
    """Learn languages from labelled texts and return a column function.

    The function maps a text column to a struct: lang, one of the labels or
    ``und``, and score, 0 to 1: how many fewer phrases the language needs than
    the next one. Whole texts are parsed. Null texts and texts without a
    letter are ``und`` with score 0, and so is every text where no label was
    learned; ties go to the label that sorts first. With one label, all other
    texts get it with score 1. Rows without a label or text teach nothing.
    Learning reads a bounded sample of whole texts: about ``SAMPLE_TEXTS`` a
    language, none longer than ``SAMPLE_TEXT_BYTES``.
    """
    ship_by_value(token_blocks, sys.modules[__name__])
    references = _references(labelled.select(F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang")))
    names = list(references)
    weights = np.log2([len(text) + 2 for text in references.values()])

    @F.arrow_udf("struct<lang:string,score:double>")
    def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automata = [suffix_automaton(text) for text in references.values()]
        for texts in batches:
            letters = np.array([any(map(str.isalpha, text.as_py() or "")) for text in texts], bool)
            counts = np.concatenate([np.zeros((0, len(names))), *phrase_counts(texts, automata)]) * weights
            if not names:
                best, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            else:
                ordered = np.sort(counts, axis=1)
                best = np.array(names, object)[counts.argmin(axis=1)]
                score = 1 - ordered[:, 0] / np.maximum(ordered[:, 1], 1) if len(names) > 1 else np.ones(len(texts))
            yield pa.StructArray.from_arrays([pa.array(np.where(letters, best, UNKNOWN), pa.string()),
                                              pa.array(np.where(letters, score, 0.0), pa.float64())], ["lang", "score"])

    # Marked so that Spark parses each text once, however often the result is used.
    return detect.asNondeterministic()
