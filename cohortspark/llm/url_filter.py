"""Filter of URLs by wildcard rules.

All rules are packed into one automaton whose states are bits: a shift and a
mask per character advance every rule at once, over as many 64-bit words as the
rules need, for a whole batch of URLs side by side.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm import token_blocks
from cohortspark.llm.token_blocks import text_blocks
from cohortspark.session import ship_by_value


def glob_masks(globs: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Bit masks of wildcard patterns: [byte, word] of the bits that a byte
    moves on and of those that it leaves in place, the bits to begin with, and
    the final bit of each pattern. ``*`` is any run without a slash, ``**`` any
    run at all; other characters stand for themselves."""
    moves, stays, begin, final, bit = [], [], [], [], 0
    for glob in globs:
        begin.append(bit)
        content, at = glob.encode(), 0
        while at < len(content):
            if content[at] == 42:
                everything = content[at + 1:at + 2] == b"*"
                stays += [(byte, bit) for byte in range(256) if everything or byte != 47]
                at += 1 + everything
            else:
                moves.append((content[at], bit))
                bit += 1
                at += 1
        final.append(bit)
        bit += 1
    tables = np.zeros((2, 256, bit // 64 + 1), np.uint64)
    for table, entries in zip(tables, (moves, stays)):
        for byte, place in entries:
            table[byte, place // 64] |= np.uint64(1 << place % 64)
    start = np.zeros(tables.shape[2], np.uint64)
    for place in begin:
        start[place // 64] |= np.uint64(1 << place % 64)
    return tables[0], tables[1], start, final


def matching(column: pa.Array, masks: tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]) -> np.ndarray:
    """Which patterns match each whole text: [text, pattern]."""
    moves, stays, start, final = masks
    found = [np.zeros((0, len(final)), bool)]
    for low, high, data, offsets in text_blocks(column):
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        firsts, lengths = offsets[:-1][order], lengths[order]
        state = np.tile(start, (high - low, 1))
        for at in range(int(lengths[0]) if len(lengths) else 0):
            n = np.searchsorted(-lengths, -at, "left")
            byte = data[firsts[:n] + at]
            moved = state[:n] & moves[byte]
            stayed = state[:n] & stays[byte]
            state[:n] = stayed | moved << np.uint64(1)
            state[:n, 1:] |= moved[:, :-1] >> np.uint64(63)
        block = np.zeros((high - low, len(final)), bool)
        for pattern, place in enumerate(final):
            block[order, pattern] = state[:, place // 64] >> np.uint64(place % 64) & np.uint64(1) == 1
        found.append(block)
    return np.concatenate(found)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_column: str = "page_id", url_column: str = "url",
                default: str = "allow") -> DataFrame:
    """Judge every URL: (id_column, host, path, rule, verdict).

    ``rules`` are pairs of verdict and ``host/path``. A rule fits its host and
    all subdomains where the path begins with the rule's; both may hold
    wildcards, as ``glob_masks`` has them. Of several rules the longest decides,
    of equally long ones the first. Without a fitting rule, as for null URLs
    and strings that are none, the rule is null and the verdict ``default``.
    One row per input row; other columns are ignored.
    """
    ship_by_value(token_blocks, sys.modules[__name__])
    ranked = sorted(rules, key=lambda rule: -len(rule[1]))
    masks = glob_masks([f"*.{rule}**" for _, rule in ranked])

    @F.arrow_udf("int")
    def deciding(urls: pa.Array) -> pa.Array:
        found = matching(urls, masks)
        return pa.array(np.where(found.any(axis=1), found.argmax(axis=1), -1) if ranked else np.full(len(urls), -1), pa.int32())

    host, path = url_parts(F.col(url_column))
    judged = pages.select(F.col(id_column), host.alias("host"), path.alias("path")) \
        .withColumn("at", deciding(F.concat(F.lit("."), "host", "path")))
    pick = lambda values, other: F.coalesce(F.get(F.array(*map(F.lit, values)), F.col("at")), other) if ranked else other
    return judged.select(id_column, "host", "path", pick([rule for _, rule in ranked], F.lit(None).cast("string")).alias("rule"),
                         pick([verdict for verdict, _ in ranked], F.lit(default)).alias("verdict"))
