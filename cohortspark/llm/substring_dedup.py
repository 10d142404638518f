"""Removal of passages that repeat across and within documents.

Every window of so many words gets a Rabin-Karp hash. Spark brings equal hashes
together, finds the first document and place of each, and marks all later ones;
overlapping marked windows merge into maximal intervals, whose words are
removed.

There are about as many windows as words, so they travel packed: each task
sorts its windows by hash, keeps the first of equal ones and sends one row per
range of hashes with the values in as few bytes as they need. A window that
very many documents share thus arrives once per task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm import token_blocks
from cohortspark.llm.token_blocks import blank_separated, text_blocks, windows, words
from cohortspark.session import ship_by_value

# Windows that a task sorts at once.
SORTED_WINDOWS = 1_000_000
# Deals ids into parts alike in Spark and in NumPy, without overflow.
_PRIME, _FACTOR = 1_000_003, 611_953


def packed(values: np.ndarray) -> bytes:
    """Non-negative 64-bit integers in as many bytes each as the largest needs."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    return bytes([width]) + np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def unpacked(content: bytes) -> np.ndarray:
    width = content[0]
    wide = np.zeros(((len(content) - 1) // width, 8), np.uint8)
    wide[:, :width] = np.frombuffer(content, np.uint8, offset=1).reshape(-1, width)
    return wide.view("<u8").reshape(-1)


def _later(hashes: np.ndarray, owners: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of windows sorted by hash, owner and start: which are the first of their
    hash, and which begin later than the first."""
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    heads = np.flatnonzero(first)[np.cumsum(first) - 1] if len(hashes) else np.zeros(0, np.int64)
    return first, (owners != owners[heads]) | (starts != starts[heads])


def _window_rows(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], ranges: int) -> Iterator[tuple]:
    """Rows of one sorted lot of windows: those to be compared with other tasks',
    by range of hashes, and those already known to repeat, by owner."""
    hashes, owners, starts = (np.concatenate(column) for column in zip(*found))
    if len(owners) and (np.diff(owners) < 0).any():
        order = np.lexsort((starts, owners))
        hashes, owners, starts = hashes[order], owners[order], starts[order]
    order = np.argsort(hashes, kind="stable")
    hashes, owners, starts = hashes[order], owners[order], starts[order]
    first, later = _later(hashes, owners, starts)
    yield from _marked_rows(owners[later], starts[later], ranges)
    hashes, owners, starts = hashes[first], owners[first], starts[first]
    places = ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    bounds = np.searchsorted(places, np.arange(ranges + 1))
    for place in np.flatnonzero(np.diff(bounds)):
        part = slice(bounds[place], bounds[place + 1])
        least = owners[part].min()
        yield (int(place), int(least), packed(np.diff(hashes[part], prepend=np.uint64(0))[1:]), int(hashes[part][0].view(np.int64)),
               packed((owners[part] - least).view(np.uint64)), packed(starts[part].astype(np.uint64)))


def _marked_rows(owners: np.ndarray, starts: np.ndarray, ranges: int) -> Iterator[tuple]:
    """Rows of marked windows, by the part of the documents that their owner is in."""
    places = _part(owners, ranges)
    order = np.argsort(places, kind="stable")
    owners, starts, places = owners[order], starts[order], places[order]
    bounds = np.searchsorted(places, np.arange(ranges + 1))
    for place in np.flatnonzero(np.diff(bounds)):
        part = slice(bounds[place], bounds[place + 1])
        least = owners[part].min()
        yield int(place), int(least), None, None, packed((owners[part] - least).view(np.uint64)), packed(starts[part].astype(np.uint64))


def _part(owners: np.ndarray, ranges: int) -> np.ndarray:
    """The part of the documents that each id belongs to."""
    return owners % _PRIME * _FACTOR % _PRIME * ranges // _PRIME


_ROW = pa.schema([("place", pa.int32()), ("least", pa.int64()), ("steps", pa.binary()), ("hash", pa.int64()),
                  ("owners", pa.binary()), ("starts", pa.binary())])
_ROW_SQL = "place int, least long, steps binary, hash long, owners binary, starts binary"


def _batch(rows: Iterator[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.Table.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def without_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 20) -> DataFrame:
    """Texts without the words of passages that also occur earlier.

    A window is ``width`` consecutive words of one text; words are separated by
    blanks. A word is removed when it lies in a window whose words also start
    earlier: in a document with a smaller id, or earlier in the same one.
    Windows are judged on the input. Returns, one row per input row:
    id_column, n_words, n_removed, removed (maximal intervals of word
    positions, end exclusive) and text (the words kept, joined by one blank).

    Null and empty texts have no words and give an empty text; texts shorter
    than a window stay whole. Rows that repeat an id count as one document:
    what stands at the same place in them is no repeat. Rows without an id
    come after all others and count as one document too. Other columns are
    ignored.
    """
    ship_by_value(token_blocks, sys.modules[__name__])
    spark = documents.sparkSession
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    last = (1 << 63) - 1
    documents = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            ids = batch.column(0).fill_null(last).to_numpy()
            row = 0
            for low, high, data, offsets in text_blocks(batch.column(1)):
                hashes, firsts = words(data, offsets, blank_separated())
                starts, values = windows(hashes, firsts, width)
                owner = np.searchsorted(firsts, starts, "right") - 1
                found.append((values, ids[row + owner], (starts - firsts[owner]).astype(np.int64)))
                row += high - low
                size += len(starts)
                if size >= SORTED_WINDOWS:
                    yield from _batch(_window_rows(found, ranges), _ROW).to_batches(max_chunksize=1000)
                    found, size = [], 0
        if size:
            yield from _batch(_window_rows(found, ranges), _ROW).to_batches(max_chunksize=1000)

    def compared(rows: pa.Table) -> pa.Table:
        """Mark the repeats among all tasks' windows of one range of hashes."""
        known, hashes, owners, starts = [], [], [], []
        for row in rows.to_pylist():
            if row["steps"] is None:
                known.append(tuple(row.values()))
                continue
            steps = np.concatenate([np.array([row["hash"]], np.int64).view(np.uint64), unpacked(row["steps"])])
            owners.append(unpacked(row["owners"]).view(np.int64) + row["least"])
            starts.append(unpacked(row["starts"]).view(np.int64))
            hashes.append(np.cumsum(steps[:len(owners[-1])]))
        if hashes:
            hashes, owners, starts = map(np.concatenate, (hashes, owners, starts))
            order = np.argsort(hashes)
            equal = hashes[order][1:] == hashes[order][:-1]
            order = order[np.concatenate([equal, [False]]) | np.concatenate([[False], equal])]
            order = order[np.lexsort((starts[order], owners[order], hashes[order]))]
            _, later = _later(hashes[order], owners[order], starts[order])
            known += _marked_rows(owners[order][later], starts[order][later], ranges)
        return _batch(known, _ROW)

    def kept(texts: pa.Table, marked: pa.Table) -> pa.Table:
        """Remove the marked windows from one part of the documents."""
        rows = marked.to_pylist()
        owners = np.concatenate([np.zeros(0, np.int64), *(unpacked(row["owners"]).view(np.int64) + row["least"] for row in rows)])
        starts = np.concatenate([np.zeros(0, np.int64), *(unpacked(row["starts"]).view(np.int64) for row in rows)])
        order = np.argsort(owners, kind="stable")
        owners, starts = owners[order], starts[order]
        ids = texts["id"].fill_null(last).to_numpy() if len(texts) else np.zeros(0, np.int64)
        lows, highs = np.searchsorted(owners, ids), np.searchsorted(owners, ids, "right")
        out = []
        for row, text in enumerate(texts["text"]):
            found = (text.as_py() or "").encode().split()
            change = np.zeros(len(found) + 1, np.int64)
            own = starts[lows[row]:highs[row]]
            own = own[own + width <= len(found)]
            np.add.at(change, own, 1)
            np.add.at(change, own + width, -1)
            inside = np.cumsum(change) > 0
            edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            out.append((texts["id"][row].as_py(), len(found), int(inside.sum()), [{"start": int(a), "end": int(b)} for a, b in edges],
                        b" ".join(compress(found, ~inside)).decode()))
        return _batch(out, pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                                      ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("text", pa.string())]))

    # The same as _part, as a column.
    part = F.floor(F.pmod(F.pmod(F.coalesce("id", F.lit(last)), F.lit(_PRIME)) * _FACTOR, F.lit(_PRIME)) * ranges / _PRIME).cast("int")
    marked = documents.mapInArrow(hashed, _ROW_SQL).groupBy("place").applyInArrow(compared, _ROW_SQL)
    return documents.withColumn("place", part).groupBy("place").cogroup(marked.groupBy("place")) \
        .applyInArrow(kept, "id long, n_words long, n_removed long, removed array<struct<start:int,end:int>>, text string") \
        .withColumnRenamed("id", id_column)
