"""Packing of tokenised documents into training sequences of fixed length.

Best-fit decreasing: pieces are placed longest first, each into the open
sequence with the least room that still holds it. Pieces of equal length are
interchangeable, so the plan needs only the number of pieces of each length,
at most as many numbers as a sequence has tokens, however many documents there
are. A segment tree over the remaining capacities finds the tightest open
sequence in logarithmic time. Spark counts the lengths, ranks the pieces of
each length and joins them with the plan.
"""

from __future__ import annotations

import json
import sys
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.session import materialize, ship_by_value

# Split of text before byte pairs are merged, as byte-level vocabularies of this
# kind use it; possessive repeats save the search from going back.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


class Capacities:
    """Segment tree over capacities: which capacities have open sequences."""

    def __init__(self, largest: int) -> None:
        self.leaves = 1 << largest.bit_length()
        self.open = [False] * (2 * self.leaves)

    def mark(self, capacity: int, is_open: bool) -> None:
        node = capacity + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest open capacity of at least ``length``."""
        node = length + self.leaves
        while not self.open[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Plan for ``counts`` pieces of each length.

    Rows (length, first, last, per_sequence, sequence, offset): the pieces
    ranked first..last (exclusive) among those of that length go, so many per
    sequence, into consecutive sequences from ``sequence`` at ``offset``.
    Sequences with equal room are handled as ranges, each exactly as if its
    pieces were placed one by one.
    """
    tree, ranges = Capacities(capacity), [deque() for _ in range(capacity + 1)]
    plan, opened = [], 0

    def put(room: int, first: int, last: int) -> None:
        if first < last:
            ranges[room].append((first, last))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            room = tree.tightest(length)
            if room is None:
                room, first = capacity, opened
                last = opened = opened + -(-(total - rank) // (capacity // length))
            else:
                first, last = ranges[room].popleft()
                tree.mark(room, bool(ranges[room]))
            each = room // length
            filled = min(last - first, (total - rank) // each)
            rest = min(total - rank - filled * each, each - 1) if filled < last - first else 0
            if filled:
                plan.append((length, rank, rank + filled * each, each, first, capacity - room))
                put(room - each * length, first, first + filled)
                rank += filled * each
            if rest:
                plan.append((length, rank, rank + rest, rest, first + filled, capacity - room))
                put(room - rest * length, first + filled, first + filled + 1)
                rank += rest
            put(room, first + filled + bool(rest), last)
    return plan


def _merge_ranks(tokenizer_file: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte strings of a byte-level BPE vocabulary with their ids, and its special tokens."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    return {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}, special


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_token: int,
                     id_column: str, text_column: str) -> DataFrame:
    """Token ids of every text, cut into pieces of at most ``capacity``."""
    vocabulary = documents.sparkSession.sparkContext.broadcast(_merge_ranks(tokenizer_file))
    id_type = documents.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks, special = vocabulary.value
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        end, task, seen = np.array([end_token], np.uint32), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        names = ["id", "piece", "start", "length", "ids", "task", "rank"]
        for batch in batches:
            for low in range(0, len(batch), 500):
                owners, rows = [], []
                for row, text in enumerate(batch.column(1).slice(low, 500).to_pylist(), low):
                    ids = np.concatenate([encoding.encode_to_numpy(text or "", allowed_special="all").astype(np.uint32), end])
                    first = (len(ids) - 1) % capacity + 1
                    for piece, stop in enumerate(range(first, len(ids) + 1, capacity)):
                        start = max(0, stop - capacity) if piece else 0
                        owners.append(row)
                        rows.append((piece, start, stop - start, ids[start:stop].astype("<u4").tobytes(), task, int(seen[stop - start])))
                        seen[stop - start] += 1
                kinds = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners, pa.int64())),
                                                  *(pa.array(column, kind) for column, kind in zip(zip(*rows), kinds))], names)

    return documents.select(id_column, text_column).mapInArrow(
        cut, f"id {id_type}, piece int, start long, length int, ids binary, task int, rank long")


def packed_sequences(documents: DataFrame, tokenizer_file: str, capacity: int = 1024, end_token: int = 2,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack whole texts into as few sequences of ``capacity`` tokens as best-fit
    decreasing needs.

    Returns one row per piece: id_column, piece, start (tokens of the document
    before it), length, ids (little-endian unsigned 32-bit integers),
    sequence_id and offset. ``tokenizer_file`` is a byte-level BPE vocabulary
    in JSON; every document ends with ``end_token``. Only documents longer than
    a sequence are cut, and then only the first piece is shorter than one.
    Null and empty texts are one token, the end. Repeated rows and rows without
    an id are packed like all others; an empty table gives no pieces. Other
    columns are ignored.
    """
    ship_by_value(sys.modules[__name__])
    spark = documents.sparkSession
    pieces = materialize(tokenized_pieces(documents, tokenizer_file, capacity, end_token, id_column, text_column), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = materialize(by_task.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")), "lengths")
    counts = {row["length"]: row["n"] for row in before.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(best_fit_decreasing(counts, capacity) or [(0,) * 6],
                                 "plan_length int, first long, last long, per_sequence int, sequence long, room_at int")
    rank = F.col("rank") + F.col("before")
    # The plan has a few rows per length; each piece meets exactly one of them.
    return pieces.join(before.select("length", "task", "before"), ["length", "task"]) \
        .join(F.broadcast(plan), (F.col("length") == F.col("plan_length")) & (rank >= F.col("first")) & (rank < F.col("last"))) \
        .select(F.col("id").alias(id_column), "piece", "start", F.col("length").cast("long").alias("length"), "ids",
                (F.col("sequence") + F.floor((rank - F.col("first")) / F.col("per_sequence"))).alias("sequence_id"),
                (F.col("room_at") + F.pmod(rank - F.col("first"), F.col("per_sequence")) * F.col("length")).alias("offset"))
