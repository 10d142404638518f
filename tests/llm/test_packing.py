"""Packing: token ids, gapless places, and as few sequences as best fit needs."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from cohortspark.llm.packing import best_fit_decreasing, packed_sequences

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def one_by_one(lengths: list[int], capacity: int) -> int:
    """Sequences that best-fit decreasing opens."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


def test_plan_needs_as_few_sequences_as_placing_one_by_one():
    dice = random.Random(1)
    for capacity in (1, 7, 64, 100):
        for _ in range(60):
            lengths = [dice.randint(1, capacity) for _ in range(dice.randint(0, 200))]
            counts = {length: lengths.count(length) for length in set(lengths)}
            used = defaultdict(list)
            for length, first, last, each, sequence, at in best_fit_decreasing(counts, capacity):
                for rank in range(first, last):
                    used[sequence + (rank - first) // each].append((at + (rank - first) % each * length, length))
            assert sum(map(len, used.values())) == len(lengths)
            for places in used.values():
                end = 0
                for at, length in sorted(places):
                    assert at == end
                    end += length
                assert end <= capacity
            assert len(used) == one_by_one(lengths, capacity)


def test_pieces_hold_the_whole_texts(spark):
    dice = random.Random(2)
    odd = ["", None, "<|endoftext|>", "a<|endoftext|> b", "  \n\n x", "🙂🙂 é漢字", "a" * 5000, "don't  I'LL 123456", "\u00a0\u2003x\r\n"]
    texts = odd + [" ".join(dice.choice(["the", "Zebra", "été", "x1", "\n", "-"]) for _ in range(dice.randint(1, 900))) for _ in range(60)]
    frame = spark.createDataFrame([(i, text, 5) for i, text in enumerate(texts)], "doc_id long, text string, piece int").repartition(3)
    rows = packed_sequences(frame, TOKENIZER, capacity=128).collect()
    reader, ids, used = Tokenizer.from_file(TOKENIZER), defaultdict(list), defaultdict(list)
    for row in sorted(rows, key=lambda row: row["piece"]):
        content = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["start"], row["length"]) == (len(ids[row["doc_id"]]), len(content))
        assert row["piece"] == 0 or len(content) == 128
        ids[row["doc_id"]] += content
        used[row["sequence_id"]].append((row["offset"], row["length"]))
    assert ids == {i: reader.encode(text or "", add_special_tokens=False).ids + [2] for i, text in enumerate(texts)}
    for places in used.values():
        assert [at for at, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:i]) for i in range(len(places))]
    assert len(used) == one_by_one([row["length"] for row in rows], 128)


def test_no_rows_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert packed_sequences(spark.createDataFrame([], schema), TOKENIZER).collect() == []
    rows = packed_sequences(spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], schema), TOKENIZER).collect()
    assert sorted(row["offset"] for row in rows) == [0, 2, 4]
