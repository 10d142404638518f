"""Formatted conversations are read back and compared with their source."""

from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F

from cohortspark.llm.chat_format import formatted_conversations, formatted_text, learned_texts, parsed_turns

SCHEMA = "conv_id long, turn int, role string, text string, segments int"


def read_back(spark, rows):
    frame = formatted_conversations(spark.createDataFrame(rows, SCHEMA))
    whole = formatted_text(F.col("segments"))
    found = frame.select("conv_id", whole.alias("formatted"), parsed_turns(whole).alias("turns"), learned_texts(F.col("segments")).alias("learned")).collect()
    return {row["conv_id"]: (row["formatted"], [tuple(turn) for turn in row["turns"]], row["learned"]) for row in found}


def test_any_text_survives(spark):
    # Made-up turns that hold the template's own control strings.
    parts = ["</turn>", "\n", "### user:", "\\", "$1", " x"]
    texts = ["".join(chosen) for n in range(4) for chosen in product(parts, repeat=n)]
    rows = [(i // 5, i % 5, "assistant" if i % 2 else "user", text, 0) for i, text in enumerate(texts)]
    found = read_back(spark, rows)
    for conversation, (_, turns, learned) in found.items():
        own = [row for row in rows if row[0] == conversation]
        assert turns == [(role, text) for _, _, role, text, _ in own]
        assert learned == [text for _, _, role, text, _ in own if role == "assistant"]


def test_plain_text_is_left_alone(spark):
    formatted, _, _ = read_back(spark, [(1, 1, "assistant", "Fine.", 0), (1, 0, "user", "How are you?", 0)])[1]
    assert formatted == "### user:\nHow are you?\n</turn>\n### assistant:\nFine.\n</turn>\n"


def test_nulls_ties_copies_and_no_rows(spark):
    rows = [(1, None, None, None, 0), (1, 3, "b c:", "y", 0), (1, 3, "a", "x", 0), (1, 3, "a", "x", 0), (None, 1, "assistant", "", 0)]
    found = read_back(spark, rows)
    assert found[1][1:] == ([("", ""), ("a", "x"), ("a", "x"), ("b c:", "y")], [])
    assert found[None][1:] == ([("assistant", "")], [""])
    assert read_back(spark, []) == {}
