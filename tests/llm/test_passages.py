"""Removal of repeated passages and search for benchmark passages, against
direct implementations of their definitions."""

from __future__ import annotations

import random
import re

from cohortspark.llm.decontamination import passage_finder
from cohortspark.llm.substring_dedup import without_repeats

SCHEMA = "doc_id long, text string, place int, n_words string"


def first_kept(texts: dict[int, str | None], width: int) -> dict[int, tuple[int, int, str]]:
    words = {key: re.findall(r"[^\x20\x09-\x0D]+", texts[key] or "") for key in sorted(texts)}
    seen, removed = set(), {key: set() for key in texts}
    for key, found in words.items():
        for i in range(len(found) - width + 1):
            window = tuple(found[i:i + width])
            if window in seen:
                removed[key] |= set(range(i, i + width))
            seen.add(window)
    return {key: (len(found), len(removed[key]), " ".join(w for i, w in enumerate(found) if i not in removed[key])) for key, found in words.items()}


def overlap(text: str | None, items: dict[str, str | None], width: int) -> tuple[int, int, list[str]]:
    split = lambda s: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), s or ""))
    words, hit, found = split(text), set(), set()
    for item, content in items.items():
        own = split(content)
        for i in range(max(1, len(own) - width + 1) if own else 0):
            window = own[i:i + width]
            for j in range(len(words) - len(window) + 1):
                if words[j:j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def passages(dice: random.Random, n: int) -> dict[int, str | None]:
    """Texts that share passages, repeat their own, and use odd blanks."""
    shared = [" ".join(f"p{k}q{i % 9}" for i in range(dice.randint(5, 40))) for k in range(6)]
    texts = {}
    for i in range(n):
        parts = [dice.choice(shared) if dice.random() < 0.5 else " ".join(f"w{dice.randint(0, 500)}É" for _ in range(dice.randint(0, 30)))
                 for _ in range(dice.randint(0, 5))]
        texts[i * 37 % 1009] = dice.choice([" ", "\n", "\t  ", "\u00a0 "]).join(parts)
    return texts | {5000: None, 5001: "", 5002: "same " * 50, 5003: "same " * 7}


def test_repeated_windows_are_removed_where_they_start_later(spark):
    texts = passages(random.Random(3), 150)
    for width in (3, 20):
        frame = spark.createDataFrame([(key, text, 0, "x") for key, text in texts.items()], SCHEMA).repartition(5)
        found = {row["doc_id"]: (row["n_words"], row["n_removed"], row["text"]) for row in without_repeats(frame, width=width).collect()}
        assert found == first_kept(texts, width)


def test_removed_intervals_are_maximal_and_no_rows_give_none(spark):
    passage = " ".join(map(str, range(30)))
    found = without_repeats(spark.createDataFrame([(1, passage, 0, ""), (2, f"x {passage} y", 0, "")], SCHEMA)).orderBy("doc_id").collect()
    assert [[tuple(span) for span in row["removed"]] for row in found] == [[], [(1, 31)]]
    assert without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_copies_of_an_id_are_one_document(spark):
    passage = " ".join(map(str, range(30)))
    rows = [(1, passage, 0, ""), (1, passage, 0, ""), (None, passage, 0, "")]
    found = without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((row["doc_id"], row["n_removed"]) for row in found), key=str) == [(1, 0), (1, 0), (None, 30)]


def test_benchmark_passages_are_found(spark):
    dice = random.Random(4)
    texts = passages(dice, 80)
    items = {str(i): text for i, text in enumerate([*texts.values()][:25])} | {"100": "Same, same!", "101": None, "102": "...", "103": "w7É"}
    find = passage_finder(spark.createDataFrame([*items.items(), ("100", "Same, same!")], "item_id string, text string"))
    found = spark.createDataFrame([(key, text, 0, "x") for key, text in texts.items()], SCHEMA).select("doc_id", find("text").alias("found")).collect()
    assert {row["doc_id"]: (row["found"]["n_words"], row["found"]["n_hit"], row["found"]["items"]) for row in found} \
        == {key: overlap(text, items, 13) for key, text in texts.items()}


def test_spans_are_places_in_the_original_text(spark):
    find = passage_finder(spark.createDataFrame([(1, "What is the Capital of France?")], "item_id long, text string"))
    text = "Élan … what IS -- the capital of\nFrance, and more"
    spans = spark.createDataFrame([(text,)], "text string").select(find("text")["spans"]).first()[0]
    assert [text[a:b] for a, b in spans] == ["what IS -- the capital of\nFrance"]


def test_without_items_nothing_is_found(spark):
    find = passage_finder(spark.createDataFrame([], "item_id long, text string"))
    assert spark.createDataFrame([("a b",), (None,)], "text string").select(find("text")["n_hit"]).collect() == [(0,), (0,)]
