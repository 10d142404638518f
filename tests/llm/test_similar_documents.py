"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from cohortspark.llm.graph import connected_components
from cohortspark.llm.jaccard_join import similar_documents

SCHEMA = "doc_id long, text string, n int, component string"


def brute_force(texts: dict[int, str | None], width: int = 5, percent: int = 80) -> dict[int, tuple[int, int]]:
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    smallest = {key: key for key in texts}

    def root(key):
        while smallest[key] != key:
            key = smallest[key]
        return key

    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                low, high = sorted((root(a), root(b)))
                smallest[high] = low
    return {key: (len(sets[key]), root(key)) for key in texts}


def edited(text: str, dice: random.Random) -> str:
    words = text.split(" ")
    for _ in range(dice.randint(0, 4)):
        words[dice.randrange(len(words))] = f"w{dice.randint(0, 40)}"
    return " ".join(words[dice.randint(0, 3):])


def groups(spark, texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    rows = [(key, text, 1, "x") for key, text in texts.items()]
    return {row[0]: (row[1], row[2]) for row in similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_groups_equal_those_of_all_pairs(spark):
    dice = random.Random(5)
    # A passage that all texts share, chains of edits, exact copies, and short texts.
    common = " ".join(f"c{i}" for i in range(30))
    texts = {}
    for family in range(40):
        text = " ".join(f"w{dice.randint(0, 40)}" for _ in range(dice.choice([3, 20, 60, 150])))
        text = f"{text} {common}" if family % 2 else text
        for _ in range(dice.randint(1, 9)):
            texts[len(texts) * 7 % 1009] = text
            text = edited(text, dice) if dice.random() < 0.8 else text.upper()
    texts |= {2000: None, 2001: "", 2002: " \n\t", 2003: "one two", 2004: "ONE two", 2005: "two one", 2006: common, 2007: common + " c1"}
    assert groups(spark, texts) == brute_force(texts)


def test_different_texts_that_share_a_frequent_passage_stay_apart(spark):
    common = " ".join(f"c{i}" for i in range(40))
    texts = {i: f"{common} " + " ".join(f"x{i}y{j}" for j in range(i % 17)) for i in range(120)}
    assert groups(spark, texts) == brute_force(texts)


def test_repeated_and_missing_ids_and_no_rows(spark):
    rows = [(1, "a b c d e f", 0, ""), (1, "a b c d e f", 0, ""), (2, "A b c d e f", 0, ""), (None, "a b c d e f", 0, "")]
    found = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((tuple(row) for row in found), key=str) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (None, 2, None)]
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_repeated_id_keeps_the_links_of_all_its_texts(spark):
    words = [f"w{i}" for i in range(60)]
    copied, other, near = " ".join(words[:30]), " ".join(words[30:]), " ".join(words[30:59])
    rows = [(1, copied, 0, ""), (9, copied, 0, ""), (9, other, 0, ""), (9, other, 0, ""), (20, near, 0, ""), (30, "apart", 0, "")]
    found = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(row) for row in found) == [(1, 26, 1), (9, 26, 1), (9, 26, 1), (9, 26, 1), (20, 25, 1), (30, 1, 30)]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7), (9, 8), (8, 9)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(200, 260)]} | {8: 8, 9: 8}
