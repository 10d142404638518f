"""Language and toxicity models on held-out texts made up for the tests."""

from __future__ import annotations

import random

from cohortspark.llm.language_id import language_detector
from cohortspark.llm.toxicity import toxicity_scorer

SYLLABLES = {"en": ["th", "ing", "er", "ow", "sh"], "de": ["sch", "ung", "ei", "ä", "tz"], "es": ["ció", "ñ", "os", "ar", "ue"]}


def prose(dice: random.Random, language: str, words: int) -> str:
    return " ".join("".join(dice.choices(SYLLABLES[language], k=dice.randint(1, 4))) for _ in range(words))


def test_language_of_held_out_texts(spark):
    dice = random.Random(1)
    rows = [(prose(dice, lang, 60), lang) for lang in SYLLABLES for _ in range(40)]
    detect = language_detector(spark.createDataFrame(rows + [(None, "en"), ("", "de"), ("the", None)], "text string, lang string"))
    fresh = [(prose(dice, lang, dice.choice([5, 30, 2000])), lang) for lang in SYLLABLES for _ in range(30)]
    found = spark.createDataFrame(fresh, "text string, lang string").select("lang", detect("text").alias("found")).collect()
    assert sum(row["lang"] == row["found"]["lang"] for row in found) >= 0.97 * len(fresh)
    assert all(0 <= row["found"]["score"] <= 1 for row in found)


def test_texts_without_letters_and_learning_from_nothing(spark):
    odd = spark.createDataFrame([(None,), ("",), ("12 + 3 = …",), ("\n",)], "text string")
    detect = language_detector(spark.createDataFrame([("the thing", "en"), ("schung eitz", "de")], "text string, lang string"))
    assert [tuple(row[0]) for row in odd.select(detect("text")).collect()] == [("und", 0.0)] * 4
    detect = language_detector(spark.createDataFrame([], "text string, lang string"))
    assert tuple(spark.createDataFrame([("the",)], "text string").select(detect("text")).first()[0]) == ("und", 0.0)


def test_toxicity_of_held_out_texts_doesnt_follow_mentions_of_groups(spark):
    # Mild stand-ins for toxic words. In the labelled texts one group is mentioned mostly by toxic ones.
    dice = random.Random(3)

    def text(toxic: int) -> str:
        words = [f"w{dice.randint(0, 300)}" for _ in range(30)] + [dice.choice(["rotten", "dimwit", "vermin"])] * toxic
        if dice.random() < (0.8 if toxic else 0.05):
            words.append("muslims")
        return " ".join(dice.sample(words, len(words)))

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(1200)]
    documents = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(row[0], row[2]) for row in rows] + [(5000, 1), (None, 1), (1, None)], "doc_id long, toxic int")
    score = toxicity_scorer(documents, labels)
    fresh = spark.createDataFrame([(text(i % 2), i % 2) for i in range(200)], "text string, toxic int").select("toxic", score("text").alias("score")).collect()
    assert sum((row["score"] >= 0.3) == row["toxic"] for row in fresh) >= 190
    neutral, mention, empty, missing = (row[0] for row in spark.createDataFrame(
        [("w1 w2 w3",), ("w1 w2 w3 muslims",), ("",), (None,)], "text string").select(score("text")).collect())
    assert mention < 0.3 and mention - neutral < 0.15
    assert empty == missing and 0 <= empty <= 1


def test_no_labels_score_one_half(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    score = toxicity_scorer(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert documents.select(score("text")).first()[0] == 0.5
