"""The stages of the corpus pipeline on documents made up for the test."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from cohortspark.llm.queries import tokenizer_file


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    dice = random.Random(1)
    prose = lambda: " ".join(dice.choice(["the", "thing", "other", "shown", "wish"]) + dice.choice("abcdefgh") * dice.randint(0, 3) for _ in range(80))
    clean = [prose() for _ in range(12)]
    question = " ".join(f"question{i}" for i in range(15))
    # The credential is made up.
    texts = [*clean, clean[0], f"{clean[1]} more", f"{question} {clean[2]}", f"{clean[3][::-1]} password=hunter2222", "123 456", None]
    rows = [(i, text, "en", "s", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    reader, found = Tokenizer.from_file(tokenizer_file()), {}
    for row in corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "piece").collect():
        found.setdefault(row["doc_id"], []).extend(np.frombuffer(row["ids"], "<u4").tolist()[:])
    kept = {i: reader.decode(ids[:-1]) for i, ids in found.items()}
    assert kept == dict(enumerate(clean)) | {15: f"{clean[3][::-1]} [assign]"}
