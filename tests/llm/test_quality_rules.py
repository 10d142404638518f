"""Text statistics against plain Python, and verdicts on clear cases."""

from __future__ import annotations

import re
from collections import Counter

from cohortspark.llm.quality_rules import SYMBOLS, judged_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in SYMBOLS for c in text), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_plain_python(spark):
    texts = [None, "", " \t\n\x0b\f\r ", "one", "a b", "a b c", "a b c a b c", "x x x x x", " a\n\na\n a\nb\x0bb\n\x0b\n", "#*$%&|<> é€ 😀  z",
             "a b c d\n" * 3, "pre a b c mid a b c a b", "no | end\r\nno | end\r\n", "w " * 5000, " ".join(str(i % 977) for i in range(30_000))]
    documents = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, score string")
    found = judged_documents(documents, spark.createDataFrame([], "doc_id long")).orderBy("doc_id").collect()
    assert [tuple(row)[1:6] for row in found] == [statistics(text) for text in texts]
    for row in found:
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert row.kept == (not row.base_failed) and row.score == 0


def test_texts_unlike_the_trusted_ones_go(spark):
    prose = "the river runs past old mills and slow boats carry grain to towns".split()
    clean = [" ".join(prose[(i * k + k) % len(prose)] for k in range(1, 80)) + f" n{i}" for i in range(40)]
    junk = [" ".join(f"|{(i * k) % 37}|" for k in range(1, 80)) for i in range(10)]
    documents = spark.createDataFrame([*enumerate(clean + junk), (None, clean[0]), (0, clean[0])], "doc_id long, text string")
    found = judged_documents(documents, spark.createDataFrame([(i,) for i in [*range(0, 40, 2), None, 999]], "doc_id long")).collect()
    scores = {row.doc_id: row.score for row in found}
    assert len(found) == 52
    assert min(scores[i] for i in range(40)) > -0.06 > max(scores[i] for i in range(40, 50))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert judged_documents(empty, empty).count() == 0
