"""Alignment of two tokenizers against a comparison of all tokens' bytes."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortspark.llm import token_alignment
from cohortspark.llm.token_alignment import lockstep, token_alignments, with_link_counts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [None, "", " ", "plain words, twice: plain words", "<|endoftext|> <s> </s>", "日本語 ﬁ Å é😀", "two  blanks\r\n\ttab", "a▁b", "x" * 3000,
         "plain words, twice: plain words", "words " * 900]


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(token) for token in tokens]).tolist()
    return list(zip([0, *ends], ends))


def aligned(text: str | None) -> tuple[int, int, list, str]:
    """Numbers of tokens, links and printed groups of one text."""
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    a, b = first.encode(f" {text or ''}", add_special_tokens=False).ids, second.encode(text or "")
    bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return 0, 0, [], ""
    spans_a, spans_b = spans(bytes_a), spans(bytes_b)
    links = [(i, j) for i, (start, end) in zip(a, spans_a) for j, (low, high) in zip(b, spans_b) if start < high and low < end]
    cuts = [0, *sorted({end for _, end in spans_a} & {end for _, end in spans_b})]
    inside = lambda ids, places, low, high: ",".join(str(i) for i, (start, end) in zip(ids, places) if low <= start and end <= high)
    return len(a), len(b), links, ";".join(f"{inside(a, spans_a, low, high)}|{inside(b, spans_b, low, high)}" for low, high in zip(cuts, cuts[1:]))


@pytest.mark.parametrize("pairs, block", [(token_alignment.BROADCAST_PAIRS, 1 << 20), (0, 50)])
def test_alignment_equals_a_comparison_of_all_tokens(spark, monkeypatch, pairs, block):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", pairs)
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block)
    documents = spark.createDataFrame([(i, text, 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, links int")
    found = with_link_counts(token_alignments(documents, *FILES)).orderBy("doc_id").collect()
    wanted = [aligned(text) for text in TEXTS]
    counts = Counter(link for *_, links, _ in wanted for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for row, (n_a, n_b, links, groups) in zip(found, wanted, strict=True):
        assert (row.n_a, row.n_b, row.groups, row.n_groups) == (n_a, n_b, groups, groups.count("|"))
        assert (row.n_links, row.count_sum) == (len(links), sum(counts[link] for link in links))
        assert row.n_best == sum(counts[link] == best[link[1]] for link in links)


def test_runs_change_nothing():
    rng = np.random.default_rng(3)
    ends_a, ends_b = (np.append(np.flatnonzero(rng.random(5000) < 0.4), 5000) + 1 for _ in range(2))
    whole, dealt = (list(map(np.sort, lockstep(ends_a, ends_b, np.array(runs)))) for runs in ([0], range(0, len(ends_a), 7)))
    assert all(map(np.array_equal, whole, dealt))


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(None, "same text"), (1, "same text"), (1, "same text")]
    found = with_link_counts(token_alignments(spark.createDataFrame(rows, "doc_id long, text string"), *FILES)).collect()
    assert len(found) == 3 and len({(row.n_links, row.count_sum, row.groups) for row in found}) == 1
    assert found[0].count_sum == 3 * found[0].n_links
    assert with_link_counts(token_alignments(spark.createDataFrame([], "doc_id long, text string"), *FILES)).count() == 0
