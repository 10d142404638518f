"""Alignment of two tokenizers' tokens over the same texts.

Two tokens are linked where their bytes overlap, and a text is cut into groups
wherever tokens of both end at the same byte. All documents of a block are
merged in lockstep: a vector holds each one's place in both token lists, and
every step emits a link per document, advances the token that ends first (or
both, at a cut) and drops the documents that are through. Long documents take
part as several runs, so a single one doesn't keep the vector waiting.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm import packing
from cohortspark.llm.packing import SPLIT, _merge_ranks
from cohortspark.session import materialize, ship_by_value

# Text that is aligned at a time, in bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
# Tokens of the first kind that one run of a document has at most.
RUN_TOKENS = 256
# Up to this many pairs of token ids are broadcast to the links; more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000

_SCHEMA = "n_a long, n_b long, n_groups long, groups string, links array<long>"


def byte_level(ranks: dict[bytes, int]) -> tuple[Callable[[list[str]], list[np.ndarray]], list[bytes]]:
    """Encoder of texts with a blank before them, and the bytes of each token."""
    import tiktoken

    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    content = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        content[i] = token
    return lambda texts: [encoding.encode_to_numpy(" " + text, disallowed_special=()) for text in texts], content


def pieces(model: bytes) -> tuple[Callable[[list[str]], list[np.ndarray]], list[bytes]]:
    """The same for a sentence-piece model, which puts the blank there itself."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    content = [bytes([int(name[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", name) else name.replace("▁", " ").encode() for name in names]
    return lambda texts: [np.array(ids, np.int64) for ids in processor.encode(texts, num_threads=1)], content


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts of token lists that cover the same bytes.

    ``ends`` are the bytes where tokens end, of all documents one after the
    other; ``runs`` are the tokens of A where a run begins. Returns the linked
    tokens of A and of B, and the tokens of A and of B that end at a cut.
    """
    a, stop = runs, np.append(runs[1:], len(ends_a))
    begins = np.concatenate([[0], ends_a])[a]
    b = np.searchsorted(ends_b, begins, "right")
    links, cuts = [(a[:0], b[:0])], [(a[:0], b[:0])]
    while len(a):
        links.append((a, b))
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        cuts.append((a[cut], b[cut]))
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        running = a < stop
        if not running.all():
            a, b, stop = a[running], b[running], stop[running]
    return *map(np.concatenate, zip(*links)), *map(np.concatenate, zip(*cuts))


def groups_before(tokens: int, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups that end before each token (and before the end), and where groups begin."""
    ends = np.zeros(tokens + 1, np.int64)
    ends[cuts + 1] = 1
    return np.cumsum(ends), np.concatenate([[0], np.flatnonzero(ends)])


def token_alignments(documents: DataFrame, byte_level_file: str, piece_file: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Tokens of every text by a byte-level vocabulary (A, a JSON file) and by a
    sentence-piece model (B), linked where they overlap.

    Returns per input row: id_column, n_a and n_b (tokens), n_groups, groups
    (``a1,a2|b1;a3|b2,b3``: ids of A and of B, group by group) and links (one
    number per link, the id of A times 2**32 plus that of B). Texts are encoded
    with a blank before them; strings that look like special tokens are text.

    Null and empty texts have no tokens, and neither have texts that one of the
    tokenizers doesn't give back byte by byte. Repeated rows and rows without
    an id are treated like all others; other columns are ignored.
    """
    ship_by_value(packing, sys.modules[__name__])
    with open(piece_file, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast((_merge_ranks(byte_level_file)[0], file.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encode_a, bytes_a), (encode_b, bytes_b) = byte_level(shared.value[0]), pieces(shared.value[1])
        length_a, length_b = (np.array([len(token) for token in content]) for content in (bytes_a, bytes_b))
        # Every id with the sign that follows it: within a group, at the end of its A part, and of its B part.
        text_a, text_b = (np.array([f"{i}{sign}" for sign in signs for i in range(len(content))], object)
                          for content, signs in ((bytes_a, ",|"), (bytes_b, ",;")))
        printed = np.concatenate([text_a, text_b])
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).fill_null("")
            sizes = np.cumsum(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
            low = 0
            while low < len(texts):
                high = max(low + 1, int(np.searchsorted(sizes, (sizes[low - 1] if low else 0) + BLOCK_BYTES, "right")))
                block = texts.slice(low, high - low).to_pylist()
                tokens_a, tokens_b = encode_a(block), encode_b(block)
                for row, text in enumerate(block):
                    whole = b" " + text.encode()
                    if not text or any(b"".join(map(content.__getitem__, found[row].tolist())) != whole
                                       for found, content in ((tokens_a, bytes_a), (tokens_b, bytes_b))):
                        tokens_a[row], tokens_b[row] = tokens_a[row][:0], tokens_b[row][:0]
                first_a, first_b = (np.cumsum([0, *map(len, found)]) for found in (tokens_a, tokens_b))
                a, b = np.concatenate(tokens_a).astype(np.int64), np.concatenate(tokens_b).astype(np.int64)
                runs = np.union1d(first_a[:-1][np.diff(first_a) > 0], np.arange(0, len(a), RUN_TOKENS))
                link_a, link_b, cut_a, cut_b = lockstep(np.cumsum(length_a[a]), np.cumsum(length_b[b]), runs)
                group_a, begin_a = groups_before(len(a), cut_a)
                group_b, begin_b = groups_before(len(b), cut_b)
                # A step moves on by one token, at a cut by two, so a link's tokens tell its place in the list.
                links = np.zeros(len(link_a), np.int64)
                links[link_a + link_b - group_a[link_a]] = a[link_a] << 32 | b[link_b]
                # Each group prints its tokens of A, then those of B.
                codes = np.zeros(len(a) + len(b), np.int64)
                codes[np.arange(len(a)) + begin_b[group_a[:-1]]] = a + len(bytes_a) * np.diff(group_a)
                codes[np.arange(len(b)) + begin_a[1:][group_b[:-1]]] = b + len(text_a) + len(bytes_b) * np.diff(group_b)
                words = printed[codes]
                bounds = (first_a + first_b).tolist()
                groups = ["".join(words[start:stop])[:-1] for start, stop in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([
                    ids.slice(low, high - low), pa.array(np.diff(first_a)), pa.array(np.diff(first_b)),
                    pa.array(np.diff(group_a[first_a])), pa.array(groups, pa.string()),
                    pa.ListArray.from_arrays(pa.array(first_a + first_b - group_a[first_a], pa.int32()), pa.array(links))], [id_column, "n_a", "n_b", "n_groups", "groups", "links"])
                low = high

    id_type = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(align, f"{id_column} {id_type}, {_SCHEMA}")


def with_link_counts(alignments: DataFrame) -> DataFrame:
    """Replace ``links`` by how common they are in all rows together.

    The count of a pair of ids is the number of links that join them anywhere.
    Adds n_links, n_best (links whose count is the highest of their id of B,
    ties included) and count_sum (the sum of the links' counts). Rows without
    links get zeros. All other columns stay.
    """
    kept = [column for column in alignments.columns if column != "links"]
    alignments = materialize(alignments.withColumn("row", F.monotonically_increasing_id()), "alignments")
    pair = Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    counts = alignments.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    # An id of B has at most as many pairs as there are ids of A.
    counts = materialize(counts.withColumn("best", (F.col("n") == F.max("n").over(pair)).cast("long")), "pairs")
    counts = F.broadcast(counts) if counts.count() <= BROADCAST_PAIRS else counts
    found = alignments.select("row", *kept, F.explode_outer("links").alias("pair")).join(counts, "pair", "left")
    return found.groupBy("row", *kept).agg(F.count("n").alias("n_links"), F.coalesce(F.sum("best"), F.lit(0)).alias("n_best"),
                                           F.coalesce(F.sum("n"), F.lit(0)).alias("count_sum")).drop("row")
