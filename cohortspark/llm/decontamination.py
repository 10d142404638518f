"""Search of documents for passages of benchmark items.

All word windows of all items form one Aho-Corasick automaton. A text is
brought to the same form as the items and scanned once; what is found is
mapped back to places in the original text.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.session import ship_by_value

# Text of items that one automaton holds; further items get automata of their own.
AUTOMATON_BYTES = 16 << 20

# Words are runs of 0-9, A-Z, a-z and everything beyond ASCII; A-Z count as a-z.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
_SCHEMA = "struct<n_words:int,n_hit:int,items:array<string>,spans:array<struct<start:int,end:int>>>"
_KIND = pa.struct([("n_words", pa.int32()), ("n_hit", pa.int32()), ("items", pa.list_(pa.string())),
                   ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def _padded(words: list[bytes]) -> str:
    """The words with a blank before, between and after them, a character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _normalised(text: str | None) -> str:
    return _padded((text or "").encode().translate(_FOLD).split())


def _search(automaton: ahocorasick.Automaton, text: str, hits: set, items: set) -> None:
    """Add the windows found in one normalised text: their word intervals and items."""
    words_before, at = 0, 0
    for end, (length, owners) in automaton.iter(text) if len(automaton) else ():
        words_before += text.count(" ", at, end)
        at = end
        hits.add((words_before - length, words_before))
        items.update(owners)


def _result(text: str | None, n_words: int, found: tuple[set, set]) -> dict:
    """Unite the intervals of one text and map them to the original text."""
    hits, items = found
    runs: list[list[int]] = []
    for start, end in sorted(hits):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    raw = text.encode() if runs else b""
    places = [match.span() for match in _WORD.finditer(raw)]
    spans = []
    for start, end in runs:
        first = len(raw[:places[start][0]].decode())
        spans.append({"start": first, "end": first + len(raw[places[start][0]:places[end - 1][1]].decode())})
    return {"n_words": n_words, "n_hit": sum(end - start for start, end in runs), "items": sorted(items), "spans": spans}


def _automata(items: DataFrame, width: int) -> Iterator[dict[str, list[str]]]:
    """Windows with the ids of their items, in parts of bounded size."""
    windows: dict[str, list[str]] = {}
    size = 0
    for item, text in items.toLocalIterator():
        words = (text or "").encode().translate(_FOLD).split()
        for i in range(max(1, len(words) - width + 1) if words else 0):
            window = _padded(words[i:i + width])
            windows.setdefault(window, []).append(str(item))
            size += len(window)
        if size > AUTOMATON_BYTES:
            yield windows
            windows, size = {}, 0
    yield windows


def passage_finder(items: DataFrame, id_column: str = "item_id", text_column: str = "text",
                   width: int = 13) -> Callable[[str | Column], Column]:
    """A column function that finds passages of ``items`` in a text column.

    A passage is ``width`` consecutive words of an item, or the whole item
    where it has fewer. The function returns a struct: n_words, n_hit (words
    inside passages), items (sorted ids, as strings, of the items found) and
    spans (start and end, in characters of the original text, of each maximal
    run of hit words). Null, empty and wordless texts have no words and no
    hits; items without words match nothing, repeated items count once, and an
    item without an id is found under the name ``None``. Without items there
    are no hits.
    """
    ship_by_value(sys.modules[__name__])
    context = items.sparkSession.sparkContext
    parts = [context.broadcast(part) for part in _automata(items.select(id_column, text_column), width)]

    def build(windows: dict[str, list[str]]) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for window, found in windows.items():
            automaton.add_word(window, (window.count(" ") - 1, found))
        automaton.make_automaton()
        return automaton

    @F.arrow_udf(_SCHEMA)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        only = build(parts[0].value) if len(parts) == 1 else None
        for texts in batches:
            texts = texts.to_pylist()
            found, sizes = [(set(), set()) for _ in texts], [0] * len(texts)
            for part in parts:
                # Several automata are built anew for each batch, so that one is in memory at a time.
                automaton = only or build(part.value)
                for row, text in enumerate(map(_normalised, texts)):
                    sizes[row] = text.count(" ") - 1
                    _search(automaton, text, *found[row])
            yield pa.array(list(map(_result, texts, sizes, found)), _KIND)

    return find
