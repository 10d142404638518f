"""Conversations as training text, with a mask of what the model learns to say.

A turn is written as a header line with the role, the text, and a closing line:

    ### user:
    How are you?
    </turn>

A text may hold such control strings itself. Every turn is written and parsed
again; where the parser doesn't give back the source, the control strings in
the text get a backslash in front. The parser takes it away again, so any text
survives the round trip. All of it is built-in SQL functions, and every step
goes over a conversation once, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CLOSING = "\n</turn>\n"
_HEADER = r"^### ([^\s:]*):\n"
# A control string with the backslashes before it.
_CONTROL = r"(\\*(?:### [^\s:]*:|</turn>))"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + _CONTROL, "$1")


def _header(role: Column) -> Column:
    return F.concat(F.lit("### "), F.url_encode(role), F.lit(":\n"))


def parsed_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    written = F.split(formatted, _CLOSING, -1)
    return F.transform(F.slice(written, 1, F.size(written) - 1), lambda turn: F.struct(
        F.url_decode(F.regexp_extract(turn, _HEADER, 1)).alias("role"),
        _unescape(F.regexp_replace(turn, _HEADER, "")).alias("text")))


def formatted_text(segments: Column) -> Column:
    """The whole text of a formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_texts(segments: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: _unescape(s["text"]))


def formatted_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                            text_column: str = "text", learned_role: str = "assistant") -> DataFrame:
    """Format conversations: (id_column, segments), one row each.

    ``segments`` are consecutive pieces (text, learned) of the formatted
    conversation; ``learned`` is the loss mask, set on what ``learned_role``
    says. Turns stand in the order of ``turn_column``, those without a number
    first; ties are ordered by role, then text, and repeated rows are kept.
    Null roles and texts count as empty. Rows without a conversation id form
    one conversation; an empty table gives no rows. Raises an error if a
    conversation can't be read back. Other columns are ignored.

    A conversation is one row of the result, so its turns meet in one task.
    """
    role, text = F.coalesce(F.col(role_column), F.lit("")), F.coalesce(F.col(text_column), F.lit(""))
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    safe = F.when(parsed_turns(F.concat(_header(role), text, F.lit(_CLOSING))) == source, text).otherwise(_escape(text))
    said = F.struct(F.col(turn_column).alias("turn"), role.alias("role"), text.alias("text"), safe.alias("safe"))
    piece = lambda content, learned: F.struct(content.alias("text"), learned.alias("learned"))
    segments = F.flatten(F.transform("said", lambda s: F.array(
        piece(_header(s["role"]), F.lit(False)), piece(s["safe"], s["role"] == learned_role), piece(F.lit(_CLOSING), F.lit(False)))))
    same = parsed_turns(formatted_text(F.col("segments"))) == F.transform("said", lambda s: F.struct(s["role"].alias("role"), s["text"].alias("text")))
    return turns.select(F.col(id_column), said.alias("said")).groupBy(id_column).agg(F.array_sort(F.collect_list("said")).alias("said")) \
        .withColumn("segments", segments) \
        .select(id_column, F.when(same, F.col("segments")).otherwise(
            F.raise_error(F.lit("a conversation doesn't survive formatting"))).alias("segments"))
