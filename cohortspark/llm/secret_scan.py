"""Search of texts for credentials, whole ones and ones spread over several parts.

Some secrets show by their form alone: assignments to password-like names,
access key ids and long hexadecimal strings. Others look like any other random
string. Those are reported only where the parts of a credential stand close
together: the parts found in each text are interval-joined in Spark, and a weak
secret counts when an access identifier lies within the same scope, together
with the endpoint it belongs to where there is one.
"""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.session import materialize, ship_by_value

# Kinds that are reported on their own, in the order in which ties are listed.
STRONG = ("assign", "access", "hex")
# Parts of one credential lie within so many characters of each other.
SCOPE = 200

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ACCOUNT = re.compile(r"\b(?:user|username|login|client_?id|account)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9_.@-]{3,}", re.ASCII | re.IGNORECASE)
_ENDPOINT = re.compile(r"\b(?:https?|ftp|ssh|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[A-Za-z0-9_.:@-]+", re.ASCII)
# A weak secret has 20 or more characters of all of: lower case, upper case, digits.
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}", re.ASCII)
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_HEX_RUN = b"h" * 24
_HEX_FORM = bytes(104 if b in b"0123456789abcdef" else 32 for b in range(256))


def credential_parts(text: str | None) -> list[dict]:
    """All parts of credentials in one text: kind, start, end (in characters)."""
    if not text:
        return []
    lowered = text.lower()
    found = []
    # Cheap tests first: most texts have none of the strings the patterns need.
    if any(word in lowered for word in _KEYWORDS) or len(lowered) != len(text):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    access = [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20] if "AKIA" in text else []
    found += access
    if _HEX_RUN in text.encode().translate(_HEX_FORM):
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    accounts = [("account", *m.span()) for m in _ACCOUNT.finditer(text)] if "=" in text or ":" in text else []
    if access or accounts:
        taken = [(start, end) for _, start, end in found + accounts]
        endpoints = [("endpoint", *m.span()) for m in _ENDPOINT.finditer(text)] if "://" in text else []
        taken += [(start, end) for _, start, end in endpoints]
        secrets = [("secret", *m.span()) for m in _RANDOM.finditer(text)
                   if re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0]) and re.search("[0-9]", m[0])
                   and not any(start < m.end() and m.start() < end for start, end in taken)]
        if secrets:
            found += accounts + endpoints + secrets
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in found]


def _near(left: DataFrame, right: DataFrame, scope: int) -> DataFrame:
    """Pairs of parts of one text less than ``scope`` characters apart. Parts
    meet by the stretch of text they start in, so no text pairs all with all."""
    left = left.withColumn("stretch", F.explode(F.sequence(F.floor((F.col("start") - scope) / scope), F.floor((F.col("end") + scope) / scope))))
    right = right.select("text_key", F.struct("kind", "start", "end").alias("other"), F.floor(F.col("start") / scope).alias("stretch"))
    return left.join(right, ["text_key", "stretch"]).where((F.col("other.start") < F.col("end") + scope) & (F.col("start") < F.col("other.end") + scope))


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", scope: int = SCOPE) -> DataFrame:
    """Credentials in every text: (id_column, text_key, spans), one row per row.

    ``spans`` is an array of (start, end, kind), in characters with the end
    exclusive, ordered by start. The kinds of ``STRONG`` are always reported;
    ``secret`` (a random-looking string), ``account`` and ``endpoint`` only as
    parts of one credential: a secret with an access key id or account name
    within ``scope`` characters, and endpoints that near to such a secret.
    ``text_key`` identifies the pair of id and text. Null and empty texts have
    no spans; rows without an id and repeated rows are scanned like all others.
    Other columns are ignored.
    """
    ship_by_value(sys.modules[__name__])

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def parts(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([credential_parts(text.as_py()) for text in texts], kind)

    found = materialize(documents.select(F.col(id_column), text_key(id_column, text_column), parts(text_column).alias("parts")), "parts")
    each = found.where(F.exists("parts", lambda p: p["kind"] == "secret")).select("text_key", F.explode(F.array_distinct("parts")).alias("p")) \
        .select("text_key", "p.*").distinct()
    secrets = each.where("kind = 'secret'")
    linked = _near(secrets, each.where("kind in ('access', 'account')"), scope)
    ends = _near(linked.select("text_key", "kind", "start", "end").distinct(), each.where("kind = 'endpoint'"), scope)
    credentials = linked.select("text_key", F.explode(F.array(F.struct("kind", "start", "end"), "other")).alias("p")) \
        .unionByName(ends.select("text_key", F.col("other").alias("p"))) \
        .groupBy("text_key").agg(F.collect_set("p").alias("linked"))
    ordered = F.array_sort(F.transform(
        F.array_union(F.filter("parts", lambda p: p["kind"].isin(*STRONG)), F.coalesce("linked", F.array().cast("array<struct<kind:string,start:int,end:int>>"))),
        lambda p: F.struct(p["start"].alias("start"), F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, STRONG)), p["kind"]), F.lit(0)), F.lit(9)).alias("rank"),
                           p["end"].alias("end"), p["kind"].alias("kind"))))
    return found.join(credentials, "text_key", "left").select(
        id_column, "text_key", F.transform(ordered, lambda p: F.struct(p["start"], p["end"], p["kind"])).alias("spans"))


def text_key(id_column: str, text_column: str):
    """Identifies an id with its text, nulls included."""
    return F.concat_ws(":", F.col(id_column).cast("string"), F.hex(F.xxhash64(F.lit(1), id_column, text_column))).alias("text_key")


def redacted(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with every credential in the texts replaced by ``[kind]``.

    Rows, columns and all other text stay as they are.
    """
    spans = find_secrets(documents, id_column, text_column).where(F.size("spans") > 0).dropDuplicates(["text_key"]) \
        .select(F.col("text_key").alias("__key"), F.col("spans").alias("__spans"))
    text = F.col(text_column)
    # Spans may overlap: each replaces what follows the furthest end so far.
    clean = F.aggregate("__spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), lambda done, p: F.struct(
        F.when(p["end"] <= done["at"], done["text"]).otherwise(F.concat(
            done["text"], F.substring(text, done["at"] + 1, F.greatest(p["start"] - done["at"], F.lit(0))), F.lit("["), p["kind"], F.lit("]"))).alias("text"),
        F.greatest(p["end"], done["at"]).alias("at")),
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return documents.join(spans, text_key(id_column, text_column) == F.col("__key"), "left") \
        .withColumn(text_column, F.when(F.col("__spans").isNull(), text).otherwise(clean)).select(*documents.columns)
