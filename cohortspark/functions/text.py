"""Text expressions over prescription names and codes.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dose-masking rules, applied in this order, globally and case-sensitively,
# after every space has become '_'. The placeholders are part of the class
# sheet keys, so they must be reproduced exactly.
DOSE_RULES: tuple[tuple[str, str], ...] = (
    ("[0-9]+_mg", "(!mg_dose!)"),
    ("[0-9]+mg", "(!mg_dose!)"),
    ("[0-9]+_%", "(!%_conc!)"),
    ("[0-9]+%", "(!%_conc!)"),
    ("[0-9]+gms", "(!gms_weight!)"),
    ("[0-9]+cm", "(!cm_length!)"),
    ("[0-9]+ml", "(!ml_vol!)"),
)

CODE_SENTINEL = "-"
NAME_SENTINEL = "[missing]"

# Whole BNF values that lost their leading zero in spreadsheet round trips.
BNF_REPAIRS = {"8020200": "08020200", "8020100": "08020100"}


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_doses(name: str | Column) -> Column:
    """Replace doses in a drug name with placeholders.

    Spaces become '_' first, so '500 ml' stays '500_ml', and a decimal keeps
    its integer part: '2.5mg' becomes '2.(!mg_dose!)'.
    """
    out = F.translate(as_col(name), " ", "_")
    for pattern, replacement in DOSE_RULES:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def drug_stem(masked: str | Column) -> Column:
    """Leading word of a masked name: placeholders (with one following '_')
    and '*' removed, then everything from the first '_' dropped."""
    out = F.regexp_replace(as_col(masked), r"\(!.*?!\)_?", "")
    out = F.regexp_replace(out, r"\*", "")
    return F.substring_index(out, "_", 1)


def is_blank(c: str | Column) -> Column:
    """True for null or the empty string (a value of spaces is not blank)."""
    c = as_col(c)
    return c.isNull() | (c == F.lit(""))


def fill_sentinel(c: str | Column, sentinel: str = CODE_SENTINEL) -> Column:
    """Null or empty values become ``sentinel``; other values are unchanged."""
    c = as_col(c)
    return F.when(is_blank(c), F.lit(sentinel)).otherwise(c)


def repair_codes(c: str | Column, mapping: dict[str, str] | None = None) -> Column:
    """Replace whole values by ``mapping``; nothing is padded or truncated."""
    c = as_col(c)
    out = c
    for bad, good in (mapping or BNF_REPAIRS).items():
        out = F.when(c == F.lit(bad), F.lit(good)).otherwise(out)
    return out


def strip_one_trailing_cr(c: str | Column) -> Column:
    """Remove a single trailing carriage return, as left by CRLF code lists."""
    c = as_col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def slug(c: str | Column) -> Column:
    """File slug of a class or definition name: lower case, '_' for spaces."""
    return F.translate(F.lower(as_col(c)), " ", "_")


def report_label(c: str | Column) -> Column:
    """Upper-case label of a class name, underscores shown as spaces."""
    return F.upper(F.translate(as_col(c), "_", " "))
