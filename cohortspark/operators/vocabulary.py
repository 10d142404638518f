"""Prescription and self-report vocabularies for clinical review."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.joins import reference_table
from cohortspark.functions.text import NAME_SENTINEL, fill_sentinel, is_blank, mask_doses

CODE_COLUMNS = ("read_2", "bnf_code", "dmd_code")
REVIEW_COLUMNS = ("include_final", "systemic", "eczema_specific", "antiinflammatory_topicals", "emollients",
                  "comments")


def review_extract(rx: DataFrame) -> DataFrame:
    """Prescription rows with blank codes as '-' and a blank name as '[missing]'."""
    return rx.select(
        "eid", "issue_date", *[fill_sentinel(c).alias(c) for c in CODE_COLUMNS],
        fill_sentinel("drug_name", NAME_SENTINEL).alias("drug_name"),
    )


def named(rx: DataFrame) -> DataFrame:
    """Rows whose drug name is neither null nor empty."""
    return rx.where(~is_blank("drug_name"))


def unnamed(rx: DataFrame) -> DataFrame:
    """Rows without a drug name (null or empty; spaces count as a name)."""
    return rx.where(is_blank("drug_name"))


def masked_names(rx: DataFrame) -> DataFrame:
    """``(drug_name, drug)``: every distinct non-blank name with its masked form.

    Masking (seven regular-expression passes) then runs once per distinct
    name instead of once per row; names are few next to prescriptions, and
    the distinct step combines map-side, so a very common name costs one row
    per input partition.
    """
    # The masked name is declared non-null (names here are never null), so the
    # optimizer infers no null check on it for later joins; such a check
    # would be pushed below the distinct and mask every row.
    masked = F.coalesce(mask_doses("drug_name"), F.lit(""))
    return named(rx).select("drug_name").distinct().select("drug_name", masked.alias("drug"))


def counted_prescriptions(rx: DataFrame) -> DataFrame:
    """Named rows per distinct name and codes, their number as ``n``."""
    return named(rx).groupBy("drug_name", *CODE_COLUMNS).agg(F.count("*").alias("n"))


def masked_prescriptions(rx: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Named rows with sentinel-filled codes and the dose-masked name as ``drug``.

    ``rx`` holds prescriptions or ``counted_prescriptions``. The name map is
    joined back on the raw name; adaptive execution broadcasts it when small,
    and splits the partition of a very common name when it is not. Where
    ``rx`` takes work to find, ``names`` can be the ``masked_names`` of a
    table that it is a part of, so that it is found once.
    """
    others = [c for c in ("eid", "issue_date", "n") if c in rx.columns]
    rows = named(rx).select(*others, "drug_name", *[fill_sentinel(c).alias(c) for c in CODE_COLUMNS])
    return rows.join(masked_names(rx) if names is None else names, "drug_name").select(
        *others, "drug_name", *CODE_COLUMNS, "drug")


def code_tuple_counts(masked: DataFrame) -> DataFrame:
    """Rows per distinct (read_2, bnf_code, dmd_code, masked name)."""
    rows = F.sum("n") if "n" in masked.columns else F.count("*")
    return masked.groupBy(*CODE_COLUMNS, "drug").agg(rows.alias("n"))


def drug_vocabulary(masked: DataFrame) -> DataFrame:
    """One row per masked name with ``total_count`` and aligned code lists.

    Code tuples are first counted per (name, tuple) with map-side partial
    aggregation, so a very common name costs one row per tuple and partition.
    Each name's distinct tuples are then sorted in binary order and joined
    with ';' column by column, so the three lists stay aligned.
    """
    tuples = code_tuple_counts(masked)
    grouped = tuples.groupBy("drug").agg(
        F.sum("n").alias("total_count"),
        F.array_sort(F.collect_list(F.struct(*CODE_COLUMNS))).alias("t"),
    )
    return grouped.select(
        F.col("total_count").cast("long").alias("total_count"),
        *[F.array_join(F.col("t").getField(c), ";").alias(f"{c}_concat") for c in CODE_COLUMNS],
        "drug",
        F.substring("drug", 1, 20).alias("drug_first_20"),
    )


def expand_code_lists(vocab: DataFrame) -> DataFrame:
    """Distinct ``(drug, code_type, code)`` from the joined code lists,
    dropping the '-' sentinel."""
    parts = F.explode(F.array(*[
        F.struct(F.lit(c).alias("code_type"), F.split(F.col(f"{c}_concat"), ";").alias("codes"))
        for c in CODE_COLUMNS
    ])).alias("p")
    return (vocab.select("drug", parts)
            .select("drug", "p.code_type", F.explode("p.codes").alias("code"))
            .where(F.col("code") != F.lit("-"))
            .distinct())


def search_drugs(masked: DataFrame, pattern: str) -> DataFrame:
    """Masked names matching a regular expression, with rows and people,
    most prescribed first."""
    return (masked.where(F.col("drug").rlike(pattern))
            .groupBy("drug")
            .agg(F.count("*").alias("total_count"), F.count_distinct("eid").alias("people"))
            .orderBy(F.desc("total_count"), "drug"))


def code_vocabulary(slots: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every code of ``slots`` with its people count and meaning (``dictionary``
    is ``(code, meaning)``), most frequent first, plus blank review columns
    for clinicians."""
    held = slots.where(F.col("code").isNotNull()).groupBy("code").agg(F.count_distinct("eid").alias("n"))
    labelled = held.join(reference_table(dictionary.select("code", F.col("meaning").alias("drug"))), "code", "left")
    return labelled.select("code", "n", "drug", *[F.lit(None).cast("string").alias(c) for c in REVIEW_COLUMNS]) \
        .orderBy(F.desc("n"), "code")


def naming_by_provider(rx: DataFrame) -> DataFrame:
    """Per data provider (null is its own group): rows, unnamed and named rows,
    and distinct people with an unnamed row."""
    blank = is_blank("drug_name")
    return (rx.groupBy("data_provider")
            .agg(F.count("*").alias("rows"), F.count_if(blank).alias("unnamed"), F.count_if(~blank).alias("named"),
                 F.count_distinct(F.when(blank, F.col("eid"))).alias("unnamed_people"))
            .orderBy("data_provider"))


def class_report(spark: SparkSession, detail: DataFrame, per_class: DataFrame, repeat: DataFrame,
                 classes: Sequence[str], total_label: Callable[[str], str], repeat_labels: Mapping[str, str],
                 code_column: bool = False) -> DataFrame:
    """Per class: its detail rows, then a total row; then one total-only row
    per repeat criterion.

    ``per_class`` and ``repeat`` are ``(drug_class, n)``; classes or criteria
    without people get a total of 0. Totals carry ``is_total`` true and, when
    ``code_column`` is set, a null code.
    """
    order = {c: i for i, c in enumerate([*classes, *repeat_labels])}
    spine = spark.createDataFrame(
        [(c, total_label(c), order[c]) for c in classes] + [(k, v, order[k]) for k, v in repeat_labels.items()],
        "drug_class string, label string, _o int")
    counts = per_class.unionByName(repeat)
    totals = (spine.join(F.broadcast(counts), "drug_class", "left")
              .select("drug_class", F.col("label").alias("drug"), F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                      F.lit(True).alias("is_total"), "_o"))
    ordered = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    detail = detail.withColumn("_o", ordered[F.col("drug_class")])
    cols = ["drug_class", "code", "drug", "n", "is_total"] if code_column else ["drug_class", "drug", "n", "is_total"]
    if code_column:
        totals = totals.withColumn("code", F.lit(None).cast("string"))
    sort_key = "code" if code_column else "drug"
    return (detail.select(*cols, "_o").unionByName(totals.select(*cols, "_o"))
            .orderBy("_o", "is_total", sort_key).select(*cols))


def match_by_code(named: DataFrame, codes: DataFrame, code_type: str, stem: str, min_rows: int = 1) -> DataFrame:
    """``eid, code_type, stem, n``: people with at least ``min_rows`` distinct
    prescription rows whose ``code_type`` value is one of ``codes`` and, for
    BNF and dm+d codes, whose raw name contains ``stem`` literally.

    ``named`` holds sentinel-filled, masked prescriptions; ``codes`` one
    column ``code``. Read v2 codes identify the drug by themselves, so no
    name check applies to them.
    """
    if not stem:
        raise ValueError("an empty stem would match every name")
    hits = named.join(codes.select(F.col("code").alias(code_type)).distinct(), code_type, "left_semi")
    if code_type != "read_2":
        hits = hits.where(F.col("drug_name").contains(stem))
    rows = hits.select("eid", "issue_date", "drug_name", *CODE_COLUMNS).distinct()
    return (rows.groupBy("eid").agg(F.count("*").alias("n"))
            .where(F.col("n") >= F.lit(min_rows))
            .select("eid", F.lit(code_type).alias("code_type"), F.lit(stem).alias("stem"), "n"))
