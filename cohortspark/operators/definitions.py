"""Per-person evidence flags and rule-based severity definitions.

All evidence of a person meets in one aggregate on ``eid``. Sources emit
tagged rows ``(eid, source, variable, value)``: a primary-care prescription
tagged with its drug class and issue date, a self-reported medication slot
with its class and slot position, a hospital code slot with its code. The
aggregate turns them into one row per person with a 0/1 column per
criterion, including the repeat criteria (two or more distinct values in a
class or a stronger one). Partial aggregation combines rows map-side, so a
person with thousands of prescriptions sends at most one partial row per
input partition, and a very common drug adds no skew because the grouping
key is the person.

Definitions are then column expressions over that row, and the dense
per-person, per-criterion tables are expansions of it, so every downstream
table costs no further shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULE_SCHEMA = T.StructType([
    T.StructField("definition", T.StringType()),
    T.StructField("def_ord", T.IntegerType()),
    T.StructField("ord", T.IntegerType()),
    T.StructField("general_phenotype", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("data_type", T.StringType()),
])

PRESENT = "_present"


def flag_column(source: str, variable: str) -> str:
    """Column name of one criterion flag in the per-person table."""
    return f"{source}__{re.sub(r'[^0-9A-Za-z_]', '_', variable)}"


def tagged_rows(df: DataFrame, source: str, variable: Column | None, value: Column | None) -> DataFrame:
    """Rows of ``df`` as ``(eid, source, variable, value)`` evidence."""
    return df.select(
        "eid", F.lit(source).alias("source"),
        (variable if variable is not None else F.lit(None)).cast("string").alias("variable"),
        (value if value is not None else F.lit(None)).cast("string").alias("value"))


def sql_literal(value: str) -> str:
    """A string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _at_least_two_distinct(cond: str, value: str) -> str:
    """Aggregate (SQL): rows meeting ``cond`` show at least two distinct
    ``value``s, a null value counting as one further value. Min, max and
    counts combine partially before the shuffle, unlike an exact distinct
    count."""
    v = f"CASE WHEN {cond} THEN {value} END"
    has_null = f"max(CASE WHEN {cond} THEN {value} IS NULL END)"
    return f"coalesce((min({v}) < max({v})) OR ({has_null} AND count({v}) > 0), false)"


def person_flags(tagged: DataFrame, presence_source: str, class_variables: Sequence[tuple[str, str]],
                 repeat_criteria: Mapping[str, Sequence[str]], repeat_sources: Sequence[str]) -> DataFrame:
    """One row per person with 0/1 flags.

    ``_present`` is 1 when the person has any row of ``presence_source`` (the
    population of the study is the people with such a row).
    ``class_variables`` are ``(source, variable)`` pairs flagged when a row
    carries them; each repeat criterion ``label -> member variables`` is
    flagged per source of ``repeat_sources`` when that source's rows in the
    members hold two or more distinct values.

    The aggregates are written as SQL expressions: one parsed expression per
    flag keeps plan building cheap however many criteria there are.
    """
    aggs = [f"max(CAST(source = {sql_literal(presence_source)} AS INT)) AS {PRESENT}"]
    for s, v in class_variables:
        cond = f"source = {sql_literal(s)} AND variable = {sql_literal(v)}"
        aggs.append(f"coalesce(max(CAST({cond} AS INT)), 0) AS {flag_column(s, v)}")
    for s in repeat_sources:
        for label, members in repeat_criteria.items():
            cond = f"(source = {sql_literal(s)} AND variable IN ({', '.join(sql_literal(m) for m in members)}))"
            aggs.append(f"CAST({_at_least_two_distinct(cond, 'value')} AS INT) AS {flag_column(s, label)}")
    return tagged.groupBy("eid").agg(*[F.expr(a) for a in aggs])


def expand_flags(flags: DataFrame, variables: Sequence[tuple[str, str]], out: str, as_boolean: bool,
                 with_source: bool = True) -> DataFrame:
    """Dense ``(eid, [source,] variable, out)`` rows: one per person and
    listed ``(source, variable)``, read from the per-person flag columns."""
    def cell(s: str, v: str) -> str:
        value = f"{flag_column(s, v)} = 1" if as_boolean else f"CAST({flag_column(s, v)} AS INT)"
        head = f"{sql_literal(s)} AS source, " if with_source else ""
        return f"struct({head}{sql_literal(v)} AS variable, {value} AS {out})"
    cells = f"explode(array({', '.join(cell(s, v) for s, v in variables)})) AS c"
    return flags.selectExpr("eid", cells).select("eid", "c.*")


def evaluate_definitions(flags: DataFrame, criteria: Mapping[str, Sequence[tuple[str, str]]]) -> DataFrame:
    """``eid, <definition>...``: 1 when any of the definition's
    ``(source, variable)`` criteria is flagged, else 0."""
    return flags.selectExpr("eid", *[
        f"CAST(greatest({', '.join(flag_column(s, v) for s, v in pairs)}, 0) AS INT) AS {name}"
        for name, pairs in criteria.items()
    ])


def rules_table(spark: SparkSession, definitions: Sequence[str], expand, phenotype_of, source_labels: Mapping[str, str],
                other: str, other_variables: Sequence[tuple[str, str]]) -> DataFrame:
    """Rule rows of every definition, in report order.

    ``expand(name)`` lists a definition's criteria with nested definitions
    expanded. A drug criterion gives one row per source of
    ``source_labels``; the criterion ``other`` gives one 'hospital' row per
    ``(variable, general_phenotype)`` of ``other_variables``.
    """
    rows = []
    for d, name in enumerate(definitions):
        ord_ = 0
        for criterion in expand(name):
            if criterion == other:
                for variable, phenotype in other_variables:
                    rows.append((name, d, ord_, phenotype, "hospital", variable, None))
                    ord_ += 1
            else:
                for source, label in source_labels.items():
                    rows.append((name, d, ord_, phenotype_of(criterion), source, criterion, label))
                    ord_ += 1
    return spark.createDataFrame(rows, RULE_SCHEMA)


def flag_counts(flags: DataFrame, names: Sequence[str], total_label: str = "universe") -> DataFrame:
    """One row with the number of people, then one per flag with its count."""
    agg = flags.selectExpr(f"count(*) AS {total_label}", *[f"sum({n}) AS {n}" for n in names])
    cells = ", ".join(f"struct({sql_literal(n)} AS definition, CAST(coalesce({n}, 0) AS BIGINT) AS n)"
                      for n in [total_label, *names])
    return agg.selectExpr(f"explode(array({cells})) AS r").select("r.definition", "r.n")


def definition_report(flags: DataFrame, severity: DataFrame, rules: DataFrame, variables: Sequence[tuple[str, str]],
                      names: Sequence[str]) -> DataFrame:
    """Per definition: people meeting each criterion by source (zeros kept),
    then ``unique_cases`` (people with the flag) and ``non_unique_cases``
    (the sum of the detail counts).

    Criterion counts are column sums of the per-person flags, and definition
    counts column sums of the severity table: two single-row aggregates,
    joined to the small rule table.
    """
    sums = flags.selectExpr(*[f"sum({flag_column(s, v)}) AS {flag_column(s, v)}" for s, v in variables])
    cells = ", ".join(
        f"struct({sql_literal(s)} AS source, {sql_literal(v)} AS variable, "
        f"CAST(coalesce({flag_column(s, v)}, 0) AS BIGINT) AS n)" for s, v in variables)
    per_variable = sums.selectExpr(f"explode(array({cells})) AS x").select("x.*")
    detail = (F.broadcast(rules).join(per_variable, ["source", "variable"], "left")
              .select("definition", "def_ord", "ord", "general_phenotype", "variable", "data_type",
                      F.coalesce("n", F.lit(0)).cast("long").alias("n")))
    non_unique = detail.groupBy("definition", "def_ord").agg(F.sum("n").cast("long").alias("n"))
    order = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))])
    unique = (flag_counts(severity, names).where(F.col("definition") != F.lit("universe"))
              .withColumn("def_ord", order[F.col("definition")]))
    null_s = F.lit(None).cast("string")
    totals = (unique.select("definition", "def_ord", F.lit(1_000_000).alias("ord"), null_s.alias("general_phenotype"),
                            F.lit("unique_cases").alias("variable"), null_s.alias("data_type"), "n")
              .unionByName(non_unique.select("definition", "def_ord", F.lit(1_000_001).alias("ord"),
                                             null_s.alias("general_phenotype"),
                                             F.lit("non_unique_cases").alias("variable"),
                                             null_s.alias("data_type"), "n")))
    return (detail.unionByName(totals)
            .orderBy("def_ord", "ord")
            .select("definition", "general_phenotype", "variable", "data_type", "n"))


def source_concordance(flags: DataFrame, classes: Sequence[str], first: str = "gp", second: str = "sr") -> DataFrame:
    """Per class: people flagged in the first source, the second, and both;
    one single-row aggregate over the per-person flags."""
    aggs = []
    for c in classes:
        a, b = f"{flag_column(first, c)} = 1", f"{flag_column(second, c)} = 1"
        aggs += [f"count_if({a}) AS {c}__a", f"count_if({b}) AS {c}__b", f"count_if({a} AND {b}) AS {c}__ab"]
    cells = ", ".join(
        f"struct({sql_literal(c)} AS drug_class, CAST({c}__a AS BIGINT) AS n_gp, CAST({c}__b AS BIGINT) AS n_sr, "
        f"CAST({c}__ab AS BIGINT) AS n_both)" for c in classes)
    return flags.selectExpr(*aggs).selectExpr(f"explode(array({cells})) AS r").select("r.*")
