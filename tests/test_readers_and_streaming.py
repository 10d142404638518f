"""Text readers, cohort set helpers and the incremental extract of new drops."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from cohortspark.operators import codes, cohort
from cohortspark.sources import readers
from cohortspark.sources.tables import SCHEMAS
from cohortspark.streaming import prescription_drops


def test_key_list_drops_header_blank_and_cr(spark):
    folder = tempfile.mkdtemp(prefix="keys-")
    path = os.path.join(folder, "ids.txt")
    with open(path, "w") as f:
        f.write("f.eid\n1001\r\n1002\textra\n\n1001\n")
    got = sorted(r.eid for r in readers.read_key_list(spark, path).collect())
    assert got == [1001, 1002]


def test_load_exclusions_keeps_repeats(spark):
    folder = tempfile.mkdtemp(prefix="exc-")
    paths = {}
    for reason, ids in {"sex_mismatch": ["S1", "S1"], "combined": ["S2", ""]}.items():
        paths[reason] = os.path.join(folder, reason)
        with open(paths[reason], "w") as f:
            f.write("\n".join(ids) + "\n")
    rows = sorted(tuple(r) for r in readers.load_exclusions(spark, paths).collect())
    assert rows == [("combined", "S2"), ("sex_mismatch", "S1"), ("sex_mismatch", "S1")]


def test_read_table_with_na(spark):
    folder = tempfile.mkdtemp(prefix="table-")
    path = os.path.join(folder, "covars.txt")
    with open(path, "w") as f:
        f.write("iid sex\nS1 1\nS2 NA\n")
    schema = T.StructType([T.StructField("iid", T.StringType()), T.StructField("sex", T.IntegerType())])
    assert sorted(readers.read_table(spark, path, schema, sep=" ").collect()) == [("S1", 1), ("S2", None)]


def test_set_helpers_and_any_positive(spark):
    a = spark.createDataFrame([(1,), (2,), (2,)], "eid long")
    b = spark.createDataFrame([(2,), (3,)], "eid long")
    assert sorted(r.eid for r in cohort.combine_cohorts(a, b, "union").collect()) == [1, 2, 3]
    assert sorted(r.eid for r in cohort.combine_cohorts(a, b, "intersect").collect()) == [2]
    assert sorted(r.eid for r in cohort.combine_cohorts(a, b, "difference").collect()) == [1]
    flagged = sorted(tuple(r) for r in cohort.flag_membership(a.distinct(), b, "in_b").collect())
    assert flagged == [(1, False), (2, True)]
    counts = spark.createDataFrame([(0, None), (1, None), (0, 0)], "x int, y int")
    assert [r[0] for r in counts.select(codes.any_positive(["x", "y"])).collect()] == [None, 1, 0]
    rows = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c")], "eid long, d string")
    assert sorted(tuple(r) for r in cohort.first_per_key(rows, "eid", ["d"]).collect()) == [(1, "a"), (2, "c")]


def test_streaming_extract_of_new_drops(spark):
    folder = tempfile.mkdtemp(prefix="drops-")
    drops, out = os.path.join(folder, "drops"), os.path.join(folder, "out")
    schema = SCHEMAS["prescriptions"]
    # Prescription rows made up for the test.
    spark.createDataFrame([(1, 1, "01/01/2000", None, "", "x", "Drug A", None),
                           (2, 1, "01/01/2000", "a", None, None, None, None)], schema).write.parquet(drops + "/1")
    cases = spark.createDataFrame([(1,)], "eid long")
    query = prescription_drops.start_case_extract(spark, drops + "/*", cases, out, name="t1", available_now=True)
    query.awaitTermination(120)
    rows = spark.read.parquet(out).collect()
    assert [tuple(r) for r in rows] == [(1, "01/01/2000", "-", "-", "x", "Drug A")]
