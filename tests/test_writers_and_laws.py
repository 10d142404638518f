"""Sinks round-trip their tables, and the severity tables obey the laws that
follow from the definitions, whatever the partitioning."""

from __future__ import annotations

import os
import tempfile

from cohortspark.plans import analysis, phenotyping
from cohortspark.sources import writers


def test_delimited_round_trip_with_na(spark):
    folder = tempfile.mkdtemp(prefix="writers-")
    df = spark.createDataFrame([("S1", "S1", 1), (None, None, 0)], "fid string, iid string, severe int")
    target = os.path.join(folder, "pheno")
    writers.write_delimited(df, target, sep=" ")
    lines = [r.value for r in spark.read.text(target).collect()]
    parts = [f for f in os.listdir(target) if f.startswith("part-")]
    # Every part file carries the header line, so each file reads on its own.
    assert lines.count("fid iid severe") == len(parts)
    assert sorted(v for v in lines if v != "fid iid severe") == ["NA NA 0", "S1 S1 1"]
    back = spark.read.option("sep", " ").option("header", "true").option("nullValue", "NA") \
        .schema(df.schema).csv(target)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_write_once_skips_identical_output(spark):
    folder = tempfile.mkdtemp(prefix="writers-")
    df = spark.createDataFrame([("S1", "S1", 1), ("S2", "S2", 0)], "fid string, iid string, severe int")
    target = os.path.join(folder, "pheno")
    assert writers.write_delimited_once(df, target) is True
    assert writers.write_delimited_once(df.orderBy("iid"), target) is False
    changed = spark.createDataFrame([("S1", "S1", 0)], df.schema)
    assert writers.write_delimited_once(changed, target) is True


def test_write_once_sees_a_value_that_moved_to_another_column(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="writers-"), "moved")
    assert writers.write_delimited_once(spark.createDataFrame([(None, 1)], "a int, b int"), target)
    assert writers.write_delimited_once(spark.createDataFrame([(1, None)], "a int, b int"), target)
    assert writers.write_delimited_once(spark.createDataFrame([(1, None)], "a int, c int"), target)


def test_each_group_gets_one_file(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="writers-"), "groups")
    rows = spark.range(100).selectExpr("concat('Class ', id % 3) as drug_class", "id").repartition(4)
    writers.write_by_group(rows, "drug_class", target)
    for group in ("class_0", "class_1", "class_2"):
        assert len([f for f in os.listdir(os.path.join(target, f"group={group}")) if f.startswith("part-")]) == 1


def test_id_list_and_groups(spark):
    folder = tempfile.mkdtemp(prefix="writers-")
    ids = spark.createDataFrame([(3,), (1,), (None,)], "eid long")
    writers.write_id_list(ids, "eid", os.path.join(folder, "ids"))
    assert sorted(r.value for r in spark.read.text(os.path.join(folder, "ids")).collect()) == ["1", "3"]
    report = spark.createDataFrame([("Potent steroids", "x", 1)], "drug_class string, drug string, n int")
    writers.write_by_group(report, "drug_class", os.path.join(folder, "reports"))
    assert os.path.isdir(os.path.join(folder, "reports", "group=potent_steroids"))


def test_severity_laws(spark, medium_dir):
    rows = phenotyping.severity_definitions(spark, medium_dir).collect()
    assert rows
    for r in rows:
        d = {i: r[f"d{i}"] for i in range(1, 11)}
        assert set(d.values()) <= {0, 1}
        if d[1]:
            assert all(d.values())
        assert d[2] <= d[3] and d[7] <= d[5] <= d[6] and d[7] <= d[8] <= d[6]
        assert d[9] == max(d[8], d[4]) and d[10] == max(d[7], d[4])


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(phenotyping.severity_definitions(spark, small_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(phenotyping.severity_definitions(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_filter_reconciliation_never_grows(spark, small_dir):
    rows = analysis.filter_reconciliation(spark, small_dir).collect()
    assert [r.stage for r in rows] == ["severity", "after_withdrawals", "after_exclusions"]
    for a, b in zip(rows, rows[1:]):
        assert b.rows <= a.rows and b.d4 <= a.d4 and b.d9 <= a.d9
