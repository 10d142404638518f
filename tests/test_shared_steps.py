"""Steps that several parts of a query need run once."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from cohortspark.operators import vocabulary
from cohortspark.operators.analysis import recode_binary
from cohortspark.operators.genotypes import without_copies
from cohortspark.plans import association
from cohortspark.plans.association import GeneticData
from cohortspark.plans.phenotyping import prescription_vocabulary
from cohortspark.plans.quality import extract_disagreement
from cohortspark.plans.study_data import StudyData
from cohortspark.session import materialize
from cohortspark.sources.tables import SCHEMAS


def test_extracts_are_compared_with_one_shuffle(spark, small_dir):
    found = extract_disagreement(spark, small_dir)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("ReusedExchange") == 1 and plan.count("- Exchange hashpartitioning") == 1


def test_recoding_reads_a_written_table(spark):
    table = spark.createDataFrame([("a", "a", 0, 5), ("b", "b", 1, 1), (None, None, None, 0)], "fid string, iid string, severe int, age int")
    recoded = recode_binary(table)
    assert recoded.inputFiles()
    assert sorted(recoded.collect(), key=str) == sorted([("a", "a", 1, 5), ("b", "b", 2, 1), (None, None, None, 0)], key=str)


def test_scans_derive_severity_once(spark, small_dir):
    data = GeneticData(spark, small_dir)
    files = data.samples().inputFiles()
    assert files and not any("prescriptions" in file for file in files)
    assert data.analysis_rows() is data.analysis_rows()


def above(df, *scanned: str) -> list[str]:
    """The joins and shuffles that rows of the scan with all these words pass, first to last."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    place = next(i for i, line in enumerate(lines) if "FileScan" in line and all(word in line for word in scanned))
    depth, found = lines[place].index("FileScan"), []
    for line in reversed(lines[:place]):
        start = re.search(r"[A-Za-z*]", line)
        if start and start.start() < depth:
            depth = start.start()
            found += [line[depth:]] if re.search("Join|Exchange", line) else []
    return found


def test_prescriptions_are_classified_before_a_shuffle(spark, small_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        first = above(StudyData(spark, small_dir).severity, "drug_name", "issue_date")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert first.startswith("BroadcastHashJoin [drug_name")


def test_participants_are_not_broadcast(spark, small_dir):
    assert above(StudyData(spark, small_dir).cases, "participants.parquet")[0].startswith("Exchange hashpartitioning(eid")


def test_scans_store_tiles_of_analysed_samples_only(spark, small_dir, monkeypatch):
    written = {}

    def kept(df, name, *rest):
        written[name] = materialize(df, name, *rest)
        return written[name]

    monkeypatch.setattr(association, "materialize", kept)
    association.linear_scan(spark, small_dir)
    analysed = association.GeneticData(spark, small_dir).samples("mod_severe").count()
    assert {row.n_samples for row in written["tiles"].select("n_samples").collect()} == {analysed}


def test_repeated_genotypes_are_looked_up_in_a_written_table(spark):
    """The dosages are made up; the second sample has a repeated row."""
    rows = spark.createDataFrame([("a", "1", [0.0]), ("b", "1", [1.0]), ("b", "1", [1.0]), ("b", "2", [2.0])], SCHEMAS["genotypes"])
    found = without_copies(rows)
    assert any("repeated_genotypes" in file for file in found.inputFiles())
    assert sorted(map(tuple, found.collect())) == [("a", "1", [0.0]), ("b", "1", [1.0]), ("b", "2", [2.0])]


def test_vocabulary_finds_prescriptions_of_cases_once(spark, small_dir):
    plan = prescription_vocabulary(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet \[eid#\d+L?,[^]]*drug_name#", plan)) == 1


def test_vocabulary_of_counted_rows_equals_that_of_all_rows(spark):
    rows = [("Aspirin 75mg", None, "", "1"), ("Aspirin 75mg", "", None, "1"), ("Aspirin 300mg", "-", None, "1"), ("Aspirin 300mg", "a", "b", None),
            ("aspirin 75mg", "a", "b", None), (" ", None, None, None), ("", "a", "b", "c"), (None, "a", "b", "c")] * 2
    rx = spark.createDataFrame([(i, None, *row) for i, row in enumerate(rows)], "eid long, issue_date string, drug_name string, read_2 string, bnf_code string, dmd_code string")
    every = vocabulary.masked_names(rx.unionByName(rx.withColumn("drug_name", F.lit("Ibuprofen 5%"))))
    found = vocabulary.drug_vocabulary(vocabulary.masked_prescriptions(vocabulary.counted_prescriptions(rx), every))
    assert sorted(found.collect()) == sorted(vocabulary.drug_vocabulary(vocabulary.masked_prescriptions(rx)).collect())
    assert {row.drug: row.total_count for row in found.collect()} == {"Aspirin_(!mg_dose!)": 8, "aspirin_(!mg_dose!)": 2, "_": 2}
