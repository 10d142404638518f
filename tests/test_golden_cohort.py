"""Severity definitions and analysis files on the hand-checked cohort."""

from __future__ import annotations

import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cohortspark.plans import analysis, phenotyping
from tests.golden import EXPECTED, write_cohort


@pytest.fixture(scope="module")
def cohort_dir(spark):
    return write_cohort(spark, tempfile.mkdtemp(prefix="golden-cohort-"))


def test_severity_flags(spark, cohort_dir):
    rows = phenotyping.severity_definitions(spark, cohort_dir).collect()
    got = {r.eid: {i for i in range(1, 11) if r[f"d{i}"] == 1} for r in rows}
    assert got == EXPECTED


def test_cases_and_universe(spark, cohort_dir):
    cases = {r.eid for r in phenotyping.case_ascertainment(spark, cohort_dir).collect()}
    assert cases == {1001, 1002, 1003, 1004, 1005, 1006, 1007, 1009, 1010}
    universe = {r.eid for r in phenotyping.severity_universe(spark, cohort_dir).collect()}
    assert universe == set(EXPECTED)


def test_case_summary(spark, cohort_dir):
    got = {r.variable: r.n for r in phenotyping.case_summary(spark, cohort_dir).collect()}
    assert got == {"L20": 1, "L208": 0, "L209": 1, "1452": 6, "gp_diagnosis": 2, "unique_cases": 9,
                   "non_unique_cases": 10}


def test_repeat_rules(spark, cohort_dir):
    gp = {(r.eid, r.drug_class) for r in phenotyping.gp_repeat_exposure(spark, cohort_dir).collect() if r.repeat}
    sr = {(r.eid, r.drug_class) for r in phenotyping.sr_repeat_exposure(spark, cohort_dir).collect() if r.repeat}
    assert gp == {(1003, "potent_steroids_x2")}
    assert sr == {(1005, "super_potent_steroids_x2"), (1005, "potent_steroids_x2")}


def test_phenotype_file_keeps_unlinked_and_drops_excluded(spark, cohort_dir):
    rows = analysis.phenotype_file(spark, cohort_dir).collect()
    got = {(r.iid, r.severe) for r in rows}
    # 1002 withdrew, 1003's sample is excluded, 1004 only for relatedness (kept
    # by default), 1010 has no linked sample and stays with null IDs.
    assert got == {("S1001", 1), ("S1004", 0), ("S1005", 0), ("S1006", 1), ("S1009", 0), (None, 0)}


def test_merged_evidence_has_every_criterion(spark, cohort_dir):
    rows = phenotyping.merged_evidence(spark, cohort_dir).collect()
    per_person = {}
    for r in rows:
        per_person[r.eid] = per_person.get(r.eid, 0) + 1
        assert r.positive in (0, 1)
    assert set(per_person.values()) == {46}


def test_new_records_show_in_the_same_session(spark):
    folder = write_cohort(spark, tempfile.mkdtemp(prefix="golden-cohort-"))
    before = {r.eid for r in phenotyping.case_ascertainment(spark, folder).collect()}
    phenotyping.severity_definitions(spark, folder).collect()
    # A case's slot record again, for a person who isn't in the cohort yet.
    path = f"{folder}/coded_slots.parquet"
    records = pq.read_table(path)
    record = records.filter(pc.and_(pc.equal(records["field_id"], 20002), pc.equal(records["code"], "1452"))).slice(0, 1)
    pq.write_table(record.set_column(record.schema.get_field_index("eid"), record.schema.field("eid"), [[9999]]), f"{path}/part-new.parquet")
    people = pq.read_table(f"{folder}/participants.parquet").slice(0, 1)
    pq.write_table(people.set_column(people.schema.get_field_index("eid"), people.schema.field("eid"), [[9999]]),
                   f"{folder}/participants.parquet/part-new.parquet")
    assert {r.eid for r in phenotyping.case_ascertainment(spark, folder).collect()} == before | {9999}
