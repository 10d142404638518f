"""The end-to-end jobs write their files, and a rerun keeps identical
phenotype files as they are."""

from __future__ import annotations

import os
import tempfile

import pytest

from cohortspark.plans import jobs
from cohortspark.plans.study_data import StudyData
from tests.golden import write_cohort


def test_jobs_write_their_files(spark):
    root = write_cohort(spark, tempfile.mkdtemp(prefix="golden-jobs-"))
    out = tempfile.mkdtemp(prefix="job-out-")
    paths = jobs.phenotyping_job(spark, root, out)
    severity = [r.value for r in spark.read.text(paths["severity"]).collect()]
    assert any(line.startswith("eid\t") for line in severity)
    assert len([line for line in severity if not line.startswith("eid")]) == 8
    cases = sorted(int(r.value) for r in spark.read.text(paths["case_ids"]).collect())
    assert cases == [1001, 1002, 1003, 1004, 1005, 1006, 1007, 1009, 1010]
    assert any(name.startswith("group=") for name in os.listdir(paths["gp_class_reports"]))
    first = jobs.analysis_job(spark, root, out)
    assert all(first.values())
    again = jobs.analysis_job(spark, root, out)
    assert not any(again.values())
    lines = [r.value for r in spark.read.text(os.path.join(out, "severe.pheno")).collect()]
    assert "NA NA 0" in lines and "S1001 S1001 1" in lines


@pytest.mark.parametrize("source", ["gp", "sr", "hospital"])
def test_evidence_lost_in_the_merge_is_reported(spark, source):
    data = StudyData(spark, write_cohort(spark, tempfile.mkdtemp(prefix="golden-merge-")))
    data.merged = data.merged.where(f"source <> '{source}' or positive = 0")
    with pytest.raises(ValueError, match=f"evidence of {source}"):
        jobs.write_merged_evidence(data)


def test_association_job_resumes(spark, small_dir):
    out = tempfile.mkdtemp(prefix="assoc-out-")
    first = jobs.association_job(spark, small_dir, out, ["1", "2"])
    assert first == ["1", "2"]
    assert os.path.isdir(os.path.join(out, "genotype_store", "variants"))
    assert jobs.association_job(spark, small_dir, out, ["1", "2", "3"]) == ["3"]
    gz = [f for f in os.listdir(os.path.join(out, "linear", "phenotype=mod_severe")) if f.endswith(".gz")]
    assert gz
    assert {"phenotype=severe", "phenotype=mod_severe"} <= set(os.listdir(os.path.join(out, "mixed_model")))
