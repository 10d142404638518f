"""Generic exposure helpers on rows built by the test, against the
definitions: every spine person gets every class, repeat use needs two
distinct values (a null counting as one)."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortspark.operators import exposure


def test_exposure_and_repeat_flags(spark):
    spine = spark.createDataFrame([(1,), (2,), (3,)], "eid long")
    classified = spark.createDataFrame([
        (1, "potent_steroids", "01/01/2000"), (1, "super_potent_steroids", "02/01/2000"),
        (2, "super_potent_steroids", "01/01/2000"), (2, "super_potent_steroids", "01/01/2000"),
        (3, "potent_steroids", None), (3, "potent_steroids", "05/05/2005"), (4, "emollients", "01/01/2000"),
    ], "eid long, drug_class string, issue_date string")
    classes = ["potent_steroids", "super_potent_steroids", "emollients"]
    exposed = {(r.eid, r.drug_class) for r in exposure.exposure_flags(spine, classified, classes).collect()
               if r.exposed}
    assert exposed == {(1, "potent_steroids"), (1, "super_potent_steroids"), (2, "super_potent_steroids"),
                       (3, "potent_steroids")}
    assert exposure.exposure_flags(spine, classified, classes).count() == 9
    criteria = {"super_potent_steroids_x2": ["super_potent_steroids"],
                "potent_steroids_x2": ["potent_steroids", "super_potent_steroids"]}
    repeats = {(r.eid, r.drug_class) for r in
               exposure.repeat_flags(spine, classified, criteria, F.col("issue_date")).collect() if r.repeat}
    assert repeats == {(1, "potent_steroids_x2"), (3, "potent_steroids_x2")}
