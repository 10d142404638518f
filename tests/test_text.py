"""Column expressions over prescription names and codes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortspark.functions.text import drug_stem, fill_sentinel, mask_doses, repair_codes, strip_one_trailing_cr

MASKING = [
    ("Methotrexate 10mg tablets", "Methotrexate_(!mg_dose!)_tablets"),
    ("Methotrexate 10 mg tablets", "Methotrexate_(!mg_dose!)_tablets"),
    ("Methotrexate 2.5mg tablets", "Methotrexate_2.(!mg_dose!)_tablets"),
    ("Mometasone 0.1% cream", "Mometasone_0.(!%_conc!)_cream"),
    ("Mometasone 0.05% cream", "Mometasone_0.(!%_conc!)_cream"),
    ("Hydrocortisone 1 % cream 30gms", "Hydrocortisone_(!%_conc!)_cream_(!gms_weight!)"),
    ("Bath oil 500ml", "Bath_oil_(!ml_vol!)"),
    ("Bath oil 500 ml", "Bath_oil_500_ml"),
    ("Bandage 7.5cm", "Bandage_7.(!cm_length!)"),
    ("CICLOSPORIN 25MG", "CICLOSPORIN_25MG"),
    ("Syrup 100mg/5ml", "Syrup_(!mg_dose!)/(!ml_vol!)"),
    ("Cream 50mg – apply µ thinly ", "Cream_(!mg_dose!)_–_apply_µ_thinly_"),
]


def test_mask_doses_examples(spark):
    df = spark.createDataFrame([(a,) for a, _ in MASKING], "name string")
    got = [r[0] for r in df.select(mask_doses("name")).collect()]
    assert got == [b for _, b in MASKING]


def test_masking_is_idempotent_and_leaves_no_space(spark):
    df = spark.createDataFrame([(a,) for a, _ in MASKING], "name string")
    rows = df.select(mask_doses("name").alias("m"), mask_doses(mask_doses("name")).alias("mm")).collect()
    assert all(r.m == r.mm and " " not in r.m for r in rows)


def test_mask_keeps_null(spark):
    assert spark.createDataFrame([(None,)], "name string").select(mask_doses("name")).first()[0] is None


@pytest.mark.parametrize("masked,stem", [
    ("Methotrexate_(!mg_dose!)_tablets", "Methotrexate"),
    ("(!mg_dose!)_Aspirin_dispersible", "Aspirin"),
    ("Zinc*_paste", "Zinc"),
    ("Emollient", "Emollient"),
    ("Hydrocortisone_(!%_conc!)_cream_(!gms_weight!)", "Hydrocortisone"),
])
def test_drug_stem(spark, masked, stem):
    assert spark.createDataFrame([(masked,)], "m string").select(drug_stem("m")).first()[0] == stem


def test_repair_codes_changes_whole_values_only(spark):
    values = ["8020200", "8020100", "8020200;-", "1234567", "08020200", None]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(repair_codes("c")).collect()]
    assert got == ["08020200", "08020100", "8020200;-", "1234567", "08020200", None]


def test_fill_sentinel_keeps_spaces(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("x",)], "c string")
    assert [r[0] for r in df.select(fill_sentinel("c")).collect()] == ["-", "-", " ", "x"]
    assert [r[0] for r in df.select(fill_sentinel("c", "[missing]")).collect()] == ["[missing]", "[missing]", " ", "x"]


def test_strip_one_trailing_cr(spark):
    df = spark.createDataFrame([("L20\r",), ("L20\r\r",), ("L20",), ("\r",)], "c string")
    got = [r[0] for r in df.select(strip_one_trailing_cr(F.col("c"))).collect()]
    assert got == ["L20", "L20\r", "L20", ""]
