"""A ten-person cohort, made up for the tests, with one person per rule of the
severity definitions and per trap of exact matching.

Dates A and B differ. The class sheet puts potent and super-potent drugs
also in topical steroids.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from cohortspark.sources.tables import CLASS_COLUMNS, SCHEMAS

A, B = "01/02/2010", "05/06/2011"
MTX, SUPER, POTENT = "Methotrexate 10mg tablets", "Clobetasol 0.05% cream 30gms", "Betamethasone 0.1% cream 30gms"
COAL_TAR, EMOLLIENT = "Coal tar 5% solution", "Emollient cream 500gms"

PEOPLE = list(range(1001, 1011))

# Expected flags per person; 1007 (no prescriptions) and 1008 (L200 is not a
# case code) have no row.
EXPECTED = {
    1001: set(range(1, 11)),
    1002: {2, 3, 5, 6},
    1003: {2, 3, 5, 6, 8, 9},
    1004: {2, 3, 5, 6},
    1005: {2, 3, 5, 6, 7, 8, 9, 10},
    1006: {4, 9, 10},
    1009: {3},
    1010: set(),
}


def sheet_row(key: str, source: str, drug: str, classes: set[str]) -> tuple:
    return (key, source, drug, *[1 if c in classes else None for c in CLASS_COLUMNS])


def write_cohort(spark: SparkSession, folder: str) -> str:
    tables = {
        "participants": [(e, e % 2, 1950, 60, 1) for e in PEOPLE],
        "coded_slots": [
            (1001, 41270, 0, 0, "L209"), (1002, 20002, 0, 0, "1452"), (1005, 20002, 0, 0, "1452"),
            (1005, 20003, 0, 0, "1140850001"), (1005, 20003, 0, 1, "1140850001"),
            (1006, 20002, 0, 0, "1452"), (1006, 41270, 0, 3, "L20"), (1006, 41272, 1, 0, "S122"),
            (1007, 20002, 0, 0, "1452"), (1007, 20003, 0, 0, "1140851000"),
            (1008, 41270, 0, 0, "L200"), (1009, 20002, 0, 0, "1452"), (1009, 41272, 0, 0, "S12"),
            (1010, 20002, 0, 0, "1452"), (1010, 20002, 0, 0, "1452"),
        ],
        "gp_clinical": [(1003, 1, A, "M111.", None, None), (1004, 3, A, None, "XE1C3", None),
                        (1010, 1, A, "", None, None)],
        "codings": [("read_2", "M111.", "Atopic dermatitis", "atopic_dermatitis"),
                    ("read_3", "XE1C3\r", "Atopic dermatitis", "atopic_dermatitis"),
                    ("read_2", "", None, "atopic_dermatitis"),
                    ("icd10", "L20", "L20 Atopic dermatitis", None),
                    ("self_report_illness", "1452", "eczema/dermatitis", None)],
        "prescriptions": [
            (1001, 1, A, None, None, None, MTX, None),
            (1002, 1, A, None, None, None, SUPER, None),
            (1003, 1, A, None, None, None, POTENT, None), (1003, 1, B, None, None, None, SUPER, None),
            (1004, 3, A, None, None, None, SUPER, None), (1004, 3, A, None, None, None, SUPER, None),
            (1005, 1, A, None, None, None, None, None),
            (1006, 1, A, None, None, None, EMOLLIENT, None),
            (1008, 1, A, None, None, None, MTX, None),
            (1009, 1, A, None, None, None, COAL_TAR, None),
            (1010, 1, A, None, None, None, EMOLLIENT, None),
        ],
        "class_sheet": [
            sheet_row("Methotrexate_(!mg_dose!)_tablets", "gp", "methotrexate", {"methotrexate"}),
            sheet_row("Clobetasol_0.(!%_conc!)_cream_(!gms_weight!)", "gp", "clobetasol",
                      {"super_potent_steroids", "topical_steroids"}),
            sheet_row("Betamethasone_0.(!%_conc!)_cream_(!gms_weight!)", "gp", "betamethasone",
                      {"potent_steroids", "topical_steroids"}),
            sheet_row("Coal_tar_(!%_conc!)_solution", "gp", "coal tar", {"topical_coal_tar"}),
            sheet_row("Emollient_cream_(!gms_weight!)", "gp", "emollient", {"emollients"}),
            sheet_row("1140851000", "sr", "methotrexate", {"methotrexate"}),
            sheet_row("1140850001", "sr", "clobetasol", {"super_potent_steroids", "topical_steroids"}),
        ],
        "linker": [(e, f"S{e}") for e in PEOPLE if e != 1010],
        "withdrawals": [(1002,), (1002,)],
        "exclusions": [("sex_mismatch", "S1003"), ("minimal_relateds", "S1004"), ("sex_mismatch", "S9999")],
        "pcs": [(f"S{e}", f"S{e}", *[round(0.01 * e * k % 1, 4) for k in range(1, 11)])
                for e in PEOPLE if e not in (1005, 1010)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
