"""Declared schemas of the cohort tables and a lazy loader over a folder.

Every table is read with its declared ``StructType`` rather than an inferred
one, so a file whose column types drift fails at the scan instead of
silently changing join keys. Codes are always strings and are never trimmed
or case-folded on read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D, _B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The curated drug-class columns of the class sheet, in sheet order.
CLASS_COLUMNS = (
    "methotrexate", "ciclosporin", "azathioprine", "mycophenolate",
    "mild_steroids", "moderately_potent_steroids", "potent_steroids", "super_potent_steroids",
    "ad_antiinflammatory_topicals", "topical_steroids", "topical_calcineurin_inhibitors",
    "topical_coal_tar", "topical_zinc", "topical_ichthammol", "emollients",
)

PC_COLUMNS = tuple(f"pc{i}" for i in range(1, 11))

SCHEMAS: dict[str, T.StructType] = {
    "participants": _struct(("eid", _L), ("sex", _I), ("birth_year", _I),
                            ("age_at_assessment", _I), ("assessment_centre", _I)),
    "coded_slots": _struct(("eid", _L), ("field_id", _I), ("instance", _I), ("slot", _I), ("code", _S)),
    "gp_clinical": _struct(("eid", _L), ("data_provider", _I), ("event_dt", _S), ("read_2", _S),
                           ("read_3", _S), ("value1", _D)),
    "prescriptions": _struct(("eid", _L), ("data_provider", _I), ("issue_date", _S), ("read_2", _S),
                             ("bnf_code", _S), ("dmd_code", _S), ("drug_name", _S), ("quantity", _S)),
    "codings": _struct(("coding_system", _S), ("code", _S), ("meaning", _S), ("code_list", _S)),
    "class_sheet": _struct(("drug_key", _S), ("source", _S), ("drug", _S), *[(c, _I) for c in CLASS_COLUMNS]),
    "linker": _struct(("eid", _L), ("sample_id", _S)),
    "withdrawals": _struct(("eid", _L)),
    "exclusions": _struct(("exc_reason", _S), ("sample_id", _S)),
    "pcs": _struct(("fid", _S), ("iid", _S), *[(c, _D) for c in PC_COLUMNS]),
    "variants": _struct(("variant_id", _S), ("chrom", _S), ("pos", _L), ("ref", _S), ("alt", _S),
                        ("array_index", _I), ("info", _D), ("genotyped", _B)),
    "ld_scores": _struct(("chrom", _S), ("pos", _L), ("ld_score", _D)),
    "genotypes": _struct(("sample_id", _S), ("chrom", _S), ("dosages", T.ArrayType(T.FloatType(), True))),
}


class CohortTables:
    """Lazy access to the cohort tables stored as ``<root>/<name>.parquet``.

    Each attribute is a DataFrame scanned with the declared schema; nothing is
    read until an action runs, so column pruning and filter pushdown reach the
    Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
