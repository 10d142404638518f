"""Text extracts give back what was written, whatever the values hold."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.sources import extracts

VALUES = [None, "", " ", " outer ", "007", "tab\there", "line\nend\r\n", '"quoted"', "'", "\\N", "\\", "\\t\\s\\\\", "#name\tcode", "#", "\\h", "NA", "é – µ", "a,b"]
SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("code", T.StringType()), T.StructField("value", T.DoubleType()),
                       T.StructField("day", T.IntegerType())])


def new_path() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="extract-"), "table")


def test_round_trip(spark):
    rows = [(value, other, 0.1 * i if i % 3 else None, i) for i, (value, other) in enumerate(zip(VALUES, VALUES[::-1]))] + [("name", "code", None, None)] * 2
    path = new_path()
    extracts.write_extract(spark.createDataFrame(rows, SCHEMA).repartition(3), path)
    key = lambda row: tuple((value is None, str(value)) for value in row)
    assert sorted(map(tuple, extracts.read_extract(spark, path, SCHEMA).collect()), key=key) == sorted(rows, key=key)
    picked = T.StructType([SCHEMA["day"], SCHEMA["name"]])
    assert sorted(map(tuple, extracts.read_extract(spark, path, picked).collect()), key=key) == sorted(((row[3], row[0]) for row in rows), key=key)


def test_missing_columns_and_wrong_types_are_errors(spark):
    path = new_path()
    extracts.write_extract(spark.createDataFrame([("a",)], "name string"), path)
    with pytest.raises(ValueError, match="code"):
        extracts.read_extract(spark, path, SCHEMA)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        extracts.read_extract(spark, path, T.StructType([T.StructField("name", T.LongType())])).collect()


def test_repeated_fields_of_a_wide_extract(spark):
    path = new_path()
    columns = ["f.7.0.0", "eid", "f.41.0.0", "f.41.1.12", "sex", "f.417.0.0"]
    rows = [("x", "1", "L20", None, "0", "no"), ("x", "2", "", " L20\t", None, "no"), (None, "3", None, None, None, None)]
    extracts.write_extract(spark.createDataFrame(rows, T.StructType([T.StructField(c, T.StringType()) for c in columns])), path)
    found = sorted(map(tuple, extracts.read_repeated_fields(spark, path, "eid", [41, 99]).collect()))
    assert found == [(1, 41, 0, 0, "L20"), (2, 41, 0, 0, ""), (2, 41, 1, 12, " L20\t")]


def test_escapes_need_no_regular_expressions(spark):
    """They would take more time than all else on tables with many rows."""
    frame = spark.createDataFrame([("#a#b",), ("a\\#",)], "name string").select("name", extracts.to_text(F.col("name")).alias("text"))
    plan = frame.select("name", extracts.from_text(F.col("text")).alias("back"))
    assert "regexp" not in plan._jdf.queryExecution().optimizedPlan().toString()
    assert all(row.name == row.back for row in plan.collect()) and not any("#" in row.text for row in frame.collect())


def new_extract(**files: bytes) -> str:
    path = new_path()
    os.makedirs(path)
    for name, content in files.items():
        with open(os.path.join(path, name.replace("_", ".")), "wb") as file:
            file.write(content)
    return path


def test_header_is_found_without_reading_the_records(spark):
    # The second file is made up for the test: reading it would fail.
    path = new_extract(a_txt=b"#name\tcode\n", b_gz=b"no compressed data" * 100)
    frame = extracts.read_extract(spark, path, T.StructType([T.StructField("code", T.StringType())]))
    assert frame.columns == ["code"]
    with pytest.raises(Exception, match="(?i)gzip|not in gz|FAILED_READ_FILE"):
        frame.collect()


def test_header_may_stand_anywhere(spark):
    code = T.StructType([T.StructField("code", T.StringType())])
    middle = new_extract(a_txt=b"", b_txt=b"x\t1\n#name\tcode\ny\t2\n", c_txt=b"z\t3\n")
    assert sorted(row.code for row in extracts.read_extract(spark, middle, code).collect()) == ["1", "2", "3"]
    each = new_extract(**{f"part {i}%20_txt": b"#name\tcode\nx\t%d\n" % i for i in range(12)})
    assert sorted(int(row.code) for row in extracts.read_extract(spark, each, code).collect()) == list(range(12))
    with pytest.raises(ValueError, match="no header"):
        extracts.read_extract(spark, new_extract(a_txt=b"x\t1\n"), code)
