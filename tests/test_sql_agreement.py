"""Each query agrees with its plain-SQL statement, on the small tables and on
the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from cohortspark.plans import analysis, association, phenotyping, quality
from cohortspark.plans.study_sql import STATEMENTS
from tests.conftest import data_root, duck, normalise

QUERIES = {
    **{name: getattr(phenotyping, name) for name in dir(phenotyping) if name in STATEMENTS},
    **{name: getattr(analysis, name) for name in dir(analysis) if name in STATEMENTS},
    **{name: getattr(association, name) for name in dir(association) if name in STATEMENTS},
    **{name: getattr(quality, name) for name in dir(quality) if name in STATEMENTS},
}


def test_every_statement_has_a_query():
    assert set(STATEMENTS) == set(QUERIES)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, folder, name):
    root = os.path.join(data_root(), folder)
    expected = normalise(duck(root).sql(STATEMENTS[name]).fetchall())
    got = normalise(QUERIES[name](spark, root).collect())
    assert got == expected
