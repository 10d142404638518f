"""The purge of withdrawn people against plain Python."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pandas as pd
import pytest

from cohortspark.plans.withdrawal import BY_PERSON, BY_SAMPLE, withdrawal_purge
from cohortspark.sources.tables import CohortTables
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_purge(spark, folder):
    root, out = os.path.join(data_root(), folder), os.path.join(tempfile.mkdtemp(prefix="purge-"), "out")
    table = lambda where, name: pd.read_parquet(os.path.join(where, f"{name}.parquet"))
    people = set(table(root, "withdrawals")["eid"])
    samples = {r.sample_id for r in table(root, "linker").itertuples() if r.eid in people}
    found = {r.table_name: r for r in withdrawal_purge(spark, root, out).collect()}
    assert set(found) == {*BY_PERSON, *BY_SAMPLE}
    for name, row in found.items():
        column, gone = (BY_PERSON[name], people) if name in BY_PERSON else (BY_SAMPLE[name], samples)
        before, after = table(root, name), table(out, name)
        removed = before[column].isin(gone)
        assert (row.rows_before, row.rows_removed, row.ids_removed) == (len(before), removed.sum(), before[column][removed].nunique())
        assert list(after.columns) == list(before.columns)
        rows = lambda df: Counter(map(str, df.itertuples(index=False, name=None)))
        assert rows(after) == rows(before[~removed])
    again = withdrawal_purge(spark, out, withdrawals=CohortTables(spark, root).withdrawals).collect()
    assert len(again) == 8 and not any(r.rows_removed or r.ids_removed for r in again)
