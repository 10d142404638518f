"""Calibration by LD scores recovers a known line and says where there is none."""

from __future__ import annotations

import math

import numpy as np

from cohortspark.operators import ld_scores

RESULTS = "phenotype string, variant_id string, chrom string, pos long, chi2 double"
SCORES = "chrom string, pos long, ld_score double"


def test_known_intercept_is_removed(spark):
    scores = [("1", pos, 0.5 + 3.0 * pos) for pos in range(20)]
    results = [("a", f"v{pos}", "1", pos, 1.5 + 0.2 * score) for _, pos, score in scores]
    results += [("a", "same place", "1", 3, None), ("a", "no score", "2", 3, 3.0)]
    # One score only, and a line with a negative intercept.
    results += [("b", "v", "1", 1, 2.0), ("b", "w", "1", 1, 3.0)]
    results += [("c", f"v{pos}", "1", pos, score - 0.4) for _, pos, score in scores]
    found = {(r["phenotype"], r["variant_id"]): r for r in ld_scores.calibrated(
        spark.createDataFrame(results, RESULTS), spark.createDataFrame(scores + scores[:2] + [("3", 1, 9.0)], SCORES), "phenotype").collect()}
    assert len(found) == len(results)
    first, unscored = found["a", "v0"], found["a", "no score"]
    assert np.isclose(first["intercept"], 1.5) and np.isclose(first["chi2_calibrated"], 1.6 / 1.5)
    assert np.isclose(first["p_calibrated"], math.erfc(math.sqrt(1.6 / 1.5 / 2)))
    assert unscored["ld_score"] is None and np.isclose(unscored["chi2_calibrated"], 2.0)
    assert found["a", "same place"]["ld_score"] == 9.5 and found["a", "same place"]["p_calibrated"] is None
    assert found["b", "v"]["intercept"] is None and found["b", "v"]["chi2_calibrated"] is None
    assert np.isclose(found["c", "v5"]["intercept"], -0.4) and found["c", "v5"]["p_calibrated"] is None
