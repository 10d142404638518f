"""Reports and harmonisation of association results, against worked rows and plain Python."""

from __future__ import annotations

import os
import random
import statistics
import tempfile

import pytest

from cohortspark.operators import harmonisation
from cohortspark.operators.association_report import association_report


def test_report_equals_plain_python(spark):
    dice = random.Random(3)
    rows = [(phenotype, f"v{i}", str(i % 3), dice.randrange(40) * 100, float(dice.randrange(60)), 0.0) for phenotype, n in (("a", 301), ("b", 80), ("c", 1)) for i in range(n)]
    rows = [(*row[:5], 10 ** -row[4]) for row in rows]
    frame = spark.createDataFrame([*rows, ("a", "none", "1", 5, None, None)], "phenotype string, variant_id string, chrom string, pos long, chisq double, p double")
    found = {(r.phenotype, r.variant_id): r for r in association_report(frame.repartition(7), 1e-50, 300).collect()}
    assert len(found) == len(rows)
    for phenotype in "abc":
        own = sorted((r for r in rows if r[0] == phenotype), key=lambda r: (-r[4], r[1]))
        rank = {r[1]: i for i, r in enumerate(own, 1)}
        hits = [r for r in own if r[5] < 1e-50]
        for row in own:
            shown = found[row[:2]]
            assert shown.p_expected == rank[row[1]] / (len(own) + 1)
            assert shown["lambda"] == pytest.approx(statistics.median(r[4] for r in own) / 0.454936)
            locus, size = [row] if row in hits else [], -1
            while size != len(locus):
                size = len(locus)
                locus = [r for r in hits if any(r[2] == o[2] and abs(r[3] - o[3]) <= 300 for o in locus)]
            assert shown.lead == min((r[1] for r in locus), key=rank.get, default=None)


def test_alleles_and_strands(spark):
    variants = spark.createDataFrame([("1:10:A:C", "1", 10, "A", "C"), ("1:20:A:T", "1", 20, "A", "T"), ("1:30:G:A", "1", 30, "G", "A"),
                                      ("1:30:A:G", "1", 30, "A", "G"), ("2:10:AC:G", "2", 10, "AC", "G")], "variant_id string, chrom string, pos long, ref string, alt string")
    cases = [  # chrom, pos, effect allele, other allele: status, variant, sign
        (("1", 10, "C", "A"), ("matched", "1:10:A:C", 1)), (("1", 10, "A", "C"), ("matched", "1:10:A:C", -1)),
        (("1", 10, "G", "T"), ("matched", "1:10:A:C", 1)), (("1", 10, "T", "G"), ("matched", "1:10:A:C", -1)),
        (("1", 10, "C", "T"), ("unknown", None, None)), (("1", 11, "C", "A"), ("unknown", None, None)),
        (("1", 20, "T", "A"), ("ambiguous", None, None)), (("9", 1, "C", "G"), ("ambiguous", None, None)),
        (("1", 30, "A", "G"), ("ambiguous", None, None)), (("2", 10, "C", "TG"), ("matched", "2:10:AC:G", 1)),
        (("1", None, "C", "A"), ("unknown", None, None)), (("1", 10, None, "A"), ("unknown", None, None))]
    results = spark.createDataFrame([(str(i), *case, 0.1 + i, 0.25, "one") for i, (case, _) in enumerate(cases)], harmonisation.RESULT_SCHEMA)
    folder = tempfile.mkdtemp(prefix="results-")
    harmonisation.write_results(results, os.path.join(folder, "files"))
    found = {int(r.name): r for r in harmonisation.harmonise_files(spark, os.path.join(folder, "files"), variants, os.path.join(folder, "out")).collect()}
    for i, (_, (status, variant, sign)) in enumerate(cases):
        assert tuple(found[i]) == ("one", str(i), status, variant, sign and sign * (0.1 + i), 0.25)
