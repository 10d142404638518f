"""Per-variant association scans over the stored genotype tiles.

A tile meets the design of its own block of samples, and only sums over those
samples leave the task. The sums of all blocks add up to a variant's fit, so no
task, broadcast or driver holds more than a block, however large the cohort is.
Least squares needs one pass. The logistic model takes one pass per Newton
step; where a cohort fits in one block, a task takes all steps by itself.

Several analyses (``series``: traits, cohorts) go through one scan together.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions import regression, stats
from cohortspark.functions.joins import reference_table
from cohortspark.operators.genotypes import TILE_SAMPLES, TILES_IN_GROUP
from cohortspark.session import materialize, ship_by_value

# The functions below run in Python workers; they travel with their tasks, so
# executors need no installed copy of the package.
ship_by_value(stats, regression, sys.modules[__name__])

_TILE = ["series", "chrom", "first"]


def allele_frequencies(counted: DataFrame, min_maf: float, *also: str) -> DataFrame:
    """``variant_id, chrom, n_called, af, maf, keep`` and the columns ``also`` of counted variants."""
    af = F.when(F.col("n_called") > 0, F.col("dosage_sum") / (F.lit(2.0) * F.col("n_called")))
    return (counted.select("variant_id", "chrom", "n_called", *also, af.alias("af"))
            .select("variant_id", "chrom", "n_called", *also, "af", F.least("af", F.lit(1.0) - F.col("af")).alias("maf"))
            .withColumn("keep", F.coalesce(F.col("maf") >= F.lit(float(min_maf)), F.lit(False))))


def analysed_samples(genotypes: DataFrame, phenotype: DataFrame, covariates: DataFrame,
                     covariate_columns: Sequence[str]) -> DataFrame:
    """Genotyped samples with a non-null trait and complete covariates:
    ``sample_id, severe`` and the covariate columns."""
    genotyped = genotypes.select("sample_id").distinct()
    pheno = phenotype.where(F.col("iid").isNotNull() & F.col("severe").isNotNull()) \
        .select(F.col("iid").alias("sample_id"), "severe").dropDuplicates(["sample_id"])
    covs = covariates.select(F.col("iid").alias("sample_id"), *covariate_columns).dropna()
    return pheno.join(covs, "sample_id").join(genotyped, "sample_id", "left_semi")


def design_matrix(samples: DataFrame, pc_columns: Sequence[str]) -> DataFrame:
    """``sample_id, intercept, sex_1, age, pc1..`` as doubles."""
    return samples.select(
        "sample_id", F.lit(1.0).alias("intercept"),
        F.when(F.col("sex") == 1, 1.0).otherwise(0.0).alias("sex_1"),
        F.col("age").cast("double").alias("age"), *[F.col(c).cast("double") for c in pc_columns])


def design_blocks(samples: DataFrame, order: DataFrame, covariates: Sequence[str], samples_in_tile: int = TILE_SAMPLES) -> DataFrame:
    """The design per series and block of samples: one row each, written.

    ``samples`` has series, sample_id, y and the covariates. Covariates are
    centred and scaled, which leaves the fit of the dosage as it is and keeps
    the sums well conditioned.
    """
    moments = samples.groupBy("series").agg(*(f(c).alias(f"{name}_{c}") for c in covariates for name, f in (("mean", F.avg), ("sd", F.stddev_pop))),
                                            F.avg("y").alias("share"))
    scaled = [((F.col(c) - F.col(f"mean_{c}")) / F.when(F.col(f"sd_{c}") > 0, F.col(f"sd_{c}")).otherwise(1.0)) for c in covariates]
    # One row per series.
    rows = samples.join(F.broadcast(moments), "series").join(order, "sample_id").select(
        "series", "share", F.floor(F.col("sample_idx") / samples_in_tile).cast("int").alias("block"),
        (F.col("sample_idx") % samples_in_tile).cast("int").alias("place"), F.col("y").cast("double").alias("y"), F.array(F.lit(1.0), *scaled).alias("x"))

    def pack(block: pa.Table) -> pa.Table:
        whole = lambda column, kind: pa.array([column.to_numpy(zero_copy_only=False)], pa.list_(kind))
        return pa.table({"series": block["series"][:1], "block": block["block"][:1], "share": block["share"][:1], "places": whole(block["place"], pa.int32()),
                         "y": whole(block["y"], pa.float64()), "x": whole(block["x"].combine_chunks().flatten(), pa.float64())})

    return materialize(rows.groupBy("series", "block").applyInArrow(
        pack, "series string, block int, share double, places array<int>, y array<double>, x array<double>"), "design", TILES_IN_GROUP)


def tile_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Each tile with its design: the row, dosages [variant, sample], x and y."""
    values = lambda batch, name, row: batch[name][row].values.to_numpy(zero_copy_only=False)
    for batch in batches:
        for row in range(len(batch)):
            keys = {name: batch[name][row].as_py() for name in batch.schema.names if name not in ("dosages", "places", "x", "y")}
            places = values(batch, "places", row)
            yield keys, values(batch, "dosages", row).reshape(-1, keys["n_samples"])[:, places], values(batch, "x", row).reshape(len(places), -1), values(batch, "y", row)


def _total(parts: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    """The sum of records that were passed on as bytes."""
    return np.sum([np.frombuffer(part, float) for part in parts.to_pylist()], axis=0).view(kind)


def _reported(rows: list[dict], keys: dict, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([{"series": keys["series"], "chrom": keys["chrom"], **row} for row in rows], schema)


_FOUND = [("series", pa.string()), ("chrom", pa.string()), ("array_index", pa.int32()), ("n", pa.int64())]
_LINEAR = pa.schema([*_FOUND, *((c, pa.float64()) for c in ("beta", "se", "t", "p"))])
_LOGISTIC = pa.schema([*_FOUND, *((c, pa.float64()) for c in ("beta", "se", "odds_ratio", "ci_low", "ci_high", "z", "p")), ("status", pa.string())])
_SUMS = pa.schema([("series", pa.string()), ("chrom", pa.string()), ("first", pa.int32()), ("terms", pa.int32()), ("sums", pa.binary())])
_FITS = _SUMS.insert(4, pa.field("fits", pa.binary()))
_KEYS = "series string, chrom string, array_index int, n long"


def linear_scan(tiles: DataFrame, design: DataFrame, min_maf: float) -> DataFrame:
    """Least squares of the trait on each variant's dosage and the covariates.

    Returns series, chrom, array_index, n, beta, se, t and p, with Student's t
    on n less the number of coefficients; the statistics are null for singular
    designs. Variants whose rarer allele is less frequent than ``min_maf`` among
    the samples with a dosage give no row.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, dosages, x, y in tile_blocks(batches):
            yield pa.RecordBatch.from_pylist([{**{key: keys[key] for key in _TILE}, "terms": x.shape[1] + 1, "sums": regression.summed(dosages, x, y).tobytes()}], _SUMS)

    def fit(parts: pa.Table) -> pa.Table:
        keys = parts.select([*_TILE, "terms"]).slice(0, 1).to_pylist()[0]
        total = _total(parts["sums"], regression.sums_type(keys["terms"]))
        return _reported([{"array_index": keys["first"] + i, "n": int(one["n"]), **regression.least_squares(one)}
                          for i, one in enumerate(total) if regression.common(one, min_maf)], keys, _LINEAR)

    return tiles.join(reference_table(design), "block").mapInArrow(sums, "series string, chrom string, first int, terms int, sums binary") \
        .groupBy(*_TILE).applyInArrow(fit, f"{_KEYS}, beta double, se double, t double, p double")


def logistic_scan(tiles: DataFrame, design: DataFrame, min_maf: float) -> DataFrame:
    """Logistic regression of a 0/1 trait on each variant's dosage and the covariates.

    Returns series, chrom, array_index, n, beta, se, odds_ratio, ci_low,
    ci_high, z, p and status: ``ok``, or ``failed`` with null statistics where
    no finite maximum exists. Rare variants give no row, as in ``linear_scan``.
    """
    one_block = design.select("block").distinct().count() <= 1

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, dosages, x, y in tile_blocks(batches):
            kind = regression.fit_type(x.shape[1] + 1)
            if keys["fits"] is None:
                share = min(max(keys["share"], 1e-6), 1 - 1e-6)
                fits = regression.started(len(dosages), np.array([0, math.log(share / (1 - share)), *[0] * (x.shape[1] - 1)]))
            else:
                fits = np.frombuffer(keys["fits"], kind).copy()
            while True:
                running = np.flatnonzero(fits["status"] == regression.RUNNING)
                seen = np.zeros(len(fits), regression.sums_type(x.shape[1] + 1))
                if len(running):
                    seen[running] = regression.summed(dosages[running], x, y, (fits["beta"] + fits["scale"][:, None] * fits["step"])[running])
                if not one_block or not len(running):
                    break
                regression.advance(fits, seen, min_maf)
            yield pa.RecordBatch.from_pylist([{**{key: keys[key] for key in _TILE}, "terms": x.shape[1] + 1, "fits": fits.tobytes(), "sums": seen.tobytes()}], _FITS)

    def step(parts: pa.Table) -> pa.Table:
        terms = parts["terms"][0].as_py()
        fits = np.frombuffer(parts["fits"][0].as_py(), regression.fit_type(terms)).copy()
        regression.advance(fits, _total(parts["sums"], regression.sums_type(terms)), min_maf)
        running = bool((fits["status"] == regression.RUNNING).any())
        return parts.select([*_TILE, "terms"]).slice(0, 1).append_column("fits", pa.array([fits.tobytes()], pa.binary())).append_column("running", pa.array([running]))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys in batch.to_pylist():
                rows = [{"array_index": keys["first"] + i, "n": int(fit["n"]),
                         **({"status": "failed"} if fit["status"] == regression.FAILED else
                            {"status": "ok", **regression.logistic_wald(float(fit["beta"][0]), math.sqrt(fit["variance"]))})}
                        for i, fit in enumerate(np.frombuffer(keys["fits"], regression.fit_type(keys["terms"]))) if fit["status"] != regression.SKIPPED]
                yield from _reported(rows, keys, _LOGISTIC).to_batches()

    tile = "series string, chrom string, first int, terms int, fits binary"
    blocks = tiles.join(reference_table(design), "block")
    done = rest = None
    while rest is None or not rest.isEmpty():
        known = blocks.withColumn("fits", F.lit(None).cast("binary")) if rest is None else blocks.join(rest.select(*_TILE, "fits"), _TILE)
        seen = known.mapInArrow(look, f"{tile}, sums binary")
        if one_block:
            done = seen
            break
        moved = materialize(seen.groupBy(*_TILE).applyInArrow(step, f"{tile}, running boolean"), "newton_step")
        rest, through = moved.where("running"), moved.where("not running")
        done = through if done is None else done.unionByName(through)
    return done.select(*_TILE, "terms", "fits").mapInArrow(report, f"{_KEYS}, {', '.join(f'{c} double' for c in ('beta', 'se', 'odds_ratio', 'ci_low', 'ci_high', 'z', 'p'))}, status string")
