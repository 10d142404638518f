"""The relatedness-adjusting mixed model over blocks of samples.

The model is that of ``mixed_model``, for cohorts whose vectors shouldn't pass
through the driver. Every vector over samples that the fit needs is a weighted
sum of the traits and the standardised model variants (the *basis*). The driver
only holds the weights: a few numbers per model variant, none per sample. The
basis is stored by blocks of samples, so a pass over it gives the vector, its
length and its products with the basis at once.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.joins import reference_table
from cohortspark.functions.stats import normal_two_sided_p
from cohortspark.operators.association import tile_blocks
from cohortspark.operators.genotypes import TILE_SAMPLES, TILES_IN_GROUP
from cohortspark.session import materialize, ship_by_value

ship_by_value(sys.modules[__name__])

# Numbers in one stored piece of the basis, which takes 32 MB.
BASIS_NUMBERS = 4 << 20
PROBES = 20
_DESIGN = "block int, places array<int>, x array<double>, y array<double>"


def trait_blocks(samples: DataFrame, order: DataFrame, covariates: Sequence[str], traits: Sequence[str], samples_in_tile: int = TILE_SAMPLES) -> DataFrame:
    """Scaled covariates with an intercept (x) and traits (y) per block of
    samples, in the order of the samples."""
    scales = samples.agg(*(f(c).alias(f"{name}_{c}") for c in covariates for name, f in (("mean", F.avg), ("sd", F.stddev_pop))))
    scaled = [(F.col(c) - F.col(f"mean_{c}")) / F.when(F.col(f"sd_{c}") > 0, F.col(f"sd_{c}")).otherwise(1.0) for c in covariates]
    # ``scales`` is a single row.
    rows = samples.join(order, "sample_id").crossJoin(F.broadcast(scales)).select(
        F.floor(F.col("sample_idx") / samples_in_tile).cast("int").alias("block"), (F.col("sample_idx") % samples_in_tile).cast("int").alias("place"),
        F.array(F.lit(1.0), *scaled).alias("x"), F.array(*(F.col(c).cast("double") for c in traits)).alias("y"))

    def pack(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        whole = lambda column, kind: pa.array([column.to_numpy(zero_copy_only=False)], pa.list_(kind))
        return pa.table({"block": block["block"][:1], "places": whole(block["place"], pa.int32()),
                         **{c: whole(block[c].combine_chunks().flatten(), pa.float64()) for c in ("x", "y")}})

    return materialize(rows.groupBy("block").applyInArrow(pack, _DESIGN), "traits", TILES_IN_GROUP)


def _covariate_sums(design: DataFrame, covariates: int, traits: int) -> tuple[dict[int, int], np.ndarray, np.ndarray]:
    """Samples before each block; a matrix that makes the covariates
    orthonormal; the products of the orthonormal covariates with the traits."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                x, y = (batch[c][row].values.to_numpy().reshape(-1, width) for c, width in (("x", covariates), ("y", traits)))
                yield pa.RecordBatch.from_pylist([{"block": batch["block"][row].as_py(), "n": len(x), "sums": (x.T @ np.hstack([x, y])).tobytes()}])

    found = sorted(design.select("block", "x", "y").mapInArrow(sums, "block long, n long, sums binary").collect())
    if not found:
        raise ValueError("no analysed samples")
    before = dict(zip([row.block for row in found], np.cumsum([0, *(row.n for row in found)]).tolist()))
    total = np.sum([np.frombuffer(row.sums).reshape(covariates, -1) for row in found], axis=0)
    values, vectors = np.linalg.eigh(total[:, :covariates])
    known = values > 1e-10 * values[-1]
    unit = vectors[:, known] / np.sqrt(values[known])
    return {**before, -1: sum(row.n for row in found)}, unit, unit.T @ total[:, covariates:]


def dosage_sums(tiles: DataFrame, design: DataFrame, keys: Sequence[str] = ("block",)) -> DataFrame:
    """Per variant ``(chrom, array_index, sums)`` over the samples with a dosage:
    their number, the sums of dosages and of their squares, and the sums of the
    columns of x and y, first plain, then times the dosage."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, dosages, x, y in tile_blocks(batches):
            both, dosages = np.hstack([x, y.reshape(len(x), -1)]), dosages.astype(float)
            called = ~np.isnan(dosages)
            dosages = np.where(called, dosages, 0)
            sums = np.column_stack([called.sum(axis=1), dosages.sum(axis=1), (dosages * dosages).sum(axis=1), called @ both, dosages @ both])
            yield pa.RecordBatch.from_pylist([{"chrom": tile["chrom"], "first": tile["first"], "width": sums.shape[1], "sums": sums.tobytes()}])

    def total(parts: pa.Table) -> pa.Table:
        sums = np.sum([np.frombuffer(part) for part in parts["sums"].to_pylist()], axis=0).reshape(-1, parts["width"][0].as_py())
        return pa.table({"chrom": [parts["chrom"][0].as_py()] * len(sums), "array_index": pa.array(parts["first"][0].as_py() + np.arange(len(sums)), pa.int32()),
                         "sums": pa.array(list(sums), pa.list_(pa.float64()))})

    return tiles.join(reference_table(design), list(keys)).mapInArrow(look, "chrom string, first long, width long, sums binary") \
        .groupBy("chrom", "first").applyInArrow(total, "chrom string, array_index int, sums array<double>")


def _signs(first: int, count: int) -> np.ndarray:
    """Random signs of the samples from number ``first`` on, the same however samples are cut into blocks."""
    bits = np.random.PCG64(1)
    # One step of the generator gives two signs.
    bits.advance(first * PROBES // 2)
    return np.random.Generator(bits).choice([-1.0, 1.0], size=(count, PROBES))


class Basis:
    """Traits and model variants over the analysed samples, without what the
    covariates explain. Rows of the basis: the traits, then the variants."""

    def __init__(self, tiles: DataFrame, design: DataFrame, model_variants: DataFrame, covariates: int, traits: int, numbers: int = BASIS_NUMBERS):
        """``model_variants`` has chrom and array_index."""
        self.design, self.traits, self.covariates = design, traits, covariates
        before, self.unit, explained = _covariate_sums(design, covariates, traits)
        self.n_samples = before[-1]
        unit = self.unit
        wanted = model_variants.select("chrom", "array_index").distinct()
        # A few numbers per variant, which the scan needs too.
        self.sums = materialize(dosage_sums(tiles, design), "dosage_sums")
        of_tile: dict[tuple[str, int], list] = {}
        self.chroms = []
        for row in self.sums.join(wanted, ["chrom", "array_index"]) \
                .orderBy("chrom", "array_index").toLocalIterator():
            n, alleles, squares, *sums = row.sums
            mean = alleles / n if n else 0.0
            spread = squares - alleles * mean
            if not spread > 1e-9 * squares:
                continue
            sd = math.sqrt(spread / self.n_samples)
            plain, times = np.array(sums[:covariates]), np.array(sums[covariates + traits:][:covariates])
            of_tile.setdefault(row.chrom, []).append((row.array_index, traits + len(self.chroms), mean, sd, unit.T @ (times - mean * plain) / sd))
            self.chroms.append(row.chrom)
        if not self.chroms:
            raise ValueError("no model variants")
        self.chroms = np.array(self.chroms)
        size = traits + len(self.chroms)
        step = max(1, numbers // size)

        def cut(block: int, rows: list[int], values: np.ndarray, places: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
            for part, low in enumerate(range(0, values.shape[1], step)):
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([part], pa.int32()), pa.array([rows], pa.list_(pa.int32())),
                                                  pa.array([None if places is None else places[low:low + step]], pa.list_(pa.int32())),
                                                  pa.array([np.ascontiguousarray(values[:, low:low + step]).tobytes()], pa.binary())], ["block", "part", "rows", "places", "data"])

        def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile, dosages, x, _ in tile_blocks(batches):
                own = [v for v in shared.value.get(tile["chrom"], ()) if 0 <= v[0] - tile["first"] < len(dosages)]
                if own:
                    index, rows, mean, sd, products = zip(*own)
                    z = (dosages[np.array(index) - tile["first"]].astype(float) - np.array(mean)[:, None]) / np.array(sd)[:, None]
                    yield from cut(tile["block"], rows, np.where(np.isnan(z), 0, z) - np.array(products) @ (x @ unit).T)

        def outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    x, y = (batch[c][row].values.to_numpy().reshape(-1, width) for c, width in (("x", covariates), ("y", traits)))
                    yield from cut(batch["block"][row].as_py(), range(traits), (y - x @ unit @ explained).T, batch["places"][row].values.to_numpy())

        def whole(parts: pa.Table) -> pa.Table:
            data, rows = parts["data"].to_pylist(), parts["rows"].to_pylist()
            # A block without a tile has the mean dosage, which is 0 here.
            matrix = np.zeros((size, len(data[0]) // 8 // len(rows[0])))
            for own, values in zip(rows, data):
                matrix[own] = np.frombuffer(values).reshape(len(own), -1)
            block, part = parts["block"][0].as_py(), parts["part"][0].as_py()
            # The traits' piece knows the places of the samples.
            return pa.table({"block": pa.array([block], pa.int32()), "places": parts["places"].drop_null(), "first": pa.array([before[block] + part * step], pa.int64()),
                             "data": pa.array([matrix.tobytes()], pa.binary())})

        shared = design.sparkSession.sparkContext.broadcast(of_tile)
        piece = "block int, part int, rows array<int>, places array<int>, data binary"
        pieces = tiles.join(reference_table(design), "block").mapInArrow(variants, piece).unionByName(design.mapInArrow(outcomes, piece))
        self.table = materialize(pieces.groupBy("block", "part").applyInArrow(whole, "block int, places array<int>, first long, data binary"), "basis", TILES_IN_GROUP)
        self.size = size
        self.rows = self.table.select("first", "data").rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)

    def products(self, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Products of the basis with the vectors that have these weights, a
        column each, and the vectors' squared lengths. Without weights, the
        products with random signs, and the squared lengths of the basis."""
        size, shared = self.size, self.rows.context.broadcast(weights)

        def one(row: tuple[int, bytes]) -> np.ndarray:
            basis = np.frombuffer(row[1]).reshape(size, -1)
            vectors = _signs(row[0], basis.shape[1]) if shared.value is None else basis.T @ shared.value
            lengths = (basis * basis).sum(axis=1) if shared.value is None else (vectors * vectors).sum(axis=0)
            return np.concatenate([(basis @ vectors).ravel(), lengths])

        total = self.rows.map(one).treeReduce(np.add)
        shared.destroy()
        columns = PROBES if weights is None else weights.shape[1]
        return total[:size * columns].reshape(size, columns), total[size * columns:]


def fit(basis: Basis, tol: float = 1e-8) -> list[dict]:
    """Variance components and the weights of ``V^-1 y`` for every trait.

    The steps are those of ``mixed_model.fit_null_model``.
    """
    t, m, free = basis.traits, len(basis.chroms), basis.n_samples - basis.covariates
    model = np.arange(basis.size) >= t
    kernel = lambda products: np.where(model if products.ndim == 1 else model[:, None], products, 0) / m
    random, lengths = basis.products()
    with_traits, squares = basis.products(np.hstack([np.eye(basis.size, t), kernel(random)]))
    trace, trace_2 = lengths[t:].sum() / m, squares[t:].mean()
    fits = []
    for trait in range(t):
        y = np.where(np.arange(basis.size) == trait, 1.0, 0.0)
        yy, of_y = squares[trait], with_traits[:, trait]
        sigma_g = np.linalg.solve([[trace_2, trace], [trace, free]], [of_y[t:] @ of_y[t:] / m, yy])[0]
        total = yy / free
        sigma_g = min(max(float(sigma_g), 0.0), 0.99 * total)
        sigma_e = max(total - sigma_g, 0.01 * total)

        alpha = y / (sigma_g + sigma_e)
        residual = y - sigma_g * kernel(of_y / (sigma_g + sigma_e)) - sigma_e * alpha
        of_residual, rs = (found[..., 0] for found in basis.products(residual[:, None]))
        direction, of_direction, length, iterations = residual, of_residual, rs, 0
        while rs > tol * tol * yy:
            if iterations >= basis.n_samples:
                raise RuntimeError(f"the mixed model has not converged after {iterations} steps")
            step = rs / (sigma_g * (of_direction[t:] @ of_direction[t:]) / m + sigma_e * length)
            alpha = alpha + step * direction
            residual = residual - step * (sigma_g * kernel(of_direction) + sigma_e * direction)
            of_residual, rs_new = (found[..., 0] for found in basis.products(residual[:, None]))
            turn = rs_new / rs
            length = rs_new + 2 * turn * (direction @ of_residual) + turn * turn * length
            direction, of_direction, rs = residual + turn * direction, of_residual + turn * of_direction, rs_new
            iterations += 1
        effects = sigma_g * kernel(basis.products(alpha[:, None])[0][:, 0])
        fits.append({"y": y, "sigma_g": float(sigma_g), "sigma_e": float(sigma_e), "iterations": iterations, "effects": effects})
    return fits


def loco_weights(basis: Basis, found: dict, chroms: Sequence[str]) -> np.ndarray:
    """Weights of the trait less its genetic prediction from all other chromosomes, a column per chromosome."""
    own = np.concatenate([np.full(basis.traits, ""), basis.chroms])
    return np.column_stack([found["y"] - np.where(own == chrom, 0, found["effects"]) for chrom in chroms])


def scan(tiles: DataFrame, basis: Basis, fits: Sequence[dict], names: Sequence[str], chroms: Sequence[str], min_maf: float) -> DataFrame:
    """Test of every variant's covariate-adjusted dosage against what is left of
    each trait: phenotype, chrom, array_index, n, beta, se, chi2 and p. Variants
    below ``min_maf`` give no row."""
    weights = np.stack([loco_weights(basis, found, chroms) for found in fits], axis=2)
    lengths = dict(zip(chroms, basis.products(weights.reshape(basis.size, -1))[1].reshape(len(chroms), -1)))
    shared = tiles.sparkSession.sparkContext.broadcast(weights)
    size, q, unit, free, traits = basis.size, basis.covariates, basis.unit, basis.n_samples - basis.covariates - 1, len(fits)

    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                matrix = np.frombuffer(batch["data"][row].as_py()).reshape(size, -1)
                for i, chrom in enumerate(chroms):
                    yield pa.RecordBatch.from_arrays([pa.array([chrom], pa.string()), batch["block"].slice(row, 1), batch["places"].slice(row, 1), pa.array([[]], pa.list_(pa.float64())),
                                                      pa.array([(matrix.T @ shared.value[:, i]).ravel()], pa.list_(pa.float64()))], ["chrom", "block", "places", "x", "y"])

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                n, alleles, squares, *sums = row.pop("sums")
                of_residuals = np.array(row.pop("of_residuals")[3:])
                if not n or min(alleles / (2 * n), 1 - alleles / (2 * n)) < min_maf:
                    continue
                mean = alleles / n
                explained = unit.T @ (np.array(sums[q + traits:][:q]) - mean * np.array(sums[:q]))
                spread, products = squares - alleles * mean, of_residuals[traits:] - mean * of_residuals[:traits]
                xx = spread - explained @ explained
                for name, xr, rr in zip(names, products, lengths[row["chrom"]]):
                    record = {"phenotype": name, **row, "n": int(n), "beta": None, "se": None, "chi2": None, "p": None}
                    if xx > 1e-10 * squares and free > 0:
                        beta = xr / xx
                        se = math.sqrt(max(rr - beta * xr, 0) / free / xx)
                        chi2 = (beta / se) ** 2 if se else math.inf
                        record |= {"beta": beta, "se": se, "chi2": chi2, "p": float(normal_two_sided_p(np.array([math.sqrt(chi2)]))[0])}
                    out.append(record)
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("phenotype", pa.string()), ("chrom", pa.string()), ("array_index", pa.int32()), ("n", pa.int64()), *((c, pa.float64()) for c in ("beta", "se", "chi2", "p"))])
    # Residuals differ by chromosome, covariates don't: their sums are known from the basis.
    residuals = materialize(basis.table.select("block", "places", "data").mapInArrow(left, f"chrom string, {_DESIGN}"), "residuals", TILES_IN_GROUP)
    of_residuals = dosage_sums(tiles, residuals, ("chrom", "block")).withColumnRenamed("sums", "of_residuals")
    return basis.sums.join(of_residuals, ["chrom", "array_index"]).mapInArrow(
        test, "phenotype string, chrom string, array_index int, n long, beta double, se double, chi2 double, p double")
