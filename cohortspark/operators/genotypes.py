"""Genotype dosages: counts per variant and sample, and the stored tiles.

Dosages arrive one row per sample and chromosome, an array with one dosage per
variant. Counts per variant are summed inside each task, so they need no
transpose: only sums are shuffled.

Association tests need all samples of a variant side by side. The store holds
them as tiles, a run of variants by a block of samples each. Tasks pack what
they read into pieces of tiles before the shuffle, and neither a tile nor the
group it is made from grows with the cohort.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.session import materialize, ship_by_value

ship_by_value(sys.modules[__name__])

TILE_VARIANTS = 128
TILE_SAMPLES = 32_768
# A full tile takes 16 MB, and readers hold a whole row group of them.
TILES_IN_GROUP = 4
# Sums of so many variants are kept in a task before they are passed on.
SUMMED_VARIANTS = 4_000_000
AUTOSOMES = tuple(str(c) for c in range(1, 23))

COUNTS = ("n_called", "n_missing", "n_hom_ref", "n_het", "n_hom_alt")


def without_copies(genotypes: DataFrame) -> DataFrame:
    """One row per sample and chromosome.

    Only the keys are shuffled to find repeated ones. These are few as a rule;
    they are written, so that their size is known and Spark needn't shuffle all
    dosage arrays to compare them.
    """
    keys = ["sample_id", "chrom"]
    repeated = materialize(genotypes.groupBy(*keys).count().where("count > 1").select(*keys), "repeated_genotypes")
    return genotypes.join(repeated, keys, "left_anti").unionByName(genotypes.join(repeated, keys, "left_semi").dropDuplicates(keys))


def dosage_matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dosages [row, variant], NaN where missing, and the length of each row's array."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.full((len(lengths), int(lengths.max(initial=0))), np.nan, np.float32)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.fill_null(pc.list_flatten(column), np.nan).to_numpy(zero_copy_only=False)
    return matrix, lengths


def called_genotypes(dosages: np.ndarray) -> np.ndarray:
    """The whole number of alternative alleles that a dosage stands for, -1 where
    it is more than 0.1 away from 0, 1 and 2."""
    nearest = np.rint(dosages)
    near = (np.round(np.abs(dosages.astype(float) - nearest), 4) <= 0.1) & (nearest >= 0) & (nearest <= 2)
    return np.where(near, nearest, -1).astype(np.int8)


def by_chromosome(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    """The rows of a batch, a chromosome at a time."""
    for chrom in pc.unique(batch["chrom"]).to_pylist():
        yield chrom, batch.filter(pc.equal(batch["chrom"], chrom))


def variant_counts(genotypes: DataFrame) -> DataFrame:
    """Per chromosome and array index: samples with a dosage (n_called), samples
    whose dosage is null (n_missing), samples called 0, 1 and 2 (n_hom_ref,
    n_het, n_hom_alt) and the sum of dosages. Repeated rows count once."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for chrom, counts in found.items():
                yield pa.RecordBatch.from_arrays([pa.array([chrom] * counts.shape[1], pa.string()), pa.array(np.arange(counts.shape[1], dtype=np.int32)),
                                                  *(pa.array(row.astype(np.int64)) for row in counts[:-1]), pa.array(counts[-1])],
                                                 ["chrom", "array_index", *COUNTS, "dosage_sum"])
            found.clear()

        for batch in batches:
            for chrom, rows in by_chromosome(batch):
                dosages, lengths = dosage_matrix(rows["dosages"])
                called, genotypes = ~np.isnan(dosages), called_genotypes(dosages)
                inside = np.arange(dosages.shape[1]) < lengths[:, None]
                new = np.array([called.sum(axis=0), (inside & ~called).sum(axis=0), *((genotypes == g).sum(axis=0) for g in range(3)),
                                np.where(called, dosages, 0).sum(axis=0, dtype=float)])
                old = found.get(chrom, new[:, :0])
                both = np.zeros((len(new), max(old.shape[1], new.shape[1])))
                both[:, :old.shape[1]] += old
                both[:, :new.shape[1]] += new
                found[chrom] = both
            if sum(counts.shape[1] for counts in found.values()) > SUMMED_VARIANTS:
                yield from passed_on()
        yield from passed_on()

    schema = f"chrom string, array_index int, {', '.join(f'{c} long' for c in COUNTS)}, dosage_sum double"
    return without_copies(genotypes).select("chrom", "dosages").where("chrom is not null").mapInArrow(sums, schema) \
        .groupBy("chrom", "array_index").agg(*(F.sum(c).alias(c) for c in (*COUNTS, "dosage_sum")))


def counted_variants(genotypes: DataFrame, variants: DataFrame) -> DataFrame:
    """``variants`` with their counts; zeros for variants that no array reaches."""
    counts = variant_counts(genotypes)
    return variants.join(counts, ["chrom", "array_index"], "left").fillna(0, [*COUNTS, "dosage_sum"])


def sample_order(genotypes: DataFrame) -> DataFrame:
    """``(sample_id, sample_idx)``: genotyped samples numbered from 0 in binary
    order of their ids, the order that tiles follow. Numbers are given by a
    distributed sort, never on the driver."""
    ids = genotypes.select("sample_id").distinct().orderBy("sample_id")
    return genotypes.sparkSession.createDataFrame(ids.rdd.zipWithIndex().map(lambda r: (r[0][0], int(r[1]))), "sample_id string, sample_idx long")


def dosage_tiles(genotypes: DataFrame, order: DataFrame, variants_in_tile: int = TILE_VARIANTS, samples_in_tile: int = TILE_SAMPLES) -> DataFrame:
    """Tiles ``(chrom, first, block, n_samples, dosages)``.

    ``dosages`` holds the variants from array index ``first`` on, one after the
    other, each with the dosages of the samples numbered from ``block *
    samples_in_tile`` on; NaN where a dosage or a sample's row is missing.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chrom, rows in by_chromosome(batch):
                dosages, places = dosage_matrix(rows["dosages"])[0], rows["sample_idx"].to_numpy()
                out = [(chrom, first, block, (places[own] % samples_in_tile), dosages[own, first:first + variants_in_tile].reshape(-1))
                       for block in np.unique(places // samples_in_tile) for own in [places // samples_in_tile == block]
                       for first in range(0, dosages.shape[1], variants_in_tile)]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(
                        zip(*out), (pa.string(), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.float32())))], ["chrom", "first", "block", "places", "dosages"])

    def tile(parts: pa.Table) -> pa.Table:
        places, dosages = parts["places"].to_pylist(), [values.values.to_numpy() for values in parts["dosages"]]
        n_samples = min(samples_in_tile, total - parts["block"][0].as_py() * samples_in_tile)
        matrix = np.full((max(len(values) // len(own) for own, values in zip(places, dosages)), n_samples), np.nan, np.float32)
        for own, values in zip(places, dosages):
            piece = values.reshape(len(own), -1).T
            matrix[:len(piece), own] = piece
        return pa.table({"chrom": parts["chrom"][:1], "first": parts["first"][:1], "block": parts["block"][:1], "n_samples": pa.array([n_samples], pa.int32()),
                         "dosages": pa.array([matrix.reshape(-1)], pa.list_(pa.float32()))})

    total = order.count()
    return genotypes.where("chrom is not null").join(order, "sample_id").select("chrom", "sample_idx", "dosages") \
        .mapInArrow(pieces, "chrom string, first int, block int, places array<int>, dosages array<float>") \
        .groupBy("chrom", "first", "block").applyInArrow(tile, "chrom string, first int, block int, n_samples int, dosages array<float>")


def variant_vectors(tiles: DataFrame, variants: DataFrame, order: DataFrame, samples_in_tile: int = TILE_SAMPLES) -> DataFrame:
    """``variants`` with ``dosages``, one vector over all samples of ``order``;
    null where no array reaches a variant."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                n_samples = batch["n_samples"][row].as_py()
                vectors = batch["dosages"][row].values
                count = len(vectors) // n_samples
                yield pa.RecordBatch.from_arrays([pa.array([batch["chrom"][row].as_py()] * count, pa.string()),
                                                  pa.array(np.arange(count, dtype=np.int32) + batch["first"][row].as_py()),
                                                  pa.array([batch["block"][row].as_py()] * count, pa.int32()),
                                                  pa.ListArray.from_arrays(np.arange(count + 1, dtype=np.int32) * n_samples, vectors)],
                                                 ["chrom", "array_index", "block", "dosages"])

    parts = tiles.mapInArrow(split, "chrom string, array_index int, block int, dosages array<float>")
    # A block whose samples all lack the chromosome has no tile.
    total = order.count()
    absent = lambda block: F.array_repeat(F.lit(float("nan")).cast("float"), F.least(F.lit(samples_in_tile), total - block * samples_in_tile).cast("int"))
    vector = lambda found: F.flatten(F.transform(F.sequence(F.lit(0), F.lit(max(total - 1, 0) // samples_in_tile)), lambda block: F.coalesce(
        F.get(F.filter(found, lambda part: part["block"] == block), F.lit(0))["dosages"], absent(block))))
    whole = parts.groupBy("chrom", "array_index").agg(vector(F.collect_list(F.struct("block", "dosages"))).alias("dosages"))
    return variants.join(whole, ["chrom", "array_index"], "left")
