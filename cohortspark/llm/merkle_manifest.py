"""Merkle manifest: one root digest for a table, and a proof for every row.

The rows of a group are the leaves of a tree, in the order of their ids; every
three neighbours become one node until one is left. The groups' own roots are
the leaves of one more tree, whose root stands for the whole table.

The trees are built by time-forward processing: nodes are numbered so that
parents come after their children, and a priority queue ordered by that number
delivers each digest to the parent. A sweep in the reverse order then delivers
to every node the part of the proof that its ancestors share. A task holds the
queue for a block of a few thousand leaves; what a block sends on to the next
layer of blocks goes through written tables, so the queue as a whole is as long
as the table and no task or driver holds it.
"""

from __future__ import annotations

import hashlib
import heapq
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.session import materialize, ship_by_value

FANOUT = 3
# Levels of the tree that one block spans.
BLOCK_LEVELS = 7
PROOF = "array<struct<place:int,siblings:string>>"
_STEP = pa.struct([("place", pa.int32()), ("siblings", pa.string())])


def row_digest(*columns: str | Column) -> Column:
    """SHA-256, as lower-case hex, of a row: for each value its length in
    bytes, a colon and the value, or ``-`` where it is null."""
    text = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")) for value in text)), 256)


def root_of(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; equal to the table's root
    only if the leaf is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(
        F.substring(step["siblings"], F.lit(1), 64 * step["place"]), digest, F.substring(step["siblings"], 64 * step["place"] + 1, F.length(step["siblings"]))), 256))


def levels_above(size: int) -> int:
    """Levels from a block's leaves to its root, in a tree of ``size`` leaves."""
    levels = 0
    while levels < BLOCK_LEVELS and FANOUT ** levels < size:
        levels += 1
    return levels


def parents(leaves: int, levels: int) -> list[int]:
    """The number of each node's parent. Leaves come first, then level by
    level their ancestors; the root, the last number, has no entry."""
    found, first = [], 0
    for _ in range(levels):
        found += [first + leaves + i // FANOUT for i in range(leaves)]
        first, leaves = first + leaves, -(-leaves // FANOUT)
    return found


def delivered_up(leaves: Sequence[str], levels: int) -> tuple[str, dict[int, list[tuple[int, str]]]]:
    """Root digest of a block, and for each inner node its children's numbers and digests."""
    parent, runs, root = parents(len(leaves), levels), {}, leaves[0]
    queue = [(parent[i], i, digest) for i, digest in enumerate(leaves)] if levels else []
    while queue:
        node, run = queue[0][0], []
        while queue and queue[0][0] == node:
            run.append(heapq.heappop(queue)[1:])
        runs[node], root = run, hashlib.sha256("".join(digest for _, digest in run).encode()).hexdigest()
        if node < len(parent):
            heapq.heappush(queue, (parent[node], node, root))
    return root, runs


def delivered_down(leaves: int, runs: dict[int, list[tuple[int, str]]], above: list) -> list[list[tuple[int, str]]]:
    """Each leaf's proof: per level, from its own to the table's root, its place
    in its run and the digests of the others. ``above`` is what follows the
    block's root."""
    proofs, queue = [above] * leaves, [(-max(runs), above)] if runs else []
    while queue:
        node, suffix = heapq.heappop(queue)
        for place, (child, _) in enumerate(runs[-node]):
            proof = [(place, "".join(digest for i, (_, digest) in enumerate(runs[-node]) if i != place)), *suffix]
            if child < leaves:
                proofs[child] = proof
            else:
                heapq.heappush(queue, (-child, proof))
    return proofs


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with ``at``, their place within their group, and the group's ``size``.

    A range sort deals the rows to tasks, however large one group is; the rest
    needs only how many rows of each group each task has.
    """
    ordered = materialize(rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
                          .withColumn("line", F.monotonically_increasing_id()), "ordered") \
        .withColumn("task", F.shiftright("line", 33))
    group = Window.partitionBy("group")
    runs = ordered.groupBy("group", "task").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("n")) \
        .select("group", "task", "first", (F.sum("n").over(group.orderBy("task")) - F.col("n")).alias("before"), F.sum("n").over(group).alias("size"))
    return ordered.join(runs, ["group", "task"]).withColumn("at", F.expr("before + line - first")).drop("task", "line", "first", "before") \
        .withColumn("block", F.floor(F.col("at") / FANOUT ** BLOCK_LEVELS))


def _climbed(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, the roots of their blocks, the roots of blocks of those, and
    so on until every group has one."""
    def root(block: pa.Table) -> pa.Table:
        size = block["size"][0].as_py()
        digest, _ = delivered_up(block.sort_by("at")["digest"].to_pylist(), levels_above(size))
        at = block["block"][0].as_py()
        return pa.table({"group": block["group"][:1], "at": [at], "size": [-(-size // FANOUT ** BLOCK_LEVELS)], "digest": [digest],
                         "block": [at // FANOUT ** BLOCK_LEVELS]})

    layers = [leaves]
    while len(layers) == 1 or not layers[-1].where("size > 1").isEmpty():
        nodes = layers[-1].select("group", "at", "size", "digest", "block")
        layers.append(materialize(nodes.groupBy("group", "block").applyInArrow(root, "group string, at long, size long, digest string, block long"), "nodes"))
    return layers


def _proved(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes with their ``proof``, and the ``top`` digest of their group;
    ``above`` has both for the roots of their blocks."""
    def prove(block: pa.Table, root: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        _, runs = delivered_up(block["digest"].to_pylist(), levels_above(block["size"][0].as_py()))
        proofs = delivered_down(len(block), runs, [tuple(step.values()) for step in root["proof"][0].as_py()])
        return block.append_column("proof", pa.array(proofs, pa.list_(_STEP))).append_column("top", pa.array(root["top"].to_pylist() * len(block), pa.string()))

    schema = T.StructType([*nodes.schema.fields, *T.StructType.fromDDL(f"proof {PROOF}, top string")])
    return nodes.groupBy("group", "block").cogroup(above.select("group", F.col("at").alias("block"), "proof", "top").groupBy("group", "block")) \
        .applyInArrow(prove, schema)


def merkle_manifest(rows: DataFrame, columns: Sequence[str], id_column: str = "doc_id", group_column: str = "source",
                    also: Sequence[str] = ()) -> DataFrame:
    """Digest of every row over ``columns``, with a proof that the table holds it.

    Returns id_column, leaf (the row's digest), subroot (its group's), root (the
    table's), proof, and the columns that ``also`` names. ``root_of`` follows a
    proof: a list of steps, each with the row's place among its siblings and
    their digests. Groups are in the order of their names, bytewise, null
    first. Rows without an id come first in their group; rows that share an id
    are in the order of their digests, and equal rows are leaves of their own.
    An empty table gives no rows. Other columns are ignored.
    """
    ship_by_value(sys.modules[__name__])
    # A prefix tells a null group from an empty name, and keeps it first.
    group = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    leaves = materialize(rows.select(group.alias("group"), F.col(id_column).alias("id"), row_digest(*columns).alias("digest"),
                                     F.struct(F.lit(0), *also).alias("also")), "leaves")
    trees = _climbed(_numbered(leaves, "id", "digest"))
    groups = _climbed(_numbered(trees[-1].select(F.lit("").alias("group"), F.col("group").alias("name"), "digest"), "name"))
    known = groups.pop().select("group", "at", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("top"))
    while groups:
        known = _proved(groups.pop(), known)
    known = materialize(known, "groups")
    root = known.select("top").first()
    known = known.select(F.col("name").alias("group"), F.lit(0).cast("long").alias("at"), "proof", F.col("digest").alias("top"))
    trees.pop()
    while trees:
        known = _proved(trees.pop(), known)
    return known.select(F.col("id").alias(id_column), F.col("digest").alias("leaf"), F.col("top").alias("subroot"),
                        F.lit(root and root["top"]).alias("root"), "proof", *(F.col("also")[name].alias(name) for name in also))
