"""A Merkle tree over a dataset: one root digest for all rows, and for each row a short proof that it is among them.

The tree is worked through in the order of its nodes' labels. A queue ordered by label delivers the digests of children to
their parent; once the root is known, a second sweep in the reverse order delivers each parent's proof to its children,
which put their own siblings before it. Between blocks of some thousand nodes that queue is a shuffle sorted by block;
inside a block it is a heap. So no task holds more than a block, however many rows a group has.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolake.llm.text import stored

#: Children of a node, and levels that one block spans (so 4,096 nodes a block).
FAN, BLOCK_LEVELS = 8, 4
BLOCK = FAN**BLOCK_LEVELS
#: The siblings before and after a node on the way up, as digests in a row.
PROOF = "array<struct<before: string, after: string>>"


def record_digest(values: list[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or `-` if it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# ---------------------------------------------------------------------------
# Inside a block


def sweep_up(leaves: list[str], levels: int) -> dict[tuple[int, int], list[str]]:
    """The children's digests of each node of a block, by its label (level, place); the top has the highest label."""
    queue = [(1, i // FAN, i % FAN, d) for i, d in enumerate(leaves)] if levels else []
    children: dict[tuple[int, int], list[str]] = {}
    while queue:
        level, place = queue[0][:2]
        own = []
        while queue and queue[0][:2] == (level, place):
            own.append(heapq.heappop(queue)[3])
        children[level, place] = own
        if level < levels:
            heapq.heappush(queue, (level + 1, place // FAN, place % FAN, digest(own)))
    return children


def sweep_down(children: dict[tuple[int, int], list[str]], levels: int, above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The proof of each leaf of a block, given the proof of its top."""
    if not levels:
        return [above]
    queue, proofs = [(-levels, 0, above)], []
    while queue:
        level, place, proof = heapq.heappop(queue)
        own = children[-level, place]
        for i in range(len(own)):
            step = [("".join(own[:i]), "".join(own[i + 1 :])), *proof]
            if level == -1:
                proofs.append(step)
            else:
                heapq.heappush(queue, (level + 1, place * FAN + i, step))
    return proofs


# ---------------------------------------------------------------------------
# Between blocks


def numbered(spark: SparkSession, nodes: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Adds `place`, the row's number within its tree in the given order, and `levels`, the tree's height.

    Rows are dealt over tasks by ranges of the order, so a tree with most of the rows spreads over many.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            at = pa.array(np.arange(n, n + len(batch)))
            n += len(batch)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(batch), task)), at], [*batch.schema.names, "task", "at"])

    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in nodes.schema)}, task bigint, at bigint"
    keys = [F.col(c).asc_nulls_first() for c in (tree, *order)]
    # written once, since a second run might draw other ranges
    ranged = stored(spark, nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(mark, schema), "manifest-order")
    runs = ranged.groupBy(tree, "task").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    # one row for each task and tree in it
    whole = Window.partitionBy(tree)
    before = F.coalesce(F.sum("rows").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(F.col(tree).alias("_tree"), F.col("task").alias("_task"), (before - F.col("first")).alias("shift"),
                       F.sum("rows").over(whole).alias("total"))
    height = F.aggregate(
        F.sequence(F.lit(1), F.lit(20)), F.lit(0),
        lambda levels, k: levels + (F.pow(F.lit(float(FAN)), (k - 1).cast("double")) < F.col("total")).cast("int"),
    )
    same = F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("task") == F.col("_task"))
    return ranged.join(runs, same).select(*nodes.columns, (F.col("at") + F.col("shift")).alias("place"), height.alias("levels"))


def _sorted(block: pa.Table) -> tuple[list[str], int, pa.Table]:
    block = block.sort_by("place")
    return block["digest"].to_pylist(), min(BLOCK_LEVELS, block["levels"][0].as_py()), block


def _tops(nodes: DataFrame) -> DataFrame:
    """The top of each block of `nodes` (tree, place, levels, digest), a node of the next round."""

    def top(block: pa.Table) -> pa.Table:
        leaves, levels, rows = _sorted(block)
        last = sweep_up(leaves, levels)[levels, 0] if levels else None
        row = {
            "tree": rows["tree"][0].as_py(), "place": rows["place"][0].as_py() // BLOCK,
            "levels": rows["levels"][0].as_py() - levels, "digest": digest(last) if last else leaves[0],
        }
        return pa.Table.from_pylist([row], rows.select(list(row)).schema)

    narrow = nodes.select("tree", "place", "levels", "digest", F.floor(F.col("place") / BLOCK).alias("block"))
    return narrow.groupBy("tree", "block").applyInArrow(top, narrow.drop("block").schema)


def _up(spark: SparkSession, nodes: DataFrame) -> list[DataFrame]:
    """Nodes of each round: those given, the tops of their blocks and so on, up to one for each tree."""
    rounds, height = [nodes], nodes.agg(F.max("levels")).first()[0] or 1
    for _ in range(0, height, BLOCK_LEVELS):
        rounds.append(stored(spark, _tops(rounds[-1]), "manifest-nodes"))
    return rounds


def _down(rounds: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The first round's nodes with `subroot` and `proof`, given those of each tree's root (tree, place, subroot, proof)."""

    def deliver(block: pa.Table, top: pa.Table) -> pa.Table:
        leaves, levels, rows = _sorted(block)
        above = [(p["before"], p["after"]) for p in top["proof"][0].as_py()]
        proofs = sweep_down(sweep_up(leaves, levels), levels, above)
        siblings = [pa.array([step[side] for proof in proofs for step in proof], pa.string()) for side in (0, 1)]
        offsets = np.arange(len(proofs) + 1, dtype=np.int32) * len(proofs[0])
        rows = rows.append_column("subroot", pa.array([top["subroot"][0].as_py()] * len(rows), pa.string()))
        return rows.append_column("proof", pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(siblings, ["before", "after"])))

    proven = roots
    for nodes in reversed(rounds[:-1]):
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
        tops = proven.select("tree", "place", "subroot", "proof").groupBy("tree", F.col("place").alias("block"))
        proven = blocks.cogroup(tops).applyInArrow(deliver, f"{fields}, subroot string, proof {PROOF}")
    return proven


def dataset_manifest(spark: SparkSession, leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Adds `subroot`, `root` and `proof` to rows that have a digest in `leaf`.

    The rows of each group, by ascending `order` (nulls first, equal ones by digest), are the leaves of a tree: while there
    are several nodes, every eight in a row become one, and the last run may be shorter. The groups' roots, by ascending
    group with null first, are the leaves of the tree that gives `root`. `proof` lists the siblings on the way up.
    The table may have no columns named `tree`, `place`, `levels`, `digest`, `task`, `at`, `subroot`, `root` or `proof`.
    """
    rounds = _up(spark, numbered(spark, leaves.select("*", F.col(group).alias("tree"), F.col("leaf").alias("digest")), "tree", [order, "leaf"]))
    groups = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    group_rounds = _up(spark, numbered(spark, groups, "tree", ["group"]))
    end = group_rounds[-1].select("tree", "place", F.col("digest").alias("subroot"), F.array().cast(PROOF).alias("proof"))
    top = end.first()
    # both sides of a delivery need the same types, or equal keys end up in different tasks
    subroots = _down(group_rounds, end).select(F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("place"), F.col("digest").alias("subroot"), "proof")
    root = F.lit(top["subroot"] if top else None).cast("string")
    return _down(rounds, subroots).select(*leaves.columns, "subroot", root.alias("root"), "proof")


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof in a row."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda step: F.concat(step["before"], step["after"]))), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to; it equals the dataset's only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda found, step: F.sha2(F.concat(step["before"], found, step["after"]), 256))
