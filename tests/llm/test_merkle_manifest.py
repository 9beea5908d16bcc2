"""The dataset manifest against trees built level by level in plain Python."""

import hashlib
import os
import random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from macrolake.llm import merkle_manifest as mm
from macrolake.llm import queries


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and each leaf's siblings on the way up as (before, after)."""
    nodes, proofs, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for proof, place in zip(proofs, at):
            run, i = runs[place // 8], place % 8
            proof.append(("".join(run[:i]), "".join(run[i + 1 :])))
        nodes, at = [h(*run) for run in runs], [place // 8 for place in at]
    return nodes[0], proofs


def plain_manifest(rows):
    """From (id, group, leaf) rows: the root, and for each row its subroot and proof."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([r[2] for r in groups[g]]) for g in names}
    root, tops = plain_tree([trees[g][0] for g in names])
    return root, [(r[0], r[1], r[2], trees[g][0], proof + top) for g, top in zip(names, tops) for r, proof in zip(groups[g], trees[g][1])]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 1}, {"é": 9, "z": 64, None: 65, "": 3}, {"big": 4100, **{f"g{i}": 1 for i in range(20)}}])
def test_equals_a_plain_tree(spark, sizes):
    rows = [(i, g, h(str(g), str(i))) for g, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    leaves = spark.createDataFrame(rows, "id bigint, `group` string, leaf string").repartition(3)
    got = [(r.id, r.group, r.leaf, r.subroot, [tuple(p) for p in r.proof], r.root) for r in mm.dataset_manifest(spark, leaves, "group", "id").collect()]
    root, want = plain_manifest(rows)
    assert {r[5] for r in got} == {root}
    order = lambda r: (str(r[1]), r[0])
    assert sorted((r[:5] for r in got), key=order) == sorted(want, key=order)


def test_proofs_reach_their_rows_in_many_partitions(spark):
    rows = [(i, f"g{i % 30}", h(str(i))) for i in range(90)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        leaves = spark.createDataFrame(rows, "id bigint, `group` string, leaf string")
        got = mm.dataset_manifest(spark, leaves, "group", "id").select("root", mm.folded(F.col("leaf"), F.col("proof")).alias("found")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == 90 and {r.root for r in got} == {r.found for r in got} == {plain_manifest(rows)[0]}


def test_blocks_join_to_one_tree(monkeypatch):
    leaves = [h(str(i)) for i in range(600)]
    root, proofs = plain_tree(leaves)
    assert mm.digest(mm.sweep_up(leaves, 4)[4, 0]) == root
    assert mm.sweep_down(mm.sweep_up(leaves, 4), 4, [("x", "")]) == [[*p, ("x", "")] for p in proofs]


def test_a_changed_row_does_not_verify(spark):
    leaves = spark.createDataFrame([(i, "g", h(str(i))) for i in range(10)], "id bigint, `group` string, leaf string")
    rows = mm.dataset_manifest(spark, leaves, "group", "id").select(
        "root", mm.folded(F.col("leaf"), F.col("proof")).alias("right"), mm.folded(F.lit(h("other")), F.col("proof")).alias("wrong")
    )
    assert all(r.right == r.root != r.wrong for r in rows.collect())


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    schema = "id bigint, `group` string, leaf string"
    rows = [(None, "g", h("x"))] * 3 + [(1, "g", h("y")), (1, "g", h("y")), (1, "g", h("a"))]
    got = mm.dataset_manifest(spark, spark.createDataFrame(rows, schema), "group", "id").collect()
    root, want = plain_manifest(rows)
    assert sorted(repr([tuple(p) for p in r.proof]) for r in got) == sorted(repr(w[4]) for w in want) and got[0].root == root
    assert mm.dataset_manifest(spark, spark.createDataFrame([], schema), "group", "id").collect() == []


def test_manifest_of_a_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()

    def leaf(r, text):
        return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, text)])

    root, want = plain_manifest([(r.doc_id, r.lang, leaf(r, r.text)) for r in docs])
    want = {w[0]: w for w in want}
    got = {r.doc_id: r for r in queries.verified_manifest(spark, folder).collect()}
    assert len(got) == len(docs)
    for r in docs:
        lower = r.text and r.text.encode().lower().decode()
        found = leaf(r, lower if crc32(str(r.doc_id).encode()) % 3 == 0 else r.text)
        for before, after in want[r.doc_id][4]:
            found = h(before, found, after)
        proof = h(*[x for step in want[r.doc_id][4] for x in step])
        assert tuple(got[r.doc_id]) == (*want[r.doc_id][:1], *want[r.doc_id][2:4], root, proof, found, found == root)
