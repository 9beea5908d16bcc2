"""Near duplicates by a chosen-path set similarity join.

Each tree sends a document down a path of minwise-selected shingles; similar
documents share long paths. Sorting by path puts every node of a tree side by
side, the deeper nodes inside the shallower ones, so a document meets the members of a
small node exhaustively and in a large one those that share most of its path.
Independent trees repeat this until the recall is reached. Full shingle sets
confirm each link, and linked documents form groups. Nodes that hold more pairs than
this first pass looks at get a second one, which compares all members of
different groups: pairs inside a group can't change the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.llm.components import connected_components
from macrolake.llm.hashing import WordHashes, window_hashes
from macrolake.llm.text import as_bytes, free_name, stored

_SIGNATURE = "struct<n: bigint, fingerprint: binary, paths: binary, sketch: binary>"


@dataclass(frozen=True)
class NearDuplicates:
    """Documents are linked if the Jaccard similarity of their distinct shingles is at least `percent`.

    Two documents at 80 % share a node of `depth` selected shingles in one tree with chance 0.8 ** depth, so 16 trees
    of depth 3 miss one link in 100,000. `sketch` is the number of minwise bytes that estimate a similarity before
    texts are fetched; `beside` is how many neighbours in path order a document is compared with at first, and `links` how
    many of them it proposes in each tree; what they leave out of a node is compared later, in blocks of `block` rows.
    """

    width: int = 5
    percent: int = 80
    trees: int = 16
    depth: int = 3
    levels: int = 6
    sketch: int = 64
    beside: int = 96
    links: int = 3
    block: int = 512

    def alike(self, same: np.ndarray) -> np.ndarray:
        """Whether pairs with so many equal sketch bytes may be similar enough."""
        return 100 * same >= (self.percent - 18) * self.sketch

    def linked(self, x: np.ndarray, y: np.ndarray) -> bool:
        """Whether two full shingle sets are similar enough."""
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= self.percent * (len(x) + len(y) - both)

    def shingles(self, text: bytes, hashes: WordHashes) -> np.ndarray:
        """Distinct shingle hashes, sorted. A text shorter than a shingle is one shingle; one without words has none."""
        words = hashes.of(text.lower().split())
        return np.unique(window_hashes(words, min(self.width, len(words)))) if len(words) else words

    def signature(self, shingles: np.ndarray) -> tuple[bytes, bytes]:
        """The selected shingles of every tree and level, and the sketch."""
        n = self.trees * self.levels + self.sketch
        draw = np.random.default_rng(7).integers(1, 1 << 63, (2, n), np.uint64)
        least = np.full(n, np.iinfo(np.uint64).max)
        for k in range(0, len(shingles), 2048):
            part = shingles[k : k + 2048, None]
            least = np.minimum(least, ((part ^ draw[1]) * (draw[0] | np.uint64(1))).min(0))
        chosen = (least >> np.uint64(8)).astype(">u4")
        return chosen[: -self.sketch].tobytes(), (least[-self.sketch :] >> np.uint64(16)).astype(np.uint8).tobytes()


def _signatures(docs: DataFrame, rule: NearDuplicates) -> DataFrame:
    """`doc_id`, number of shingles, fingerprint of the whole set, paths and sketch; only `doc_id` and 0 without words."""

    @F.arrow_udf(_SIGNATURE)
    def sign(texts: pa.Array) -> pa.Array:
        hashes, rows = WordHashes(), []
        for text in as_bytes(texts):
            shingles = rule.shingles(text, hashes)
            mark = _fingerprint(shingles)
            paths, sketch = rule.signature(shingles) if mark else (None, None)
            rows.append({"n": len(shingles), "fingerprint": mark, "paths": paths, "sketch": sketch})
        return pa.array(rows, pa.struct([("n", pa.int64()), *((c, pa.binary()) for c in ("fingerprint", "paths", "sketch"))]))

    return docs.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*")


def _fingerprint(shingles: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def _in_trees(unique: DataFrame, rule: NearDuplicates) -> DataFrame:
    """One row for each document and tree, with its path there."""
    step = 4 * rule.levels
    tree = F.explode(F.sequence(F.lit(0), F.lit(rule.trees - 1)))
    return unique.select("doc_id", "sketch", "paths", tree.alias("tree")).select(
        "tree", F.substring("paths", F.col("tree") * step + 1, F.lit(step)).alias("path"), "doc_id", "sketch"
    )


def _candidates(unique: DataFrame, rule: NearDuplicates) -> DataFrame:
    """Pairs worth a check, and nodes of which some pairs are still to be compared.

    A pair (`a`, `b`) comes with a `cell` of neighbours in which both texts can be looked at together; a node with its
    `tree` and the `start` of the paths in it.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), 0
        before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            path = np.frombuffer(b"".join(batch["path"].to_pylist()), ">u4").reshape(-1, rule.levels)[:, : rule.depth]
            node = np.column_stack([batch["tree"].to_numpy(), path]).astype(np.int64)
            ids = batch["doc_id"].to_numpy()
            sketch = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8).reshape(-1, rule.sketch)
            new = 0
            if before:
                new = len(before[1])
                node, ids, sketch = (np.concatenate(x) for x in zip(before, (node, ids, sketch)))
            found = [np.empty((3, 0), np.int64)]
            for back in range(1, min(rule.beside, len(ids) - 1) + 1):
                at = np.flatnonzero((node[back:] == node[:-back]).all(1)) + back
                if not len(at):
                    break
                at = at[at >= new]
                same = (sketch[at] == sketch[at - back]).sum(1)
                ok = rule.alike(same)
                found.append(np.stack([at[ok], at[ok] - back, same[ok]]))
            a, b, same = np.concatenate(found, 1)
            order = np.lexsort((b, -same, a))
            a, b = a[order], b[order]
            rank = np.arange(len(a)) - np.searchsorted(a, a)
            far = np.flatnonzero((node[rule.beside + 1 :] == node[: -rule.beside - 1]).all(1)) + rule.beside + 1
            first = [] if before else [0]  # its node may have begun in the partition before
            more = np.unique(node[np.concatenate([a[rank >= rule.links], far[far >= new], first]).astype(int)], axis=0)
            a, b = a[rank < rule.links], b[rank < rule.links]
            cell = (np.int64(part) << 32) + (seen + a - new) // 256
            none, blank = [None] * len(more), [None] * len(a)
            yield pa.RecordBatch.from_pydict({
                "a": pa.array([*np.maximum(ids[a], ids[b]).tolist(), *none], pa.int64()),
                "b": pa.array([*np.minimum(ids[a], ids[b]).tolist(), *none], pa.int64()),
                "cell": pa.array([*cell.tolist(), *none], pa.int64()),
                "tree": pa.array([*blank, *more[:, 0].tolist()], pa.int32()),
                "start": pa.array([*blank, *(row.astype(">u4").tobytes() for row in more[:, 1:])], pa.binary()),
            })
            seen += len(ids) - new
            before = [x[-rule.beside - 1 :] for x in (node, ids, sketch)]

    near = _in_trees(unique, rule).repartitionByRange("tree", "path", "doc_id").sortWithinPartitions("tree", "path", "doc_id")
    found = near.mapInArrow(compare, "a bigint, b bigint, cell bigint, tree int, start binary")
    return found.groupBy("a", "b", "tree", "start").agg(F.min("cell").alias("cell"))


def _maybe_among(rows: DataFrame, wanted: DataFrame, *key: str, bits: int = 1 << 25) -> DataFrame:
    """The rows whose key is in `wanted`, and some others: a bitmap of fixed size spares the shuffle most of the rest."""
    place = F.pmod(F.xxhash64(*key), F.lit(bits)) + 1
    pages = wanted.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("page"))
    found = pages.agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")).collect()
    marks = np.zeros((bits // 32768 + 1, 4096), np.uint8)
    for r in found:
        marks[r["page"] - 1] = np.frombuffer(r["bits"], np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(marks.ravel())

    @F.arrow_udf("boolean")
    def marked(places: pa.Array) -> pa.Array:
        at = places.to_numpy() - 1
        return pa.array((shared.value[at >> 3] >> (at & 7)) & 1 == 1)

    # said to be nondeterministic, or a later join would apply it to its other side too
    return rows.where(marked.asNondeterministic()(place))


def _confirmed(spark: SparkSession, docs: DataFrame, pairs: DataFrame, rule: NearDuplicates) -> DataFrame:
    """The pairs whose full shingle sets are similar enough. A cell holds a few hundred texts at most."""
    members = pairs.select(F.col("cell").alias("home"), F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = _maybe_among(docs.select("doc_id", "text"), members, "doc_id").join(members, "doc_id").select("home", "doc_id", "text")

    def check(pairs: pa.Table, texts: pa.Table) -> pa.Table:
        hashes, sets = WordHashes(), defaultdict(list)
        for doc_id, text in zip(texts["doc_id"].to_pylist(), as_bytes(texts["text"].combine_chunks())):
            sets[doc_id].append(rule.shingles(text, hashes))

        keep = [any(rule.linked(x, y) for x in sets[a] for y in sets[b]) for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist())]
        return pairs.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.groupBy("cell").cogroup(texts.groupBy("home")).applyInArrow(check, "a bigint, b bigint")


def _links_across(
    spark: SparkSession, docs: DataFrame, unique: DataFrame, nodes: DataFrame, groups: DataFrame, rule: NearDuplicates
) -> DataFrame:
    """Links (`a`, `b`) that join all groups with similar members in the given nodes.

    Members outside a node's largest group meet all its members, block by block, so that no task holds a whole node.
    Sketches tell which members have a possible partner, and only their texts are fetched. Once two groups are joined
    in a block, further links between them are not looked for, so a block gives fewer links than it has members.
    """
    rows = _in_trees(unique, rule).withColumn("start", F.substring("path", 1, 4 * rule.depth)).drop("path")
    members = _maybe_among(rows, nodes, "tree", "start").join(nodes, ["tree", "start"])
    members = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    members = stored(spark, members.withColumn("component", F.coalesce("component", "doc_id")), "near-duplicates")
    sizes = members.groupBy("tree", "start", "component").count().groupBy("tree", "start").agg(
        F.sum("count").alias("n"), F.max("count").alias("most"), F.max_by("component", F.struct("count", "component")).alias("main")
    )
    mixed = members.join(sizes.where("most < n"), ["tree", "start"])
    blocks = {"few": F.ceil((F.col("n") - F.col("most")) / rule.block), "all": F.ceil(F.col("n") / rule.block)}
    every = {side: F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1)) for side, n in blocks.items()}
    own = {side: F.pmod(F.xxhash64("doc_id"), n) for side, n in blocks.items()}
    few = mixed.where("component <> main").withColumn("x", own["few"]).withColumn("y", every["all"]).withColumn("few", F.lit(True))
    many = mixed.withColumn("x", every["few"]).withColumn("y", own["all"]).withColumn("few", F.lit(False))
    both = few.union(many).select(F.xxhash64("tree", "start", "x", "y").alias("home"), "few", "doc_id", "component", "sketch")

    def sides(rows: pa.Table) -> tuple[np.ndarray, ...]:
        few = np.array(rows["few"].to_pylist(), bool)
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, rule.sketch)
        return np.flatnonzero(few), np.flatnonzero(~few), rows["component"].to_numpy(), sketch

    def with_partner(rows: pa.Table) -> pa.Table:
        few, many, group, sketch = sides(rows)
        found, others = np.zeros(len(group), bool), sketch[many]
        for i in few:
            ok = rule.alike((others == sketch[i]).sum(1)) & (group[many] != group[i])
            found[i] = ok.any()
            found[many[ok]] = True
        return rows.filter(pa.array(found))

    def link(rows: pa.Table) -> pa.Table:
        few, many, group, sketch = sides(rows)
        ids, hashes, links, others = rows["doc_id"].to_numpy(), WordHashes(), [], sketch[many]
        sets = [rule.shingles(text, hashes) for text in as_bytes(rows["text"].combine_chunks())]
        for i in few:
            same = (others == sketch[i]).sum(1)
            for at in np.argsort(-same, kind="stable")[: rule.alike(same).sum()]:
                j = many[at]
                if group[i] != group[j] and rule.linked(sets[i], sets[j]):
                    links.append((ids[i], ids[j]))
                    group = np.where(group == group[j], group[i], group)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    found = stored(spark, both.groupBy("home").applyInArrow(with_partner, both.schema), "near-duplicates")
    texts = _maybe_among(docs.select("doc_id", "text"), found, "doc_id")
    return found.join(texts, "doc_id").groupBy("home").applyInArrow(link, "a bigint, b bigint")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, rule: NearDuplicates = NearDuplicates()) -> DataFrame:
    """`doc_id`, `n_shingles`, `fingerprint` and `component_id` for every row of `docs`.

    Texts with equal shingle sets are joined first and go on as one, by their smallest id. A document without words has
    no fingerprint and is alone in its group, and so is one without an id. Rows with one id are one node of the graph.
    """
    signed = stored(spark, _signatures(docs, rule), "near-duplicates")
    unique = signed.where("fingerprint IS NOT NULL AND doc_id IS NOT NULL").groupBy("fingerprint")
    unique = unique.agg(F.min("doc_id").alias("doc_id"), F.first("paths").alias("paths"), F.first("sketch").alias("sketch"))
    unique = stored(spark, unique, "near-duplicates")
    found = stored(spark, _candidates(unique, rule), "near-duplicates")
    groups = connected_components(spark, _confirmed(spark, docs, found.where("a > b"), rule))
    nodes = found.where("tree IS NOT NULL").select("tree", "start")
    more = stored(spark, _links_across(spark, docs, unique, nodes, groups, rule), "near-duplicates")
    if not more.isEmpty():
        groups = connected_components(spark, groups.toDF("a", "b").union(more))
    classes = unique.select("fingerprint", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    classes = classes.select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return signed.select("doc_id", F.col("n").alias("n_shingles"), "fingerprint").join(classes, "fingerprint", "left").select(
        "doc_id", "n_shingles", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def one_of_each_group(spark: SparkSession, docs: DataFrame, rule: NearDuplicates = NearDuplicates()) -> DataFrame:
    """The documents with the smallest id of each group, with all their columns; repeated rows are left once.

    Documents without words or without an id are all kept.
    """
    groups = near_duplicate_groups(spark, docs, rule)
    out = groups.where("doc_id > component_id").select("doc_id").distinct()
    left = docs.join(stored(spark, out, "near-duplicates"), "doc_id", "left_anti")
    copies = free_name(docs, "copies")
    many = groups.where("fingerprint IS NOT NULL AND doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias(copies))
    many = stored(spark, many.where(F.col(copies) > 1), "near-duplicates")
    if many.isEmpty():
        return left
    repeated = left.join(many, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(many, "doc_id", "left_anti").unionByName(repeated)
