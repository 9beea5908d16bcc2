"""Removal of repeated passages: every run of words that also stands earlier in the corpus.

All suffixes of all texts are split into groups by a prefix of variable length,
so that each group fits the memory of one task; within a group, sorting puts the suffixes
that share a node of `width` words side by side. The node's first suffix stays,
all others mark their words for removal. Suffixes travel as packed hashes, a few
bytes each, and a passage that repeats within one batch leaves it once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrolake.llm.hashing import WordHashes, window_hashes
from macrolake.llm.text import as_bytes, free_name

#: Words that a batch gathers before it is packed, and bytes of text for each group of suffixes.
BATCH_WORDS, GROUP_BYTES = 1_500_000, 4_000_000
_LAST = np.iinfo(np.int64).max
#: A pack holds the suffixes of one batch in one group; `docs` (id, text key, words) comes once for each batch.
_PACK = "part bigint, batch bigint, hashes binary, places binary, ids binary, sizes binary"
_HITS = "batch bigint, places binary, docs binary"


def _gaps(places: np.ndarray) -> bytes:
    """Ascending numbers as two-byte steps; a step of 65,535 goes on with the next."""
    steps = np.diff(places, prepend=0)
    if len(steps) and steps.max() >= 65535:
        many = steps // 65535
        out = np.full(int((many + 1).sum()), 65535, np.uint16)
        out[np.cumsum(many + 1) - 1] = steps % 65535
        return out.tobytes()
    return steps.astype(np.uint16).tobytes()


def _places(gaps: bytes) -> np.ndarray:
    steps = np.frombuffer(gaps, np.uint16).astype(np.int64)
    return steps.cumsum()[steps < 65535]


def _pack(batch: int, docs: list[tuple[int, int, np.ndarray]], width: int, bits: int) -> Iterator[dict]:
    """Group the suffixes of one batch by their first bits, each distinct one once, by its earliest place."""
    docs.sort(key=lambda d: (d[0], d[1]))
    ids, keys, sizes = (np.array(x, np.int64) for x in ([d[0] for d in docs], [d[1] for d in docs], [len(d[2]) for d in docs]))
    ends = sizes.cumsum()
    hashes = window_hashes(np.concatenate([d[2] for d in docs]), width)
    whole = np.ones(len(hashes), bool)  # windows that stay within one document
    for back in range(1, width):
        at = ends - back
        whole[at[(at >= 0) & (at < len(hashes))]] = False
    place = np.flatnonzero(whole)
    hashes = hashes[place]
    order = np.argsort(hashes, kind="stable")
    hashes, place = hashes[order], place[order]
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    # the same start of a row that comes twice isn't an earlier one
    doc = np.searchsorted(ends, place, "right")
    start = place - (ends - sizes)[doc]
    lead = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
    later = ~first & ((ids[doc] != ids[doc[lead]]) | (start != start[lead]))
    table = np.concatenate([ids, keys, sizes]).tobytes()
    yield {"part": batch % (1 << bits), "batch": batch, "hashes": None, "places": _gaps(np.sort(place[later])), "ids": table, "sizes": None}
    hashes, place = hashes[first], place[first]
    cuts = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
    for part in np.flatnonzero(np.diff(cuts)):
        here = slice(cuts[part], cuts[part + 1])
        order = np.argsort(place[here])
        h, p = hashes[here][order], place[here][order]
        used = np.unique(np.searchsorted(ends, p, "right"))
        # of a hash the first eight bits are the group's at least, so seven bytes keep it whole
        yield {
            "part": int(part), "batch": batch, "hashes": h.view(np.uint8).reshape(-1, 8)[:, :7].tobytes(), "places": _gaps(p),
            "ids": np.diff(ids[used], prepend=0).tobytes(), "sizes": np.diff((ends - sizes)[used], prepend=0).astype(np.int32).tobytes(),
        }


def _suffixes(docs: DataFrame, width: int, bits: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, words, n = WordHashes(), [], 0, 0
        schema = pa.schema([("part", pa.int64()), ("batch", pa.int64()), *((c, pa.binary()) for c in ("hashes", "places", "ids", "sizes"))])

        def flush() -> Iterator[pa.RecordBatch]:
            rows = list(_pack((TaskContext.get().partitionId() << 24) + n, held, width, bits)) if held else []
            for k in range(0, len(rows), 256):
                yield pa.RecordBatch.from_pylist(rows[k : k + 256], schema)

        for batch in batches:
            for doc_id, key, text in zip(batch["id"].to_pylist(), batch["key"].to_pylist(), as_bytes(batch["text"])):
                own = hashes.of(text.split())
                if len(own) >= width:
                    held.append((doc_id, key, own))
                    words += len(own)
                if words >= BATCH_WORDS:
                    yield from flush()
                    held, words, n = [], 0, n + 1
        yield from flush()

    return docs.mapInArrow(pack, _PACK)


def _later_suffixes(packs: pa.Table) -> pa.Table:
    """Of each node that several batches reach, all places but the earliest."""
    out, rows = [], []
    for r in packs.to_pylist():
        if r["hashes"] is None:
            out.append({"batch": r["batch"], "places": r["places"], "docs": r["ids"]})
        else:
            place = _places(r["places"])
            ids, starts = np.frombuffer(r["ids"], np.int64).cumsum(), np.frombuffer(r["sizes"], np.int32).astype(np.int64).cumsum()
            doc = np.searchsorted(starts, place, "right") - 1
            h = np.zeros((len(place), 8), np.uint8)
            h[:, :7] = np.frombuffer(r["hashes"], np.uint8).reshape(-1, 7)
            rows.append((h.view(np.uint64).ravel(), ids[doc], place - starts[doc], place, np.full(len(place), r["batch"])))
    if len(rows) > 1:
        h, doc, start, place, batch = (np.concatenate(x) for x in zip(*rows))
        order = np.argsort(h, kind="stable")
        same = h[order][1:] == h[order][:-1]
        order = order[np.append(same, False) | np.append(False, same)]
        order = order[np.lexsort((start[order], doc[order], h[order]))]
        h, doc, start, place, batch = (x[order] for x in (h, doc, start, place, batch))
        first = np.ones(len(h), bool)
        first[1:] = h[1:] != h[:-1]
        lead = np.maximum.accumulate(np.where(first, np.arange(len(h)), 0))
        later = (doc != doc[lead]) | (start != start[lead])
        place, batch = place[later], batch[later]
        order = np.lexsort((place, batch))
        place, batch = place[order], batch[order]
        numbers, begins = np.unique(batch, return_index=True)
        for b, own in zip(numbers.tolist(), np.split(place, begins[1:])):
            out.append({"batch": b, "places": _gaps(own), "docs": None})
    return pa.Table.from_pylist(out, pa.schema([("batch", pa.int64()), ("places", pa.binary()), ("docs", pa.binary())]))


def _marks(width: int):
    def marks(hits: pa.Table) -> pa.Table:
        """For each document of a batch the runs of words to remove, as pairs of start and end."""
        table = next(x for x in hits["docs"].to_pylist() if x is not None)
        ids, keys, sizes = np.frombuffer(table, np.int64).reshape(3, -1)
        edge = np.zeros(int(sizes.sum()) + 1, np.int32)
        for x in hits["places"].to_pylist():
            # each group has few places here, and none of them twice, so only those are touched
            place = _places(x)
            edge[place] += 1
            edge[place + width] -= 1
        gone = (edge.cumsum() > 0)[:-1]
        rows, begin = [], 0
        for doc_id, key, size in zip(ids.tolist(), keys.tolist(), sizes.tolist()):
            own = np.flatnonzero(np.diff(gone[begin : begin + size].astype(np.int8), prepend=0, append=0))
            begin += size
            if len(own):
                rows.append({"id": doc_id, "key": key, "runs": own.tolist()})
        return pa.Table.from_pylist(rows, pa.schema([("id", pa.int64()), ("key", pa.int64()), ("runs", pa.list_(pa.int32()))]))

    return marks


def with_repeated_runs(docs: DataFrame, width: int = 20) -> tuple[DataFrame, str]:
    """Adds an array of word positions, start and end in turn, of the runs that repeat earlier text; null if none.

    Words end at ASCII white space. A word is in such a run if a window of `width` words around it also starts earlier:
    in a document with a smaller id, or before in the same one. Windows are judged on the input. A null id counts as
    the largest. Rows with one id and one text are one document. Also gives the new column's name.
    """
    docs_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(int(_LAST)))
    keyed = docs.select(docs_id.alias("id"), F.xxhash64("text").alias("key"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(24, max(8, int(size // GROUP_BYTES).bit_length()))
    hits = _suffixes(keyed, width, bits).groupBy("part").applyInArrow(_later_suffixes, _HITS)
    runs = hits.groupBy("batch").applyInArrow(_marks(width), "id bigint, key bigint, runs array<int>")
    name = free_name(docs, "runs")
    runs = runs.dropDuplicates(["id", "key"]).select(F.col("id").alias("_run_id"), F.col("key").alias("_run_key"), F.col("runs").alias(name))
    same = (docs_id == F.col("_run_id")) & (F.xxhash64("text") == F.col("_run_key"))
    return docs.join(runs, same, "left").select(*docs.columns, name), name


def _kept(text: bytes, runs: list[int] | None) -> tuple[int, list[bytes]]:
    words = text.split()
    edges = [0, *(runs or []), len(words)]
    return len(words), [w for k in range(0, len(edges), 2) for w in words[edges[k] : edges[k + 1]]]


def without_repeats(text: Column, runs: Column) -> Column:
    """The text without its repeated runs; kept words are joined by one space. A text without runs stays as it is."""

    @F.arrow_udf(T.StringType())
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array([b" ".join(_kept(t, r.as_py())[1]).decode() for t, r in zip(as_bytes(texts), runs)], pa.string())

    return F.when(runs.isNull(), text).otherwise(cut(text, runs))


def repeated_text_report(spark: SparkSession, docs: DataFrame, width: int = 20) -> DataFrame:
    """`doc_id`, number of words, number removed and the digest of the kept words for every document."""
    marked, runs = with_repeated_runs(docs.select("doc_id", "text"), width)

    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, kept_sha256: string>")
    def digest(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(as_bytes(texts), runs):
            n, kept = _kept(text, own.as_py())
            rows.append({"n_words": n, "n_removed": n - len(kept), "kept_sha256": hashlib.sha256(b" ".join(kept)).hexdigest()})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]))

    return marked.select("doc_id", digest("text", runs).alias("d")).select("doc_id", "d.*")
