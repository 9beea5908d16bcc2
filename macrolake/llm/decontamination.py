"""Benchmark decontamination: a BM25 index of test items, queried with every passage of every document.

The index is small and goes to the tasks; documents stream past it and are
never shuffled. Passages come from a block-max WAND search, so most of them end
after one sum of upper bounds. An item counts as found only if both its question
and its answer are really in the text around the passage.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words end at anything but letters, digits and characters outside ASCII.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
PASSAGE, STRIDE = 96, 32
#: BM25's usual constants; postings for each block maximum.
K1, B, BLOCK = 1.2, 0.75, 32
MATCH = "array<struct<item_id: bigint, score: double, question: double, answer: double>>"
_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question", pa.float64()), ("answer", pa.float64())]))


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(_PLAIN).split()


def _shingles(words: list[bytes], width: int = 3) -> set:
    return set(zip(*(words[i:] for i in range(width)))) if len(words) >= width else {tuple(words)} if words else set()


@dataclass(frozen=True)
class ItemIndex:
    """`least` is the score that an item must reach; a term's postings are items, impacts and maxima of each block."""

    ids: list[int]
    parts: list[tuple[set, set]]
    sizes: list[int]
    least: list[float]
    number: dict[bytes, int]
    bound: np.ndarray
    postings: list[tuple[list[int], list[float], list[float]]]
    triples: np.ndarray

    def known_triples(self, terms: np.ndarray) -> np.ndarray:
        """How many of the word triples before each place are in any item. An item that is confirmed has three at least."""
        count, n = np.zeros(len(terms) + 1, np.int64), len(self.number)
        if len(terms) > 2:
            at = np.flatnonzero((terms[:-2] >= 0) & (terms[1:-1] >= 0) & (terms[2:] >= 0))
            code = (terms[at] * n + terms[at + 1]) * n + terms[at + 2]
            place = np.minimum(np.searchsorted(self.triples, code), len(self.triples) - 1)
            count[at[self.triples[place] == code] + 1] = 1
        return count.cumsum()

    def search(self, terms: list[int]) -> Iterator[tuple[int, float]]:
        """Every item that reaches its own least score for these distinct terms."""
        low = min(self.least)
        cursors = [[self.postings[t][0][0], 0, float(self.bound[t]), self.postings[t]] for t in terms]
        while cursors:
            cursors.sort(key=lambda c: c[0])
            total, pivot = 0.0, -1
            for i, c in enumerate(cursors):
                total += c[2]
                if total >= low:
                    pivot = i
                    break
            if pivot < 0:
                return
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            at = [bisect_left(c[3][0], item, c[1]) for c in cursors[: pivot + 1]]
            blocks = sum(c[3][2][a // BLOCK] for c, a in zip(cursors, at) if a < len(c[3][0]))
            if blocks >= low:
                score = sum(c[3][1][a] for c, a in zip(cursors, at) if a < len(c[3][0]) and c[3][0][a] == item)
                if score >= self.least[item]:
                    yield item, score
                target = item + 1
            else:  # no item can qualify before one of these blocks ends or the next term comes in
                ends = [c[3][0][min(len(c[3][0]), (a // BLOCK + 1) * BLOCK) - 1] + 1 for c, a in zip(cursors, at) if a < len(c[3][0])]
                target = max(item + 1, min([*ends, *(c[0] for c in cursors[pivot + 1 : pivot + 2])]))
            for c in cursors[: pivot + 1]:
                c[1] = bisect_left(c[3][0], target, c[1])
                c[0] = c[3][0][c[1]] if c[1] < len(c[3][0]) else -1
            cursors = [c for c in cursors if c[0] >= 0]

    def find(self, text: str | None, overlap: float) -> list[tuple[int, float, float, float]]:
        """Items in a text with their best score and the shares of question and answer found."""
        words = plain_words(text)
        get = self.number.get
        terms = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        shared = self.known_triples(terms)
        if shared[-1] < 3:
            return []
        most = np.concatenate([[0.0], np.cumsum(np.where(terms >= 0, self.bound[terms], 0.0))])
        starts = np.arange(0, max(1, len(words) - PASSAGE + STRIDE), STRIDE)
        ends = np.minimum(starts + PASSAGE, len(words))
        best: dict[int, tuple[float, float, float]] = {}
        for k in np.flatnonzero((shared[ends] - shared[starts] >= 3) & (most[ends] - most[starts] >= min(self.least))):
            passage = terms[starts[k] : ends[k]]
            for item, score in self.search(np.unique(passage[passage >= 0]).tolist()):
                if item in best and score <= best[item][0]:
                    continue
                near = _shingles(words[max(0, starts[k] - self.sizes[item]) : ends[k] + self.sizes[item]])
                question, answer = (len(part & near) / len(part) for part in self.parts[item])
                if min(question, answer) >= overlap:
                    best[item] = (score, question, answer)
        return [(self.ids[i], *found) for i, found in sorted(best.items())]


@dataclass(frozen=True)
class ShortItems:
    """Items too short for shares of words to mean anything: found only where all their words stand in a row."""

    by_start: dict[tuple, list[tuple[int, list[bytes]]]]

    def find(self, text: str | None, overlap: float) -> list[tuple[int, None, float, float]]:
        """As for an index; an exact copy has all of question and answer, and no score."""
        words, found = plain_words(text), set()
        for at, start in enumerate(zip(words, words[1:], words[2:])):
            if start in self.by_start:
                found.update(item for item, own in self.by_start[start] if words[at : at + len(own)] == own)
        return [(item, None, 1.0, 1.0) for item in sorted(found)]


def build_index(items: list[tuple[int, str]], least_share: float = 0.5) -> ItemIndex:
    """Index items by (id, text). The last quarter of an item's words is its answer, the rest its question.

    An item is retrieved by passages that reach `least_share` of the score that it gives itself.
    """
    words = [plain_words(text) for _, text in items]
    in_items = Counter(w for x in words for w in set(x))
    number = {w: i for i, w in enumerate(in_items)}
    mean = sum(map(len, words)) / len(words)
    lists: list[list[tuple[int, float]]] = [[] for _ in number]
    least, parts = [], []
    for i, x in enumerate(words):
        own = 0.0
        for w, n in Counter(x).items():
            rare = math.log(1 + (len(items) - in_items[w] + 0.5) / (in_items[w] + 0.5))
            impact = rare * n * (K1 + 1) / (n + K1 * (1 - B + B * len(x) / mean))
            lists[number[w]].append((i, impact))
            own += impact
        least.append(least_share * own * min(1.0, (PASSAGE - STRIDE) / len(x)))
        cut = len(x) - max(3, len(x) // 4)
        parts.append((_shingles(x[:cut]), _shingles(x[cut:])))
    postings = []
    for rows in lists:
        impacts = [v for _, v in rows]
        postings.append(([i for i, _ in rows], impacts, [max(impacts[k : k + BLOCK]) for k in range(0, len(impacts), BLOCK)]))
    bound = np.array([max(p[1]) for p in postings])
    triples = {(number[a] * len(number) + number[b]) * len(number) + number[c] for x in words for a, b, c in zip(x, x[1:], x[2:])}
    return ItemIndex([i for i, _ in items], parts, [len(x) for x in words], least, number, bound, postings, np.array(sorted(triples)))


def item_indexes(benchmark: DataFrame, least_words: int = 8, block_words: int = 2_000_000) -> Iterator[ItemIndex | ShortItems]:
    """Indexes over blocks of items with at most about `block_words` words, which bounds what a task holds.

    Items with fewer than `least_words` words are found by exact copies only. Items with a null id match nothing, nor do
    those of one or two words, which stand in clean texts as well.
    """
    block, short, size = [], {}, 0
    for row in benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        words = plain_words(row["text"])
        if len(words) >= least_words:
            block.append((row["item_id"], row["text"]))
        elif len(words) > 2:
            short.setdefault(tuple(words[:3]), []).append((row["item_id"], words))
        size += len(words)
        if size >= block_words:
            yield from _indexes(block, short)
            block, short, size = [], {}, 0
    yield from _indexes(block, short)


def _indexes(block: list[tuple[int, str]], short: dict) -> Iterator[ItemIndex | ShortItems]:
    if block:
        yield build_index(block)
    if short:
        yield ShortItems(short)


def items_found(text: Column, benchmark: DataFrame, overlap: float = 0.6) -> Column:
    """An array of the benchmark items in a text, empty for null and empty texts."""
    shared = [benchmark.sparkSession.sparkContext.broadcast(index) for index in item_indexes(benchmark)]

    @F.arrow_udf(MATCH)
    def find(texts: pa.Array) -> pa.Array:
        names = ("item_id", "score", "question", "answer")
        rows = ([dict(zip(names, m)) for index in shared for m in index.value.find(t.as_py(), overlap)] for t in texts)
        return pa.array(rows, _ARROW)

    return find(text)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, overlap: float = 0.6) -> DataFrame:
    """One row for each document and benchmark item in it, with the BM25 score and both overlaps."""
    found = docs.select("doc_id", items_found(F.col("text"), benchmark, overlap).alias("found"))
    return found.select("doc_id", F.explode("found").alias("m")).select("doc_id", "m.*")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, overlap: float = 0.6) -> DataFrame:
    """The documents without any benchmark item, with all their columns."""
    return docs.where(F.size(items_found(F.col("text"), benchmark, overlap)) == 0)
