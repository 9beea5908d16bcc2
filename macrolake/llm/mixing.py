"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells of source, language and topic. Each source, language and topic has a factor, and
a document's chance to be taken is the product of its three, at most 1. Raking changes the factors until the
expected tokens by source, by language and by topic all have their targets; since chances are bounded in the
same loop, the sample that is drawn has them too.

A category can't give more tokens than it has. One whose target is higher gives all of them, and the others
share what is missing in proportion to their targets.

Sources may be many (web domains, say), so cells and source factors stay in Spark tables: each round is one pass
over the sources, which sets every source's factor for the present factors of languages and topics, and
gives back one sum for each pair of language and topic that occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolake.llm.text import free_name, stored, words_of

DIMENSIONS = ("source", "lang", "topic")
#: A category that gets less than its target by more than this share is reported.
SHORT = 0.01
#: Levels that one pass over the sources tries.
_LEVELS = 64


def topic_of(text: Column) -> Column:
    """A coarse topic by the form of a text; null and empty texts are "prose". Redacted addresses count as such."""
    return (
        F.when(text.contains(" | "), "table")
        .when(F.lower(text).contains("licensed under") | F.lower(text).contains("copyright"), "notice")
        .when(text.contains("@") | text.contains("<email>"), "contact")
        .otherwise("prose")
    )


@dataclass(frozen=True)
class MixPlan:
    """How to sample: `cells` has weight, probability and unmet targets of each cell; `topic` gives a text's topic.

    Documents of cells that the plan doesn't know have the chance `share`.

    `report` has, for each language and topic, the target and the expected share of tokens, and whether it has enough.
    """

    cells: DataFrame
    report: list[tuple[str, str | None, float, float, bool]]
    topic: Callable[[Column], Column]
    share: float


# ---------------------------------------------------------------------------
# Targets and factors of a few categories, as arrays


def filled(have: np.ndarray, want: np.ndarray, total: float) -> np.ndarray:
    """Amounts in proportion to `want`, none above `have`, that add up to `total` or as near to it as there is."""
    level = np.divide(have, want, out=np.full(len(have), np.inf), where=want > 0)
    order = np.argsort(level)
    full = np.concatenate([[0.0], np.cumsum(have[order])])[:-1]  # given by those that reach their bound earlier
    left = np.cumsum(want[order][::-1])[::-1]
    height = np.divide(total - full, left, out=np.full(len(have), np.inf), where=left > 0)
    below = np.flatnonzero((height <= level[order]) & (left > 0))
    top = height[below[0]] if len(below) else np.inf
    return np.where(want > 0, np.minimum(have, np.minimum(top, 1e300) * want), 0.0)


def source_factors(tokens: np.ndarray, factor: np.ndarray, starts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each source the factor with which its cells are expected to give its target.

    Cells of a source lie together from its place in `starts`; a cell gives tokens * min(1, source factor * factor).
    """
    owner = np.repeat(np.arange(len(starts)), np.diff([*starts, len(tokens)]))
    low, high = np.full(len(starts), -80.0), np.full(len(starts), 80.0)
    for _ in range(60):
        middle = (low + high) / 2
        given = np.bincount(owner, tokens * np.minimum(1, np.exp(middle)[owner] * factor), len(starts))
        more = given < target
        low, high = np.where(more, middle, low), np.where(more, high, middle)
    return np.where(target > 0, np.exp(high), 0.0)


def raked(open_: np.ndarray, closed: np.ndarray, groups: list[np.ndarray], targets: list[np.ndarray], sweeps: int = 20) -> np.ndarray:
    """Changes of the pairs' factors that bring each group's tokens to its target.

    `open_` tokens grow with a pair's factor; `closed` ones are sure to be taken and don't.
    """
    change = np.ones(len(open_))
    for _ in range(sweeps):
        for group, target in zip(groups, targets):
            now = np.bincount(group, open_ * change, len(target))
            missing = target - np.bincount(group, closed, len(target))
            step = np.divide(missing, now, out=np.ones(len(target)), where=now > 0)
            change *= np.clip(step, 0.1, 10.0)[group]
    return np.clip(change, 0.01, 100.0)


# ---------------------------------------------------------------------------
# Passes over the sources


def _cells_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First cell of each source, and pair and tokens of all cells."""
    lists = batch["cells"]
    pair, tokens = lists.flatten().flatten()
    return lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py(), pair.to_numpy(), tokens.to_numpy().astype(float)


def _sums(sources: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum over all sources of an array that `part` makes of a batch of them; tasks and Spark add it up."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(batch) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    return sources.mapInArrow(add, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toArrow()["value"].to_numpy()


def _source_level(sources: DataFrame, total: float) -> float:
    """The factor of `want` at which sources, none giving more than it has, give `total` tokens together."""
    low, high = -60.0, 60.0
    for _ in range(4):
        levels = np.linspace(low, high, _LEVELS)

        def given(batch: pa.RecordBatch) -> np.ndarray:
            have, want = (np.asarray(batch[c])[:, None] for c in ("tokens", "want"))
            return np.minimum(have, np.exp(levels)[None] * want).sum(0)

        enough = np.flatnonzero(_sums(sources, given) >= total)
        at = max(1, int(enough[0])) if len(enough) else _LEVELS - 1
        low, high = levels[at - 1], levels[at]
    return float(np.exp(high))


@dataclass(frozen=True)
class _Side:
    """The categories of one dimension with few of them: which one each pair has, their tokens and target weights."""

    kinds: list[str | None]
    group: np.ndarray
    have: np.ndarray
    want: np.ndarray

    def sums(self, of_pairs: np.ndarray) -> np.ndarray:
        return np.bincount(self.group, of_pairs, len(self.kinds))


def _side(kinds: list[str | None], tokens: np.ndarray, given: Mapping[str, float] | None, evenness: float) -> _Side:
    names = sorted(set(kinds), key=lambda k: (k is None, k or ""))
    number = {k: i for i, k in enumerate(names)}
    group = np.array([number[k] for k in kinds], int)
    have = np.bincount(group, tokens, len(names))
    want = have ** (1 - evenness) if given is None else np.array([given.get(k, 0.0) for k in names], float)
    return _Side(names, group, have, np.where(have > 0, want, 0.0))


@dataclass(frozen=True)
class _Chances:
    """Chances of the cells of sources that are all filled up to one level."""

    level: float
    share: float

    def of(self, batch: pa.RecordBatch, factor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pair, tokens and unbounded chance of each cell of some sources, for given factors of the pairs."""
        starts, pair, n = _cells_of(batch)
        tokens, want = np.asarray(batch["tokens"]), np.asarray(batch["want"])
        own = source_factors(n, factor[pair], starts, np.minimum(tokens, self.level * want))
        size = np.diff([*starts, len(n)])
        return pair, n, np.where(np.repeat(tokens > 0, size), np.repeat(own, size) * factor[pair], self.share)


@dataclass(frozen=True)
class _Raking:
    """Passes over the sources and their cells."""

    sources: DataFrame
    chances: _Chances

    def expected(self, factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens of each pair from cells that may grow, and from those that are taken whole."""
        chances = self.chances

        def part(batch: pa.RecordBatch) -> np.ndarray:
            pair, n, chance = chances.of(batch, factor)
            given, whole = n * np.minimum(1, chance), chance >= 1
            return np.concatenate([np.bincount(pair, given * kind, len(factor)) for kind in (~whole, whole)])

        open_, closed = _sums(self.sources, part).reshape(2, -1)
        return open_, closed

    def rake(self, sides: list[_Side], total: float, pairs: int, rounds: int, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
        """Factors of the pairs with which languages and topics come nearest to their targets, and what pairs then give.

        Where not all can be met together, those that have tokens to spare come first.
        """
        goals = [filled(side.have, side.want, total) for side in sides]
        factor = np.prod([(side.want > 0)[side.group] for side in sides], axis=0).astype(float)
        best, least, since = (factor, np.zeros(pairs)), (np.inf, np.inf), 0
        for _ in range(rounds if total else 0):
            open_, closed = self.expected(factor)
            spare, worst = 0.0, 0.0
            for side, goal in zip(sides, goals):
                error = np.abs(side.sums(open_ + closed) - goal) / np.where(goal > 0, goal, np.inf)
                spare = max(spare, float(error[goal < side.have].max(initial=0)))
                worst = max(worst, float(error.max(initial=0)))
            found = (max(spare, SHORT / 2), worst)
            nearer = found[0] < 0.98 * least[0] or (found[0] <= least[0] and worst < 0.98 * least[1])
            since = 0 if nearer else since + 1
            if found < least:
                best, least = (factor, open_ + closed), found
            if worst <= tolerance or since == 6:
                break
            factor = np.clip(factor * raked(open_, closed, [side.group for side in sides], goals), 0, 1e12)
        return best

    def cells(self, factor: np.ndarray) -> DataFrame:
        """Each cell by source and pair, with its weight and the chance of its documents."""
        chances = self.chances

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    pair, _, chance = chances.of(batch, factor)
                    source = batch["source"].take(pa.array(np.repeat(np.arange(len(batch)), np.diff(batch["cells"].offsets))))
                    columns = [source, pa.array(pair), pa.array(chance / chances.share), pa.array(np.minimum(1, chance))]
                    yield pa.RecordBatch.from_arrays(columns, ["source", "pair", "weight", "probability"])

        return self.sources.mapInArrow(rows, "source string, pair int, weight double, probability double")


def _same(columns: dict[str, str]) -> Column:
    """Whether columns are equal to others; nulls are equal."""
    return reduce(and_, [F.col(a).eqNullSafe(F.col(b)) for a, b in columns.items()])


def plan_mix(
    docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, evenness: float = 0.5, share: float = 0.5,
    topic: Callable[[Column], Column] = topic_of, rounds: int = 60, tolerance: float = 0.002,
) -> MixPlan:
    """Rake the corpus in `docs` (text, source, lang) and set sampling chances for `share` of its tokens.

    `targets` gives shares by dimension and category; for a dimension without them a category's target is its number
    of tokens to the power 1 - `evenness`. A null source or language is a category of its own, to which only the
    latter gives a target. Raking ends when languages and topics are within `tolerance` of what they can give,
    when it gets no nearer, or after `rounds`; sources are always exact. Documents of sources without any word have the chance
    `share`.
    """
    spark, targets = docs.sparkSession, targets or {}
    sized = docs.select(*(F.col(d).cast("string") for d in ("source", "lang")), topic(F.col("text")).alias("topic"),
                        F.size(words_of(F.col("text"))).cast("long").alias("n"))
    cells = stored(spark, sized.groupBy(*DIMENSIONS).agg(F.sum("n").alias("n")), "mix-cells")
    # one row for each language and topic that occur together
    pairs = cells.groupBy("lang", "topic").agg(F.sum("n").alias("n")).orderBy("lang", "topic").collect()
    tokens = np.array([r["n"] for r in pairs], float)
    places = spark.createDataFrame([(r["lang"], r["topic"], i) for i, r in enumerate(pairs)], "_lang string, _topic string, pair int")
    sides = {d: _side([r[d] for r in pairs], tokens, targets.get(d), evenness) for d in ("lang", "topic")}

    want = F.pow(F.sum("n").cast("double"), F.lit(1 - evenness))
    if (given := targets.get("source")) is not None:
        want = F.coalesce(F.create_map(*[F.lit(x) for kind in given.items() for x in kind])[F.col("source")].cast("double"), F.lit(0.0))
    by_source = cells.join(F.broadcast(places), _same({"lang": "_lang", "topic": "_topic"})).groupBy("source").agg(
        F.sum("n").alias("tokens"), F.collect_list(F.struct("pair", "n")).alias("cells"), want.alias("want")
    )
    sources = stored(spark, by_source, "mix-sources")
    sums = sources.agg(F.sum(F.when(F.col("want") > 0, F.col("tokens"))).alias("tokens"), F.sum("want").alias("want")).first()
    total = min(share * tokens.sum(), float(sums["tokens"] or 0), *(side.have[side.want > 0].sum() for side in sides.values()))
    raking = _Raking(sources, _Chances(_source_level(sources, total) if total else 0.0, share))
    factor, given_tokens = raking.rake([*sides.values()], total, len(pairs), rounds, tolerance)

    report = []
    for d, side in sides.items():
        shares = np.array([side.want / max(side.want.sum(), 1e-300), side.sums(given_tokens) / max(total, 1e-300)]).T.tolist()
        report += [(d, kind, wanted, got, got >= (1 - SHORT) * wanted) for kind, (wanted, got) in zip(side.kinds, shares)]
    short = {(d, kind) for d, kind, *_, met in report if not met}
    lacking = spark.createDataFrame(
        [(i, r["lang"], r["topic"], [d for d in sides if (d, r[d]) in short]) for i, r in enumerate(pairs)],
        "pair int, lang string, topic string, short array<string>",
    )
    enough = F.col("tokens") >= F.col("want") * ((1 - SHORT) * total / max(sums["want"] or 0, 1e-300))
    of_source = sources.select(F.col("source").alias("_source"), F.when(enough, F.array().cast("array<string>")).otherwise(F.array(F.lit("source"))).alias("_short"))
    planned = raking.cells(factor).join(F.broadcast(lacking), "pair").join(of_source, _same({"source": "_source"}))
    columns = [*DIMENSIONS, "weight", "probability", F.concat("_short", "short").alias("short_of_target")]
    return MixPlan(stored(spark, planned.select(columns), "mix-plan"), report, topic, share)


def with_mix(docs: DataFrame, plan: MixPlan, seed: int = 17) -> tuple[DataFrame, dict[str, str]]:
    """Adds topic, weight, sampling chance, dimensions that fall short of their target, and whether a document is taken.

    Also gives the new columns' names. The draw hashes the document's id and text, so a task that runs again takes the
    same documents.
    """
    added = ("weight", "probability", "short_of_target")
    name = {c: free_name(docs, c) for c in ("topic", *added, "taken")}
    unknown = dict(zip(added, (F.lit(1.0), F.lit(plan.share), F.array().cast("array<string>"))))
    cells = plan.cells.toDF(*(f"_mix_{c}" for c in plan.cells.columns))
    told = docs.withColumn(name["topic"], plan.topic(F.col("text")))
    cell = {"source": "_mix_source", "lang": "_mix_lang", name["topic"]: "_mix_topic"}
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    # Spark sends the cells to all tasks if they are few, and else splits large cells over several.
    out = told.join(cells, _same(cell), "left").select(
        *docs.columns, name["topic"], *(F.coalesce(f"_mix_{c}", unknown[c]).alias(name[c]) for c in added)
    )
    return out.withColumn(name["taken"], draw < F.col(name["probability"])), name


def sample_mix(docs: DataFrame, plan: MixPlan, seed: int = 17) -> DataFrame:
    """The documents taken, with all their columns."""
    out, name = with_mix(docs, plan, seed)
    return out.where(name["taken"]).select(*docs.columns)
