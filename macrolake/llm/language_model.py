"""A hashed maximum-entropy language model with class-factored words.

A token's probability is that of its class, given the tokens before it, times its
share of the class. Classes come from the company that words keep. The class
softmax has hashed weights for the last token, the one before it and both
together; every round sums, over a part of the corpus, what each weight saw and
what the model expected, and moves the weights by it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.llm.hashing import mixed
from macrolake.llm.text import stored

#: Word groups by first letters, contexts that describe them, classes, and hashed rows of weights.
GROUPS, CONTEXTS, CLASSES, ROWS = 1024, 64, 16, 1 << 15
#: Words whose counts go to all tasks; the counts of others are joined. Unseen words have this count.
FREQUENT, UNSEEN = 200_000, 0.1
#: The token after the last word of a text, and before its first.
END = b""
_BLOCK = 1 << 10
#: Bytes of text that are split at once, which take some twenty times their size, and tokens whose chances are computed at once.
_TEXT, _SLICE = 1 << 21, 1 << 15


@dataclass(frozen=True)
class Tokens:
    """Tokens of several texts end to end: their distinct `words`, each token's place among those, and where texts begin."""

    words: pa.Array
    numbers: np.ndarray
    first: np.ndarray

    def codes(self) -> np.ndarray:
        """The hash of each distinct word."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.words.to_pylist()), np.uint64, len(self.words))

    def groups(self) -> np.ndarray:
        """The group of each distinct word."""
        starts = pc.binary_slice(self.words, 0, 2).dictionary_encode()
        return np.fromiter(map(group_of, starts.dictionary.to_pylist()), np.int64)[starts.indices.to_numpy()]


def tokens_of(texts: pa.Array) -> Iterator[Tokens]:
    """The tokens of all texts in order, some megabytes of whole texts at a time. A null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), pa.scalar("", pa.large_string()))
    part = np.cumsum(pc.binary_length(texts).to_numpy()) // _TEXT
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(texts)]):
        plain = pc.ascii_trim_whitespace(pc.ascii_lower(texts.slice(start, end - start)))
        # splitting gives an empty word after the last space, which is the end token
        spaced = pc.binary_join_element_wise(plain, *(pa.scalar(x, plain.type) for x in (" ", "")))
        lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(plain, ""), plain, spaced))
        encoded = lists.values.dictionary_encode()
        yield Tokens(encoded.dictionary.cast(pa.large_binary()), encoded.indices.to_numpy(), lists.offsets.to_numpy()[:-1].astype(np.int64))


def group_of(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word[:2]) % GROUPS


def count_tokens(docs: DataFrame) -> DataFrame:
    """Counts over whole texts: (`word`, `cell` = its group, `n`), and without a word (`cell` = group and context, `n`)."""
    schema = pa.schema([("word", pa.binary()), ("cell", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, cells = [], 0, np.zeros(GROUPS * CONTEXTS, np.int64)

        def summed() -> pa.Table:
            return pa.concat_tables(held).group_by(["word", "cell"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["word", "cell", "n"])

        for batch in batches:
            for tokens in tokens_of(batch["text"]):
                own = tokens.groups()
                group = own[tokens.numbers]
                cell = group[1:] * CONTEXTS + group[:-1] % CONTEXTS
                cells += np.bincount(np.delete(cell, tokens.first[1:] - 1), minlength=len(cells))
                held.append(pa.table({"word": tokens.words, "cell": own, "n": np.bincount(tokens.numbers, minlength=len(own))}))
                size += len(own)
                if size > 2_000_000:
                    held = [summed()]
                    size = len(held[0])
                    if size > 1_000_000:
                        yield from held[0].cast(schema).to_batches(50_000)
                        held, size = [], 0
        if held:
            yield from summed().cast(schema).to_batches(50_000)
        cell = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(cell), pa.binary()), pa.array(cell), pa.array(cells[cell])], schema=schema)

    counted = docs.select("text").mapInArrow(count, "word binary, cell bigint, n bigint")
    return counted.groupBy("word", "cell").agg(F.sum("n").alias("n"))


def word_classes(together: np.ndarray, classes: int = CLASSES, rounds: int = 40) -> np.ndarray:
    """A class for each group of words, by k-means over the contexts they follow, weighted by how frequent they are."""
    weight = together.sum(1).astype(float)
    share = together / np.maximum(weight, 1)[:, None]
    usual = together.sum(0) / max(1, together.sum())
    points = np.sqrt(share) - np.sqrt(usual)
    centres = np.zeros((classes, points.shape[1]))
    away = (points**2).sum(1)
    for k in range(classes):  # each next centre is where most weight is farthest from the others
        centres[k] = points[(away * weight).argmax()]
        away = np.minimum(away, ((points - centres[k]) ** 2).sum(1))
    for _ in range(rounds):
        chosen = (-2 * points @ centres.T + (centres**2).sum(1)).argmin(1)
        for k in range(classes):
            if weight[chosen == k].sum() > 0:
                centres[k] = np.average(points[chosen == k], 0, weight[chosen == k])
    return chosen


@dataclass(frozen=True)
class LanguageModel:
    """`total`: training tokens; `distinct`: words among them; `log_norm`: logarithm of each class's smoothed size.

    `often` are the most frequent words and `log_counts` the logarithms of their counts. As arrays they take a task a tenth
    of the memory of a dictionary.
    """

    total: int
    distinct: int
    often: pa.Array
    log_counts: np.ndarray
    classes: np.ndarray
    log_norm: np.ndarray
    bias: np.ndarray
    weights: np.ndarray

    def log_counts_of(self, words: pa.Array) -> np.ndarray:
        """The logarithm of each word's count, not a number for words that aren't among the most frequent."""
        found = pc.fill_null(pc.index_in(words, value_set=self.often), len(self.often)).to_numpy()
        return np.append(self.log_counts, np.nan)[found]

    def features(self, code: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Rows of weights for each token of texts laid end to end; `first` marks where texts begin."""
        end = np.uint64(xxhash.xxh3_64_intdigest(END))
        one = np.concatenate([[end], code[:-1]])
        one[first] = end
        two = np.concatenate([[end], one[:-1]])
        two[first] = end
        both = mixed(one * np.uint64(3) + mixed(two))
        return np.stack([mixed(one + np.uint64(1)), mixed(two + np.uint64(2)), both]) % np.uint64(ROWS)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """What speaks for each class, a row for each class and a column for each token; the greatest of a token is 0."""
        margin = self.weights.take(rows[0], 0)
        margin += self.weights.take(rows[1], 0)
        margin += self.weights.take(rows[2], 0)
        margin = np.ascontiguousarray(margin.T)  # numpy is slow at rows as short as the classes
        margin += self.bias[:, None]
        margin -= margin.max(0)
        return margin

    def class_chances(self, rows: np.ndarray) -> np.ndarray:
        chance = np.exp(self.margins(rows))
        chance /= chance.sum(0)
        return chance.T


def _sums(rows: DataFrame, *keys: str) -> DataFrame:
    def add(part: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x, np.float32) for x in part["values"].to_pylist()], 0, np.float64)
        row = {k: part[k][0].as_py() for k in ("block", "some")} | {"values": total.astype(np.float32).tobytes()}
        return pa.Table.from_pylist([row], part.schema)

    return rows.groupBy(*keys).applyInArrow(add, rows.schema)


def _updated(docs: DataFrame, model: LanguageModel, prior: float = 4.0) -> LanguageModel:
    """One round: sum what each weight saw and what was expected over `docs`, and move all weights by their ratio."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def gradient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        seen, expected = np.zeros(ROWS * CLASSES), np.zeros((CLASSES, ROWS))
        for batch in batches:
            for tokens in tokens_of(batch["text"]):
                rows = model.features(tokens.codes()[tokens.numbers], tokens.first).astype(np.int64)
                own = model.classes[tokens.groups()][tokens.numbers]
                for row in rows:
                    seen += np.bincount(row * CLASSES + own, minlength=ROWS * CLASSES)
                for k in range(0, len(own), _SLICE):
                    part = np.ascontiguousarray(rows[:, k : k + _SLICE])
                    # class by class, so that the sums being added to stay in the processor's cache
                    for sums, chance in zip(expected, model.class_chances(part).T):
                        sums += np.bincount(part.ravel(), np.tile(chance, len(part)), ROWS)
        sums = np.stack([seen, expected.T.ravel()])
        seen = sums.reshape(2, ROWS // _BLOCK, -1).astype(np.float32).transpose(1, 0, 2)
        for block, values in enumerate(seen):
            yield pa.RecordBatch.from_pydict({"block": [block], "some": [TaskContext.get().partitionId() % 64], "values": [values.tobytes()]})

    parts = docs.select("text").mapInArrow(gradient, "block bigint, some bigint, values binary")
    rows = sorted(_sums(_sums(parts, "block", "some"), "block").collect(), key=lambda r: r["block"])
    if not rows:
        return model
    seen, expected = np.stack([np.frombuffer(r["values"], np.float32).reshape(2, -1, CLASSES) for r in rows], 1).reshape(2, ROWS, CLASSES)
    usual = np.exp(model.bias - model.bias.max())
    pull = prior * usual / usual.sum()
    # each token has three weights, so each takes its part of the way
    step = np.log((seen + pull) / (expected + pull)) / 2
    return LanguageModel(**(model.__dict__ | {"weights": (model.weights + step).astype(np.float32)}))


def fit_language_model(spark: SparkSession, docs: DataFrame, rounds: int = 3) -> tuple[LanguageModel, DataFrame]:
    """Learn from all texts of `docs`; each round takes its own part of them. Also gives the table of all word counts."""
    counts = stored(spark, count_tokens(docs), "token-counts")
    words = counts.where("word IS NOT NULL").select("word", "cell", "n")
    together = np.zeros(GROUPS * CONTEXTS)
    for r in counts.where("word IS NULL").select("cell", "n").collect():  # at most GROUPS * CONTEXTS
        together[r["cell"]] = r["n"]
    classes = word_classes(together.reshape(GROUPS, CONTEXTS))
    tokens, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in words.groupBy("cell").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():  # at most GROUPS
        tokens[classes[r["cell"]]] += r["n"]
        kinds[classes[r["cell"]]] += r["kinds"]
    often = words.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "n").toArrow()
    logs = np.log10(often["n"].to_numpy() + UNSEEN)
    size = tokens + UNSEEN * (kinds + 1)  # one unseen word in each class
    model = LanguageModel(
        int(tokens.sum()), int(kinds.sum()), often["word"].combine_chunks().cast(pa.large_binary()), logs, classes, np.log10(size),
        np.log(size / size.sum()).astype(np.float32), np.zeros((ROWS, CLASSES), np.float32),
    )
    for k in range(rounds):
        model = _updated(docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == k), model)
    return model, words.select("word", "n")


_SCORED = "struct<n_tokens: bigint, known: bigint, log_counts: double, context: double, rare: array<binary>>"


def _scored(text: Column, spark: SparkSession, model: LanguageModel) -> Column:
    """What a task can tell of a text's score, and the words whose counts it doesn't have."""
    shared = spark.sparkContext.broadcast(model)
    kinds = [("n_tokens", pa.int64()), ("known", pa.int64()), ("log_counts", pa.float64()), ("context", pa.float64()), ("rare", pa.list_(pa.binary()))]

    @F.arrow_udf(_SCORED)
    def score(texts: pa.Array) -> pa.Array:
        model, parts = shared.value, []
        for tokens in tokens_of(texts):
            numbers, first = tokens.numbers, tokens.first
            feature = model.features(tokens.codes()[numbers], first).astype(np.int64)
            own = model.classes[tokens.groups()][numbers]
            told = np.empty(len(own))
            for k in range(0, len(own), _SLICE):
                margin, c = model.margins(feature[:, k : k + _SLICE]), own[k : k + _SLICE]
                chance = np.exp(margin[c, np.arange(len(c))]) / np.exp(margin, out=margin).sum(0)
                told[k : k + _SLICE] = np.log10(chance + 1e-30) - model.log_norm[c]
            log = model.log_counts_of(tokens.words)[numbers]
            rare = np.isnan(log)
            n_tokens, n_rare = np.diff(first, append=len(own)), np.add.reduceat(rare, first, dtype=np.int64)
            words = tokens.words.take(pa.array(numbers[rare])).cast(pa.binary())
            columns = [n_tokens, n_tokens - n_rare, np.add.reduceat(np.where(rare, 0, log), first), np.add.reduceat(told, first)]
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *n_rare]), pa.int32()), words)
            parts.append(pa.StructArray.from_arrays([*map(pa.array, columns), lists], fields=[pa.field(*k) for k in kinds]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(kinds))

    return score(text)


def language_scores(spark: SparkSession, docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """Adds to the columns of `docs` except `text`: `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

    Both scores are log10 probabilities of the whole text with its end; `base_score` is that of single words. Null and empty texts
    have just the end token.
    """
    keep = [c for c in docs.columns if c != "text"]
    told = docs.select(*keep, _scored(F.col("text"), spark, model).alias("s"), F.monotonically_increasing_id().alias("row"))
    told = stored(spark, told, "language-scores")
    rare = told.select("row", F.explode("s.rare").alias("word")).join(counts, "word", "left")
    log = F.log10(F.coalesce("n", F.lit(0)) + F.lit(UNSEEN))
    rare = rare.groupBy("row").agg(F.sum(log).alias("rare_log"), F.count("n").alias("rare_known"))
    base = float(np.log10(model.total + UNSEEN * (model.distinct + 1)))
    logs = F.col("s.log_counts") + F.coalesce("rare_log", F.lit(0.0))
    return told.join(rare, "row", "left").select(
        *keep, "s.n_tokens", (F.col("s.known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("bigint").alias("train_tokens"), (logs - F.col("s.n_tokens") * base).alias("base_score"),
        (logs + F.col("s.context")).alias("score"),
    )
