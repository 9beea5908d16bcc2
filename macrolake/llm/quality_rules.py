"""Quality rules as weak supervision.

Each rule votes good, votes bad or abstains. Expectation-maximisation over the
counts of all vote patterns estimates how often each rule is right, and a
document is kept by the posterior probability that it is good. No rule alone
can reject a document.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrolake.llm.boosting import sigmoid
from macrolake.llm.text import as_bytes, pieces, stored, window_ids

_SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_shout", "n_stops"]


@dataclass(frozen=True)
class Rule:
    """Votes bad where `bad` holds, else good where `good` holds, else abstains."""

    name: str
    bad: str = "false"
    good: str = "false"


RULES = (
    Rule("length", bad="n_words < 10"),
    Rule("word_length", bad="word_chars > 14 * n_words OR word_chars < 2 * n_words"),
    Rule("symbols", bad="n_symbols >= 3 AND 10 * n_symbols > n_words"),
    Rule("line_copies", bad="n_dup_lines >= 3 AND 10 * n_dup_lines > 3 * n_lines"),
    Rule("repetition", bad="100 * n_repeat_words > 20 * n_words"),
    Rule("capitals", bad="n_words >= 10 AND 10 * n_upper > 4 * word_chars"),
    Rule("shouting", bad="n_shout >= 3 AND 5 * n_shout > n_words"),
    Rule("plain_prose", good="n_stops > 0 AND 50 * n_symbols < n_words AND 50 * n_shout < n_words AND 5 * n_upper < word_chars"),
    Rule("few_repeats", good="n_words >= 40 AND n_symbols + n_shout = 0 AND n_dup_lines = 0 AND 50 * n_repeat_words < n_words"),
)


def text_counts(text: bytes, repeat_width: int = 5) -> list[int]:
    """The counts of one text, in the order of COUNTS; all 0 for a text without words."""
    number = defaultdict(count().__next__).__getitem__
    parts, chars = [], 0
    for piece in pieces(text):
        words = piece.split()
        parts.append(np.fromiter(map(number, words), np.int64, len(words)))
        chars += len(b"".join(words).decode("utf-8", "replace"))
    order = np.concatenate(parts)
    windows = window_ids(order, repeat_width)
    covered = np.zeros(len(order) + 1, np.int64)
    if len(windows):
        often = np.flatnonzero(np.bincount(windows)[windows] > 1)
        np.add.at(covered, often, 1)
        np.add.at(covered, often + repeat_width, -1)
    seen, copies, lines = set(), 0, 0
    for line in text.split(b"\n"):
        if line.strip():
            lines += 1
            copies += line in seen
            seen.add(line)
    plain = len(text) - len(text.translate(None, _SYMBOLS))
    upper = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return [
        len(order), chars, plain, copies, int((covered.cumsum() > 0).sum()), lines, upper,
        text.count(b"!") + text.count(b"?"), text.count(b"."),
    ]


@F.arrow_udf(T.ArrayType(T.LongType()))
def _counts(texts: pa.Array) -> pa.Array:
    return pa.array([text_counts(t) for t in as_bytes(texts)], pa.list_(pa.int64()))


def with_counts(docs: DataFrame, *keys: str) -> DataFrame:
    """`keys` and the counts of every whole text."""
    counted = docs.select(*keys, _counts("text").alias("counts"))
    return counted.select(*keys, *(F.col("counts")[i].alias(c) for i, c in enumerate(COUNTS)))


def votes(rules: tuple[Rule, ...] = RULES) -> Column:
    """One digit a rule: 0 bad, 1 good, 2 abstains."""
    return F.concat(*(F.when(F.expr(r.bad), "0").when(F.expr(r.good), "1").otherwise("2") for r in rules))


def rule_posteriors(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Posterior probability of "good" for each vote pattern, by expectation-maximisation.

    A rule has one accuracy: how often it is right when it votes. Abstaining says nothing, so a document without any
    vote has 0.5. The prior says that a vote is right in 85 of 100 cases and counts as much as the votes themselves; it
    decides which class is good and holds rules up that rarely vote beside others.
    """
    if not patterns:
        return {}
    names = sorted(patterns)
    weight = np.array([patterns[p] for p in names], float)
    vote = np.array([[{"0": -1, "1": 1, "2": 0}[c] for c in p] for p in names])
    accuracy = np.full(vote.shape[1], 0.85)
    for _ in range(rounds):
        good = sigmoid(vote @ np.log(accuracy / (1 - accuracy)))
        right = np.where(vote > 0, good[:, None], np.where(vote < 0, 1 - good[:, None], 0))
        cast = weight @ np.abs(vote)
        accuracy = (weight @ right + 0.85 * (cast + 1)) / (2 * cast + 1)
    return dict(zip(names, good.tolist()))


def judge_documents(spark: SparkSession, counted: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds `votes` and `quality_probability` to a table of counts.

    The patterns of n rules number at most 3**n, whatever the number of documents, so their totals fit the driver.
    """
    voted = stored(spark, counted.withColumn("votes", votes(rules)), "quality-votes")
    patterns = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}
    table = spark.createDataFrame(list(rule_posteriors(patterns).items()), "votes string, quality_probability double")
    return voted.join(F.broadcast(table), "votes", "left")
