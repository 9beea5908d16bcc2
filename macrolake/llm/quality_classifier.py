"""Document quality: boosted trees over document statistics.

The trees learn from a bounded sample of labelled documents and score every
whole text. Only the text itself is an input of a score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrolake.llm.boosting import Forest, fit_forest
from macrolake.llm.hashing import WordHashes, window_hashes
from macrolake.llm.text import as_bytes, pieces

_BYTES = np.arange(256)
#: Groups of bytes whose share of the text is a statistic.
BYTE_GROUPS = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "lower": (_BYTES >= 97) & (_BYTES <= 122),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "space": (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)),
    "line_end": _BYTES == 10,
    "full_stop": _BYTES == ord("."),
    "comma": _BYTES == ord(","),
    "shout": (_BYTES == ord("!")) | (_BYTES == ord("?")),
    "symbol": np.isin(_BYTES, [ord(c) for c in "#*$%&|<>{}[]=_~^\\/@"]),
    "other_script": _BYTES >= 128,
}
STATISTICS = [*BYTE_GROUPS, "log_words", "word_bytes", "new_words", "repeated_triples", "repeated_lines", "line_words"]


def _copies(hashes: np.ndarray) -> int:
    """How many of some hashes repeat another one."""
    return len(hashes) - len(np.unique(hashes))


def document_statistics(text: bytes, words: WordHashes | None = None) -> list[float]:
    """The statistics of one text, in the order of STATISTICS; all are 0 for an empty text.

    A long text is split piece by piece, but words, triples and lines are compared over all of it, by their hashes.
    """
    words, counts, parts = words or WordHashes(), np.zeros(256), []
    for piece in pieces(text):
        counts += np.bincount(np.frombuffer(piece, np.uint8), minlength=256)
        parts.append(words.of(piece.split()))
    found = np.concatenate(parts)
    triples = window_hashes(found, 3)
    lines = np.array([hash(x) for x in text.split(b"\n") if x], np.int64)
    size = max(1.0, counts.sum())
    shares = [float(counts[group].sum()) / size for group in BYTE_GROUPS.values()]
    letters = size - float(counts[BYTE_GROUPS["space"]].sum())
    n_words, some, n_lines = len(found), max(1, len(found)), max(1, len(lines))
    return [
        *shares, float(np.log1p(n_words)), letters / some if n_words else 0.0, (n_words - _copies(found)) / some,
        _copies(triples) / max(1, len(triples)), _copies(lines) / n_lines, n_words / n_lines,
    ]


def _all_statistics(texts: pa.Array) -> list[list[float]]:
    words = WordHashes()
    return [document_statistics(t, words) for t in as_bytes(texts)]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _statistics(texts: pa.Array) -> pa.Array:
    return pa.array(_all_statistics(texts), pa.list_(pa.float64()))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Forest:
    """Learn `labels.quality` from at most `max_rows` labelled documents, chosen by a hash of their id.

    Rows without an id or label are left out; of several labels of one document the more frequent counts, and of several
    texts under one id any one. Without labelled documents every score is 0.5.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.avg("quality") >= 0.5).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # the sample has at most max_rows narrow rows, so it may be sent to all tasks
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    rows = sample.select("label", _statistics("text").alias("x")).toArrow()
    y = rows["label"].to_numpy()
    x = np.array(rows["x"].to_pylist(), float).reshape(len(y), len(STATISTICS))
    order = np.lexsort((*x.T, y))  # the same model whatever order the rows arrive in
    return fit_forest(x[order], y[order])


def quality_score(text: Column, model: Forest) -> Column:
    """Probability that a document is good; empty and null texts get the score of an empty text."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        x = np.array(_all_statistics(texts), float).reshape(len(texts), len(STATISTICS))
        return pa.array(model.probability(x), pa.float64())

    return score(text)


def keep_good_documents(docs: DataFrame, model: Forest, least: float = 0.5) -> DataFrame:
    """The documents that score at least `least`, with all their columns."""
    return docs.where(quality_score(F.col("text"), model) >= least)
