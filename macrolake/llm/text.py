"""Small text helpers that the operators of this package share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.session import new_work_dir

#: ASCII white space, the only characters that end a word.
SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def as_bytes(texts: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text, one at a time; null gives b"". On bytes, split() and lower() are ASCII-only."""
    for value in texts.cast(pa.large_binary()):
        yield value.as_py() or b""


def pieces(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """Cut a long text at white space into pieces of about `size` bytes, so that memory stays bounded."""
    start = 0
    while len(text) - start > size:
        end = max(text.rfind(b" ", start + 1, start + size), text.rfind(b"\n", start + 1, start + size))
        if end < 0:
            ends = [e for e in (text.find(b" ", start + size), text.find(b"\n", start + size)) if e >= 0]
            end = min(ends, default=len(text))
        yield text[start:end]
        start = end
    yield text[start:]


def window_ids(ids: np.ndarray, width: int) -> np.ndarray:
    """A number for each window of `width` ids; windows have equal numbers only if all their ids are equal."""
    if len(ids) < width:
        return np.empty(0, np.int64)
    out, have = ids.astype(np.int64), 1
    while have < width:
        step = min(have, width - have)
        left, right = out[: len(out) - step], out[step:]
        out = np.unique(left * (int(out.max()) + 1) + right, return_inverse=True)[1]
        have += step
    return out


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until the table has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write a table once to the shared work folder and read it back, so later steps don't depend on lost executors."""
    path = new_work_dir(spark, job)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
