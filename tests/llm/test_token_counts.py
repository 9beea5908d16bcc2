"""Prefix token counts against encoding every prefix anew."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from macrolake.llm import queries
from macrolake.llm.token_counts import PrefixCounter, tokens_before, truncated, with_prefix_steps, within_budget


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def length(vocabulary):
    library = Tokenizer.from_str(vocabulary)
    return lambda text: len(library.encode(text, add_special_tokens=False).ids)


#: Pieces of text made up for the test: words, contractions cut short, white space of all kinds, special strings, new letters.
PIECES = ["a", "the", " ", "  ", "\n", "\t", "\xa0", " ", "\x1c", "\x85", "'", "'re", "'s", "'ll", "v", "1", "23", ".", "!", "--",
          "<|endoftext|>", "<|endof", "é", "数据", "\U0001f600", "՘", "ing", "tion", "<", "|>", " '", "I"]


def test_every_prefix_has_the_count_of_its_own_encoding(vocabulary, length):
    counter, draw = PrefixCounter(vocabulary), random.Random(3)
    for _ in range(1500):
        text = "".join(draw.choice(PIECES) for _ in range(draw.randint(0, 12)))
        got = np.frombuffer(counter.steps(text), np.int16).cumsum().tolist()
        assert got == [length(text[: n + 1]) for n in range(len(text))], repr(text)


def test_forgetting_words_changes_nothing(vocabulary, length):
    counter = PrefixCounter(vocabulary, most=5)
    text = "one two, three!  four's five six " * 3
    assert np.frombuffer(counter.steps(text), np.int16).sum() == length(text)


def test_stored_counts_answer_limits(spark, documents, odd, vocabulary, length):
    texts = [*odd, "A few words, <|endoftext|> then some more of them." * 3]
    docs, steps = with_prefix_steps(documents([(i, t, "own") for i, t in enumerate(texts)], ", token_steps string"), vocabulary)
    assert steps == "token_steps_"
    rows = docs.select("doc_id", "text", tokens_before(steps, F.lit(5)).alias("start"), within_budget(F.col(steps), 7).alias("fit"),
                       truncated(F.col("text"), F.col(steps), 7).alias("cut")).collect()
    for row in rows:
        text = row.text or ""
        assert row.fit.n_tokens == length(text)
        assert row.start == length(text[:5])
        assert (row.cut or "") == text[: row.fit.fitting_chars]
        assert row.fit.fitting_tokens == length(row.cut or "") <= 7
        if row.fit.fitting_chars < len(text):
            assert length(text[: row.fit.fitting_chars + 1]) > 7


def test_totals_of_a_table_with_odd_rows(spark, data_root, length):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.token_totals(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), length(text), length(text) > 512)


def test_other_kinds_of_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        words = f.read()
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter(words)
