"""Token counts of every prefix of a text, so that limits and budgets need no second encoding.

A byte-pair encoding of a prefix ends in exactly one token that goes with the last token of the shorter prefix before
it. Walking through a text once, that token and with it the exact count of every prefix follow from the counts before.
The counts are kept as steps from one character to the next, two bytes each; a text's steps are those of its words put
together, and words come again and again.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import defaultdict
from functools import lru_cache
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from macrolake.llm.text import free_name

_STEP = np.dtype("<i2")
#: Characters that are white space in Unicode.
_BLANK = r"[ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: Words with the white space before them; no token reaches from a word into the white space after it.
_WORDS = re.compile(rf"{_BLANK}*[^{_BLANK[1:]}+|{_BLANK}+")
#: Pre-tokens, but a word after several white-space characters stays with them: it may take the last one as its own.
_PIECES = regex.compile(r" ?\p{L}+| ?\p{N}+|\s{2,}\S*|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+|\s")
_SPACE, _CONTRACTION = regex.compile(r"\s*"), regex.compile("'[a-z]{2}")
#: Longer parts hardly come twice, so they are not remembered.
_LONGEST_KEPT = 100

#: How byte-level vocabularies write bytes: printable ones as they are, the others from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_ALPHABET = {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}


class PrefixCounter(dict):
    """Steps of each word seen so far, for one byte-level BPE vocabulary (the text of its tokenizer file)."""

    def __init__(self, vocabulary: str, most: int = 1_000_000):
        super().__init__()
        settings = json.loads(vocabulary)
        added, splits = settings["added_tokens"], settings["pre_tokenizer"] or {}
        plain = not settings["normalizer"] and splits.get("type") == "ByteLevel" and not splits["add_prefix_space"]
        if not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("prefix counts need a byte-level BPE that takes texts as they are")
        library = Tokenizer.from_str(vocabulary)
        self.split, self.tokenize = library.pre_tokenizer.pre_tokenize_str, library.model.tokenize
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in added) or r"(?!)")
        self.tokens = ahocorasick.Automaton()
        for token in settings["model"]["vocab"]:
            self.tokens.add_word(token, (len(token), token))
        self.tokens.make_automaton()
        self.after: defaultdict[str, dict] = defaultdict(dict)
        self.pairs, self.most, self.usual, self.unusual = 0, most, set(), set()

    def _followers(self, before: str, token: str) -> dict | None:
        """What may follow `token` after `before`, or None if the two don't stay as they are when their text is encoded."""
        self.pairs += 1
        if self.pairs % self.most == 0:
            for known in self.after.values():
                known.clear()
        found = [t.value for t in self.tokenize(before + token)]
        return self.after[token] if found == ([before, token] if before else [token]) else None

    def _piece_counts(self, piece: str) -> list[int]:
        """Tokens of each prefix of one pre-token, character by character."""
        data = piece.encode().decode("latin-1")
        # for each prefix: its last token's possible followers, as far as they are known
        last, counts = [None] * (len(data) + 1), [0] * (len(data) + 1)
        last[0], tokens = self.after[""], [""] * (len(data) + 1)
        for end, (size, token) in self.tokens.iter(data.translate(_ALPHABET)):
            end += 1
            if last[end] is None and (known := last[end - size]) is not None:
                if token not in known:
                    known[token] = self._followers(tokens[end - size], token)
                if (after := known[token]) is not None:
                    last[end], tokens[end], counts[end] = after, token, counts[end - size] + 1
        if len(data) == len(piece):
            return counts[1:]
        # a character ends where the next byte doesn't go on with it
        return [n for n, after in zip(counts[1:], data[1:] + " ") if not "\x80" <= after < "\xc0"]

    def _run_counts(self, part: str) -> list[int]:
        """Tokens of each prefix of a word and the white space before it, split as the library does it."""
        blank, counts = _SPACE.match(part).end(), []
        for _, (start, end) in self.split(part):
            own = self._piece_counts(part[start:end])
            if _CONTRACTION.match(part, start, end):  # one piece only when it is whole
                own[1] = own[0] + 1
            base = counts[-1] if counts else 0
            counts += [base + n for n in own]
        if blank < len(part):  # up to its end, white space is one piece
            counts[:blank] = self._piece_counts(part[:blank])
        return counts

    def _steps(self, counts: list[int]) -> bytes:
        return array("h", map(sub, counts, [0, *counts])).tobytes()

    def __missing__(self, part: str) -> bytes:
        pieces = _PIECES.findall(part)
        if len(part) > 1 and (_SPACE.match(part).end() > 1 or part[0] == "'" or self._splits_unusually(part)):
            steps = self._steps(self._run_counts(part))
        elif len(pieces) > 1:
            steps = b"".join([self[piece] for piece in pieces])
        else:
            steps = self._steps(self._piece_counts(part))
        if len(part) <= _LONGEST_KEPT:
            if len(self) >= self.most:
                self.clear()
            self[part] = steps
        return steps

    def _splits_unusually(self, part: str) -> bool:
        """Whether the library takes a character for another kind than the pattern here does, as with very new letters."""
        if part.isascii():
            return False
        found = set(part)
        for c in found - self.usual - self.unusual:
            same = all((len(self.split(x + c)) == 1) == (len(_PIECES.findall(x + c)) == 1) for x in "a1!")
            (self.usual if same else self.unusual).add(c)
        return not self.unusual.isdisjoint(found)

    def steps(self, text: str) -> bytes:
        """The change in the number of tokens with each character of a text."""
        out, start = [], 0
        for match in self.special.finditer(text):
            # up to its last character a special token is ordinary text
            own = b"".join(map(self.__getitem__, _WORDS.findall(text, start, match.end() - 1)))
            behind = np.frombuffer(own, _STEP)[match.start() - start :]
            out += [own, _STEP.type(1 - behind.sum()).tobytes()]
            start = match.end()
        return b"".join([*out, *map(self.__getitem__, _WORDS.findall(text, start))])


@lru_cache(maxsize=2)
def _counter(vocabulary: str) -> PrefixCounter:
    """One counter for all texts that a worker meets."""
    return PrefixCounter(vocabulary)


def prefix_steps(text: Column, vocabulary: str) -> Column:
    """The exact token count of every prefix of a text, as the binary steps that the functions below read.

    `vocabulary` is the text of a tokenizer file with a byte-level BPE. Special strings inside a text count as their
    token once they are complete. A null text counts as empty.
    """

    @F.arrow_udf(T.BinaryType())
    def steps(texts: pa.Array) -> pa.Array:
        counter = _counter(vocabulary)
        return pa.array([counter.steps(t.as_py() or "") for t in texts], pa.binary())

    return steps(text)


def with_prefix_steps(docs: DataFrame, vocabulary: str) -> tuple[DataFrame, str]:
    """Adds the steps of `text` to a table that can then be stored; also gives the new column's name."""
    name = free_name(docs, "token_steps")
    return docs.withColumn(name, prefix_steps(F.col("text"), vocabulary)), name


def _counts(steps: pa.Scalar) -> np.ndarray:
    return np.frombuffer(steps.as_py() or b"", _STEP).cumsum(dtype=np.int64)


@F.arrow_udf(T.LongType())
def tokens_before(steps: pa.Array, characters: pa.Array) -> pa.Array:
    """Tokens of the text up to a position in characters; up to its end if the position lies behind it or is null."""
    out = []
    for own, at in zip(steps, characters):
        counts, at = _counts(own), at.as_py()
        at = len(counts) if at is None else min(max(at, 0), len(counts))
        out.append(int(counts[at - 1]) if at else 0)
    return pa.array(out, pa.int64())


def within_budget(steps: Column, budget: int) -> Column:
    """The tokens of the whole text, and the length in characters and tokens of its longest prefix of at most `budget` tokens."""

    @F.arrow_udf("struct<n_tokens: bigint, fitting_chars: bigint, fitting_tokens: bigint>")
    def fit(steps: pa.Array) -> pa.Array:
        rows = []
        for own in steps:
            counts = np.append(0, _counts(own))
            # a longer prefix may have fewer tokens, so the last that fits counts
            best = len(counts) - 1 - int(np.argmax(counts[::-1] <= max(budget, 0)))
            rows.append((int(counts[-1]), best, int(counts[best])))
        names = ["n_tokens", "fitting_chars", "fitting_tokens"]
        columns = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return fit(steps)


def truncated(text: Column, steps: Column, budget: int) -> Column:
    """The longest prefix of a text that has at most `budget` tokens."""
    return F.substring(text, F.lit(1), within_budget(steps, budget)["fitting_chars"].cast("int"))
