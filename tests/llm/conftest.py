import random

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, or from (doc_id, text) rows."""

    def build(texts, extra=""):
        rows = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
        schema = "doc_id bigint, text string" + extra
        return spark.createDataFrame(rows, schema)

    return build


@pytest.fixture
def prose():
    """Made-up sentences from a small vocabulary, the same in every run."""
    draw = random.Random(5)
    words = ["".join(draw.choice(["ta", "ri", "mo", "sen", "lu", "ka"]) for _ in range(draw.randint(1, 4))) for _ in range(400)]
    return lambda n: " ".join(draw.choice(words) for _ in range(n)) + "."


#: Null, empty and white space, one word, other scripts, a long text without spaces, control characters.
ODD = [None, "", " \n\t ", "word", "Ünï cødé 数据 \U0001f600 text", "x" * 300_000, "a\x00b \x1f c d\x0be", "7 " * 20_000]


@pytest.fixture
def odd():
    return list(ODD)
