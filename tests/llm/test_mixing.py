"""Mixing: targets of the expected sample, counted document by document."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from macrolake.llm import mixing, personal_data

SCHEMA = "doc_id bigint, text string, source string, lang string"


def by_category(spark, docs, plan, dimension):
    """Tokens there are and tokens that the sample is expected to have, by category."""
    have, expected = defaultdict(float), defaultdict(float)
    for r in mixing.with_mix(docs, plan)[0].collect():
        n = len((r.text or "").split())
        have[r[dimension]] += n
        expected[r[dimension]] += n * r.probability
    return have, expected


def test_raking_meets_all_targets(spark):
    draw = np.random.default_rng(1)
    sources, langs = dict(zip("abcd", (0.4, 0.3, 0.2, 0.1))), dict(zip("xyz", (0.5, 0.3, 0.2)))
    cells = [(s, l, int(n)) for (s, l), n in zip([(s, l) for s in sources for l in langs], draw.integers(100, 1000, 12))]
    docs = spark.createDataFrame([(i, "w " * n, s, l) for i, (s, l, n) in enumerate(cells)], SCHEMA)
    plan = mixing.plan_mix(docs, {"source": sources, "lang": langs}, share=0.1)
    for dimension, targets in (("source", sources), ("lang", langs)):
        _, expected = by_category(spark, docs, plan, dimension)
        total = sum(expected.values())
        assert {k: v / total for k, v in expected.items()} == pytest.approx(targets, rel=0.005)
    assert total == pytest.approx(0.1 * sum(n for *_, n in cells), rel=1e-3)


def test_a_thousand_sources_keep_their_own_targets(spark):
    """Made-up documents of 1,000 web domains, one of them with a third of all, in three languages."""
    draw = np.random.default_rng(2)
    domains = np.where(draw.random(9000) < 0.33, 0, draw.integers(0, 1000, 9000))
    docs = spark.createDataFrame([(i, "w " * int(draw.integers(5, 40)), f"site{d}", "xyz"[int(draw.integers(0, 3))]) for i, d in enumerate(domains)], SCHEMA)
    plan = mixing.plan_mix(docs, share=0.3)
    have, expected = by_category(spark, docs, plan, "source")
    want = {k: v**0.5 for k, v in have.items()}
    # those with room share what the others can't give
    free = [k for k in have if expected[k] < 0.999 * have[k]]
    level = {expected[k] / want[k] for k in free}
    assert len(have) > 990 and len(free) > 900 and max(level) < 1.01 * min(level)
    assert all(have[k] <= 1.01 * min(level) * want[k] for k in have if k not in free)
    have, expected = by_category(spark, docs, plan, "lang")
    level = [expected[k] / have[k] ** 0.5 for k in have]
    assert len(level) == 3 and max(level) < 1.01 * min(level)


def test_a_target_beyond_what_there_is_takes_all_and_is_reported(spark):
    rows = [(i, "w " * 10, "s", "rare" if i < 10 else "common") for i in range(100)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing.plan_mix(docs, {"lang": {"rare": 0.5, "common": 0.5}}, share=0.5)
    have, expected = by_category(spark, docs, plan, "lang")
    assert expected["rare"] == pytest.approx(have["rare"], rel=0.01) and expected["common"] == pytest.approx(400, rel=0.01)
    assert [(d, k, met) for d, k, *_, met in plan.report if d == "lang"] == [("lang", "common", True), ("lang", "rare", False)]
    short = {(r.lang, *r.short_of_target) for r in mixing.with_mix(docs, plan)[0].collect()}
    assert short == {("rare", "lang"), ("common",)}


@pytest.mark.parametrize("seed", range(5))
def test_filling_up_to_a_level(seed):
    draw = np.random.default_rng(seed)
    have, want = draw.integers(0, 100, 12).astype(float), draw.integers(0, 5, 12).astype(float)
    for total in (0.0, 0.3 * have.sum(), have[want > 0].sum(), 2 * have.sum()):
        got = mixing.filled(have, want, total)
        assert got.sum() == pytest.approx(min(total, have[want > 0].sum()))
        assert (got <= have + 1e-9).all() and not got[want == 0].any()
        level = got[(want > 0) & (got < have - 1e-9)] / want[(want > 0) & (got < have - 1e-9)]
        assert np.allclose(level, level[:1])


def test_redaction_leaves_topics_alone(documents):
    """Made-up addresses and numbers."""
    docs = documents(["mail ann@example.org or call +44 20 7946 0958", "a | b 10.0.0.1", "plain", None, "Copyright x@y.zz"])
    redacted = personal_data.redact(docs, personal_data.fit_span_model(docs))
    topics = [[r.t for r in df.orderBy("doc_id").select(mixing.topic_of(F.col("text")).alias("t")).collect()] for df in (docs, redacted)]
    assert topics[0] == topics[1] == ["contact", "table", "prose", "prose", "notice"]


def test_mix_takes_its_share_and_keeps_columns(spark, prose, odd):
    """Null ids, sources and languages, odd texts, clashing columns, sources that the plan doesn't know, no rows at all."""
    rows = [(i, prose(30), "hot" if i % 3 else None, "xy"[i % 2], i) for i in range(600)] + [(None, t, "odd", None, 0) for t in odd]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, weight int")
    taken = mixing.sample_mix(docs, mixing.plan_mix(docs.where("source IS NULL OR source = 'hot'")))
    assert taken.columns == docs.columns and 200 < taken.count() < 420
    assert mixing.with_mix(docs, mixing.plan_mix(docs))[0].where("probability IS NULL OR taken IS NULL").count() == 0
    assert mixing.sample_mix(docs.limit(0), mixing.plan_mix(docs.limit(0))).count() == 0
