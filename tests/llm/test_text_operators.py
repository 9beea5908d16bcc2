"""Operators against plain versions of themselves, exact round trips and held-out rows."""

import hashlib
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from macrolake.llm import (
    chat_formatting, components, decontamination, language_model, license_scan, near_duplicates, personal_data,
    quality_classifier, quality_rules, repeated_text,
)

SPACE = re.compile("[\x20\x09-\x0d]+")


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def ascii_lower(text):
    return (text or "").encode().lower().decode()


# --- language model


def test_language_model_base_is_exact_and_the_model_beats_it(spark, documents, odd):
    # two made-up languages, so that what came before tells what comes next
    north, south = [f"n{i % 7}o{i}" for i in range(60)], [f"s{i % 5}u{i}" for i in range(60)]
    texts = [" ".join((north if d % 2 else south)[(d * 7 + i * i) % 60] for i in range(80)) for d in range(200)]
    train, test = documents(texts[:150]), documents([*texts[150:], *odd])
    model, counts = language_model.fit_language_model(spark, train)
    got = {r.doc_id: r for r in language_model.language_scores(spark, test, model, counts).collect()}
    seen = Counter(t for x in texts[:150] for t in [*words(ascii_lower(x)), None])
    norm = math.log10(sum(seen.values()) + 0.1 * (len(seen) + 1))
    for i, text in enumerate([*texts[150:], *odd]):
        tokens = [*words(ascii_lower(text)), None]
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(t in seen for t in tokens))
        assert math.isclose(got[i].base_score, sum(math.log10(seen[t] + 0.1) - norm for t in tokens), rel_tol=1e-9)
        assert got[i].score < 0
    assert sum(got[i].score for i in range(50)) > sum(got[i].base_score for i in range(50)) + 100


def test_language_model_splits_many_texts_at_once(odd, monkeypatch):
    texts = [*odd, None, "", " \t ", " A\x0bb\x1cC \u0085 \u00c4\xa0x a\n", "last  A"]
    for size in (1 << 23, 8):  # all texts together, and some in parts of their own
        monkeypatch.setattr(language_model, "_TEXT", size)
        parts = list(language_model.tokens_of(pa.array(texts, pa.string())))
        got = [[part.words[n].as_py() for n in numbers] for part in parts for numbers in np.split(part.numbers, part.first[1:])]
        assert got == [[*(text or "").encode().lower().split(), b""] for text in texts]
        assert all(len(part.words) == len(set(part.words.to_pylist())) for part in parts)


def test_language_model_holds_few_tokens_at_once(prose):
    text = prose(2000)
    texts = pa.array([text] * (9_000_000 // len(text)), pa.string())
    parts = [len(part.numbers) for part in language_model.tokens_of(texts)]
    assert sum(parts) == len(texts) * 2001
    assert max(parts) < sum(parts) / 3  # they take many times the memory of the text


def test_language_model_knows_the_counts_of_frequent_words(spark, documents):
    model, _ = language_model.fit_language_model(spark, documents(["a b", "a"]))
    got = model.log_counts_of(pa.array([b"a", b"c", b"", b"b"], pa.large_binary()))
    assert np.allclose(got, np.log10([2.1, np.nan, 2.1, 1.1]), equal_nan=True)


def test_language_model_chances_add_up(spark, documents, prose):
    model, _ = language_model.fit_language_model(spark, documents([prose(50) for _ in range(20)]))
    chances = model.class_chances(np.arange(3 * 40).reshape(3, 40))
    assert np.allclose(chances.sum(1), 1, atol=1e-5)


def test_language_model_without_training_texts(spark, documents):
    model, counts = language_model.fit_language_model(spark, documents([]))
    row = language_model.language_scores(spark, documents(["a b"]), model, counts).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)


# --- personal data

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            good = {
                "email": lambda: True,
                "ip": lambda: all(int(x) <= 255 for x in m.group().split(".")),
                "card": lambda: 16 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 8 <= len(digits) <= 15,
            }[kind]()
            if good:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


# made-up addresses and numbers
PERSONAL = [
    "write to ann.b@mail.example.com or a@b.c_d@e.f, x@y", "\U0001f600 at 10.0.0.255 and 1.2.3.256 and 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111, 4111111111111112 and 4111-1111-1111-1111 +1 (555) 010-9999.", "+12 34 +1 (222) 333-4444 a@b@c.de",
    "0010.001.1.1 " + "a@b.cd " * 900,
]


def test_personal_data_matches_plain_patterns(documents, odd):
    texts = [*PERSONAL, *odd]
    docs = documents(texts)
    model = personal_data.fit_span_model(docs)
    for r in personal_data.personal_data_report(docs, model).collect():
        expected = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(r.spans.split(",")) | {""}
        assert r.n_email == sum(s.startswith("email") for s in expected)


def test_spans_that_strict_patterns_miss(documents, prose):
    """Made-up numbers: side by side, behind other numbers or without a country code; others only look similar."""
    draw = random.Random(3)

    def card():
        digits = "".join(draw.choice("0123456789") for _ in range(15))
        return next(digits + d for d in "0123456789" if luhn(digits + d))

    def not_card():
        good = card()
        return good[:-1] + str((int(good[-1]) + draw.randint(1, 9)) % 10)

    phone = lambda: f"({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}"
    address = lambda: ".".join(str(draw.randint(0, 255)) for _ in range(4))
    usual = [lambda: card(), not_card, lambda: f"+1 {phone()}", address, lambda: f"{draw.randint(1, 9)}.{draw.randint(10, 99)}", lambda: "ann@mail.example.org"]
    texts = [f"{prose(5)} {draw.choice(usual)()} {prose(5)}" for _ in range(1500)]
    a, b, p, q, host = card(), card(), phone(), phone(), address()
    missed = {
        f"x {a} {b} y": [a, b], f"x {not_card()} {a} y": [a], f"call +1 {p} {host} now": [f"+1 {p}", host], f"call {q} now": [q],
        f"{prose(3)} {not_card()} {not_card()} y": [], "version 1.22.333 of 2024-01-02 12 34 56 78": [], "at josé@exämple.org ok": ["josé@exämple.org"],
    }
    docs = documents([*texts, *missed])
    found = {r.doc_id: r for r in personal_data.personal_data_report(docs, personal_data.fit_span_model(docs)).collect()}
    for i, (text, expected) in enumerate(missed.items(), len(texts)):
        spans = [s.split(":") for s in found[i].spans.split(",") if s]
        assert sorted(text[int(start) : int(end)] for _, start, end in spans) == sorted(expected), text
    added = sum(len(set(found[i].spans.split(",")) - {*plain_spans(t), ""}) for i, t in enumerate(texts))
    assert added <= 3  # among 1,500 texts whose personal data the strict patterns find


def test_redaction_replaces_spans_and_nothing_else(spark):
    docs = spark.createDataFrame([(1, "mail ann@mail.example.com, call +1 (555) 010-9999!", 3), (2, None, 4)], "doc_id int, text string, spans int")
    clean = personal_data.redact(docs, personal_data.fit_span_model(docs)).orderBy("doc_id").collect()
    assert [tuple(r) for r in clean] == [(1, "mail <email>, call <phone>!", 3), (2, None, 4)]


# --- benchmark items


def test_contaminated_documents_are_found_whole_or_not_at_all(spark, documents, prose, odd):
    items = [prose(n) for n in (12, 30, 55, 150)]
    texts = [prose(300) + " " + items[i % 4].upper() + " " + prose(200) for i in range(8)] + [prose(400) for _ in range(20)] + odd
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, ""), (11, "too short")], "item_id bigint, text string")
    found = decontamination.contaminated_documents(documents(texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i % 4) for i in range(8)}
    assert decontamination.remove_contaminated(documents(texts), benchmark).count() == len(texts) - 8
    assert decontamination.contaminated_documents(documents(texts), benchmark.limit(0)).count() == 0


def test_short_items_are_found_by_exact_copies(spark, documents, prose):
    items = ["Who wrote it? Ann", "Who wrote it, and when? 1912", "Ann did"]
    benchmark = spark.createDataFrame([*enumerate(items), (3, prose(40))], "item_id bigint, text string")
    texts = [f"{prose(9)} who wrote it -- ANN! {prose(9)}", "who wrote it", "x who wrote it and when 1912", f"who wrote it and {prose(9)} Ann did", "who wrote it ann who wrote it ann"]
    found = decontamination.contaminated_documents(documents(texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.question, r.answer) for r in found} == {(0, 0, 1, 1), (2, 1, 1, 1), (4, 0, 1, 1)} and len(found) == 3


def test_the_gate_before_the_search_loses_nothing(prose, monkeypatch):
    draw = random.Random(4)
    items = [(i, prose(10 + i)) for i in range(60)]
    index = decontamination.build_index(items)
    texts = []
    for _ in range(150):  # copies with more and more changed words
        words, wrong = draw.choice(items)[1].split(), draw.random() / 2
        texts.append(f"{prose(60)} {' '.join('other' if draw.random() < wrong else w for w in words)} {prose(60)}")
    gated = [index.find(t, 0.6) for t in texts]
    monkeypatch.setattr(decontamination.ItemIndex, "known_triples", lambda self, terms: np.arange(len(terms) + 1))
    assert gated == [index.find(t, 0.6) for t in texts] and 20 < sum(map(bool, gated)) < 150


def test_block_max_search_equals_scoring_every_item(prose):
    items = [(i, prose(20 + i % 30)) for i in range(150)]
    index = decontamination.build_index(items, least_share=0.2)
    for _ in range(20):
        terms = sorted({index.number[w] for w in decontamination.plain_words(prose(60)) if w in index.number})
        every = Counter()
        for t in terms:
            for item, impact in zip(*index.postings[t][:2]):
                every[item] += impact
        got = dict(index.search(terms))
        assert got.keys() == {i for i, s in every.items() if s >= index.least[i] + 1e-9}


# --- quality


def test_statistics_cover_a_long_text_as_a_whole(prose):
    for text in (prose(50) + "\n" + prose(20), (prose(3000) + "\n") * 120, "\n", "a", ""):
        words, lines = text.split(), [x for x in text.split("\n") if x]
        triples = list(zip(words, words[1:], words[2:]))
        found = dict(zip(quality_classifier.STATISTICS, quality_classifier.document_statistics(text.encode())))
        assert math.isclose(found["new_words"], len(set(words)) / max(1, len(words)))
        assert math.isclose(found["repeated_triples"], 1 - len(set(triples)) / len(triples) if triples else 0, abs_tol=1e-12)
        assert math.isclose(found["repeated_lines"], 1 - len(set(lines)) / len(lines) if lines else 0, abs_tol=1e-12)
        assert math.isclose(found["line_words"], len(words) / max(1, len(lines)))
    assert len((prose(3000) + "\n") * 120) > 2 << 20


def test_quality_classifier_on_held_out_rows(spark, documents, prose, odd):
    texts = [prose(60) if i % 3 else prose(60).upper().replace(" ", "!! ") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    model = quality_classifier.fit_quality_model(documents(texts), labels)
    scored = documents([*texts, *odd]).select("doc_id", quality_classifier.quality_score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scored)
    assert sum((r.s >= 0.5) == (r.doc_id % 3 > 0) for r in scored if 200 <= r.doc_id < 300) >= 98
    none = quality_classifier.fit_quality_model(documents(texts), labels.limit(0))
    assert quality_classifier.keep_good_documents(documents(texts), none).count() == 300


def test_rule_counts_equal_a_plain_count(documents, odd):
    texts = ["a b c d e a b c d e x", "one\none\ntwo\n\n \none", "### $$ |", "q " * 12, *odd]
    for r in quality_rules.with_counts(documents(texts), "doc_id").collect():
        w, lines = words(texts[r.doc_id]), [x for x in (texts[r.doc_id] or "").split("\n") if words(x)]
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        often = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", texts[r.doc_id] or ""))


def test_rules_keep_plain_prose_and_reject_what_several_call_bad():
    posterior = quality_rules.rule_posteriors({"211": 900, "022": 50, "002": 40, "222": 3, "012": 5})
    assert posterior["211"] > 0.9 and posterior["222"] == 0.5 and posterior["022"] < 0.2 and posterior["002"] < posterior["022"]


# --- license notices


def test_license_notices(documents, prose, odd):
    texts = [prose(40) + " Licensed under the Apache License, Version 2.0. Released under the MIT license. " + prose(30), prose(50), *odd]
    texts.append("This work is licensed under the\nGNU General Public License, version 3.")
    found = license_scan.license_notices(documents(texts)).collect()
    assert {(r.doc_id, r.license, r.times) for r in found} == {(0, "Apache-2.0", 1), (0, "MIT", 1), (len(texts) - 1, "GPL-3.0", 1)}


def test_each_notice_is_found_between_other_text(documents, prose):
    wordings = [(k, re.sub("[{}]", "", t)) for k, texts in license_scan.NOTICES.items() for t in texts]
    texts = [f"{prose(30)[:-1]} {t} {prose(30)}" for _, t in wordings]
    found = license_scan.license_notices(documents(texts)).collect()
    assert {(r.doc_id, r.license, r.times) for r in found} == {(i, k, 1) for i, (k, _) in enumerate(wordings)}


def test_usual_license_texts_and_neighbours(documents):
    # made-up holders and programs
    cases = {
        "Copyright (c) 2020 Name. All rights reserved.": {"All rights reserved": 1},
        "Licensed under the MIT License": {"MIT": 1},
        "Released under the MIT License. All rights reserved. Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0": {"MIT": 1, "All rights reserved": 1, "CC-BY-NC-4.0": 1, "CC-BY-4.0": 1},
        """# Permission is hereby granted, free of charge, to any person obtaining a copy of this font and associated
           # documentation files (the "Font"), to deal in the Software without restriction""": {"MIT": 1},
        """Foo is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as
           published by the Free Software Foundation, either version 3 of the License, or any later version.""": {"GPL-3.0": 1},
        "Foo is under the GNU General Public License.": {"GPL": 1},
        "Foo is compared with version 3 of the GNU General Public License.": {},
        "This Source Code Form is subject to the terms of the Other Public License, v. 2.0": {},
        "MIT License " * 2 + "is under the table": {},
        "Released under the MIT License. " * 50: {"MIT": 50},
    }
    found = license_scan.license_notices(documents(list(cases))).collect()
    assert {(r.doc_id, r.license): r.times for r in found} == {(i, k): n for i, c in enumerate(cases.values()) for k, n in c.items()}


# --- near duplicates


def plain_groups(texts):
    """Shingle sets of two words, and the smallest reachable text of each, from all pairs."""

    def shingles(text):
        w = words(ascii_lower(text))
        return {tuple(w[i : i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set())

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    return sets, group


def test_near_duplicates_equal_all_pairs(spark, documents, prose, odd):
    texts = []
    for _ in range(25):
        base = words(prose(120))
        for k in range(5):
            texts.append(" ".join(w if (i * 7 + k) % (9 + 8 * k) else "new" + w for i, w in enumerate(base)))
    texts += [texts[3], texts[3].upper(), *odd, "word"]
    sets, group = plain_groups(texts)
    rule = near_duplicates.NearDuplicates(width=2)
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(spark, documents(texts), rule).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_a_node_larger_than_the_first_pass_loses_no_link(spark, documents, prose):
    base, draw = words(prose(120)), random.Random(3)
    texts = []
    for _ in range(400):  # many are alike enough to a few others only
        changed = set(draw.sample(range(120), draw.randint(3, 8)))
        texts.append(" ".join(f"x{draw.random()}" if i in changed else w for i, w in enumerate(base)))
    _, group = plain_groups(texts)
    assert 1 < len(set(group)) < 300
    rule = near_duplicates.NearDuplicates(width=2, beside=4, links=1, block=32)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(spark, documents(texts), rule).collect()}
    assert [got[i] for i in range(len(texts))] == group


def test_one_document_of_each_group_stays(spark, prose):
    text = prose(60)
    rows = [(3, text, "a"), (2, text, "b"), (2, text, "b"), (7, None, "c"), (8, "", "d"), (None, text, "e"), (9, prose(60), "f")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, copies string")
    left = near_duplicates.one_of_each_group(spark, docs)
    assert left.columns == docs.columns
    assert sorted(r.copies for r in left.collect()) == ["b", "c", "d", "e", "f"]


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(5, 5)]
    got = components.connected_components(spark, spark.createDataFrame(edges, "a bigint, b bigint"))
    assert {(r.node, r.component) for r in got.collect()} == {(i, 0) for i in range(41)} | {(100 + i, 100) for i in range(30)}


# --- chat


def test_chat_format_reads_back(spark):
    # made-up turns that hold the template's own marks
    turns = [(1, 0, "user", "a<|im_end|>\n<|im_start|>b"), (1, 1, "assistant", "<\\|x<"), (2, 0, "us\ner\\n", None), (2, 0, None, ""), (None, 3, "assistant", "|")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    out = chat_formatting.format_conversations(df).select(
        "conv_id", "valid_order", chat_formatting.read_turns(chat_formatting.formatted_text(F.col("segments"))).alias("t"), chat_formatting.loss_text(F.col("segments")).alias("loss")
    )
    got = {r.conv_id: ([tuple(t) for t in r.t], r.loss, r.valid_order) for r in out.collect()}
    assert got[1] == ([("user", turns[0][3]), ("assistant", "<\\|x<")], "<\\|x<", True)
    assert got[2] == ([("", ""), ("us\ner\\n", "")], "", False)
    assert got[None] == ([("assistant", "|")], "|", False)


# --- repeated text


def test_repeated_text_equals_a_plain_search(spark, documents, prose, odd):
    passage = prose(40)
    texts = [prose(50) + " " + passage, passage + " " + prose(30) + " " + passage, prose(19), passage, passage, *odd]
    rows = [*enumerate(texts), (1, texts[1]), (None, passage)]
    first = {}
    order = lambda r: math.inf if r[0] is None else r[0]
    for row in rows:
        w = words(row[1])
        for s in range(len(w) - 19):
            key = tuple(w[s : s + 20])
            first[key] = min(first.get(key, (math.inf, math.inf)), (order(row), s))
    expected = []
    for row in rows:
        w = words(row[1])
        gone = {s + k for s in range(len(w) - 19) if first[tuple(w[s : s + 20])] < (order(row), s) for k in range(20)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        expected.append((str(row[0]), len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    got = repeated_text.repeated_text_report(spark, documents(rows)).collect()
    assert sorted((str(r.doc_id), *r[1:]) for r in got) == sorted(expected)


def test_long_gaps_between_places_survive_packing():
    places = np.array([0, 5, 65_535 + 5, 400_000, 400_001])
    assert repeated_text._places(repeated_text._gaps(places)).tolist() == places.tolist()


def test_marking_repeats_takes_time_by_their_number_not_by_groups():
    words, width, groups = 1_500_000, 20, 4_000
    docs = np.array([7, 1, words], np.int64).tobytes()
    places = np.arange(groups * 3).reshape(groups, 3) * 100
    rows = [{"places": repeated_text._gaps(p), "docs": None} for p in places] + [{"places": b"", "docs": docs}]
    hits = pa.Table.from_pylist(rows, pa.schema([("places", pa.binary()), ("docs", pa.binary())]))
    start = time.process_time()
    (found,) = repeated_text._marks(width)(hits).to_pylist()
    assert time.process_time() - start < 3
    assert found["runs"] == [x for p in places.ravel().tolist() for x in (p, p + width)]
