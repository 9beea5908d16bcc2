"""Personal data: candidate spans, boosted trees over their format and context, calibrated redaction.

Strict patterns find what is surely personal data; it is always redacted. They are greedy, though, and miss what stands
side by side. So more generators propose overlapping spans with high recall: e-mail addresses of any script, each part of
a long run of digits that is itself a valid card, IP address or phone number, and phone numbers without a country code.
The sure spans teach the trees what personal data looks like here, by format and neighbours, never by the outcome of a
check; proposed spans that look the same are redacted too. Only DataFrame functions touch the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolake.llm.boosting import Forest, fit_forest
from macrolake.llm.text import free_name

KINDS = ("email", "ip", "card", "phone")
#: Possessive, and starting only where a run starts or the last match ended: linear in time on any text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
ANY_AT = r"""(?:\G|(?<![^\s@<>()\[\],;:|"']))[^\s@<>()\[\],;:|"']++@[^\s@<>()\[\],;:|"']++"""
#: Dotted numbers of more than four parts.
DOTTED = r"(?<![0-9.])[0-9]++(?:\.[0-9]++){4,}+"
#: Phone numbers in groups; those behind a country code only serve as examples.
NATIONAL = r"(?<![0-9]|[0-9]\.)\(?[0-9]{2,5}\)?[\x20./-][0-9]{3,4}[\x20./-][0-9]{3,4}(?![0-9]|\.[0-9])"
_COUNTRY_CODE = r"\+[0-9]{1,3}[\x20.-]?$"
#: Kind, digits, groups of digits, length of the last one, whether there is a domain, the characters before and after.
FEATURES = 7
_OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$"
#: `sure` spans pass a strict pattern, `example` ones show the trees what to look for, `offered` ones are theirs to choose.
_CANDIDATE = "array<struct<kind: int, start: bigint, stop: bigint, sure: boolean, example: boolean, offered: boolean, f: array<int>>>"


def once(value: Column, use) -> Column:
    """`use(value)`, with the value computed once however often `use` takes it."""
    return F.transform(F.array(value), use)[0]


def running_sums(values: Column, chunk: int = 256) -> Column:
    """Cumulative sums of an array of numbers, in chunks so that long arrays don't take quadratic time."""
    zero = F.array(F.lit(0).cast("bigint"))
    sums = lambda a: F.aggregate(a, zero, lambda s, x: F.concat(s, F.array(F.element_at(s, -1) + x)))

    def chunks(all_values: Column) -> Column:
        last = F.floor(F.size(all_values) / chunk).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: sums(F.slice(all_values, i * chunk + 1, F.lit(chunk))))

    def joined(local: Column) -> Column:
        before = F.slice(sums(F.transform(local, lambda a: F.element_at(a, -1))), F.lit(1), F.size(local))
        return F.flatten(F.zip_with(local, before, lambda a, b: F.transform(F.slice(a, 2, chunk), lambda x: x + b)))

    return once(once(values, chunks), joined)


def _beside(char: Column) -> Column:
    """0: white space or none, 1: letter, 2: digit, 3: other."""
    return F.when(char.rlike(r"^\s?$"), 0).when(char.rlike(r"^\p{L}$"), 1).when(char.rlike("^[0-9]$"), 2).otherwise(3)


def _features(kind: str, digits: Column, groups: Column, last: Column, domain: Column, before: Column, after: Column) -> Column:
    bounded = (F.least(digits, F.lit(20)), F.least(groups, F.lit(8)), F.least(last, F.lit(8)))
    return F.array(F.lit(KINDS.index(kind)), *bounded, domain.cast("int"), _beside(before), _beside(after))


def _matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern, each with its end in code points and the text before and after it."""

    def rows(found: Column, gaps: Column) -> Column:
        steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda g, m: (F.length(g) + F.length(m)).cast("bigint"))
        after = F.slice(gaps, F.lit(2), F.size(found))
        return F.arrays_zip(found.alias("m"), running_sums(steps).alias("stop"), F.slice(gaps, F.lit(1), F.size(found)).alias("before"), after.alias("after"))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return once(matches, lambda found: once(F.split(text, pattern, -1), lambda gaps: rows(found, gaps)))


def _spans(matches: Column, kind: str, sure, example=None, offered=None) -> Column:
    """Matches as candidates; `sure`, `example` (by default the same) and `offered` check a match and its digits."""

    def candidate(r: Column) -> Column:
        return once(F.regexp_replace(r["m"], "[^0-9]", ""), lambda digits: described(r, r["m"], digits))

    def described(r: Column, m: Column, digits: Column) -> Column:
        groups = F.size(F.filter(F.split(m, "[^0-9]++"), lambda g: g != ""))
        last = F.length(F.regexp_extract(F.right(m, F.lit(9)), "[0-9]+$", 0))
        features = _features(kind, F.length(digits), groups, last, m.rlike(r"@[^@]+\.[^@.]{2,}$"), F.right(r["before"], F.lit(1)), F.left(r["after"], F.lit(1)))
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), (r["stop"] - F.length(m)).alias("start"), r["stop"].alias("stop"),
            sure(r, digits).alias("sure"), (example or sure)(r, digits).alias("example"),
            (offered(r, digits) if offered else F.lit(False)).alias("offered"), features.alias("f"),
        )

    return F.transform(matches, candidate)


def _parts(matches: Column, kind: str, most: int, valid, from_start: bool = False) -> Column:
    """Parts of matches, from one group of digits to another at most `most` groups on, whose digits or text are `valid`.

    With `from_start`, only parts that begin where the match does.
    """

    def within(r: Column) -> Column:
        pieces = F.regexp_extract_all(r["m"], F.lit("[^0-9]*+[0-9]++"), F.lit(0))
        return once(pieces, lambda p: once(running_sums(F.transform(p, lambda x: F.length(x).cast("bigint"))), lambda ends: parts(r, p, ends)))

    def parts(r: Column, pieces: Column, ends: Column) -> Column:
        n, base = F.size(pieces), r["stop"] - F.length(r["m"])
        digits_in = lambda i: F.length(F.regexp_replace(pieces[i], "[^0-9]", ""))

        def part(i: Column, k: Column) -> Column:
            text = F.array_join(F.slice(pieces, i + 1, k + 1), "")
            start = base if from_start else base + ends[i] - digits_in(i)
            before = F.when(i == 0, F.right(r["before"], F.lit(1))).otherwise(F.left(pieces[i], F.lit(1)))
            after = F.when(i + k + 1 == n, F.left(r["after"], F.lit(1))).otherwise(F.left(F.get(pieces, i + k + 1), F.lit(1)))

            def described(digits: Column) -> Column:
                features = _features(kind, F.length(digits), k + 1, digits_in(i + k), F.lit(False), before, after)
                return F.struct(
                    F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), (base + ends[i + k]).alias("stop"),
                    F.lit(False).alias("sure"), F.lit(False).alias("example"), valid(text, digits).alias("offered"), features.alias("f"),
                )

            return once(F.regexp_replace(text, "[^0-9]", ""), described)

        def parts_from(i: Column) -> Column:
            ends_here = F.sequence(F.lit(0), F.least(F.lit(most), n - i) - 1)
            if from_start:  # then groups belong together unless a space divides them
                ends_here = F.filter(ends_here, lambda k: (i + k + 1 == n) | F.get(pieces, i + k + 1).startswith(" "))
            return F.filter(F.transform(ends_here, lambda k: part(i, k)), lambda c: c["offered"])

        starts = F.array(F.lit(0)) if from_start else F.sequence(F.lit(0), n - 1)
        return F.flatten(F.transform(starts, parts_from))

    return F.flatten(F.transform(matches, within))


def _is_card(digits: Column) -> Column:
    return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)


def _is_phone(digits: Column) -> Column:
    return F.length(digits).between(8, 15)


def candidate_spans(text: Column) -> Column:
    """Candidates of a text by kind: offsets in code points, what they are good for, and features.

    A null or empty text has none. Texts without the character that a kind needs skip its patterns.
    """
    text = F.coalesce(text, F.lit(""))
    none, yes = F.array().cast(_CANDIDATE), lambda r, d: F.lit(True)
    no = lambda r, d: F.lit(False)
    digits_of = lambda r: F.regexp_replace(r["m"], "[^0-9]", "")
    coded = lambda r, d: F.right(r["before"], F.lit(5)).rlike(_COUNTRY_CODE)

    def cards(matches: Column) -> Column:
        long = F.filter(matches, lambda r: once(digits_of(r), lambda d: (F.length(d) > 16) & ~_is_card(d)))
        return F.concat(_spans(matches, "card", lambda r, d: _is_card(d)).cast(_CANDIDATE), _parts(long, "card", 19, lambda t, d: _is_card(d)).cast(_CANDIDATE))

    def phones(matches: Column) -> Column:
        long = F.filter(matches, lambda r: F.length(digits_of(r)) > 15)
        return F.concat(
            _spans(matches, "phone", lambda r, d: _is_phone(d)).cast(_CANDIDATE),
            _parts(long, "phone", 15, lambda t, d: _is_phone(d), from_start=True).cast(_CANDIDATE),
        )

    kinds = [
        (text.contains("@"), _spans(_matches(text, EMAIL), "email", yes)),
        (text.contains("@"), _spans(_matches(text, ANY_AT), "email", no, offered=lambda r, d: ~r["m"].rlike(EMAIL))),
        (text.rlike(r"[0-9]\.[0-9]"), _spans(_matches(text, IP), "ip", lambda r, d: r["m"].rlike(_OCTETS))),
        (text.rlike(r"[0-9](?:\.[0-9]++){4}"), _parts(_matches(text, DOTTED), "ip", 4, lambda t, d: F.ltrim(t, F.lit(".")).rlike(_OCTETS))),
        (text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"), once(_matches(text, CARD), cards)),
        (text.rlike(r"\+[0-9]"), once(_matches(text, PHONE), phones)),
        (text.rlike(NATIONAL), _spans(_matches(text, NATIONAL), "phone", no, coded, lambda r, d: _is_phone(d) & ~coded(r, d))),
    ]
    return F.concat(*(F.when(present, spans.cast(_CANDIDATE)).otherwise(none) for present, spans in kinds))


@dataclass(frozen=True)
class SpanModel:
    forest: Forest
    threshold: float

    def chosen(self, candidate: Column) -> Column:
        """Whether to redact a candidate: a sure one always, another from the threshold on."""
        if not len(self.forest.feature) or self.threshold > 1:
            return candidate["sure"]
        f, forest = candidate["f"], self.forest

        def walk(tree: int, level: int, node: int) -> Column:
            if level == forest.depth:
                return F.lit(float(forest.value[tree, node]))
            at = 2**level - 1 + node
            left = walk(tree, level + 1, 2 * node)
            if not np.isfinite(forest.threshold[tree, at]):
                return left
            right = f[int(forest.feature[tree, at])] > float(forest.threshold[tree, at])
            return F.when(right, walk(tree, level + 1, 2 * node + 1)).otherwise(left)

        margin = F.lit(forest.base)
        for tree in range(len(forest.feature)):
            margin = margin + walk(tree, 0, 0)
        return candidate["sure"] | candidate["offered"] & (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)) >= self.threshold)


def fit_span_model(docs: DataFrame, precision: float = 0.9, trees: int = 20, depth: int = 3) -> SpanModel:
    """Learn from all candidates of all documents which features the examples have.

    Features have few values, so the counts of their combinations (at most some 30,000) hold everything the trees need.
    A fifth of the texts, by hash, is held out; the threshold is the lowest down to which candidates of each
    probability are examples in a share of at least `precision`. As missed personal data counts against
    it, the true precision is higher. Without candidates only sure spans are redacted.
    """
    each = docs.select((F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("held"), F.explode(candidate_spans(F.col("text"))).alias("c"))
    # what fails the check of its kind is never redacted, so it has nothing to teach
    counts = each.where("c.example OR c.offered").groupBy("held", "c.f").agg(F.count("*").alias("n"), F.count_if("c.example").alias("example")).collect()
    rows = sorted((r["held"], r["f"], r["n"], r["example"]) for r in counts)

    def table(held: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        part = [(f, y, w) for h, f, n, examples in rows if h == held for y, w in ((1.0, examples), (0.0, n - examples)) if w]
        return np.array([f for f, _, _ in part], float).reshape(len(part), FEATURES), np.array([y for _, y, _ in part]), np.array([w for *_, w in part], float)

    x, y, w = table(False)
    forest = fit_forest(x, y, w, trees=trees, depth=depth, rate=0.3)
    x, y, w = table(True)
    threshold = 2.0
    if len(y) and len(forest.feature):
        p = forest.probability(x)
        for t in sorted(set(p.round(6)), reverse=True):
            alike = p.round(6) == t
            if w[alike] @ y[alike] < precision * w[alike].sum():
                break
            threshold = float(t) - 1e-6
    return SpanModel(forest, threshold)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")


def personal_data_report(docs: DataFrame, model: SpanModel) -> DataFrame:
    """For each document the number of sure spans by kind, their digest, and a list of all spans to redact."""
    found = docs.select("doc_id", candidate_spans(F.col("text")).alias("all"))
    found = found.select("doc_id", F.filter("all", model.chosen).alias("chosen")).withColumn("sure", F.filter("chosen", lambda c: c["sure"]))
    place = lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["stop"].alias("stop"))
    of_kind = lambda k: F.filter("sure", lambda c: c["kind"] == k)
    return found.select(
        "doc_id",
        *(F.size(of_kind(k)).cast("bigint").alias(f"n_{name}") for k, name in enumerate(KINDS)),
        F.sha2(_listed(F.col("sure")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.transform("chosen", place))).alias("spans"),
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """The documents with each span replaced by its kind in angle brackets; spans that overlap are replaced as one.

    Other columns stay as they are; null texts stay null.
    """
    spans, text = free_name(docs, "spans"), F.col("text")
    place = lambda c: F.struct(c["start"].alias("start"), c["stop"].alias("stop"), c["kind"].alias("kind"))
    names = F.array(*(F.lit(f"<{k}>") for k in KINDS))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        pieces = F.when(s["start"] >= done["at"], F.concat(done["pieces"], F.array(gap, names[s["kind"]]))).otherwise(done["pieces"])
        return F.struct(F.greatest(done["at"], s["stop"]).alias("at"), pieces.alias("pieces"))

    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("pieces"))
    end = lambda done: F.concat(F.array_join(done["pieces"], ""), F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    clean = F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, end)).otherwise(text)
    marked = docs.withColumn(spans, F.array_sort(F.transform(F.filter(candidate_spans(text), model.chosen), place)))
    return marked.withColumn("text", clean).select(*docs.columns)
