"""License scan: exact containment of known wordings in text windows of their own length.

Only DataFrame functions touch the texts, and every text is searched in its own
row. Word pairs that stand in no wording are dropped first; what is left decides
which wordings a text can hold, and only their windows are compared.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolake.llm.license_texts import notices as known_notices
from macrolake.llm.personal_data import once

NOTICES = known_notices()
_NOT_WORD = "[^a-z0-9]+"
_WORDING = "array<struct<license: string, size: int, least: int, pairs: array<string>, named: array<string>>>"


def _words(text: str) -> list[str]:
    return [w for w in re.split(_NOT_WORD, text.lower()) if w]


def _wording(license: str, text: str, share: float) -> dict:
    """A wording's word pairs, how many of them a window needs, and those that it can't do without."""
    words, named = [], set()
    for i, part in enumerate(re.split("[{}]", text)):
        for w in _words(part):
            if i % 2 and words:
                named.add(f"{words[-1]} {w}")
            words.append(w)
    pairs = sorted({f"{a} {b}" for a, b in zip(words, words[1:])})
    return {"license": license, "size": len(words), "least": math.ceil(share * len(pairs) - 1e-9), "pairs": pairs, "named": sorted(named)}


def _windows(wording: Column, hits: Column) -> Column:
    """Windows with enough of a wording's pairs. Each starts at a hit, and no window beside it holds more."""
    reach = wording["size"] - 1

    def held(own: Column) -> Column:
        def window(h: Column, k: Column) -> Column:
            near = F.filter(F.slice(own, k + 1, reach), lambda x: x["at"] < h["at"] + reach)
            return once(near, lambda n: F.struct(h["at"].alias("start"), F.element_at(n, -1)["at"].alias("last"), F.array_distinct(n["pair"]).alias("pairs")))

        return F.transform(own, window)

    def match(w: Column) -> Column:
        n = F.size(w["pairs"])
        return F.struct(
            (-n).alias("less"), (-n / F.size(wording["pairs"])).alias("containment"), w["start"].alias("start"), w["last"].alias("last"), wording["license"].alias("license"),
        )

    def highest(all_windows: Column) -> Column:
        size = lambda k: F.coalesce(F.size(F.get(all_windows, k)["pairs"]), F.lit(0))
        enough = lambda w: (F.size(w["pairs"]) >= wording["least"]) & (F.size(F.array_except(wording["named"], w["pairs"])) == 0)
        return F.transform(F.filter(all_windows, lambda w, k: enough(w) & (size(k) > size(k - 1)) & (size(k) >= size(k + 1))), match)

    return once(once(F.filter(hits, lambda h: F.array_contains(wording["pairs"], h["pair"])), held), highest)


def _apart(matches: Column) -> Column:
    """Of matches that overlap the one with most pairs, then the highest containment, then the first."""
    overlap = lambda x, y: (x["start"] <= y["last"] + 1) & (y["start"] <= x["last"] + 1)
    none = F.filter(matches, lambda m: F.lit(False))
    return F.aggregate(F.array_sort(matches), none, lambda done, m: F.when(F.exists(done, lambda d: overlap(d, m)), done).otherwise(F.concat(done, F.array(m))))


def license_notices(docs: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES, share: float = 0.8) -> DataFrame:
    """`doc_id`, `license`, `times` and the best `containment` for every notice found in a document.

    A notice is found where a window of a wording's own length has at least `share` of its word pairs, among them all
    that name the license. Of windows that overlap only the one with most pairs counts. Words are runs of a-z and 0-9 in
    lower case. Null and empty texts have no notice. A whole license text counts as found by its opening.
    """
    wordings = [w for k, texts in notices.items() for t in texts for w in [_wording(k, t, share)]]
    every = sorted({p for w in wordings for p in w["pairs"]})
    known = F.from_json(F.lit(json.dumps(wordings)), _WORDING)
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), _NOT_WORD)
    pairs = once(words, lambda w: F.zip_with(w, F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.concat(a, F.lit(" "), b)))
    hits = F.filter(F.transform(pairs, lambda p, i: F.when(p.isin(every), F.struct(i.alias("at"), p.alias("pair")))), lambda h: h.isNotNull())

    def matches(hits: Column) -> Column:
        can = once(F.array_distinct(hits["pair"]), lambda have: F.filter(
            known, lambda w: (F.size(F.array_except(w["named"], have)) == 0) & (F.size(F.array_intersect(w["pairs"], have)) >= w["least"])
        ))
        return F.when(F.size(hits) > 0, _apart(F.flatten(F.transform(can, lambda w: _windows(w, hits)))))

    found = docs.select("doc_id", F.xxhash64("text").alias("of"), F.explode(once(hits, matches)).alias("m"))
    found = found.select("doc_id", "of", "m.*").distinct()  # a row that is there twice counts once
    return found.groupBy("doc_id", "license").agg(F.count("*").alias("times"), F.max(-F.col("containment")).alias("containment"))
