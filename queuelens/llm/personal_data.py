"""Find and redact personal data in whole texts.

Four kinds have a fixed format and are always found: email and IP addresses, payment cards
and international phone numbers. Beyond them, generous generators propose spans that overlap
each other: every run of neighbouring digit groups, and email addresses written to fool
harvesters. Boosted trees judge each proposal by its format and the words around it. A
threshold for each kind, set for high precision on examples kept out of the training, leaves
the likely ones, and of those that overlap the best set is redacted.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.llm.boosted_trees import BoostedTrees, fit_trees

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number", "contact")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
SPACED = re.compile(r"[0-9](?:[ -]?[0-9])+")
PLUS = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DIGIT_GROUP = re.compile(r"\(?[0-9]+\)?")
# What may stand between two groups of one number.
BETWEEN_GROUPS = re.compile(r"[ ()./-]{0,3}")
FEWEST_DIGITS, MOST_DIGITS = 7, 20
# No format of personal numbers has more groups.
MOST_GROUPS = 6
HIDDEN_AT = re.compile(r" ?[\[({] ?(?:at|AT|@) ?[\])}]")
AFTER_AT = re.compile(r" ?[A-Za-z0-9-]+(?: ?(?:\.|[\[({] ?(?:dot|DOT|\.) ?[\])}]) ?[A-Za-z0-9-]+)+")

# Words that tend to stand before numbers of a person, and before other numbers.
PERSONAL_CUES = ("tel", "phone", "call", "fax", "mobile", "cell", "ssn", "social", "passport", "iban", "account", "card", "contact")
OTHER_CUES = ("version", "isbn", "order", "page", "price", "date", "since", "total", "id", "no", "figure", "section")

# Shapes of numbers to learn from; # is any digit. Years stand for digits that begin with 19 or 20.
PERSONAL_SHAPES = ("(###) ###-####", "###-###-####", "### ### ####", "0## #### ####", "0#### ######", "###.###.####", "###-##-####", "0### / ######", "## ## ## ## ##", "0# ## ## ## ##", "0### ### ## ##")
OTHER_SHAPES = ("19##-##-##", "20##/##/##", "##.##.20##", "19##-20##", "#.########", "###########", "####################", "978-#-##-######-#", "### ### ###", "20########", "##/##/19##", "#######", "################", "##.##.##.##", "20##-##-## ##", "# # # # # ## ##", "# # ## ## ## ## ##")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the four kinds with a fixed format; each kind by itself does not overlap."""
    found = []
    at, last = text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            last = domain.end()
            found.append((start, 0, last))
        at = text.find("@", max(at + 1, last))
    for m in DOTTED.finditer(text):
        parts, start = m[0].split("."), m.start()
        for i in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[i : i + 4])) + 3
            if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in parts[i : i + 4]):
                found.append((start, 1, end))
            start = end + 1
    for m in SPACED.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PLUS.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return found


def proposals(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything that might be personal data; spans overlap."""
    found, run = [], []
    for m in DIGIT_GROUP.finditer(text):
        if run and not BETWEEN_GROUPS.fullmatch(text, run[-1][1], m.start()):
            run = []
        run = [*run[1 - MOST_GROUPS :], (m.start(), m.end(), len(m[0].strip("()")))]
        digits = 0
        for start, _, n in reversed(run):
            digits += n
            if digits > MOST_DIGITS:
                break
            if digits >= FEWEST_DIGITS:
                found.append((start, 4, m.end()))
    last = 0
    for m in HIDDEN_AT.finditer(text) if "at" in text or "AT" in text or "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start() and (after := AFTER_AT.match(text, m.end())):
            found.append((start, 5, after.end()))
        last = m.end()
    return found


def best_spans(spans: list[tuple[int, int, int, float]]) -> list[tuple[int, int, int]]:
    """Of (start, kind, end, worth) spans, those that do not overlap and are worth most together."""
    spans = sorted(spans, key=lambda s: s[2])
    ends, best = [s[2] for s in spans], [(0.0, 0)]
    for i, (start, _, _, worth) in enumerate(spans):
        before = bisect_right(ends, start, hi=i)
        best.append(max(best[-1], (best[before][0] + worth, i + 1), key=lambda b: b[0]))
    chosen, i = [], len(spans)
    while i and best[i][1]:
        # The last span of the best choice among the first i.
        start, kind, end, _ = spans[best[i][1] - 1]
        chosen.append((start, kind, end))
        i = bisect_right(ends, start, hi=best[i][1] - 1)
    return chosen


def features(text: str, start: int, end: int) -> list[float]:
    """Format of a span, the words in the 30 characters before it, and whether more digits are near."""
    span, before = text[start:end], text[max(0, start - 30) : start].lower()
    digits, groups = _digits(span), re.findall("[0-9]+", span)
    words = re.findall(r"[^\W\d_]+", before)[-3:]
    return [
        len(digits),
        len(span),
        len(groups),
        max(map(len, groups), default=0),
        min(map(len, groups), default=0),
        len(groups[0]) if groups else 0,
        len(groups[-1]) if groups else 0,
        *(span.count(c) for c in " -./("),
        digits[:2] in ("19", "20") or bool(groups) and groups[-1][:2] in ("19", "20"),
        digits[:1] == "0",
        any(w in PERSONAL_CUES for w in words),
        any(w in OTHER_CUES for w in words),
        "@" in span or " at" in span.lower() or "(at" in span.lower() or "[at" in span.lower(),
        before[-1:].isalnum() or before[-1:] in (".", "-", "/") if before else False,
        text[end : end + 1].isalnum(),
        any("0" <= c <= "9" for c in before[-3:]),
        any("0" <= c <= "9" for c in text[end : end + 3]),
    ]


def examples(rows: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Made-up numbers and addresses in short contexts: features, 1 for exactly the personal ones, and kinds."""
    random, x, y, kinds = Random(seed), [], [], []
    fill = lambda shape: "".join(random.choice("0123456789") if c == "#" else c for c in shape)
    while len(x) < rows:
        personal = random.random() < 0.5
        cues = PERSONAL_CUES if personal else OTHER_CUES
        cue = random.choice(cues) + random.choice((" ", ": ", " no ")) if random.random() < 0.5 else ""
        text, truth = random.choice(("word ", "", "a b, ")) + cue, set()
        # Often one number follows another.
        for _ in range(random.choice((1, 1, 1, 2))):
            part = fill(random.choice(PERSONAL_SHAPES if personal else OTHER_SHAPES))
            if random.random() < 0.15:
                part = "jo.li" + (" (at) mail (dot) org" if personal else " (at) 10.30")
            if personal:
                truth.add((len(text), len(text) + len(part)))
            text += part + random.choice((" ", ", ", " or "))
        text = text.rstrip(" ,or") + random.choice((" word", ".", ""))
        for start, kind, end in proposals(text):
            x.append(features(text, start, end))
            y.append((start, end) in truth)
            kinds.append(kind)
    return np.array(x, dtype=float), np.array(y, dtype=float), np.array(kinds)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, and for each kind the probability from which a proposal is redacted."""

    trees: BoostedTrees
    thresholds: dict[int, float]


@lru_cache(maxsize=1)
def fit_spans(rows: int = 12_000, precision: float = 0.97) -> SpanModel:
    """Train on three quarters of ``rows`` examples; the rest sets each kind's threshold for ``precision``."""
    x, y, kinds = examples(rows)
    cut = 3 * len(x) // 4
    trees = fit_trees(x[:cut], y[:cut])
    p, truth, thresholds = trees.probability(x[cut:]), y[cut:], {}
    for kind in np.unique(kinds):
        own = np.flatnonzero(kinds[cut:] == kind)
        own = own[np.argsort(-p[own])]
        good = np.flatnonzero(np.cumsum(truth[own]) / np.arange(1, len(own) + 1) >= precision)
        thresholds[int(kind)] = max(0.5, float(p[own[good[-1]]])) if len(good) else 1.0
    return SpanModel(trees, thresholds)


def find_spans(model: SpanModel):
    """Function from a text column to all personal spans, sorted by start, then kind."""

    def run(texts: pa.Array) -> pa.Array:
        found, open_spans, rows = [], [], []
        for i, text in enumerate(texts):
            text = text.as_py() or ""
            spans = base_spans(text)
            found.append(spans)
            ordered = sorted((s, e) for s, _, e in spans)
            starts = [s for s, _ in ordered]
            reach = list(accumulate((e for _, e in ordered), max))
            for start, kind, end in proposals(text):
                k = bisect_left(starts, end)
                if not k or reach[k - 1] <= start:
                    open_spans.append((i, start, kind, end))
                    rows.append(features(text, start, end))
        likely = model.trees.probability(np.array(rows, dtype=float)) if rows else []
        for i, own in groupby(zip(open_spans, likely), key=lambda pair: pair[0][0]):
            # A longer span is worth more than a likely part of it.
            worth = [(s, k, e, float(p) * (e - s)) for (_, s, k, e), p in own if p >= model.thresholds.get(k, 1.0)]
            found[i] += best_spans(worth)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(x)] for x in found], kind)

    return run


def with_personal_data(docs: DataFrame, model: SpanModel | None = None, text_col: str = "text") -> DataFrame:
    """Append ``personal``: spans of ``kind``, ``start`` and ``end`` (code points, end exclusive).

    Null and empty texts have none. Spans of different kinds may overlap.
    """
    found = F.arrow_udf(find_spans(model or fit_spans()), "array<struct<kind:string,start:bigint,end:bigint>>")
    return docs.withColumn("personal", found(F.col(text_col)))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping ones lose no character between them."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"))
    step = lambda acc, s: F.struct(
        F.when(s["start"] >= acc["at"], F.concat(acc["done"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit("["), s["kind"], F.lit("]")))
        .otherwise(acc["done"])
        .alias("done"),
        F.greatest(acc["at"], s["end"]).alias("at"),
    )
    return F.aggregate(spans, start, step, lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.length(text))))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
