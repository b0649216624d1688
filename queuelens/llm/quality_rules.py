"""Document quality from weak rules whose accuracies are estimated from the corpus itself.

Each rule looks at simple counts of a text and votes for good, votes for bad, or abstains.
Expectation-maximisation over the counts of vote patterns estimates how each rule votes on
good and on bad documents, with no labels. The posterior probability of good then decides,
so one odd signal does not reject a document that the other rules find sound.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.llm.words import EXACT_CASE, SHINGLE_WORDS, shingles, text_slices, word_hashes, word_spans

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_closed_lines",
    "n_upper",
    "n_letters",
    "n_marks",
)
# Classes of bytes: space, continuation of a character, symbol, A-Z, other letter, digit, other mark.
SPACE, TAIL, SYMBOL, UPPER, LETTER, DIGIT, MARK = range(7)
KINDS = np.full(256, MARK, dtype=np.uint8)
KINDS[[9, 10, 11, 12, 13, 32]] = SPACE
KINDS[0x80:0xC0] = TAIL
KINDS[0xC0:] = LETTER
KINDS[ord("a") : ord("z") + 1] = LETTER
KINDS[ord("A") : ord("Z") + 1] = UPPER
KINDS[ord("0") : ord("9") + 1] = DIGIT
KINDS[list(b"#*$%&|<>")] = SYMBOL

# A rule: (measure, good from, good to, bad below, bad above). Between them it abstains.
# Measures are SQL over the signals; a measure that is null abstains too.
RULES = {
    "few_symbols": ("n_symbols / n_words", 0.0, 0.02, -1.0, 0.1),
    "word_length": ("word_chars / n_words", 3.0, 9.0, 2.5, 12.0),
    "mostly_lower_case": ("n_upper / n_letters", 0.0, 0.2, -1.0, 0.5),
    "few_marks": ("n_marks / word_chars", 0.0, 0.06, -1.0, 0.15),
    "new_lines": ("n_dup_lines / n_lines", 0.0, 0.05, -1.0, 0.3),
    "new_phrases": ("n_repeat_words / n_words", 0.0, 0.05, -1.0, 0.2),
    "closed_lines": ("n_closed_lines / n_lines", 0.5, 1.0, 0.1, 2.0),
    "mostly_letters": ("n_letters / word_chars", 0.9, 1.0, 0.5, 2.0),
}
BAD, ABSTAIN, GOOD = 0, 1, 2


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside five-word windows that occur twice or more."""
    if len(hashes) <= SHINGLE_WORDS:
        return 0
    windows = shingles(hashes)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(windows, twice)
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(SHINGLE_WORDS):
        covered[k : len(hashes) - SHINGLE_WORDS + 1 + k] |= found
    return int(covered.sum())


def _line_counts(text: bytes) -> tuple[int, int, int]:
    """Lines with a word: how many repeat an earlier one, how many there are, how many end a sentence."""
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\x0b\x0c\r")]
    closed = sum(x.rstrip(b" \t\x0b\x0c\r").endswith((b".", b"?", b"!", b'"', b":")) for x in lines)
    return len(lines) - len(set(lines)), len(lines), closed


def measure_texts(texts: pa.Array) -> pa.Array:
    """The counts named in ``SIGNALS`` for each whole text; all zero for a null or empty one."""
    rows = np.zeros((len(SIGNALS), len(texts)), dtype=np.int64)
    for first, data, bounds in text_slices(texts):
        starts, ends, upto = word_spans(data, bounds)
        hashes = word_hashes(data, starts, ends, EXACT_CASE)
        kinds = KINDS[data]
        for i in range(len(bounds) - 1):
            a, b = bounds[i], bounds[i + 1]
            n = np.bincount(kinds[a:b], minlength=7)
            dup, lines, closed = _line_counts(data[a:b].tobytes())
            rows[:, first + i] = (
                upto[i + 1] - upto[i],
                b - a - n[SPACE] - n[TAIL],
                n[SYMBOL],
                dup,
                _repeated_words(hashes[upto[i] : upto[i + 1]]),
                lines,
                closed,
                n[UPPER],
                n[UPPER] + n[LETTER],
                n[MARK] + n[SYMBOL],
            )
    return pa.StructArray.from_arrays([pa.array(r) for r in rows], names=list(SIGNALS))


def with_signals(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Append the struct column ``signals``: the counts that the rules look at."""
    kind = "struct<" + ",".join(f"{name}:bigint" for name in SIGNALS) + ">"
    return docs.withColumn("signals", F.arrow_udf(measure_texts, kind)(F.col(text_col)))


def vote(rule: str) -> Column:
    """One rule's vote: 2 for good, 0 for bad, 1 for abstaining."""
    measure, low, high, below, above = RULES[rule]
    parts = measure.split(" / ")
    value = F.try_divide(*(F.col(f"signals.{x}").cast("double") for x in parts))
    return (
        F.when(value.between(low, high), GOOD).when((value < below) | (value > above), BAD).otherwise(ABSTAIN)
    )


@dataclass(frozen=True)
class RuleModel:
    """What the rules' votes say: log-odds of good before any vote, and for each vote of each rule."""

    prior: float
    weights: dict[str, tuple[float, float, float]]

    def probability(self) -> Column:
        """Posterior probability that a document with ``signals`` is good."""
        odds = F.lit(self.prior)
        for rule, by_vote in self.weights.items():
            odds = odds + F.element_at(F.array(*map(F.lit, by_vote)), vote(rule) + 1)
        return 1 / (1 + F.exp(-odds))


def estimate(patterns: np.ndarray, counts: np.ndarray, turns: int = 50) -> RuleModel:
    """Expectation-maximisation over vote patterns (rows of 0, 1, 2) and how often each occurs.

    Starts from the majority of votes. A tenth of a per cent of all documents is added to
    every kind of vote, so that a vote never seen in one class does not decide by itself.
    """
    n_rules = len(RULES)
    if not len(counts):
        return RuleModel(0.0, dict.fromkeys(RULES, (0.0, 0.0, 0.0)))
    balance = (patterns == GOOD).sum(axis=1) - 2.0 * (patterns == BAD).sum(axis=1)
    good = 1 / (1 + np.exp(-balance))
    votes = np.stack([patterns == v for v in (BAD, ABSTAIN, GOOD)]).astype(float)
    extra = 0.001 * counts.sum() + 1
    for _ in range(turns):
        chances = []
        for share in (good, 1 - good):
            seen = np.einsum("vpr,p->rv", votes, counts * share) + extra
            chances.append(np.log(seen / seen.sum(axis=1, keepdims=True)))
        total = float((counts * good).sum())
        prior = float(np.log((total + extra) / (counts.sum() - total + extra)))
        weights = chances[0] - chances[1]
        odds = prior + np.einsum("vpr,rv->p", votes, weights)
        good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return RuleModel(prior, {rule: tuple(map(float, weights[i])) for i, rule in zip(range(n_rules), RULES)})


def fit_rules(measured: DataFrame) -> RuleModel:
    """Estimate the rules' accuracies from all documents with ``signals``.

    Only the number of documents for each pattern of votes reaches the driver: at most 3
    to the power of the number of rules.
    """
    names = list(RULES)
    found = measured.groupBy(*(vote(r).alias(r) for r in names)).count().collect()
    patterns = np.array([row[: len(names)] for row in found], dtype=int).reshape(len(found), len(names))
    return estimate(patterns, np.array([row["count"] for row in found], dtype=float))


def judge_quality(measured: DataFrame, model: RuleModel, least: float = 0.5) -> DataFrame:
    """Append ``base_failed``, ``quality`` (posterior probability) and ``kept`` to documents with ``signals``.

    Two hard limits come first: under ten words, or over a fifth of the words in repeated
    five-word windows. Null and empty texts have no words and fail them.
    """
    words, repeated = F.col("signals.n_words"), F.col("signals.n_repeat_words")
    return (
        measured.withColumn("base_failed", (words < 10) | (100 * repeated > 20 * words))
        .withColumn("quality", model.probability())
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
    )
