"""Language of a text, and of its parts, from characters.

The script of a word narrows the languages it can be in. Character trigrams score the word
in each of those, and the Viterbi path over a text's words, with a penalty for switching,
labels its stretches, so that mixed texts split where the language changes and single
foreign words do not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.llm.grams import CELLS, gram_cells
from queuelens.llm.words import text_slices, word_spans

GRAM = 3
# Log-probability lost at every change of language within a text.
SWITCH = 8.0
# A language can stand behind a script if the script makes this share of its words.
SCRIPT_SHARE = 0.001
UNKNOWN = "und"

# Of single bytes only letters are left, A to Z as lower case.
LETTERS = np.full(256, 32, dtype=np.uint8)
LETTERS[0x80:] = np.arange(0x80, 0x100)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[65:91] = np.arange(97, 123)

# Scripts by the first byte of a letter: Latin, Greek, Cyrillic, Hebrew, Arabic, other
# alphabets, Chinese and Japanese, Korean.
SCRIPTS = np.zeros(256, dtype=np.uint8)
for number, (low, high) in enumerate(
    [(0xCD, 0xCF), (0xD0, 0xD5), (0xD6, 0xD7), (0xD8, 0xDF), (0xE0, 0xE1), (0xE3, 0xE9), (0xEA, 0xED)], start=1
):
    SCRIPTS[low : high + 1] = number
N_SCRIPTS = 8


def only_letters(text: str | Column) -> Column:
    """The text with a space for everything that is neither a letter nor a mark on one; null without letters."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"\p{L}"), F.regexp_replace(text, r"[^\p{L}\p{M}]+", " "))


def letter_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes of letters and spaces, with the starts and ends of words and their number before each bound."""
    plain = LETTERS[data]
    return plain, *word_spans(plain, bounds)


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) rows to the counts of their trigram cells, and of scripts in cells after those."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(0).to_pylist()
        for first, data, bounds in text_slices(batch.column(1)):
            plain, starts, ends, upto = letter_words(data, bounds)
            cells = np.where(plain == 32, CELLS, gram_cells(plain, bounds, GRAM))
            scripts = np.maximum.reduceat(SCRIPTS[plain], starts) if len(starts) else starts
            for i in range(len(bounds) - 1):
                own = counts.setdefault(langs[first + i], np.zeros(CELLS + N_SCRIPTS, dtype=np.int64))
                own[:CELLS] += np.bincount(cells[bounds[i] : bounds[i + 1]], minlength=CELLS + 1)[:CELLS]
                own[CELLS:] += np.bincount(scripts[upto[i] : upto[i + 1]], minlength=N_SCRIPTS)
    for lang, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(own[used], pa.int64())],
            names=["lang", "cell", "n"],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each trigram cell by language, and the languages each script allows."""

    langs: list[str]
    scores: np.ndarray
    allowed: np.ndarray


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all documents with a language. One fixed-size table per language reaches the driver."""
    rows = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), only_letters(text_col).alias("text"))
    counts = rows.mapInArrow(count_batches, "lang string, cell bigint, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    langs = sorted(found["lang"].unique())
    table = np.zeros((len(langs), CELLS + N_SCRIPTS))
    table[np.searchsorted(langs, found["lang"]), found["cell"].astype(int)] = found["n"]
    grams, scripts = table[:, :CELLS] + 0.5, table[:, CELLS:]
    allowed = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    allowed[:, ~allowed.any(axis=0)] = True
    scores = np.log(grams / grams.sum(axis=1, keepdims=True))
    return LanguageModel(langs, np.ascontiguousarray(scores.T, dtype=np.float32), allowed.T)


def best_paths(scores: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """The likeliest language of every word, where a change costs ``SWITCH``.

    ``scores`` has a row for each word; text ``i`` has the rows from ``upto[i]`` to
    ``upto[i + 1]``. All texts advance together, one word at a time, the longest first.
    """
    lengths = np.diff(upto)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = upto[:-1][order], lengths[order]
    stays = np.ones(scores.shape, dtype=bool)
    source = np.zeros(len(scores), dtype=np.int64)
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    last = np.zeros(len(lengths), dtype=np.int64)
    best = scores[begin[: active[0]]].copy() if steps else scores[:0]
    for t in range(1, steps + 1):
        n = active[t] if t < steps else 0
        last[n : len(best)] = best[n:].argmax(axis=1)
        if not n:
            break
        best, at = best[:n], begin[:n] + t
        top = best.argmax(axis=1)
        switched = (best[np.arange(n), top] - SWITCH)[:, None]
        stays[at], source[at] = best >= switched, top
        best = np.maximum(best, switched) + scores[at]
    labels = np.zeros(len(scores), dtype=np.int64)
    now = last
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        labels[at] = now[:n]
        now[:n] = np.where(stays[at, now[:n]], now[:n], source[at])
    return labels


def label_texts(model: LanguageModel):
    """Function from a text column to its main language, that language's share of letters, and all stretches."""

    def run(texts: pa.Array) -> pa.Array:
        names, shares, spans = [UNKNOWN] * len(texts), [0.0] * len(texts), [[] for _ in range(len(texts))]
        for first, data, bounds in text_slices(texts) if model.langs else ():
            plain, starts, ends, upto = letter_words(data, bounds)
            if not len(starts):
                continue
            each = model.scores[gram_cells(plain, bounds, GRAM)]
            each[plain == 32] = 0
            scores = np.add.reduceat(each, starts, axis=0)
            scripts = np.maximum.reduceat(SCRIPTS[plain], starts)
            scores = np.where(model.allowed[scripts], scores, scores.min(axis=1, keepdims=True) - 20)
            labels = best_paths(scores, upto)
            sizes = ends - starts
            for i in range(len(bounds) - 1):
                a, b = upto[i], upto[i + 1]
                if a == b:
                    continue
                letters = np.bincount(labels[a:b], weights=sizes[a:b], minlength=len(model.langs))
                top = int(letters.argmax())
                names[first + i], shares[first + i] = model.langs[top], float(letters[top] / letters.sum())
                opens = np.append(0, np.flatnonzero(np.diff(labels[a:b])) + 1)
                counts = np.diff(np.append(opens, b - a))
                spans[first + i] = [
                    {"lang": model.langs[labels[a + o]], "first_word": int(o), "n_words": int(n)} for o, n in zip(opens, counts)
                ]
        kind = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, kind)], names=["lang", "share", "spans"]
        )

    return run


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Append ``language``: ``lang`` (``und`` without letters), its ``share`` of letters, and labelled ``spans``.

    Spans count words made of letters. Null and empty texts have no span.
    """
    kind = "struct<lang:string,share:double,spans:array<struct<lang:string,first_word:bigint,n_words:bigint>>>"
    return docs.withColumn("language", F.arrow_udf(label_texts(model), kind)(only_letters(text_col)))
