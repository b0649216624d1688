"""Accept or reject web addresses by rules and, where none fits, by how their characters run.

Addresses that the rules allow and block train one character model each: smoothed Markov
models that mix contexts of up to four characters, the longer ones where they were seen
often. An address is judged by the difference of its log-likelihoods per character, against
a threshold set on addresses that were kept out of the training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.llm.grams import CELLS, gram_cells
from queuelens.llm.words import text_slices

LONGEST = 5
# How many times a context must occur to count as much as the shorter one below it.
SMOOTHING = 4.0
ALLOW, BLOCK = "allow", "block"
# One in this many labelled addresses sets the threshold instead of training.
HOLD_OUT = 5
STEPS_PER_NAT = 50


def with_address(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Append ``host`` (A to Z in lower case) and ``path``; both empty for null or without ``://``."""
    url = F.col(url_col)
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, r"(?s)^.*?://(.*)", 1)).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumn(
        "host", F.coalesce(F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, upper.lower()), F.lit(""))
    ).withColumn("path", F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit("")))


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null.

    A rule such as ``example.com/en/`` fits its host and all subdomains if the path starts
    with the rule's. Of equally long ones the first by name wins.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        on_host = (F.col("host") == host) | F.endswith("host", F.lit("." + host))
        fits.append(F.when(on_host & F.startswith("path", F.lit(slash + path)), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(verdict, address) rows to the counts of their character runs of each length."""
    counts = np.zeros((2, LONGEST + 1, CELLS), dtype=np.int64)
    for batch in batches:
        blocked = np.array([v == BLOCK for v in batch.column(0).to_pylist()], dtype=bool)
        for first, data, bounds in text_slices(batch.column(1)):
            side = np.repeat(blocked[first : first + len(bounds) - 1], np.diff(bounds)).astype(int)
            for length in range(LONGEST + 1):
                cells = gram_cells(data, bounds, length)
                counts[:, length] += np.bincount(side * CELLS + cells, minlength=2 * CELLS).reshape(2, CELLS)
    cells = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts.ravel()[cells])], names=["cell", "n"])


@dataclass(frozen=True)
class UrlModel:
    """Counts of character runs by side and length, and the score from which an address is accepted."""

    counts: np.ndarray
    threshold: float = 0.0

    def score(self, urls: pa.Array) -> pa.Array:
        """Log-likelihood as an accepted address less that as a rejected one, per character; 0 if empty."""
        out = np.zeros(len(urls))
        for first, data, bounds in text_slices(urls):
            chance = np.full((2, len(data)), 1 / 256)
            # A run's context is the run that ends one character earlier.
            context = [np.append(0, gram_cells(data, bounds, n)[:-1]) if len(data) else [] for n in range(LONGEST)]
            for n in range(1, LONGEST + 1):
                runs = self.counts[:, n][:, gram_cells(data, bounds, n)]
                before = np.maximum(self.counts[:, n - 1][:, context[n - 1]], runs)
                chance = (runs + SMOOTHING * chance) / (before + SMOOTHING)
            sums = np.append(0, np.cumsum(np.log(chance[0] / chance[1])))
            out[first : first + len(bounds) - 1] = np.diff(sums[bounds]) / np.maximum(np.diff(bounds), 1)
        return pa.array(np.round(out, 9))


def fit_urls(labelled: DataFrame, verdict_col: str = "rule_verdict", address_col: str = "address") -> UrlModel:
    """Train on all addresses with a verdict; two tables of fixed size reach the driver.

    The threshold is where held-out allowed and blocked addresses are misjudged at the same
    rate. Without addresses of both kinds every score is 0 and everything is accepted.
    """
    rows = labelled.where(F.col(verdict_col).isNotNull()).select(verdict_col, address_col)
    held_out = F.pmod(F.xxhash64(address_col), F.lit(HOLD_OUT)) == 0
    counted = rows.where(~held_out).mapInArrow(count_batches, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    found = counted.toPandas()
    counts = np.zeros(2 * (LONGEST + 1) * CELLS)
    counts[found["cell"].astype(int)] = found["n"]
    counts = counts.reshape(2, LONGEST + 1, CELLS)
    if not counts.any(axis=(1, 2)).all():
        return UrlModel(np.zeros_like(counts))
    step = F.round(F.arrow_udf(UrlModel(counts).score, "double")(address_col) * STEPS_PER_NAT).cast("int")
    steps = rows.where(held_out).groupBy(step.alias("step")).agg(
        F.count_if(F.col(verdict_col) == ALLOW).alias("allowed"), F.count_if(F.col(verdict_col) == BLOCK).alias("blocked")
    )
    table = np.array([tuple(r) for r in steps.orderBy("step").collect()], dtype=float).reshape(-1, 3)
    if not len(table) or not table[:, 1:].sum(axis=0).all():
        return UrlModel(counts)
    lost = (np.cumsum(table[:, 1]) - table[:, 1]) / table[:, 1].sum()
    passed = 1 - (np.cumsum(table[:, 2]) - table[:, 2]) / table[:, 2].sum()
    at = int(np.argmin(np.maximum(lost, passed)))
    return UrlModel(counts, float(table[at, 0] - 0.5) / STEPS_PER_NAT)


def judge_urls(pages: DataFrame, rules: dict[str, str], url_col: str = "url") -> DataFrame:
    """Append ``host``, ``path``, ``rule`` (or null), ``score`` and ``verdict`` (``allow`` or ``block``).

    The longest fitting rule decides; without one the character models do. An address
    without a host has nothing to fetch and is blocked.
    """
    address = F.concat("host", "path")
    verdicts = F.create_map(*(F.lit(x) for rule in rules.items() for x in rule))
    judged = with_address(pages, url_col).withColumn("rule", matching_rule(rules)).withColumn("address", address)
    judged = judged.withColumn("rule_verdict", F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")]))
    model = fit_urls(judged)
    by_score = F.when((F.col("host") != "") & (F.col("score") >= model.threshold), ALLOW).otherwise(BLOCK)
    return (
        judged.withColumn("score", F.arrow_udf(model.score, "double")("address"))
        .withColumn("verdict", F.coalesce("rule_verdict", by_score))
        .drop("address", "rule_verdict")
    )
