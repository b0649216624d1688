"""Compress vectors to a few bytes by product quantisation, with exact whole-number results.

A vector is cut into parts, and each part is replaced by the number of its nearest entry in a
codebook of its own. The codebooks are improved in rounds: assign every part, then move each
entry to the mean of its parts.

Most parts keep their entry from one round to the next, and bounds on distances prove it
without a search. A bound is stored with the round in which it was measured. As all earlier
codebooks are retained, it is carried to the present round by the entry's true displacement
since then, which is at most the sum of its moves and often far less. Only parts whose
bounds leave a doubt are compared with all entries again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.llm.tables import written

PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Components are counted in steps of this part of one.
SCALE = 1024
# Components from this number of steps on are treated as not finite: squares would leave 64 bits.
LARGEST = 1 << 24
# Parts compared with all entries at a time.
BLOCK_ROWS = 4096
# Stored bounds are 32-bit numbers; this much between them outweighs their rounding.
MARGIN = 1e-5

# The entry of each part; how far it is at most and any other at least; the rounds of both measurements.
STATE = np.dtype([("code", "u1", PARTS), ("upper", "<f4", PARTS), ("lower", "<f4", PARTS), ("near_at", "u1", PARTS), ("far_at", "u1", PARTS)])


def whole_steps(vector: str) -> Column:
    """Components rounded down to whole steps; null for a vector that is null or has a null, non-finite or too large one."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / SCALE))
    return F.when(fits, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int")))


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row to every entry."""
    largest = max(int(np.abs(x).max(initial=0)), int(np.abs(entries).max(initial=0)))
    if 4 * largest**2 * x.shape[1] < 1 << 53:
        # Floating point is exact in this range, and much faster.
        x, entries = x.astype(np.float64), entries.astype(np.float64)
    return (x * x).sum(axis=1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(axis=1)


class Displacements:
    """How far each entry of one part is from where it was in every earlier round."""

    def __init__(self, history: list[np.ndarray], part: int) -> None:
        steps = np.stack([history[-1][part] - old[part] for old in history]).astype(np.float64)
        self.own = np.sqrt((steps * steps).sum(axis=2))
        # Two entries that never move stand in where there are fewer.
        reach = np.pad(self.own, ((0, 0), (0, 2)))
        order, rounds = np.argsort(reach, axis=1), np.arange(len(history))
        self.farthest = order[:, -1]
        self.most, self.second = reach[rounds, self.farthest], reach[rounds, order[:, -2]]

    def of_others(self, code: np.ndarray, since: np.ndarray) -> np.ndarray:
        """The largest displacement among all entries but the part's own."""
        return np.where(self.farthest[since] == code, self.second[since], self.most[since])


def assign_part(x: np.ndarray, entries: np.ndarray, state: np.ndarray, part: int, moved: Displacements | None) -> int:
    """Update one part's columns of ``state`` to its nearest entries; returns how many rows had to be searched."""
    code, upper, lower, near_at, far_at = (state[name][:, part] for name in STATE.names)
    now, search = 0, np.arange(len(x))
    if moved is not None:
        now = len(moved.own) - 1
        least = lower * (1 - MARGIN) - moved.of_others(code, far_at)
        unsure = np.flatnonzero((upper + moved.own[near_at, code]) * (1 + MARGIN) + MARGIN >= least)
        # Measure the own entry before all others.
        gap = (x[unsure] - entries[code[unsure]]).astype(np.float64)
        upper[unsure], near_at[unsure] = np.sqrt((gap * gap).sum(axis=1)), now
        search = unsure[upper[unsure] * (1 + MARGIN) + MARGIN >= least[unsure]]
    for i in range(0, len(search), BLOCK_ROWS):
        rows = search[i : i + BLOCK_ROWS]
        distances = squared_distances(x[rows], entries)
        best = distances.argmin(axis=1)
        at = np.arange(len(rows))
        code[rows], upper[rows] = best, np.sqrt(distances[at, best])
        distances[at, best] = distances.max(axis=1)
        lower[rows] = np.sqrt(distances.min(axis=1))
    near_at[search] = far_at[search] = now
    return len(search)


def part_values(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of vectors as (row, part, position) whole numbers."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), PARTS, width)


ASSIGNED = ["id", "label", "vector", "state", "part", "entry", "n", "sums"]
SUM_KINDS = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()))


def assign(history: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that assigns (id, label, vector, state) rows to the newest codebooks.

    After the rows come the sums of the vectors by part and entry.
    """
    book = history[-1]
    n_entries, width = book.shape[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moved = [Displacements(history, part) for part in range(PARTS)] if len(history) > 1 else [None] * PARTS
        sums = np.zeros((PARTS, n_entries, width), dtype=np.int64)
        counts = np.zeros((PARTS, n_entries), dtype=np.int64)
        for batch in batches:
            vectors = part_values(batch.column(2), width)
            state = np.zeros(len(batch), dtype=STATE)
            if len(history) > 1:
                state = np.frombuffer(b"".join(batch.column(3).to_pylist()), dtype=STATE).copy()
            for part in range(PARTS):
                assign_part(vectors[:, part], book[part], state, part, moved[part])
                np.add.at(sums[part], state["code"][:, part], vectors[:, part])
                counts[part] += np.bincount(state["code"][:, part], minlength=n_entries)
            no_sums = [pa.nulls(len(batch), kind) for kind in SUM_KINDS]
            states = pa.array([row.tobytes() for row in state], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], states, *no_sums], names=ASSIGNED)
        part, entry = np.nonzero(counts)
        if len(part):
            found = (part, entry, counts[part, entry], list(sums[part, entry]))
            no_rows = [pa.nulls(len(part), column.type) for column in batch.columns[:3]]
            columns = [*no_rows, pa.nulls(len(part), pa.binary()), *map(pa.array, found, SUM_KINDS)]
            yield pa.RecordBatch.from_arrays(columns, names=ASSIGNED)

    return run


def encode(history: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that gives (id, label, vector, state) rows their final code, one byte a part, and its squared error."""
    book = history[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moved = [Displacements(history, part) for part in range(PARTS)]
        for batch in batches:
            vectors = part_values(batch.column(2), book.shape[2])
            state = np.frombuffer(b"".join(batch.column(3).to_pylist()), dtype=STATE).copy()
            error = np.zeros(len(batch), dtype=np.int64)
            for part in range(PARTS):
                assign_part(vectors[:, part], book[part], state, part, moved[part])
                gap = vectors[:, part] - book[part][state["code"][:, part]]
                error += (gap * gap).sum(axis=1)
            codes = pa.array([code.tobytes() for code in state["code"]], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], codes, pa.array(error)], names=["id", "label", "code", "error"])

    return run


@dataclass(frozen=True)
class Codebooks:
    """Entries of all parts, as whole steps: (part, entry, position)."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers with commas between them."""
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def decode(self, code: bytes) -> np.ndarray:
        """The vector that a code stands for."""
        return np.concatenate([self.entries[part, entry] for part, entry in enumerate(code)]) / SCALE


def moved_entries(assigned: DataFrame, book: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; entries without parts stay."""
    # At most one row for each part and entry reaches the driver.
    sums = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(book.shape[2])]
    book = book.copy()
    for part, entry, n, *totals in assigned.where("part is not null").groupBy("part", "entry").agg(F.sum("n"), *sums).collect():
        book[part, entry] = np.array(totals, dtype=np.int64) // n
    return book


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", rounds: int = ROUNDS
) -> tuple[DataFrame, Codebooks]:
    """Codes for all usable vectors: ``id``, ``label``, ``code`` (one byte a part) and ``error``; and the codebooks.

    ``error`` is the squared distance between vector and code, in steps. The codebooks start
    as the vectors with the smallest ids, so every run gives the same codes; with fewer
    vectors than entries, each vector is an entry.

    Vectors that are null or empty, or hold a null, non-finite or too large component
    (see :data:`LARGEST`), are left out, as are those of another length than the vector with the
    smallest id. That length must be a multiple of the number of parts. Rows that repeat an
    id each get their code. An empty table gives empty codebooks.
    """
    kept = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole_steps(vector_col).alias("vector"))
    rows = written(kept.where("size(vector) > 0").withColumn("state", F.lit(None).cast("binary")), "vectors")
    length = rows.agg(F.min(F.struct("id", "vector")).alias("least")).select(F.size("least.vector")).first()[0] or 0
    if length % PARTS:
        raise ValueError(f"vectors of {length} components cannot be cut into {PARTS} equal parts")
    rows = rows.where(F.size("vector") == length)
    first = [row["vector"] for row in rows.orderBy("id", "vector").select("vector").limit(ENTRIES).collect()]
    first = np.array(first, dtype=np.int64).reshape(len(first), PARTS, length // PARTS)
    history = [np.ascontiguousarray(first.transpose(1, 0, 2))]
    names = {field.name: field.dataType.simpleString() for field in rows.schema}
    schema = f"id {names['id']}, label {names['label']}, vector array<int>, state binary, part int, entry int, n bigint, sums array<bigint>"
    for _ in range(rounds):
        assigned = written(rows.mapInArrow(assign(history), schema), "assigned")
        history.append(moved_entries(assigned, history[-1]))
        rows = assigned.where("part is null").select("id", "label", "vector", "state")
    codes = rows.mapInArrow(encode(history), f"id {names['id']}, label {names['label']}, code binary, error bigint")
    return written(codes, "vector-codes"), Codebooks(history[-1])
