"""Vector codes against plain rounds over all vectors and entries. All vectors are made up for the test."""

import math

import numpy as np
import pytest

from queuelens.llm import vector_codes
from queuelens.llm.vector_codes import LARGEST, SCALE, STATE, Displacements, assign_part, compress_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, state string"


def nearest(x, entries):
    distances = ((x[:, None] - entries[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def plain(vectors, rounds=4):
    """Codes, errors and entries of vectors in id order."""
    steps = np.floor(np.array(vectors) * SCALE).astype(np.int64)
    codes, errors, entries = [], 0, []
    for x in np.split(steps, 4, axis=1):
        book = x[:256].copy()
        for _ in range(rounds):
            code, _ = nearest(x, book)
            for entry in set(code):
                book[entry] = x[code == entry].sum(axis=0) // (code == entry).sum()
        code, error = nearest(x, book)
        codes.append(code)
        errors, entries = errors + error, [*entries, book]
    return [bytes(c) for c in np.array(codes, dtype=np.uint8).T], list(errors), np.stack(entries)


def test_codes_equal_plain_rounds(spark):
    pick = np.random.default_rng(7)
    centres = pick.normal(size=(40, 16))
    vectors = np.float32(centres[pick.integers(0, 40, 900)] + pick.normal(size=(900, 16)) / 8)
    vectors[300:420] = vectors[17]
    rows = [(i, v.tolist(), i % 3 or None, "own") for i, v in enumerate(vectors)]
    odd = [None, [math.nan] + [0.0] * 15, [math.inf] * 16, [None] + [0.5] * 15, [LARGEST / SCALE] * 16, [0.1] * 8]
    rows += [(-1 if v is None else 2_000, v, 1, "own") for v in odd]
    codes, codebooks = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = {r["id"]: (bytes(r["code"]), r["error"], r["label"]) for r in codes.collect()}
    code, error, entries = plain(vectors)
    assert found == {i: (c, e, i % 3 or None) for i, (c, e) in enumerate(zip(code, error))}
    assert (codebooks.entries == entries).all()
    assert ((codebooks.decode(code[5]) * SCALE - np.floor(vectors[5] * SCALE)) ** 2).sum() == error[5]


def test_bounds_spare_searches_and_change_nothing():
    pick = np.random.default_rng(3)
    x = pick.integers(-500, 500, (2_000, 8))
    history, state = [x[None, :64].copy()], np.zeros(len(x), dtype=STATE)
    searched = [assign_part(x, history[0][0], state, 0, None)]
    for step in (9, 5, 3, 2, 1):
        # Entries that move back and forth end up near where the bounds were measured.
        history.append(history[0] + step * (-1) ** step)
        searched.append(assign_part(x, history[-1][0], state, 0, Displacements(history, 0)))
        assert (state["code"][:, 0] == nearest(x, history[-1][0])[0]).all()
    assert searched[0] == len(x) and max(searched[2:]) < len(x) / 2


def test_large_components_are_compared_exactly():
    x = np.full((1, 4), LARGEST - 1)
    entries = np.array([[-LARGEST] * 4, [-LARGEST + 1] + [-LARGEST] * 3, [-LARGEST + 1] + [-LARGEST] * 3])
    state = np.zeros(1, dtype=STATE)
    assign_part(x, entries, state, 0, None)
    assert state["code"][0, 0] == 1


def test_few_no_and_uncuttable_vectors(spark):
    few = spark.createDataFrame([(1, [0.5] * 4, 1, ""), (1, [0.5] * 4, 1, "")], SCHEMA)
    assert [(r["code"], r["error"]) for r in compress_vectors(few)[0].collect()] == [(bytearray(4), 0)] * 2
    codes, codebooks = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert codes.collect() == [] and codebooks.entries.size == 0
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [0.5] * 6, 1, "")], SCHEMA))
    assert vector_codes.ENTRIES <= 256
