"""Near duplicates against a brute-force comparison of all pairs, on texts made up for the test."""

import random

import numpy as np
import pyarrow as pa

from queuelens.llm.components import connected_components
from queuelens.llm import near_duplicates as search
from queuelens.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id bigint, text string, id string, tokens int"


def word_list(text):
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    return [w for w in lower.split(" ") if w]


def shingle_set(text):
    words = word_list(text or "")
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def smallest_reachable(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 85 * len(sets[a] | sets[b]) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_same_groups_as_brute_force(spark):
    pick = random.Random(3)
    vocabulary = [f"w{i}é" for i in range(500)]
    rows = []
    for _ in range(12):
        base = [pick.choice(vocabulary) for _ in range(pick.choice((4, 6, 80, 400)))]
        for _ in range(5):
            words = list(base)
            for _ in range(pick.choice((0, 1, 2, 3))):
                words[pick.randrange(len(words))] = pick.choice(vocabulary)
            rows.append((len(rows), pick.choice((" ", "\n", " \t")).join(words).upper() if pick.random() < 0.2 else " ".join(words)))
    rows += [(900, None), (901, ""), (902, " \n "), (903, "one"), (904, "One "), (905, "word " * 3000)]
    found = near_duplicates(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == smallest_reachable(rows)


def test_large_group_of_near_copies_stays_together(spark):
    pick = random.Random(5)
    base = [f"b{i}" for i in range(300)]
    rows = []
    for i in range(400):
        words = list(base)
        words[pick.randrange(300)] = f"only{i}"
        rows.append((i, " ".join(words), None, None))
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert [r["component_id"] for r in found.select("component_id").distinct().collect()] == [0]


def test_pairs_at_the_threshold_share_a_node_at_every_depth():
    draw = np.random.default_rng(2)
    tokens = draw.integers(0, 1 << 16, (2, 2000, search.TOKENS)).astype("<u2")
    for similarity in (0.8, 0.85):
        near = np.where(draw.random(tokens[0].shape) < similarity, tokens[0], tokens[1])
        for length in search.PATHS:
            trees = search.trees_needed(length, similarity)
            nodes = []
            for table in (tokens[0], near):
                columns = [pa.array(range(2000)), pa.array([t.tobytes() for t in table]), pa.array([[]] * 2000, pa.list_(pa.int32()))]
                found = search.branch(length, 0, trees)([pa.RecordBatch.from_arrays(columns, names=["id", "tokens", "trees"])])
                nodes.append({(i, n) for part in found for i, n in zip(part["id"].to_pylist(), part["node"].to_pylist())})
            assert len({i for i, _ in nodes[0] & nodes[1]}) >= 0.98 * 2000


def test_empty_table_repeated_rows_and_null_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(7, "a b c d e f", "x", 1)] * 2 + [(None, "a b c d e f", "x", 1), (8, "a b c d e f", "x", 1)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in found if r["doc_id"]) == [
        (7, 7, True),
        (7, 7, True),
        (8, 7, False),
    ]
    assert [(r["component_id"], r["kept"]) for r in found if r["doc_id"] is None] == [(None, True)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    assert found == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 140)}}


def test_pairs_in_crowded_nodes_are_found(spark, monkeypatch):
    """Sixty texts made up for the test share most words; each has one near copy among them."""
    for name, value in (("NODE_DOCS", 4), ("PATHS", (1,)), ("TREES", 3)):
        monkeypatch.setattr(search, name, value)
    shared = " ".join(f"common{i}" for i in range(154))
    rows = [(i, " ".join([shared, *(f"own{i // 2}x{k}" for k in range(14)), f"last{i}"])) for i in range(60)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i, _ in rows}


def test_a_crowd_of_near_copies_does_not_branch_again(spark, monkeypatch):
    """Forty texts made up for the test, each with one word of its own."""
    monkeypatch.setattr(search, "NODE_DOCS", 8)
    lengths = []
    branch = search.branch
    monkeypatch.setattr(search, "branch", lambda length, *rest: lengths.append(length) or branch(length, *rest))
    rows = [(i, " ".join([*(f"common{k}" for k in range(300)), f"own{i}"])) for i in range(40)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["component_id"] for r in found} == {0}
    assert lengths == [search.PATHS[0]]
