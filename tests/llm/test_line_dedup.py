"""Repeated lines against a plain version that holds all documents in memory. All texts are made up for the test."""

from collections import defaultdict

import pytest

from queuelens.llm import line_dedup
from queuelens.llm.line_dedup import line_bitmaps, without_repeated_lines

MENU = "Home | News | About us | Contact | Imprint | Terms"
NOTICE = "Élan vital: this site uses cookies, see the notice below"
SCHEMA = "doc_id bigint, text string, keep string, key string, n_lines int"


def key(line):
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return line.strip(" \t\n\v\f\r").translate(str.maketrans(upper, upper.lower()))


def plain(rows):
    """Texts by id, without the long lines that five documents or more hold, except in the largest of them."""
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    drops = lambda i, k: len(k) >= 40 and len(holders[k]) >= 5 and max(holders[k]) != i
    return {i: "\n".join(line for line in (text or "").split("\n") if not drops(i, key(line))) for i, text, *_ in rows}


def rows():
    texts = {
        1: f"{MENU}\nown words of the first\n{NOTICE}",
        2: f"  {MENU.upper()}\t\nsecond\n\n{NOTICE}\n",
        3: f"{MENU}\n{MENU}\r\nthird",
        4: MENU,
        5: f"{MENU}\n{NOTICE}\n{MENU}",
        6: f"{NOTICE.replace('É', 'é')}\nsame letters but for a capital beyond Z",
        7: None,
        8: "",
        9: "\n\n",
        10: f"{NOTICE}\n" * 3,
        11: "a very long text " * 20_000 + f"\n{MENU[:39]}\n{NOTICE}",
    }
    texts |= {i: MENU[:39] for i in range(12, 20)}
    return [(i, text, "own", "own", -1) for i, text in texts.items()]


@pytest.mark.parametrize("crowded", [line_dedup.CROWDED_LINES, 1])
def test_lines_equal_a_plain_version(spark, monkeypatch, crowded):
    """Also when every hash range counts as crowded and is sliced."""
    monkeypatch.setattr(line_dedup, "CROWDED_LINES", crowded)
    made = rows()
    found = without_repeated_lines(spark.createDataFrame(made, SCHEMA)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == plain(made)
    assert len(found) == len(made)
    for row, (_, text, *_) in zip(sorted(found), made):
        assert row["n_lines"] == len((text or "").split("\n"))
        assert row["n_lines"] - row["n_dropped"] == (sum(run["lines"] for run in row["keep"]) if row["keep"] is not None else row["n_lines"])
        assert row["key"] == "own"


def test_repeated_ids_count_once_and_null_ids_come_first(spark):
    made = [(1, MENU)] * 4 + [(2, MENU), (3, MENU), (None, f"x\n{MENU}")]
    docs = spark.createDataFrame(made, "doc_id bigint, text string")
    assert without_repeated_lines(docs).where("n_dropped > 0").count() == 0
    more = docs.union(spark.createDataFrame([(4, MENU), (4, f"{MENU}\nanother text")], "doc_id bigint, text string"))
    left = sorted((r["doc_id"] or 0, r["text"]) for r in without_repeated_lines(more).collect())
    assert left == [(0, "x"), *[(1, "")] * 4, (2, ""), (3, ""), (4, MENU), (4, f"{MENU}\nanother text")]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert line_bitmaps(docs).collect() == without_repeated_lines(docs).collect() == []
