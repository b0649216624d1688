"""Corpus operators on small rows made up for the test, with results worked out by hand or by plain code."""

import base64
import hashlib
import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from queuelens.functions.sizing import scratch_path
from queuelens.llm.decontamination import LEAST_WORDS, MASKS, OVERLAP_SHARE, OVERLAP_WORDS, find_leaks
from queuelens.llm.language_id import fit_languages, with_language
from queuelens.llm.licenses import find_licenses
from queuelens.llm.personal_data import best_spans, find_spans, fit_spans, proposals, redacted, span_list, with_personal_data
from queuelens.llm.quality_rules import fit_rules, judge_quality, with_signals
from queuelens.llm.sharding import fill_table, shard_documents
from queuelens.llm.source_mix import (
    measure_documents,
    mix_sources,
    mix_thresholds,
    repeat_documents,
    rotating_weights,
)
from queuelens.llm.url_filter import judge_urls
from queuelens.llm.warc import buffered, read_archives, write_archives

DOCS = "doc_id bigint, text string, source string"
ITEM = "the quick brown fox jumps over the lazy dog while seven grey cats watch from a warm old roof"


def test_leaks_with_replaced_words_but_not_clean_texts(spark):
    words = ITEM.split()
    words[6], words[14] = "some", "cold"
    docs = [
        (1, f"before it, {ITEM.upper()}! after"),
        (2, "x y " + " ".join(words)),
        (3, "the quick brown fox sat down and the lazy dog slept " * 40),
        (4, None),
        (5, ""),
        (1, f"before it, {ITEM.upper()}! after"),
        (None, ITEM),
    ]
    benchmark = [(10, ITEM), (11, None), (12, "too short to tell"), (10, ITEM)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(benchmark, "item_id bigint, text string"))
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found.collect()} == {(1, 10, 2), (2, 10, 2), (None, 10, 0)}
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), nothing).collect() == []


def test_leaks_with_every_fourth_or_fifth_word_replaced(spark):
    docs = [(n, " ".join("other" if i % n == n - 1 else w for i, w in enumerate(ITEM.split()))) for n in (3, 4, 5)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame([(10, ITEM)], "item_id bigint, text string"))
    assert {(r["doc_id"], r["first_word"]) for r in found.collect()} == {(4, 0), (5, 0)}


def test_a_long_text_full_of_leaks_fits_in_memory(spark):
    # One text made up for the test: 38,000 words in which the item comes 2,000 times.
    docs = spark.createDataFrame([(1, f"{ITEM} " * 2_000), (2, None)], "doc_id bigint, text string")
    found = find_leaks(docs, spark.createDataFrame([(10, ITEM)], "item_id bigint, text string")).collect()
    assert [tuple(r) for r in found] == [(1, 10, 0, 16, 16)]


def test_every_stretch_that_counts_as_a_leak_holds_a_mask():
    for n in range(LEAST_WORDS, OVERLAP_WORDS + 1):
        for replaced in combinations(range(n), int(n * (1 - OVERLAP_SHARE))):
            assert any(
                all(i + k not in replaced for k, c in enumerate(mask) if c == "1")
                for mask in MASKS
                for i in range(n - len(mask) + 1)
            )


def test_mix_meets_its_targets_and_repeats_whole_documents(spark):
    sizes = {"a": 3, "b": 7, None: 5, "c": 0}
    rows = [(100 * k + i, "w " * n * (i % 4 + 1), s) for k, (s, n) in enumerate(sizes.items()) for i in range(60)]
    rows += [(999, None, "a")]
    measured = measure_documents(spark.createDataFrame(rows, DOCS))
    mixed = mix_sources(measured, mix_thresholds(measured, rotating_weights(measured))).cache()
    assert mixed.count() == len(rows)
    assert mixed.where("taken > 2 * size").count() == 0
    by_source = {r["source"]: r for r in mixed.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    total = sum(r["size"] for r in by_source.values())
    assert total == 15 * 150
    # Weights are a 3, b 1, c 2, null 3: a and null reach twice their size, b takes the rest.
    assert {s: r["target"] for s, r in by_source.items()} == pytest.approx({"a": 900, None: 1500, "c": 0, "b": 975})
    assert all(abs(r["taken"] - r["target"]) <= 1 for r in by_source.values())
    again = repeat_documents(mixed)
    words = {r[0]: r[1] for r in again.groupBy("source").agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).collect()}
    # Documents are whole, so a source can miss its words by half of its longest document.
    for source, row in by_source.items():
        longest = measured.where(F.col("source").eqNullSafe(F.lit(source))).agg(F.max("size")).first()[0]
        assert abs(words.get(source, 0) - row["taken"]) <= longest / 2
    assert again.join(measured, ["doc_id", "text"], "left_anti").where("text is not null").count() == 0
    empty = measured.limit(0)
    assert mix_sources(empty, mix_thresholds(empty, rotating_weights(empty))).collect() == []


def test_quality_rules_keep_prose_and_reject_junk(spark):
    prose = "It was a calm day and the boats lay still. Nobody spoke for a while, and then {} began to sing of home."
    junk = "buy$$$ now### {}%%% cheap*** pills&&& win<<< cash||| fast$$$ click### here%%% best*** deal&&&"
    rows = [(i, prose.format(f"person {chr(97 + i % 26)}"), "s") for i in range(80)]
    rows += [(100 + i, junk.format(chr(97 + i % 26)), "s") for i in range(20)]
    rows += [(200, None, None), (201, "", "s"), (202, "few words only", "s"), (203, "again and again it goes " * 30, "s")]
    measured = with_signals(spark.createDataFrame(rows, DOCS))
    found = {r["doc_id"]: r for r in judge_quality(measured, fit_rules(measured)).collect()}
    assert all(found[i]["kept"] for i in range(80))
    assert not any(found[i]["kept"] for i in [*range(100, 120), 200, 201, 202, 203])
    assert found[203]["signals"]["n_repeat_words"] == 150 and found[203]["base_failed"]
    assert found[200]["signals"]["n_words"] == 0
    empty = measured.limit(0)
    assert judge_quality(empty, fit_rules(empty)).collect() == []


def test_personal_data_spans_and_redaction(spark):
    rows = [
        (1, "é mail a.b@c-d.org or b@x, at 10.0.0.255 not 10.0.0.256", "s"),
        (2, "card 4111 1111-1111 1111 or 4111111111111112, +1 (555) 010-9999.", "s"),
        (3, "jo.li (at) mail (dot) org; phone 555-010-1234", "s"),
        (4, None, "s"),
        (5, "@ " * 3000 + "9" * 9000 + "a" * 50000, "s"),
    ]
    found = with_personal_data(spark.createDataFrame(rows, DOCS))
    found = found.select("doc_id", span_list(F.col("personal")).alias("spans"), redacted(F.col("text"), F.col("personal")).alias("clean"))
    found = {r["doc_id"]: r for r in found.collect()}
    assert found[1]["spans"] == "email:7:18,ip:30:40"
    assert found[2]["spans"] == "card:5:24,phone:46:63"
    assert found[3]["clean"] == "[contact]; phone [number]"
    assert found[4]["spans"] == "" and found[4]["clean"] is None
    assert found[5]["spans"] == ""


def spans_of(text):
    found = find_spans(fit_spans())(pa.array([text]))[0].as_py()
    return [text[s["start"] : s["end"]] for s in found]


def test_overlapping_proposals_leave_whole_numbers():
    """All numbers are made up."""
    expected = {
        "tel 0211 / 123456": ["0211 / 123456"],
        "call 555 - 123 - 4567": ["555 - 123 - 4567"],
        "555-123-4567 555-987-6543": ["555-123-4567", "555-987-6543"],
        "call (212) 555-0199, (212) 555-0188": ["(212) 555-0199", "(212) 555-0188"],
        "1 2 3 4 5 6 7 8 9 10 11 12": [],
        "on 2020-01-05 at 10:30:22, order 12345678": [],
        "a" * 200 + ".b (at) mail (dot) org": ["a" * 200 + ".b (at) mail (dot) org"],
    }
    assert {text: spans_of(text) for text in expected} == expected
    assert len(proposals("555-123-4567 555-987-6543")) > 5


def test_numbers_of_shapes_not_learned_from_are_found():
    pick, found = random.Random(3), 0
    shapes = ["0## ### ## ##", "(0##) #######", "###/###-####", "###-####-####", "0####-#####", "### #### ####"]
    for i in range(300):
        number = "".join(pick.choice("23456789") if c == "#" else c for c in shapes[i % len(shapes)])
        found += number in spans_of(f"{pick.choice(['my number is ', 'tel. ', 'call '])}{number}{pick.choice(['.', ' today', ''])}")
    assert found >= 240


def test_best_spans_equal_a_search_of_all_sets():
    pick = random.Random(1)
    for _ in range(300):
        spans = [(s, 4, s + pick.randrange(1, 6), float(pick.randrange(1, 9))) for s in (pick.randrange(12) for _ in range(pick.randrange(7)))]
        sets = (c for n in range(len(spans) + 1) for c in combinations(spans, n))
        apart = (c for c in sets if all(a[2] <= b[0] or b[2] <= a[0] for a, b in combinations(c, 2)))
        worth = {s[:3]: 0.0 for s in spans}
        for s in spans:
            worth[s[:3]] = max(worth[s[:3]], s[3])
        chosen = best_spans(spans)
        assert all(a[2] <= b[0] or b[2] <= a[0] for a, b in combinations(chosen, 2))
        assert sum(worth[s] for s in chosen) == max(sum(s[3] for s in c) for c in apart)


def test_archives_round_trip_in_small_ranges(spark):
    rows = [(i, f"http://x.org/é {i}", f"<p>{'text ' * (i % 7)}</p>" if i % 5 else None) for i in range(60)]
    rows += [(100, None, "\x1f\x8b\x08 WARC/1.1 " * 50), (101, "http://x.org", "long " * 400_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    files = write_archives(pages, scratch_path(spark, "warc-test"))
    found = {int(r["record_id"]): r for r in read_archives(files, split_bytes=700).collect()}
    assert len(found) == len(rows) == read_archives(files).count()
    bodies = {i: (html or "").encode() for i, _, html in rows}
    for i, url, _ in rows:
        largest = max(k for k in bodies if bodies[k] == bodies[i])
        r = found[i]
        assert r["url"] == url
        assert r["payload_bytes"] == len(bodies[i])
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(bodies[i]).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (("response", None) if i == largest else ("revisit", str(largest)))
        assert r["payload"] == (bodies[i] if i == largest else None)
    assert read_archives(write_archives(pages.limit(0), scratch_path(spark, "warc-test"))).collect() == []


def test_url_rules_and_models(spark):
    rules = {"com/": "allow", "a.com/en/": "block", "www.a.com/en/": "allow"}
    urls = [f"https://good{i}.com/news/{i}" for i in range(60)] + [f"http://a.com/en/casino-{i}" for i in range(60)]
    odd = ["HTTP://WWW.A.COM/en/x?y", "http://b.a.com/en/", "http://ba.com/en/", "http://x.com", "casino", None, "http://good.org/news/5", "http://x.org/en/casino-7", "x://h?a/b"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls + odd)], "page_id int, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert [found[len(urls) + i] for i in range(len(odd))] == [
        ("www.a.com", "/en/x", "www.a.com/en/", "allow"),
        ("b.a.com", "/en/", "a.com/en/", "block"),
        ("ba.com", "/en/", "com/", "allow"),
        ("x.com", "", None, found[len(urls) + 3][3]),
        ("", "", None, "block"),
        ("", "", None, "block"),
        ("good.org", "/news/5", None, "allow"),
        ("x.org", "/en/casino-7", None, "block"),
        ("h", "", None, found[len(urls) + 8][3]),
    ]
    assert judge_urls(pages.limit(0), rules).collect() == []


def test_languages_of_whole_and_mixed_texts(spark):
    known = {"en": "the boats lay still and nobody spoke for a while ", "de": "die boote lagen still und niemand sprach eine weile ", "ru": "лодки стояли тихо и никто не говорил "}
    train = spark.createDataFrame([(t * 5, k) for k, t in known.items()] + [("x", None), (None, "en")], "text string, lang string")
    model = fit_languages(train)
    rows = [(1, "nobody spoke"), (2, known["de"] * 2 + known["en"]), (3, "никто"), (4, None), (5, "12 — 34!"), (6, "")]
    found = {r["doc_id"]: r["language"] for r in with_language(spark.createDataFrame(rows, "doc_id int, text string"), model).collect()}
    assert [found[i]["lang"] for i in range(1, 7)] == ["en", "de", "ru", "und", "und", "und"]
    assert [(s["lang"], s["n_words"]) for s in found[2]["spans"]] == [("de", 18), ("en", 10)]
    assert found[4]["share"] == 0 and found[1]["share"] == 1
    none = fit_languages(train.limit(0))
    assert with_language(spark.createDataFrame(rows, "doc_id int, text string"), none).where("language.lang != 'und'").count() == 0


def test_only_texts_without_letters_have_no_language(spark):
    train = spark.createDataFrame([("the boats lay still " * 9, "en"), ("die boote lagen still " * 9, "de")], "text string, lang string")
    texts = ["😀😀 👍", "。！？", "١٢٣", "×÷", "！１２", "\u0301", " ", "ⵜⴰⵎⴰⵣⵉⵖⵜ", "𐌰𐌱", "µ", "日本語", "a"]
    found = with_language(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), fit_languages(train))
    langs = [r["language"]["lang"] for r in found.orderBy("doc_id").collect()]
    assert langs[:7] == ["und"] * 7 and not set(langs[7:]) - {"en", "de"}


def test_license_notices_within_lines_and_versions_apart(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    expected = {
        "Copyright 2020 Foo Inc. Released under the MIT License. See the LICENSE file.": "MIT",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
        "This work is licensed under the GNU General Public License, version 2 or later.": "GPL-2.0-or-later",
        gnu.format("program", "Affero General", 3): "AGPL-3.0-or-later",
        gnu.format("library", "Lesser General", "2.1"): "LGPL-2.1-or-later",
        gnu.format("program", "General", 3): "GPL-3.0-or-later",
        "Licensed under CC BY 3.0.": "CC-BY-3.0",
        "all texts here are licensed under cc by-nc-sa 2.5, and so on " + "for a while " * 9_000: "CC-BY-NC-SA-2.5",
        "Licensed under CC BY 7.0.": None,
        "The driver's license was valid under the general rules of version 3 of the public code.": None,
    }
    rows = [(i, text, "own") for i, text in enumerate(expected)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id int, text string, license string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(i, name) for i, name in enumerate(expected.values()) if name}
    assert find_licenses(spark.createDataFrame([], "doc_id int, text string")).collect() == []


def test_small_records_share_reads(tmp_path):
    path = tmp_path / "some.bin"
    path.write_bytes(bytes(range(256)) * 20_000)

    class Counted:
        def __init__(self, file):
            self.file, self.bytes, self.seek = file, 0, file.seek

        def read(self, n):
            data = self.file.read(n)
            self.bytes += len(data)
            return data

    with open(path, "rb") as file:
        counted = Counted(file)
        read_at = buffered(counted)
        assert all(read_at(at, 1 << 16)[:2] == bytes([at % 256, (at + 1) % 256]) for at in range(0, 5_000_000, 250))
    assert counted.bytes < 1.1 * path.stat().st_size


def test_license_notices(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:"
    rows = [
        (1, "intro\n  licensed under the APACHE license version 2.0\nend"),
        (2, f"Some Tool\n\n{grant}\n\nmore"),
        (3, "the licence of the old bridge was under review in the town"),
        (4, None),
        (5, ""),
        (6, "Licensed under CC BY-NC 4.0."),
    ]
    found = find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(1, "Apache-2.0"), (2, "MIT"), (6, "CC-BY-NC-4.0")}


def test_lookup_table_is_even_and_stable(spark):
    names = [f"s{i}" for i in range(7)]
    table = fill_table(names, 997)
    assert max(map(table.count, range(7))) - min(map(table.count, range(7))) <= 1
    fewer = fill_table(names[:-1], 997)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 6)
    assert moved < 0.1 * 997
    with pytest.raises(ValueError):
        fill_table([])
    rows = [(i, "t", "x") for i in range(2000)] + [(None, "t", "x"), (None, None, "x"), (5, "other", "x")]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id bigint, text string, shard string"), names, size=997).collect()
    assert len(placed) == len(rows) and {r["shard"] for r in placed} == set(names)
    assert len({r["shard"] for r in placed if r["doc_id"] == 5}) == 1
