"""Licence notices anywhere in documents, found by comparing passages with licence templates.

Texts and templates are reduced to lower-case words. Their word bigrams are compared by the
Dice coefficient, twice the shared bigrams over the sum of both sizes. A passage is a window
of a template's length, laid so that a telling bigram of the template meets the same one in
the text; no match can miss all of these bigrams. Shorter windows at the end of a text are
left out by their size before anything is compared.

Templates of one family differ in few words, so the words that tell them apart, such as
"lesser" or a version number, must agree exactly.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GNU = {"GPL": ("General", ("1", "2", "3")), "LGPL": ("Lesser General", ("2.1", "3")), "AGPL": ("Affero General", ("3",))}
GNU_NOTICES = {
    "only": ["licensed under the GNU {name} Public License, version {v}.", "under the terms of the GNU {name} Public License version {v} as published by the Free Software Foundation."],
    "or-later": [
        "licensed under the GNU {name} Public License, version {v} or later.",
        "you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {v} of the License, or (at your option) any later version.",
    ],
}
CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CREATIVE_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
# Wordings of common licence notices and grants, with their SPDX names.
OTHERS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]
# Where the first licence's notice is part of the second's, only the second is reported.
PARTS = {"BSD-2-Clause": "BSD-3-Clause"}
# Besides numbers, the words that tell the licences of one family apart.
DECISIVE = ["affero", "lesser", "later", "by", "sa", "nc", "nd", "sharealike", "noncommercial", "noderivatives", "mit", "apache", "bsd", "mozilla", "eclipse"]


def common_templates() -> list[tuple[str, str]]:
    """SPDX names and wordings of common notices."""
    found = list(OTHERS)
    for (family, (name, versions)), (kind, wordings) in product(GNU.items(), GNU_NOTICES.items()):
        spdx = lambda v: f"{family}-{v if '.' in v else v + '.0'}-{kind}"
        found += [(spdx(v), wording.format(name=name, v=v)) for v, wording in product(versions, wordings)]
    for (short, long), v in product(CREATIVE.items(), CREATIVE_VERSIONS):
        name = f"CC-{short}-{v}"
        found += [(name, f"Licensed under CC {short} {v}."), (name, f"licensed under a Creative Commons {long} {v} {'International' if v == '4.0' else 'Unported'} License.")]
    return found


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _pairs(words: Column, join) -> Column:
    """Neighbouring words, joined."""
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), join)


def _bigrams(words: Column) -> Column:
    return F.array_distinct(_pairs(words, lambda a, b: F.concat_ws(" ", a, b)))


def _decisive(words: Column) -> Column:
    """The words of a passage that must agree with a template's."""
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w.isin(DECISIVE) | w.rlike(r"^\p{N}+$"))))


def _template_keys(known: DataFrame, least: float) -> DataFrame:
    """Telling bigrams of each template, hashed, with their place in it.

    A match shares at least so many bigrams that it cannot miss all of those listed. The
    longest are chosen, as long words are rare ones.
    """
    size = F.size("template")
    must_share = F.ceil(size * least / (2 - least)).cast("int")
    places = F.transform(_pairs(F.col("words"), lambda a, b: F.struct((F.length(a) + F.length(b)).alias("n"), F.xxhash64(a, b).alias("bigram"))), lambda p, i: F.struct(p["n"], p["bigram"], i.alias("place")))
    # Every occurrence of a repeated bigram counts as one to miss.
    telling = F.slice(F.reverse(F.array_sort(places)), 1, F.size("words") - must_share)
    return known.withColumn("key", F.explode(telling)).select("license", "template", "decisive", F.size("words").alias("length"), "key.bigram", "key.place")


def find_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str]] | None = None,
    least: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licences whose notice a document contains, one row for each document and licence.

    Returns ``id_col``, ``license``, ``dice`` (of the closest passage) and ``passage`` (its
    words). ``templates`` are names and wordings of two words or more, by default
    :func:`common_templates`. Where several licences claim the same words, the one that shares
    most bigrams counts; among equals the first by name. Null and empty texts match nothing.
    Repeated rows count once.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(templates or common_templates(), "license string, wording string").withColumn("words", _words(F.col("wording")))
    known = known.where(F.size("words") > 1).withColumn("template", _bigrams(F.col("words"))).withColumn("decisive", _decisive(F.col("words")))
    texts = docs.select(F.col(id_col).alias("doc"), _words(F.col(text_col)).alias("words")).where(F.size("words") > 1)
    hits = texts.select("doc", "words", F.posexplode(_pairs(F.col("words"), lambda a, b: F.xxhash64(a, b))).alias("at", "bigram"))
    start = F.greatest(F.col("at") - F.col("place"), F.lit(0))
    windows = hits.join(F.broadcast(_template_keys(known, least)), "bigram").select(
        "doc", "at", "license", "template", "decisive", F.slice("words", start + 1, F.col("length")).alias("window")
    )
    windows = windows.where(_decisive(F.col("window")) == F.col("decisive")).withColumn("found", _bigrams(F.col("window")))
    shared = F.size(F.array_intersect("found", "template"))
    close = windows.withColumn("shared", shared).withColumn("dice", 2 * shared / (F.size("found") + F.size("template"))).where(F.col("dice") >= least)
    claims = F.min(F.struct(-F.col("shared"), -F.col("dice"), "license", "dice", F.array_join("window", " ").alias("passage")))
    best = close.groupBy("doc", "at").agg(claims.alias("best"))
    found = best.groupBy("doc", "best.license").agg(F.max(F.struct("best.dice", "best.passage")).alias("top"))
    # At most one row for each licence of a document.
    names = F.collect_set("license").over(Window.partitionBy("doc"))
    covered = [(F.col("license") == part) & F.array_contains(names, whole) for part, whole in PARTS.items()]
    return (
        found.withColumn("covered", F.greatest(F.lit(False), *covered))
        .where(~F.col("covered"))
        .select(F.col("doc").alias(id_col), "license", "top.dice", "top.passage")
    )

