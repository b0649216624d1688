"""The pipeline's stages on a small corpus made up for the test."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    pick = random.Random(1)
    words = "calm boats day still sing home water light stone river wind never often slowly under over again about green house".split()
    text = lambda: ". ".join(" ".join(pick.choice(words) + "aeiou"[pick.randrange(5)] for _ in range(9)) for _ in range(6)) + "."
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, signals string, size string, row int"
    make = lambda i, t: (i, t, "en", f"s{i % 3}", len(t or ""), "own", "own", 4)
    rows = [make(i, text()) for i in range(40)]
    item = text()
    rows += [make(40, rows[0][1]), make(41, f"{text()} {item}"), make(42, None), make(43, "x### y$$$ z%%% " * 9), rows[1]]
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame(rows, schema)
    left = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == [c.split()[0] for c in schema.split(", ")]
        left.append(sorted(r["doc_id"] for r in docs.collect()))
    assert left == [[0, 1, *range(1, 42)], list(range(40)) + [41], list(range(40))]
    for name, stage in corpus_pipeline.STAGES[3:]:
        docs = stage(spark, docs, str(tmp_path)).cache()
    assert {(r["signals"], r["size"], r["row"]) for r in docs.collect()} == {("own", "own", 4)}
    assert docs.columns[-1] == "shard"
    assert docs.where("n_chars != length(text)").count() == 0


def test_near_copies_at_four_fifths_are_dropped(spark, tmp_path):
    # 100 shingles each; one replaced word changes five: 90 of 110 are shared, then 85 of 115.
    words = [f"w{i}" for i in range(104)]
    replaced = lambda *at: " ".join("other" if i in at else w for i, w in enumerate(words))
    docs = spark.createDataFrame([(1, replaced()), (2, replaced(20, 60)), (3, replaced(30, 50, 80))], "doc_id bigint, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_one_of_each(spark, docs, str(tmp_path)).collect()) == [1, 3]
