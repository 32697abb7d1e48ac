"""The corpus pipeline on small made-up documents with columns whose names operators also use."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

HEX = "0123456789abcdef01234567"  # made up for this test
COLUMNS = ("doc_id long, source string, lang string, n_chars long, text string, "
           "score string, n_words string, hits string, spans string, base_spans string, document string")


def documents():
    draw = random.Random(4)
    nouns = [f"{a}{b}" for a in ("gar", "riv", "hou", "win", "sto") for b in ("den", "er", "se", "ter", "ry")]

    def story(n):
        return " ".join(f"the {draw.choice(nouns)} near the {draw.choice(nouns)} was quiet." for _ in range(n))

    texts = {i: story(12) for i in range(60)}
    texts |= {100 + i: f"BUY!! NOW!! {i} $$$ *** ### CHEAP!! {i} " * 5 for i in range(20)}
    question = "which of the old bridges over the river was built before the mill and the tower"
    texts |= {200: texts[3], 201: question, 202: f"{story(12)} token={HEX} {story(2)}", 203: None, 204: ""}
    rows = [(i, None if i % 7 == 0 else f"s{i % 3}", "en", len(t or ""), t, "a", "b", "c", "d", "e", "f") for i, t in texts.items()]
    return [*rows, rows[5], (None, None, None, None, story(12), *"abcdef")], question


def write(spark, folder, rows, question):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i in (*range(60), *range(100, 120))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    rows, question = documents()
    folder = write(spark, tmp_path, rows, question)
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns
        kept[name] = docs.collect()
        docs = spark.createDataFrame(kept[name], COLUMNS)
        assert all((r.score, r.n_words, r.hits, r.spans, r.base_spans, r.document) == tuple("abcdef") for r in kept[name]), name
    good, apart, clean, masked = ([r.doc_id for r in x] for x in kept.values())
    assert set(range(60)) <= set(good) and not set(range(100, 120)) & set(good) and good.count(5) == 2
    assert 200 in good and 200 not in apart and 3 in apart and None in apart
    assert 201 in apart and set(apart) - set(clean) == {201}
    assert sorted(masked, key=str) == sorted(clean, key=str)
    text = {r.doc_id: r for r in kept["secret scans"]}[202]
    assert HEX not in text.text and "[secret]" in text.text and text.n_chars == len(text.text)
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.count() == len(clean) and mixed.agg(F.sum("taken")).first()[0] > 0


def test_an_empty_table_stays_empty(spark, tmp_path):
    folder = write(spark, tmp_path, [], "any question")
    assert corpus_pipeline.run(spark, folder).count() == 0
