"""The whole corpus pipeline on a small made-up table, and its stages on odd tables."""

import random

import pytest

import corpus_pipeline
from touchline.llm import language_id

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
SOUND = {"aa": "ka lo mi tu ne ro sa vi".split(), "bb": "sch ung ein ich der und wir als".split()}


def prose(r, lang, n):
    return " ".join("".join(r.choices(SOUND[lang], k=2)) for _ in range(n))


def test_each_stage_drops_what_it_should(spark, tmp_path):
    r = random.Random(4)
    texts = {i: prose(r, lang, 80) for i, lang in enumerate(["aa", "bb"] * 40)}
    item = prose(r, "aa", 30)
    odd = {100: texts[3].upper(), 101: texts[4] + " tail", 102: f"{texts[5]} {item}", 103: None, 104: "12 ..", 105: ""}
    rows = [(i, t, None if i % 7 == 0 or i >= 100 else ["aa", "bb"][i % 2], "x", 1) for i, t in {**texts, **odd}.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {x.doc_id: x for x in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # The last of two equal texts stays, and the first of two near ones.
    assert set(kept) == set(texts) - {3} | {100}
    assert all(kept[i].text == text and kept[i].lang == ["aa", "bb"][i % 2] for i, text in texts.items() if i != 3)


@pytest.mark.parametrize("rows", [0, 3])
def test_no_labels_or_no_rows(spark, rows):
    docs = spark.createDataFrame([(i, "some text", None, "x", 1) for i in range(3)], COLUMNS).limit(rows)
    assert corpus_pipeline.identify_language(spark, docs, "").count() == rows
    found = language_id.identify(docs, language_id.train(docs)).collect()
    assert [(x.lang_pred, x.score) for x in found] == [("und", 0.0)] * rows


def test_columns_named_like_added_ones_keep_their_values(spark, tmp_path):
    r = random.Random(5)
    rows = [(i, prose(r, lang, 30), lang, 42.5, "mine", "own", 7) for i, lang in enumerate(["aa", "bb"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, Score double, lang_pred string, lang_pred_ string, n_words long")
    spark.createDataFrame([("q", "none of these")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in (corpus_pipeline.identify_language, corpus_pipeline.drop_benchmark_leaks):
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns and sorted(map(tuple, got.collect())) == rows
