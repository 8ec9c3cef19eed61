"""Learned operators by held-out accuracy, leaks by planted items, and the pipeline by what it keeps."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linetally.llm import decontamination, language_id, quality_classifier
from tests.llm.rows import odd_texts, prose, table


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = language_id.document_languages(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_spans_of_mixed_text(spark):
    # Invented sentences in two languages and a third script.
    english = "the weather in the north was colder than the people there had expected "
    german = "das Wetter im Norden war kälter als die Leute dort erwartet hatten und "
    greek = "ο καιρός στον βορρά ήταν πιο κρύος από όσο περίμεναν "
    known = spark.createDataFrame([(i, text, lang) for i, (text, lang) in enumerate([(english, "en"), (german, "de"), (greek, "el")] * 5)],
                                  "doc_id long, text string, lang string")
    model = language_id.fit_languages(known)
    mixed = english * 2 + german * 2 + greek
    docs = spark.createDataFrame([(1, mixed), (2, None), (3, "12 - !"), (4, greek)], "doc_id long, text string")
    found = {row["doc_id"]: row for row in language_id.label_languages(docs, model).collect()}
    assert [(span["lang"], mixed[span["begin"]:span["end"]]) for span in found[1]["spans"]] == [
        ("en", (english * 2).strip()), ("de", (german * 2).strip()), ("el", greek.strip())]
    assert [(found[i]["lang_pred"], found[i]["score"], len(found[i]["spans"])) for i in (2, 3, 4)] == [("und", 0, 0), ("und", 0, 0), ("el", 1, 1)]


def test_rare_languages_are_learned(spark):
    # Invented texts under invented language codes.
    rows = [(i, prose(i, 5), "common") for i in range(2000)] + [(2000 + i, prose(i, 5), f"rare{i % 6}") for i in range(12)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.fit_languages(known, max_documents=50).languages == ["common", *(f"rare{i}" for i in range(6))]


def test_best_path_equals_all_paths():
    rng = np.random.default_rng(5)
    score = rng.normal(size=(14, 3))
    bounds = np.array([0, 6, 6, 7, 14])
    label = language_id.best_path(score, bounds, 1.0)
    for first, last in zip(bounds, bounds[1:]):
        value = lambda path: sum(score[first + i, own] for i, own in enumerate(path)) - np.count_nonzero(np.diff(path))
        paths = np.stack(np.meshgrid(*[range(3)] * (last - first)), -1).reshape(-1, last - first) if last > first else []
        assert last == first or np.isclose(value(label[first:last]), max(map(value, paths)))


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    found = quality_classifier.document_quality(spark, sf001).join(labels, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_quality_without_labels(spark):
    docs, labels = table(spark, odd_texts()), spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert quality_classifier.keep_good(docs, labels).count() == len(odd_texts())


def test_leaks_word_for_word_and_reworded(spark):
    items = {1: prose(1, 45, 5000) + ". Its answer is seven blue lamps.", 2: prose(2, 30, 5000) + ".", 3: None, 4: prose(4, 50, 5000)}
    reworded = items[1].split(" ")
    reworded[3:42:3] = ["otherwise"] * 13
    texts = {10: prose(10, 900, 5000), 11: prose(11, 333, 5000) + "\n" + items[1] + " " + prose(12, 200, 5000), 12: items[2].upper().replace("Ü", "ü").replace("Ï", "ï"),
             13: prose(13, 70, 5000) + " " + " ".join(reworded), 14: None, 15: "", 16: " ".join(items[4].split(" ")[:15])}
    docs = spark.createDataFrame(list(texts.items()) + [(100 + i, prose(100 + i, 80, 5000)) for i in range(40)], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(list(items.items()), "item_id int, text string"))
    assert {(row["doc_id"], row["item_id"]) for row in found.collect()} == {(11, 1), (12, 2), (13, 1)}


def test_leaks_that_many_documents_share(spark):
    items = spark.createDataFrame([(i, prose(i, 30, 5000)) for i in range(1, 80)], "item_id int, text string")
    # Copies stand among words of other items, which are rarer.
    parts = {i: [prose(i % 70 + more, 12, 5000) for more in (5, 9)] for i in range(60)}
    docs = spark.createDataFrame([(i, (" " + prose(1, 30, 5000) + " " if i % 3 == 0 else " ").join(ends)) for i, ends in parts.items()], "doc_id long, text string")
    assert {(row["doc_id"], row["item_id"]) for row in decontamination.find_leaks(docs, items).collect()} == {(i, 1) for i in parts if i % 3 == 0}
    alone = spark.createDataFrame([(7, prose(1, 30, 5000))], "doc_id long, text string")
    assert [(row["doc_id"], row["item_id"]) for row in decontamination.find_leaks(alone, items).collect()] == [(7, 1)]


def test_leaks_by_the_whole_answer(spark):
    # Invented questions, answered in one word and in three.
    asked = [prose(i, 40, 5000).rstrip(".,") for i in (1, 2)]
    items = spark.createDataFrame([(1, asked[0] + "? Lisbon."), (2, asked[1] + "? Seven blue lamps.")], "item_id int, text string")
    reworded = [" ".join("otherwise" if i % 5 in (1, 3) else word for i, word in enumerate(text.split(" "))) for text in asked]
    texts = [reworded[0] + " (so Lisbon, they say)", reworded[0] + " so Madrid", reworded[1] + " seven blue lamps!", reworded[1] + " seven blue birds"]
    docs = spark.createDataFrame([*enumerate(texts), *((100 + i, prose(100 + i, 80, 5000)) for i in range(40))], "doc_id long, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert {(row["doc_id"], row["item_id"], row["has_answer"]) for row in found} == {(0, 1, True), (2, 2, True)}


def test_leaks_without_items_or_documents(spark):
    docs, items = table(spark, odd_texts()), spark.createDataFrame([], "item_id int, text string")
    assert decontamination.find_leaks(docs, items).count() == 0
    assert decontamination.find_leaks(docs.limit(0), spark.createDataFrame([(1, "a b c")], "item_id int, text string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    docs = spark.read.parquet(os.path.join(source, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, source).checkpoint()
        assert left.columns == docs.columns, name
        count = left.count()
        assert 0 < count <= docs.count()
        docs = left
    tokens = corpus_pipeline.run(spark, source)
    assert sorted(row["doc_id"] for row in tokens.collect()) == sorted(row["doc_id"] for row in docs.collect())


def test_stages_keep_columns_of_any_name(spark, sf0001):
    names = ["_", "a.b", "n_lines", "n_removed", "component_id", "item_id", "quality", "block"]
    docs = table(spark, odd_texts() + [prose(200, 90)] * 2).select("doc_id", "text", F.lit(7).alias("n_chars"), *[F.lit(i).alias(name) for i, name in enumerate(names)])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf0001)
        assert left.columns == docs.columns, name
        assert {tuple(row)[3:] for row in left.collect()} == {tuple(range(len(names)))}, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).count() == docs.count()
