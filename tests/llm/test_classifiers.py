"""Language and toxicity on held-out texts and odd rows."""

import pandas as pd
from pyspark.sql import functions as F

from orderlens.llm.language import document_languages, language_of, learn_languages
from orderlens.llm.toxicity import document_toxicity, learn_toxicity, toxicity_of, training_rows
from tests.conftest import data_dir
from tests.llm.rows import documents, odd_texts, prose


def test_languages_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).join(known, "doc_id").where("held_out").toPandas()
    assert (rows["lang"] == rows["lang_pred"]).mean() > 0.97
    assert rows["score"].between(0, 1).all()


def test_texts_without_letters_are_undetermined(spark):
    model = learn_languages(documents(spark, [prose(1, 50), None]))
    rows = documents(spark).select("doc_id", language_of(spark, F.col("text"), model).alias("g")).collect()
    for row, text in zip(sorted(rows), odd_texts(), strict=True):
        assert row.g.lang_pred == ("xx" if any(map(str.isalpha, text or "")) else "und")


def test_no_training_text_means_no_language(spark):
    model = learn_languages(documents(spark, []))
    assert {r.g.lang_pred for r in documents(spark).select(language_of(spark, F.col("text"), model).alias("g")).collect()
            } == {"und"}


def toxic_sample() -> pd.DataFrame:
    """Made-up texts; those that hold a form of the invented word "grolzak" are labelled toxic."""
    texts = [prose(k, 60) + (" grolzak " if k % 2 else " ") + prose(k + 1000, 60) for k in range(400)]
    return pd.DataFrame({"text": texts, "toxic": [k % 2 for k in range(400)]})


def test_misspelt_words_are_caught_in_long_texts(spark):
    model = learn_toxicity(toxic_sample())
    texts = [f"{prose(k, 2000)} {word} {prose(k + 1, 2000)}" for k in range(10) for word in ("grolzakk", "mi")]
    scores = [r.s for r in documents(spark, texts).select("doc_id", toxicity_of(spark, F.col("text"), model).alias("s"))
              .orderBy("doc_id").collect()]
    assert min(scores[::2]) > max(scores[1::2])
    assert all(0 <= r.s <= 1 for r in documents(spark).select(toxicity_of(spark, F.col("text"), model).alias("s")).collect())


def test_long_texts_are_learned_from(spark):
    docs = documents(spark, ["a" * size for size in (10, 9_000, 50_000)] * 20 + [None])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    assert sorted(training_rows(docs, labels)["text"].str.len()) == sorted([10, 9_000, 50_000] * 20)
    # With room for a twentieth of the characters, long texts are chosen less often than short ones.
    assert training_rows(docs, labels, texts=10)["text"].str.len().sum() < 10 * 2 * 4_000 * 3
    assert training_rows(docs.limit(0), labels).empty


def test_a_single_label_gives_one_score_to_all():
    rows = toxic_sample().query("toxic == 0")
    model = learn_toxicity(rows)
    assert not model.weights.any() and model.offset < -3


def test_toxicity_of_held_out_documents(spark):
    folder = data_dir("sf0.1")
    known = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = document_toxicity(spark, folder).join(known, "doc_id").where("held_out").toPandas()
    assert rows.query("toxic == 1")["predicted"].mean() > 0.75
    assert rows.query("toxic == 0")["predicted"].mean() < 0.03
