"""Accuracy on documents held out from training, and odd rows."""

from pyspark.sql import functions as F

from recordflow.llm import language, quality
from recordflow.llm.queries import document_languages, document_quality
from tests.conftest import rows_of


def test_languages_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = document_languages(spark, sf01)
    assert found.count() == docs.count()
    held = found.where("held_out AND lang_pred <> 'und'").join(docs.where("lang IS NOT NULL AND n_chars > 100"), "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    assert found.where("score < 0 OR score > 1 OR score IS NULL").count() == 0


def test_texts_without_letters_have_no_language(odd_docs, no_docs, odd_rows):
    model = language.train(["the cat and the dog"] * 20 + ["el gato y el perro"] * 20, ["en"] * 20 + ["es"] * 20)
    found = language.identify(odd_docs, model).collect()
    assert len(found) == len(odd_rows)
    without = {i for i, t in odd_rows if not any(c.isalpha() for c in t or "")}
    assert {r.doc_id for r in found if r.lang_pred == "und"} == without
    assert language.identify(no_docs, model).count() == 0


def test_quality_of_held_out_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    found = document_quality(spark, sf01)
    assert found.count() == spark.read.parquet(f"{sf01}/documents.parquet").count()
    rows = found.where("held_out").join(labels, "doc_id").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    wins = sum((g > b) + 0.5 * (g == b) for g in good for b in bad)
    assert wins > 0.85 * len(good) * len(bad)


def test_quality_without_labels_or_documents(spark, odd_docs, no_docs, odd_rows):
    labels = spark.createDataFrame([(0, None), (3, 7), (None, 1)], "doc_id long, quality int")
    model = quality.train_quality(odd_docs, labels)
    assert quality.score_quality(odd_docs, model).count() == len(odd_rows)
    assert rows_of(quality.keep_good(odd_docs, model)) == rows_of(odd_docs)
    assert quality.score_quality(no_docs, model).count() == quality.keep_good(no_docs, model).count() == 0
