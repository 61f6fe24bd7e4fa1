"""Language and toxicity on documents that were held out of the training."""

import os
import random

import pytest
from pyspark.sql import functions as F

from ribbon.llm.common import read
from ribbon.llm.language import identify, language_id, profiles
from ribbon.llm.toxicity import THRESHOLD, drop_toxic, score, toxicity, train
from tests.llm.corpus import ODD, rows


def test_language_of_held_out_documents(spark, small_dir):
    found = language_id(spark, small_dir).where("held_out").join(read(spark, small_dir, "documents").select("doc_id", "lang", "text"), "doc_id")
    found = found.where(F.col("lang").isNotNull() & (F.length("text") > 40)).collect()
    assert len(found) > 100
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)


def test_language_of_odd_texts(spark):
    documents = spark.createDataFrame([(i, t, "en") for i, t in rows(ODD)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify(documents, profiles(documents)).collect()}
    for i, text in enumerate(ODD):
        assert found[i].lang_pred == ("en" if any(c.isalpha() for c in text or "") else "und")
        assert 0 <= found[i].score <= 1
    assert {r.lang_pred for r in identify(documents, profiles(documents.limit(0))).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = toxicity(spark, folder).where("held_out").join(read(spark, folder, "labels").select("doc_id", "toxic"), "doc_id").where("toxic is not null").collect()
    toxic, clean = ([r.score for r in found if r.toxic == t] for t in (1, 0))
    above = sum((a > b) + 0.5 * (a == b) for a in toxic for b in clean) / (len(toxic) * len(clean))
    assert above >= 0.9


def test_toxicity_from_few_labels(spark):
    # All texts are made up for the test.
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(300)]
    texts = [" ".join([*rng.choices(words, k=20), *(["zzvile", "qqscum"] if i < 12 else []), *rng.choices(words, k=20)]) for i in range(120)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 12)) for i in range(120) if i % 2], "doc_id long, toxic int")
    found = {r.doc_id: r.toxicity for r in score(documents, train(documents, labels)).collect()}
    assert min(found[i] for i in range(0, 12, 2)) > THRESHOLD > max(found[i] for i in range(12, 120, 2))


def test_missing_class_is_reported(spark):
    documents = spark.createDataFrame([(1, "some words"), (2, "other words")], "doc_id long, text string")
    with pytest.warns(UserWarning, match="can't be learned"):
        train(documents, spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int"))


def test_toxicity_of_odd_texts(spark):
    documents = spark.createDataFrame([(i, t, 0.5) for i, t in rows(ODD)], "doc_id long, text string, toxicity double")
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, toxic int")
    model = train(documents, labels)
    assert {r.toxicity for r in score(documents.drop("toxicity"), model).collect()} == {0.0}
    assert drop_toxic(documents, model).count() == len(ODD) + 1
