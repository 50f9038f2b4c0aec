"""Language, toxicity and quality models: plain loops, held-out rows and odd labels."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessellate.llm import language, quality, queries, toxicity
from tessellate.llm.text import texts_of

ODD_TEXTS = [None, "", " \n", "123 !?", "é", "Ωμέγα", "a" * 300_000, "the the the"]


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """The tables of the smallest folder with odd texts added, and a copy in which labels
    and languages of the held-out rows are wrong."""
    base = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang", "source")
    odd = spark.createDataFrame([(10_000_000 + i, t, None, None) for i, t in enumerate(ODD_TEXTS)], docs.schema)
    labels = spark.read.parquet(f"{base}/labels.parquet")
    right, wrong = (str(tmp_path_factory.mktemp(name)) for name in ("right", "wrong"))
    docs.union(odd).write.parquet(f"{right}/documents.parquet")
    labels.write.parquet(f"{right}/labels.parquet")
    back = queries.held_out()
    docs.union(odd).withColumn("lang", F.when(back, "xx").otherwise(F.col("lang"))).write.parquet(f"{wrong}/documents.parquet")
    labels.withColumn("toxic", F.when(back, 1 - F.col("toxic")).otherwise(F.col("toxic"))).write.parquet(f"{wrong}/labels.parquet")
    return right, wrong


@pytest.mark.parametrize("query", [queries.document_languages, queries.document_toxicity])
def test_held_out_labels_do_not_reach_the_model(spark, corpus, query):
    right, wrong = ({r["doc_id"]: r for r in query(spark, base).collect()} for base in corpus)
    assert right == wrong and len(right) == spark.read.parquet(f"{corpus[0]}/documents.parquet").count()
    assert all(r["held_out"] == held_out(i) and 0 <= r["score"] <= 1 for i, r in right.items())


def test_languages_of_unseen_documents(spark, sf01):
    got = queries.document_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang", "text"), "doc_id")
    unseen = got.where("held_out and lang is not null and text is not null").toPandas()
    assert len(unseen) > 100 and (unseen.lang == unseen.lang_pred).mean() > 0.97


def test_texts_without_letters_have_no_language(spark, corpus):
    got = {r["doc_id"]: r["lang_pred"] for r in queries.document_languages(spark, corpus[0]).where("doc_id >= 10000000").collect()}
    assert [got[10_000_000 + i] == "und" for i in range(len(ODD_TEXTS))] == [True, True, True, True, False, False, False, False]


def test_toxic_documents_rank_first_among_unseen_ones(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "toxic")
    got = queries.document_toxicity(spark, sf01).where("held_out").join(labels, "doc_id").toPandas()
    toxic, clean = got.score[got.toxic == 1].to_numpy(), got.score[got.toxic == 0].to_numpy()
    assert len(toxic) and (toxic[:, None] > clean).mean() > 0.9 and (got.predicted == (got.score >= 0.5)).all()


def test_pairs_of_terms_count_as_in_a_plain_loop():
    rng = np.random.default_rng(3)
    texts = texts_of(pa.array(["you fool", "fool those people", "", None, "people people fool Fools"]))
    doc, term = toxicity.terms_of(texts)
    known = np.unique(term)[1:]  # one term is unknown to the machine
    slot = np.full(1 << toxicity.TERM_BITS, len(known), np.int32)
    slot[known] = np.arange(len(known))
    linear, factors = rng.normal(size=len(known)), rng.normal(size=(len(known), toxicity.FACTORS))
    got = toxicity.FactorizationMachine(slot, 0.3, linear, factors).score(texts)
    for i in range(len(texts)):
        own = [slot[t] for t in term[doc == i] if slot[t] < len(known)]
        z = 0.3 + sum(linear[a] for a in own) + sum(factors[a] @ factors[b] for k, a in enumerate(own) for b in own[:k])
        assert got[i] == pytest.approx(1 / (1 + np.exp(-z)))


@pytest.mark.parametrize("kind", [0, 1, None])
def test_one_kind_of_quality_label_keeps_every_text(spark, kind):
    docs = spark.createDataFrame([(i, f"made up words number {i} " + " ".join(f"w{i}x{k}" for k in range(30))) for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, kind) for i in range(20)], "doc_id long, quality int")
    assert quality.keep_good(docs, quality.train_quality(docs, labels)).count() == 20


def test_small_samples_are_calibrated(spark):
    rng = np.random.default_rng(1)
    good, bad = ([" ".join(rng.choice(words, 40)) for _ in range(15)] for words in (["calm", "clear", "river", "stone"], ["click", "buy", "win", "now"]))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 15)) for i in range(30)], "doc_id long, quality int")
    model = quality.train_quality(docs, labels)
    score = {r["doc_id"]: r["score"] for r in quality.quality_report(docs, model).collect()}
    assert (model.scale, model.shift) != (1.0, 0.0)
    assert min(score[i] for i in range(15)) > 0.7 and max(score[i] for i in range(15, 30)) < 0.3


def test_models_of_empty_tables(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string, lang string"), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert language.identify_language(docs, language.train_language(docs)).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).count() == 0
