"""Fingerprints estimate and merge as stated; the classifier holds on labels it has not seen."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.cases import documents, passage, texts
from tickertone.llm import fingerprints, quality
from tickertone.sources.tables import read_table


def test_estimates(spark):
    rows = documents(spark).withColumn("own", fingerprints.fingerprint("text"))
    base = rows.where("doc_id = 6").select(F.col("own").alias("base"))
    got = {r.doc_id: r for r in rows.crossJoin(base).select(
        "doc_id", "own", fingerprints.resemblance("own", "base").alias("like"),
        fingerprints.containment("base", "own").alias("part"), fingerprints.shingle_count("own").alias("n")).collect()}
    assert got[6].own == got[7].own and got[7].like == 1.0
    assert 0.7 < got[9].like < 1 and got[17].like < 0.1 and got[0].own == b"" and got[3].n == 1
    assert abs(got[17].n / 19_996 - 1) < 0.4 and got[7].part == 1.0


def test_merged_parts_equal_the_whole(spark):
    words = passage(40, 400).split()
    whole = documents(spark, [" ".join(words)]).select(fingerprints.fingerprint("text").alias("p")).first().p
    parts = documents(spark, [" ".join(words[a:a + 104]) for a in range(0, 400, 100)]).select(
        F.lit("all").alias("key"), fingerprints.fingerprint("text").alias("fingerprint"))
    assert fingerprints.merge_by(parts, ["key"]).first().fingerprint == whole


def test_held_out_accuracy(spark, data_dir, monkeypatch):
    monkeypatch.setattr(quality, "FITTED_DOCUMENTS", 3_000)
    root = os.path.join(data_dir, "sf0.1")
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    fitted = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(3_000).select("doc_id")
    scored = quality.score(docs, quality.fit(docs, labels)).join(labels, "doc_id").join(fitted, "doc_id", "left_anti")
    wrong = F.avg((F.col("p_reject") > 0.5).cast("int"))
    clean = scored.where("quality = 1 and toxic = 0").select(wrong).first()[0]
    caught = scored.where("quality = 0 or toxic = 1").select(wrong).first()[0]
    toxic = scored.where("toxic = 1").select(wrong).first()[0]
    assert clean < 0.01 and caught > 0.85 and toxic > 0.8


def test_words_that_often_stand_together_are_each_picked():
    # Made-up features: 1 and 2 share most rejected documents, ten others are in one document each.
    telling = [[1]] * 6 + [[1, 2]] * 30 + [[2]] * 4 + [[]] * 160
    lists = [np.array([*own, *range(10 * i + 10, 10 * i + 20)]) for i, own in enumerate(telling)]
    evidence = quality.choose_features(lists, np.arange(200) < 40)
    assert evidence.features.tolist() == [1, 2]


@pytest.mark.parametrize("labels", [[], [(6, 1, 0)], [(6, None, None), (7, 0, None), (8, None, 0)]])
def test_few_labels_keep_every_column(spark, labels):
    docs = documents(spark)
    kept = quality.accepted(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert kept.columns == docs.columns and kept.count() <= len(texts())


def test_columns_may_have_any_name(spark):
    names = ["path", "host", "host_n", "path_p", "rejected", "labelled", "id", "evidence", "_x"]
    docs = documents(spark).withColumns({name: F.lit("own") for name in names})
    labels = spark.createDataFrame([(6, 1, 0), (7, 0, 0), (17, 1, 0)], "doc_id long, quality int, toxic int")
    kept = quality.accepted(docs, labels)
    assert kept.columns == docs.columns and all(r.path == r.host_n == "own" for r in kept.collect())


def test_texts_are_read_once_for_their_evidence(spark, capsys):
    docs = documents(spark)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(12)], "doc_id long, quality int, toxic int")
    kept = quality.accepted(docs, labels)
    capsys.readouterr()
    kept.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
