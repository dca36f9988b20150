"""Language identification: held-out accuracy, and vectors against their definition."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from trackstats.llm import language_id


def test_vectors_bundle_bound_letters(monkeypatch):
    texts = [" a ", " ab ba ", " ", " " + "lorem ipsum " * 40, " 日本語 "]
    monkeypatch.setattr(language_id, "SLICE", 50)
    monkeypatch.setattr(language_id, "GRAMS", 4)
    found = language_id.text_vectors(pd.Series(texts), dimensions=100)
    for text, vector in zip(texts, found, strict=True):
        want = np.zeros(100)
        for i in range(len(text) - 2):
            letters = language_id.letter_vectors(np.array([ord(c) for c in text[i : i + 3]]), 100).astype(int)
            want += letters[0] * np.roll(letters[1], 1) * np.roll(letters[2], 2)
        assert np.allclose(vector, want / (np.linalg.norm(want) or 1), atol=1e-6)
    random = language_id.letter_vectors(np.arange(60, 120), 1024).astype(int)
    assert np.abs(random @ random.T - 1024 * np.eye(60)).max() < 200


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    prototypes = language_id.train(docs.where("doc_id % 2 = 0"))
    found = language_id.classify(docs.where("doc_id % 2 = 1 AND length(text) > 20"), prototypes)
    right, least, most = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.97 and 0 <= least <= most <= 1


def test_odd_rows(spark):
    # Made-up texts in made-up languages.
    rows = [("aaa bbb", "x", 1), ("ccc ddd", "y", 2), ("AAA", None, 3), (None, "x", 4), ("12 !?", "z", 5), ("", None, 6), ("bbb " * 90_000, None, 7)]
    docs = spark.createDataFrame(rows, "text string, lang string, score int")
    prototypes = language_id.train(docs)
    found = language_id.classify(docs.drop("lang"), prototypes).collect()
    assert set(prototypes) == {"x", "y"}
    assert [r.lang_pred for r in found] == ["x", "y", "x", "und", "und", "und", "x"]
    assert [r.score > 0 for r in found] == [True, True, True, False, False, False, True]
    assert language_id.train(docs.limit(0)) == {}
    assert {(r.lang_pred, r.score) for r in language_id.classify(docs, {}).collect()} == {("und", 0.0)}
    assert language_id.classify(docs.limit(0), prototypes).count() == 0
