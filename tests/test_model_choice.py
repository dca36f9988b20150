"""Cross-validation, scoring by model name, missing popularities and the catalogue commands."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trackstats import cli
from trackstats.operators import models, stats, validation
from trackstats.operators.model_store import load_model
from trackstats.plans import training
from trackstats.plans.validation import cross_validate_models
from trackstats.sources.files import read_csv
from trackstats.sources.workspace import materialize, output_path


def test_logistic_sums_take_few_rows_at_a_time():
    r = np.random.default_rng(6)
    x, y, labels = r.normal(size=(20_000, 2)), r.integers(0, 100, 20_000), np.arange(100.0)
    weights = r.normal(size=(100, 3))
    everything = models.TrainingSet({}, np.zeros(2), np.ones(2))
    run = models._partials(["a", "b"], "y", None, [(everything, np.arange(100), labels, weights)])
    rows = pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "y": y})
    tracemalloc.start()
    try:
        found = next(run(iter([rows])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # A score for each row and class alone takes 16 MB.
    assert peak < 12e6
    led = np.column_stack([np.ones(len(x)), x])
    sign = np.where(y[:, None] == labels, 1.0, -1.0)
    margin = sign * (led @ weights.T)
    s = 1 / (1 + np.exp(margin))
    assert np.allclose(found["loss"], np.logaddexp(0, -margin).sum(axis=0))
    assert np.allclose(found[["g0", "g1", "g2"]], -(sign * s).T @ led)
    assert np.allclose(found["h1_2"], (s * (1 - s)).T @ (led[:, 1] * led[:, 2]))


def test_each_fold_equals_a_fit_without_it(spark, tiny):
    extract = training.training_extract(spark, tiny).withColumn("constant_feature", F.lit(0.1))
    features = [*training.FEATURES, "constant_feature"]
    rows = materialize(spark, extract.withColumn("fold", F.abs(F.hash("id")) % 3), "test_folds")
    fitted = validation.fit_folds(rows, features, training.TARGET, "fold")
    assert set(fitted) == {0, 1, 2}
    for fold in (0, 2):
        others = rows.where(F.col("fold") != fold)
        scaling = stats.scaling_stats(others, features)
        scaling = [(f, m, 0.0 if f == "constant_feature" else s) for f, m, s in scaling]
        scaled = materialize(spark, stats.standardize(others, scaling), "test_scaled")
        names = [f"z_{f}" for f in features]
        own = fitted[fold]
        assert np.allclose([s[1:] for s in own[models.LOGISTIC].scaling], [s[1:] for s in scaling])
        logistic = models.fit_logistic(scaled, names, training.TARGET)
        assert own[models.LOGISTIC].labels == logistic.labels
        assert np.allclose(own[models.LOGISTIC].coefficients, logistic.coefficients, atol=1e-7)
        linear = models.fit_linear(scaled, names, training.TARGET)
        assert np.allclose(own[models.LINEAR].coefficients, linear.coefficients, atol=1e-7)
        assert np.allclose(own[models.LINEAR].intercepts, linear.intercepts)
        bayes = models.fit_gaussian_nb(scaled, names, training.TARGET)
        for field in ("labels", "priors", "means", "variances"):
            assert np.allclose(getattr(own[models.GAUSSIAN_NB], field), getattr(bayes, field), atol=1e-12), field


def test_folds_cover_the_extract(spark, tiny):
    rows = cross_validate_models(spark, tiny).collect()
    size = training.training_extract(spark, tiny).count()
    assert len(rows) == 20 and {r.fold for r in rows} == set(range(5))
    for name in {r.model for r in rows}:
        assert sum(r.n_test for r in rows if r.model == name) == size
    mse = {name: np.average([r.mse for r in rows if r.model == name], weights=[r.n_test for r in rows if r.model == name]) for name in {r.model for r in rows}}
    assert mse[models.LINEAR] < mse["constant"]


def test_every_model_under_both_scalings(spark, tiny):
    found = training.classify_popularity_by_model(spark, tiny)
    usual = training.classify_popularity(spark, tiny)
    same = found.where((F.col("model") == models.LOGISTIC) & (F.col("scaling") == "model")).select("track_name", "prediction")
    assert sorted(map(tuple, same.collect()), key=repr) == sorted(map(tuple, usual.collect()), key=repr)
    rows = training.export_features(training.load_songs(spark, tiny)).toPandas()
    x = rows[training.FEATURES].to_numpy(float)
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    m = load_model(spark, training.models_root(spark), models.LINEAR)
    want = np.clip(np.round(m.intercepts[0] + x @ np.array(m.coefficients[0])), 0, 100)
    batch = found.where((F.col("model") == models.LINEAR) & (F.col("scaling") == "batch")).toPandas()
    assert sorted(batch.prediction) == sorted(want)
    written = read_csv(spark, output_path(spark, f"predictions-{models.LINEAR}-batch"))
    assert written.columns == ["track_name", "prediction"] and written.count() == len(rows)
    report = read_csv(spark, output_path(spark, "reports", f"{models.LINEAR}-batch", "metrics")).first()
    assert float(report.mse) == pytest.approx(((batch.prediction - batch.popularity) ** 2).mean())
    with pytest.raises(ValueError, match="unknown model"):
        training.stored_model(spark, tiny, "no_such_model")
    with pytest.raises(ValueError, match="unknown scaling"):
        training.predicted(found, m, "other")


def test_missing_popularity_is_predicted_once_per_combination(spark, odd):
    found = training.predict_missing_popularity(spark, odd)
    rows = found.collect()
    unknown = {r.id for r in spark.read.parquet(f"{odd}/tracks.parquet").where("popularity IS NULL").collect()}
    assert rows and {r.id for r in rows} <= unknown
    assert len({(r.id, r.album_popularity, r.artist_popularity) for r in rows}) == len(rows)
    labels = load_model(spark, training.models_root(spark), models.LOGISTIC).labels
    assert {r.prediction for r in rows} <= set(labels)


def test_scaling_is_stored_with_the_model_that_it_scales(spark, tiny):
    training.standardize(spark, tiny)
    m = load_model(spark, training.models_root(spark), models.LINEAR)
    train = training.holdout_split(spark, tiny).where("part = 'train'").toPandas()[training.FEATURES]
    assert m.source == tiny and [f for f, _, _ in m.scaling] == training.FEATURES
    assert np.allclose([s[1:] for s in m.scaling], np.column_stack([train.mean(), train.std(ddof=0)]))


def test_catalogue_commands(spark, tiny):
    rows = {(r.command, r.name, r.measure): r.value for r in cli.catalogue_entry(spark, tiny).collect()}
    assert len(rows) == 330
    for r in training.feature_correlation(spark, tiny).collect():
        value = rows["correlate", r.feature_a, r.feature_b]
        assert value == r.r if r.r is None else value == pytest.approx(r.r, abs=1e-9)
    for r in training.train_and_compare(spark, tiny).collect():
        assert (rows["train", r.model, "accuracy"], rows["train", r.model, "mse"]) == pytest.approx((r.accuracy, r.mse))


def test_rows_can_be_bounded(spark, tiny):
    few = training.training_extract(spark, tiny, most=50)
    again = training.training_extract(spark, tiny, most=50)
    every = training.training_extract(spark, tiny)
    assert 0 < few.count() <= 50 < every.count()
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, again.collect())) and few.exceptAll(every).isEmpty()
