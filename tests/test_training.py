"""Training set, scaling, models, scoring and metrics."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackstats.operators import models
from trackstats.operators.model_store import load_model
from trackstats.plans import training
from tests.oracle import assert_same_rows

CASES = [
    (training.training_extract, training.TRAINING_EXTRACT_DUCKDB),
    (training.holdout_split, training.HOLDOUT_SPLIT_DUCKDB),
    (training.standardize, training.STANDARDIZE_DUCKDB),
    (training.assemble_features, training.ASSEMBLE_FEATURES_DUCKDB),
    (training.confusion_matrix, training.CONFUSION_MATRIX_DUCKDB),
    (training.accuracy, training.ACCURACY_DUCKDB),
    (training.mean_squared_error, training.MEAN_SQUARED_ERROR_DUCKDB),
    (training.evaluation_report, training.EVALUATION_REPORT_DUCKDB),
    (training.feature_correlation, training.FEATURE_CORRELATION_DUCKDB),
    (training.correlation_pairs, training.CORRELATION_PAIRS_DUCKDB),
    (training.correlation_wide, training.CORRELATION_WIDE_DUCKDB),
    (training.fit_gaussian_nb, training.FIT_GAUSSIAN_NB_DUCKDB),
    (training.model_store, training.MODEL_STORE_DUCKDB),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), root, sql)


@pytest.fixture(scope="module")
def fitted(spark, tiny):
    scaled, fitted = training.fit_all(spark, tiny)
    pdf = scaled.toPandas()
    return pdf, fitted


def _xy(pdf, part):
    rows = pdf[pdf.part == part]
    return rows[training.SCALED].to_numpy(float), rows[training.TARGET].to_numpy(float)


def test_linear_matches_least_squares(fitted):
    pdf, fit = fitted
    x, y = _xy(pdf, "train")
    beta = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]
    m = fit[models.LINEAR]
    assert np.allclose([m.intercepts[0], *m.coefficients[0]], beta, atol=1e-8)


def test_gaussian_nb_matches_closed_form(fitted):
    pdf, fit = fitted
    x, y = _xy(pdf, "train")
    m = fit[models.GAUSSIAN_NB]
    eps = 1e-9 * x.var(axis=0).max()
    for i, label in enumerate(m.labels):
        rows = x[y == label]
        assert m.priors[i] == pytest.approx(len(rows) / len(x))
        assert np.allclose(m.means[i], rows.mean(axis=0), atol=1e-10)
        assert np.allclose(m.variances[i], rows.var(axis=0) + eps, atol=1e-10)


def test_logistic_gradient_vanishes(fitted):
    pdf, fit = fitted
    x, y = _xy(pdf, "train")
    m = fit[models.LOGISTIC]
    xt = np.column_stack([np.ones(len(x)), x])
    for i, label in enumerate(m.labels):
        w = np.array([m.intercepts[i], *m.coefficients[i]])
        t = np.where(y == label, 1.0, -1.0)
        s = 1.0 / (1.0 + np.exp(t * (xt @ w)))
        grad = w - (xt * (t * s)[:, None]).sum(axis=0)
        assert np.abs(grad).max() < 1e-6, (label, grad)


def test_predictions_match_numpy(spark, fitted, tiny):
    pdf, fit = fitted
    x, _ = _xy(pdf, "test")
    got = training.predict(spark, tiny).toPandas()
    test = pdf[pdf.part == "test"]
    for name, m in fit.items():
        if name == models.LINEAR:
            raw = m.intercepts[0] + x @ np.array(m.coefficients[0])
            want = np.clip(np.round(raw), 0, 100)
        elif name == models.LOGISTIC:
            scores = np.array(m.intercepts)[None, :] + x @ np.array(m.coefficients).T
            want = np.array(m.labels)[scores.argmax(axis=1)]
        else:
            mean, var = np.array(m.means), np.array(m.variances)
            scores = np.log(m.priors)[None, :] - 0.5 * (
                np.log(2 * np.pi * var).sum(axis=1)[None, :]
                + (((x[:, None, :] - mean[None, :, :]) ** 2) / var[None, :, :]).sum(axis=2)
            )
            want = np.array(m.labels)[scores.argmax(axis=1)]
        mine = got[got.model == name].merge(test, on=training.KEY)
        expected = dict(zip(zip(*[test[k] for k in training.KEY]), want))
        keys = list(zip(*[mine[k] for k in training.KEY]))
        agree = np.mean([expected[k] == p for k, p in zip(keys, mine.prediction)])
        assert len(mine) == len(test) and agree == 1.0, (name, agree)


def test_store_and_compare(spark, tiny):
    metrics = {r.model: r for r in training.train_and_compare(spark, tiny).collect()}
    assert set(metrics) == {models.LOGISTIC, models.GAUSSIAN_NB, models.LINEAR}
    same = {r.model: (r.n_test, r.n_same) for r in training.model_store(spark, tiny).collect()}
    for name, (n_test, n_same) in same.items():
        assert n_test == n_same == metrics[name].n_test
    with pytest.raises(ValueError):
        load_model(spark, training.models_root(spark), "no_such_model")


def test_classify_forms_agree_and_keep_names(spark, tiny):
    a = training.classify_popularity(spark, tiny)
    b = training.classify_popularity_sql(spark, tiny)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    m = load_model(spark, training.models_root(spark), models.LOGISTIC)
    rows = training.export_features(training.load_songs(spark, tiny)).toPandas()
    x = np.column_stack([(rows[f] - mu) / sd for f, mu, sd in m.scaling])
    scores = np.array(m.intercepts)[None, :] + x @ np.array(m.coefficients).T
    want = sorted(zip(rows.track_name, np.array(m.labels)[scores.argmax(axis=1)]), key=repr)
    assert sorted(((r[0], r[1]) for r in a.collect()), key=repr) == want


def test_label_gaps_use_real_values(spark):
    from trackstats.operators import evaluation

    df = spark.createDataFrame([(0, 0), (5, 9), (9, 9)], "label bigint, prediction bigint")
    cells = evaluation.confusion_cells(df)
    row = evaluation.metrics_from_cells(cells).first()
    assert row.accuracy == pytest.approx(2 / 3) and row.mse == pytest.approx(16 / 3)
    matrix = evaluation.dense_matrix(cells)
    assert matrix.columns == ["label", "0", "5", "9"]
    assert [tuple(r) for r in matrix.collect()] == [(0, 1, 0, 0), (5, 0, 0, 1), (9, 0, 0, 1)]


def test_report_of_very_many_labels(spark):
    from trackstats.operators import evaluation
    from trackstats.sources.files import read_csv
    from trackstats.sources.workspace import output_path

    cells = spark.range(1500).selectExpr("id AS label", "(id * 7) % 1500 AS prediction", "id + 1 AS n")
    row = evaluation.write_report(spark, "many_labels", cells).first()
    assert row.n == 1500 * 1501 // 2 and 0 < row.accuracy < 0.01
    written = read_csv(spark, output_path(spark, "reports", "many_labels", "matrix")).toPandas().set_index("label").sort_index()
    assert written.shape == (1500, 1500) and all(int(written.loc[i, str(i * 7 % 1500)]) == i + 1 for i in range(0, 1500, 50))
    assert int(written.to_numpy(dtype=int).sum()) == row.n


def test_scaling_of_constant_feature(spark):
    from trackstats.operators import stats

    df = spark.createDataFrame([(1.0, 7.0), (3.0, 7.0)], "a double, b double")
    st = stats.scaling_stats(df, ["a", "b"])
    out = stats.standardize(df, st).select("z_a", "z_b").collect()
    assert [tuple(r) for r in out] == [(-1.0, 0.0), (1.0, 0.0)]


def test_round_and_clip(spark):
    from trackstats.functions.expressions import round_clip

    df = spark.createDataFrame([(-3.2,), (0.5,), (1.5,), (2.5,), (100.6,), (None,)], "x double")
    assert [r[0] for r in df.select(round_clip(F.col("x"))).collect()] == [0, 0, 2, 2, 100, None]


def test_command_entry_runs_every_option(spark, tiny):
    from trackstats import cli
    from trackstats.sources.tables import load_songs

    songs = load_songs(spark, tiny)
    for option in (1, 2, 3, 4):
        forms = cli.run_option(spark, option, songs, tiny)
        assert set(forms) == {"dataframe", "sql"}
        a, b = (sorted(map(tuple, forms[f].collect()), key=repr) for f in ("dataframe", "sql"))
        if option in (1, 2):
            assert a == b
    with pytest.raises(ValueError):
        cli.run_option(spark, 5, songs, tiny)


def test_compare_metrics_follow_from_predictions(spark, tiny):
    pred = training.predict(spark, tiny).toPandas()
    metrics = {r.model: r for r in training.train_and_compare(spark, tiny).collect()}
    for name, rows in pred.groupby("model"):
        m = metrics[name]
        assert m.n_test == len(rows)
        assert m.accuracy == pytest.approx((rows.prediction == rows.popularity).mean())
        assert m.mse == pytest.approx(((rows.prediction - rows.popularity) ** 2).mean())
