"""Popularity prediction and feature correlation over the catalogue.

The training set is the flat catalogue reduced to distinct rows of track
id, four audio features, album and artist popularity and the track's
popularity, complete rows only. It is split 80/20 by a seeded hash, scaled
with statistics of the train rows, and used to fit three models: one-vs-rest
logistic regression, Gaussian naive Bayes and least squares. Each model is
stored with its scaling statistics and evaluated on the held-out rows.

Intermediate tables read by several passes (the extract, the scaled rows)
are stored once in the shared folder, which cuts their lineage: a lost
executor re-reads Parquet rather than re-running the catalogue joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackstats.functions.expressions import round_clip, seeded_hash
from trackstats.functions.parsing import double_or_null, text_to_double, text_to_long
from trackstats.operators import evaluation, models, sampling, stats
from trackstats.operators.catalogue import distinct_track_rows
from trackstats.operators.model_store import load_model, save_model
from trackstats.plans import duckdb_text as _d
from trackstats.plans.catalogue import FLATTEN_DUCKDB
from trackstats.sources.files import write_csv
from trackstats.sources.tables import load_catalogue, load_songs
from trackstats.sources.workspace import materialize, output_path

SEED = 5
TRAIN_FRACTION = 0.8
FEATURES = ["acousticness", "energy", "loudness", "instrumentalness", "album_popularity", "artist_popularity"]
SCALED = [f"z_{f}" for f in FEATURES]
TARGET = "popularity"
KEY = ["id", "album_popularity", "artist_popularity"]
MODEL_NAMES = (models.LOGISTIC, models.GAUSSIAN_NB, models.LINEAR)

CORRELATION_FEATURES = [
    "acousticness", "danceability", "energy", "instrumentalness", "liveness", "loudness",
    "speechiness", "tempo", "valence", "duration", "explicit", "key", "mode", "time_signature",
    "followers", "album_popularity", "artist_popularity", "popularity",
]
AUDIO_MEASURES = [
    "acousticness", "danceability", "energy", "instrumentalness", "liveness", "loudness",
    "speechiness", "tempo", "valence",
]


def models_root(spark: SparkSession) -> str:
    return output_path(spark, "models")


# ------------------------------------------------------------- extract


def candidate_rows(cat: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of the model's features and target from the catalogue joins, incomplete ones included.

    They are built from the distinct album and artist values per track (see
    :func:`~trackstats.operators.catalogue.distinct_track_rows`).
    """
    return distinct_track_rows(
        cat,
        ("acousticness", "energy", "loudness", "instrumentalness", "popularity"),
        ("album_popularity",),
        ("artist_popularity",),
    ).select(
        "id", "acousticness", "energy", "loudness", "instrumentalness",
        F.col("album_popularity").cast("double").alias("album_popularity"),
        "artist_popularity", "popularity",
    )


def bounded(rows: DataFrame, most: int | None, *key: Column | str) -> DataFrame:
    """All rows, or with ``most`` a repeatable random sample of that many, chosen by a hash of ``key``."""
    if most is None:
        return rows
    stored = materialize(rows.sparkSession, rows.withColumn("_h", seeded_hash(SEED, F.lit("sample"), *key)), "bounded")
    return sampling.mark_smallest(stored, "_h", rows.columns, most).where("_first").select(*rows.columns)


def extract_rows(cat: dict[str, DataFrame], most: int | None = None) -> DataFrame:
    """Distinct complete training rows from the catalogue joins.

    ``most`` bounds the rows that are looked at, before incomplete ones are
    dropped; by default all are used.
    """
    rows = bounded(candidate_rows(cat), most, "id", "album_popularity", "artist_popularity")
    return rows.na.drop(subset=[c for c in rows.columns if c != "id"])


def training_extract(spark: SparkSession, root: str, most: int | None = None) -> DataFrame:
    """The training set: distinct complete rows per track and album/artist popularity."""
    return extract_rows(load_catalogue(spark, root), most)


def split(spark: SparkSession, extract: DataFrame) -> DataFrame:
    """The extract with ``part`` 'train' for the first ``floor(0.8 n)`` rows by
    seeded hash of the row key, 'test' for the rest."""
    hashed = extract.withColumn(
        "_h", seeded_hash(SEED, "id", F.col("album_popularity").cast("bigint"), "artist_popularity")
    )
    stored = materialize(spark, hashed, "extract")
    k = int(TRAIN_FRACTION * stored.count())
    marked = sampling.mark_smallest(stored, "_h", KEY, k, name="_train")
    part = F.when(F.col("_train"), F.lit("train")).otherwise(F.lit("test")).alias("part")
    return marked.select(*extract.columns, part)


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """The extract split 80/20 into train and test by a seeded, repeatable hash order."""
    return split(spark, training_extract(spark, root))


def scaled_rows(spark: SparkSession, root: str, most: int | None = None) -> tuple[DataFrame, list[tuple[str, float, float]]]:
    """Split rows with z-scored features (train statistics), stored once, and the statistics."""
    parts = split(spark, training_extract(spark, root, most))
    scaling = stats.scaling_stats(parts.where(F.col("part") == "train"), FEATURES)
    scaled = stats.standardize(parts, scaling).select(*KEY, TARGET, "part", *SCALED)
    return materialize(spark, scaled, "scaled"), scaling


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Split rows with the six features as z-scores from the train rows' mean and deviation.

    The least-squares model of the scaled rows is stored with these means and
    deviations, so that whoever loads it scales new rows alike.
    """
    scaled, scaling = scaled_rows(spark, root)
    fitted = models.fit_linear(_train(scaled), SCALED, TARGET)
    fitted.scaling = scaling
    save_model(spark, fitted, models_root(spark), models.LINEAR, source=root)
    return scaled


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Each extract row's six raw features as one ordered list, next to its label."""
    extract = training_extract(spark, root)
    return extract.select(
        *KEY,
        F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("features"),
        F.col(TARGET).alias("label"),
    )


# ---------------------------------------------------------------- fits


def _train(scaled: DataFrame) -> DataFrame:
    return scaled.where(F.col("part") == "train")


def fit_all(spark: SparkSession, root: str, most: int | None = None) -> tuple[DataFrame, dict[str, models.Model]]:
    scaled, scaling = scaled_rows(spark, root, most)
    train = _train(scaled)
    fitted = {
        models.LOGISTIC: models.fit_logistic(train, SCALED, TARGET),
        models.GAUSSIAN_NB: models.fit_gaussian_nb(train, SCALED, TARGET),
        models.LINEAR: models.fit_linear(train, SCALED, TARGET),
    }
    for m in fitted.values():
        m.scaling = scaling
    return scaled, fitted


def logistic_table(spark: SparkSession, m: models.Model) -> DataFrame:
    rows = [(lab, b, v) for lab, b, v in zip(m.labels, m.intercepts, m.coefficients)]
    return spark.createDataFrame(rows, "label bigint, intercept double, coefficients array<double>")


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    """One-vs-rest L2 logistic regression per popularity value: label, intercept, coefficients."""
    scaled, _ = scaled_rows(spark, root)
    return logistic_table(spark, models.fit_logistic(_train(scaled), SCALED, TARGET))


def fit_gaussian_nb(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian naive Bayes per popularity value: prior, means and smoothed variances."""
    scaled, _ = scaled_rows(spark, root)
    m = models.fit_gaussian_nb(_train(scaled), SCALED, TARGET)
    rows = list(zip(m.labels, m.priors, m.means, m.variances))
    return spark.createDataFrame(rows, "label bigint, prior double, means array<double>, variances array<double>")


def fit_linear(spark: SparkSession, root: str) -> DataFrame:
    """Least squares from the six scaled features to popularity: intercept and coefficients."""
    scaled, _ = scaled_rows(spark, root)
    m = models.fit_linear(_train(scaled), SCALED, TARGET)
    return spark.createDataFrame([(m.intercepts[0], m.coefficients[0])], "intercept double, coefficients array<double>")


# ----------------------------------------------------------- prediction


def score(rows: DataFrame, m: models.Model, name: str) -> DataFrame:
    """Test rows with the model's name and integer prediction."""
    pred = models.prediction(m, [F.col(c) for c in SCALED])
    return rows.select(*KEY, TARGET, F.lit(name).alias("model"), pred.alias("prediction"))


def predict(spark: SparkSession, root: str) -> DataFrame:
    """One prediction per test row and model."""
    scaled, fitted = fit_all(spark, root)
    test = scaled.where(F.col("part") == "test")
    return reduce(DataFrame.unionByName, [score(test, m, name) for name, m in fitted.items()])


def train_and_compare(spark: SparkSession, root: str, most: int | None = None) -> DataFrame:
    """Fit the three models, store each with its scaling, report on the test rows.

    Returns ``(model, n_test, accuracy, mse)``; each model also gets a report
    folder with its metrics and confusion cells keyed by real labels. ``most``
    bounds the rows used (see :func:`training_extract`); by default all are.
    """
    scaled, fitted = fit_all(spark, root, most)
    test = scaled.where(F.col("part") == "test")
    for name, m in fitted.items():
        save_model(spark, m, models_root(spark), name, source=root)
    # One job scores the test rows with all three models.
    scored = reduce(DataFrame.unionByName, [score(test, m, name) for name, m in fitted.items()])
    metrics = reports(spark, scored.withColumnRenamed(TARGET, "label"), list(fitted))
    return metrics.select("model", F.col("n").alias("n_test"), "accuracy", "mse")


def reports(spark: SparkSession, scored: DataFrame, names: list[str]) -> DataFrame:
    """A report per model from rows of ``model``, ``label`` and ``prediction``; their metrics."""
    known = scored.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    cells = known.groupBy("model", "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    cells = materialize(spark, cells, "model_cells")
    own = [cells.where(F.col("model") == name).drop("model") for name in names]
    return reduce(DataFrame.unionByName, [evaluation.write_report(spark, name, c) for name, c in zip(names, own, strict=True)])


def model_store(spark: SparkSession, root: str) -> DataFrame:
    """Save each fitted model twice, load it back and compare predictions on the test rows."""
    scaled, fitted = fit_all(spark, root)
    test = scaled.where(F.col("part") == "test")
    frames = []
    for name, m in fitted.items():
        save_model(spark, m, models_root(spark), name, source=root)
        save_model(spark, m, models_root(spark), name, source=root)
        loaded = load_model(spark, models_root(spark), name)
        both = test.select(
            models.prediction(m, [F.col(c) for c in SCALED]).alias("a"),
            models.prediction(loaded, [F.col(c) for c in SCALED]).alias("b"),
        )
        frames.append(
            both.agg(
                F.count(F.lit(1)).alias("n_test"),
                F.sum(F.when(F.col("a").eqNullSafe(F.col("b")), 1).otherwise(0)).cast("bigint").alias("n_same"),
            ).select(F.lit(name).alias("model"), "n_test", "n_same")
        )
    return reduce(DataFrame.unionByName, frames)


# ------------------------------------------------ scoring the export


def export_features(songs: DataFrame) -> DataFrame:
    """The export's name, six features and label as numbers; incomplete rows dropped."""
    typed = songs.select(
        "track_name",
        text_to_double("acousticness").alias("acousticness"),
        text_to_double("energy").alias("energy"),
        double_or_null("loudness").alias("loudness"),
        double_or_null("instrumentalness").alias("instrumentalness"),
        double_or_null("album_popularity").alias("album_popularity"),
        F.col("artist_popularity").cast("double").alias("artist_popularity"),
        text_to_long("popularity").alias("popularity"),
    )
    return typed.na.drop(subset=FEATURES + [TARGET])


EXPORT_FEATURES_SPARK_SQL = """
SELECT track_name, acousticness, energy, loudness, instrumentalness, album_popularity,
       artist_popularity, popularity
FROM (
  SELECT track_name,
         CASE WHEN regexp_replace(acousticness, r'^\\s+|\\s+$', '') RLIKE r'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'
              THEN try_cast(regexp_replace(acousticness, r'^\\s+|\\s+$', '') AS DOUBLE) END AS acousticness,
         CASE WHEN regexp_replace(energy, r'^\\s+|\\s+$', '') RLIKE r'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'
              THEN try_cast(regexp_replace(energy, r'^\\s+|\\s+$', '') AS DOUBLE) END AS energy,
         CASE WHEN NOT isnan(loudness) THEN loudness END AS loudness,
         CASE WHEN NOT isnan(instrumentalness) THEN instrumentalness END AS instrumentalness,
         CASE WHEN NOT isnan(album_popularity) THEN album_popularity END AS album_popularity,
         CAST(artist_popularity AS DOUBLE) AS artist_popularity,
         CASE WHEN regexp_replace(popularity, r'^\\s+|\\s+$', '') RLIKE r'^[+-]?[0-9]+(\\.[0-9]*)?$'
              THEN try_cast(regexp_extract(regexp_replace(popularity, r'^\\s+|\\s+$', ''), '^([+-]?[0-9]+)', 1) AS BIGINT)
         END AS popularity
  FROM {songs})
WHERE acousticness IS NOT NULL AND energy IS NOT NULL AND loudness IS NOT NULL
  AND instrumentalness IS NOT NULL AND album_popularity IS NOT NULL
  AND artist_popularity IS NOT NULL AND popularity IS NOT NULL
"""


def stored_model(spark: SparkSession, root: str, name: str = models.LOGISTIC) -> models.Model:
    """The model of that name stored by :func:`train_and_compare` for this catalogue.

    A model stored from another catalogue is not used; the catalogue is
    trained on first. An unknown name is a ``ValueError``.
    """
    if name not in models.KINDS:
        raise ValueError(f"unknown model {name!r}; choose from {', '.join(models.KINDS)}")
    try:
        m = load_model(spark, models_root(spark), name)
        if m.source == root:
            return m
    except ValueError:
        pass
    train_and_compare(spark, root).collect()
    return load_model(spark, models_root(spark), name)


def predicted(rows: DataFrame, m: models.Model, scaling: str = "model") -> DataFrame:
    """``rows`` with the model's ``prediction``.

    The six features are scaled with the statistics stored with the model, or
    with ``scaling='batch'`` with those of ``rows`` themselves.
    """
    if scaling not in ("model", "batch"):
        raise ValueError(f"unknown scaling {scaling!r}; choose 'model' or 'batch'")
    statistics = m.scaling if scaling == "model" else stats.scaling_stats(rows, FEATURES)
    scaled = stats.standardize(rows, statistics)
    return scaled.withColumn("prediction", models.prediction(m, [F.col(c) for c in SCALED])).select(*rows.columns, "prediction")


def classify(spark: SparkSession, rows: DataFrame, m: models.Model, report: str, out: str, scaling: str = "model") -> DataFrame:
    """Predict the popularity of ``rows``; write predictions and report."""
    scored = predicted(rows, m, scaling).select("track_name", TARGET, F.col("prediction").alias("predictions"))
    stored = materialize(spark, scored, "predictions")
    write_csv(stored.select("track_name", "predictions"), output_path(spark, out))
    evaluation.write_report(spark, report, evaluation.confusion_cells(stored, TARGET, "predictions"))
    return stored.select("track_name", "predictions")


def classify_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Score the export with the stored logistic model: track name and predicted popularity."""
    m = stored_model(spark, root)
    rows = export_features(load_songs(spark, root))
    return classify(spark, rows, m, "logistic_regression-dataframe-spark", "predictions-dataframe")


def classify_popularity_sql(spark: SparkSession, root: str) -> DataFrame:
    """The same scoring with the input selected by SQL over the export."""
    m = stored_model(spark, root)
    rows = spark.sql(EXPORT_FEATURES_SPARK_SQL, songs=load_songs(spark, root))
    return classify(spark, rows, m, "logistic_regression-sql-spark", "predictions-sql")


def classify_popularity_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Score the export with each stored model under both scalings.

    Each model and scaling has its own CSV folder ``predictions-<model>-<scaling>``
    and report ``<model>-<scaling>``, which replace earlier ones.
    """
    rows = materialize(spark, export_features(load_songs(spark, root)), "export_features")
    choices = [(name, scaling) for name in models.KINDS for scaling in ("model", "batch")]
    scored = [
        predicted(rows, stored_model(spark, root, name), scaling).select(
            F.lit(name).alias("model"), F.lit(scaling).alias("scaling"), "track_name", TARGET, "prediction"
        )
        for name, scaling in choices
    ]
    stored = materialize(spark, reduce(DataFrame.unionByName, scored), "predictions_by_model")
    labelled = stored.select(F.concat_ws("-", "model", "scaling").alias("model"), F.col(TARGET).alias("label"), "prediction")
    reports(spark, labelled, ["-".join(choice) for choice in choices])
    for name, scaling in choices:
        own = stored.where((F.col("model") == name) & (F.col("scaling") == scaling))
        write_csv(own.select("track_name", "prediction"), output_path(spark, f"predictions-{name}-{scaling}"))
    return stored


def predict_missing_popularity(spark: SparkSession, root: str) -> DataFrame:
    """The stored logistic model's guess for tracks without a popularity.

    One row per track and distinct pair of album and artist popularity, where
    all six features are known. A popularity of 0 is known.
    """
    m = stored_model(spark, root)
    unknown = candidate_rows(load_catalogue(spark, root)).where(F.col(TARGET).isNull()).drop(TARGET).na.drop(subset=FEATURES)
    return predicted(unknown, m).select(*KEY, "prediction")


# ------------------------------------------------- metrics on the export


def guess_pairs(songs: DataFrame) -> DataFrame:
    """Labelled predictions from the export alone: the label is popularity,
    the guess is the album's popularity rounded and clipped to 0..100."""
    return songs.select(
        text_to_long("popularity").alias("label"),
        round_clip(double_or_null("album_popularity")).alias("prediction"),
    )


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (true, predicted) popularity pair."""
    return evaluation.confusion_cells(guess_pairs(load_songs(spark, root)))


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows whose predicted popularity equals the true one."""
    return evaluation.metrics_from_cells(confusion_matrix(spark, root)).select("n", "accuracy")


def mean_squared_error(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared difference between predicted and true popularity values."""
    return evaluation.metrics_from_cells(confusion_matrix(spark, root)).select("n", "mse")


def evaluation_report(spark: SparkSession, root: str) -> DataFrame:
    """Model name, n, accuracy and MSE of the album-popularity guess; matrix written beside it."""
    return evaluation.write_report(spark, "album_popularity_guess", confusion_matrix(spark, root))


# ---------------------------------------------------------- correlation


def correlation_rows(cat: dict[str, DataFrame], most: int | None = None) -> DataFrame:
    """Distinct (track id + 18 features) rows of the catalogue joins, id dropped.

    Built from the distinct album and artist values per track; incomplete
    rows are dropped by the correlation itself. ``most`` bounds the rows.
    """
    track_cols = tuple(c for c in CORRELATION_FEATURES if c not in ("followers", "album_popularity", "artist_popularity"))
    rows = distinct_track_rows(cat, track_cols, ("album_popularity",), ("followers", "artist_popularity"))
    return bounded(rows, most, "id", "album_popularity", "artist_popularity", "followers").select(*CORRELATION_FEATURES)


def feature_correlation(spark: SparkSession, root: str, most: int | None = None) -> DataFrame:
    """Pearson r for all ordered pairs of the 18 catalogue features (324 rows).

    The de-duplicated rows are stored once, since the correlation reads
    them in two passes.
    """
    rows = materialize(spark, correlation_rows(load_catalogue(spark, root), most), "correlation_rows")
    return stats.correlation_pairs(rows, CORRELATION_FEATURES)


def correlation_wide(spark: SparkSession, root: str, most: int | None = None) -> DataFrame:
    """The 18 x 18 correlation as a square table, also written as CSV."""
    square = stats.correlation_square(feature_correlation(spark, root, most), CORRELATION_FEATURES)
    stored = stats.in_feature_order(materialize(spark, square, "correlation_matrix"), CORRELATION_FEATURES)
    write_csv(stored.coalesce(1), output_path(spark, "correlation_matrix"))
    return stored


def correlation_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r for all ordered pairs of the nine audio measures (81 rows)."""
    return stats.correlation_pairs(load_catalogue(spark, root)["audio_features"], AUDIO_MEASURES)


# ------------------------------------------------ reference SQL (DuckDB)

_EXTRACT = f"""{FLATTEN_DUCKDB},
extract AS (
  SELECT DISTINCT id, acousticness, energy, loudness, instrumentalness,
         CAST(album_popularity AS DOUBLE) AS album_popularity, artist_popularity, popularity
  FROM flat
  WHERE acousticness IS NOT NULL AND NOT isnan(acousticness) AND energy IS NOT NULL AND NOT isnan(energy)
    AND loudness IS NOT NULL AND NOT isnan(loudness)
    AND instrumentalness IS NOT NULL AND NOT isnan(instrumentalness)
    AND album_popularity IS NOT NULL AND artist_popularity IS NOT NULL AND popularity IS NOT NULL)"""

TRAINING_EXTRACT_DUCKDB = f"WITH {_EXTRACT} SELECT * FROM extract"

_SPLIT = f"""{_EXTRACT},
hashed AS (
  SELECT *, ('0x' || substr(md5('5|' || id || '|' || CAST(CAST(album_popularity AS BIGINT) AS VARCHAR)
                 || '|' || CAST(artist_popularity AS VARCHAR)), 1, 15))::BIGINT AS h
  FROM extract),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY h, id, album_popularity, artist_popularity) AS rn,
         COUNT(*) OVER () AS n
  FROM hashed),
split AS (
  SELECT id, acousticness, energy, loudness, instrumentalness, album_popularity, artist_popularity,
         popularity, CASE WHEN rn <= floor(n * 4 / 5) THEN 'train' ELSE 'test' END AS part
  FROM ranked)"""

HOLDOUT_SPLIT_DUCKDB = f"WITH {_SPLIT} SELECT * FROM split"

STANDARDIZE_DUCKDB = f"""WITH {_SPLIT},
st AS (
  SELECT {", ".join(f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in FEATURES)}
  FROM split WHERE part = 'train')
SELECT id, album_popularity, artist_popularity, popularity, part,
       {", ".join(f"CASE WHEN s_{f} = 0 THEN 0.0 ELSE ({f} - m_{f}) / s_{f} END AS z_{f}" for f in FEATURES)}
FROM split, st
"""

ASSEMBLE_FEATURES_DUCKDB = f"""WITH {_EXTRACT}
SELECT id, album_popularity, artist_popularity,
       [acousticness, energy, loudness, instrumentalness, album_popularity,
        CAST(artist_popularity AS DOUBLE)] AS features,
       popularity AS label
FROM extract
"""

_GUESS = f"""guess AS (
  SELECT {_d.to_long('popularity')} AS label,
         CASE WHEN album_popularity IS NOT NULL AND NOT isnan(album_popularity)
              THEN CAST(least(greatest(round_even(album_popularity, 0), 0), 100) AS BIGINT) END AS prediction
  FROM song_export),
kept AS (SELECT * FROM guess WHERE label IS NOT NULL AND prediction IS NOT NULL)"""

CONFUSION_MATRIX_DUCKDB = f"WITH {_GUESS} SELECT label, prediction, CAST(COUNT(*) AS BIGINT) AS n FROM kept GROUP BY ALL"
ACCURACY_DUCKDB = f"""WITH {_GUESS}
SELECT CAST(COUNT(*) AS BIGINT) AS n, AVG(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy FROM kept"""
MEAN_SQUARED_ERROR_DUCKDB = f"""WITH {_GUESS}
SELECT CAST(COUNT(*) AS BIGINT) AS n, AVG(CAST((prediction - label) * (prediction - label) AS DOUBLE)) AS mse FROM kept"""
EVALUATION_REPORT_DUCKDB = f"""WITH {_GUESS}
SELECT 'album_popularity_guess' AS model, CAST(COUNT(*) AS BIGINT) AS n,
       AVG(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
       AVG(CAST((prediction - label) * (prediction - label) AS DOUBLE)) AS mse
FROM kept"""


def _corr_duckdb(source: str, cols: list[str]) -> str:
    complete = " AND ".join(f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in cols)
    pairs = []
    for a in cols:
        for b in cols:
            if a == b:
                r = f"CASE WHEN min({a}) = max({a}) THEN NULL ELSE 1.0 END"
            else:
                r = (f"CASE WHEN min({a}) = max({a}) OR min({b}) = max({b}) THEN NULL "
                     f"ELSE greatest(-1.0, least(1.0, corr({a}, {b}))) END")
            pairs.append(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {r} AS r FROM complete_rows")
    return f"complete_rows AS (SELECT {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in cols)} FROM {source} WHERE {complete})", \
        " UNION ALL ".join(pairs)


_FC_ROWS, _FC_PAIRS = _corr_duckdb("dedup", CORRELATION_FEATURES)
FEATURE_CORRELATION_DUCKDB = f"""WITH {FLATTEN_DUCKDB},
dedup AS (SELECT DISTINCT id, {", ".join(CORRELATION_FEATURES)} FROM flat),
{_FC_ROWS}
{_FC_PAIRS}"""

_CP_ROWS, _CP_PAIRS = _corr_duckdb("audio_features", AUDIO_MEASURES)
CORRELATION_PAIRS_DUCKDB = f"WITH {_CP_ROWS} {_CP_PAIRS}"

CORRELATION_WIDE_DUCKDB = f"""WITH pairs AS ({FEATURE_CORRELATION_DUCKDB})
SELECT feature_a AS feature,
       {", ".join(f"max(r) FILTER (WHERE feature_b = '{c}') AS {c}" for c in CORRELATION_FEATURES)}
FROM pairs GROUP BY feature_a
"""

_SCALED_TRAIN = f"""{_SPLIT},
st AS (
  SELECT {", ".join(f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in FEATURES)}
  FROM split WHERE part = 'train'),
z AS (
  SELECT popularity,
         {", ".join(f"CASE WHEN s_{f} = 0 THEN 0.0 ELSE ({f} - m_{f}) / s_{f} END AS z_{f}" for f in FEATURES)}
  FROM split, st WHERE part = 'train')"""

FIT_GAUSSIAN_NB_DUCKDB = f"""WITH {_SCALED_TRAIN},
eps AS (SELECT 1e-9 * greatest({", ".join(f"var_pop(z_{f})" for f in FEATURES)}) AS e FROM z)
SELECT popularity AS label, COUNT(*) / (SELECT COUNT(*) FROM z) AS prior,
       [{", ".join(f"avg(z_{f})" for f in FEATURES)}] AS means,
       [{", ".join(f"var_pop(z_{f}) + e" for f in FEATURES)}] AS variances
FROM z, eps GROUP BY popularity, e
"""

MODEL_STORE_DUCKDB = f"""WITH {_SPLIT},
n AS (SELECT CAST(COUNT(*) AS BIGINT) AS n FROM split WHERE part = 'test')
SELECT m AS model, n AS n_test, n AS n_same
FROM n, (VALUES ('logistic_regression'), ('gaussian_naive_bayes'), ('linear_regression')) v(m)
"""
