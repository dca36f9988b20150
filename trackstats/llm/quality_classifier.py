"""A quality classifier: naive Bayes features in a support vector machine.

A text is a sequence of word shapes: letters, capitals, symbols, length, an
end of sentence, whether the word stood just before or earlier in the text.
Indicators say which n-grams of shapes make up at least a given share of the
text, and which words and pairs of words it has at all. Each is scaled by the
log ratio of how often the two classes have it, and a linear hinge-loss model
is fitted on them by dual coordinate descent. A text's word indicators share
one weight, so that long texts are judged like short ones.

Fitting uses at most ``most_rows`` labelled documents, picked by hash; scoring
reads all texts, in the tasks that hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.llm.bpe import Bounded
from trackstats.llm.shipping import ship_package

SHAPES = 256
#: An indicator for each n-gram and each share of the text that it reaches.
SHARES = (1 / 64, 1 / 8, 1 / 3, 2 / 3)
SHAPE_FEATURES = (SHAPES + (1 << 14)) * len(SHARES)
#: Words and pairs of words share this many indicators, by hash.
WORD_FEATURES = 1 << 18
FEATURES = SHAPE_FEATURES + WORD_FEATURES


def shape(word: str) -> int:
    """What a word looks like, in six bits."""
    letters = sum(map(str.isalpha, word))
    kind = 0 if 2 * letters >= len(word) else 1 if any(map(str.isdigit, word)) else 2
    capitals = 0 if word.islower() else 1 if not word.isupper() else 2 if len(word) > 1 else 1
    length = 0 if len(word) < 3 else 1 if len(word) < 12 else 2
    return ((kind * 3 + capitals) * 3 + length) * 2 + word.endswith((".", "!", "?"))


def shape_and_hash(word: str) -> int:
    """The word's shape in the lowest byte, a hash of its lower-case form above it."""
    return zlib.crc32(word.lower().encode("utf-8", "replace")) << 8 | shape(word)


_CODE_OF = Bounded(shape_and_hash, 200_000)


def features(text: str | None) -> np.ndarray:
    """The numbers of the indicators that hold for a text, sorted; none without words."""
    words = (text or "").split()
    if not words:
        return np.zeros(0, np.int64)
    known = np.fromiter(map(_CODE_OF.__getitem__, words), np.int64, len(words))
    shapes, hashes = known & 255, known >> 8
    first = {}
    place = np.fromiter((first.setdefault(w, i) for i, w in enumerate(words)), np.int64, len(words))
    repeated = place < np.arange(len(words))
    just = np.zeros(len(words), bool)
    just[1:] = place[1:] == place[:-1]
    codes = shapes + 54 * repeated + 108 * just
    found = []
    for values, width, begin in ((codes, SHAPES, 0), ((codes[1:] * 131 + codes[:-1]) % (1 << 14), 1 << 14, SHAPES)):
        if len(values):
            grams, number = np.unique(values, return_counts=True)
            for k, share in enumerate(SHARES):
                found.append((begin + grams[number >= share * len(values)]) * len(SHARES) + k)
    grams = np.concatenate((hashes, hashes[1:] * 31 + hashes[:-1] * 17 + 1)) % WORD_FEATURES
    found.append(SHAPE_FEATURES + np.unique(grams))
    return np.sort(np.concatenate(found))


def weighted(found: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """The values of a text's indicators: their log ratios, those of words divided by the root of their number."""
    values = ratio[found]
    begin = np.searchsorted(found, SHAPE_FEATURES)
    values[begin:] /= np.sqrt(max(len(found) - begin, 1))
    return values


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """From 0 to 1; 0.5 on the border between the classes."""
        margin = weighted(features(text), self.weights).sum() + self.bias
        return float(1 / (1 + np.exp(-2 * np.clip(margin, -30, 30))))


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 0.1, smoothing: float = 1.0, seed: int = 5) -> Model:
    """A model from each document's indicators and whether it is of the good class.

    Without documents of both classes, the score is that of the one class, or
    0.5 without any. Passes over the documents go on until none changes its
    part in the model by a thousandth; the descent always gets there.
    """
    weights = np.zeros(FEATURES)
    if not len(rows) or good.all() or not good.any():
        return Model(weights, 0.0 if not len(rows) else 1.0 if good.all() else -1.0)
    counts = [np.bincount(np.concatenate([r for r, g in zip(rows, good, strict=True) if g == side] or [np.zeros(0, np.int64)]), minlength=FEATURES) + smoothing for side in (True, False)]
    ratio = np.log(counts[0] / (good.sum() + 2 * smoothing)) - np.log(counts[1] / ((~good).sum() + 2 * smoothing))
    # Both classes weigh the same, whatever their numbers.
    limit = np.where(good, cost * len(good) / (2 * good.sum()), cost * len(good) / (2 * (~good).sum()))
    sign, values = np.where(good, 1.0, -1.0), [weighted(r, ratio) for r in rows]
    norm = np.array([v @ v + 1 for v in values])
    alpha, bias, random = np.zeros(len(rows)), 0.0, np.random.default_rng(seed)
    largest = 1.0
    while largest >= 1e-3:
        largest = 0.0
        for i in random.permutation(len(rows)):
            gradient = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - gradient / norm[i], 0.0), limit[i])
            if (step := (new - alpha[i]) * sign[i]) != 0:
                weights[rows[i]] += step * values[i]
                bias += step
                alpha[i], largest = new, max(largest, abs(step))
    return Model(weights * ratio, bias)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id", most_rows: int = 20_000) -> Model:
    """Fit on documents that ``labels`` (key, label) marks 1 or 0; null labels and keys don't count."""
    ship_package(docs.sparkSession)
    marked = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(F.col(key).alias("id"), (F.col(label) == 1).alias("good"))
    picked = marked.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most_rows)

    @F.arrow_udf("array<int>")
    def indicators(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.int32()))

    own = docs.select(F.col(key).alias("doc"), F.col(text).alias("body"))
    # The picked rows are bounded by most_rows, so each task can have them.
    joined = own.join(F.broadcast(picked), F.col("doc") == F.col("id")).select("id", "good", indicators("body").alias("found"))
    rows = joined.dropDuplicates(["id"]).orderBy("id").toArrow()
    found = rows.column("found").combine_chunks()
    return fit(np.split(found.flatten().to_numpy(), found.offsets.to_numpy()[1:-1]) if len(found) else [], np.array(rows.column("good").to_pylist(), bool))


def classify(docs: DataFrame, model: Model, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with ``out``, the model's score of each text; a null text is empty. A column named ``out`` is replaced."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn(out, scores(F.col(text)))
