"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. The vector of an n-gram binds
those of its letters, each permuted by its place, by multiplying them; a text's
vector bundles its n-grams by adding them up. A language's prototype bundles
the texts known to be in it, and a text is in the language whose prototype is
nearest by cosine.

Letters need no table: their vectors follow from their code points. So tasks
exchange nothing but sums of prototypes, of a size set by the number of
languages and dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackstats.llm.text import spare_name

DIMENSIONS = 1024
LETTERS = 3
UNKNOWN = "und"
#: Code points, and texts, taken up at once; longer texts are cut into pieces that overlap by an n-gram.
SLICE = 1 << 18
PIECES = 512
#: N-gram vectors held at once.
GRAMS = 4096
#: Prototypes hold whole numbers, so that sums don't depend on the order of rows.
STEPS = float(1 << 20)


def letters_only(text: Column) -> Column:
    """The words of a text in lower case, made of letters and their marks, with a space around each."""
    words = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+", " ")
    return F.concat(F.lit(" "), F.btrim(words), F.lit(" "))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def letter_vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """A row of +1 and -1 for each code point, from a mixing function of code point and place."""
    blocks = np.arange(-(-dimensions // 64), dtype=np.uint64)
    x = codes.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + (blocks + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    bits = np.unpackbits((x ^ (x >> np.uint64(31))).view(np.uint8), axis=1)[:, :dimensions]
    return bits.astype(np.int8) * 2 - 1


def gram_vectors(grams: np.ndarray, dimensions: int) -> np.ndarray:
    """Vectors of n-grams given as rows of code points."""
    letters, places = np.unique(grams, return_inverse=True)
    vectors, places = letter_vectors(letters, dimensions), places.reshape(grams.shape)
    bound = vectors[places[:, 0]]
    for k in range(1, grams.shape[1]):
        bound = bound * np.roll(vectors, k, axis=1)[places[:, k]]
    return bound.astype(np.float32)


def _pieces(texts: pd.Series, n: int) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Code points of the texts in slices of bounded size, with the places of their texts, each once a slice."""
    rows, parts, held = [], [], 0
    for row, text in enumerate(texts):
        for start in range(0, max(1, len(text) - n + 1), SLICE):
            piece = np.frombuffer(text[start : start + SLICE + n - 1].encode("utf-32-le", "replace"), dtype=np.uint32)
            rows.append(row)
            parts.append(piece)
            held += len(piece)
            if held >= SLICE or len(parts) == PIECES:
                yield rows, parts
                rows, parts, held = [], [], 0
    if rows:
        yield rows, parts


def text_vectors(texts: pd.Series, dimensions: int = DIMENSIONS, n: int = LETTERS) -> np.ndarray:
    """A vector of length 1 for each text that :func:`letters_only` gave; zeros for a text without n-grams."""
    total = np.zeros((len(texts), dimensions), dtype=np.float32)
    for rows, parts in _pieces(texts, n):
        codes = np.concatenate(parts).astype(np.uint64)
        owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        if len(codes) < n:
            continue
        ends = len(codes) - n + 1
        whole = owner[:ends] == owner[n - 1 :]
        # Code points take 21 bits, so three fit in one number.
        named = np.zeros(ends, dtype=np.uint64)
        for k in range(n):
            named = (named << np.uint64(21)) | codes[k : k + ends]
        grams, places = np.unique(named[whole], return_inverse=True)
        pairs, counts = np.unique(owner[:ends][whole] * len(grams) + places, return_counts=True)
        of, gram = np.divmod(pairs, max(len(grams), 1))
        for low in range(0, len(grams), GRAMS):
            some = grams[low : low + GRAMS]
            shifts = np.arange(n - 1, -1, -1, dtype=np.uint64) * np.uint64(21)
            vectors = gram_vectors((some[:, None] >> shifts) & np.uint64((1 << 21) - 1), dimensions)
            here = (gram >= low) & (gram < low + GRAMS)
            table = np.zeros((len(parts), len(some)), dtype=np.float32)
            table[of[here], gram[here] - low] = counts[here]
            total[rows] += table @ vectors
    lengths = np.linalg.norm(total, axis=1, keepdims=True)
    total /= np.where(lengths > 0, lengths, 1)
    return total


def train(docs: DataFrame, text: str = "text", lang: str = "lang", dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """Prototypes of the languages in ``lang``, each the sum of its texts' vectors.

    Rows without a language or a letter teach nothing. Every other row counts,
    and every text counts alike, however long. Each task adds up its texts by
    language; one row per language and dimension reaches the driver.
    """

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.rint(text_vectors(batch["words"], dimensions) * STEPS).astype(np.int64)
            for name, places in batch.groupby("lang").indices.items():
                yield pd.DataFrame({"lang": name, "place": np.arange(dimensions), "value": vectors[places].sum(axis=0)})

    known = docs.where(F.col(lang).isNotNull() & has_letter(F.col(text)))
    words = known.select(F.col(lang).cast("string").alias("lang"), letters_only(F.col(text)).alias("words"))
    sums = words.mapInPandas(bundle, "lang string, place int, value long").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    prototypes: dict[str, np.ndarray] = {}
    for row in sums.toLocalIterator():
        prototypes.setdefault(row.lang, np.zeros(dimensions))[row.place] = row.value
    return prototypes


def classify(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, the nearest language, and ``score``, the cosine (0 where negative).

    The first language by code point wins a tie. A null text, or one without a
    letter, is ``und`` with score 0, as is every text if there are no
    prototypes. Columns of the added names are replaced.
    """
    names = sorted(prototypes)
    if not names:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    profiles = np.stack([prototypes[name] for name in names])
    profiles = profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-12)
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.pandas_udf("struct<best int, cosine double>")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for words in batches:
            cosines = text_vectors(words, shared.value.shape[1]) @ shared.value.T
            yield pd.DataFrame({"best": cosines.argmax(axis=1).astype(np.int32), "cosine": np.clip(cosines.max(axis=1), 0, 1)})

    found = spare_name(docs, "nearest")
    scored = docs.withColumn(found, nearest(letters_only(F.col(text))))
    readable = has_letter(F.col(text))
    best = F.element_at(F.array(*[F.lit(name) for name in names]), F.col(found)["best"] + 1)
    return scored.withColumns(
        {"lang_pred": F.when(readable, best).otherwise(UNKNOWN), "score": F.when(readable, F.col(found)["cosine"]).otherwise(0.0)}
    ).drop(found)
