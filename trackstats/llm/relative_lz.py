"""Removing passages that occur more than once, found by windows of words.

Only repeats of ``size`` words or more matter, and each consists of windows of
that length that occur elsewhere too. So windows are counted, by their hashes,
instead of parsing documents into longest factors: the words covered are the
same, and no borders between factors need care. Windows are compared where
they share an anchor (:mod:`trackstats.llm.windows`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructType

from trackstats.llm.windows import Search, Texts, expand, mark, run_hashes


def remove_repeats(docs: DataFrame, size: int = 35, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with ``kept``, the words left of each text joined by spaces, ``n_words`` and ``n_removed``.

    Removed is every word in a stretch of ``size`` words that starts anywhere
    else too, the same document included, judged on the texts as given: of a
    repeated passage no copy stays. A null text has no words. Columns of these
    names are replaced.
    """
    added = ("kept", "n_words", "n_removed")
    docs = docs.drop(*added)

    def payload(texts: Texts, start: np.ndarray, count: np.ndarray) -> np.ndarray:
        if not len(start):
            return np.zeros(0, np.uint64)
        lengths = count + size - 1
        own = run_hashes(texts.symbols[expand(start, lengths)], size)[0]
        return own[expand(np.cumsum(lengths) - lengths, count)]

    def value(packed: bytes, count: np.ndarray, one: np.ndarray, least: np.ndarray, total: np.ndarray) -> np.ndarray:
        windows = np.frombuffer(packed, np.uint64)[expand((np.cumsum(count) - count)[one], count[one])]
        _, place = np.unique(windows, return_inverse=True)
        return np.bincount(place, np.repeat(total, count[one]))[place]

    def finish(table: pa.Table, texts: Texts, covered: np.ndarray) -> pa.Table:
        data, borders, starts, ends = texts.data, texts.borders, texts.starts, texts.ends
        kept = []
        for a, b in zip(borders[:-1], borders[1:], strict=True):
            stay = np.flatnonzero(~covered[a:b]) + a
            lengths = ends[stay] - starts[stay] + 1
            # Each word with the byte after it, which becomes a space.
            at = expand(starts[stay], lengths)
            part = data[np.minimum(at, len(data) - 1)] if len(at) else np.zeros(0, np.uint8)
            part[np.cumsum(lengths) - 1] = 32
            kept.append(part[:-1].tobytes().decode())
        gone = np.concatenate(([0], np.cumsum(covered)))
        columns = (pa.array(kept, pa.string()), pa.array(np.diff(borders)), pa.array(np.diff(gone[borders])))
        for name, column in zip(added, columns, strict=True):
            table = table.append_column(name, column)
        return table

    search = Search(
        size, 10, True, True, payload, value,
        marked=lambda found, own: found > 1,
        alone=lambda own, least, number: number > 1,
    )
    schema = StructType([*docs.schema.fields]).add("kept", StringType()).add("n_words", LongType()).add("n_removed", LongType())
    return mark(docs, search, finish, schema, text, key)
