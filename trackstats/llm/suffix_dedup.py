"""Removing byte strings that an earlier document already has.

In the order of suffixes, those that begin alike are neighbours. Suffixes equal
in their first ``size`` bytes form a group; those bytes are a later copy in
every document but the group's smallest. Whether ``size`` bytes are equal is
all that counts, so the lengths of longer matches are not worked out. The first
copy, the one in the document with the smallest id, stays.

Only suffixes at anchors that several places share are sorted
(:mod:`trackstats.llm.windows`), each by the ``size`` bytes that decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructType

from trackstats.llm.windows import Search, Texts, expand, mark


def previous_copy(suffixes: np.ndarray, document: np.ndarray) -> np.ndarray:
    """The smallest document among those whose suffix is equal in the bytes compared.

    Suffixes are sorted, equal ones by document: going back from a suffix
    through its equals, the last reached is the previous smallest.
    """
    order = np.argsort(document, kind="stable")
    order = order[np.argsort(suffixes[order], kind="stable")]
    ordered = suffixes[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    first = np.flatnonzero(new)
    out = np.empty(len(order), np.int64)
    out[order] = np.repeat(document[order[first]], np.diff(np.append(first, len(order))))
    return out


def remove_copies(docs: DataFrame, size: int = 50, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with ``kept``, the bytes left of each text, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Removed is every byte in a string of ``size`` bytes that also starts in a
    document with a smaller ``key``, judged on the texts as given. Spans are
    maximal runs of removed bytes. ``kept`` is binary, since a cut may split a
    character. A null text is empty; a null key counts as larger than all
    others; rows with equal keys don't remove each other's text. Columns of
    these names are replaced.
    """
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    docs = docs.drop(*added)
    width = size

    def payload(texts: Texts, start: np.ndarray, count: np.ndarray) -> np.ndarray:
        return texts.data[expand(start, count + width - 1)]

    def value(packed: bytes, count: np.ndarray, one: np.ndarray, least: np.ndarray, total: np.ndarray) -> np.ndarray:
        data = np.frombuffer(packed, np.uint8)
        begins = np.cumsum(count + width - 1) - (count + width - 1)
        at = expand(begins[one], count[one])
        suffixes = np.lib.stride_tricks.sliding_window_view(data, width)[at].view(f"S{width}")[:, 0]
        return previous_copy(suffixes, np.repeat(least, count[one]))

    def finish(table: pa.Table, texts: Texts, covered: np.ndarray) -> pa.Table:
        data, borders = texts.data, texts.borders
        kept, removed, spans = [], [], []
        for a, b in zip(borders[:-1], borders[1:], strict=True):
            gone = covered[a:b]
            kept.append(data[a:b][~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum()))
        columns = (pa.array(kept, pa.binary()), pa.array(np.diff(borders)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()))
        for name, column in zip(added, columns, strict=True):
            table = table.append_column(name, column)
        return table

    search = Search(
        size, 2 * size // 5, False, False, payload, value,
        marked=lambda smallest, own: smallest < own,
        alone=lambda own, least, number: own > least,
    )
    schema = StructType([*docs.schema.fields]).add("kept", BinaryType()).add("n_bytes", LongType()).add("n_removed", LongType()).add("n_spans", LongType())
    return mark(docs, search, finish, schema, text, key)
