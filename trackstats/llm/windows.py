"""Finding windows of text that occur more than once, without sorting the corpus.

A window is ``size`` consecutive symbols (bytes or words) of one document.
Every window contains ``size - gram + 1`` shorter grams; the one with the
smallest hash is its *anchor*. Equal windows have equal anchors, and
neighbouring windows mostly share theirs, so a text has few of them. Work
goes in blocks of documents, dealt by hash, that exchange packed arrays:

1. each block sends the distinct hashes of its anchors, dealt by hash;
   those that come from several blocks go back to them;
2. for repeated anchors only, each block sends the *units*, the stretches of
   windows that share an anchor, once for all its documents that have them;
3. where an anchor's units meet, their windows are compared, and each block
   gets a bit for each window;
4. each block marks its documents.

No task holds more than a block, or what blocks know of one share of the
anchors. A passage that many documents share is sent once a block, however
often the block has it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.llm.shipping import ship_package
from trackstats.llm.text import BLANKS, spare_name

#: Windows in a unit at most, fewer than symbols in a window: its first and last window then hold all its symbols.
LONGEST_UNIT = 32
SLICE = 1 << 17
#: Blocks whose hashes fall in one share on average: every block sends to every share, so shares are few.
BLOCKS_A_SHARE = 8
#: Windows to compare at a time.
COMPARED = 1 << 19
_FACTOR, _STIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_BYTE_HASH = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64)
_BLANK = np.isin(np.arange(256), list(BLANKS.encode()))
NO_ID = np.iinfo(np.int64).max


def stirred(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x *= _STIR
    x ^= x >> np.uint64(29)
    return x


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash for each pair; the order within a pair counts."""
    return stirred(a * _FACTOR + b)


def run_hashes(values: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """Hashes of all runs of each of ``sizes`` values, which rise.

    Runs grow by joining two shorter ones, which may overlap, so a size takes
    a logarithmic number of steps.
    """
    found, length = [], 1
    for size in sizes:
        while length < size:
            step = min(length, size - length)
            longer = values[: len(values) - step] * (_FACTOR ** np.uint64(step))
            longer += values[step:]
            values, length = longer, length + step
        found.append(stirred(values))
    return found


def run_minima(values: np.ndarray, size: int) -> np.ndarray:
    length = 1
    while length < size:
        step = min(length, size - length)
        values, length = np.minimum(values[: len(values) - step], values[step:]), length + step
    return values


def text_of(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes one after another, and where each begins, with the end."""
    texts = table.column(column).cast(pa.large_binary()).fill_null(b"").combine_chunks()
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def words_of(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of each word, and the number of words before each document."""
    inside = np.concatenate(([False], ~_BLANK[data], [False]))
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cut = borders[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    first[cut[inside[cut + 1]]] = True
    last[cut[inside[cut]] - 1] = True
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, borders)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    powers = np.cumprod(np.full(int(lengths.max()) + 1, _FACTOR))
    out = np.empty(len(starts), np.uint64)
    for a in range(0, len(starts), SLICE):
        s, n = starts[a : a + SLICE], lengths[a : a + SLICE]
        begins = np.cumsum(n) - n
        place = np.arange(int(n.sum())) - np.repeat(begins, n)
        out[a : a + SLICE] = np.add.reduceat(_BYTE_HASH[data[np.repeat(s, n) + place]] * powers[place], begins)
    return stirred(out + lengths.astype(np.uint64))


@dataclass
class Units:
    """Stretches of windows with one anchor: first window, number, anchor, and a hash of all their symbols.

    ``again`` tells if a unit may hold a window twice.
    """

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    again: np.ndarray

    def only(self, at: np.ndarray) -> Units:
        return Units(self.start[at], self.count[at], self.anchor[at], self.content[at], self.again[at])


def _slices(borders: np.ndarray) -> Iterator[tuple[int, int]]:
    """Parts of a block to hash at a time.

    Each holds whole documents, or a part of one counted from its beginning,
    so a document's units don't depend on what comes before it in the block.
    """
    a = 0
    for begin, end in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
        if end - a > SLICE and begin > a:
            yield a, begin
            a = begin
        while end - a > SLICE:
            yield a, a + SLICE
            a += SLICE
    yield a, int(borders[-1])


def units_of(symbols: np.ndarray, borders: np.ndarray, size: int, gram: int, within: bool) -> Units:
    """``symbols`` are hashes; ``borders`` the first symbol of each document, with the end.

    ``again`` is only looked for if ``within``.
    """
    found = []
    left_over = np.repeat(borders[1:], np.diff(borders)) - np.arange(len(symbols))
    document = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
    for a, b in _slices(borders):
        part = symbols[a : b + size - 1]
        if len(part) < size:
            continue
        grams, whole = run_hashes(part, gram, size)
        anchors = run_minima(grams, size - gram + 1)
        at = np.flatnonzero(left_over[a : a + len(anchors)] >= size)
        if not len(at):
            continue
        anchor, doc = anchors[at], document[a + at]
        new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])))
        begins = np.flatnonzero(new)
        run = np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))
        begins = np.flatnonzero(run % min(LONGEST_UNIT, size) == 0)
        count = np.diff(np.append(begins, len(at)))
        content = joined(joined(whole[at[begins]], whole[at[begins] + count - 1]), count.astype(np.uint64))
        again = np.zeros(len(at), bool)
        for step in range(1, min(LONGEST_UNIT, size)) if within else ():
            again[:-step] |= (whole[at[:-step]] == whole[at[step:]]) & (doc[:-step] == doc[step:])
        found.append((a + at[begins], count, anchor[begins], content, np.logical_or.reduceat(again, begins)))
    if not found:
        return Units(*(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, bool)))
    return Units(*(np.concatenate(x) for x in zip(*found, strict=True)))


def expand(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each stretch, one after another."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(int(count.sum()))


@dataclass(frozen=True)
class Search:
    """What to look for.

    ``within``: a window also counts as repeated by one of the same document.
    ``payload(texts, start, count)`` packs units for comparison.
    ``value(packed, count, one, least, total)`` gives a number for each window
    of the units ``one``, which have ``least`` as smallest document and occur
    ``total`` times. ``marked(number, document)`` says if that repeats another
    window, and ``alone(document, least, number)`` if a unit of a document
    does so by what its own block holds.
    """

    size: int
    gram: int
    by_words: bool
    within: bool
    payload: Callable
    value: Callable
    marked: Callable
    alone: Callable


@dataclass
class Texts:
    """A block's texts as symbols; ``borders`` has each document's first symbol, ``starts`` and ``ends`` the symbols' bytes."""

    data: np.ndarray
    symbols: np.ndarray
    borders: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None


def _texts(table: pa.Table, text: str, by_words: bool) -> Texts:
    data, borders = text_of(table, text)
    if not by_words:
        return Texts(data, _BYTE_HASH[data], borders)
    starts, ends, borders = words_of(data, borders)
    return Texts(data, word_hashes(data, starts, ends), borders, starts, ends)


def _ids(table: pa.Table, key: str) -> np.ndarray:
    return table.column(key).cast(pa.int64()).fill_null(NO_ID).to_numpy()


def _distinct(units: Units, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """By content: a unit for each, its least document, its number; and each unit's place among them."""
    order = np.lexsort((docs, units.content))
    first = np.flatnonzero(np.diff(units.content[order], prepend=~units.content[order[:1]]))
    number = np.diff(np.append(first, len(order)))
    place = np.empty(len(order), np.int64)
    place[order] = np.repeat(np.arange(len(first)), number)
    return order[first], docs[order[first]], number, place


def _shares(anchor: np.ndarray, shares: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of anchors by share, in order of hash within each; nothing without anchors."""
    if not len(anchor):
        return
    share = (anchor % np.uint64(shares)).astype(np.int64)
    order = np.lexsort((anchor, share))
    cuts = np.flatnonzero(np.diff(share[order], prepend=-1))
    for a, b in zip(cuts, np.append(cuts[1:], len(order)), strict=True):
        yield int(share[order[a]]), order[a:b]


def _tagged(content: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Hashes of units' contents that begin with a byte of their anchor's."""
    return (content >> np.uint64(8)) | (anchor >> np.uint64(8) << np.uint64(56))


def _parts(content: np.ndarray, count: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of units, in order of tagged content, with about ``COMPARED`` windows; equal anchors lie in the same."""
    parts = min(256, int(count.sum()) // COMPARED + 1)
    part = (content >> np.uint64(56)).astype(np.int64) * parts // 256
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    return zip(cuts, np.append(cuts[1:], len(part)), strict=True)


def _joined_bytes(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype)


def short(hashes: np.ndarray, shares: int) -> np.ndarray:
    """The share that a hash falls in and half of its bits.

    Enough to find repeated hashes: a share has about as many of them however
    large the input is, and one taken for repeated by mistake only means more
    to compare.
    """
    return ((hashes % np.uint64(shares)) << np.uint64(32)) | (hashes >> np.uint64(32))


def share_number(blocks: int) -> int:
    return blocks // BLOCKS_A_SHARE + 1


def sent_hashes(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hashes that blocks sent to a share, the number of blocks that sent each, and where each row's begin and end."""
    anchors = [np.frombuffer(x, np.uint32) for x in table.column("anchors").to_pylist()]
    hashes = np.concatenate(anchors)
    _, place, number = np.unique(hashes, return_inverse=True, return_counts=True)
    ends = np.cumsum([len(x) for x in anchors])
    return hashes, number[place], np.append(0, ends[:-1]), ends


def send_by_share(hashes: np.ndarray, block: int, shares: int) -> pa.Table:
    """A block's distinct hashes, shortened and packed by the share they fall in."""
    keys = np.unique(short(hashes, shares))
    share = (keys >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(share, prepend=-1))
    parts = np.split(keys.astype(np.uint32), cuts[1:])
    return pa.Table.from_pylist([{"share": int(share[c]), "block": block, "anchors": p.tobytes()} for c, p in zip(cuts, parts, strict=False)], ANCHORS)


def find_repeated(table: pa.Table) -> pa.Table:
    """For each block, those of its hashes that other blocks sent too."""
    hashes, blocks, begins, ends = sent_hashes(table)
    share, rows = table.column("share")[0].as_py(), []
    for own, a, b in zip(table.column("block").to_pylist(), begins, ends, strict=True):
        if len(found := hashes[a:b][blocks[a:b] > 1]):
            rows.append({"share": share, "block": own, "anchors": found.tobytes()})
    return pa.Table.from_pylist(rows, ANCHORS)


def repeated_among(hashes: np.ndarray, repeated: pa.Table, shares: int) -> np.ndarray:
    """Which of a block's hashes other blocks have, or the block itself has twice."""
    keys = short(hashes, shares)
    found = [np.frombuffer(a, np.uint32).astype(np.uint64) | (np.uint64(s) << np.uint64(32)) for s, a in zip(repeated.column("share").to_pylist(), repeated.column("anchors").to_pylist(), strict=True) if a]
    seen, number = np.unique(keys, return_counts=True)
    return np.isin(keys, np.concatenate([*found, seen[number > 1]]))


def mark(docs: DataFrame, search: Search, finish: Callable, schema: str, text: str = "text", key: str = "doc_id", block_bytes: int = 2_000_000) -> DataFrame:
    """Apply ``finish(table, texts, covered)`` to each block of ``docs``; ``covered`` marks symbols in repeated windows.

    ``table`` has the columns of ``docs``, and ``schema`` is that of the results.
    """
    ship_package(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    shares = share_number(blocks)
    block = spare_name(docs, "block")
    dealt = docs.withColumn(block, F.pmod(F.xxhash64(F.col(key), F.col(text)), F.lit(blocks)).cast("int"))

    def read(table: pa.Table) -> tuple:
        texts = _texts(table, text, search.by_words)
        units = units_of(texts.symbols, texts.borders, search.size, search.gram, search.within)
        return texts, units, _ids(table, key)[np.searchsorted(texts.borders, units.start, "right") - 1]

    def send_anchors(table: pa.Table) -> pa.Table:
        return send_by_share(np.unique(read(table)[1].anchor), table.column(block)[0].as_py(), shares)

    def candidates(table: pa.Table, repeated: pa.Table) -> tuple:
        """The block's distinct units whose anchor is repeated anywhere."""
        texts, units, docs_of = read(table)
        at = np.flatnonzero(repeated_among(units.anchor, repeated, shares) | units.again)
        units, docs_of = units.only(at), docs_of[at]
        return texts, units, docs_of, _distinct(units, docs_of)

    def send_units(table: pa.Table, repeated: pa.Table) -> pa.Table:
        texts, units, _, (one, least, number, _) = candidates(table, repeated)
        own, rows = table.column(block)[0].as_py(), []
        for share, at in _shares(units.anchor[one], shares):
            # Anchor order alone leaves ties, content settles them.
            at = at[np.lexsort((units.content[one[at]], units.anchor[one[at]]))]
            start, count = units.start[one[at]], units.count[one[at]]
            rows.append(
                {
                    "share": share, "block": own, "content": _tagged(units.content[one[at]], units.anchor[one[at]]).tobytes(), "count": count.astype(np.uint8).tobytes(),
                    "least": least[at].tobytes(), "number": number[at].astype(np.int64).tobytes(),
                    "payload": search.payload(texts, start, count).tobytes(),
                }
            )
        return pa.Table.from_pylist(rows, UNITS)

    def compare(table: pa.Table) -> pa.Table:
        content, least, number = (_joined_bytes(table, c, t) for c, t in (("content", np.uint64), ("least", np.int64), ("number", np.int64)))
        count = _joined_bytes(table, "count", np.uint8).astype(np.int64)
        order = np.lexsort((least, content))
        first = np.flatnonzero(np.diff(content[order], prepend=~content[order[:1]]))
        place = np.empty(len(order), np.int64)
        place[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
        one, total = order[first], np.add.reduceat(number[order], first)
        packed = b"".join(table.column("payload").to_pylist())
        value = np.concatenate([search.value(packed, count, one[a:b], least[one[a:b]], total[a:b]) for a, b in _parts(content[one], count[one])])
        first_window, bits = np.cumsum(count[one]) - count[one], []
        for a in range(0, len(count), COMPARED // LONGEST_UNIT):
            own, b = count[a : a + COMPARED // LONGEST_UNIT], a + COMPARED // LONGEST_UNIT
            flags = search.marked(value[expand(first_window[place[a:b]], own)], np.repeat(least[a:b], own)).astype(np.uint64)
            begins = np.cumsum(own) - own
            flags <<= (np.arange(len(flags)) - np.repeat(begins, own)).astype(np.uint64)
            bits.append(np.bitwise_or.reduceat(flags, begins))
        ends = np.cumsum([len(x) // 8 for x in table.column("content").to_pylist()])
        parts = np.split(np.concatenate(bits), ends[:-1])
        rows = [{"share": s, "block": b, "bits": p.tobytes()} for s, b, p in zip(table.column("share").to_pylist(), table.column("block").to_pylist(), parts, strict=True)]
        return pa.Table.from_pylist(rows, BITS)

    def settle(table: pa.Table, answers: pa.Table) -> pa.Table:
        # Units come out as they were sent, which is the order of the answers.
        texts, units, docs_of, (one, least, number, place) = candidates(table, answers)
        bits = np.zeros(len(one), np.uint64)
        answered = {s: np.frombuffer(b, np.uint64) for s, b in zip(answers.column("share").to_pylist(), answers.column("bits").to_pylist(), strict=True) if b is not None}
        for share, at in _shares(units.anchor[one], shares):
            at = at[np.lexsort((units.content[one[at]], units.anchor[one[at]]))]
            bits[at] = answered[share]
        windows = expand(units.start, units.count)
        unit = np.repeat(np.arange(len(units.start)), units.count)
        turn = (windows - units.start[unit]).astype(np.uint64)
        hit = ((bits[place[unit]] >> turn) & np.uint64(1)).astype(bool)
        hit |= search.alone(docs_of, least[place], number[place])[unit]
        begun = np.zeros(len(texts.symbols) + 1, np.int32)
        np.add.at(begun, windows[hit], 1)
        np.add.at(begun, windows[hit] + search.size, -1)
        return finish(table.drop_columns([block]), texts, np.cumsum(begun)[:-1] > 0)

    by_block = dealt.groupBy(block)
    repeated = dealt.select(key, text, block).groupBy(block).applyInArrow(send_anchors, ddl(ANCHORS)).groupBy("share").applyInArrow(find_repeated, ddl(ANCHORS))
    sent = dealt.select(key, text, block).groupBy(block).cogroup(repeated.groupBy("block")).applyInArrow(send_units, ddl(UNITS))
    answers = sent.groupBy("share").applyInArrow(compare, ddl(BITS))
    both = answers.select("block", "share", "bits", F.lit(b"").alias("anchors")).unionByName(
        repeated.select("block", "share", F.lit(None).cast("binary").alias("bits"), "anchors")
    )
    return by_block.cogroup(both.groupBy("block")).applyInArrow(settle, schema)


ANCHORS = pa.schema([("share", pa.int32()), ("block", pa.int32()), ("anchors", pa.binary())])
UNITS = pa.schema([("share", pa.int32()), ("block", pa.int32()), *((n, pa.binary()) for n in ("content", "count", "least", "number", "payload"))])
BITS = pa.schema([("share", pa.int32()), ("block", pa.int32()), ("bits", pa.binary())])


def ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'int' if f.type == pa.int32() else 'binary'}" for f in schema)
