"""Counting tokens with a tokenizer compiled to a finite-state transducer.

Tokens become final as in :mod:`trackstats.llm.bpe`, but here a state holds
counts in place of tokens: a transition says how many tokens become final with
a letter. States that differ only in tokens already counted fall together, and
counting a word takes one lookup a letter.

Long texts are cut into chunks. The border between a word and the white space
after it resets the transducer, so a chunk maps any state it is entered with
to one count, known inside, and two open ends. These maps are combined
pairwise, in any grouping, until one is left for the text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.llm.bpe import Bounded, MergeList, merge_list
from trackstats.llm.shipping import ship_package

RESET = regex.compile(r"(?<=\S)(?=\s)")
LAST_RESET = regex.compile(r"(?r)(?<=\S)(?=\s)")
ChunkMap = tuple[str, int, str | None]


class State(dict):
    """Letter to (tokens that become final, next state), compiled when first asked for.

    ``begun`` has, for each boundary where a token may still be incomplete,
    its letters so far, the token before it, and the tokens up to there that
    are not final.
    """

    __slots__ = ("begun", "machine")

    def __init__(self, machine: CountingTransducer, begun: tuple):
        self.machine, self.begun = machine, begun

    def __missing__(self, letter: str) -> tuple[int, State]:
        step = self[letter] = self.machine.step(self.begun, letter)
        return step


class CountingTransducer:
    """States are shared by all words that lead to them, and forgotten when there are more than ``limit``."""

    def __init__(self, merges: MergeList, limit: int = 150_000):
        self.merges, self.limit = merges, limit
        self.states: dict[tuple, State] = {}

    def _state(self, begun: tuple) -> State:
        if (state := self.states.get(begun)) is None:
            state = self.states[begun] = State(self, begun)
        return state

    def step(self, begun: tuple, letter: str) -> tuple[int, State]:
        merges, going, ended = self.merges, [], None
        least = 1 << 60
        for since, before, count in begun:
            since += letter
            if ended is None and (token := merges.vocabulary.get(since)) is not None and (before is None or merges.neighbours[before, token]):
                ended = ("", token, count + 1)
            if since in merges.unfinished:
                going.append((since, before, count))
                least = min(least, count)
        going.append(ended)
        least = min(least, ended[2])
        return least, self._state(tuple((since, before, count - least) for since, before, count in going) if least else tuple(going))

    def count(self, letters: list[str]) -> int:
        if len(self.states) > self.limit:
            self.states.clear()
        total, state = 0, self._state((("", None, 0),))
        for letter in letters:
            final, state = state[letter]
            total += final
        return total + state.begun[-1][2]


class Counter:
    def __init__(self, merges: MergeList, remembered: int = 400_000):
        self.merges, self.machine = merges, CountingTransducer(merges)
        self.known = Bounded(self._count_word, remembered)

    def _count_word(self, word: str) -> int:
        return sum(self.machine.count(letters) for letters in self.merges.letters_of(word))

    def count(self, text: str) -> int:
        return sum(sum(map(self.known.__getitem__, words)) + (special is not None) for words, special in self.merges.stretches(text))

    def chunk_map(self, chunk: str) -> ChunkMap:
        """The text before the first reset, the tokens up to the last, the text after; (chunk, 0, None) without any."""
        first = RESET.search(chunk)
        if first is None:
            return chunk, 0, None
        last = LAST_RESET.search(chunk)
        return chunk[: first.start()], self.count(chunk[first.start() : last.start()]), chunk[last.start() :]

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two chunks that follow each other."""
        if a[2] is None:
            return a[0] + b[0], b[1], b[2]
        if b[2] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.count(a[2] + b[0]) + b[1], b[2]

    def count_text(self, text: str, chunk: int = 1 << 16) -> int:
        """Tokens of the whole text. The open ends that are left at last are its beginning and end."""
        maps = [self.chunk_map(text[at : at + chunk]) for at in range(0, len(text), chunk)]
        while len(maps) > 1:
            maps = [self.compose(*maps[k : k + 2]) if k + 1 < len(maps) else maps[k] for k in range(0, len(maps), 2)]
        return sum((self.count(maps[0][0]), maps[0][1], self.count(maps[0][2] or ""))) if maps else 0


@functools.lru_cache(maxsize=2)
def counter(definition: str) -> Counter:
    return Counter(merge_list(definition))


def count_tokens(docs: DataFrame, definition: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """``docs`` with ``out``, the number of tokens of each text, a long; 0 for a null text.

    ``definition`` is the JSON text of a tokenizer file. No begin or end
    tokens are counted; special tokens written in a text count as one each. A
    column named ``out`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = counter(definition)
        for batch in texts:
            yield pa.array((own.count_text(t.as_py() or "") for t in batch), pa.int64())

    return docs.withColumn(out, counts(F.col(text)))
