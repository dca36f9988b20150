"""Byte-pair encoding as a streaming transducer, and its decoder.

The encoding of a text's first ``i`` letters ends in one certain token, and
what precedes that token is the encoding of the text before it. So reading
letter by letter, it is enough to know the last token at each boundary. No
token is longer than ``longest`` letters, which is the lookahead the merge list
needs: every later token begins at one of the last ``longest`` boundaries, and
tokens on which the paths to all of these agree are final. They are handed out
at once, and memory stays constant however long a word is.

Which token comes last is a local question. Two neighbouring tokens stand in
an encoding exactly if no merge ever joins what lies on both sides of their
border: the pieces at the end of the left token and those at the start of the
right one, while they last.
"""

from __future__ import annotations

import codecs
import functools
import json
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.llm.shipping import ship_package
from trackstats.llm.text import spare_name

#: The split that byte-level tokenizers use unless their file has its own.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK = regex.compile(r"\s*\S+|\s+")
NEVER = 1 << 60
#: Texts to work on at a time.
FEW = 256


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself where Latin-1 prints one, else one from 256 up."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Bounded(dict):
    """A memo that computes what is missing and starts anew when ``limit`` entries are held.

    Keys longer than ``longest`` are computed each time.
    """

    def __init__(self, compute: Callable, limit: int, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key):
        value = self.compute(key)
        if isinstance(key, int) or len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


class MergeList:
    """Vocabulary, merges and text rules of a BPE tokenizer file (the JSON text)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("unk_token") or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError("only byte-level BPE models without unknown tokens are supported")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.names = {i: t for t, i in [*self.vocabulary.items(), *self.special.items()]}
        self.rank: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, made = (self.vocabulary[t] for t in (left, right, left + right))
            if made in parts or any(parts.get(p, (0, 0, -1))[2] >= rank for p in (a, b)):
                raise ValueError(f"merge {rank} makes a token again or from parts made later")
            self.rank[a, b], parts[made] = rank, (a, b, rank)
        self.parts = parts
        self.longest = max(len(t.removesuffix(self.word_end)) for t in self.vocabulary)
        #: By letter, the token that it completes and how longer ones go on.
        self.spellings: dict[str, tuple[int | None, dict]] = {}
        for token, number in self.vocabulary.items():
            bare = token.removesuffix(self.word_end)
            *letters, last = [*bare[:-1], bare[-1:] + token[len(bare) :]]
            spellings = self.spellings
            for letter in letters:
                spellings = spellings.setdefault(letter, (None, {}))[1]
            spellings[last] = (number, spellings.get(last, (None, {}))[1])
        self.edges = [Bounded(functools.partial(self._edge, side), 1 << 17) for side in (0, 1)]
        self.neighbours = Bounded(self._neighbours, 1 << 19)
        self._letters = {b: c for b, c in enumerate(byte_letters()) if chr(b) != c}
        self._read_text_rules(spec)

    @functools.cached_property
    def unfinished(self) -> set[str]:
        """What tokens begin with."""
        bare = ((t, t.removesuffix(self.word_end)) for t in self.vocabulary)
        return {t[:k] for t, b in bare for k in range(1, len(b) + (len(b) < len(t)))}

    def _read_text_rules(self, spec: dict) -> None:
        steps = spec.get("pre_tokenizer") or {}
        steps = steps.get("pretokenizers", [steps])
        splits = [s["pattern"]["Regex"] for s in steps if s.get("type") == "Split"]
        if any(s.get("add_prefix_space") for s in steps) or {s.get("type") for s in steps} - {"Split", "ByteLevel"} or len(splits) > 1:
            raise ValueError("unsupported pre-tokenizer")
        self.pieces = regex.compile(splits[0] if splits else BYTE_LEVEL_SPLIT).findall
        self.drops_space = not self.pieces(" \n\t")
        rules = spec.get("normalizer") or {}
        self.normalizers: list[Callable[[str], str]] = []
        for rule in rules.get("normalizers", [rules] if rules else []):
            if rule["type"] == "NFC":
                self.normalizers.append(functools.partial(unicodedata.normalize, "NFC"))
            elif rule["type"] == "Lowercase":  # letter by letter, so a last sigma is like any other
                self.normalizers.append(lambda text: text.replace("Σ", "σ").lower())
            elif rule["type"] == "Replace":
                pattern, content = rule["pattern"]["Regex"], rule["content"]
                if (pattern, content) == (r"\s+", " "):  # single spaces may stay as they are
                    pattern = r"\s{2,}|[^\S ]"
                self.normalizers.append(functools.partial(regex.compile(pattern).sub, content))
            else:
                raise ValueError(f"unsupported normalizer {rule['type']}")
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None

    def stretches(self, text: str) -> Iterator[tuple[list[str], int | None]]:
        """Stretches of ordinary text, cut into chunks, each with the id of the special token after it.

        Chunks end where white space follows a word; no piece crosses such a place.
        """
        at = 0
        found = self.specials.finditer(text) if self.specials and any(s in text for s in self.special) else ()
        for match in found:
            yield self._chunks(text[at : match.start()]), self.special[match[0]]
            at = match.end()
        yield self._chunks(text[at:] if at else text), None

    def _chunks(self, text: str) -> list[str]:
        # str.split() also takes four control characters for white space.
        if self.drops_space and not any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return text.split()
        return CHUNK.findall(text)

    def pieces_of(self, chunk: str) -> list[str]:
        for step in self.normalizers:
            chunk = step(chunk)
        return self.pieces(chunk)

    def spelled(self, piece: str) -> list[str]:
        """A piece as its bytes' printable letters, the last with the word's end."""
        if not (piece.isascii() and piece.isprintable() and " " not in piece):
            piece = piece.encode().decode("latin-1").translate(self._letters)
        return [*piece[:-1], piece[-1] + self.word_end]

    def letters_of(self, chunk: str) -> Iterator[list[str]]:
        """The letters of each of the chunk's pieces."""
        return map(self.spelled, self.pieces_of(chunk))

    def _edge(self, side: int, token: int) -> list[tuple[int, int]]:
        """What stands at one end of ``token`` while it is built, with the merge that ends it."""
        found, ends = [(token, NEVER)], NEVER
        while token in self.parts:
            *pair, ends = self.parts[token]
            token = pair[side]
            found.append((token, ends))
        return found

    def _neighbours(self, pair: tuple[int, int]) -> bool:
        left, right = pair
        for a, a_ends in self.edges[1][left]:
            for b, b_ends in self.edges[0][right]:
                # Equal merges happen from left to right: one inside the left token is earlier, one in the right later.
                if (rank := self.rank.get((a, b), NEVER)) < a_ends and rank <= b_ends and rank < NEVER:
                    return False
        return True


class Encoder:
    """Text to token ids, four bytes each, in little-endian order."""

    def __init__(self, merges: MergeList, remembered: int = 500_000):
        self.merges = merges
        # A word is a chunk of its own and a piece of others, with a comma after it, say.
        self.known = Bounded(self._encode_chunk, remembered)
        self.known_pieces = Bounded(self._encode_piece, remembered // 2)

    def encode(self, text: str) -> bytes:
        out = []
        for chunks, special in self.merges.stretches(text):
            out.extend(map(self.known.__getitem__, chunks))
            if special is not None:
                out.append(special.to_bytes(4, "little"))
        return b"".join(out)

    def _encode_chunk(self, chunk: str) -> bytes:
        return b"".join(map(self.known_pieces.__getitem__, self.merges.pieces_of(chunk)))

    def _encode_piece(self, piece: str) -> bytes:
        ids = array("I")
        for tokens in self.stream(self.merges.spelled(piece)):
            ids.extend(tokens)
        return ids.tobytes()

    def stream(self, letters: list[str]) -> Iterator[list[int]]:
        """The tokens of one piece, handed out once no later letter can change them.

        Each boundary where a token may still be incomplete is kept with how
        that token may go on and its node: the last token and the node before that.
        """
        start, neighbours = self.merges.spellings, self.merges.neighbours
        origin = (None, None, 0)
        begun, wait = [(start, origin)], self.merges.longest
        for end, letter in enumerate(letters, 1):
            going, ended = [], None
            for spellings, node in begun:
                if letter in spellings:
                    token, further = spellings[letter]
                    if ended is None and token is not None and (node[0] is None or neighbours[node[0], token]):
                        ended = (token, node, end)
                    if further:
                        going.append((further, node))
            going.append((start, ended))
            begun = going
            if end % wait == 0:
                shared = _shared([node for _, node in begun])
                yield _path(shared, origin)
                # Later paths are followed back to this node only.
                origin = shared
        yield _path(begun[-1][1], origin)


def _shared(nodes: list[tuple]) -> tuple:
    """The last node that the paths to all ``nodes`` go through."""
    left = {n[2]: n for n in nodes}
    while len(left) > 1:
        _, before, _ = left.pop(max(left))
        left[before[2]] = before
    return next(iter(left.values()))


def _path(node: tuple, origin: tuple) -> list[int]:
    tokens = []
    while node is not origin:
        tokens.append(node[0])
        node = node[1]
    return tokens[::-1]


class Decoder:
    """Token ids to text, a token at a time.

    The state is whether a token came before and the bytes of a character not
    yet complete. With ``spaced``, tokens appear as the file names them, with a
    space between them, which is how a file without a decoder of its own
    decodes. Otherwise they become the bytes they stand for, a word's end a
    space, and bytes that make no character U+FFFD.
    """

    def __init__(self, merges: MergeList, spaced: bool = True):
        byte_of = {c: b for b, c in enumerate(byte_letters())}
        self.between = b" " if spaced else b""
        self.output: dict[int, bytes] = {}
        for i, name in merges.names.items():
            if spaced or i in merges.special.values():
                self.output[i] = name.encode()
            else:
                ended = bool(merges.word_end) and name.endswith(merges.word_end)
                self.output[i] = bytes(byte_of[c] for c in name.removesuffix(merges.word_end)) + b" " * ended

    def decode(self, ids: bytes, step: int = 1 << 16) -> str:
        state, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        numbers = memoryview(ids).cast("I")
        for at in range(0, len(numbers), step):
            if at:
                out.append(state.decode(self.between))
            out.append(state.decode(self.between.join(map(self.output.__getitem__, numbers[at : at + step]))))
        return "".join(out) + state.decode(b"", final=True)


@functools.lru_cache(maxsize=2)
def merge_list(definition: str) -> MergeList:
    return MergeList(definition)


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    return Encoder(merge_list(definition))


@functools.lru_cache(maxsize=2)
def decoder(definition: str, spaced: bool) -> Decoder:
    return Decoder(merge_list(definition), spaced)


def in_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``FEW`` values at a time: Spark's batches have thousands, whose results together take much memory."""
    for batch in batches:
        for at in range(0, len(batch), FEW):
            yield batch.slice(at, FEW)


def encode(docs: DataFrame, definition: str, text: str = "text", out: str = "ids") -> DataFrame:
    """``docs`` with ``out``, the ids of each text as little-endian unsigned 32-bit integers.

    ``definition`` is the JSON text of a tokenizer file; no begin or end
    tokens are added. A null text is empty. A column named ``out`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("binary")
    def to_ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(definition)
        for batch in in_parts(texts):
            yield pa.array((own.encode(t.as_py() or "") for t in batch), pa.binary())

    return docs.withColumn(out, to_ids(F.col(text)))


def decode(docs: DataFrame, definition: str, ids: str = "ids", out: str = "decoded", spaced: bool = True) -> DataFrame:
    """``docs`` with ``out``, the text of the packed ids in ``ids``; null ids are none. See :class:`Decoder`."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def to_text(packed: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = decoder(definition, spaced)
        for batch in in_parts(packed):
            yield pa.array((own.decode(p.as_py() or b"") for p in batch), pa.string())

    return docs.withColumn(out, to_text(F.col(ids)))


def encode_and_decode(
    docs: DataFrame, definition: str, text: str = "text", ids: str = "ids", out: str = "decoded", spaced: bool = True
) -> DataFrame:
    """``docs`` with the columns of :func:`encode` and :func:`decode`.

    Both run in one function, so a task holds the merge list once.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("struct<ids binary, decoded string>")
    def both_ways(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoded, back = encoder(definition), decoder(definition, spaced)
        for batch in in_parts(texts):
            packed = [encoded.encode(t.as_py() or "") for t in batch]
            decoded = pa.array((back.decode(p) for p in packed), pa.string())
            yield pa.StructArray.from_arrays([pa.array(packed, pa.binary()), decoded], ["ids", "decoded"])

    both = spare_name(docs, "both")
    made = docs.withColumn(both, both_ways(F.col(text)))
    return made.withColumns({ids: F.col(both)["ids"], out: F.col(both)["decoded"]}).drop(both)
