"""Byte-level BPE encoding and decoding with a published vocabulary.

A piece of text is encoded without running its merges: at each position the
longest token that an Aho-Corasick automaton finds is tried first, and a token is
kept only if it can stand after the token before it. If none can, the encoder
goes back one token and marks the position as a dead end, so each position is left
at most once. Decoding copies the tokens' bytes out of one table by their offsets.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from meterflow.llm.frames import with_text_results

#: Unicode white space, as the vocabulary's split pattern understands it.
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Pieces that merges never cross, for given letters, digits and white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
         r"|[{space}]+(?![^{space}])|[{space}]+")
PIECES = regex.compile(SPLIT.format(letter=r"\p{L}", digit=r"\p{N}", space=SPACE))
#: The same for ASCII text, which the faster standard module can split.
ASCII_PIECES = re.compile(SPLIT.format(letter="A-Za-z", digit="0-9", space=r"\t-\r\x20"))
#: A space between two other characters always starts a piece.
CUT = regex.compile(rf"(?<=[^{SPACE}]) (?=[^{SPACE}])")
#: Characters split at a time.
CHUNK = 1 << 20
#: Pieces and token pairs remembered by a task, and the longest remembered piece.
REMEMBERED = 150_000
REMEMBERED_LENGTH = 64
NEVER = 1 << 40


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files.

    Printable bytes of Latin-1 stand for themselves, the others follow from U+0100.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_texts(spec: dict) -> dict[int, bytes]:
    """The bytes of each token, special tokens included."""
    latin = str.maketrans({x: chr(b) for x, b in byte_letters().items()})
    texts = {i: t.translate(latin).encode("latin-1") for t, i in spec["model"]["vocab"].items()}
    return texts | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}


class Decoder:
    """The bytes of all tokens in one table, found by their offsets."""

    def __init__(self, spec: dict):
        texts = token_texts(spec)
        parts = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.offsets = np.cumsum([0, *map(len, parts)])
        self.bytes = np.frombuffer(b"".join(parts), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the tokens, one after the other."""
        ids = np.asarray(ids, np.int64)
        sizes = self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.offsets[ids] - (ends - sizes), sizes)
        return self.bytes[at].tobytes()


class Compatible(dict):
    """The pair table: whether two tokens can stand side by side, filled as pairs occur."""

    def __init__(self, ranks: dict[tuple[int, int], int], made: dict[int, tuple[int, int, int]]):
        self.ranks, self.made = ranks, made

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        self[pair] = kept = self._apart(*pair)
        return kept

    def _apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens from scratch keeps them apart.

        Walks back through the merges that made the two tokens. At each stage the
        piece that touches the border from the left and the one from the right must
        not merge before one of them becomes part of something larger. Of merges
        with equal rank the leftmost comes first.
        """
        left_grows = right_grows = NEVER
        while True:
            rank = self.ranks.get((left, right), NEVER)
            if rank < left_grows and rank <= right_grows and rank != NEVER:
                return False
            left_made, right_made = self.made.get(left, (-1, 0, 0)), self.made.get(right, (-1, 0, 0))
            if left_made[0] < 0 and right_made[0] < 0:
                return True
            if right_made[0] >= left_made[0]:
                right_grows, right = right_made[0], right_made[1]
            else:
                left_grows, left = left_made[0], left_made[2]


class Vocabulary(dict):
    """The token ids of each piece as packed 32-bit integers, worked out when first asked for."""

    def __init__(self, spec: dict):
        model, texts = spec["model"], token_texts(spec)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        numbers = model["vocab"]
        ids = {texts[i]: i for i in numbers.values()}
        #: Rank of each merge, and the rank and halves by which each token arises.
        self.ranks: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = map(numbers.__getitem__, merge if isinstance(merge, list) else merge.split(" "))
            self.ranks[left, right] = rank
            self.made.setdefault(ids[texts[left] + texts[right]], (rank, left, right))
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.tokens = ahocorasick.Automaton()
        for text, i in ids.items():
            if len(text) == 1 or i in self.made:
                self.tokens.add_word(text.decode("latin-1"), i)
        self.tokens.make_automaton()
        self.compatible = Compatible(self.ranks, self.made)
        size = max(texts) + 1
        #: Length of each token, and the next shorter token that it starts with (-1: none).
        self.sizes = [len(texts.get(i, b"")) for i in range(size)]
        self.shorter = [-1] * size
        for text, i in ids.items():
            for end in range(len(text) - 1, 0, -1):
                if (j := ids.get(text[:end])) is not None and (end == 1 or j in self.made):
                    self.shorter[i] = j
                    break

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        latin = piece.decode("latin-1")
        found = [token for _, token in self.tokens.iter_long(latin)]
        for good, pair in enumerate(pairwise(found), 1):
            if not self.compatible[pair]:
                break
        else:
            return found
        n = len(piece)
        longest = [0] * n
        for end, token in self.tokens.iter(latin):  # longer tokens come last
            longest[end + 1 - self.sizes[token]] = token
        token, found, dead = found[good], found[:good], bytearray(n + 1)
        at = sum(map(self.sizes.__getitem__, found))
        while at < n:
            end = at + self.sizes[token]
            if not dead[end] and (not found or self.compatible[found[-1], token]):
                found.append(token)
                at = end
                token = longest[at] if at < n else -1
                continue
            while (token := self.shorter[token]) < 0:
                dead[at] = 1
                token = found.pop()
                at -= self.sizes[token]
        return found

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.merge(piece.encode())).tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, as unsigned 32-bit integers."""
        found = []
        for k, part in enumerate(self.special.split(text) if self.special else [text]):
            if k % 2:
                found.append(array("I", [self.added[part]]).tobytes())
            else:
                found.extend(b"".join(map(self.__getitem__, (ASCII_PIECES if chunk.isascii() else PIECES).findall(chunk))) for chunk in _chunks(part))
        return np.frombuffer(b"".join(found), np.uint32)


def _chunks(text: str) -> Iterator[str]:
    """Parts of a very long text that can be split into pieces on their own."""
    start = 0
    while len(text) - start > CHUNK and (cut := CUT.search(text, start + CHUNK)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def _vocabulary(df: DataFrame, path: str) -> Callable[[], dict]:
    """Send the vocabulary file, whose size is fixed, to the tasks that ask for it."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True} or spec["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    slim = {"model": {k: spec["model"][k] for k in ("vocab", "merges")}, "added_tokens": [{k: t[k] for k in ("id", "content")} for t in spec["added_tokens"]]}
    sent = df.sparkSession.sparkContext.broadcast(json.dumps(slim))
    return lambda: json.loads(sent.value)


def _id_lists(ids: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32)), pa.array(flat))


def encode(docs: DataFrame, vocabulary_path: str, text_col: str = "text", packed: bool = False, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``token_ids``, an array of the token ids of the whole text.

    With ``packed`` the ids are bytes instead, four for each, lowest byte first.
    Without ``keep_text`` the texts themselves are left out.

    Null and empty texts have no tokens. The text of a special token in a document
    becomes that token. A column ``token_ids`` of ``docs`` is replaced.
    """
    load = _vocabulary(docs, vocabulary_path)

    def start():
        vocabulary = Vocabulary(load())

        def run(texts: list[bytes | None]) -> list[pa.Array]:
            ids = [vocabulary.encode((x or b"").decode("utf-8", "replace")) for x in texts]
            return [pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()) if packed else _id_lists(ids)]
        return run

    return with_text_results(docs, text_col, [T.StructField("token_ids", T.BinaryType() if packed else T.ArrayType(T.IntegerType()))], start, keep_text)


def encode_checked(docs: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` without its texts, but with ``token_ids`` and ``round_trip``.

    ``round_trip`` tells whether the token ids decode to the text again. Encoding,
    decoding and comparing take one pass, so texts are sent to Python once and never
    back. Null counts as an empty text. Columns of ``docs`` with the names of the
    results are replaced.
    """
    load = _vocabulary(docs, vocabulary_path)

    def start():
        spec = load()
        vocabulary, decoder = Vocabulary(spec), Decoder(spec)
        del spec

        def run(texts: list[bytes | None]) -> list:
            ids = [vocabulary.encode((x or b"").decode("utf-8", "replace")) for x in texts]
            return [_id_lists(ids), [decoder.decode(i) == (x or b"") for i, x in zip(ids, texts)]]
        return run

    fields = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("round_trip", T.BooleanType())]
    return with_text_results(docs, text_col, fields, start, keep_text=False)


def decode(encoded: DataFrame, vocabulary_path: str, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded_text``, the text of its token ids.

    Takes arrays and packed ids. Bytes that are not valid UTF-8 become U+FFFD. Null
    gives an empty text.
    A column ``decoded_text`` of ``encoded`` is replaced.
    """
    load = _vocabulary(encoded, vocabulary_path)
    kept = encoded.drop("decoded_text")
    at, names = kept.columns.index(ids_col), [*kept.columns, "decoded_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(load())
        for batch in batches:
            ids = batch.column(at)
            if pa.types.is_binary(ids.type):
                ids = (np.frombuffer(x or b"", "<u4") for x in ids.to_pylist())
            else:
                ids = (x.values.to_numpy(zero_copy_only=False) if x.is_valid else [] for x in ids)
            texts = [decoder.decode(x).decode("utf-8", "replace") for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=names)

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("decoded_text", T.StringType())]))
