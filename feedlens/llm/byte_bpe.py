"""Byte-level byte-pair encoding and decoding in linear time.

The merges of a vocabulary of ranks fix one encoding of every piece of text.  A
sequence of tokens is that encoding exactly if each pair of neighbours is
compatible: if merging the bytes of the two gives the two again.  So a piece is
encoded left to right with the longest token that fits its left neighbour,
stepping back where none does.  Bytes are mapped to the characters U+0000 to
U+00FF for the automaton that finds the tokens in a piece.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the vocabulary's ranks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO = 250_000
LONG_PIECE = 64


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The tokens of a rank file, in the order of their ranks (0, 1, ...)."""
    lines = [row[0].split() for row in spark.read.text(path).collect() if row[0].strip()]
    tokens = sorted((int(rank), base64.b64decode(token)) for token, rank in lines)
    if [rank for rank, _ in tokens] != list(range(len(tokens))):
        raise ValueError(f"{path} doesn't have the ranks 0 to {len(tokens) - 1}")
    return [token for _, token in tokens]


class Encoder:
    """Encodes texts by a vocabulary, remembering words and pairs it has seen."""

    def __init__(self, tokens: list[bytes], split: str = SPLIT):
        self.tokens = tokens
        self.split = regex.compile(split)
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.lengths = [len(t) for t in tokens]
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.found = ahocorasick.Automaton()
        for rank, token in enumerate(tokens):
            self.found.add_word(token.decode("latin-1"), rank)
        self.found.make_automaton()
        self.shorter: dict[int, int | None] = {}

    def forget(self) -> None:
        """Free the memory of words and pairs seen so far."""
        for seen in (self.words, self.older, self.pieces, self.pairs):
            seen.clear()

    def merged(self, data: bytes) -> list[int]:
        """The encoding by its definition: join the pair of lowest rank, again and again."""
        rank_of, none = self.ranks.get, len(self.tokens)
        parts = [data[i:i + 1] for i in range(len(data))]
        joined = [rank_of(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
        while joined and (best := min(joined)) < none:
            at = joined.index(best)
            parts[at:at + 2] = [self.tokens[best]]
            del joined[at]
            if at:
                joined[at - 1] = rank_of(parts[at - 1] + parts[at], none)
            if at < len(joined):
                joined[at] = rank_of(parts[at] + parts[at + 1], none)
        return [self.ranks[p] for p in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens can stand side by side; with -1 for the left, whether the token can be made."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= 4 * MEMO:
                self.pairs.clear()
            ids = [right] if left < 0 else [left, right]
            known = self.pairs[left, right] = self.merged(b"".join(self.tokens[i] for i in ids)) == ids
        return known

    def shorter_than(self, token: int) -> int | None:
        """The longest token that is a proper prefix of this one."""
        if token not in self.shorter:
            data = self.tokens[token]
            self.shorter[token] = next((self.ranks[data[:n]] for n in range(len(data) - 1, 0, -1)
                                        if data[:n] in self.ranks), None)
        return self.shorter[token]

    def encode_piece(self, data: bytes) -> list[int]:
        """The encoding of one piece of the split."""
        if data in self.ranks:
            return [self.ranks[data]]
        lengths, pairs = self.lengths, self.pairs
        size = len(data)
        longest = [0] * size
        for end, rank in self.found.iter(data.decode("latin-1")):
            longest[end + 1 - lengths[rank]] = rank  # ends ascend, so the last match from a start is its longest
        dead = bytearray(size + 1)
        ids: list[int] = []
        at, token, left = 0, longest[0], -1
        while at < size:
            while token is not None:
                end = at + lengths[token]
                if not dead[end]:
                    fits = pairs.get((left, token))
                    if self.compatible(left, token) if fits is None else fits:
                        break
                token = self.shorter_than(token)
            if token is None:  # nothing fits here: the left neighbour must be shorter
                dead[at] = 1
                token = ids.pop()
                at -= lengths[token]
                left = ids[-1] if ids else -1
                token = self.shorter_than(token)
            else:
                ids.append(token)
                at, left = end, token
                token = longest[at] if at < size else None
        return ids

    def encode_part(self, part: str) -> bytes:
        """The ids of a part of a text that the split pattern can be applied to by itself."""
        found = []
        for piece in self.split.findall(part):
            known = self.pieces.get(piece)
            if known is None:
                known = array("i", self.encode_piece(piece.encode())).tobytes()
                if len(piece) <= LONG_PIECE:
                    if len(self.pieces) >= MEMO:
                        self.pieces.clear()
                    self.pieces[piece] = known
            found.append(known)
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers.

        No piece of the split spans a place where a space stands between two
        other characters that aren't white space: it starts a piece there.  So a
        text is cut at its spaces, and words met before need no further work.
        """
        first, *words = text.split(" ")
        found = list(map(self.words.get, words))
        if None in found:
            new = {w: self.learn(w) for w, ids in zip(words, found, strict=True) if ids is None}
            if None in new.values():
                return self.encode_spaced(first, words)
            found = [new[w] if ids is None else ids for w, ids in zip(words, found, strict=True)]
        if first[-1:].isspace():
            return self.encode_spaced(first, words)
        return self.encode_part(first) + b"".join(found)

    def learn(self, word: str) -> bytes | None:
        """The ids of a word after a space, remembered; None if white space at its ends forbids that.

        When the memory is full, the words not seen since it was last full are forgotten.
        """
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        ids = self.words.get(word) or self.older.get(word) or self.encode_part(" " + word)
        if len(word) < LONG_PIECE:
            if len(self.words) >= MEMO:
                self.words, self.older = {}, self.words
            self.words[word] = ids
        return ids

    def encode_spaced(self, first: str, words: list[str]) -> bytes:
        """As encode, for texts with white space beside some of the spaces."""
        found, part = [], first
        for word in words:
            if not word or word[0].isspace() or not part or part[-1].isspace():
                part += " " + word
                continue
            found.append((self.learn(part[1:]) if part[0] == " " else None) or self.encode_part(part))
            part = " " + word
        return b"".join(found) + self.encode_part(part)


_encoders: dict[int, Encoder] = {}


def _worker_encoder(shared: Broadcast[list[bytes]], split: str) -> Encoder:
    """This worker process's encoder, built by its first task and kept for the next ones.

    Tasks import this function, so they see one dictionary; what a task's own function refers to is copied for every task.
    """
    name = hash((len(shared.value), shared.value[-1], split))
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = Encoder(shared.value, split)
    return _encoders[name]


def _lists(raw: list[bytes], kind: pa.DataType, width: int) -> pa.Array:
    offsets = np.cumsum([0, *[len(x) // width for x in raw]], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(raw), np.int32), kind))


def encoder(spark: SparkSession, tokens: list[bytes], split: str = SPLIT) -> Callable[[Column], Column]:
    """A function of a text column that gives its token ids, an array of int.

    Whole texts are encoded, without special tokens.  A null or empty text has no
    tokens.  The vocabulary is broadcast; it has a fixed size of a few MB.
    """
    shared = spark.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = _worker_encoder(shared, split)
        for texts in batches:
            yield _lists([own.encode(x.as_py() or "") for x in texts], pa.int32(), 4)
        own.forget()  # an idle worker keeps the vocabulary alone

    return F.arrow_udf(run, "array<int>")


def decoder(spark: SparkSession, tokens: list[bytes]) -> Callable[[Column], Column]:
    """A function of a column of token ids that gives the bytes they stand for; null gives none."""
    shared = spark.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for lists in batches:
            yield pa.array([b"".join([known[i] for i in x.values.to_numpy(zero_copy_only=False).tolist()]) if x.is_valid else b""
                            for x in lists], pa.binary())

    return F.arrow_udf(run, "binary")
