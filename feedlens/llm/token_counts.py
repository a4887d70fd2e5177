"""Token counts of whole texts, by looking up the lengths of their words.

For a tokenizer that drops white space, no token reaches over it, so a text has
as many tokens as its words have.  The lengths of the most frequent words are
found once and sent to all workers as a small table; a worker asks the library
only for words that neither this table nor its own memory holds.  Texts are
counted where they are read: no word is shuffled.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlens.session import materialize

SHARE = 1 / 50_000  # of all words that a frequent word makes up, so there are at most 50,000 of them
CHUNK, TWICE = 1 << 18, 2
MEMO, LONG_WORD = 400_000, 48


def read_definition(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer's JSON file."""
    return spark.read.text(path, wholetext=True).first()[0]


class Counts:
    """Counts tokens; remembers the lengths of words, up to ``MEMO`` beside the shared ones."""

    def __init__(self, definition: str, words: bytes, lengths: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.frequent = dict(zip(words.split(), lengths, strict=True))
        self.known = dict(self.frequent)

    def lengths(self, words: list[bytes]) -> list[int]:
        """What the library gives for each word."""
        texts = [w.decode("utf-8", "replace") for w in words]
        return [len(x) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def tokens(self, text: bytes) -> int:
        """The number of tokens of a text; ``bytes.split`` parts it at ASCII white space only."""
        words = text.split()
        found = list(map(self.known.get, words))
        if None not in found:
            return sum(found)
        missing = Counter(w for w, n in zip(words, found, strict=True) if n is None)
        lengths = self.lengths(list(missing))
        if len(self.known) > len(self.frequent) + MEMO:
            self.known = dict(self.frequent)
        self.known.update((w, n) for w, n in zip(missing, lengths, strict=True) if len(w) <= LONG_WORD)
        return sum(n for n in found if n is not None) + sum(map(int.__mul__, missing.values(), lengths))


_own: dict[str, Counts] = {}


def _counts(name: str, definition: str, words: bytes, lengths: bytes) -> Counts:
    """This worker's counter, kept from task to task."""
    if name not in _own:
        _own.clear()
        _own[name] = Counts(definition, words, lengths)
    return _own[name]


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that make up ``SHARE`` of a partition, and a null word with the number of all its words."""
    total, often, held = 0, Counter(), []

    def count() -> None:
        often.update({w: n for w, n in Counter(held).items() if n >= TWICE and len(w) <= LONG_WORD})
        held.clear()
    for batch in batches:
        for text in batch.column(0):
            words = (text.as_py() or b"").split()
            total += len(words)
            held.extend(words)
            if len(held) >= CHUNK:
                count()
    count()
    chosen = [(w, n) for w, n in often.items() if n >= SHARE * total]
    yield pa.RecordBatch.from_arrays([pa.array([None, *(w for w, _ in chosen)], pa.binary()),
                                      pa.array([total, *(n for _, n in chosen)], pa.int64())], ["word", "n"])


def frequent_words(texts: DataFrame) -> list[bytes]:
    """The words that make up at least ``SHARE`` of all words of a table's one text column.

    Every text is read.  Partitions pass on only words frequent among their own,
    so a word spread thinly can be missed; it is then counted like a rare one.
    """
    words = texts.select(F.col(texts.columns[0]).cast("binary")).mapInArrow(_candidates, "word binary, n long")
    words = materialize(words.groupBy("word").agg(F.sum("n").alias("n")), "frequent-words")
    total = words.where("word is null").agg(F.sum("n")).first()[0] or 0
    return sorted(bytes(r.word) for r in words.where(F.col("word").isNotNull() & (F.col("n") >= SHARE * total)).collect())


def token_counter(spark: SparkSession, definition: str, words: list[bytes] | None = None) -> Callable[[Column], Column]:
    """A function of a text column that gives its number of tokens, a long.

    ``definition`` is the JSON text of a tokenizer that drops white space.  Special
    strings in a text count as the library counts them by default; no tokens are
    added, and nothing is cut or padded.  Null, empty and blank texts have 0.
    ``words`` are those to send to all workers with their lengths.
    """
    own = Counts(definition, b"", b"")
    table = [(w, n) for w, n in zip(words or [], own.lengths(words or []), strict=True) if n < 256]
    shared = spark.sparkContext.broadcast((definition, b" ".join(w for w, _ in table), bytes(n for _, n in table)))
    name = f"{hash(shared.value)}"

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = _counts(name, *shared.value)
        for texts in batches:
            yield pa.array([counts.tokens(x.as_py() or b"") for x in texts], pa.int64())

    count = F.arrow_udf(run, "long")
    return lambda text: count(text.cast("binary"))
