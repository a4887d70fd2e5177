"""Token counts by word lengths against the library's counts of whole texts.  All texts are made up."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from feedlens.llm import token_counts
from feedlens.llm.token_counts import frequent_words, read_definition, token_counter

PARTS = ["ab", "Word", "'s", "'S", " ", "\n\t", "\x1c", "\x85", "\xa0", "　", "é", "́", "ẖ", "İ", "Σ", "中", "😀", "12",
         "...", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "​", "\x00", "\x0b", "ﬁ", "가"]


@pytest.fixture(scope="module")
def definition(spark):
    return read_definition(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def texts():
    draw = random.Random(3)
    odd = ["".join(draw.choices(PARTS, k=draw.randrange(1, 30))) for _ in range(400)]
    return [*odd, *["the river and the Stone, the river."] * 50, None, "", " \n ", "x" * 200_000, "many words " * 20_000]


def test_counts_equal_the_library(spark, definition):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_str(definition)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts())], "doc_id long, text string, n int")
    words = frequent_words(docs.select("text"))
    assert b"river" in words and len(words) <= 1 / token_counts.SHARE
    for given in (words, None):
        count = token_counter(spark, definition, given)
        got = {r.doc_id: r.c for r in docs.select("doc_id", count(F.col("text")).alias("c")).collect()}
        assert got == {i: len(whole.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts())}
    assert frequent_words(docs.where("false").select("text")) == []


def test_forgetting_words_keeps_the_counts(definition, monkeypatch):
    monkeypatch.setattr(token_counts, "MEMO", 3)
    counts = token_counts.Counts(definition, b"the river", bytes([1, 1]))
    first = [counts.tokens(f"the river number {i} Stone,".encode()) for i in range(50)]
    assert first == [counts.tokens(f"the river number {i} Stone,".encode()) for i in range(50)]
    assert len(counts.known) <= 2 + 3 + 3
