"""Text normalisation as token tables.

A document is any row with a key column and a text column.  Normalisation is
expressed on a token table ``(key, pos, term)`` so that every step is a
column expression or a join:

1. tokens: maximal runs of Unicode letters and digits (``posexplode``);
2. lower case, then a left join with the ``(form, lemma)`` dictionary;
3. keep terms of at least three code points made only of letters;
4. drop stop words (anti join).

Both dictionaries are small dimension tables; they are broadcast only after
their size in bytes has been checked against a bound, and joined by a shuffle
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import (LETTERS_ONLY, file_name, is_hidden_name, parent_name,
                                        tokens)

# Unicode White_Space characters, used to split stop-word lines.
WHITE_SPACE = r"\t\n\x0B\f\r\x85\p{Z}"
# Dimension tables up to this many bytes, as text, are broadcast to the join.
BROADCAST_BYTES = 64 << 20


def sized_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only when the table is proven small enough; each value counts 8 bytes besides its text."""
    sizes = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) + 8 for c in df.columns]
    size = df.agg(F.sum(sum(sizes, F.lit(0).cast("long")))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def visible_files(files: DataFrame) -> DataFrame:
    """Files whose name does not start with ``_`` or ``.`` (markers, checksums)."""
    return files.filter(~is_hidden_name(file_name(F.col("path"))))


def corpus_documents(files: DataFrame) -> DataFrame:
    """Readable documents: visible files with non-empty text."""
    return visible_files(files).filter(F.col("text") != "")


def with_label(files: DataFrame) -> DataFrame:
    """Add ``label`` (parent folder) and ``doc_id`` (file name) from the path."""
    return files.withColumn("label", parent_name(F.col("path"))) \
                .withColumn("doc_id", file_name(F.col("path")))


def stop_set(stop_words: DataFrame) -> DataFrame:
    """Distinct lower-cased pieces of the stop-word lines, split on white space."""
    pieces = F.regexp_extract_all(F.lower("word"), F.lit(f"[^{WHITE_SPACE}]+"), 0)
    return stop_words.select(F.explode(pieces).alias("word")).filter("word != ''").distinct()


def token_table(docs: DataFrame, key: str = "path", text: str = "text") -> DataFrame:
    """One row per token: ``key, pos, token`` with 0-based positions."""
    return docs.select(key, F.posexplode(tokens(F.col(text))).alias("pos", "token"))


def lemmatize(token_rows: DataFrame, lemma_forms: DataFrame) -> DataFrame:
    """Lower-case each token and replace it by its lemma where one is known."""
    lexicon = sized_broadcast(lemma_forms.select(F.col("form").alias("term"), "lemma"))
    lowered = token_rows.withColumn("term", F.lower("token")).drop("token")
    return (lowered.join(lexicon, "term", "left")
            .withColumn("term", F.coalesce("lemma", "term")).drop("lemma"))


def keep_words(terms: DataFrame, min_len: int = 3) -> DataFrame:
    """Terms of at least ``min_len`` code points made only of letters."""
    return terms.filter((F.length("term") >= min_len) & F.col("term").rlike(LETTERS_ONLY))


def drop_stop_words(terms: DataFrame, stops: DataFrame) -> DataFrame:
    """Remove terms found in the stop set (``stops`` has a ``word`` column)."""
    return terms.join(sized_broadcast(stops.withColumnRenamed("word", "term")), "term", "left_anti")


def normalized_terms(docs: DataFrame, stop_words: DataFrame, lemma_forms: DataFrame,
                     key: str = "path", text: str = "text") -> DataFrame:
    """Normalised token table ``key, pos, term`` (terms that survive)."""
    terms = keep_words(lemmatize(token_table(docs, key, text), lemma_forms))
    return drop_stop_words(terms, stop_set(stop_words))


def term_lists(docs: DataFrame, terms: DataFrame, key: str = "path") -> DataFrame:
    """Ordered term list per document; documents without terms get ``[]``.

    The documents' keys are unioned with the term rows and grouped once, so
    no join is needed to keep empty documents.
    """
    keyed = terms.select(key, F.struct("pos", "term").alias("t"))
    empty = docs.select(key, F.lit(None).cast(keyed.schema["t"].dataType).alias("t"))
    grouped = keyed.unionByName(empty).groupBy(key).agg(F.array_sort(F.collect_list("t")).alias("ts"))
    return grouped.select(key, F.transform("ts", lambda x: x["term"]).alias("terms"))
