"""Lemmas of words that no dictionary has, guessed from their endings.

Every known pair of a form and its lemma teaches how an ending can change: for
each start that both share, the rest of the form becomes the rest of the lemma.
A word takes the change of its longest ending that two or more pairs agree on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.text import sized_broadcast


def known_pairs(lemma_forms: DataFrame) -> DataFrame:
    """``form, lemma`` of the dictionary, and every lemma that is no form as its own."""
    forms = lemma_forms.select("form", "lemma")
    lemmas = forms.select("lemma").distinct().join(forms.select(F.col("form").alias("lemma")), "lemma", "left_anti")
    return forms.unionByName(lemmas.select(F.col("lemma").alias("form"), "lemma"))


def _tail(name: str, start):
    """What is left of a string after its first ``start`` characters."""
    return F.substring(name, start + 1, F.length(name))


def _changes(pairs: DataFrame) -> DataFrame:
    """``form, ending, becomes`` for every start shared by a form and its lemma."""
    starts = F.filter(F.sequence(F.lit(0), F.length("form") - 1),
                      lambda i: F.col("lemma").startswith(F.substring("form", F.lit(1), i)))
    return (pairs.where("form <> ''").select("form", "lemma", F.explode(starts).alias("start"))
            .select("form", _tail("form", F.col("start")).alias("ending"), _tail("lemma", F.col("start")).alias("becomes")))


def guess_lemmas(words: DataFrame, lemma_forms: DataFrame) -> DataFrame:
    """Add ``known`` and ``guess`` to words with the distinct column ``term``.

    A word's own pair is left out of what its guess is learnt from, so that guesses
    of known words show how good the others are.  Of several changes of one ending the
    most frequent counts, then the first in code-point order; a word without one stays.
    """
    pairs = known_pairs(lemma_forms)
    changes = _changes(pairs)
    rules = (changes.groupBy("ending", "becomes").agg(F.count(F.lit(1)).alias("taught")).where("taught > 1"))
    longest = rules.agg(F.max(F.length("ending"))).first()[0] or 0
    lengths = F.sequence(F.lit(1), F.least(F.length("term") - 1, F.lit(longest)))
    endings = (words.where((F.length("term") > 1) & F.lit(longest > 0)).select("term", F.explode(lengths).alias("size"))
               .select("term", "size", F.expr("right(term, size)").alias("ending")))
    own = changes.select(F.col("form").alias("term"), "ending", "becomes", F.lit(1).alias("own"))
    fitting = (endings.join(sized_broadcast(rules), "ending").join(sized_broadcast(own), ["term", "ending", "becomes"], "left")
               .withColumn("taught", F.col("taught") - F.coalesce("own", F.lit(0))).where("taught > 1"))
    best = fitting.groupBy("term").agg(F.min(F.struct(-F.col("size"), -F.col("taught"), "becomes", "size")).alias("b"))
    guess = F.concat(F.expr("left(term, length(term) - b.size)"), F.col("b.becomes"))
    return (words.join(best, "term", "left").join(sized_broadcast(pairs.select(F.col("form").alias("term"), F.col("lemma").alias("known"))), "term", "left")
            .withColumn("guess", F.coalesce(guess, "term")).drop("b"))
