"""Noun lemmatisation against a supplied lexicon and exception list.

A token's candidates are itself, then its exception lemmas if it has any
(in ascending text order), otherwise one application of each suffix rule.
Its lemma is the shortest candidate found in the lexicon, ties to the
earliest candidate; if none is found, the token itself.

Only words that a rule or an exception leads to the lexicon have another lemma.
These forms follow from the lexicon alone, whatever the titles, so they are one
small table that every task gets, and titles are lemmatised where they are,
without a shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import space_tokens

# English noun suffix rules, applied once to the word end, in this order.
SUFFIX_RULES = [
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
]


def _rule_candidates(token):
    out = []
    for i, (suffix, repl) in enumerate(SUFFIX_RULES, start=1):
        stem = F.substring(token, F.lit(1), F.length(token) - len(suffix))
        out.append(
            F.struct(
                F.lit(i).alias("ord"),
                F.when(token.endswith(F.lit(suffix)), F.concat(stem, F.lit(repl))).alias("cand"),
            )
        )
    return F.filter(F.array(*out), lambda c: c["cand"].isNotNull())


def lemma_table(tokens: DataFrame, lexicon: DataFrame, exceptions: DataFrame) -> DataFrame:
    """``token`` and ``lemma`` of the distinct ``token`` values whose lemma is
    another word."""
    exc = exceptions.groupBy(F.col("form").alias("token")).agg(F.array_sort(F.collect_set("lemma")).alias("_exc"))
    with_exc = tokens.select("token").distinct().join(exc, "token", "left")
    t = F.col("token")
    exc_cands = F.transform("_exc", lambda lemma, i: F.struct((i + 1).alias("ord"), lemma.alias("cand")))
    others = F.when(F.col("_exc").isNotNull(), exc_cands).otherwise(_rule_candidates(t))
    itself = F.array(F.struct(F.lit(0).alias("ord"), t.alias("cand")))
    cands = with_exc.select("token", F.inline(F.concat(itself, others)))
    found = cands.join(lexicon.select(F.col("lemma").alias("cand")).distinct(), "cand")
    best = found.groupBy("token").agg(F.min_by("cand", F.struct(F.length("cand"), "ord")).alias("lemma"))
    return best.filter("lemma <> token")


def inflected_forms(lexicon: DataFrame, exceptions: DataFrame) -> DataFrame:
    """``token`` and ``lemma`` of every possible token whose lemma is another
    word: at most one per suffix rule and word of the lexicon, and the exceptions."""
    word = F.col("lemma")
    forms = [
        F.when(word.endswith(F.lit(repl)), F.concat(F.substring(word, F.lit(1), F.length(word) - len(repl)), F.lit(suffix)))
        for suffix, repl in SUFFIX_RULES
    ]
    tokens = lexicon.select(F.explode(F.array_compact(F.array(*forms))).alias("token"))
    return lemma_table(tokens.unionByName(exceptions.select(F.col("form").alias("token"))), lexicon, exceptions)


def lemmatize_arrays(
    df: DataFrame, tokens_col: str, lexicon: DataFrame, exceptions: DataFrame, out_col: str = "lemmas"
) -> DataFrame:
    """Add ``out_col``: ``tokens_col`` with each token replaced by its lemma,
    same length and order.  Null arrays stay null, empty ones empty."""
    lemmas = {r["token"]: r["lemma"] for r in inflected_forms(lexicon, exceptions).collect()}

    @F.arrow_udf("array<string>")
    def lemmatize(lists: pa.Array) -> pa.Array:
        words = lists.values.dictionary_encode()
        found = pa.array([lemmas.get(w, w) for w in words.dictionary.to_pylist()], words.dictionary.type)
        return pa.ListArray.from_arrays(lists.offsets, found.take(words.indices))

    return df.withColumn(out_col, F.when(F.col(tokens_col).isNotNull(), lemmatize(F.col(tokens_col))))


def lemmatize_text(
    df: DataFrame, text_col: str, lexicon: DataFrame, exceptions: DataFrame, out_col: str = "lemmas"
) -> DataFrame:
    """Add ``out_col``: the lemmas of ``text_col`` split on single spaces (the
    empty text gives an empty list, null gives null)."""
    split = df.withColumn("_tokens", space_tokens(text_col))
    return lemmatize_arrays(split, "_tokens", lexicon, exceptions, out_col).drop("_tokens")
