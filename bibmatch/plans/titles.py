"""Title preparation for text matching: cleaning, tokens and lemmas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import numbers, text
from ..operators import cleaning
from ..operators.lemmas import SUFFIX_RULES, lemmatize_text
from ..sources.tables import read_records, read_table
from . import sqltext as q


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw title and its cleaned form."""
    return read_records(spark, data_dir).select("pkey", "ptitle", text.clean_title("ptitle").alias("title_clean"))


CLEAN_TITLES_SQL = f"SELECT pkey, ptitle, {q.clean_title('ptitle')} AS title_clean FROM pubs"


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space tokens of each raw title, in order."""
    return read_records(spark, data_dir).select("pkey", text.whitespace_tokens("ptitle").alias("tokens"))


TOKENIZE_TEXT_SQL = "SELECT pkey, regexp_extract_all(ptitle, '[^ \\t\\n\\r\\f\\x0B]+') AS tokens FROM pubs"


def title_token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned title token: records holding it and all its occurrences.

    The sorted tokens of a title fall into stretches of equal ones, so each
    title gives one row per distinct token, however long it is."""
    tokens = read_records(spark, data_dir).select(F.array_sort(text.space_tokens(text.clean_title("ptitle"))).alias("t"))
    tokens = tokens.filter(F.size("t") > 0)
    begins = F.filter(F.sequence(F.lit(0), F.size("t") - 1), lambda i: (i == 0) | (F.get("t", i) != F.get("t", i - 1)))
    counted = tokens.select("t", begins.alias("at"))
    ends = lambda k: F.coalesce(F.get("at", k + 1), F.size("t"))
    per_title = counted.select(F.inline(F.transform("at", lambda i, k: F.struct(F.get("t", i).alias("token"), (ends(k) - i).alias("n")))))
    return per_title.groupBy("token").agg(F.count("*").alias("records"), F.sum("n").cast("bigint").alias("occurrences"))


TITLE_TOKEN_FREQUENCIES_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS r, unnest(string_split(c, ' ')) AS token
           FROM (SELECT {q.clean_title('ptitle')} AS c FROM pubs) WHERE c <> '')
SELECT token, count(DISTINCT r) AS records, count(*) AS occurrences FROM t GROUP BY token
"""


def _lexicon(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "lexicon"), read_table(spark, data_dir, "lemma_exceptions")


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned title tokens and their noun lemmas, same length and order."""
    lex, exc = _lexicon(spark, data_dir)
    df = read_records(spark, data_dir).select("pkey", text.clean_title("ptitle").alias("_clean"))
    df = lemmatize_text(df, "_clean", lex, exc)
    return df.select("pkey", text.space_tokens("_clean").alias("tokens"), "lemmas")


def _lemma_title(df: DataFrame, title_col: str, lex: DataFrame, exc: DataFrame) -> DataFrame:
    df = df.withColumn("_clean", text.clean_title(title_col))
    df = lemmatize_text(df, "_clean", lex, exc, "_lemmas")
    return df.withColumn("lemma_title", F.array_join("_lemmas", " ")).drop("_clean", "_lemmas")


def lemma_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw title as one cleaned, lemmatised text."""
    lex, exc = _lexicon(spark, data_dir)
    df = read_records(spark, data_dir).select("pkey", "ptitle")
    return _lemma_title(df, "ptitle", lex, exc).select("pkey", "ptitle", "lemma_title")


def title_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles after the exchange rule, cleaned and lemmatised, with the
    absolute numeric year."""
    lex, exc = _lexicon(spark, data_dir)
    df = read_records(spark, data_dir).transform(cleaning.repair_author_title)
    df = df.select("pkey", "ptitle", "pyear", text.clean_title("ptitle").alias("title_clean"))
    df = lemmatize_text(df, "title_clean", lex, exc, "_lemmas").withColumn("lemma_title", F.array_join("_lemmas", " "))
    return df.select("pkey", "ptitle", "title_clean", "lemma_title", numbers.positive_year("pyear").alias("pos_year"))


def _lemma_sql(source: str) -> str:
    """Rows of ``source`` (which has a cleaned title ``c``) with ``lemmas``."""
    rules = ", ".join(f"({i}, '{suf}', '{rep}')" for i, (suf, rep) in enumerate(SUFFIX_RULES, start=1))
    return f"""
WITH src AS ({source}),
titles AS (SELECT DISTINCT c FROM src WHERE c <> ''),
tok AS (SELECT c, pos, string_split(c, ' ')[pos] AS token
        FROM (SELECT c, unnest(generate_series(1, len(string_split(c, ' ')))) AS pos FROM titles)),
exc AS (SELECT form, lemma, row_number() OVER (PARTITION BY form ORDER BY lemma) AS ord
        FROM (SELECT DISTINCT form, lemma FROM lemma_exceptions)),
rules(ord, suf, rep) AS (VALUES {rules}),
cands AS (
  SELECT c, pos, 0 AS ord, token AS cand FROM tok
  UNION ALL SELECT t.c, t.pos, e.ord, e.lemma FROM tok t JOIN exc e ON e.form = t.token
  UNION ALL SELECT t.c, t.pos, r.ord, left(t.token, length(t.token) - length(r.suf)) || r.rep
            FROM tok t JOIN rules r ON ends_with(t.token, r.suf)
            WHERE t.token NOT IN (SELECT form FROM lemma_exceptions)),
checked AS (SELECT k.*, l.lemma IS NULL AS missing
            FROM cands k LEFT JOIN (SELECT DISTINCT lemma FROM lexicon) l ON l.lemma = k.cand),
best AS (SELECT c, pos, cand FROM (
           SELECT *, row_number() OVER (PARTITION BY c, pos ORDER BY missing,
                  CASE WHEN missing THEN 0 ELSE length(cand) END, ord, cand) AS rn FROM checked)
         WHERE rn = 1),
lem AS (SELECT c, list(cand ORDER BY pos) AS lemmas FROM best GROUP BY c)
SELECT s.*, CASE WHEN s.c IS NULL THEN NULL WHEN s.c = '' THEN []::VARCHAR[] ELSE l.lemmas END AS lemmas
FROM src s LEFT JOIN lem l ON l.c = s.c
"""


LEMMATIZE_TOKENS_SQL = f"""
SELECT pkey, CASE WHEN c IS NULL THEN NULL WHEN c = '' THEN []::VARCHAR[] ELSE string_split(c, ' ') END AS tokens, lemmas
FROM ({_lemma_sql(f"SELECT pkey, {q.clean_title('ptitle')} AS c FROM pubs")})
"""

LEMMA_TEXT_SQL = f"""
SELECT pkey, ptitle, array_to_string(lemmas, ' ') AS lemma_title
FROM ({_lemma_sql(f"SELECT pkey, ptitle, {q.clean_title('ptitle')} AS c FROM pubs")})
"""

TITLE_PREPARATION_SQL = f"""
SELECT pkey, ptitle, c AS title_clean, array_to_string(lemmas, ' ') AS lemma_title, pos_year
FROM ({_lemma_sql(f"SELECT pkey, ptitle, {q.clean_title('ptitle')} AS c, {q.positive_year('pyear')} AS pos_year "
                  f"FROM (SELECT pkey, pyear, CASE WHEN {q.swap_rule()} THEN pauthor ELSE ptitle END AS ptitle FROM pubs)")})
"""
