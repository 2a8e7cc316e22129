"""Record-level jobs over a data folder: cleaning steps, lookup resolution,
versions, profiles and audits.  Each job is a function of
``(spark, data_dir)`` returning a DataFrame; ``*_SQL`` constants state the
same results in DuckDB SQL over the tables as views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import numbers, text
from ..operators import cleaning, lookups as lk, review, versions
from ..operators.profile import column_profile as profile_columns
from ..operators.validation import record_status
from ..sources import storage
from ..sources.tables import read_lookups, read_records, read_table
from . import sqltext as q

CLEAN_COLUMNS = q.CLEAN_COLUMNS


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned record table of a data folder."""
    return cleaning.clean_records(read_records(spark, data_dir), read_lookups(spark, data_dir)).select(*CLEAN_COLUMNS)


# ---------------------------------------------------------------- years

def clean_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw year text and the lenient whole positive year."""
    return read_records(spark, data_dir).select(
        "pkey", F.col("pyear").alias("pyear_raw"), numbers.clean_year("pyear").alias("pyear")
    )


CLEAN_YEAR_SQL = f"SELECT pkey, pyear AS pyear_raw, {q.clean_year('pyear')} AS pyear FROM pubs"


def positive_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute numeric year without rounding."""
    return read_records(spark, data_dir).select("pkey", "pyear", numbers.positive_year("pyear").alias("pos_year"))


POSITIVE_YEAR_SQL = f"SELECT pkey, pyear, {q.positive_year('pyear')} AS pos_year FROM pubs"


def year_outcome(c: str = "pyear"):
    d = numbers.decimal_value(c)
    return (
        F.when(F.col(c).isNull(), "null")
        .when(d.isNull(), "unparsable")
        .when(d < 0, "negative")
        .when(d != F.floor(d), "fractional")
        .otherwise("whole")
    )


def year_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of raw year values and the range of their cleaned years."""
    df = read_records(spark, data_dir).select(
        year_outcome().alias("outcome"), numbers.clean_year("pyear").alias("y")
    )
    return df.groupBy("outcome").agg(
        F.count("*").alias("rows"), F.min("y").alias("min_year"), F.max("y").alias("max_year")
    )


YEAR_CLEANING_SUMMARY_SQL = f"""
SELECT outcome, count(*) AS rows, min(y) AS min_year, max(y) AS max_year FROM (
  SELECT CASE WHEN pyear IS NULL THEN 'null'
              WHEN {q.dec('pyear')} IS NULL THEN 'unparsable'
              WHEN {q.dec('pyear')} < 0 THEN 'negative'
              WHEN {q.dec('pyear')} <> floor({q.dec('pyear')}) THEN 'fractional'
              ELSE 'whole' END AS outcome,
         {q.clean_year('pyear')} AS y
  FROM pubs) GROUP BY outcome
"""


# ---------------------------------------------------------------- text

def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editor, author and title reduced to lowercase ASCII words (no exchange)."""
    return read_records(spark, data_dir).select(
        "pkey", *[text.normalize_letters(c).alias(c) for c in ("peditor", "pauthor", "ptitle")]
    )


NORMALIZE_TEXT_SQL = (
    f"SELECT pkey, {q.norm('peditor')} AS peditor, {q.norm('pauthor')} AS pauthor, "
    f"{q.norm('ptitle')} AS ptitle FROM pubs"
)


def repair_author_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author and title after the pipe-and-length exchange rule."""
    return read_records(spark, data_dir).transform(cleaning.repair_author_title).select("pkey", "pauthor", "ptitle")


REPAIR_AUTHOR_TITLE_SQL = f"""
SELECT pkey, CASE WHEN {q.swap_rule()} THEN ptitle ELSE pauthor END AS pauthor,
       CASE WHEN {q.swap_rule()} THEN pauthor ELSE ptitle END AS ptitle FROM pubs
"""


def repair_by_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author and title after the pipe-or-few-tokens exchange rule."""
    return read_records(spark, data_dir).transform(cleaning.repair_by_token_count).select("pkey", "pauthor", "ptitle")


REPAIR_BY_TOKEN_COUNT_SQL = f"""
SELECT pkey, CASE WHEN {q.token_rule()} THEN ptitle ELSE pauthor END AS pauthor,
       CASE WHEN {q.token_rule()} THEN pauthor ELSE ptitle END AS ptitle FROM pubs
"""


def swap_repair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard: how many rows each exchange rule would repair, and where
    the two rules disagree."""
    a, t = F.col("pauthor"), F.col("ptitle")
    pipe = F.coalesce(text.has_pipe(t), F.lit(False))
    length = F.coalesce(~text.has_pipe(t) & ~text.has_pipe(a) & (F.length(a) > F.length(t)), F.lit(False))
    rule1 = F.coalesce(cleaning.pipe_or_length_rule(), F.lit(False))
    rule2 = F.coalesce(cleaning.token_count_rule(), F.lit(False))
    return (
        read_records(spark, data_dir)
        .groupBy("shard")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(pipe).alias("pipe_swaps"),
            F.count_if(length).alias("length_swaps"),
            F.count_if(rule2).alias("token_rule_swaps"),
            F.count_if(rule1 != rule2).alias("rules_disagree"),
        )
    )


SWAP_REPAIR_SUMMARY_SQL = f"""
SELECT shard, count(*) AS rows,
  count(*) FILTER (WHERE coalesce(contains(ptitle, '|'), false)) AS pipe_swaps,
  count(*) FILTER (WHERE coalesce(NOT contains(ptitle, '|') AND NOT contains(pauthor, '|')
                                  AND length(pauthor) > length(ptitle), false)) AS length_swaps,
  count(*) FILTER (WHERE coalesce({q.token_rule()}, false)) AS token_rule_swaps,
  count(*) FILTER (WHERE coalesce({q.swap_rule()}, false) <> coalesce({q.token_rule()}, false)) AS rules_disagree
FROM pubs GROUP BY shard
"""


# ---------------------------------------------------------------- lookups and types

def bucket_source_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw type name of each record and the canonical type it buckets to."""
    types = (
        read_table(spark, data_dir, "type_names").select(F.col("id").alias("_tid"), F.col("name").alias("type_name"))
    )
    df = read_records(spark, data_dir).select("pkey", "ptype_id", numbers.whole_number("ptype_id").alias("_tid"))
    df = df.join(types, "_tid", "left")
    return df.select("pkey", "ptype_id", "type_name", cleaning.bucket_type(text.normalize_letters("type_name")).alias("source_type"))


BUCKET_SOURCE_TYPE_SQL = f"""
SELECT p.pkey, p.ptype_id, t.name AS type_name, {q.bucket(q.norm('t.name'))} AS source_type
FROM pubs p LEFT JOIN type_names t ON t.id = {q.whole('p.ptype_id')}
"""


def source_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw type spelling, its canonical type and its record count."""
    return (
        bucket_source_type(spark, data_dir)
        .groupBy("type_name")
        .agg(F.first("source_type", ignorenulls=True).alias("source_type"), F.count("*").alias("records"))
    )


SOURCE_TYPE_DISTRIBUTION_SQL = f"""
SELECT type_name, any_value(source_type) AS source_type, count(*) AS records
FROM ({BUCKET_SOURCE_TYPE_SQL}) GROUP BY type_name
"""


def resolve_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with each id column replaced by its raw lookup name."""
    return lk.resolve_lookups(read_records(spark, data_dir), read_lookups(spark, data_dir)).select(*CLEAN_COLUMNS)


RESOLVE_LOOKUPS_SQL = q.resolved_records()


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each record id column resolves against its lookup."""
    return lk.lookup_coverage(read_records(spark, data_dir), read_lookups(spark, data_dir))


def _coverage_sql() -> str:
    parts = []
    for view, id_col, _ in q.LOOKUP_VIEWS:
        filled = f"(p.{id_col} IS NOT NULL AND trim(p.{id_col}) <> '')"
        hit = "l.id IS NOT NULL"
        parts.append(
            f"SELECT '{id_col}' AS id_column, count(*) FILTER (WHERE {filled}) AS filled_rows, "
            f"count(*) FILTER (WHERE {filled} AND {hit}) AS resolved_rows, "
            f"count(*) FILTER (WHERE {filled} AND {hit} AND l.name IS NULL) AS null_name_rows, "
            f"count(*) FILTER (WHERE {filled} AND NOT {hit}) AS unresolved_rows, "
            f"count(DISTINCT CASE WHEN {filled} AND NOT {hit} THEN trim(p.{id_col}) END) AS distinct_unresolved "
            f"FROM pubs p LEFT JOIN {view} l ON l.id = {q.whole('p.' + id_col)}"
        )
    return " UNION ALL ".join(parts)


LOOKUP_COVERAGE_SQL = _coverage_sql()


# ---------------------------------------------------------------- whole-record cleaning

def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record repaired and normalised (see ``operators.cleaning``)."""
    return cleaned(spark, data_dir)


CLEAN_RECORDS_SQL = q.cleaned_records()


def lookup_resolved_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup names resolved (raw), author/title exchanged, then columns that
    are null in every row dropped."""
    df = resolve_lookups(spark, data_dir).transform(cleaning.repair_author_title)
    return review.drop_empty_columns(df)


def fill_nulls_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned records with numeric nulls as 0 and text nulls as ''."""
    return review.fill_nulls_by_type(cleaned(spark, data_dir))


FILL_NULLS_BY_TYPE_SQL = (
    "SELECT "
    + ", ".join(
        "coalesce(pyear, 0) AS pyear" if c == "pyear" else (c if c == "loaded_at" else f"coalesce({c}, '') AS {c}")
        for c in CLEAN_COLUMNS
    )
    + f" FROM ({CLEAN_RECORDS_SQL})"
)


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records without the columns that hold no value at all."""
    return review.drop_empty_columns(read_records(spark, data_dir))


def drop_incomplete_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records restricted to the columns that are never null."""
    return review.drop_incomplete_columns(read_records(spark, data_dir))


# ---------------------------------------------------------------- repeats and versions

def dedupe_exact_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of every row that repeats in all columns."""
    return versions.dedupe_exact_records(read_records(spark, data_dir))


DEDUPE_EXACT_RECORDS_SQL = "SELECT DISTINCT * FROM pubs"


def latest_record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest row of each pkey (ties: greatest shard, then smallest row)."""
    return versions.latest_record_versions(read_records(spark, data_dir))


def _latest_sql() -> str:
    others = [c for c in q.RECORD_COLUMNS if c not in ("pkey", "loaded_at", "shard")]
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in others)
    cols = ", ".join(q.RECORD_COLUMNS)
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY pkey ORDER BY loaded_at DESC, "
        f"shard DESC, {order}) AS _rn FROM pubs) WHERE _rn = 1"
    )


LATEST_RECORD_VERSIONS_SQL = _latest_sql()


def shard_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard: rows, distinct rows, distinct keys, load time range and the
    rows already superseded by a strictly later version of their key."""
    pubs = read_records(spark, data_dir)
    newest = pubs.groupBy("pkey").agg(F.max("loaded_at").alias("_newest"))
    flagged = pubs.join(newest, "pkey", "left").withColumn(
        "_superseded", F.col("_newest") > F.col("loaded_at")
    )
    per_shard = flagged.groupBy("shard").agg(
        F.count("*").alias("rows"),
        F.count_distinct("pkey").alias("distinct_pkeys"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count_if(F.col("_superseded")).alias("superseded_rows"),
    )
    distinct_rows = pubs.distinct().groupBy("shard").agg(F.count("*").alias("distinct_rows"))
    return per_shard.join(distinct_rows, "shard", "left").select(
        "shard", "rows", "distinct_rows", "distinct_pkeys", "first_loaded_at", "last_loaded_at", "superseded_rows"
    )


SHARD_LOAD_SUMMARY_SQL = """
WITH newest AS (SELECT pkey, max(loaded_at) AS m FROM pubs GROUP BY pkey),
s AS (SELECT p.shard, count(*) AS rows, count(DISTINCT p.pkey) AS distinct_pkeys,
             min(p.loaded_at) AS first_loaded_at, max(p.loaded_at) AS last_loaded_at,
             count(*) FILTER (WHERE n.m > p.loaded_at) AS superseded_rows
      FROM pubs p LEFT JOIN newest n ON n.pkey = p.pkey GROUP BY p.shard),
d AS (SELECT shard, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM pubs) GROUP BY shard)
SELECT s.shard, s.rows, d.distinct_rows, s.distinct_pkeys, s.first_loaded_at, s.last_loaded_at, s.superseded_rows
FROM s LEFT JOIN d ON d.shard = s.shard
"""


def original_id_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of group sizes of the source's own duplicate id, over the
    newest version of each key."""
    latest = versions.latest_record_versions(read_records(spark, data_dir))
    groups = latest.groupBy("original_id").agg(
        F.count("*").alias("group_size"), F.count_distinct("ptitle").alias("_titles")
    )
    return groups.groupBy("group_size").agg(
        F.count("*").alias("groups"),
        (F.col("group_size") * F.count("*")).alias("records"),
        F.avg("_titles").alias("distinct_titles_avg"),
    )


ORIGINAL_ID_GROUP_SIZES_SQL = f"""
SELECT group_size, count(*) AS groups, group_size * count(*) AS records, avg(t) AS distinct_titles_avg
FROM (SELECT original_id, count(*) AS group_size, count(DISTINCT ptitle) AS t
      FROM ({LATEST_RECORD_VERSIONS_SQL}) GROUP BY original_id) GROUP BY group_size
"""


def duplicate_pkey_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys stored more than once and how many pair rows they touch."""
    pubs = read_records(spark, data_dir)
    content = [c for c in pubs.columns if c not in ("shard", "loaded_at")]
    per_key = pubs.groupBy("pkey").agg(
        F.count("*").alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).filter(F.col("rows") > 1)
    distinct_rows = (
        pubs.select(*content).distinct().groupBy("pkey").agg(F.count("*").alias("distinct_rows"))
    )
    pair_tables = [
        read_table(spark, data_dir, "train_pairs").select("key1", "key2"),
        read_table(spark, data_dir, "hidden_pairs").select("key1", "key2"),
    ]
    mentions = None
    for t in pair_tables:
        # A row naming the key on both sides counts once.
        m = t.select(F.explode(F.array_distinct(F.array("key1", "key2"))).alias("pkey"))
        mentions = m if mentions is None else mentions.unionByName(m)
    pair_rows = mentions.join(per_key.select("pkey"), "pkey", "left_semi").groupBy("pkey").agg(
        F.count("*").alias("pair_rows")
    )
    out = per_key.join(distinct_rows, "pkey", "left").join(pair_rows, "pkey", "left")
    return out.select(
        "pkey", "rows", "distinct_rows", "first_loaded_at", "last_loaded_at",
        F.coalesce("pair_rows", F.lit(0)).cast("bigint").alias("pair_rows"),
    )


DUPLICATE_PKEY_REPORT_SQL = f"""
WITH k AS (SELECT pkey, count(*) AS rows, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
           FROM pubs GROUP BY pkey HAVING count(*) > 1),
d AS (SELECT pkey, count(*) AS distinct_rows FROM (SELECT DISTINCT {', '.join(c for c in q.RECORD_COLUMNS if c not in ('shard', 'loaded_at'))} FROM pubs) GROUP BY pkey),
m AS (SELECT key1 AS pkey FROM train_pairs UNION ALL SELECT key2 FROM train_pairs WHERE key2 <> key1
      UNION ALL SELECT key1 FROM hidden_pairs UNION ALL SELECT key2 FROM hidden_pairs WHERE key2 <> key1),
c AS (SELECT pkey, count(*) AS pair_rows FROM m GROUP BY pkey)
SELECT k.pkey, k.rows, d.distinct_rows, k.first_loaded_at, k.last_loaded_at, coalesce(c.pair_rows, 0) AS pair_rows
FROM k LEFT JOIN d ON d.pkey = k.pkey LEFT JOIN c ON c.pkey = k.pkey
"""


# ---------------------------------------------------------------- profiles and checks

def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks, distinct values and longest value of each text column."""
    return profile_columns(read_records(spark, data_dir))


def _profile_sql() -> str:
    parts = []
    for c in q.RECORD_COLUMNS:
        if c == "loaded_at":
            continue
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE regexp_full_match({c}, '[ \\t\\n\\r\\f\\x0B]*')) AS blanks, "
            f"count(DISTINCT {c}) AS distinct_values, CAST(max(length({c})) AS INTEGER) AS max_length FROM pubs"
        )
    return " UNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()


def validate_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every raw record; write accepted rows, quarantined rows (with
    their reason) and the row count per status as tables under ``out_dir``;
    return one status row per record."""
    pubs = read_records(spark, data_dir)
    checked = record_status(pubs, read_table(spark, data_dir, "type_names"))
    out_dir = out_dir or storage.new_run_dir(spark, "validate_records")
    stored = storage.materialize(checked, f"{out_dir}/checked")
    stored.filter(F.col("status") == "ok").drop("status").write.mode("errorifexists").parquet(f"{out_dir}/accepted")
    stored.filter(F.col("status") != "ok").write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    stored.groupBy("status").agg(F.count("*").alias("rows")).write.mode("errorifexists").parquet(f"{out_dir}/status_counts")
    return stored.select("pkey", "shard", "loaded_at", "status")


def _filled_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND trim({c}) <> '')"


def _validate_records_sql() -> str:
    filled = _filled_sql
    bad_id = " OR ".join(f"({filled('p.' + c)} AND {q.whole('p.' + c)} IS NULL)" for _, c, _ in q.LOOKUP_VIEWS)
    return f"""
SELECT p.pkey, p.shard, p.loaded_at,
  CASE WHEN p.pkey IS NULL OR regexp_full_match(p.pkey, '[ \\t\\n\\r\\f\\x0B]*') THEN 'empty_key'
       WHEN {filled('p.pyear')} AND {q.dec('p.pyear')} IS NULL THEN 'bad_year'
       WHEN {bad_id} THEN 'bad_lookup_id'
       WHEN {q.whole('p.ptype_id')} IS NOT NULL AND t.id IS NULL THEN 'unknown_type'
       ELSE 'ok' END AS status
FROM pubs p LEFT JOIN type_names t ON t.id = {q.whole('p.ptype_id')}
"""


VALIDATE_RECORDS_SQL = _validate_records_sql()
