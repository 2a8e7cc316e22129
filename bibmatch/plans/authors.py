"""Author statistics over the whole record table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.cleaning import clean_records
from ..operators.sketches import author_names, distinct_estimate
from ..sources.tables import read_lookups, read_records
from . import sqltext as q


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned journal (null is one group): records and an estimate of
    distinct author names.

    Author names are taken from the raw author/title fields after the
    exchange rule.  One aggregation: each task folds its rows into one theta
    sketch per journal and the sketches merge after the shuffle, so a journal
    holding a large share of all records costs one small sketch per task.
    Sketches are exact below 16,384 distinct names per journal."""
    pubs = read_records(spark, data_dir).withColumn("_authors", author_names())
    per_row = clean_records(pubs, read_lookups(spark, data_dir)).select("journal", "_authors")
    names = per_row.select("journal", F.posexplode_outer("_authors").alias("pos", "author"))
    return names.groupBy("journal").agg(
        # Every record contributes exactly one row with position 0 or null.
        F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).alias("records"),
        F.coalesce(F.round(distinct_estimate("author")).cast("bigint"), F.lit(0)).cast("bigint").alias("distinct_authors"),
    )



def approx_top_authors(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """The ``top`` most prolific author names (records naming them).

    Counts are exact: a word-count style aggregation with map-side partial
    counts, followed by a bounded top-k."""
    names = read_records(spark, data_dir).select(F.explode(author_names()).alias("author"))
    counts = names.groupBy("author").agg(F.count("*").alias("records"))
    best = counts.orderBy(F.desc("records"), F.asc("author")).limit(top)
    w = Window.orderBy(F.desc("records"), F.asc("author"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "author", "records")



def _author_names_sql(source: str) -> str:
    a = f"CASE WHEN {q.swap_rule()} THEN ptitle ELSE pauthor END"
    names = f"list_distinct(list_filter(list_transform(string_split({a}, '|'), lambda x: lower(trim(x))), lambda x: x <> ''))"
    return f"SELECT *, {names} AS names FROM ({source})"


# The sketch is exact below its nominal size, so exact distinct counts state
# the result for groups of that size.
APPROX_DISTINCT_AUTHORS_SQL = f"""
WITH r AS (SELECT {q.norm('journal')} AS journal, names FROM ({_author_names_sql(q.resolved_records())})),
d AS (SELECT journal, count(DISTINCT n) AS k FROM (SELECT journal, unnest(names) AS n FROM r) GROUP BY journal),
c AS (SELECT journal, count(*) AS records FROM r GROUP BY journal)
SELECT c.journal, c.records, coalesce(d.k, 0) AS distinct_authors
FROM c LEFT JOIN d ON d.journal IS NOT DISTINCT FROM c.journal
"""

APPROX_TOP_AUTHORS_SQL = f"""
WITH c AS (SELECT n AS author, count(*) AS records
           FROM (SELECT unnest(names) AS n FROM ({_author_names_sql('pubs')})) GROUP BY n)
SELECT CAST(row_number() OVER (ORDER BY records DESC, author ASC) AS INTEGER) AS rank, author, records
FROM c ORDER BY records DESC, author ASC LIMIT 50
"""
