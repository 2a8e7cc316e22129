import pytest
from pyspark.sql import functions as F

from bibmatch.sources.tables import read_lookups
from bibmatch.operators import cleaning, lookups
from bibmatch.operators.review import drop_empty_columns, drop_incomplete_columns, fill_nulls_by_type

# Author/title pairs and whether the pipe-and-length rule exchanges them.
SWAP_CASES = [
    ("On Joins", "Ann Lee|Bo Wu", True),
    ("A Study of Joins", "Ann Lee", True),
    ("Ann Lee|Bo Wu", "Joins", False),
    ("abc", "xyz", False),
    ("a|b", "c|d", True),
    (None, "a|b", True),
    (None, "Joins", False),
    ("Ann Lee", None, False),
]


def test_repair_author_title(spark):
    df = spark.createDataFrame([(a, t) for a, t, _ in SWAP_CASES], "pauthor string, ptitle string")
    out = df.transform(cleaning.repair_author_title).collect()
    for (a, t, swapped), row in zip(SWAP_CASES, out):
        assert (row.pauthor, row.ptitle) == ((t, a) if swapped else (a, t))


def test_repair_twice_may_swap_again(spark):
    df = spark.createDataFrame([("a|b", "c|d")], "pauthor string, ptitle string")
    twice = df.transform(cleaning.repair_author_title).transform(cleaning.repair_author_title).first()
    assert (twice.pauthor, twice.ptitle) == ("a|b", "c|d")


def test_repair_by_token_count(spark):
    rows = [("x", "one two three four five"), ("x", "one two"), ("x", "   "), ("x", None), ("x", "a|b c d e f g")]
    df = spark.createDataFrame(rows, "pauthor string, ptitle string")
    out = [(r.pauthor, r.ptitle) for r in df.transform(cleaning.repair_by_token_count).collect()]
    assert out == [
        ("x", "one two three four five"),
        ("one two", "x"),
        ("   ", "x"),
        ("x", None),
        ("a|b c d e f g", "x"),
    ]


@pytest.mark.parametrize(
    "raw,bucket",
    [("árticlé", "article"), ("bớớk", "book"), ("incớlléctiớn", "incollection"), ("inprớcéédings", "incollection"),
     ("PhD Thesis", "incollection"), ("ARTICLE ", "article"), ("", "book"), ("inproceedings", "inproceedings"),
     ("a much longer type name", "a much longer type name"), (None, None)],
)
def test_bucket_source_type(spark, raw, bucket):
    df = spark.createDataFrame([(raw,)], "source_type string")
    got = df.transform(cleaning.normalize_text, ["source_type"]).transform(cleaning.bucket_source_type).first()[0]
    assert got == bucket


def test_resolve_lookup_numeric_rule_and_idempotence(spark):
    dim = spark.createDataFrame([(3, "Three"), (0, None)], "id bigint, name string")
    df = spark.createDataFrame([("3",), ("3.0",), ("x",), (" 3 ",), ("3.5",), (None,), ("0",)], "pjournal_id string")
    once = lookups.resolve_lookup(df, dim, "pjournal_id", "journal")
    assert [r.journal for r in once.collect()] == ["Three", "Three", None, "Three", None, None, None]
    assert once.columns == ["journal"]
    twice = lookups.resolve_lookup(once, dim, "pjournal_id", "journal")
    assert sorted(map(str, twice.collect())) == sorted(map(str, once.collect()))


def test_clean_records_order_of_steps(spark):
    cols = "original_id string, pkey string, pauthor string, ptitle string, pyear string, peditor string, ptype_id string"
    df = spark.createDataFrame([("1", "k", "Joins Revisited", "Ann Lée|Bo Wu", "-1999.5", "Ed. X", "1.0")], cols)
    types = spark.createDataFrame([(1, "inprớcéédings")], "id bigint, name string")
    out = cleaning.clean_records(df, {"ptype_id": types}).first()
    assert out.pauthor == "ann l e bo wu"
    assert out.ptitle == "joins revisited"
    assert out.pyear == 2000
    assert out.peditor == "ed x"
    assert out.source_type == "incollection"


def test_drop_columns_and_fill(spark):
    df = spark.createDataFrame([("a", None, ""), ("b", None, None)], "x string, y string, z string")
    assert drop_empty_columns(df).columns == ["x", "z"]
    assert drop_incomplete_columns(df).columns == ["x"]
    filled = fill_nulls_by_type(spark.createDataFrame([(None, None)], "n bigint, s string")).first()
    assert (filled.n, filled.s) == (0, "")


def test_lookup_broadcast_plan(spark, small_dir):
    """Spark knows the size of a stored lookup and broadcasts it by itself."""
    dim = read_lookups(spark, small_dir)["pjournal_id"]
    df = spark.range(100).select(F.col("id").cast("string").alias("pjournal_id"))
    plan = lookups.resolve_lookup(df, dim, "pjournal_id", "journal")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_validate_records_writes_tables(spark, small_dir, scratch):
    import os

    from bibmatch.plans.records import validate_records

    out = os.path.join(scratch, "checked")
    statuses = validate_records(spark, small_dir, out)
    counts = {r.status: r.rows for r in spark.read.parquet(os.path.join(out, "status_counts")).collect()}
    assert sum(counts.values()) == statuses.count()
    assert spark.read.parquet(os.path.join(out, "accepted")).count() == counts.get("ok", 0)
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == statuses.count() - counts.get("ok", 0)


def test_lookup_coverage_counts(spark):
    from bibmatch.operators.lookups import lookup_coverage

    dim = spark.createDataFrame([(0, None), (3, "Three")], "id bigint, name string")
    df = spark.createDataFrame(
        [("3",), ("3.0",), ("0",), ("9",), (" 9 ",), ("x",), ("",), (None,)], "pjournal_id string"
    )
    r = lookup_coverage(df, {"pjournal_id": dim}).first()
    assert r.id_column == "pjournal_id"
    assert (r.filled_rows, r.resolved_rows, r.null_name_rows) == (6, 3, 1)
    assert (r.unresolved_rows, r.distinct_unresolved) == (3, 2)


def test_column_profile_counts(spark):
    from bibmatch.operators.profile import column_profile

    df = spark.createDataFrame(
        [("a", None), ("A", None), ("a", None), (" \t", None), ("", None)], "x string, empty string"
    )
    out = {r.column_name: r for r in column_profile(df).collect()}
    x, empty = out["x"], out["empty"]
    assert (x.rows, x.nulls, x.blanks, x.distinct_values, x.max_length) == (5, 0, 2, 4, 2)
    assert (empty.rows, empty.nulls, empty.blanks, empty.distinct_values, empty.max_length) == (5, 5, 0, 0, None)


def test_year_outcomes(spark):
    from bibmatch.plans.records import year_outcome

    values = ["2019", "+2019", " 2019.0 ", "-0.5", "2019.50", ".5", ".", "n/a", "", "1e3", None]
    df = spark.createDataFrame([(v,) for v in values], "pyear string")
    got = [r[0] for r in df.select(year_outcome()).collect()]
    assert got == [
        "whole", "whole", "whole", "negative", "fractional", "fractional",
        "unparsable", "unparsable", "unparsable", "unparsable", "null",
    ]


def test_names_are_normalised_in_the_lookups(spark, small_dir):
    from bibmatch.operators.cleaning import clean_records
    from bibmatch.sources.tables import read_lookups, read_table

    found = clean_records(read_table(spark, small_dir, "pubs"), read_lookups(spark, small_dir))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace(name#" in plan and "regexp_replace(journal#" not in plan
