import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bibmatch.functions import numbers, text
from bibmatch.functions.labels import encode_label
from bibmatch.functions.similarity import lcs_length, token_set_ratio, token_set_score


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw,year",
    [("-2007.0", 2007), ("-2007.2", 2008), ("n/a", None), (None, None), (" 2019 ", 2019), ("2019.5", 2020), ("", None), ("1e3", None)],
)
def test_clean_year(spark, raw, year):
    assert _one(spark, numbers.clean_year, raw) == year


def test_positive_year_keeps_fraction(spark):
    assert _one(spark, numbers.positive_year, "-2019.5") == 2019.5


@pytest.mark.parametrize("raw,value", [("812", 812), ("812.0", 812), (" 3 ", 3), ("812.5", None), ("x12", None), (None, None)])
def test_whole_number(spark, raw, value):
    assert _one(spark, numbers.whole_number, raw) == value


@pytest.mark.parametrize(
    "raw,out",
    [
        ("José Núñez|Bo  Wu 0002", "jos n ez bo wu"),
        ("2024", ""),
        ("árticlé", "rticl"),
        ("bớớk", "b k"),
        ("incớlléctiớn", "inc ll cti n"),
        ("inprớcéédings", "inpr c dings"),
        (None, None),
    ],
)
def test_normalize_letters(spark, raw, out):
    assert _one(spark, text.normalize_letters, raw) == out


@pytest.mark.parametrize(
    "raw,out",
    [
        ("Codd's Top-10 Rules (2nd ed.) [draft]", "codd top 10 rules"),
        ("O'Shea on Café (a] b)", "o hea on caf b"),
        ("Joins\tand\nViews", "joinsandviews"),
        ("A (open\nB) c", "a openb c"),
        ("Codd’s rules", "codds rules"),
        (None, None),
    ],
)
def test_clean_title(spark, raw, out):
    assert _one(spark, text.clean_title, raw) == out


def test_whitespace_tokens(spark):
    assert _one(spark, text.whitespace_tokens, " a,b \t c\n") == ["a,b", "c"]
    assert _one(spark, text.whitespace_tokens, "   ") == []
    assert _one(spark, text.whitespace_tokens, None) is None


def test_encode_label(spark):
    df = spark.createDataFrame([("True",), ("true",), ("False",), (None,), (" True",)], "label string")
    assert [r[0] for r in df.select(encode_label("label")).collect()] == [1, 0, 0, None, 0]


SIMILARITY_CASES = [
    ("ann lee bo wu", "bo wu ann lee", 100),
    ("ann lee", "ann lee bo wu", 100),
    ("a b", "a a b b", 100),
    ("graph mining", "graph minning", 96),
    ("conf/vldb/Smith99", "conf/vldb/Smith00", 88),
    ("tide", "diet", 50),
    ("abbbbbbb", "accccccc", 12),
    ("abc", "xyz", 0),
    ("", "", 0),
    (None, "abc", 0),
]


@pytest.mark.parametrize("a,b,score", SIMILARITY_CASES)
def test_token_set_ratio(a, b, score):
    assert token_set_ratio(a, b) == score


def test_token_set_score_column(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in SIMILARITY_CASES], "a string, b string")
    got = [r[0] for r in df.select(token_set_score("a", "b")).collect()]
    assert got == [s for _, _, s in SIMILARITY_CASES]


def _lcs_table(a, b):
    m = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, ca in enumerate(a):
        for j, cb in enumerate(b):
            m[i + 1][j + 1] = m[i][j] + 1 if ca == cb else max(m[i][j + 1], m[i + 1][j])
    return m[-1][-1]


words = st.text(alphabet="abcé d_|/", max_size=40)


@settings(max_examples=300, deadline=None)
@given(words, words)
def test_lcs_matches_dynamic_program(a, b):
    assert lcs_length(a, b) == _lcs_table(a, b)


@settings(max_examples=300, deadline=None)
@given(words, words)
def test_similarity_symmetric_and_bounded(a, b):
    s = token_set_ratio(a, b)
    assert s == token_set_ratio(b, a)
    assert 0 <= s <= 100


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="abc", min_size=1, max_size=5), min_size=1, max_size=6), st.randoms())
def test_similarity_ignores_token_order(tokens, rnd):
    shuffled = tokens[:]
    rnd.shuffle(shuffled)
    other = "x " + " ".join(tokens[:2])
    assert token_set_ratio(" ".join(tokens), other) == token_set_ratio(" ".join(shuffled), other)
    assert token_set_ratio(" ".join(tokens), " ".join(shuffled)) == 100


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="aZé 0|-'\t.ớ_", max_size=30), min_size=1, max_size=200))
def test_normalize_idempotent_and_clean(spark, values):
    import re

    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(
        text.normalize_letters("v").alias("once"),
        text.normalize_letters(text.normalize_letters("v")).alias("twice"),
    ).collect()
    for r in out:
        assert r.once == r.twice
        assert re.fullmatch(r"([a-z]+( [a-z]+)*)?", r.once)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(alphabet="ab| ", max_size=6)),
                          st.one_of(st.none(), st.text(alphabet="ab| ", max_size=6))), min_size=1, max_size=100))
def test_swap_keeps_each_rows_values(spark, rows):
    from bibmatch.operators.cleaning import repair_author_title

    df = spark.createDataFrame(rows, "pauthor string, ptitle string")
    out = df.transform(repair_author_title).collect()
    for (a, t), r in zip(rows, out):
        assert sorted([a, t], key=str) == sorted([r.pauthor, r.ptitle], key=str)
