
from bibmatch.operators import features as ft

PAIR = "input_id bigint, key1 string, key2 string"


def test_agreement_flag_nulls(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "A"), ("a", None), (None, None)], "pid_x string, pid_y string")
    out = df.transform(ft.agreement_flags, ["pid"])
    assert out.columns == ["pid_engineered"]
    assert [r[0] for r in out.collect()] == [1, 0, None, None]


OVERLAP_CASES = [
    ("ann lee bo wu", "bo wu ann lee", "4/4", 1.0),
    ("ann lee", "ann lee bo wu", "2/4", 0.5),
    ("a b", "a a b b", "2/4", 0.5),
    ("abc", "xyz", "0/1", 0.0),
    ("", "", "1/1", 1.0),
    (None, "abc", None, None),
]


def test_overlap_text_and_ratio(spark):
    df = spark.createDataFrame([(a, b) for a, b, _, _ in OVERLAP_CASES], "x string, y string")
    out = df.select(ft.overlap_text("x", "y").alias("t"), ft.overlap_ratio("x", "y").alias("r")).collect()
    assert [(r.t, r.r) for r in out] == [(t, v) for _, _, t, v in OVERLAP_CASES]


def _wide(spark, rows):
    cols = ", ".join(
        [PAIR, "label string"]
        + [f"{c}_{s} string" for c in ft.AGREEMENT_COLUMNS for s in ("x", "y")]
        + ["pyear_x bigint", "pyear_y bigint", "pauthor_x string", "pauthor_y string", "ptitle_x string", "ptitle_y string"]
    )
    return spark.createDataFrame(rows, cols)


def test_encode_missing_values(spark):
    n = len(ft.AGREEMENT_COLUMNS)
    same = ["v", "v"] * n
    different = ["v", "w"] * n
    missing = ["v", None] * n
    rows = [
        (1, "k/a", "k/a", "True", *same, 2000, 2000, "ann lee", "ann lee", "graph mining", "graph mining"),
        (2, "k/a", "z/b", "False", *different, 2000, 2003, "ann lee", "bo wu", "abc", "xyz"),
        (3, "k/a", "k/a", None, *missing, None, 2003, None, "bo wu", None, "views"),
    ]
    out = {r.input_id: r for r in ft.fuzzy_features(_wide(spark, rows)).collect()}
    assert out[1].peditor_engineered == 1 and out[1].partition_engineered == 1
    assert out[2].peditor_engineered == -1 and out[2].partition_engineered == 0
    assert out[3].peditor_engineered == 0 and out[3].partition_engineered == 0
    assert (out[1].ptitle_engineered, out[2].ptitle_engineered, out[3].ptitle_engineered) == (100, -1, -1)
    assert (out[1].pyear_engineered, out[2].pyear_engineered, out[3].pyear_engineered) == (0, 3, 0)
    assert (out[1].label, out[2].label, out[3].label) == (1, 0, None)
    v = out[2].features
    assert len(v) == 16 and v[1] == v[4] == -1.0 and v[15] == 3.0


def test_overlap_features_have_no_python_stage(spark):
    n = len(ft.AGREEMENT_COLUMNS)
    rows = [(1, "k/a", "k/a", "True", *(["v", "v"] * n), 2000, 2000, "a", "a", "b", "b")]
    df = ft.overlap_features(_wide(spark, rows))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    fuzzy_plan = ft.fuzzy_features(_wide(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in fuzzy_plan
    assert df.first().features[0] == 1.0
