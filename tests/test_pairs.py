from pyspark.sql import functions as F

from bibmatch.operators import matching, pairs
from bibmatch.operators.ordering import restore_input_order
from bibmatch.sources.sinks import submission_lines

REC = "original_id string, pkey string, ptitle string"


def test_attach_records_left_and_inner(spark):
    recs = spark.createDataFrame([("1", "a", "T1"), ("2", "b", "T2"), ("3", "b", "T2 again")], REC)
    prs = spark.createDataFrame([("0", "a", "b", "True"), ("1", "a", "zz", "False")], "input_id string, key1 string, key2 string, label string")
    left = pairs.attach_records(prs, recs)
    assert left.columns == ["input_id", "key1", "key2", "label", "original_id_x", "ptitle_x", "original_id_y", "ptitle_y"]
    rows = sorted(left.collect(), key=lambda r: (r.input_id, str(r.original_id_y)))
    # Repeated pkey "b" multiplies the first pair; the unknown key leaves a null side.
    assert [(r.input_id, r.original_id_y) for r in rows] == [(0, "2"), (0, "3"), (1, None)]
    inner = pairs.attach_records(prs, recs, "inner")
    assert inner.count() == 2
    assert inner.filter(F.col("original_id_y").isNull()).count() == 0


def test_restore_input_order_numeric(spark):
    df = spark.createDataFrame([("10", 1.0), ("2", 0.0), ("1", 0.0)], "input_id string, prediction double")
    out = restore_input_order(df, bucket_width=4).collect()
    assert [(r.input_id, r.position) for r in out] == [(1, 1), (2, 2), (10, 3)]
    lines = submission_lines(df).collect()
    assert [r.line for r in lines] == ["False", "False", "True"]


def test_restore_input_order_within_groups(spark):
    rows = [("a", str(i)) for i in range(0, 30, 3)] + [("b", str(i)) for i in range(7)]
    df = spark.createDataFrame(rows, "pair_set string, input_id string")
    out = restore_input_order(df, within=["pair_set"], bucket_width=4).collect()
    for s in ("a", "b"):
        part = [r for r in out if r.pair_set == s]
        assert [r.position for r in part] == list(range(1, len(part) + 1))
        assert [r.input_id for r in part] == sorted(r.input_id for r in part)


def test_split_is_stable_and_complete(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("input_id"))
    train, hold = matching.split_train_validation(df)
    a = {r[0] for r in train.collect()}
    b = {r[0] for r in hold.collect()}
    assert not a & b and len(a | b) == 2000
    assert 0.65 < len(a) / 2000 < 0.75
    train2, _ = matching.split_train_validation(df.repartition(7))
    assert {r[0] for r in train2.collect()} == a


def test_match_by_id_rule(spark):
    df = spark.createDataFrame([("1", "1"), ("1", "2"), (None, None), ("1", None)], "original_id_x string, original_id_y string")
    assert [r[0] for r in df.select(matching.match_by_id()).collect()] == [1, 0, 0, 0]


def test_write_submission_files_follow_positions(spark, small_dir, scratch):
    import os

    from bibmatch.plans.pairs import write_submission

    out = os.path.join(scratch, "answers")
    lines = write_submission(spark, small_dir, out)
    for pair_set in ("validation", "test"):
        folder = os.path.join(out, "files", f"pair_set={pair_set}")
        text = []
        for part in sorted(p for p in os.listdir(folder) if p.startswith("part-")):
            with open(os.path.join(folder, part)) as fh:
                text += fh.read().split()
        expected = [r.line for r in lines.filter(F.col("pair_set") == pair_set).orderBy("position").collect()]
        assert text == expected
        positions = [r.position for r in lines.filter(F.col("pair_set") == pair_set).orderBy("input_id").collect()]
        assert positions == list(range(1, len(positions) + 1))


def test_positional_output_refuses_repeated_ids(spark):
    import pytest

    from bibmatch.plans.pairs import check_positional

    ok = spark.createDataFrame([("validation", "1"), ("validation", "2"), ("test", "1")], "pair_set string, input_id string")
    check_positional(ok)
    bad = spark.createDataFrame([("validation", "1"), ("validation", "1"), ("test", "x")], "pair_set string, input_id string")
    with pytest.raises(ValueError):
        check_positional(bad)


def test_hidden_set_evaluation_with_answers(spark):
    from bibmatch.plans.evaluation import evaluate_answers

    # Made-up predictions and answers for two pair sets.
    preds = spark.createDataFrame(
        [("validation", 1, 1.0), ("validation", 2, 0.0), ("validation", 3, 1.0), ("test", 1, 0.0)],
        "pair_set string, input_id bigint, prediction double",
    )
    answers = spark.createDataFrame(
        [("validation", "1", "True"), ("validation", "2", "True"), ("test", "1", "False")],
        "pair_set string, input_id string, label string",
    )
    out = {r.pair_set: r for r in evaluate_answers(preds, answers).collect()}
    assert (out["validation"].pairs, out["validation"].predicted_duplicates, out["validation"].labelled_pairs) == (3, 2, 2)
    assert out["validation"].accuracy == 0.5
    assert out["test"].accuracy == 1.0
    unlabelled = {r.pair_set: r for r in evaluate_answers(preds).collect()}
    assert unlabelled["test"].accuracy is None


def test_suffix_columns(spark):
    df = spark.createDataFrame([("k", "t", "a")], "pkey string, ptitle string, pauthor string")
    assert pairs.suffix_columns(df, "_x", key_as="key1").columns == ["key1", "ptitle_x", "pauthor_x"]
    assert pairs.suffix_columns(df, "_y").columns == ["pkey", "ptitle_y", "pauthor_y"]


def test_restore_input_order_across_buckets(spark):
    import random

    rnd = random.Random(7)
    ids = rnd.sample(range(0, 5000), 400)
    rows = [(str(i),) for i in ids] + [("x",), (None,)]
    df = spark.createDataFrame(rows, "input_id string")
    out = restore_input_order(df, bucket_width=64).collect()
    assert [r.position for r in out] == list(range(1, len(rows) + 1))
    assert [r.input_id for r in out[:400]] == sorted(ids)
    assert [r.input_id for r in out[400:]] == [None, None]
