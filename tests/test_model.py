import os

from pyspark.sql import functions as F

from bibmatch.plans import experiments


def test_holdout_beats_rule(spark, small_dir):
    row = experiments.holdout_experiment(spark, small_dir).first()
    assert row.train_rows > 0 and row.holdout_rows > 0
    assert 0 <= row.rule_accuracy <= 1 and 0 <= row.accuracy <= 1
    assert row.accuracy >= row.rule_accuracy
    overlap = experiments.overlap_holdout_experiment(spark, small_dir).first()
    assert (overlap.train_rows, overlap.holdout_rows, overlap.rule_accuracy) == (
        row.train_rows, row.holdout_rows, row.rule_accuracy)


def test_error_review_count_law(spark, small_dir):
    row = experiments.holdout_experiment(spark, small_dir).first()
    errors = experiments.model_error_review(spark, small_dir).count()
    assert errors == round(row.holdout_rows * (1 - row.accuracy))


def test_train_matcher_saves_model(spark, small_dir, scratch):
    out = os.path.join(scratch, "fit")
    row = experiments.train_matcher(spark, small_dir, out).first()
    assert (row.trees, row.max_depth) == (20, 5)
    assert row.training_accuracy >= 0.5
    assert experiments.load_matcher(os.path.join(out, "model")).getNumTrees == 20


def test_score_pairs_laws(spark, small_dir):
    scored = experiments.score_pairs(spark, small_dir)
    rows = scored.collect()
    assert all(0 <= r.probability <= 1 for r in rows)
    assert all(r.prediction == (1.0 if r.probability > 0.5 else 0.0) for r in rows)
    ordered = sorted(rows, key=lambda r: r.raw_score)
    assert all(a.probability <= b.probability for a, b in zip(ordered, ordered[1:]))


def test_score_unlabeled_sets(spark, small_dir, scratch):
    out = os.path.join(scratch, "sets")
    scored = experiments.score_unlabeled_sets(spark, small_dir, out)
    # The records are attached to all pair lists at once.
    assert spark.read.parquet(os.path.join(out, "features")).groupBy("is_hidden").count().count() == 2
    hidden = spark.read.parquet(os.path.join(small_dir, "hidden_pairs.parquet"))
    assert scored.count() == hidden.count()
    assert scored.filter((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0
    for pair_set in ("validation", "test"):
        lines = spark.read.text(os.path.join(out, "submissions", f"pair_set={pair_set}"))
        assert lines.count() == hidden.filter(F.col("pair_set") == pair_set).count()


def test_threshold_sweep_laws(spark, small_dir):
    base = experiments.holdout_experiment(spark, small_dir).first()
    rows = experiments.matcher_threshold_sweep(spark, small_dir).collect()
    assert [r.threshold for r in rows] == [k / 20 for k in range(1, 20)]
    for r in rows:
        assert r.tp + r.fp + r.fn + r.tn == base.holdout_rows
    recalls = [r.recall for r in rows if r.recall is not None]
    assert all(a >= b for a, b in zip(recalls, recalls[1:]))
    middle = [r for r in rows if r.threshold == 0.5][0]
    assert abs(middle.accuracy - base.accuracy) < 1e-12


def test_score_pairs_with_saved_model(spark, small_dir, scratch):
    fit_dir = os.path.join(scratch, "fit")
    experiments.train_matcher(spark, small_dir, fit_dir).collect()
    saved = experiments.score_pairs(spark, small_dir, os.path.join(scratch, "a"), os.path.join(fit_dir, "model"))
    again = experiments.score_pairs(spark, small_dir, os.path.join(scratch, "b"), os.path.join(fit_dir, "model"))
    cols = ["pair_set", "input_id", "key1", "key2", "probability"]
    assert sorted(map(tuple, saved.select(*cols).collect())) == sorted(map(tuple, again.select(*cols).collect()))


def test_suspect_labels_laws(spark, small_dir):
    rows = experiments.suspect_labels(spark, small_dir).collect()
    for r in rows:
        predicted = 1.0 if r.probability > 0.5 else 0.0
        assert predicted == r.rule_prediction
        assert (1.0 if r.label == "True" else 0.0) != predicted
        assert r.probability >= 0.95 or r.probability <= 0.05
