"""Similar titles and merged publications; small tables are made up here."""

import datetime as dt
from bibmatch.plans import experiments


def test_review_reads_a_written_pair_table(spark, small_dir, scratch):
    experiments.prepare_pairs(spark, small_dir, scratch)
    stored = experiments.hard_positive_review(spark, "no such folder", f"{scratch}/wide_pairs")
    assert stored.count() == experiments.hard_positive_review(spark, small_dir).count() > 0
