"""Deduplication of the record table: its laws, and small made-up cases."""

import os

from pyspark.sql import functions as F

from bibmatch.operators.components import components
from bibmatch.plans.evaluation import known_answers


def test_a_star_and_a_chain_are_one_component_each(spark):
    """One node with most edges is joined apart from the others."""
    star = spark.range(1, 5000).select(F.lit(7000).cast("long").alias("a"), F.col("id").alias("b"))
    chain = spark.range(8000, 8100).select("id", (F.col("id") + 1).alias("b")).toDF("a", "b")
    found = components(star.unionByName(chain)).groupBy("root").agg(F.count("*").alias("n")).collect()
    assert {r.root: r.n for r in found} == {1: 5000, 8000: 101}


def test_hidden_pairs_take_the_answers_of_equal_labelled_pairs(spark):
    hidden = spark.createDataFrame([("test", 1, "a", "b"), ("test", 2, "c", "b"), ("test", 3, "a", "c"), ("test", 4, "x", "y")], "pair_set string, input_id bigint, key1 string, key2 string")
    labelled = [("b", "a", "True"), ("a", "b", "True"), ("b", "c", "True"), ("c", "b", "False"), ("a", "c", "false"), ("a", "c", None)]
    got = known_answers(hidden, spark.createDataFrame(labelled, "key1 string, key2 string, label string")).collect()
    assert [tuple(r) for r in got] == [("test", 1, "True")]
