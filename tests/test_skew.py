"""A key named by a third of all pairs is split across tasks by the adaptive
skew-join handling of the pair join, instead of landing in one task."""

from contextlib import contextmanager

from pyspark.sql import functions as F

from bibmatch.operators.pairs import attach_records


@contextmanager
def shuffled_joins(spark, broadcast="-1"):
    # Small data stands in for a large table: little or no broadcast, tiny skew limits.
    keys = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_key_is_split(spark):
    with shuffled_joins(spark):
        n = 30000
        pairs = spark.range(n).select(
            F.col("id").cast("string").alias("input_id"),
            F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("key1"),
            F.concat(F.lit("k"), ((F.col("id") * 7) % n).cast("string")).alias("key2"),
        )
        records = spark.range(n).select(
            F.concat(F.lit("k"), F.col("id").cast("string")).alias("pkey"), F.col("id").cast("string").alias("original_id")
        ).unionByName(spark.createDataFrame([("hot", "h")], "pkey string, original_id string"))
        wide = attach_records(pairs, records)
        rows = wide.collect()
        assert len(rows) == n
        assert sum(r.original_id_x == "h" for r in rows) == n // 3
        plan = wide._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert "skew=true" in plan


def test_cleaned_records_are_shuffled_once(spark, small_dir):
    from bibmatch.plans.pairs import wide_train_pairs

    # The lookups stay below the limit, the records above it.
    with shuffled_joins(spark, "40k"):
        wide = wide_train_pairs(spark, small_dir)
        wide.collect()
        plan = wide._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("SortMergeJoin") == 2
    assert "ReusedExchange" in final


def test_rows_without_a_lookup_id_are_spread_over_tasks(spark):
    """With a lookup too large to broadcast and no adaptive splitting, as in a stream."""
    from pyspark.sql import functions as F

    from bibmatch.operators.lookups import resolve_lookup

    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in zip(names, ("-1", "false")):
            spark.conf.set(name, value)
        rows = spark.range(800).select(F.concat(F.lit("k"), "id").alias("pkey"), F.when(F.col("id") % 10 == 0, "7.0").alias("pjournal_id"))
        lookup = spark.createDataFrame([(7, "Joins"), (None, "Nothing")], "id bigint, name string")
        found = resolve_lookup(rows, lookup, "pjournal_id", "journal").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found) == 800 and sum(r.journal == "Joins" for r in found) == 80
    without = [r.task for r in found if r.journal is None]
    assert len(without) == 720 and max(map(without.count, set(without))) < 360
