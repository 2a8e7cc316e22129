"""Score arriving pair files with the shared-id rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.numbers import numeric_id
from ..operators.versions import newest_ids
from ..sources.storage import materialize, new_run_dir


def latest_id_sets(records: DataFrame) -> DataFrame:
    """``pkey -> ids``: the distinct non-null original ids among the rows that
    carry the key's greatest loaded_at.  A key's newest rows are its copies
    of one export, so the set holds a handful of ids at most."""
    return newest_ids(records).groupBy("pkey").agg(F.collect_set("original_id").alias("ids"))


def score_by_shared_id(pairs: DataFrame, id_sets: DataFrame) -> DataFrame:
    """``line`` True when both keys have newest rows sharing an id."""
    s1 = id_sets.select(F.col("pkey").alias("key1"), F.col("ids").alias("_ids1"))
    s2 = id_sets.select(F.col("pkey").alias("key2"), F.col("ids").alias("_ids2"))
    joined = pairs.join(s1, "key1", "left").join(s2, "key2", "left")
    hit = F.coalesce(F.arrays_overlap("_ids1", "_ids2"), F.lit(False))
    return joined.select(
        "pair_set",
        numeric_id("input_id").alias("input_id"),
        F.when(hit, "True").otherwise("False").alias("line"),
    )


def start_score_pairs_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    records: DataFrame,
    target: str,
    checkpoint: str,
    file_format: str = "parquet",
    files_per_trigger: int = 1,
    available_now: bool = False,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Start a stream that reads pair files under ``source`` with a fixed
    ``schema``, scores each pair against the fixed record table (stream-static
    joins) and appends the answers, partitioned by pair set, to ``target``.
    The checkpoint makes a restart lose or repeat no pair."""
    # Stored once, so that no micro-batch reads the record table.
    id_sets = materialize(latest_id_sets(records), new_run_dir(spark, "newest-ids"))
    stream = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(source)
    )
    writer = (
        score_by_shared_id(stream, id_sets)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("pair_set")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(target)


def stream_score_pairs(
    spark: SparkSession,
    source: str,
    schema: StructType,
    records: DataFrame,
    target: str,
    checkpoint: str,
    file_format: str = "parquet",
    files_per_trigger: int = 1,
) -> DataFrame:
    """Score every pair file that has arrived under ``source`` (resuming from
    ``checkpoint``), then return all answers so far."""
    query = start_score_pairs_stream(
        spark, source, schema, records, target, checkpoint, file_format, files_per_trigger, available_now=True
    )
    query.awaitTermination()
    return spark.read.parquet(target).select("pair_set", "input_id", "line")
