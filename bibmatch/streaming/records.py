"""Clean record files continuously as shard files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators.cleaning import clean_records
from ..plans.sqltext import CLEAN_COLUMNS


def start_clean_records_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    lookups: dict[str, DataFrame],
    target: str,
    checkpoint: str,
    file_format: str = "parquet",
    files_per_trigger: int = 1,
    available_now: bool = False,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Start a stream that reads record files under ``source`` (a folder or
    glob) with a fixed ``schema``, cleans each row against the fixed lookups
    and appends it to the parquet table at ``target``.

    Progress lives in ``checkpoint``: the file sink commits each micro-batch
    once, so a restart with the same checkpoint neither loses nor repeats
    rows.  ``available_now`` processes what has arrived and stops; otherwise
    a micro-batch runs every ``interval``."""
    stream = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(source)
    )
    cleaned = clean_records(stream, lookups).select(*CLEAN_COLUMNS)
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(target)


def stream_clean_records(
    spark: SparkSession,
    source: str,
    schema: StructType,
    lookups: dict[str, DataFrame],
    target: str,
    checkpoint: str,
    file_format: str = "parquet",
    files_per_trigger: int = 1,
) -> DataFrame:
    """Clean every record file that has arrived under ``source`` (resuming
    from ``checkpoint``), then return the cleaned table."""
    query = start_clean_records_stream(
        spark, source, schema, lookups, target, checkpoint, file_format, files_per_trigger, available_now=True
    )
    query.awaitTermination()
    return spark.read.parquet(target)
