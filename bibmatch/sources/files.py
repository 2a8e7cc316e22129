"""Readers for the exported file formats: CSV record shards and pair lists,
and JSON id-to-name lookups in either row-list or column-map layout."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.numbers import whole_number
from .storage import materialize, new_run_dir


def _csv_reader(spark: SparkSession, multi_line: bool):
    # A doubled quote escapes a quote, so ``"say ""hi"", ok"`` is one value.
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
    )


def export_headers(spark: SparkSession, path: str) -> DataFrame:
    """One row per file below ``path``: ``file``, its header line, ``export``
    and ``exported_at``.  An export is a file, or a folder of part files named
    like one (``records-1.csv/part-...``); its time is that of its last file."""
    meta = F.col("_metadata")
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        "value", meta["file_path"].alias("file"), meta["file_modification_time"].alias("time"),
        meta["file_block_start"].alias("at"), F.monotonically_increasing_id().alias("order"),
    )
    first = lines.filter("at = 0").groupBy("file").agg(F.min_by("value", "order").alias("header"), F.min("time").alias("time"))
    name = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    export = F.regexp_extract(name, r"([^/]+?)(?:/part-[^/]*)?$", 1)
    return first.select("file", "header", export.alias("export"), F.max("time").over(Window.partitionBy(export)).alias("exported_at"))


def scan_exports(spark: SparkSession, path: str, index: str, multi_line: bool = True, with_source: bool = False) -> DataFrame:
    """Read all headered CSV files below ``path`` in one scan, every column as
    text and bound by its own file's header, so files may order their columns
    differently or lack some (null there).  The unnamed index column becomes
    ``index``.  ``with_source`` adds the ``export`` and ``exported_at`` of each row.

    One job reads the headers, whatever the number of files.  ``multi_line``
    keeps quoted line breaks inside their row; a file is then read by one task,
    so large exports should be folders of part files."""
    # One row per file, a list that the planner holds anyway.
    headers = materialize(export_headers(spark, path), new_run_dir(spark, "export-headers"))
    lines = [r["header"] for r in headers.groupBy("header").agg(F.min("file").alias("f")).orderBy("f").collect()]
    if not lines:
        raise ValueError(f"no CSV export with a header in {path}")
    layouts = [[name or index for name in next(csv.reader([line]))] for line in lines]
    places = [f"_{k}" for k in range(max(map(len, layouts)))]
    rows = _csv_reader(spark, multi_line).option("recursiveFileLookup", True).schema(", ".join(f"{p} string" for p in places)).csv(path)
    source = []
    if with_source or len(layouts) > 1:
        numbers = spark.createDataFrame(list(enumerate(lines)), "_layout int, header string")
        headers = headers.join(F.broadcast(numbers), "header").select("file", "_layout", "export", "exported_at")
        rows = rows.withColumn("file", F.col("_metadata.file_path")).join(F.broadcast(headers), "file")
        source = ["export", "exported_at"] if with_source else []
    columns = []
    for name in dict.fromkeys(name for layout in layouts for name in layout):
        at = [layout.index(name) if name in layout else None for layout in layouts]
        value = F.col(places[at[0]]) if len(layouts) == 1 else F.coalesce(
            *[F.when(F.col("_layout").isin([k for k, p in enumerate(at) if p == place]), F.col(places[place])) for place in sorted({p for p in at if p is not None})]
        )
        columns.append(value.alias(name))
    return rows.select(*columns, *source)


def scan_records(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read exported CSV record shards; the unnamed first column becomes
    ``original_id``."""
    return scan_exports(spark, path, "original_id", multi_line)


def scan_pairs(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read exported pair lists (``key1``, ``key2`` and optionally ``label``).
    The unnamed first column becomes ``input_id``, kept as text so that it can
    be validated; jobs read it as a number."""
    return scan_exports(spark, path, "input_id", multi_line)


def scan_csv_typed(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV with inferred numbers and booleans (for the
    pipeline's own exports)."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", True)
        .csv(path)
    )


def scan_lookup_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array of ``{id, name}`` objects; null names are kept."""
    return spark.read.schema("id bigint, name string").option("multiLine", True).json(path)


def scan_lookup_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read a column-oriented JSON object ``{"id": {row: id}, "name": {row:
    name}}`` into ``id bigint, name string`` rows aligned by row label."""
    raw = (
        spark.read.schema("id map<string,string>, name map<string,string>")
        .option("multiLine", True)
        .json(path)
    )
    rows = raw.select(F.explode("id").alias("row", "id_text"), "name")
    return rows.select(
        whole_number("id_text").alias("id"),
        F.try_element_at("name", F.col("row")).alias("name"),
    )


def scan_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup in either layout, detected from the first non-blank
    character of the file (only its first lines are read)."""
    first = (
        spark.read.text(path)
        .select(F.substring(F.trim(F.col("value")), 1, 1).alias("c"))
        .filter(F.col("c") != "")
        .first()
    )
    if first is not None and first["c"] == "{":
        return scan_lookup_columns(spark, path)
    return scan_lookup_records(spark, path)
