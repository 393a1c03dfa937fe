"""Exported event files: header CSVs, read as text and cast by the cleaning operators,
so a malformed value never fails the scan itself."""

from __future__ import annotations

import csv

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hazardlens.functions.schema import require_columns
from hazardlens.sinks.exports import CSV_OPTIONS


def csv_headers(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """The distinct header lines of the files below ``paths``, each with its files.

    Only these lines and the file names reach Spark's driver.
    """
    lines = spark.read.text(paths).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"))
    heads = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "line").alias("head"))
    return {r["head"]: r["files"] for r in heads.groupBy("head").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()}


def read_event_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """Header CSVs of events, every value as text; an empty cell is null.

    Columns are matched by name in each file, so their order may differ and a
    file may lack some. ``iso`` and ``event_date`` must be there: files without
    them fail, with the missing columns listed, before any event is read. A missing path
    fails with FileNotFoundError. Values keep their quotes, line breaks and outer blanks.
    """
    try:
        headers = csv_headers(spark, list(paths))
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(", ".join(paths)) from missing
        raise
    events = spark.createDataFrame([], "iso string, event_date string")
    for head, files in sorted(headers.items()):
        names = next(csv.reader([head.removeprefix("\ufeff")]))
        schema = StructType([StructField(name, StringType()) for name in names])
        rows = require_columns(spark.read.options(**CSV_OPTIONS, multiLine=True).schema(schema).csv(files), ["iso", "event_date"])
        filled = rows.select(*[F.when(F.col(f"`{name}`") != "", F.col(f"`{name}`")).alias(name) for name in names])
        events = events.unionByName(filled, allowMissingColumns=True)
    return events
