"""File exports: header CSV snapshots and GeoJSON text layers.

Writers take a destination folder; Spark writes one or more part files in
parallel and commits the folder as a whole.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Quotes inside a value are doubled, as spreadsheets expect, and blanks around it stay.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Header CSV, no index column; nested columns are not allowed."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def write_snapshots(df: DataFrame, column: str, path: str) -> str:
    """A header CSV snapshot for each value of ``column``, in the folder ``snapshot=<value>``.

    The column stays in the files as well. Null and empty text both become an empty cell.
    A very large snapshot is split into several files of its folder.
    """
    (df.withColumn("snapshot", F.col(column)).hint("rebalance", "snapshot")
     .write.partitionBy("snapshot").options(**CSV_OPTIONS, emptyValue="").csv(path))
    return path


def snapshot_name(names: list[str], as_of: dt.date) -> str:
    """File stem of a pull snapshot: the requested names and the date."""
    parts = [re.sub(r"[^A-Za-z0-9]+", "_", n).strip("_").lower() for n in names]
    return f"events_{'_'.join(p for p in parts if p)}_{as_of.isoformat()}"


def write_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> str:
    """One text line per row (for GeoJSON feature layers)."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)
    return path


def route_features(layers: DataFrame) -> DataFrame:
    """GeoJSON features of planned routes: one LineString per route, one
    Point per stop labelled by its visit order, and the route centre."""
    line = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("LineString").alias("type"),
                 F.transform("path", lambda p: F.array(p["lon"], p["lat"])).alias("coordinates")
                 ).alias("geometry"),
        F.struct(F.col("route_id"), F.col("stops"),
                 F.array(F.col("centre")["lon"], F.col("centre")["lat"]).alias("centre")
                 ).alias("properties")))
    lines = layers.select("route_id", F.lit(-1).alias("order"), line.alias("feature"))
    stops = layers.select("route_id", F.posexplode("path").alias("order", "p"))
    point = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"),
                 F.array(F.col("p")["lon"], F.col("p")["lat"]).alias("coordinates")
                 ).alias("geometry"),
        F.struct(F.col("route_id"), F.col("order"),
                 F.col("order").cast("string").alias("label")).alias("properties")))
    return lines.unionByName(stops.select("route_id", "order", point.alias("feature")))
