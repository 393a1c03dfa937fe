"""Event counts on the square tiles of web maps, from the world down to towns."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.session import cut_lineage

DEEPEST_ZOOM = 10
KEYS = ["x", "y", "month_start", "event_type"]


def tile_of(lon, lat, zoom: int) -> tuple:
    """Tile column and row of a point in the web's Mercator map, held within the map."""
    n = 1 << zoom
    x = F.floor(n * (lon + 180) / 360)
    y = F.floor(n * (1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2)
    return tuple(F.greatest(F.lit(0), F.least(F.lit(n - 1), v)).cast("int") for v in (x, y))


def event_tiles(points: DataFrame, deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """Events per zoom, tile, month and event type; empty tiles are absent.

    ``points`` has event_date, geom and event_type. Events are counted once, on the deepest
    tiles; every other zoom adds up the four tiles below each of its own.
    """
    x, y = tile_of(F.col("geom")["lon"], F.col("geom")["lat"], deepest)
    located = points.where("event_date is not null and geom is not null").select(
        x.alias("x"), y.alias("y"), F.trunc("event_date", "month").alias("month_start"), "event_type")
    level = cut_lineage(located.groupBy(*KEYS).agg(F.count("*").alias("events")))
    tiles = level.withColumn("zoom", F.lit(deepest))
    for zoom in range(deepest - 1, -1, -1):
        halved = level.withColumn("x", F.shiftright("x", 1)).withColumn("y", F.shiftright("y", 1))
        level = cut_lineage(halved.groupBy(*KEYS).agg(F.sum("events").alias("events")))
        tiles = tiles.union(level.withColumn("zoom", F.lit(zoom)))
    return tiles.select("zoom", *KEYS, "events")
