"""Event feed: current events, cleaning, country-month counts, pulls.

The feed lands a 14-day window per pull, so one event recurs in several
pulls, sometimes revised. Every job downstream reads the *current* events:
one row per ``event_id``, the latest pulled version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardlens.functions.schema import FEED_COLUMNS, require_columns
from hazardlens.functions.text import (decimal_or_null, integer_or_null, iso_date,
                                       lenient_whole_number, strip_ws)

ROLLUP_SCHEMA = T.StructType([
    T.StructField("iso", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("events", T.LongType()),
    T.StructField("fatalities", T.LongType()),
])


def version_order() -> list:
    """Newest version first: pulled_at, then pull_id, then the feed's own
    update time read as an integer (null lowest)."""
    return [F.col("pulled_at").desc(), F.col("pull_id").desc(),
            integer_or_null("timestamp").desc_nulls_last()]


def latest_versions(feed: DataFrame) -> DataFrame:
    """One row per event_id: its latest pulled version, columns unchanged.

    A single shuffle on event_id; Spark pushes the rank-1 filter below the
    exchange (window group limit), so each map task keeps only its own
    newest row per event before shuffling. Events recur in a handful of
    pulls, so no group is large. Rows still tied are identical copies.
    """
    w = Window.partitionBy("event_id").orderBy(*version_order())
    return (feed.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def merge_pulls(current: DataFrame, pulls: DataFrame) -> DataFrame:
    """Upsert landed pulls into the current events table.

    Idempotent and order-free: merging a pull twice, or pulls in any
    batches and order, gives the same rows.
    """
    return latest_versions(current.select(*FEED_COLUMNS)
                           .unionByName(pulls.select(*FEED_COLUMNS)))


def clean_events(current: DataFrame, keep: tuple = ()) -> DataFrame:
    """Drop undated or uncoded rows; normalise codes and names; read
    fatalities leniently; add the columns in ``keep``. Missing ``event_id``/``country``/``fatalities``
    columns are read as null."""
    require_columns(current, ["iso", "event_date"])
    country = F.col("country") if "country" in current.columns else F.lit(None).cast("string")
    fat = F.col("fatalities") if "fatalities" in current.columns else F.lit(None).cast("string")
    iso = F.upper(strip_ws("iso"))
    date = iso_date("event_date")
    return (current
            .where(F.col("iso").isNotNull() & date.isNotNull())
            .select(
                F.col("event_id") if "event_id" in current.columns
                else F.lit(None).cast("long").alias("event_id"),
                iso.alias("iso"),
                strip_ws(F.coalesce(country, iso)).alias("country"),
                date.alias("event_date"),
                F.year(date).alias("year"),
                F.month(date).alias("month"),
                lenient_whole_number(fat).alias("fatalities"),
                *keep,
            ))


def monthly_rollup(cleaned: DataFrame, by: tuple = ()) -> DataFrame:
    """Events (row count) and summed fatalities per iso, country, year, month,
    for each value of the columns in ``by``.

    Partial aggregation runs map-side, so only one row per group and task
    is shuffled; the group count is bounded by countries x months.
    """
    out = (cleaned.groupBy(*by, "iso", "country", "year", "month")
           .agg(F.count(F.lit(1)).alias("events"), F.sum("fatalities").alias("fatalities")))
    return out.select(*by, *[F.col(f.name).cast(f.dataType) for f in ROLLUP_SCHEMA.fields])


def country_series(rollup: DataFrame, iso: str) -> DataFrame:
    """One country's months in time order, every country spelling kept.

    The window runs over one country's months only (a bounded set).
    """
    w = Window.orderBy("year", "month", "country")
    return (rollup.where(F.col("iso") == F.lit(iso))
            .select("country", "year", "month", "events", "fatalities")
            .withColumn("rank", F.row_number().over(w).cast("int")))


def country_list(codes: DataFrame) -> DataFrame:
    """Country names sorted in byte order, repeats kept, ranked 1..n.

    The country table is a small dimension, so one ordered window is fine.
    """
    w = Window.orderBy(F.col("country"), F.col("iso"), F.col("iso3"))
    return codes.select("country", F.row_number().over(w).cast("int").alias("rank"))


def name_resolution(spark: SparkSession, codes: DataFrame, aliases: DataFrame,
                    names: list[str]) -> DataFrame:
    """Resolve requested names: an exact country name first, then a region
    alias, else missing. One row per position in ``names``.

    Besides those columns it carries ``iso3`` and ``region_name`` of
    the match, used to filter a pull.
    """
    req = spark.createDataFrame([(i, n) for i, n in enumerate(names)],
                                "item int, name string")
    countries = (codes.groupBy("country")
                 .agg(F.min("iso").alias("iso"), F.min("iso3").alias("iso3")))
    regions = aliases.select(F.col("alias"), F.col("region_code"), F.col("region_name"))
    joined = (req
              .join(countries, req["name"] == countries["country"], "left")
              .join(regions, req["name"] == regions["alias"], "left"))
    kind = (F.when(F.col("country").isNotNull(), F.lit("country"))
            .when(F.col("alias").isNotNull(), F.lit("region"))
            .otherwise(F.lit("missing")))
    code = (F.when(F.col("country").isNotNull(), F.col("iso"))
            .when(F.col("alias").isNotNull(), F.col("region_code").cast("string")))
    return joined.select(
        "item", "name", kind.alias("kind"), code.alias("code"),
        F.when(F.col("country").isNotNull(), F.col("iso3")).alias("iso3"),
        F.when(F.col("country").isNull() & F.col("alias").isNotNull(),
               F.col("region_name")).alias("region_name"))


def require_resolved(resolution: DataFrame) -> DataFrame:
    """Refuse a pull when any requested name is missing, listing them."""
    missing = [r["name"] for r in
               resolution.where(F.col("kind") == "missing").select("name").distinct().collect()]
    if missing:
        raise ValueError(f"names match no country or region: {', '.join(sorted(missing))}")
    return resolution


def pull_selection(current: DataFrame, resolution: DataFrame, as_of: dt.date,
                   days_back: int = 14) -> DataFrame:
    """Current events a pull would fetch: a resolved country or region,
    dated from ``as_of - days_back`` to ``as_of`` inclusive. No cap.

    The resolved keys are bounded by the requested names, so they are
    broadcast.
    """
    isos = (resolution.where(F.col("iso3").isNotNull())
            .select(F.col("iso3").alias("_iso3")).distinct())
    regions = (resolution.where(F.col("region_name").isNotNull())
               .select(F.col("region_name").alias("_region")).distinct())
    date = iso_date("event_date")
    start = F.date_sub(F.lit(as_of), days_back)
    dated = (current.where(date.between(start, F.lit(as_of)))
             .withColumn("_iso_key", F.upper(strip_ws("iso"))))
    sel = (dated
           .join(F.broadcast(isos), F.col("_iso_key") == F.col("_iso3"), "left")
           .join(F.broadcast(regions), F.col("region") == F.col("_region"), "left")
           .where(F.col("_iso3").isNotNull() | F.col("_region").isNotNull()))
    return sel.select(*FEED_COLUMNS)


def event_points(current: DataFrame, keep: tuple = ()) -> DataFrame:
    """event_id, parsed event_date, and the point (lon, lat) when both
    coordinates are valid decimal degrees, else null; plus ``keep``."""
    # The texts are read in a step of their own, as each coordinate is used several times.
    read = current.select("*", decimal_or_null("longitude").alias("_lon"), decimal_or_null("latitude").alias("_lat"))
    ok = F.col("_lon").between(-180.0, 180.0) & F.col("_lat").between(-90.0, 90.0)
    point = F.when(ok, F.struct(F.col("_lon").alias("lon"), F.col("_lat").alias("lat")))
    if "geom" in current.columns:
        point = F.coalesce(F.col("geom"), point)
    return read.select("event_id", iso_date("event_date").alias("event_date"),
                       point.alias("geom"), *keep)
