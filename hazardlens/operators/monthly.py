"""District-month workbooks: tidy rows, raw layer, staging and clean layers.

Workbook rows land as text. Two shapes are derived from them:

* the *tidy district table* (numeric month, trimmed names, zero-filled
  measures) and its country-month totals per file;
* the *raw monthly layer* (month name kept, nullable measures, a month
  start date), which is hashed, appended to staging and promoted to the
  de-duplicated clean layer that dashboards read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.functions.schema import require_columns
from hazardlens.functions.text import (integer_or_null, is_blank_or_integer, is_integer_text,
                                       month_number, strip_ws)

WORKBOOK_COLUMNS = ["country", "admin1", "admin2", "iso3", "admin2_pcode", "admin1_pcode",
                    "month", "year", "events", "fatalities"]
ROW_KEYS = ["file_name", "sheet_row"]
# Separator joining the parts of a raw row's content hash (U+2016).
HASH_SEPARATOR = "‖"
RAW_COLUMNS = ["file_name", "sheet_row", "landed_at", "event_month", "event_year", "admin1",
               "admin2", "events", "fatalities", "month_start"]
CLEAN_COLUMNS = ["_row_hash", "id", "event_month", "event_year", "admin1", "admin2", "events",
                 "fatalities", "month_start", "_loaded_at"]


def normalise_headers(df: DataFrame) -> DataFrame:
    """Header names stripped, lower-cased, inner spaces as underscores."""
    return df.toDF(*["_".join(c.strip().lower().split(" ")) for c in df.columns])


def _readable(df: DataFrame):
    """Reason a workbook row cannot be read, or null when it can."""
    return (F.when(month_number("month").isNull(), F.lit("month"))
            .when(~is_integer_text("year") | integer_or_null("year", "int").isNull(), F.lit("year"))
            .when(~is_blank_or_integer("events"), F.lit("events"))
            .when(~is_blank_or_integer("fatalities"), F.lit("fatalities")))


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Quarantine: rows with an unreadable month, year or measure, with the
    bad values and the first failing column."""
    return (rows.withColumn("reason", _readable(rows)).where(F.col("reason").isNotNull())
            .select(*ROW_KEYS, "month", "year", "events", "fatalities", "reason"))


def district_month_tidy(rows: DataFrame, keep: tuple = ()) -> DataFrame:
    """Readable workbook rows as the typed district table, plus the columns in ``keep``.

    Text columns trimmed of all white space (null stays null), ``iso3``
    upper-cased, month 1..12, null or empty measures as 0. Repeats kept.
    """
    rows = normalise_headers(rows)
    require_columns(rows, ROW_KEYS + WORKBOOK_COLUMNS)
    ok = rows.where(_readable(rows).isNull())
    zero = F.lit(0).cast("bigint")
    return ok.select(
        "file_name", "sheet_row",
        strip_ws("country").alias("country"),
        F.upper(strip_ws("iso3")).alias("iso3"),
        strip_ws("admin1").alias("admin1"),
        strip_ws("admin1_pcode").alias("admin1_pcode"),
        strip_ws("admin2").alias("admin2"),
        strip_ws("admin2_pcode").alias("admin2_pcode"),
        month_number("month").alias("month"),
        integer_or_null("year", "int").alias("year"),
        F.coalesce(integer_or_null("events"), zero).alias("events"),
        F.coalesce(integer_or_null("fatalities"), zero).alias("fatalities"),
        *keep,
    )


def district_country_totals(tidy: DataFrame) -> DataFrame:
    """Country-month sums per workbook file (each file is a full snapshot,
    so files are never summed together)."""
    return (tidy.groupBy("file_name", F.col("iso3").alias("iso"), "year", "month")
            .agg(F.sum("events").cast("bigint").alias("events"),
                 F.sum("fatalities").cast("bigint").alias("fatalities")))


def monthly_raw_tidy(rows: DataFrame) -> DataFrame:
    """Readable workbook rows as the raw monthly layer: month name kept
    (trimmed), admin names as stored, nullable measures, month start."""
    rows = normalise_headers(rows)
    require_columns(rows, ROW_KEYS + ["landed_at", "admin1", "admin2", "month", "year",
                                      "events", "fatalities"])
    ok = rows.where(_readable(rows).isNull())
    year = integer_or_null("year", "int")
    return ok.select(
        "file_name", "sheet_row", "landed_at",
        strip_ws("month").alias("event_month"),
        year.alias("event_year"),
        "admin1", "admin2",
        integer_or_null("events").alias("events"),
        integer_or_null("fatalities").alias("fatalities"),
        F.make_date(year, month_number("month"), F.lit(1)).alias("month_start"),
    )


def row_hash(month_col="event_month", year_col="event_year", admin2_col="admin2",
             fatalities_col="fatalities"):
    """MD5 of month name, year, district and fatalities (null as 0), joined
    by U+2016; a null part is left out with its separator."""
    return F.md5(F.concat_ws(HASH_SEPARATOR, F.col(month_col),
                             F.col(year_col).cast("string"), F.col(admin2_col),
                             F.coalesce(F.col(fatalities_col), F.lit(0)).cast("string")))


def staging_rows(raw: DataFrame, loaded_at=None) -> DataFrame:
    """Raw rows stamped with their content hash and load time (the file's
    landed_at unless given) and the load date used to partition staging."""
    at = F.col("landed_at") if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    return (raw.withColumn("_row_hash", row_hash())
            .withColumn("_loaded_at", at))


def first_loaded(staging: DataFrame) -> DataFrame:
    """One staged row per content hash: from the first-loaded file (by load
    time, then file name), the least sheet row there.

    A hash recurs once per file that repeats it; the rank-1 filter is
    applied map-side before the shuffle, so a hot hash costs one row per
    task, not one per copy.
    """
    w = Window.partitionBy("_row_hash").orderBy("_loaded_at", "file_name", "sheet_row")
    return (staging.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def promote(staging: DataFrame, clean: DataFrame | None = None, id_base=None,
            in_landing_order: bool = False) -> DataFrame:
    """New clean rows: first-loaded row per hash not already in ``clean``,
    each with a unique surrogate id above every existing one.

    Ids combine the task's partition with the row's position in it, so
    they are unique without a single-partition ranking. With ``in_landing_order``
    the rows of later files have higher ids.
    """
    fresh = first_loaded(staging)
    if clean is not None:
        fresh = fresh.join(clean.select("_row_hash"), "_row_hash", "left_anti")
        if id_base is None:
            id_base = F.coalesce(clean.select(F.max("id") + 1).scalar(), F.lit(0))
    if in_landing_order:
        fresh = fresh.orderBy("_loaded_at", "file_name", "_row_hash")
    base = F.lit(0) if id_base is None else (
        id_base if not isinstance(id_base, int) else F.lit(id_base))
    return fresh.select(
        "_row_hash",
        (base + F.monotonically_increasing_id()).cast("bigint").alias("id"),
        "event_month", "event_year", "admin1", "admin2", "events", "fatalities",
        "month_start", "_loaded_at")


def retain(staging: DataFrame, now: dt.datetime, days: int = 30) -> DataFrame:
    """Staging rows loaded no earlier than ``now`` minus ``days`` x 24 h."""
    cutoff = F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {int(days) * 24} HOURS")
    return staging.where(F.col("_loaded_at") >= cutoff)


def latest_snapshot_file(rows: DataFrame, pattern: str = "*monthly*",
                         source: str | None = None) -> DataFrame:
    """The file the loader reads by default: the greatest matching name in
    byte order (not the newest), with its landing time and row count.

    An explicit ``source`` is returned when present. The file listing is
    reduced to one row per file before ranking, so nothing large reaches
    one task.
    """
    files = rows.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"),
                                          F.count(F.lit(1)).alias("rows"))
    if source is not None:
        chosen = files.where(F.col("file_name") == F.lit(source))
        if chosen.limit(1).count() == 0:
            raise FileNotFoundError(f"no landed file named {source!r}")
        return chosen
    regex = "^" + "".join(".*" if ch == "*" else "." if ch == "?" else
                          ("\\" + ch if not ch.isalnum() else ch) for ch in pattern) + "$"
    matching = files.where(F.col("file_name").rlike(regex))
    top = matching.orderBy(F.col("file_name").desc()).limit(1)
    if top.count() == 0:
        raise FileNotFoundError(f"no landed file matches {pattern!r}")
    return top
