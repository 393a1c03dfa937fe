"""Country-month totals of three sources side by side: event feed, district workbooks, national sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.text import integer_or_null, month_number

KEYS = ["iso", "year", "month"]
SOURCES = ["feed", "workbook", "national"]
MEASURES = ["events", "fatalities"]


def feed_totals(rollup: DataFrame) -> DataFrame:
    """The feed's totals with all spellings of a country's name together."""
    return rollup.groupBy(*KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES])


def workbook_totals(totals: DataFrame, files: DataFrame) -> DataFrame:
    """The totals of the newest file that holds the country and month.

    ``totals`` has the totals per file, ``files`` (file_name, landed_at) of every row or file.
    """
    landed = files.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    newest = F.max(F.struct("landed_at", "file_name", *MEASURES)).alias("newest")
    return totals.join(landed, "file_name").groupBy(*KEYS).agg(newest).select(*KEYS, *[f"newest.{m}" for m in MEASURES])


def _national_rows(sheet: DataFrame, codes: DataFrame) -> DataFrame:
    """The sheet's rows with every code of their country, or the reason why they have no place."""
    known = codes.select(F.col("country").alias("_country"), F.col("iso3").alias("iso")).distinct()
    reason = (F.when(F.col("_year").isNull(), F.lit("unreadable year"))
              .when(F.col("_month").isNull(), F.lit("unreadable month"))
              .when(F.col("_country").isNull(), F.lit("unknown country"))
              .when(F.coalesce("iso", F.lit("")) == "", F.lit("country without a code")))
    return (sheet.withColumn("_year", integer_or_null("year", "int")).withColumn("_month", month_number("month"))
            .join(known, F.col("country") == F.col("_country"), "left").withColumn("reason", reason))


def national_totals(sheet: DataFrame, codes: DataFrame) -> DataFrame:
    """The national sheet by country code. Rows that say the same count once, others add up."""
    rows = _national_rows(sheet, codes).where("reason is null").select(
        "iso", F.col("_year").alias("year"), F.col("_month").alias("month"), *[integer_or_null(m).alias(m) for m in MEASURES])
    return rows.distinct().groupBy(*KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES])


def left_out(sheet: DataFrame, codes: DataFrame) -> DataFrame:
    """National rows that take no part, with the reason."""
    return _national_rows(sheet, codes).where("reason is not null").select(*sheet.columns, "reason")


def side_by_side(feed: DataFrame, workbook: DataFrame, national: DataFrame) -> DataFrame:
    """One row per country and month of any source, with the figures of each and the gap between the events.

    Every source has at most one row per country and month, so one grouping of all rows
    lines them up. Figures are null where a source has no row, and so is the gap with fewer than
    two figures. Rows without a country code are left out.
    """
    rows = None
    for name, totals in zip(SOURCES, (feed, workbook, national)):
        own = totals.where("iso <> '' and year is not null and month is not null").select(*KEYS, *[
            (F.col(m) if s == name else F.lit(None).cast("long")).alias(f"{s}_{m}") for m in MEASURES for s in SOURCES])
        rows = own if rows is None else rows.union(own)
    figures = [f"{s}_{m}" for m in MEASURES for s in SOURCES]
    lined_up = rows.groupBy(*KEYS).agg(*[F.max(c).alias(c) for c in figures])
    events = [F.col(f"{s}_events") for s in SOURCES]
    several = sum(e.isNotNull().cast("int") for e in events) > 1
    return lined_up.select(*KEYS, *figures, F.when(several, F.greatest(*events) - F.least(*events)).alias("events_gap"))
