"""Reports over the clean monthly layer: totals, trailing windows,
dashboard slices, dense heatmaps, pivots and rankings.

Two null rules apply, as in the published reports: plain SQL totals keep
a null sum when every value is null; dashboard figures read such sums as 0.
Dense grids (every district or region against every month) are built by
exploding the bounded set of observed months onto each key - a scalar
subquery, not a join - and then left-joining the sums. The sums are kept
once, so the rows behind them are read once.
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.functions.text import integer_or_null, month_number
from hazardlens.session import cut_lineage, run_dir


def _zero_sum(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _null_sum(c: str):
    return F.sum(c).cast("bigint")


def window_start(as_of: dt.date, months_back: int):
    """First day of ``as_of``'s month minus ``months_back`` months."""
    return F.add_months(F.trunc(F.lit(as_of), "month"), -int(months_back))


def trailing(clean: DataFrame, as_of: dt.date, months_back: int) -> DataFrame:
    """Rows with month_start on or after the window start, no upper bound."""
    return clean.where(F.col("month_start") >= window_start(as_of, months_back))


def monthly_totals(clean: DataFrame) -> DataFrame:
    """Events and deaths per month_start; an all-null sum stays null."""
    return (clean.groupBy("month_start")
            .agg(_null_sum("events").alias("events"), _null_sum("fatalities").alias("fatalities")))


def trailing_month_totals(clean: DataFrame, as_of: dt.date, months_back: int = 12) -> DataFrame:
    """Totals per month over the current month and the ``months_back``
    before it (thirteen calendar months by default)."""
    return monthly_totals(trailing(clean, as_of, months_back))


def dashboard_slice(clean: DataFrame, as_of: dt.date, months: int = 12,
                    admin1: str = "All") -> DataFrame:
    """Recent rows, cut to the last ``months`` months counted back from the
    data's own latest month (found before the optional region filter)."""
    if not 3 <= int(months) <= 12:
        raise ValueError("months must be between 3 and 12")
    recent = trailing(clean, as_of, 11)
    latest = recent.select(F.max("month_start")).scalar()
    out = recent.where(F.col("month_start") >= F.add_months(latest, -(int(months) - 1)))
    if admin1 != "All":
        out = out.where(F.col("admin1") == F.lit(admin1))
    return out.select("_row_hash", "month_start", "admin1", "admin2", "events", "fatalities")


def headline_totals(slice_: DataFrame) -> DataFrame:
    """One row: total events and deaths, 0 for an empty slice."""
    return slice_.agg(_zero_sum("events").alias("events"),
                      _zero_sum("fatalities").alias("fatalities"))


def slice_monthly_totals(slice_: DataFrame) -> DataFrame:
    return (slice_.groupBy("month_start")
            .agg(_zero_sum("events").alias("events"), _zero_sum("fatalities").alias("fatalities")))


def monthly_long(totals: DataFrame) -> DataFrame:
    """One row per month and measure."""
    return totals.unpivot("month_start", ["events", "fatalities"], "metric", "count")


def dense_grid(rows: DataFrame, key: str, value: str, drop_null_keys: bool) -> DataFrame:
    """Sum ``value`` for every observed key in every observed month; 0 for
    empty pairs. The month set is small (bounded by the window), so it is
    carried as a scalar array and exploded per key."""
    if drop_null_keys:
        rows = rows.where(F.col(key).isNotNull())
    sums = cut_lineage(rows.groupBy(key, "month_start").agg(_zero_sum(value).alias(value)))
    months = sums.select(F.array_sort(F.collect_set("month_start"))).scalar()
    grid = (sums.select(F.col(key).alias("_key")).distinct()
            .select("_key", F.explode(months).alias("_month")))
    cond = F.col("_key").eqNullSafe(F.col(key)) & (F.col("_month") == F.col("month_start"))
    return (grid.join(sums, cond, "left")
            .select(F.col("_key").alias(key), F.col("_month").alias("month_start"),
                    F.coalesce(value, F.lit(0)).cast("bigint").alias(value)))


def district_heatmap(slice_: DataFrame) -> DataFrame:
    return dense_grid(slice_, "admin2", "events", drop_null_keys=True)


def ranked(df: DataFrame, order: list, n: int | None) -> DataFrame:
    """Attach a 1-based rank in ``order``; keep the first ``n``.

    The frame ranked here is already reduced to one row per key of a
    bounded domain (regions, districts, months), and a top-n is cut by
    Spark's take-ordered before the window sees it.
    """
    if n is not None:
        df = df.orderBy(*order).limit(int(n))
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_districts(slice_: DataFrame, n: int = 10) -> DataFrame:
    if not 5 <= int(n) <= 20:
        raise ValueError("n must be between 5 and 20")
    sums = (slice_.where(F.col("admin2").isNotNull()).groupBy("admin2")
            .agg(_zero_sum("events").alias("events")))
    return ranked(sums, [F.col("events").desc(), F.col("admin2").asc()], n)


def region_list(clean: DataFrame, as_of: dt.date) -> DataFrame:
    regions = (trailing(clean, as_of, 11).where(F.col("admin1").isNotNull())
               .select("admin1").distinct())
    return ranked(regions, [F.col("admin1").asc()], None)


def region_event_pivot(clean: DataFrame, as_of: dt.date) -> DataFrame:
    """Every region (null is one) against every observed month of the
    recent window, events summed, gaps 0."""
    return dense_grid(trailing(clean, as_of, 11), "admin1", "events", drop_null_keys=False)


def region_fatality_ranking(clean: DataFrame, as_of: dt.date) -> DataFrame:
    """Deaths per region and month over thirteen months, regions ranked by
    their total (ties by name, null last)."""
    grid = dense_grid(trailing(clean, as_of, 12), "admin1", "fatalities", drop_null_keys=False)
    totals = grid.groupBy(F.col("admin1").alias("_region")).agg(
        F.sum("fatalities").cast("bigint").alias("total"))
    ranks = ranked(totals, [F.col("total").desc(), F.col("_region").asc_nulls_last()], None)
    return (grid.join(ranks, grid["admin1"].eqNullSafe(ranks["_region"]))
            .select("admin1", F.date_format("month_start", "yyyy-MM").alias("month"),
                    "fatalities", "total", "rank"))


def top_regions(clean: DataFrame, as_of: dt.date, n: int = 10) -> DataFrame:
    sums = (trailing(clean, as_of, 11).groupBy("admin1")
            .agg(_null_sum("events").alias("events"), _null_sum("fatalities").alias("fatalities")))
    return ranked(sums, [F.col("events").desc_nulls_first(), F.col("admin1").asc_nulls_first()], n)


def top_months(totals: DataFrame, n: int = 10) -> DataFrame:
    return ranked(totals, [F.col("events").desc_nulls_last(), F.col("month_start").asc()], n)


def national_series_tidy(sheet: DataFrame) -> DataFrame:
    """The national sheet with numeric year and month, nullable counts,
    ranked by country, year, month. Any unreadable month or year fails
    the job; all such rows are in the table that the error names."""
    month = month_number("month")
    year = integer_or_null("year", "int")
    bad = sheet.where(month.isNull() | year.isNull())
    if not bad.isEmpty():
        path = run_dir(sheet.sparkSession, "national_series_rejects")
        bad.write.parquet(path)
        raise ValueError(f"unreadable month or year in the rows at {path}")
    tidy = sheet.select("country", year.alias("year"), month.alias("month"),
                        integer_or_null("events").alias("events"),
                        integer_or_null("fatalities").alias("fatalities"))
    order = [F.col("country"), F.col("year"), F.col("month"),
             F.col("events").asc_nulls_first(), F.col("fatalities").asc_nulls_first()]
    return with_place(tidy, order, "rank")


def with_place(df: DataFrame, order: list, name: str) -> DataFrame:
    """``df`` with each row's place (from 1) in ``order``, without bringing all rows to one task.

    Rows are dealt to ranges of the order; a row's place is its number within its
    range plus the rows of all ranges before. Only one count per range meets in one place.
    """
    dealt = cut_lineage(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = sorted(dealt.groupBy("_range").count().collect())
    before = accumulate((r["count"] for r in sizes), initial=0)
    starts = df.sparkSession.createDataFrame([(r["_range"], n) for r, n in zip(sizes, before)], "_range int, _before long")
    number = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (dealt.withColumn("_number", number).join(F.broadcast(starts), "_range")
            .select(*df.columns, (F.col("_before") + F.col("_number")).cast("int").alias(name)))
