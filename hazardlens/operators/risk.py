"""Event-rate model and road risk scores.

Observations are located events counted per district polygon and month.
A Gamma-Poisson model gives each district (keyed by name) a posterior
mean monthly rate; primary roads take the rate of every district they
touch, per metre of road. Observed risk instead counts events within the
proximity radius of each road.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.functions.text import lenient_whole_number
from hazardlens.operators import feed, spatial
from hazardlens.operators.reports import window_start


def located_events(current: DataFrame, districts: DataFrame) -> DataFrame:
    """Events with a valid date and a point strictly inside a district,
    with that district's names (an inner point-in-polygon join). One
    projection of the current events carries date, deaths and point."""
    with_deaths = current.withColumn("fatalities", lenient_whole_number("fatalities"))
    dated = (feed.event_points(with_deaths, keep=("fatalities",))
             .where(F.col("event_date").isNotNull() & F.col("geom").isNotNull()))
    return spatial.locate_points(dated, districts, "inner")


def district_month_counts(located: DataFrame) -> DataFrame:
    """Events and summed deaths per district polygon and month. Names are
    taken with min() so a recomputed task picks the same ones."""
    return (located.withColumn("month_start", F.trunc("event_date", "month"))
            .groupBy("admin2_pcode", "month_start")
            .agg(F.min("admin2_name").alias("admin2_name"),
                 F.min("admin1_name").alias("admin1_name"),
                 F.count(F.lit(1)).alias("events"),
                 F.sum("fatalities").cast("bigint").alias("fatalities")))


def district_event_rates(counts: DataFrame, alpha: float = 1.0, beta: float = 1.0,
                         key: str = "admin2_name") -> DataFrame:
    """Posterior mean monthly rate per district name: (alpha + total
    events) / (beta + months with a non-null count). Null names dropped."""
    agg = (counts.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("admin2"))
           .agg(*_month_totals()))
    return _with_posterior(agg, alpha, beta)


def district_rates_by_pcode(counts: DataFrame, alpha: float = 1.0,
                            beta: float = 1.0) -> DataFrame:
    """The same posterior rate per district code, so districts that share
    a name in different provinces keep separate rates. The names shown are
    the district's own (min() of its rows). Null codes are dropped."""
    agg = (counts.where(F.col("admin2_pcode").isNotNull()).groupBy("admin2_pcode")
           .agg(F.min("admin2_name").alias("admin2_name"),
                F.min("admin1_name").alias("admin1_name"), *_month_totals()))
    return _with_posterior(agg, alpha, beta)


def _month_totals() -> list:
    """Months with a non-null count, and their summed events (0 when none)."""
    return [F.count("events").alias("months"),
            F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("total_events")]


def _with_posterior(agg: DataFrame, alpha: float, beta: float) -> DataFrame:
    """Gamma(alpha, beta) prior, Poisson months: (alpha + events) / (beta + months)."""
    return agg.withColumn("pred_rate", (F.lit(float(alpha)) + F.col("total_events"))
                          / (F.lit(float(beta)) + F.col("months")))


def rate_rmse(counts: DataFrame, rates: DataFrame, as_of: dt.date,
              months_back: int = 1) -> DataFrame:
    """Root-mean-square error of observed events against the district rate
    over the recent months; one row with rmse (null when no pairs) and n."""
    obs = counts.where(F.col("month_start") >= window_start(as_of, months_back))
    joined = obs.join(rates.select("admin2", "pred_rate"),
                      obs["admin2_name"] == rates["admin2"], "left")
    err = F.when(F.col("events").isNotNull() & F.col("pred_rate").isNotNull(),
                 F.col("events") - F.col("pred_rate"))
    return joined.agg(F.sqrt(F.avg(F.pow(err, 2))).alias("rmse"),
                      F.count(err).alias("n"))


def rate_backtest(counts: DataFrame, alpha: float = 1.0, beta: float = 1.0) -> DataFrame:
    """One row per month: how well the rates learned from all earlier months foretold it.

    ``n`` rows have a rate, those of the ``unseen`` rest have a district name without
    an earlier month; ``rmse`` is null when ``n`` is 0. A single pass keeps running
    totals per district name, which has one row for each month and district of that name.
    """
    month = F.year("month_start") * 12 + F.month("month_start")
    earlier = (Window.partitionBy("admin2_name").orderBy(month)
               .rangeBetween(Window.unboundedPreceding, -1))
    learned = F.when(F.col("admin2_name").isNotNull(), F.count("events").over(earlier))
    rate = (F.lit(float(alpha)) + F.sum("events").over(earlier)) / (F.lit(float(beta)) + learned)
    scored = counts.select("month_start", (F.col("events") - F.when(learned > 0, rate)).alias("error"))
    return (scored.groupBy("month_start")
            .agg(F.count("error").alias("n"), (F.count("*") - F.count("error")).alias("unseen"),
                 F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse")))


def _per_metre(value, length):
    return F.coalesce(value, F.lit(0.0)) / F.when(length == 0, F.lit(1.0)).otherwise(length)


def road_model_risk(measures: DataFrame, pairs: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per (primary road, touched district): the district's rate
    per metre of the whole road; a road in no district scores 0."""
    r = rates.select(F.col("admin2").alias("_rate_key"), "pred_rate")
    base = measures.join(pairs, "road_id", "left")
    return (base.join(r, base["admin2_name"] == r["_rate_key"], "left")
            .select("road_id", "lon", "lat", "length_m", "admin2_pcode",
                    F.col("admin2_name").alias("admin2"), "pred_rate",
                    _per_metre(F.col("pred_rate"), F.col("length_m")).alias("risk")))


def road_event_counts(primary: DataFrame, counts: DataFrame) -> DataFrame:
    """Near-road events per primary road, 0 when it has no count."""
    return (primary.select(F.col("id").alias("road_id"))
            .join(counts, "road_id", "left")
            .select("road_id", F.coalesce("events", F.lit(0)).cast("bigint").alias("events")))


def road_observed_risk(measures: DataFrame, counts: DataFrame) -> DataFrame:
    """Stops for routing: each road's events per metre, midpoint and length.
    A road without a count has no events."""
    return (measures.join(counts, "road_id", "left")
            .withColumn("events", F.coalesce("events", F.lit(0)).cast("bigint"))
            .select("road_id", "events", "lon", "lat", "length_m",
                    (F.col("events") / F.when(F.col("length_m") == 0, F.lit(1.0))
                     .otherwise(F.col("length_m"))).alias("risk")))
