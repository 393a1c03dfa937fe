"""The feed's whole cycle: from raw replies to published country-month totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.functions.text import integer_or_null, strip_ws
from hazardlens.session import cut_lineage
from hazardlens.sinks.exports import write_snapshots
from hazardlens.sinks.store import TableStore, new_version
from hazardlens.sources.feed_responses import response_events, response_report
from hazardlens.streaming import feed_stream


def newest_returned(rows: DataFrame) -> DataFrame:
    """One row per event_id: that of the latest reply, then of the feed's latest update."""
    order = Window.partitionBy("event_id").orderBy(
        F.desc("requested_at"), integer_or_null("timestamp").desc_nulls_last(), F.desc("response_id"), F.desc("position"))
    return rows.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")


def run_pull_cycle(store: TableStore, replies: DataFrame) -> DataFrame:
    """Take in the replies that the ledger does not list yet and return the country-month totals.

    Each usable reply's events are kept as a CSV snapshot. Events are merged into the
    current events, their totals corrected, and the replies entered in the ledger in one commit
    with a report of the replies that gave nothing and the rows without an event id. So a stopped
    run starts over, and a run without new replies writes nothing. The newest version of an event wins
    in any order of arrival.
    """
    held = store.manifest(feed_stream.GROUP)
    if held:
        replies = replies.join(store.read(feed_stream.GROUP, "ledger"), "response_id", "left_anti").select(*replies.columns)
        if replies.isEmpty():
            return feed_stream.country_monthly(store)
    returned = cut_lineage(response_events(replies).withColumn("event_id", strip_ws("event_id")))
    snapshots = write_snapshots(returned, "response_id", f"{store.root}/snapshots/{new_version()}")
    known = F.coalesce(F.col("event_id") != "", F.lit(False))
    feed_stream.upsert(store, returned.where(known), newest_returned, with_counts=True, append={
        "ledger": replies.select("response_id", "requested_at", F.lit(snapshots).alias("snapshots")),
        "report": response_report(replies),
        "set_aside": returned.where(~known)})
    return feed_stream.country_monthly(store)
