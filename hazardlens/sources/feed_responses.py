"""Landed feed replies: JSON bodies turned into raw event rows."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.session import ship_package

# Event fields kept from each reply, as text.
EVENT_FIELDS = ["event_id", "event_id_cnty", "event_date", "iso", "country", "region",
                "latitude", "longitude", "fatalities", "event_type", "notes", "timestamp"]

BODY_SCHEMA = "success boolean, data array<map<string,string>>"


def text_values(body: str | None) -> str | None:
    """The reply with every event field as text: strings unchanged, numbers
    as they were written, null as null. None if the body is not a JSON object."""
    def reject(constant):
        raise ValueError(f"{constant} is not JSON")

    try:
        reply = json.loads(body or "", parse_int=Digits, parse_float=Digits, parse_constant=reject)
    except (ValueError, RecursionError):
        return None
    if not isinstance(reply, dict):
        return None
    as_text = lambda v: v if v is None or isinstance(v, str) else json.dumps(v, ensure_ascii=False)
    events = reply.get("data")
    return json.dumps({
        "success": reply.get("success") is True,
        "data": [{k: as_text(v) for k, v in e.items()} if isinstance(e, dict) else None for e in events]
        if isinstance(events, list) else None})


class Digits(str):
    """A number as written."""


def _parsed(responses: DataFrame) -> DataFrame:
    ship_package(responses.sparkSession)
    as_text = F.udf(text_values, "string", useArrow=True)
    return responses.withColumn("_b", F.from_json(as_text("body"), BODY_SCHEMA))


def _usable(df: DataFrame):
    return ((F.col("http_status") == 200) & F.col("_b").isNotNull()
            & F.coalesce(F.col("_b")["success"], F.lit(False))
            & F.col("_b")["data"].isNotNull())


def response_events(responses: DataFrame) -> DataFrame:
    """One row per element of ``data`` of each usable reply (status 200, a
    JSON object with success true and a data array), fields as text."""
    df = _parsed(responses)
    rows = (df.where(_usable(df))
            .select("response_id", "requested_at",
                    F.posexplode(F.col("_b")["data"]).alias("position", "_e")))
    return rows.select("response_id", F.col("position").cast("int").alias("position"),
                       "requested_at", *[F.col("_e")[k].alias(k) for k in EVENT_FIELDS])


def response_report(responses: DataFrame) -> DataFrame:
    """Replies that give no rows, with the reason: a failed status, a body
    that is not a usable JSON reply, or an empty data array."""
    df = _parsed(responses)
    reason = (F.when(F.col("http_status") != 200, F.lit("http status"))
              .when(F.col("_b").isNull() | F.col("_b")["data"].isNull(), F.lit("unparseable"))
              .when(~F.coalesce(F.col("_b")["success"], F.lit(False)), F.lit("not successful"))
              .when(F.size(F.col("_b")["data"]) == 0, F.lit("no events")))
    return (df.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("response_id", "http_status", "reason"))
