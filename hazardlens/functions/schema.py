"""Schema checks and shared column lists."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

_IDENT = r"[A-Za-z_][A-Za-z0-9_]*"
_TABLE_NAME = re.compile(rf"^{_IDENT}(\.{_IDENT})?$")

# Columns of the landed event feed, in stored order.
FEED_COLUMNS = [
    "event_id", "event_id_cnty", "event_date", "year", "event_type", "sub_event_type",
    "actor1", "actor2", "iso", "country", "region", "admin1", "admin2", "location",
    "latitude", "longitude", "geo_precision", "source", "notes", "fatalities",
    "timestamp", "pull_id", "pulled_at",
]


def require_columns(df: DataFrame, names) -> DataFrame:
    """Fail with the sorted list of missing columns; no Spark job runs."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def validate_table_name(name: str) -> str:
    """Accept ``table`` or ``schema.table`` made of letters, digits and
    underscores, not starting with a digit."""
    if not isinstance(name, str) or not _TABLE_NAME.match(name):
        raise ValueError(f"invalid table name: {name!r}")
    return name
