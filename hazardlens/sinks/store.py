"""Published tables with atomic, multi-table commits on plain Parquet.

Parquet overwrite is not atomic, so a table is a set of immutable
directories written by Spark, and a *group* of tables is made current by
one small commit record naming those directories. A commit record is
written by Spark's own commit protocol into a fresh directory and is
visible whole or not at all; readers take the newest. So:

* a failed write never touches the current tables (no record is written);
* tables of one group switch together (one record names them all);
* an append adds a directory without rewriting the table.

A group must have one writer at a time: of two that start from the same record,
the later commit would undo the changes of the earlier one. A commit that finds a
newer record than it started from fails with ``ConcurrentCommitError``.

Layout under ``root``::

    <group>/<table>/<version>/part-*.parquet
    <group>/_commits/version=<version>/part-*.json
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class ConcurrentCommitError(RuntimeError):
    """Another writer has changed the group since this commit began."""


class TableStore:
    """Groups of published tables under a shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self, group: str) -> str:
        return f"{self.root}/{group}/_commits"

    def _newest(self, group: str) -> dict:
        """The newest commit record of a group, or {} when nothing is committed yet."""
        try:
            rows = (self.spark.read.schema("record string, version string")
                    .json(self._commits(group))
                    .orderBy(F.col("version").desc()).limit(1).collect())
        except Exception as exc:  # no commit folder yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return {}
            raise
        return json.loads(rows[0]["record"]) if rows else {}

    def manifest(self, group: str) -> dict:
        """The current tables of a group: {table: {"paths": [...], "schema": ddl}}."""
        return self._newest(group).get("tables", {})

    def exists(self, group: str, table: str) -> bool:
        return table in self.manifest(group)

    def read(self, group: str, table: str) -> DataFrame:
        entry = self.manifest(group).get(table)
        if entry is None:
            raise KeyError(f"no published table {group}/{table}")
        if not entry["paths"]:
            return self.spark.createDataFrame([], entry["schema"])
        return self.spark.read.schema(entry["schema"]).parquet(*entry["paths"])

    def read_parts(self, group: str, table: str, values) -> DataFrame:
        """Only the given partitions of a table written by ``rewrite``."""
        entry = self.manifest(group).get(table) or {}
        paths = [path for v, path in entry.get("parts", {}).items() if v in set(values)]
        if not paths:
            return self.spark.createDataFrame([], entry["schema"]) if entry else None
        return self.spark.read.schema(entry["schema"]).parquet(*paths)

    def commit(self, group: str, replace: dict | None = None, append: dict | None = None,
               partition_by: dict | None = None, rewrite: dict | None = None,
               current: dict | None = None) -> dict:
        """Write new data, then publish all changes of the group at once.

        ``replace`` maps table names to DataFrames that become the whole
        table; ``append`` maps names to DataFrames added to it; ``rewrite``
        maps names to ``(df, column, values)``: the partitions ``values`` of
        ``column`` are replaced by the rows of ``df`` and all other
        partitions are kept as they are. ``current`` maps names in ``rewrite`` to
        the one partition that readers see from now on.
        """
        replace, append, partition_by = replace or {}, append or {}, partition_by or {}
        rewrite = rewrite or {}
        begun = self._newest(group)
        tables = dict(begun.get("tables", {}))
        version = new_version()
        for name, (df, column, values) in rewrite.items():
            path = f"{self.root}/{group}/{name}/{version}"
            df.write.mode("errorifexists").partitionBy(column).parquet(path)
            written = [r[0] for r in df.select(column).distinct().collect()]
            old = tables.get(name, {}).get("parts", {})
            parts = {v: p for v, p in old.items() if v not in set(values)}
            parts.update({v: f"{path}/{column}={v}" for v in written})
            if current and name in current:
                parts = {v: p for v, p in parts.items() if v == current[name]}
            tables[name] = {"paths": sorted(parts.values()), "parts": parts,
                            "schema": _ddl(df.drop(column))}
        for name, df in list(replace.items()) + list(append.items()):
            path = f"{self.root}/{group}/{name}/{version}"
            writer = df.write.mode("errorifexists")
            if name in partition_by:
                writer = writer.partitionBy(*partition_by[name])
            writer.parquet(path)
            if name in replace or name not in tables:
                tables[name] = {"paths": [path], "schema": _ddl(df)}
            else:
                tables[name] = {"paths": tables[name]["paths"] + [path],
                                "schema": tables[name]["schema"]}
        if self._newest(group).get("version") != begun.get("version"):
            raise ConcurrentCommitError(f"{group} was changed by another writer; its tables stay as that one left them")
        record = json.dumps({"version": version, "tables": tables})
        (self.spark.createDataFrame([(record,)], "record string").coalesce(1)
         .write.mode("errorifexists").json(f"{self._commits(group)}/version={version}"))
        return tables


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
