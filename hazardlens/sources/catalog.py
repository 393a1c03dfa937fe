"""Catalog documents: resource search, the preferred download per
package and change detection against the download manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_documents(packages: DataFrame) -> DataFrame:
    """Each package's latest fetched document."""
    w = Window.partitionBy("package_id").orderBy(F.col("fetched_at").desc())
    return (packages.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("package_id", F.col("result")["name"].alias("dataset"),
                    F.col("result")["resources"].alias("resources")))


def resource_search(packages: DataFrame, pattern: str = "monthly") -> DataFrame:
    """Resources of the latest documents whose name matches ``pattern``
    (a case-insensitive regular expression, anywhere in the name), with
    the file name each would be saved under."""
    res = latest_documents(packages).select("dataset", F.explode("resources").alias("r"))
    return (res.where(F.coalesce(F.col("r")["name"].rlike("(?i)" + pattern), F.lit(False)))
            .select("dataset", F.col("r")["id"].alias("resource_id"), F.col("r")["name"].alias("name"),
                    F.col("r")["url"].alias("url"),
                    F.substring_index(F.col("r")["url"], "/", -1).alias("file_name")))


def _version(r):
    lm = r["last_modified"]
    return F.when(lm.isNull() | (lm == ""), r["revision_timestamp"]).otherwise(lm)


def _with_choice(packages: DataFrame, hint: str) -> DataFrame:
    """Latest documents with the resource to download, ``r``, null if there is none."""
    docs = latest_documents(packages)
    by_name = F.filter("resources", lambda r: F.coalesce(
        F.lower(r["url"]).endswith(".csv") & F.lower(r["name"]).contains(hint.lower()),
        F.lit(False)))
    by_format = F.filter("resources", lambda r: F.coalesce(F.lower(r["format"]) == "csv",
                                                           F.lit(False)))
    return docs.withColumn("r", F.coalesce(F.get(by_name, 0), F.get(by_format, 0)))


def preferred_resources(packages: DataFrame, hint: str = "admin2 by month") -> DataFrame:
    """Per package, the first resource (list order) with a '.csv' url and a
    name containing ``hint``, else the first of format 'csv', ignoring
    case; packages without either give no row (see ``unresolved_packages``)."""
    return (_with_choice(packages, hint).where(F.col("r").isNotNull())
            .select("dataset", F.col("r")["id"].alias("resource_id"),
                    F.col("r")["name"].alias("name"), F.col("r")["url"].alias("url"),
                    F.col("r")["format"].alias("format"), _version(F.col("r")).alias("version")))


def unresolved_packages(packages: DataFrame, hint: str = "admin2 by month") -> DataFrame:
    """Packages whose latest document offers no usable resource."""
    return _with_choice(packages, hint).where("r is null").select("dataset", "package_id")


def changed_resources(preferred: DataFrame, manifest: DataFrame) -> DataFrame:
    """Preferred resources whose version differs from the manifest's (two
    nulls count as equal), as manifest rows to download and record."""
    m = manifest.select(F.col("dataset").alias("_d"), F.col("resource_id").alias("_r"),
                        F.col("last_modified").alias("_v"))
    cond = ((preferred["dataset"] == m["_d"]) & (preferred["resource_id"] == m["_r"])
            & preferred["version"].eqNullSafe(m["_v"]))
    return (preferred.join(m, cond, "left_anti")
            .select("dataset", "resource_id", F.col("version").alias("last_modified"),
                    F.col("url").alias("download_url")))


def updated_manifest(manifest: DataFrame, changed: DataFrame, recorded_at) -> DataFrame:
    """The manifest after recording ``changed``: their rows replace earlier
    rows of the same dataset and resource; all other rows stay."""
    kept = manifest.join(changed.select("dataset", "resource_id"),
                         ["dataset", "resource_id"], "left_anti")
    return kept.unionByName(changed.withColumn("recorded_at",
                                               F.lit(recorded_at).cast("timestamp")))
