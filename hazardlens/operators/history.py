"""District-month figures with the time they held.

Workbook files repeat earlier months, sometimes with revised figures. A new
version opens when a file's figures differ from those of the file before it,
and holds until the next one. A file that arrives late can split a version, so
versions are always worked out from the figures of all files of a district-month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.operators import monthly

KEYS = ["admin2_pcode", "year", "month"]
FILE = ["landed_at", "file_name"]


def file_figures(rows: DataFrame) -> DataFrame:
    """Each file's figures for a district-month: those of its first readable row with a district code.

    Rows that share ``landed_at`` and ``file_name`` are one file.
    """
    tidy = monthly.district_month_tidy(rows, keep=("landed_at",)).where("admin2_pcode <> ''")
    return first_rows(tidy.select(*KEYS, *FILE, "sheet_row", "events", "fatalities"))


def first_rows(figures: DataFrame) -> DataFrame:
    """One row per district-month and file, that with the least sheet row."""
    first = F.min(F.struct("sheet_row", "events", "fatalities")).alias("first")
    return figures.groupBy(*KEYS, *FILE).agg(first).select(*KEYS, *FILE, "first.*")


def versions(figures: DataFrame) -> DataFrame:
    """Numbered versions of each district-month with ``valid_from`` and ``valid_to`` (null while it holds).

    A district-month has one row for each file that holds it.
    """
    in_time = Window.partitionBy(*KEYS).orderBy(*FILE)
    same = ((F.col("events") == F.lag("events").over(in_time))
            & (F.col("fatalities") == F.lag("fatalities").over(in_time)))
    opened = figures.withColumn("_same", F.coalesce(same, F.lit(False))).where("not _same")
    return opened.select(*KEYS, F.row_number().over(in_time).alias("version"), "events", "fatalities",
                         F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_time).alias("valid_to"))
