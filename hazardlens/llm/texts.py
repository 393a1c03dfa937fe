"""Shared helpers: Arrow batches of texts, and word splitting on bytes.

Texts travel as UTF-8 bytes. ``bytes.split()`` and ``bytes.lower()`` know only
the ASCII blanks (tab to carriage return, space) and A-Z, which is the word
and case rule of every operator here.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from hazardlens.session import ship_package, work_dir

#: Texts that a worker holds as Python objects at a time.
PART_ROWS = 2000


def each_text(docs: DataFrame, columns_of: Callable[[list], Sequence], fields: str, *,
              keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the columns in ``keep``, then ``fields``.

    ``columns_of`` gets a batch of texts (bytes, or None for null) and returns
    one sequence or Arrow array for each field. Other columns of ``docs`` are
    not read, so their names cannot clash.
    """
    ship_package(docs.sparkSession)
    source = docs.select(*[F.col(c) for c in keep], F.col(text).cast("binary").alias("_text"))
    new = StructType.fromDDL(fields)
    out = StructType([StructField(c, source.schema[i].dataType) for i, c in enumerate(keep)] + new.fields)
    types, names = list(to_arrow_schema(new).types), out.names

    def run(batches):
        for batch in (b.slice(at, PART_ROWS) for b in batches for at in range(0, len(b), PART_ROWS)):
            made = [c if isinstance(c, pa.Array) else pa.array(c, type=t)
                    for c, t in zip(columns_of(batch.column(len(keep)).to_pylist()), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *made], names=names)

    return source.mapInArrow(run, out)


def from_texts(docs: DataFrame, rows_of: Callable, schema: str, *,
               keep: Sequence[str] = (), text: str = "text", part_rows: int | None = None) -> DataFrame:
    """Any number of rows per batch: ``rows_of(texts, *kept)`` returns the columns of ``schema``.

    It gets ``part_rows`` texts at a time, by default a whole batch.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(text).cast("binary").alias("_text"), *[F.col(c) for c in keep])
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for batch in (b.slice(at, part_rows or len(b)) for b in batches
                      for at in range(0, len(b), part_rows or len(b) or 1)):
            made = rows_of(*[c.to_pylist() for c in batch.columns])
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, type=t)
                 for c, t in zip(made, arrow.types, strict=True)], names=arrow.names)

    return source.mapInArrow(run, schema)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def new_path(spark: SparkSession, name: str) -> str:
    """A new folder name in the work folder that all executors share."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that later steps
    start from files, read only their columns, and survive lost executors."""
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
