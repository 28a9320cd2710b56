"""Helpers shared by the text operators: tables written between steps, and text columns as bytes."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import candlewick
from candlewick.session import scratch_path

ROWS_AT_ONCE = 256
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, for functions that run there."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(candlewick.__file__).parent
        archive = shutil.make_archive(
            f"{tempfile.mkdtemp(prefix='candlewick-package-')}/candlewick_package", "zip", package.parent, package.name
        )
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package at hand."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and return a plan that reads it.

    A lost executor then costs a re-read, not a recomputation, and later steps
    read only the columns they need.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_rows(batch: pa.RecordBatch, key: str = "doc_id", text: str = "text") -> Iterator[tuple[list, list]]:
    """Keys and UTF-8 texts (None for NULL) of a batch, a few hundred rows at a time."""
    for start in range(0, batch.num_rows, ROWS_AT_ONCE):
        part = batch.slice(start, ROWS_AT_ONCE)
        column = part.column(part.schema.get_field_index(text))
        raw = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
        yield part.column(part.schema.get_field_index(key)).to_pylist(), column.cast(raw).to_pylist()


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and return."""
    return text.split() if text else []
