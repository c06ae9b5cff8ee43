"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capindex.session import work_dir

# Texts of one Arrow batch are handed on in slices of about so many bytes, so
# that a batch of very long texts needs no more memory than one of short texts.
SLICE_BYTES = 4 << 20

# A word is a run of anything but a space and the ASCII control white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold_of(doc_id: Column, folds: int = 4) -> Column:
    """The hold-out fold of a row, counted from 0, from the id's decimal text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def byte_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds about ``SLICE_BYTES`` of the
    column, of texts or lists of integers, and at least one row."""
    for batch in batches:
        values = batch[column]
        lengths = pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type) else pc.binary_length(values)
        lengths = pc.fill_null(lengths, 0).to_pylist()
        start = size = 0
        for row, length in enumerate(lengths):
            if row > start and size + length > SLICE_BYTES:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if start < len(lengths):
            yield batch.slice(start)


def map_slices(df: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Run ``work(slices)``, which yields record batches, over the rows of
    ``df``, whose text column is ``text``."""
    return df.mapInArrow(lambda batches: work(byte_slices(batches)), schema)


def stratified_sample(df: DataFrame, by: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, spread evenly over the values of ``by`` and
    chosen by a hash of doc_id, so that reruns choose the same. Values with fewer
    rows than their share keep them all."""
    sizes = {r[by]: r["count"] for r in df.groupBy(by).count().collect()}
    parts, share = 1 << 20, ceil(rows / max(1, len(sizes)))
    below = F.lit(0)
    for value, size in sizes.items():
        below = F.when(F.col(by).eqNullSafe(F.lit(value)), min(parts, ceil(parts * share / size))).otherwise(below)
    return df.filter(F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(-1))), F.lit(parts)) < below)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared work folder and read back: later
    steps neither repeat its work nor depend on the executors that did it."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
