"""Helpers shared by the corpus operators: text batches and shared scratch tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from meterflow import workspace

#: Texts are handled in slices of this many rows, so that a task holds few at a time.
SLICE_ROWS = 1000

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def delete_stored(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``stored`` has written in this session."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Delete what ``stored`` writes inside the block when it ends.

    Gives the list of these folders; one taken out of it is kept.
    """
    token = _written.set(paths := [])
    try:
        yield paths
    finally:
        _written.reset(token)
        for path in paths:
            delete_stored(spark, path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the session's shared scratch space and read it.

    This cuts the lineage in a way that survives the loss of an executor. The
    shuffle files of the write are dropped as soon as it has ended.
    """
    spark = df.sparkSession
    path = workspace.run_dir(spark, name)
    before = spark.conf.get(CLEAN_SHUFFLES)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
        if (written := _written.get()) is not None:
            written.append(path)
    return spark.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text of a string column, None for null."""
    return column.cast(pa.binary()).to_pylist()


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_text_results(df: DataFrame, text_col: str, fields: list[T.StructField],
                      start: Callable[[], Callable[[list[bytes | None]], list]], keep_text: bool = True) -> DataFrame:
    """``df`` with columns computed from its texts, without a shuffle.

    ``start`` runs once in each task and returns the function that turns the UTF-8
    texts of a slice into one list or Arrow array for each of ``fields``. Columns
    of ``df`` that have the name of a result are replaced. Without ``keep_text`` the
    texts are left out of the result, which saves sending them back from Python.
    """
    kept = df.drop(*(f.name for f in fields))
    if text_col not in kept.columns:
        raise ValueError(f"the text column {text_col!r} has the name of a result")
    position = kept.columns.index(text_col)
    types = [to_arrow_type(f.dataType) for f in fields]
    returned = [i for i in range(len(kept.columns)) if keep_text or i != position]
    schema = T.StructType([*(kept.schema.fields[i] for i in returned), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for part in slices(batches):
            results = compute(utf8(part.column(position)))
            arrays = [x if isinstance(x, pa.Array) else pa.array(x, kind)
                      for x, kind in zip(results, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*(part.column(i) for i in returned), *arrays], names=names)

    names = schema.names
    return kept.mapInArrow(run, schema)
