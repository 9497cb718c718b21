"""Batch readers of the meter tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow import schemas


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables as Parquet with its declared schema.

    Column pruning and filters reach the Parquet scan, so callers should select
    and filter right after reading.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read any Parquet folder or file with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def query_view(df: DataFrame, view: str, sql: str, **args) -> DataFrame:
    """Name ``df`` as the temporary view ``view`` and run ``sql`` over it.

    Values are passed as named parameters (``:name`` in the SQL), never pasted
    into the text, so dates and meter ids need no quoting.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql, args=args or None)
