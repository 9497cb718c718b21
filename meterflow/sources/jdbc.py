"""JDBC tables: parallel range reads and appends.

The meter history and forecast tables may live in a relational database. A
plain JDBC read runs in one task; :func:`read_ranges` splits it over
``num_partitions`` tasks by a numeric or date column, each task reading one
range, so no row is dropped or read twice (the first and last ranges are open).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def ddl_of(schema: T.StructType, text_type: str = "VARCHAR(255)") -> str:
    """Column types to declare on read (``customSchema``) or on table creation.

    ``text_type`` is the database's type for text columns.
    """
    def sql_type(dt: T.DataType) -> str:
        if isinstance(dt, T.StringType):
            return text_type
        return dt.simpleString().upper()
    return ", ".join(f"{f.name} {sql_type(f.dataType)}" for f in schema.fields)


def read_ranges(spark: SparkSession, url: str, table: str, schema: T.StructType,
                column: str, lower, upper, num_partitions: int,
                properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``column``.

    ``lower`` and ``upper`` only set the range boundaries; rows outside them
    land in the first or last range. Column types come from ``schema``.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("partitionColumn", column)
              .option("lowerBound", str(lower))
              .option("upperBound", str(upper))
              .option("numPartitions", str(num_partitions))
              .option("customSchema", ", ".join(
                  f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in schema.fields])


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str] | None = None):
    """Smallest and largest value of ``column``, computed by the database.

    Reads one row (``SELECT min, max``) so range reads can split the whole
    column without the caller knowing its span.
    """
    reader = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    row = reader.load().first()
    return row["lo"], row["hi"]


def append(df: DataFrame, url: str, table: str,
           properties: dict[str, str] | None = None) -> None:
    """Append rows to ``table``; a rerun appends its rows again."""
    writer = (df.write.format("jdbc").mode("append")
              .option("url", url).option("dbtable", table)
              .option("createTableColumnTypes", ddl_of(
                  T.StructType([f for f in df.schema.fields
                                if isinstance(f.dataType, T.StringType)]))))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
