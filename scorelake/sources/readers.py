"""Readers for raw extracts and stored layers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorelake.session import ensure_utc
from scorelake.sources.schemas import raw_schema


def table_path(root: str, table: str) -> str:
    """Location of a table inside a folder of Parquet extracts."""
    return os.path.join(root, f"{table}.parquet")


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one raw extract with its declared all-text schema.

    Only the columns a job selects are read (Parquet column pruning) and
    filters reach the scan.  Every value is text that jobs parse, so an
    extract that arrives as fewer splittable pieces than the cluster has
    cores is spread round-robin first; projections and filters still run
    below that exchange, and large extracts are read as they are.
    """
    ensure_utc(spark)
    df = spark.read.schema(raw_schema(table)).parquet(table_path(root, table))
    return balanced(df)


def balanced(df: DataFrame) -> DataFrame:
    """Spread a DataFrame over the default parallelism when its input
    yields fewer partitions (a single large row group, say)."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def parquet_read(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored layer, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def csv_read(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    """Read delimited text (score exports, outcome id lists) with a schema."""
    return spark.read.schema(schema).option("header", header).csv(path)


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None,
              predicates: list[str] | None = None) -> DataFrame:
    """Read a whole database table, in parallel when bounds or predicates are
    given (a single connection otherwise)."""
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def jdbc_query(spark: SparkSession, url: str, sql: str, fetch_size: int = 200_000,
               properties: dict | None = None) -> DataFrame:
    """Read the result of a query run inside the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    reader = reader.option("fetchsize", str(fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
