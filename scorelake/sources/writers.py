"""Writers for stored layers and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def parquet_write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite Snappy Parquet, optionally partitioned."""
    if partition_by:
        # Adaptive rebalancing: output partitions sized to the data, rows of
        # one partition value kept together (one file per value when small,
        # split evenly when large).
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def csv_write(df: DataFrame, path: str, header: bool = True, single_file: bool = False) -> None:
    """Export delimited text with a header line.

    ``single_file`` funnels the export through one task; use it only for
    lists whose size is bounded (a contact list), never for a full table.
    """
    out = df.coalesce(1) if single_file else df
    # Padded ids stay padded; an empty text is written as "", NULL as nothing.
    (out.write.mode("overwrite").option("header", header).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("emptyValue", '""').option("nullValue", "").csv(path))


def jdbc_write(df: DataFrame, url: str, table: str, properties: dict | None = None,
               num_partitions: int = 50, mode: str = "overwrite") -> None:
    """Overwrite a database table from ``num_partitions`` parallel writers."""
    df.repartition(num_partitions).write.jdbc(url, table, mode=mode, properties=dict(properties or {}))


def store_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the stored table read back
    with the declared schema (so partition values such as '012025' stay
    text) and the original column order."""
    parquet_write(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
