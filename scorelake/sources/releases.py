"""Stored tables that change together.

A release names, for each table, the folders that hold its parts.  Folders are written
first and never change; the release becomes visible by one small file.  So readers see
all tables as they were before or as they are after, a stop in between leaves the former
release as it was, and a release that replaces one part shares all others with the one
before.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from scorelake.sources.writers import parquet_write

WHOLE = "all"


def part_name(value: Column) -> Column:
    """A folder name for a part: NULL and blank values keep names of their own."""
    return F.when(value.isNull(), "none").otherwise(F.concat(F.lit("is-"), value))


class Releases:
    """The releases below a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def write(self, df: DataFrame, part_by: Column | None = None) -> dict:
        """Store a table, or some parts of one, for a later release."""
        path = f"{self.folder}/tables/{uuid.uuid4().hex}"
        table = {"schema": df.schema.jsonValue(), "parts": {}}
        if part_by is None:
            parquet_write(df, path)
            table["parts"][WHOLE] = path
        else:
            parquet_write(df.withColumn("part", part_name(part_by)), path, partition_by=["part"])
            # A row per part, of which there are few: periods, say.
            names = self.spark.read.schema(StructType(df.schema.fields).add("part", "string")).parquet(path).select("part").distinct()
            for row in names.collect():
                table["parts"][row["part"]] = f"{path}/part={_escaped(row['part'])}"
        return table

    def publish(self, tables: dict[str, dict]) -> int:
        """Make ``tables`` the newest release; returns its number."""
        number = max([0, *(r["release"] for r in self._list().select("release").collect())]) + 1
        row = self.spark.createDataFrame([(number, json.dumps(tables))], "release long, tables string")
        row.coalesce(1).write.mode("append").parquet(f"{self.folder}/releases")
        return number

    def _list(self) -> DataFrame:
        # An append of no rows makes the folder, so that the first release is like any other.
        none = self.spark.createDataFrame([], "release long, tables string")
        none.write.mode("append").parquet(f"{self.folder}/releases")
        return self.spark.read.schema(none.schema).parquet(f"{self.folder}/releases")

    def newest(self, number: int | None = None) -> tuple[int, dict]:
        """(number, tables) of the newest release, or of release ``number``; 0 and no
        tables where there is none."""
        listed = self._list() if number is None else self._list().where(F.col("release") == number)
        row = listed.orderBy(F.desc("release")).first()
        return (row["release"], json.loads(row["tables"])) if row else (0, {})

    def read(self, table: dict) -> DataFrame:
        schema = StructType.fromJson(table["schema"])
        if not table["parts"]:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*table["parts"].values())


def _escaped(name: str) -> str:
    """How Spark writes a value in a folder's name."""
    return "".join(f"%{ord(c):02X}" if c in "\"#%'*/:=?\\\x7f{[]^" or ord(c) < 32 else c for c in name)
