"""Where named tables come from: a folder of Parquet files or the catalog.

``source`` names the place in the records of finished runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class ParquetFolder:
    """Tables stored as ``<root>/<name>.parquet``; the database name is ignored."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = self.source = root.rstrip("/")

    def table(self, name: str, database: str | None = None) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")


class CatalogTables:
    """Tables registered in the session catalog, as ``database.name``."""

    def __init__(self, spark: SparkSession, default_database: str | None = None):
        self.spark = spark
        self.default_database = default_database
        self.source = f"catalog:{default_database or ''}"

    def table(self, name: str, database: str | None = None) -> DataFrame:
        db = database or self.default_database
        return self.spark.table(f"{db}.{name}" if db else name)
