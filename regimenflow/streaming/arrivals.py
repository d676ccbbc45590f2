"""Arrival monitoring of claim and order streams.

Counts rows per source and arrival day (UTC), the late ones among them
(start more than 30 days before arrival) and those without a start. There
is no watermark: a late row must still update its day, and the state is
bounded by sources x calendar days. Each micro-batch writes the complete
counts as a snapshot partition ``batch_id=<n>``; readers take the latest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A row is late when its start lies more than this many days before arrival.
LATE_AFTER_DAYS = 30

BATCH = "batch_id"


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def arrival_rows(df: DataFrame, table: str, arrival_col: str, start_col: str) -> DataFrame:
    """(table_name, arrival_date, start) of a stream of records."""
    return df.select(F.lit(table).alias("table_name"),
                     utc_date(F.col(arrival_col)).alias("arrival_date"),
                     F.col(start_col).cast("date").alias("start"))


def arrival_counts(rows: list[DataFrame]) -> DataFrame:
    """Counts per (table, arrival day) over the union of arrival rows."""
    union = reduce(DataFrame.unionByName, rows)
    late = F.datediff("arrival_date", "start") > F.lit(LATE_AFTER_DAYS)
    return union.groupBy("table_name", "arrival_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, F.lit(1))).alias("n_late"),
        F.count(F.when(F.col("start").isNull(), F.lit(1))).alias("n_null_start"))


def run_arrival_counts(counts: DataFrame, sink: str, checkpoint: str) -> None:
    """Process all available input, writing a complete snapshot per micro-batch."""
    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/{BATCH}={batch_id}")

    query = (counts.writeStream.outputMode("complete").foreachBatch(write_snapshot)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_arrival_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest snapshot of the counts."""
    snapshots = spark.read.option("basePath", sink).parquet(sink)
    last = snapshots.agg(F.max(BATCH)).first()[0]
    return snapshots.where(F.col(BATCH) == last).drop(BATCH)
