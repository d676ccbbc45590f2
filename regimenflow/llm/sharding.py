"""Cut an ordered table into contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from regimenflow.llm.storage import saved


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text (none for null) and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(rows: DataFrame, shards: int, order: str = "doc_id", size: str = "size") -> DataFrame:
    """``rows`` with their ``shard`` (from 0) and ``slot``, the place in the shard (from 0).

    Rows are put in ascending ``order``, nulls first, and cut where the running
    total of ``size`` passes equal parts of the whole: a row belongs to the
    part that holds its middle. So a shard's total is off by less than the
    largest row, and a row larger than a part can leave shards empty. Rows
    with equal ``order`` follow by size, then by a hash of the row. ``size`` must be positive; null counts as 1. An empty table stays
    empty. The columns ``shard`` and ``slot`` are replaced if given.

    The table is sorted into ranges. Only each range's totals are added up over
    the whole table; running sums stay inside a range. All columns passed are
    written once, so pass only those needed.
    """
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    packed = F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row")
    hashed = [F.col(f"row.`{f.name}`") for f in rows.select(*columns).schema if "map<" not in f.dataType.simpleString()]
    keyed = rows.select(packed, F.coalesce(F.col(f"`{size}`"), F.lit(1)).cast("long").alias("size"))
    by = [F.col(f"row.`{order}`"), F.col("size"), F.xxhash64(*hashed)]
    ranges = saved(keyed.repartitionByRange(*by).select("*", F.spark_partition_id().alias("range")), "ranges")

    # One row per range: what lies before it.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = totals.select("range", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before")
                                       for c in ("bytes", "rows")),
                            F.sum("bytes").over(Window.partitionBy()).alias("total"))

    inside = Window.partitionBy("range").orderBy(*by).rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("bytes_before") + F.sum("size").over(inside)
    middle = (2 * end - F.col("size")).cast("decimal(28,0)")
    placed = (ranges.join(F.broadcast(offsets), "range")
              .select("row", (F.col("rows_before") + F.row_number().over(
                          Window.partitionBy("range").orderBy(*by))).alias("place"),
                      F.floor(middle * shards / (2 * F.col("total"))).cast("int").alias("shard")))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "row.*", "shard", (F.col("place") - F.col("first")).cast("long").alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int, order: str = "doc_id", text: str = "text") -> None:
    """Write ``docs`` as Parquet under ``folder``, one ``shard=<number>`` folder for each shard.

    ``folder`` must not exist yet.
    """
    sized = docs.withColumn("_size", text_size(F.col(text)))
    assign_shards(sized, shards, order, "_size").drop("_size").write.partitionBy("shard").parquet(folder)
