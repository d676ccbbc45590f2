"""Contiguous shards of equal size, against a plain running total."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regimenflow.llm import sharding


def plain_shards(rows, shards):
    """Shard and slot of (key, size) rows in order."""
    total, passed, slots, out = sum(s for _, s in rows), 0, {}, []
    for key, size in rows:
        shard = (2 * passed + size) * shards // (2 * total)
        slots[shard] = slots.get(shard, -1) + 1
        out.append((key, shard, slots[shard]))
        passed += size
    return out


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_equals_running_total(spark, shards):
    sizes = [(i, 1 + (i * 7919) % 101 + (5_000 if i == 40 else 0)) for i in range(300)]
    df = spark.createDataFrame(sizes[::-1], "doc_id long, size long").repartition(5)
    found = sharding.assign_shards(df, shards).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["shard"], r["slot"]) for r in found] == plain_shards(sizes, shards)


def test_nulls_repeats_and_clashing_names(spark):
    rows = [(None, 5, "a"), (None, None, "b"), (1, 1, None), (1, 1, None), (2, 3, "c")] * 4
    df = spark.createDataFrame(rows, "doc_id long, size long, shard string").withColumn("range", F.lit(1)).withColumn(
        "row", F.lit("x")).withColumn("total", F.create_map(F.lit(1), F.lit(2)))
    found = sharding.assign_shards(df, 2)
    assert found.columns == ["doc_id", "size", "range", "row", "total", "shard", "slot"]
    placed = found.collect()
    assert len(placed) == 20
    for shard in (0, 1):
        assert sorted(r["slot"] for r in placed if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in placed)))
    ordered = sorted(placed, key=lambda r: (r["shard"], r["slot"]))
    assert [r["doc_id"] for r in ordered] == [None] * 8 + [1] * 8 + [2] * 4
    assert sharding.assign_shards(df.limit(0), 2).count() == 0


def test_written_shards_hold_all_documents(spark, tmp_path):
    docs = spark.createDataFrame([(i, "é" * (i % 50), "de") for i in range(100)] + [(100, None, None)],
                                 "doc_id long, text string, lang string")
    sharding.write_shards(docs, str(tmp_path / "out"), 4)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(map(tuple, back.select("doc_id", "text", "lang").collect()), key=lambda r: r[0]) == sorted(
        map(tuple, docs.collect()), key=lambda r: r[0])
    sizes = {r["shard"]: r["bytes"] for r in back.groupBy("shard").agg(
        F.sum(sharding.text_size(F.col("text"))).alias("bytes")).collect()}
    assert sorted(sizes) == [0, 1, 2, 3] and max(sizes.values()) - min(sizes.values()) < 2 * 100
