"""Hard negatives: rows of other labels that are close to an anchor, but not as close as its positives."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from regimenflow.llm.storage import saved

#: Rows and anchors that meet in one task, and anchors scored at a time.
ROWS_TOGETHER = 16_384
ANCHORS_TOGETHER = 16_384
SCORED_TOGETHER = 128
_FOUND = "anchor_id long, slot int, score long, id long"


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products, exact: in floating point only where all sums are whole numbers below 2**53."""
    largest = (float(np.abs(m).max(initial=0)) for m in (anchors, rows))
    if next(largest) * next(largest) * rows.shape[1] < 2 ** 53:
        return (anchors.astype(float) @ rows.astype(float).T).astype(np.int64)
    return anchors @ rows.T


def _best_per_slot(same_label: bool, k: int):
    """A task that keeps each anchor's ``k`` best rows in each slot of scores.

    ``limits`` falls; slot i holds the scores up to its i-th entry and above the
    next. Scores below ``least`` are of no use.
    """
    def task(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        vectors, wanted = _matrix(rows), _matrix(anchors)
        anchors = anchors.drop_columns("vector").to_pylist()
        for start in range(0, len(anchors) if len(ids) else 0, SCORED_TOGETHER):
            part = anchors[start:start + SCORED_TOGETHER]
            for anchor, scores in zip(part, _scores(wanted[start:start + SCORED_TOGETHER], vectors)):
                fits = (labels == anchor["label"]) == same_label
                fits &= (ids != anchor["id"]) & (scores >= anchor["least"])
                limits = anchor["limits"]
                for slot, (high, low) in enumerate(zip(limits, [*limits[1:], None])):
                    inside = np.flatnonzero(fits & (scores <= high) & (low is None or scores > low))
                    if len(inside) > k:
                        bar = np.partition(scores[inside], -k)[-k]
                        inside = inside[scores[inside] >= bar]
                    best = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
                    out.append((np.full(len(best), anchor["id"]), np.full(len(best), slot), scores[best], ids[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[]] * 4
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["anchor_id", "slot", "score", "id"])
    return task


def _search(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], same_label: bool, k: int) -> DataFrame:
    """Each anchor's ``k`` best rows per slot.

    Rows and anchors are dealt into blocks, and each pair of blocks is one task,
    which sends on only its best. Only vectors of equal length meet.
    """
    row_blocks, anchor_blocks = (max(1, -(-n // size)) for n, size in zip(sizes, (ROWS_TOGETHER, ANCHORS_TOGETHER)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select("*", F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    cell = ["width", "rows", "anchors"]
    found = (dealt(anchors, "anchors", anchor_blocks, "rows", row_blocks).groupBy(*cell)
             .cogroup(dealt(rows, "rows", row_blocks, "anchors", anchor_blocks).groupBy(*cell))
             .applyInArrow(_best_per_slot(same_label, k), _FOUND))
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256, vec_id: str = "vec_id",
                        vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a band of scores.

    Each component x counts as floor(``scale`` * x), and a row's score is its
    inner product with the anchor. An anchor's positives are its
    ``positives`` best other rows of the same label. Their negatives are the
    ``negatives`` best rows of other labels whose score lies between ``low`` and
    ``high`` percent of the positive's. Equal scores are taken by smaller id.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``. Positives without such rows, such as those with a
    score below zero, return nothing.

    Rows without id, label or vector, or with a null or non-finite component,
    take no part. Of rows with one id the first by label and vector
    counts. Vectors of different lengths don't meet. An empty table gives an empty
    result. Scores must fit into 64 bits.

    The bands of one anchor overlap. Their upper limits cut the scores into
    slots, and the best rows are kept per slot. A band's rows are then the first
    ones from its own slot downwards, so rows are searched once for all bands.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    taking_part = F.col(label).isNotNull() & F.col(vec_id).isNotNull() & F.coalesce(finite, F.lit(False))
    rows = (rows.where(taking_part)
            .select(F.col(vec_id).cast("long").alias("id"), is_anchor.alias("anchor"),
                    F.struct(F.col(label).cast("long").alias("label"), whole.alias("vector")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor"))
            .select("id", "row.*", "anchor"))
    rows = saved(rows, "vectors")
    # New names for the same columns, so that Spark can tell both sides of a search apart.
    anchors = rows.where("anchor").select(*(F.col(c).alias(c) for c in ("id", "label", "vector")))
    rows = rows.drop("anchor")
    sizes = rows.count(), anchors.count()

    everything = anchors.select("*", F.array(F.lit(2 ** 63 - 1)).alias("limits"), F.lit(-2 ** 63).alias("least"))
    score = F.col("score").cast("decimal(24,0)")
    near = saved(_search(everything, rows, sizes, True, positives).select(
        F.col("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.floor(score * high / 100).cast("long").alias("most"),
        F.ceil(score * low / 100).cast("long").alias("least")), "positives")

    bands = near.where("least <= most").groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_set("most"), asc=False).alias("limits"), F.min("least").alias("least"))
    best = (_search(anchors.join(bands, "id"), rows, sizes, False, negatives)
            .groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct(
                (-F.col("score")).alias("less"), F.col("id").alias("negative_id")))).alias("best")))
    below = F.slice(F.filter("best", lambda r: -r["less"] <= F.col("most")), 1, negatives)
    return (near.join(best, "anchor_id")
            .select("anchor_id", "positive_id", "positive_score",
                    F.posexplode(F.filter(below, lambda r: -r["less"] >= F.col("least"))).alias("place", "row"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), "row.negative_id", "positive_score",
                    (-F.col("row.less")).alias("negative_score")))
