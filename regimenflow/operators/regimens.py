"""Regimens: periods during which a patient's set of active drugs is constant.

Episode starts and ends cut each patient's timeline into half-open
segments; the drugs active in a segment form its regimen, and regimens
shorter than a minimum length are dropped without touching their
neighbours. The change points are laid out by patient once for the
timeline window; the segment join is hashed on (patient, time bin), and the
per-segment steps group by keys that include the bin, so they reuse the
join's layout and a busy patient spreads over many bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..columns import PATIENT
from ..functions.joins import bins_covering, day_bin
from ..functions.lists import trim_item

# Regimens shorter than this many days are dropped.
MIN_REGIMEN_DAYS = 8

# Width in days of the time bins that pair segments with episodes.
SEGMENT_BIN_DAYS = 32


def change_points(episodes: DataFrame) -> DataFrame:
    """Distinct start and end dates of episodes that last at least a day."""
    usable = episodes.where(F.col("episode_end_date").isNotNull()
                            & (F.col("episode_end_date") != F.col("episode_start_date")))
    return usable.select(
        PATIENT, F.explode(F.array("episode_start_date", "episode_end_date")).alias("dt")
    ).distinct()


def timeline_segments(points: DataFrame) -> DataFrame:
    """Each change point paired with the patient's next one."""
    nxt = F.lead("dt").over(Window.partitionBy(PATIENT).orderBy("dt"))
    return (points.select(PATIENT, F.col("dt").alias("seg_start"), nxt.alias("seg_end"))
            .where(F.col("seg_end").isNotNull()))


def _segment_episode_pairs(segments: DataFrame, episodes: DataFrame) -> DataFrame:
    """Segments joined with the episodes active in them.

    An episode is active when ``start <= seg_start < end``. Segments sit in
    the bin of their start and episodes are spread over the bins they cover,
    so the join is an equi-join on (patient, bin) and each pair meets once.
    The segment's bin is kept in the output: grouping by keys that include
    it reuses the join's partitioning instead of shuffling again. Episodes
    are hashed on (patient, bin) here, which is the exchange a sort-merge
    join needs anyway. The segments grow with the records, so they are never
    broadcast: that would send all of them through the driver.
    """
    seg = segments.withColumn("_bin", day_bin(F.col("seg_start"), SEGMENT_BIN_DAYS))
    ep = (episodes.where(F.col("episode_end_date") > F.col("episode_start_date"))
          .select(PATIENT, "drug_name", "category", "sub_category",
                  "episode_start_date", "episode_end_date",
                  F.explode(bins_covering(F.col("episode_start_date"),
                                          F.col("episode_end_date"),
                                          SEGMENT_BIN_DAYS)).alias("_bin"))
          .repartition(PATIENT, "_bin"))
    return (seg.hint("merge").join(ep, [PATIENT, "_bin"])
            .where((F.col("episode_start_date") <= F.col("seg_start"))
                   & (F.col("seg_start") < F.col("episode_end_date"))))


def active_drugs(segments: DataFrame, episodes: DataFrame) -> DataFrame:
    """Drugs active in each segment with their position in the drug order.

    Positions follow the untrimmed drug name in code-point order, then
    category, then sub-category; the reported name is trimmed and
    upper-cased. Untreated segments give no rows.
    """
    pairs = _segment_episode_pairs(segments, episodes)
    order = Window.partitionBy(PATIENT, "_bin", "seg_start").orderBy(
        "drug_name", "category", "sub_category")
    return pairs.select(
        PATIENT, "seg_start", "seg_end",
        F.row_number().over(order).cast("long").alias("position"),
        F.upper(trim_item(F.col("drug_name"))).alias("drug_name"),
        "category", "sub_category")


def _join_field(items, field: str):
    return F.array_join(F.transform(items, lambda x: x[field]), ",")


def combine_regimens(active: DataFrame) -> DataFrame:
    """One regimen row per treated segment, lists joined with ',' in position order."""
    grouped = active.groupBy(PATIENT, "seg_start", "seg_end").agg(
        F.array_sort(F.collect_list(F.struct(
            "position", "drug_name", "category", "sub_category"))).alias("_items"))
    return _regimen_rows(grouped)


def _regimen_rows(grouped: DataFrame) -> DataFrame:
    items = F.col("_items")
    return grouped.select(
        PATIENT, F.col("seg_start").alias("regimen_start_date"),
        F.col("seg_end").alias("regimen_end_date"),
        _join_field(items, "drug_name").alias("product_name"),
        _join_field(items, "category").alias("category"),
        _join_field(items, "sub_category").alias("sub_category"),
        F.size(items).cast("long").alias("lvl"))


def filter_short_regimens(regimens: DataFrame, min_days: int = MIN_REGIMEN_DAYS) -> DataFrame:
    """Keep regimens lasting at least ``min_days`` days."""
    return regimens.where(
        F.datediff("regimen_end_date", "regimen_start_date") >= F.lit(min_days))


def build_regimens(episodes: DataFrame, min_days: int = MIN_REGIMEN_DAYS) -> DataFrame:
    """The regimens stage from the episodes stage.

    Change points are repartitioned by patient for the timeline window.
    The segment join hashes both sides on (patient, bin) and the
    per-segment aggregate groups by (patient, bin, segment), which that
    layout already satisfies, so the plan has three exchanges in all.
    Sorting each segment's drugs by (raw name, category, sub-category)
    gives the same order as the positions of :func:`active_drugs`.
    """
    points = change_points(
        episodes.select(PATIENT, "episode_start_date", "episode_end_date").repartition(PATIENT))
    segments = timeline_segments(points)
    pairs = _segment_episode_pairs(segments, episodes)
    grouped = pairs.groupBy(PATIENT, "_bin", "seg_start", "seg_end").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("drug_name").alias("_raw"), "category", "sub_category",
            F.upper(trim_item(F.col("drug_name"))).alias("drug_name")))).alias("_items"))
    return filter_short_regimens(_regimen_rows(grouped), min_days)
