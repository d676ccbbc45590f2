"""Episodes: unbroken courses of one drug.

Within a drug key (patient, drug, category, sub-category), an exposure
starts a new episode when its start lies more than the grace period after
the previous end. The previous end is taken in end order, and episode spans
that overlap an earlier span are deleted rather than merged; the
``running_max`` variant is a true interval merge instead.

Exposures are dealt out by drug key and de-duplicated before the windows run.
So a patient's drugs meet in different tasks, and the rows of any one drug key are
bounded by the number of distinct (start, end) pairs in the date range, however
many duplicate records a single patient carries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..columns import EXPOSURE_KEY, PATIENT

DRUG_KEY = EXPOSURE_KEY

#: Exposures for each part of the drug intervals, about. More exposures get more parts.
PART_ROWS = 250_000

_SPAN_KEY = [PATIENT, "upd_name", "category", "sub_category"]
_ANY_BEFORE = (Window.unboundedPreceding, -1)
_UP_TO_HERE = (Window.unboundedPreceding, Window.currentRow)


def _start_order(key=DRUG_KEY):
    return Window.partitionBy(*key).orderBy(
        F.col("startdate").asc(), F.col("enddate").asc_nulls_last())


def _end_order(key=DRUG_KEY):
    return Window.partitionBy(*key).orderBy(
        F.col("enddate").asc_nulls_last(), F.col("startdate").asc())


def drug_intervals(exposures: DataFrame, rows: int = 0) -> DataFrame:
    """Distinct (drug key, start, end, grace) rows of exposures, laid out by drug key.

    There are as many parts as the session has shuffle partitions, or more if ``rows``,
    the number of exposures, calls for it. So what the windows sort in one task
    does not grow with the records. Given as a number, parts are not merged.
    """
    parts = max(int(exposures.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // PART_ROWS))
    return (exposures.select(*DRUG_KEY, "startdate", "enddate", "grace_period")
            .repartition(parts, *DRUG_KEY).distinct())


def exposure_neighbors(exposures: DataFrame, distinct: bool = False) -> DataFrame:
    """Neighbouring starts in start order and neighbouring ends in end order.

    ``distinct`` tells that ``exposures`` are distinct drug intervals already.
    The start order comes last, so that numbering the episodes needs no further sort.
    """
    iv = exposures if distinct else drug_intervals(exposures)
    by_start, by_end = _start_order(), _end_order()
    ends = iv.select(
        *DRUG_KEY, "startdate", "enddate", "grace_period",
        F.lag("enddate").over(by_end).alias("prev_end"),
        F.lead("enddate").over(by_end).alias("next_end"))
    return ends.select(
        *DRUG_KEY, "startdate", "enddate", "grace_period",
        F.lag("startdate").over(by_start).alias("prev_start"),
        F.lead("startdate").over(by_start).alias("next_start"), "prev_end", "next_end")


def episode_boundaries(neighbors: DataFrame) -> DataFrame:
    """Flag episode starts and ends; a gap equal to grace, or a null gap, does not split."""
    starts = (F.col("prev_start").isNull()
              | F.coalesce(F.datediff("startdate", "prev_end") > F.col("grace_period"),
                           F.lit(False)))
    ends = (F.col("next_start").isNull()
            | F.coalesce(F.datediff("next_start", "enddate") > F.col("grace_period"),
                         F.lit(False)))
    return neighbors.select(*DRUG_KEY, "startdate", "enddate", "grace_period",
                            starts.alias("starts_episode"), ends.alias("ends_episode"))


def number_episodes(flagged: DataFrame) -> DataFrame:
    """Running count of episode starts in start order."""
    run = _start_order().rowsBetween(*_UP_TO_HERE)
    return flagged.select(
        *DRUG_KEY, "startdate", "enddate",
        F.sum(F.col("starts_episode").cast("long")).over(run).alias("episode_num"))


def episode_spans(numbered: DataFrame) -> DataFrame:
    """Earliest start and latest end of each numbered episode."""
    return numbered.groupBy(*DRUG_KEY, "episode_num").agg(
        F.min("startdate").alias("episode_start_date"),
        F.max("enddate").alias("episode_end_date"))


def _span_rank():
    return Window.partitionBy(*_SPAN_KEY).orderBy(
        F.col("episode_start_date").asc(), F.col("episode_end_date").asc_nulls_last(),
        F.col("episode_num").asc())


def drop_overlapped_episodes(spans: DataFrame) -> DataFrame:
    """Delete spans that overlap an earlier-ranked span; spans are not merged.

    A span is kept when its end is null, or when the latest end among all
    earlier-ranked spans (deleted ones included) is null or before its start.
    """
    latest_before = F.max("episode_end_date").over(_span_rank().rowsBetween(*_ANY_BEFORE))
    keep = (F.col("episode_end_date").isNull() | F.col("_latest_before").isNull()
            | (F.col("_latest_before") < F.col("episode_start_date")))
    return (spans.withColumn("_latest_before", latest_before)
            .where(keep).drop("_latest_before"))


def dedupe_episodes(kept: DataFrame) -> DataFrame:
    """One row per distinct span, renumbered 1..n per drug key by start."""
    distinct = kept.select(*_SPAN_KEY, "episode_start_date", "episode_end_date").distinct()
    order = Window.partitionBy(*_SPAN_KEY).orderBy(
        F.col("episode_start_date").asc(), F.col("episode_end_date").asc_nulls_last())
    return distinct.select(
        PATIENT, F.col("upd_name").alias("drug_name"), "category", "sub_category",
        F.row_number().over(order).cast("long").alias("episode_num"),
        "episode_start_date", "episode_end_date")


def interval_spans(exposures_in_cohort: DataFrame, distinct: bool = False) -> DataFrame:
    """Episode spans of cohort exposures, overlapping ones included.

    ``distinct`` is that of :func:`exposure_neighbors`.
    """
    return episode_spans(number_episodes(episode_boundaries(
        exposure_neighbors(exposures_in_cohort, distinct))))


def build_episodes(exposures_in_cohort: DataFrame, distinct: bool = False) -> DataFrame:
    """Episodes of cohort exposures (already restricted to the cohort).

    ``distinct`` is that of :func:`exposure_neighbors`.
    """
    return dedupe_episodes(drop_overlapped_episodes(interval_spans(exposures_in_cohort, distinct)))


def scaled_grace(percent: int) -> Column:
    """``grace_period`` times ``percent`` / 100; a fraction of a day is dropped."""
    return F.floor(F.col("grace_period") * percent / 100).cast("int")


def shortest_courses(intervals: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Spans of distinct drug intervals, cut wherever an episode starts under any scaled grace period.

    Which intervals are neighbours doesn't depend on the grace period. So the episodes of every
    percentage are runs of these spans, which are far fewer than the intervals: see
    :func:`join_courses`. ``gap`` and ``grace_period`` are those of the first interval.
    """
    shortest = F.array_min(F.array(*map(scaled_grace, percents)))
    near = exposure_neighbors(intervals, distinct=True)
    gap = F.datediff("startdate", "prev_end")
    starts = F.col("prev_start").isNull() | F.coalesce(gap > shortest, F.lit(False))
    run = _start_order().rowsBetween(*_UP_TO_HERE)
    opening = near.select(*DRUG_KEY, "startdate", "enddate",
                          F.when(starts, F.struct(gap.alias("gap"), "grace_period")).alias("opening"))
    return (opening.withColumn("course", F.count("opening").over(run)).groupBy(*DRUG_KEY, "course")
            .agg(F.min("startdate").alias("startdate"), F.max("enddate").alias("enddate"), F.max("opening").alias("opening"))
            .select(*DRUG_KEY, "course", "startdate", "enddate", "opening.*"))


def join_courses(courses: DataFrame, percent: int) -> DataFrame:
    """The episode spans under grace periods scaled to ``percent``, from :func:`shortest_courses`."""
    starts = (F.col("course") == 1) | F.coalesce(F.col("gap") > scaled_grace(percent), F.lit(False))
    run = Window.partitionBy(*DRUG_KEY).orderBy("course").rowsBetween(*_UP_TO_HERE)
    return episode_spans(courses.withColumn("episode_num", F.sum(starts.cast("long")).over(run)))


def build_episodes_running_max(exposures_in_cohort: DataFrame, distinct: bool = False) -> DataFrame:
    """Episodes as a true interval merge.

    In start order, an interval opens a new episode when it is the first of
    its key, or when its start lies more than the grace period after the
    latest non-null end of all earlier intervals. Nothing is deleted.
    ``distinct`` is that of :func:`exposure_neighbors`.
    """
    iv = exposures_in_cohort if distinct else drug_intervals(exposures_in_cohort)
    order = _start_order()
    latest_before = F.max("enddate").over(order.rowsBetween(*_ANY_BEFORE))
    starts = (F.row_number().over(order) == 1) | F.coalesce(
        F.datediff("startdate", "_latest_before") > F.col("grace_period"), F.lit(False))
    flagged = iv.withColumn("_latest_before", latest_before).withColumn("_starts", starts)
    numbered = flagged.withColumn(
        "episode_num",
        F.sum(F.col("_starts").cast("long")).over(order.rowsBetween(*_UP_TO_HERE)))
    spans = numbered.groupBy(*DRUG_KEY, "episode_num").agg(
        F.min("startdate").alias("episode_start_date"),
        F.max("enddate").alias("episode_end_date"))
    return spans.select(
        PATIENT, F.col("upd_name").alias("drug_name"), "category", "sub_category",
        "episode_num", "episode_start_date", "episode_end_date")


def overlapping_episodes(spans: DataFrame) -> DataFrame:
    """Each span with the other spans of its drug key that it overlaps or touches.

    Overlap is closed: each starts on or before the other's end. A span with
    a null end overlaps nothing and gets one row with null partner columns,
    as does any span without partners. Most spans stand apart from those before
    and after them. The others are paired through a self-join on the drug key
    and a monthly bin of the span's days, so the work follows the number of
    overlapping pairs rather than all pairs. ``spans`` is read several times, so give a saved table.
    """
    width = 31
    from ..functions.joins import day_bin
    latest_before = F.max("episode_end_date").over(_span_rank().rowsBetween(*_ANY_BEFORE))
    next_start = F.lead("episode_start_date").over(_span_rank())
    near = F.coalesce(latest_before >= F.col("episode_start_date"), F.lit(False)) | F.coalesce(
        next_start <= F.col("episode_end_date"), F.lit(False))
    marked = spans.select(*_SPAN_KEY, "episode_num", "episode_start_date", "episode_end_date", near.alias("_near"))
    apart, s = marked.where(~F.col("_near")).drop("_near"), marked.where("_near").drop("_near")
    closed = s.where(F.col("episode_end_date").isNotNull())
    binned = closed.select(
        "*", F.explode(F.sequence(day_bin(F.col("episode_start_date"), width),
                                  day_bin(F.col("episode_end_date"), width))).alias("_bin"))
    a = binned.alias("a")
    b = binned.select(*_SPAN_KEY, "_bin",
                      F.col("episode_num").alias("partner_num"),
                      F.col("episode_start_date").alias("partner_start_date"),
                      F.col("episode_end_date").alias("partner_end_date")).alias("b")
    cond = ([F.col(f"a.{k}") == F.col(f"b.{k}") for k in _SPAN_KEY]
            + [F.col("a._bin") == F.col("b._bin"),
               F.col("a.episode_num") != F.col("b.partner_num"),
               F.col("a.episode_start_date") <= F.col("b.partner_end_date"),
               F.col("b.partner_start_date") <= F.col("a.episode_end_date"),
               # count each pair once: in the first bin both spans share
               F.col("a._bin") == F.greatest(
                   day_bin(F.col("a.episode_start_date"), width),
                   day_bin(F.col("b.partner_start_date"), width))])
    pairs = a.join(b, cond).select(
        *[F.col(f"a.{k}") for k in _SPAN_KEY], "a.episode_num", "a.episode_start_date",
        "a.episode_end_date", "b.partner_num", "b.partner_start_date", "b.partner_end_date")
    partner_cols = ["partner_num", "partner_start_date", "partner_end_date"]
    lonely = s.join(pairs.select(*_SPAN_KEY, "episode_num").distinct(),
                    [*_SPAN_KEY, "episode_num"], "left_anti")
    lonely = apart.unionByName(lonely).select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                                  zip(partner_cols, ["bigint", "date", "date"])])
    return pairs.unionByName(lonely)
