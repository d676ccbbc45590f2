"""Checks of derived lines: gaps, drug courses, windows, deliveries and charts.

A patient's lines are disjoint and at least eight days long, so the array of
one patient's lines that some checks join is bounded by the length of the
patient's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..columns import PATIENT
from ..functions.lists import list_items, trim_item
from .reports import next_line, same_items
from .setting import ADJUVANT, ADVANCED, NEOADJUVANT, adjuvant, neoadjuvant, sequence_lines, setting_label

LINE_KEY = [PATIENT, "line_of_therapy"]


def treatment_free_intervals(numbered: DataFrame) -> DataFrame:
    """Gaps between a patient's consecutive numbered regimens, inside and between lines."""
    order = Window.partitionBy(PATIENT).orderBy("regimen_start_date")
    gaps = numbered.select(
        PATIENT, F.lag("regimen_end_date").over(order).alias("free_start"),
        F.col("regimen_start_date").alias("free_end"),
        F.lag("line_of_therapy").over(order).alias("line_before"),
        F.col("line_of_therapy").alias("line_after")).where("free_end > free_start")
    return gaps.select(
        PATIENT, "free_start", "free_end", F.datediff("free_end", "free_start").alias("free_days"),
        "line_before", "line_after", (F.col("line_before") == F.col("line_after")).alias("within_line"))


def _patient_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy(PATIENT).agg(F.collect_list(F.struct(
        "line_of_therapy", "line_name", "line_start", "line_end")).alias("_lines"))


def line_episodes(lines: DataFrame, episodes: DataFrame) -> DataFrame:
    """Each line with the drug episodes that share a day with it.

    Both run up to, not including, their end. An episode that ends where it
    starts, or has no end, belongs to the line that holds its start.
    """
    start, end = F.col("episode_start_date"), F.col("episode_end_date")

    def shares(line):
        inside = (start >= line["line_start"]) & (start < line["line_end"])
        return inside | F.coalesce((start < line["line_end"]) & (end > line["line_start"]), F.lit(False))

    pairs = (episodes.join(_patient_lines(lines), PATIENT)
             .select(*episodes.columns, F.explode(F.filter("_lines", shares)).alias("_line"))
             .select(*episodes.columns, "_line.*"))
    shared = F.when(end.isNotNull(), F.datediff(F.least("line_end", end), F.greatest("line_start", start)))
    drug = Window.partitionBy(*LINE_KEY, "drug_name")
    return pairs.withColumn("days_in_line", shared).select(
        *LINE_KEY, "line_name", "drug_name", "category", "sub_category", "episode_num",
        "episode_start_date", "episode_end_date", "days_in_line",
        F.coalesce(F.sum("days_in_line").over(drug), F.lit(0)).cast("long").alias("drug_days"),
        F.array_contains(list_items(F.col("line_name")), F.upper(trim_item(F.col("drug_name")))).alias("in_name"))


def setting_by_window(lines: DataFrame, cohort: DataFrame, before_days: int, after_days: int) -> DataFrame:
    """Lines per setting with each window at half, once and twice its configured length.

    Both tests look from the setting anchor. Every pair of windows lists all
    three settings, with 0 where no line has one.
    """
    def label(before, after):
        return setting_label(
            neoadjuvant(F.col("line_of_therapy"), F.col("line_start"), F.col("setting_index"), before),
            adjuvant(F.col("seq_n"), F.col("line_start"), F.col("setting_index"), after))

    windows = [(b, a) for b in sorted({before_days // 2, before_days, before_days * 2})
               for a in sorted({after_days // 2, after_days, after_days * 2})]
    sequenced = sequence_lines(lines, cohort).withColumn("_usual", label(before_days, after_days))
    labelled = sequenced.select(PATIENT, "_usual", F.inline(F.array(*[
        F.struct(F.lit(b).alias("before_days"), F.lit(a).alias("after_days"), label(b, a).alias("line_setting"))
        for b, a in windows])))
    key = ["before_days", "after_days", "line_setting"]
    counts = labelled.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct(PATIENT).alias("n_patients"),
        F.count_if(F.col("line_setting") != F.col("_usual")).alias("n_changed"))
    every = lines.sparkSession.createDataFrame(
        [(b, a, s) for b, a in windows for s in (NEOADJUVANT, ADJUVANT, ADVANCED)],
        "before_days int, after_days int, line_setting string")
    return every.join(counts, key, "left").fillna(0, ["n_lines", "n_patients", "n_changed"])


def next_treatment_curve(lines: DataFrame, contacts: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per line number, of lines not yet followed by another.

    ``contacts`` holds each patient's dated records (``startdate``); a last
    line is censored at the latest of them. The curve's windows run over
    counts per line number and day, not over lines.
    """
    last = contacts.groupBy(PATIENT).agg(F.max("startdate").alias("_last"))
    days = F.datediff(F.coalesce("_next_start", "_last"), "line_start")
    counted = (next_line(lines).join(last, PATIENT, "left")
               .groupBy("line_of_therapy", days.alias("days"))
               .agg(F.count(F.lit(1)).alias("_n"), F.count("_next_start").alias("n_events")))
    later = Window.partitionBy("line_of_therapy").orderBy(F.desc("days"))
    events = counted.withColumn("n_at_risk", F.sum("_n").over(later)).where("n_events > 0")
    earlier = (Window.partitionBy("line_of_therapy").orderBy("days")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return events.select("line_of_therapy", "days", "n_at_risk", "n_events",
                         F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(earlier).alias("survival"))


def chart_line_concordance(chart_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Each charted line with the derived line that shares most days with it.

    On a tie the lowest line number wins. A charted line without an end lasts
    for its days on therapy.
    """
    start = F.col("c.line_start")
    end = F.coalesce(F.col("c.line_end"), F.date_add(start, F.col("c.days_on_therapy").cast("int")))
    found = F.transform("_lines", lambda x: F.struct(
        F.datediff(F.least(x["line_end"], end), F.greatest(x["line_start"], start)).alias("days"),
        (-x["line_of_therapy"]).alias("order"), x.alias("line")))
    best = (chart_lines.alias("c").join(_patient_lines(lines), PATIENT, "left")
            .select("c.*", F.array_max(F.filter(found, lambda x: x["days"] > 0)).alias("_best")))
    line = F.col("_best.line")
    return best.select(
        "line_id", PATIENT, line["line_of_therapy"].alias("derived_line"),
        F.coalesce("_best.days", F.lit(0)).alias("overlap_days"),
        same_items(F.col("line_name"), line["line_name"]).alias("same_drugs"),
        (F.col("line_of_therapy") == line["line_of_therapy"]).alias("same_number"),
        F.datediff(line["line_start"], F.col("line_start")).alias("start_diff"))


def compare_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Lines that were added, removed or changed between two deliveries of lines."""
    def side(lines: DataFrame, name: str) -> DataFrame:
        return lines.select(*LINE_KEY, F.struct(
            F.col("line_name").alias("name"), F.col("line_start").alias("start"),
            F.col("line_end").alias("end"), F.col("days_on_therapy").alias("days")).alias(name))

    both = side(old, "old").join(side(new, "new"), LINE_KEY, "full")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .otherwise("changed"))
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *LINE_KEY, change.alias("change"),
        *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for c in ("name", "start", "end", "days") for s in ("old", "new")])
