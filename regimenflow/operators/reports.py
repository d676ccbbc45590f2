"""Treatment-pattern reports over the episodes, lines and setting stages.

Each report is one or two aggregates over a stage table. Groups such as
line number 1 hold most patients, so the aggregates are all partial
(combined map-side before the shuffle); the exact median uses
``percentile_disc``, whose buffer holds one count per distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..columns import PATIENT
from ..functions.lists import item_count, list_items

# Line lengths, in days, counted by the persistence report.
PERSISTENCE_DAYS = (90, 180, 365)

# Gap buckets of the gap profile: (label, lowest gap, highest gap).
GAP_BUCKETS = [("<=0", None, 0), ("1-14", 1, 14), ("15-30", 15, 30), ("31-60", 31, 60),
               ("61-90", 61, 90), ("91-180", 91, 180), (">180", 181, None)]


def regimen_frequency(lines: DataFrame) -> DataFrame:
    """Lines and patients per (line number, regimen name), with the patient share."""
    groups = lines.groupBy("line_of_therapy", "line_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct(PATIENT).alias("n_patients"))
    totals = lines.groupBy("line_of_therapy").agg(
        F.count_distinct(PATIENT).alias("_patients"))
    return (groups.join(totals, "line_of_therapy")
            .select("line_of_therapy", "line_name", "n_lines", "n_patients",
                    (F.col("n_patients") / F.col("_patients")).alias("share")))


def line_duration_stats(lines: DataFrame) -> DataFrame:
    """Days on therapy per line number: count, mean, lower median, min, max, mean span."""
    return lines.groupBy("line_of_therapy").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.avg("days_on_therapy").alias("mean_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days_on_therapy)")
        .cast("long").alias("median_days"),
        F.min("days_on_therapy").cast("long").alias("min_days"),
        F.max("days_on_therapy").cast("long").alias("max_days"),
        F.avg(F.datediff("line_end", "line_start")).alias("mean_span"))


def next_line(lines: DataFrame) -> DataFrame:
    w = Window.partitionBy(PATIENT).orderBy("line_of_therapy")
    return lines.select("*", F.lead("line_name").over(w).alias("_next_name"),
                        F.lead("line_start").over(w).alias("_next_start"))


def line_transitions(lines: DataFrame) -> DataFrame:
    """Patients moving from each line's regimen to the next line's (or 'END')."""
    nxt = next_line(lines)
    return nxt.groupBy(
        F.col("line_of_therapy").alias("from_line"), F.col("line_name").alias("from_name"),
        F.coalesce("_next_name", F.lit("END")).alias("to_name"),
    ).agg(F.count_distinct(PATIENT).alias("n_patients"))


def time_to_next_treatment(lines: DataFrame) -> DataFrame:
    """Days from each line's start to the next start, and treatment-free days after it."""
    nxt = next_line(lines)
    return nxt.select(
        PATIENT, "line_of_therapy", "line_name",
        F.col("_next_start").isNotNull().alias("has_next"),
        F.datediff("_next_start", "line_start").alias("next_start_days"),
        F.datediff("_next_start", "line_end").alias("free_days"))


def drug_exposure_summary(episodes: DataFrame) -> DataFrame:
    """Patients, episodes and episode days per drug."""
    days = F.datediff("episode_end_date", "episode_start_date")
    closed = F.col("episode_end_date").isNotNull()
    out = episodes.groupBy("drug_name").agg(
        F.count_distinct(PATIENT).alias("n_patients"),
        F.count(F.lit(1)).alias("n_episodes"),
        F.sum(F.when(closed, days)).cast("long").alias("total_days"),
        F.count(F.when(closed, F.lit(1))).alias("_closed"),
        F.count(F.when(~closed, F.lit(1))).alias("n_open"))
    return out.select("drug_name", "n_patients", "n_episodes", "total_days",
                      F.when(F.col("_closed") > 0, F.col("total_days") / F.col("_closed"))
                      .alias("mean_days"), "n_open")


def setting_distribution(setting: DataFrame) -> DataFrame:
    """Lines and patients per (setting, line number)."""
    return setting.groupBy("line_setting", "line_of_therapy").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct(PATIENT).alias("n_patients"))


def patient_line_history(lines: DataFrame) -> DataFrame:
    """One row per treated patient with the ordered list of their lines."""
    return lines.groupBy(PATIENT).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("line_start").alias("first_start"),
        F.max("line_end").alias("last_end"),
        F.array_sort(F.collect_list(F.struct(
            "line_of_therapy", "line_name", "line_start", "line_end",
            "days_on_therapy"))).alias("history"))


def first_line_by_year(lines: DataFrame) -> DataFrame:
    """Patients per first-line regimen and start year, with the year's share."""
    first = lines.where(F.col("line_of_therapy") == 1)
    groups = first.groupBy(F.year("line_start").alias("start_year"), "line_name").agg(
        F.count_distinct(PATIENT).alias("n_patients"))
    years = first.groupBy(F.year("line_start").alias("start_year")).agg(
        F.count_distinct(PATIENT).alias("_patients"))
    return groups.join(years, "start_year").select(
        "start_year", "line_name", "n_patients",
        (F.col("n_patients") / F.col("_patients")).alias("share"))


def combination_share(lines: DataFrame) -> DataFrame:
    """Lines combining two or more drugs, per line number."""
    combo = (item_count(F.col("line_name")) >= 2).cast("long")
    out = lines.groupBy("line_of_therapy").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(combo).alias("n_combination"))
    return out.withColumn("share", F.col("n_combination") / F.col("n_lines"))


def approx_patients_per_regimen(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct patients per (line number, regimen name)."""
    return lines.groupBy("line_of_therapy", "line_name").agg(
        F.approx_count_distinct(PATIENT, rsd).cast("double").alias("approx_patients"))


def approx_days_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of days on therapy per line number."""
    q = F.percentile_approx("days_on_therapy", [0.25, 0.5, 0.75], accuracy)
    out = lines.groupBy("line_of_therapy").agg(
        F.count(F.lit(1)).alias("n_lines"), q.alias("_q"))
    return out.select("line_of_therapy", "n_lines",
                      *[F.col("_q")[i].cast("long").alias(n)
                        for i, n in enumerate(["p25", "p50", "p75"])])


def line_persistence(lines: DataFrame, days=PERSISTENCE_DAYS) -> DataFrame:
    """First lines per regimen lasting at least 90, 180 and 365 days."""
    span = F.datediff("line_end", "line_start")
    return lines.where(F.col("line_of_therapy") == 1).groupBy("line_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count(F.when(span >= d, F.lit(1))).alias(f"n_{d}") for d in days])


def _item_multiset(text):
    return F.array_sort(F.transform(list_items(text), F.upper))


def same_items(a, b):
    return _item_multiset(a) == _item_multiset(b)


def chart_concordance(chart_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Each patient's charted first line against the derived first line."""
    chart = chart_lines.groupBy(PATIENT).agg(
        F.min_by(F.struct("line_name", "line_start"),
                 F.struct("line_of_therapy", "line_start", "line_id")).alias("_first"),
        F.count(F.lit(1)).alias("chart_lines"))
    derived = lines.groupBy(PATIENT).agg(
        F.max(F.when(F.col("line_of_therapy") == 1,
                     F.struct("line_name", "line_start"))).alias("_first"),
        F.count(F.lit(1)).alias("derived_lines"))
    c, d = chart.alias("c"), derived.alias("d")
    return c.join(d, PATIENT).select(
        PATIENT, F.col("c._first.line_name").alias("chart_first"),
        F.col("d._first.line_name").alias("derived_first"),
        F.coalesce(same_items(F.col("c._first.line_name"), F.col("d._first.line_name")),
                   F.lit(False)).alias("same_first"),
        "chart_lines", "derived_lines",
        F.datediff("d._first.line_start", "c._first.line_start").alias("start_diff"))


def source_overlap(code_matches: DataFrame, text_matches: DataFrame) -> DataFrame:
    """Patient-days per drug found by code only, by free text only, or by both."""
    days = (code_matches.select(PATIENT, "upd_name", "startdate",
                                F.lit(1).alias("_code"), F.lit(0).alias("_text"))
            .unionByName(text_matches.select(PATIENT, "upd_name", "startdate",
                                             F.lit(0).alias("_code"), F.lit(1).alias("_text"))))
    per_day = days.groupBy(PATIENT, "upd_name", "startdate").agg(
        F.max("_code").alias("c"), F.max("_text").alias("t"))
    return per_day.groupBy("upd_name").agg(
        F.count(F.when((F.col("c") == 1) & (F.col("t") == 0), F.lit(1))).alias("n_code_only"),
        F.count(F.when((F.col("c") == 0) & (F.col("t") == 1), F.lit(1))).alias("n_text_only"),
        F.count(F.when((F.col("c") == 1) & (F.col("t") == 1), F.lit(1))).alias("n_both"))


def _gap_bucket(gap):
    expr = None
    for label, low, high in GAP_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (gap >= low)
        if high is not None:
            cond = cond & (gap <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def gap_distribution(exposures_in_cohort: DataFrame, distinct: bool = False) -> DataFrame:
    """Gaps between consecutive distinct intervals of each drug, bucketed.

    ``distinct`` tells that the exposures are distinct drug intervals already.
    """
    from .episodes import DRUG_KEY, drug_intervals
    iv = exposures_in_cohort if distinct else drug_intervals(exposures_in_cohort)
    w = Window.partitionBy(*DRUG_KEY).orderBy(F.col("startdate"),
                                              F.col("enddate").asc_nulls_last())
    gaps = (iv.select("upd_name", "grace_period",
                      F.datediff("startdate", F.lag("enddate").over(w)).alias("gap"))
            .where(F.col("gap").isNotNull()))
    return gaps.groupBy("upd_name", _gap_bucket(F.col("gap")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.count(F.when(F.col("gap") > F.col("grace_period"), F.lit(1))).alias("n_beyond_grace"))
