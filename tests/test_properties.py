"""Laws every run must obey, and the shape of the physical plan."""

from __future__ import annotations

import datetime
import os
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from regimenflow import jobs
from regimenflow.operators import cohort as cohort_ops
from regimenflow.operators import episodes
from regimenflow.operators.episodes import (build_episodes, drug_intervals, episode_boundaries, exposure_neighbors,
                                             number_episodes)
from regimenflow.operators.lines import build_lines
from regimenflow.operators.regimens import build_regimens
from regimenflow.operators.reports import gap_distribution
from regimenflow.operators.setting import classify_setting
from regimenflow.plans import pipeline
from regimenflow.plans.pipeline import Run, local_copy, run_pipeline
from regimenflow.sources.stages import StageStore
from regimenflow.sources.tables import ParquetFolder


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    run = Run.from_tables(ParquetFolder(spark, os.path.join(data_dir, "sf0.001")))
    out = run_pipeline(run)
    out["valid"] = run.valid_cohort()
    return out


def _overlaps(df, key, start, end):
    w = Window.partitionBy(*key).orderBy(start, end)
    return (df.where(F.col(end).isNotNull())
            .withColumn("_prev_end", F.lag(end).over(w))
            .where(F.col("_prev_end") > F.col(start)).count())


def test_episodes_of_a_drug_are_disjoint(stages):
    eps = stages["episodes"]
    key = ["patient_id", "drug_name", "category", "sub_category"]
    w = Window.partitionBy(*key).orderBy("episode_start_date", "episode_end_date")
    touching = (eps.where(F.col("episode_end_date").isNotNull())
                .withColumn("_prev_end", F.lag("episode_end_date").over(w))
                .where(F.col("_prev_end") >= F.col("episode_start_date")).count())
    assert touching == 0
    nums = eps.groupBy(*key).agg(F.count("*").alias("n"), F.max("episode_num").alias("m"))
    assert nums.where("n != m").count() == 0


def test_regimens_are_disjoint_and_long_enough(stages):
    regs = stages["regimens"]
    assert regs.where(F.datediff("regimen_end_date", "regimen_start_date") < 8).count() == 0
    assert _overlaps(regs, ["patient_id"], "regimen_start_date", "regimen_end_date") == 0
    assert regs.where(F.col("lvl") != F.size(F.split("product_name", ","))).count() == 0


def test_lines_are_numbered_and_bounded(stages):
    lines = stages["lines"]
    w = Window.partitionBy("patient_id").orderBy("line_start")
    numbered = lines.withColumn("_rn", F.row_number().over(w))
    assert numbered.where(F.col("_rn") != F.col("line_of_therapy")).count() == 0
    assert _overlaps(lines, ["patient_id"], "line_start", "line_end") == 0
    assert lines.where(F.col("days_on_therapy")
                       > F.datediff("line_end", "line_start")).count() == 0
    assert lines.where(F.col("line_start") < F.col("treatment_index")).count() == 0


def test_setting_keeps_every_line(stages):
    assert stages["setting"].count() == stages["lines"].count()


def test_result_does_not_depend_on_partitioning(stages):
    exposures, valid = stages["exposures"], stages["valid"]

    def lines_of(df):
        eps = build_episodes(cohort_ops.restrict_to_cohort(df, valid))
        return sorted(tuple(r) for r in build_lines(build_regimens(eps), valid).collect())

    one = lines_of(exposures.repartition(1))
    many = lines_of(exposures.repartition(13, "startdate").sortWithinPartitions(F.rand(7)))
    assert one == many


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_has_no_python_and_no_pair_product(stages):
    plan = _plan(stages["setting"])
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_tables_that_grow_with_patients_are_not_broadcast(stages):
    exposures, valid = local_copy(stages["exposures"]), local_copy(stages["valid"])
    eps = build_episodes(cohort_ops.restrict_to_cohort(drug_intervals(exposures), valid), distinct=True)
    labelled = classify_setting(build_lines(build_regimens(eps), valid), valid, 1, 1)
    assert "Broadcast" not in _plan(labelled)


def test_distinct_intervals_are_not_grouped_again(stages):
    intervals = cohort_ops.restrict_to_cohort(
        drug_intervals(local_copy(stages["exposures"])), local_copy(stages["valid"]))
    once, twice = exposure_neighbors(intervals, distinct=True), exposure_neighbors(intervals)
    assert _plan(once).count("HashAggregate") < _plan(twice).count("HashAggregate")
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


@pytest.mark.parametrize("step", [
    exposure_neighbors,
    lambda rows: episode_boundaries(exposure_neighbors(rows)),
    lambda rows: number_episodes(episode_boundaries(exposure_neighbors(rows)))])
def test_drugs_of_one_patient_are_spread_over_tasks(spark, step):
    day = F.to_date(F.lit("2020-01-01"))
    rows = local_copy(spark.range(400).select(
        F.lit(7).cast("long").alias("patient_id"), F.concat(F.lit("drug "), F.col("id") % 40).alias("upd_name"),
        F.lit("code").alias("matched_value"), F.date_add(day, F.col("id").cast("int")).alias("startdate"),
        F.date_add(day, F.col("id").cast("int") + 5).alias("enddate"), F.lit(30).alias("grace_period"),
        F.lit("a").alias("category"), F.lit("b").alias("sub_category")))
    cohort = spark.createDataFrame([(7,)], "patient_id long").withColumn("treatment_index", day)
    found = step(cohort_ops.restrict_to_cohort(rows, cohort))
    assert found.select(F.spark_partition_id()).distinct().count() > 3


def test_gaps_are_found_drug_by_drug(stages):
    rows = cohort_ops.restrict_to_cohort(local_copy(stages["exposures"]), local_copy(stages["valid"]))
    dealt = [line for line in _plan(gap_distribution(rows)).splitlines() if "REPARTITION_BY_NUM" in line]
    assert dealt and all("patient_id" in line and "upd_name" in line for line in dealt)


@pytest.mark.parametrize("job", ["episode_boundaries", "number_episodes", "gap_distribution"])
def test_more_exposures_get_more_parts(spark, data_dir, monkeypatch, job):
    monkeypatch.setattr(episodes, "PART_ROWS", 10)
    dealt = re.findall(r"(\d+)\), REPARTITION_BY_NUM", _plan(getattr(jobs, job)(spark, os.path.join(data_dir, "sf0.001"))))
    assert dealt and all(int(n) > 100 for n in dealt)


@pytest.mark.parametrize("start_at", ["sources", "exposures"])
def test_runs_deal_more_exposures_into_more_parts(spark, data_dir, stages, monkeypatch, start_at):
    monkeypatch.setattr(episodes, "PART_ROWS", 10)
    run = Run.from_tables(ParquetFolder(spark, os.path.join(data_dir, "sf0.001")))
    out = run_pipeline(run, start_at=start_at, saved=stages["exposures"], stop_after="episodes")
    dealt = re.findall(r"(\d+)\), REPARTITION_BY_NUM", _plan(out["episodes"]))
    assert dealt and all(int(n) > 100 for n in dealt)


@pytest.mark.parametrize("job", ["grace_period_sensitivity", "cohort_attrition"])
def test_drug_intervals_are_compared_once(spark, data_dir, monkeypatch, job):
    calls, compare = [], episodes.exposure_neighbors
    monkeypatch.setattr(episodes, "exposure_neighbors", lambda *args, **more: calls.append(1) or compare(*args, **more))
    getattr(jobs, job)(spark, os.path.join(data_dir, "sf0.001"))
    assert len(calls) == 1


def test_courses_join_to_the_episodes_of_each_grace_period(spark):
    rng = random.Random(4)
    rows = []
    for patient in range(40):
        grace = rng.choice([0, 5, 21])
        for _ in range(rng.randint(1, 30)):
            start = datetime.date(2020, 1, 1) + datetime.timedelta(rng.randrange(400))
            end = None if rng.random() < 0.05 else start + datetime.timedelta(rng.randrange(30))
            rows.append((patient, "DRUG", "A", "B", start, end, grace))
    intervals = spark.createDataFrame(rows, "patient_id long, upd_name string, category string, sub_category string, "
                                            "startdate date, enddate date, grace_period int").distinct().localCheckpoint()
    percents = (50, 100, 150, 200)
    courses = episodes.shortest_courses(intervals, percents)
    counts = set()
    for percent in percents:
        scaled = intervals.withColumn("grace_period", episodes.scaled_grace(percent))
        want = sorted(map(repr, episodes.interval_spans(scaled, distinct=True).collect()))
        assert sorted(map(repr, episodes.join_courses(courses, percent).collect())) == want
        counts.add(len(want))
    assert len(counts) == len(percents)


def test_more_records_get_more_parts(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(pipeline, "PART_RECORDS", 50)
    plans, write = [], StageStore.write
    monkeypatch.setattr(StageStore, "write", lambda self, df, *names: plans.append((names[0], _plan(df))) or write(self, df, *names))
    run = Run.from_tables(ParquetFolder(spark, os.path.join(data_dir, "sf0.001")))
    run_pipeline(run, StageStore(spark, str(tmp_path)), stop_after="exposures")
    dealt = re.findall(r"(\d+)\), REPARTITION_BY_NUM", dict(plans)["matched_records"])
    assert dealt and all(int(n) > 100 for n in dealt)


def test_record_scans_read_only_needed_columns(stages):
    plan = _plan(stages["exposures"])
    schemas = [line for line in plan.splitlines() if "rx_fills" in line]
    assert schemas, "no scan of rx_fills"
    for line in schemas:
        assert "quantity" not in line and "source_file" not in line


def test_repeated_records_of_a_hot_patient_change_nothing(stages):
    exposures, valid = stages["exposures"], stages["valid"]
    busiest = (exposures.groupBy("patient_id").count()
               .orderBy(F.desc("count"), "patient_id").first()["patient_id"])
    copies = (exposures.where(F.col("patient_id") == busiest)
              .select("*", F.explode(F.array_repeat(F.lit(1), 25)).alias("_copy"))
              .drop("_copy"))

    def lines_of(df):
        eps = build_episodes(cohort_ops.restrict_to_cohort(df, valid))
        return sorted(tuple(r) for r in build_lines(build_regimens(eps), valid).collect())

    assert lines_of(exposures.unionByName(copies)) == lines_of(exposures)


class _BadClass:
    """The tables of a folder, with one treatment given a made-up class."""

    def __init__(self, base):
        self.base = base

    def table(self, name, database=None):
        df = self.base.table(name, database)
        if name == "treatments":
            first = df.orderBy("upd_name").first()["upd_name"]
            df = df.withColumn("class", F.when(F.col("upd_name") == first, F.lit("Unknown"))
                               .otherwise(F.col("class")))
        return df


def test_settings_error_stops_the_run_before_any_write(spark, data_dir, tmp_path):
    from regimenflow.settings import SettingsError
    from regimenflow.sources.stages import StageStore
    run = Run.from_tables(_BadClass(ParquetFolder(spark, os.path.join(data_dir, "sf0.001"))))
    root = tmp_path / "stages"
    with pytest.raises(SettingsError):
        run_pipeline(run, StageStore(spark, str(root)))
    assert not root.exists()


def test_overlapping_spans_are_saved_and_paired_sparsely(spark, data_dir):
    found = jobs.overlapping_episodes(spark, os.path.join(data_dir, "sf0.001"))
    assert "lag(" not in _plan(found)  # drug intervals are compared before, once


def test_overlapping_spans_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(7)
    rows = []
    for patient in [None, *range(30)]:
        for number in range(1, rng.randint(2, 12)):
            start = datetime.date(2020, 1, 1) + datetime.timedelta(rng.randrange(700))
            end = None if rng.random() < 0.1 else start + datetime.timedelta(rng.choice([0, 5, 40, 200]))
            rows.append((patient, "DRUG", "A", "B", number, start, end))
    want = []
    for a in rows:
        met = [b[4:] for b in rows if a[0] is not None and a[:4] == b[:4] and a[4] != b[4] and a[6] and b[6]
               and a[5] <= b[6] and b[5] <= a[6]]
        want += [a + b for b in met or [(None, None, None)]]
    assert 100 < len([r for r in want if r[7]]) and 30 < len([r for r in want if not r[7]])
    spans = spark.createDataFrame(rows, "patient_id long, upd_name string, category string, sub_category string, "
                                        "episode_num long, episode_start_date date, episode_end_date date")
    assert sorted(map(repr, map(tuple, episodes.overlapping_episodes(spans).collect()))) == sorted(map(repr, want))


def test_repeated_matches_are_dropped_once_on_the_way_to_lines(spark, data_dir):
    run = Run.from_tables(ParquetFolder(spark, os.path.join(data_dir, "sf0.001")))
    out = run_pipeline(run, stop_after="episodes")
    assert out["exposures"].count() == out["exposures"].distinct().count()
    assert "matched_value" not in _plan(out["episodes"])
