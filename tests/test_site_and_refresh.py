"""Runs over text patient ids, scaled grace periods, and repeated refreshes of lines."""

from __future__ import annotations

import os

import pytest
from cases import chart, lines, ordered
from pyspark.sql import functions as F

from regimenflow import jobs
from regimenflow.operators import audit, matching
from regimenflow.operators.corrections import regimen_matches
from regimenflow.plans import incremental


def test_site_lines_keep_text_ids(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    found = jobs.run_site_lines(spark, folder)
    assert dict(found.dtypes)["patient_id"] == "string"
    rows = ordered(found, "patient_id", "line_of_therapy", "seq_n")
    assert rows and len(set(rows)) == len(rows)
    assert any(r[0].startswith("007-") for r in rows)


def test_unscaled_grace_agrees_with_lines(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    (row,) = jobs.grace_period_sensitivity(spark, folder, percents=(100,)).collect()
    expected = jobs.build_lines(spark, folder).agg(
        F.count("*"), F.count_distinct("patient_id"), F.avg("days_on_therapy")).first()
    assert (row["n_lines"], row["n_patients"]) == tuple(expected)[:2]
    assert row["mean_days"] == pytest.approx(expected[2])


def test_repeated_and_tenth_loads_replace_lines(spark, tmp_path):
    path = str(tmp_path / "lines")
    for load in range(9, 12):
        rows = lines(spark, [(1, f"DRUG{load}", 1, 0, 30), (2, "OTHER", 1, 0, 30)])
        touched = rows if load == 9 else rows.where("patient_id = 1")
        for _ in range(2):  # delivered twice
            incremental.replace_patients(path, touched, touched, f"{load}-x")
    assert ordered(incremental.current_rows(spark, path), "patient_id", "line_name") == [
        (1, "DRUG11"), (2, "OTHER")]


def test_load_without_patient_list_does_not_count(spark, tmp_path):
    path = str(tmp_path / "lines")
    old = lines(spark, [(1, "OLD", 1, 0, 30)])
    incremental.replace_patients(path, old, old, "a")
    incremental.append_load(lines(spark, [(1, "CUT OFF", 1, 0, 30)]), path, "9999-b")
    assert ordered(incremental.current_rows(spark, path), "line_name") == [("OLD",)]


def test_long_wildcard_rule(spark):
    names = [f"D{i}" for i in range(8)]
    df = spark.createDataFrame([(",".join(reversed(names)),), (",".join(names[:7] + ["X"]),),
                                (",".join(names[1:]),), (None,)], "v string")
    rule = ",".join(names[:7] + ["D%"])
    assert [r[0] for r in df.select(regimen_matches(F.col("v"), rule)).collect()] == [True, False, False, False]


def test_twelve_wildcard_items_pair_up(spark):
    rule = ",".join([f"D{i}%" for i in range(9)] + ["%X", "%", "%"])
    fits = ["D0", "D1a", "D2", "D3", "D4", "D5", "D6", "D7", "D8", "D8X", "other", "more"]
    df = spark.createDataFrame([(",".join(v),) for v in (
        fits, fits[::-1], fits[1:] + ["D1b"], fits[:9] + ["D9X", "D8", "D8"], fits[:-1], fits[:9] + ["a", "b", "c"])], "v string")
    assert [r[0] for r in df.select(regimen_matches(F.col("v"), rule)).collect()] == [True, True, False, True, False, False]


def test_unknown_class_fails_a_count(spark):
    bad = spark.createDataFrame([("X", "Unheard", 3)], "upd_name string, class string, days_sup int")
    with pytest.raises(Exception, match="unknown treatment class"):
        matching.grace_periods(bad).count()


def test_compare_lines(spark):
    old = lines(spark, [(1, "A", 1, 0, 30), (1, "B", 2, 40, 60), (2, "A", 1, 0, 30)])
    new = lines(spark, [(1, "A", 1, 0, 30), (1, "C", 2, 40, 60), (3, "A", 1, 0, 30)])
    assert ordered(audit.compare_lines(old, new), "patient_id", "line_of_therapy", "change") == [
        (1, 2, "changed"), (2, 1, "removed"), (3, 1, "added")]
    assert audit.compare_lines(old, old).isEmpty()


def test_charted_line_takes_longest_overlap(spark):
    derived = lines(spark, [(1, "A,B", 1, 0, 20), (1, "C", 2, 30, 50)])
    charted = chart(spark, [(1, 1, "b, a", 1, 1, 0, 20), (2, 1, "C", 1, 2, 10, 40), (3, 1, "C", 3, 3, 60, 70)])
    found = audit.chart_line_concordance(charted.withColumn("days_on_therapy", F.lit(5)), derived)
    assert [tuple(r)[2:] for r in found.orderBy("line_id").collect()] == [
        (1, 20, True, True, 0), (1, 10, False, True, -10), (None, 0, None, None, None)]
