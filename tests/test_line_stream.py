"""Lines kept current from streams, against lines of a full run."""

from __future__ import annotations

import datetime
import re

import pytest
from cases import d, exposures, ordered

from regimenflow.plans import incremental
from regimenflow.plans.pipeline import Run, run_pipeline
from regimenflow.streaming import lines as line_streaming

FILLS = "patient_id long, ndc_code string, fill_date date, end_date date"
ORDERS = "patient_id long, order_text string, start_date date"


class Tables:
    """Made-up settings and records of two sources."""

    def __init__(self, spark, fills, orders):
        cohort = {"Table": "patients", "Patient_ID": "patient_id", "Treatment_Index": "treatment_index",
                  "Setting_Index": "setting_index", "Before_Index": "180", "After_Index": "90"}
        self.tables = {
            "fills": spark.createDataFrame(fills, FILLS),
            "orders": spark.createDataFrame(orders, ORDERS),
            "treatments": spark.createDataFrame([("AAA", "Non-IO", 20, "C", "S"), ("BBB", "IO", 20, "C", "S")],
                                                "upd_name string, class string, days_sup int, category string, sub_category string"),
            "drug_codes": spark.createDataFrame([("AAA", "NDC", "1%"), ("BBB", "NDC", "2")],
                                                "drug string, vocabulary string, code string"),
            "source_catalog": spark.createDataFrame(
                [("x", "fills", "fill_date", "end_date", "NDC", "N", "ndc_code", "patient_id"),
                 ("x", "orders", "start_date", "N", "DESCRIPTION", "N", "order_text", "patient_id")],
                "database string, table_name string, start_col string, end_col string, vocabulary string, "
                "days_sup_avl string, col_name string, id_col string"),
            "cohort_settings": spark.createDataFrame(list(cohort.items()), "element string, input string"),
            "patients": spark.createDataFrame([(i, d(0), d(0)) for i in range(1, 5)],
                                              "patient_id long, treatment_index date, setting_index date")}

    def table(self, name, database=None):
        return self.tables[name]


def deliveries():
    """Fills and orders of four patients in three deliveries, late and re-sent rows among them."""
    return [
        ([(1, "11", d(0), d(30)), (2, "2", d(5), d(50)), (3, "99", d(0), d(9))], [(4, "aaa daily", d(3))]),
        ([(1, "2", d(31), d(90)), (2, "2", d(5), d(50)), (4, "12", d(10), d(40))], [(2, "stop", d(9))]),
        ([(1, "11", d(20), d(45)), (3, "2", d(1), d(60)), (9, "2", d(1), d(60))], [(4, "bbb", d(39)), (4, "BBB", None)]),
    ]


@pytest.fixture
def setup(spark, tmp_path):
    parts = deliveries()
    run = Run.from_tables(Tables(spark, [r for f, _ in parts for r in f], [r for _, o in parts for r in o]))
    folders = {name: str(tmp_path / name) for name in ("fills", "orders")}

    def deliver(i):
        for name, schema, rows in zip(folders, (FILLS, ORDERS), parts[i]):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folders[name])

    def stream(checkpoint="cp"):
        schemas = {name: run.tables.table(name).schema for name in folders}
        line_streaming.run_line_stream(run, folders, schemas, str(tmp_path / "exposures"), str(tmp_path / "lines"),
                                       str(tmp_path / checkpoint), max_files_per_trigger=1)

    def current():
        return ordered(incremental.current_rows(spark, str(tmp_path / "lines")), "patient_id", "line_of_therapy", "line_name",
                       "line_start", "line_end", "days_on_therapy")

    expected = ordered(run_pipeline(run, stop_after="lines")["lines"], "patient_id", "line_of_therapy", "line_name",
                       "line_start", "line_end", "days_on_therapy")
    assert len({r[0] for r in expected}) == 4 and any(isinstance(r[3], datetime.date) for r in expected)
    return deliver, stream, current, expected


def test_restart_and_batches_delivered_twice(setup):
    deliver, stream, current, expected = setup
    deliver(0)
    stream()
    assert current() != expected
    deliver(1)
    deliver(2)
    stream()
    assert current() == expected
    stream("another-checkpoint")  # reads all files again
    assert current() == expected


def test_failure_between_exposures_and_lines(setup, monkeypatch):
    deliver, stream, current, expected = setup
    for i in range(3):
        deliver(i)
    real, calls = incremental.replace_patients, []

    def fail_once(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("executor lost")
        real(*args)

    monkeypatch.setattr(incremental, "replace_patients", fail_once)
    with pytest.raises(Exception, match="executor lost"):
        stream()
    stream()
    assert current() == expected


def test_lines_of_a_batch_compute_episodes_once(setup, monkeypatch):
    deliver, stream, current, expected = setup
    for i in range(3):
        deliver(i)
    real, inputs = incremental.replace_patients, []

    def replace(path, rows, *args):
        leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
        inputs.append(sorted(leaves.apply(i).nodeName() for i in range(leaves.size())))
        real(path, rows, *args)

    monkeypatch.setattr(incremental, "replace_patients", replace)
    stream()
    assert current() == expected
    # The persisted episodes, for their dates and for their drugs, and the cohort.
    assert inputs == [["InMemoryRelation", "InMemoryRelation", "LogicalRDD"]] * 3


@pytest.mark.parametrize("distinct", [False, True])
def test_merge_of_null_and_repeated_exposures(spark, tmp_path, distinct):
    path = str(tmp_path / "exposures")
    incremental.create_exposures(spark, path)
    rows = exposures(spark, [(1, "A", 0, None, 5), (1, "A", 0, 9, 5), (2, "B", 3, 9, 5)])
    rows = rows.persist() if distinct else rows.unionByName(rows)
    for load in ("first", "again"):
        incremental.merge_exposures(spark, path, rows, load, distinct=distinct)
    assert incremental.read_exposures(spark, path).count() == 3


def test_merge_reads_only_touched_buckets(spark, tmp_path):
    path = str(tmp_path / "exposures")
    incremental.create_exposures(spark, path)
    old = exposures(spark, [(i, "A", 0, 9, 5) for i in range(300)])
    incremental.append_exposures(old, path, "first")
    found = incremental.exposures_of(spark, path, old.where("patient_id in (7, 8)").select("patient_id"))
    assert found.count() == 2
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PartitionFilters: \[[^]]*{incremental.BUCKET}#\d+ (IN|INSET)", plan)
    new = exposures(spark, [(7, "A", 0, 9, 5), (7, "B", 0, 9, 5), (301, "A", 0, None, 5)])
    for load in ("second", "again"):
        gained = incremental.merge_exposures(spark, path, new, load)
        assert sorted(r[0] for r in gained.collect()) == ([7, 301] if load == "second" else [])
    assert incremental.read_exposures(spark, path).count() == 302
