"""Exact code matching, and stage tables without rows."""

import pytest
from pyspark.sql import functions as F

from regimenflow.functions.patterns import code_regex, is_code_pattern, similar_regex
from regimenflow.operators.matching import invalid_codes, match_by_code
from regimenflow.settings import collect_bounded
from regimenflow.sources.stages import StageStore


@pytest.mark.parametrize("code, value, matches", [
    ("J1_", "J12", True),
    ("J1_", "J12\n", False),
    ("J1%", "J1\n2", True),
    ("J(12|34)_", "J345", True),
    ("J(12|34)_", "J12", False),
    ("(A%", "(A1", True),
    ("A|_", "A|1", True),
    ("A|_", "A", False),
    ("x)(a|b)(_", "x)b(1", True),
    ("1.5_", "1x5_", False),
])
def test_code_patterns_match_whole_values(spark, code, value, matches):
    row = spark.createDataFrame([(code, value)], "code string, value string")
    regex = row.select(code_regex(F.col("code"))).first()[0]
    assert row.select(F.col("value").rlike(regex)).first()[0] is matches


def test_lone_brackets_are_literals(spark):
    codes = spark.createDataFrame([("A(",), ("A|B",), ("(A|B)",), ("A_",)], "code string")
    assert [r[0] for r in codes.select(is_code_pattern(F.col("code"))).collect()] == [False, False, True, True]


@pytest.mark.parametrize("code, value, matches", [
    ("J8[0-4][0-9]{2}", "J8499", True),
    ("J8[0-4][0-9]{2}", "J8599", False),
    ("(J|C)9[^0]%", "C91", True),
    ("(J|C)9[^0]%", "C90", False),
    ("J1|C2", "C2", True),
    ("J1|C2", "J1C2", False),
    ("a.b+", "a.bb", True),
    ("a.b+", "axbb", False),
    ("50\\%[.&^-]", "50%^", True),
    ("x{2,}_?", "xx", True),
    ("^a$", "^a$", True),
])
def test_similar_patterns(spark, code, value, matches):
    row = spark.createDataFrame([(value,)], "value string")
    assert row.select(F.col("value").rlike(similar_regex(code))).first()[0] is matches


@pytest.mark.parametrize("code", ["(a", "a)", "[a", "a]", "*a", "a**", "a|+", "[z-a]", "a{", "a{2,1}", "a\\"])
def test_invalid_similar_patterns(code):
    assert similar_regex(code) is None


def test_similar_codes_find_records_and_invalid_ones_are_listed(spark):
    rules = spark.createDataFrame([("A", "HCPCS", code, 9, "C", "S") for code in ("J8[0-4]_", "J900", "(J")],
                                  "upd_name string, vocabulary string, code string, grace_period int, category string, sub_category string")
    records = spark.createDataFrame([(1, v, None, None) for v in ("J841", "J851", "J900", "(J")],
                                    "patient_id long, value string, startdate date, enddate date")
    assert {r["matched_value"] for r in match_by_code(records, rules, similar=True).collect()} == {"J841", "J900"}
    assert [r["code"] for r in invalid_codes(rules).collect()] == ["(J"]


def test_stage_without_rows_can_be_read(spark, tmp_path):
    store = StageStore(spark, str(tmp_path))
    empty = spark.createDataFrame([], "patient_id long, line_name string")
    assert store.save(empty, "quarantine").count() == 0
    assert store.read("quarantine").columns == ["patient_id", "line_name"]


def test_only_finished_runs_of_the_same_data_are_latest(spark, tmp_path):
    store = StageStore(spark, str(tmp_path))
    assert store.latest_run("lines") is None
    with pytest.raises(FileNotFoundError):
        store.read("lines")
    for run_id, source, finished in (("1", "here", True), ("2", "there", True), ("3", "here", False)):
        store.write(spark.createDataFrame([(run_id,)], "v string"), "lines", run_id)
        if finished:
            store.finish(run_id, ["lines"], source, {"containment": "set" if run_id == "2" else "substring"})
    assert store.latest_run("lines") == "2"
    assert store.latest_run("lines", "here") == "1"
    assert store.latest_run("lines", options={"containment": "substring"}) == "1"
    assert store.latest_run("episodes") is None
    assert store.read("lines", "3").first()["v"] == "3"


def test_names_switch_only_to_finished_runs(spark, tmp_path):
    store = StageStore(spark, str(tmp_path / "with`tick"))
    names = {"lines": "pub_lines", "exposures": "pub_lot_data"}
    for run_id in ("1", "2"):
        store.write(spark.createDataFrame([(run_id,)], "v string"), "lines", run_id)
        if run_id == "2":
            with pytest.raises(ValueError, match="has not finished stages exposures, lines"):
                store.publish(run_id, names)
            assert spark.table("pub_lines").first()["v"] == "1"
        store.write(spark.createDataFrame([(run_id, False), ("bad", True)], "v string, end_before_start boolean"),
                    "matched_records", run_id)
        store.finish(run_id, ["lines", "exposures"])
        store.publish(run_id, names)
        for name in names.values():
            assert [r["v"] for r in spark.sql(f"SELECT * FROM {name}").collect()] == [run_id]


def test_long_code_lists_are_accepted(spark):
    assert len(collect_bounded(spark.range(10_001), "codes")) == 10_001
