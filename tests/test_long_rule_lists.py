"""Rule lists too long for a plan give the same matches as short ones."""

from __future__ import annotations

import pytest

from regimenflow.functions.patterns import fixed_beginning
from regimenflow.operators import matching

RULES = ("code string, vocabulary string, upd_name string, grace_period int, category string, "
         "sub_category string")


def _matches(spark, match, values, rules, *args):
    records = spark.createDataFrame([(k, v, None, None) for k, v in enumerate(values)],
                                    "patient_id bigint, value string, startdate date, enddate date")
    rules = spark.createDataFrame([(c, "X", name, 30, "C", None) for c, name in rules], RULES)
    return sorted((r["patient_id"], r["upd_name"]) for r in match(records, rules, *args).collect())


@pytest.mark.parametrize("limit", [0, 5_000])
def test_codes(spark, monkeypatch, limit):
    monkeypatch.setattr(matching, "COMPILED_RULES", limit)
    found = _matches(spark, matching.match_by_code, ["J12", "J12", "J1", "J12\n", None, "K99", ""],
                     [("J1_", "A"), ("J%", "B"), ("J1", "C"), ("K99", "A")])
    assert found == [(0, "A"), (0, "B"), (1, "A"), (1, "B"), (2, "B"), (2, "C"), (3, "B"), (5, "A")]


@pytest.mark.parametrize("limit", [0, 5_000])
def test_names(spark, monkeypatch, limit):
    monkeypatch.setattr(matching, "COMPILED_RULES", limit)
    found = _matches(spark, matching.match_by_description,
                     ["take Alpha daily", "BETA and alpha", "Brandy 5", "a_b", "axb", None],
                     [("%ALPHA%", "Alpha"), ("%BETA%", "Beta"), ("brand_ %", "Beta"), ("%A_B%", "a_b")], True)
    assert found == [(0, "Alpha"), (1, "Alpha"), (1, "Beta"), (2, "Beta"), (3, "a_b")]


def test_fifty_thousand_patterns_and_names(spark):
    values = [f"{i:05d}x" for i in range(0, 50_000, 25)] + ["00001", "y"]
    found = _matches(spark, matching.match_by_code, values, [(f"{i:05d}_", f"D{i}") for i in range(50_000)] + [("%x", "ALL")])
    assert found == sorted([(k, f"D{25 * k}") for k in range(2_000)] + [(k, "ALL") for k in range(2_000)])
    texts = [f"take drug{i:05d} and DRUG{i + 1:05d}" for i in range(0, 49_000, 70)] + ["x" * 10_000 + "drug00007"]
    found = _matches(spark, matching.match_by_description, texts, [(f"%DRUG{i:05d}%", f"Drug{i:05d}") for i in range(50_000)])
    assert found == sorted([(k, f"Drug{70 * k + more:05d}") for k in range(700) for more in (0, 1)] + [(700, "Drug00007")])


@pytest.mark.parametrize("code, similar, fixed", [
    ("J12_", False, "J12"), ("(J|K)1", False, ""), ("J1(2|3)%", True, "J1"), ("J12*", True, "J1"), ("J1|K2", True, ""),
    ("J1((2|3)|4)", True, ""), ("%", False, "")])
def test_fixed_beginnings(code, similar, fixed):
    assert fixed_beginning(code, similar) == fixed
