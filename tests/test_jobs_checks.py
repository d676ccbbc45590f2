"""Jobs whose result SQL cannot state simply, checked against plain-Python models.

The models are row-at-a-time and written from the definitions: merge rules
applied line by line, per-patient grouping, exact counts and quantiles.
"""

from __future__ import annotations

import itertools
import math
import os
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest
from compare import diff

from regimenflow import jobs
from regimenflow.oracles import oracle_sql

SPACE = " \t\n\r\f\v"


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


# Merge rules ----------------------------------------------------------------------

def _item_regex(item):
    return "".join("." if c == "_" else ".*" if c == "%" else re.escape(c) for c in item)


def _matches(value, regimen):
    if value is None:
        return False
    mine = [x.strip(SPACE) for x in value.split(",")]
    items = [x.strip(SPACE) for x in regimen.split(",")]
    if len(mine) != len(items):
        return False
    if not any(("_" in i) or ("%" in i) for i in items):
        return sorted(mine) == sorted(items)
    return any(all(re.fullmatch(_item_regex(i), m, re.S) for i, m in zip(perm, mine))
               for perm in itertools.permutations(items))


def _days(a, b):
    return None if a is None or b is None else (a - b).days


def _apply_rule(rows, rule, tiebreak):
    by_patient = {}
    for r in rows:
        by_patient.setdefault(r["patient_id"], []).append(r)
    out = []
    for plines in by_patient.values():
        plines.sort(key=lambda r: (r["line_of_therapy"], r["seq_n"], r[tiebreak]))
        flags = [_matches(r[rule["column_name"]], rule["preceding_regimen"])
                 or _matches(r[rule["column_name"]], rule["regimen_fix"]) for r in plines]
        merged = []
        for i, r in enumerate(plines):
            new = dict(r)
            follows = i > 0 and flags[i] and flags[i - 1]
            if follows and rule["duration"] is not None:
                gap = (_days(plines[i + 1]["line_start"], r["line_end"])
                       if i + 1 < len(plines) else None)
                follows = gap is not None and gap <= rule["duration"]
            if follows:
                new["line_of_therapy"] = plines[i - 1]["line_of_therapy"]
                new["seq_n"] = plines[i - 1]["seq_n"] + 1
            merged.append(new)
        merged.sort(key=lambda r: (r["line_of_therapy"], r["line_start"], r[tiebreak]))
        low = None
        for rn, r in enumerate(merged, start=1):
            step = r["line_of_therapy"] - rn
            low = step if low is None else min(low, step)
            r["line_of_therapy"] = rn + low
        groups = {}
        for r in merged:
            groups.setdefault(r["line_of_therapy"], []).append(r)
        for g in groups.values():
            g.sort(key=lambda r: (r["line_start"], r[tiebreak]))
            for pos, r in enumerate(g, start=1):
                r["seq_n"] = pos
        out.extend(merged)
    return out


def _fix_rules(folder):
    rules = _table(folder, "fix_rules").to_dict("records")
    for r in rules:
        r["duration"] = None if _none(r["duration"]) is None else int(r["duration"])
    return sorted(rules, key=lambda r: r["fix_id"])


def _model_fixes(rows, rules, tiebreak):
    for rule in rules:
        rows = _apply_rule(rows, rule, tiebreak)
    return rows


def _rows_of(df):
    return [r.asDict() for r in df.collect()]


def test_apply_fixes_equals_model(spark, folder):
    chart = _rows_of(spark.read.parquet(os.path.join(folder, "chart_lines.parquet")))
    want = _model_fixes(chart, _fix_rules(folder), "line_id")
    got = jobs.apply_fixes(spark, folder)
    cols = got.columns
    key = lambda t: t[0]
    assert sorted((tuple(r[c] for c in cols) for r in got.collect()), key=key) == sorted(
        (tuple(r[c] for c in cols) for r in want), key=key)


def test_correct_derived_lines_equals_model(spark, folder):
    setting = _rows_of(jobs.classify_setting(spark, folder))
    want = _model_fixes(setting, _fix_rules(folder), "line_start")
    got = jobs.correct_derived_lines(spark, folder)
    cols = got.columns
    key = lambda t: (t[0], t[6])
    assert sorted((tuple(r[c] for c in cols) for r in got.collect()), key=key) == sorted(
        (tuple(r[c] for c in cols) for r in want), key=key)
    assert got.count() == len(setting)


# Whole runs and reports -----------------------------------------------------------


def test_patient_line_history_equals_grouped_lines(spark, folder):
    lines = _rows_of(jobs.build_lines(spark, folder))
    want = {}
    for r in sorted(lines, key=lambda r: r["line_of_therapy"]):
        want.setdefault(r["patient_id"], []).append(
            (r["line_of_therapy"], r["line_name"], r["line_start"], r["line_end"],
             r["days_on_therapy"]))
    got = {r["patient_id"]: r for r in jobs.patient_line_history(spark, folder).collect()}
    assert set(got) == set(want)
    for pid, hist in want.items():
        row = got[pid]
        assert [tuple(h) for h in row["history"]] == hist
        assert row["n_lines"] == len(hist)
        assert row["first_start"] == min(h[2] for h in hist)
        assert row["last_end"] == max(h[3] for h in hist)


def test_approx_patients_within_five_percent(spark, folder):
    lines = pd.DataFrame(_rows_of(jobs.build_lines(spark, folder)))
    exact = lines.groupby(["line_of_therapy", "line_name"])["patient_id"].nunique().to_dict()
    got = {(r["line_of_therapy"], r["line_name"]): r["approx_patients"]
           for r in jobs.approx_patients_per_regimen(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, k


def test_approx_quartiles_within_one_percent_of_rank(spark, folder):
    lines = pd.DataFrame(_rows_of(jobs.build_lines(spark, folder)))
    got = {r["line_of_therapy"]: r for r in jobs.approx_days_quantiles(spark, folder).collect()}
    assert set(got) == set(lines["line_of_therapy"])
    for lot, grp in lines.groupby("line_of_therapy"):
        values = sorted(grp["days_on_therapy"])
        n = len(values)
        assert got[lot]["n_lines"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = max(1, math.ceil(q * n))
            window = values[max(0, target - 1 - slack):target + slack]
            assert got[lot][col] in window, (lot, col)


# Ingest and quality ---------------------------------------------------------------

@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_ingest_patients_equals_model(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    p = _table(folder, "patients")
    p["treatment_index"] = p["treatment_index"].astype(object)
    p["setting_index"] = p["setting_index"].astype(object)
    versions = p.assign(ti=p["treatment_index"].astype(str), si=p["setting_index"].astype(str))
    n_versions = versions.groupby("patient_id")[["ti", "si"]].apply(
        lambda g: len(set(zip(g["ti"], g["si"]))))
    agree = set(n_versions[n_versions == 1].index)
    latest = (p[p["patient_id"].isin(agree)].sort_values("updated_at")
              .groupby("patient_id").tail(1).set_index("patient_id"))
    got = {r["patient_id"]: r for r in jobs.ingest_patients(spark, folder).collect()}
    assert set(got) == agree
    for pid, row in latest.iterrows():
        g = got[pid]
        assert _none(g["treatment_index"]) == _none(row["treatment_index"])
        assert _none(g["setting_index"]) == _none(row["setting_index"])
        assert g["birth_year"] == row["birth_year"]
        assert _none(g["sex"]) == _none(row["sex"])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_record_quality_report_equals_model(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    patients = _table(folder, "patients")
    cohort = set(patients["patient_id"])
    specs = {"rx_fills": ("fill_id", "ndc_code", "fill_date", "end_date"),
             "proc_claims": ("claim_line_id", "hcpcs_code", "service_date", None),
             "med_orders": ("order_id", "order_text", "start_date", "stop_date")}
    want = {}
    for table, (id_col, value, start, end) in specs.items():
        t = _table(folder, table)
        want[(table, "null_start")] = int(t[start].isna().sum())
        if end:
            want[(table, "null_end")] = int(t[end].isna().sum())
            both = t[start].notna() & t[end].notna()
            want[(table, "end_before_start")] = int((t[end][both] < t[start][both]).sum())
        else:  # a point record ends where it starts
            want[(table, "end_before_start")] = 0
        want[(table, "exact_repeat")] = int(len(t) - len(t.drop_duplicates()))
        want[(table, "repeated_id")] = int(len(t) - t[id_col].nunique())
        want[(table, "value_with_space")] = int(
            (t[value].notna() & (t[value] != t[value].str.strip(SPACE))).sum())
        want[(table, "patient_not_in_cohort")] = int((~t["patient_id"].isin(cohort)).sum())
    want[("patients", "null_treatment_index")] = int(patients["treatment_index"].isna().sum())
    want[("patients", "exact_repeat")] = int(len(patients) - len(patients.drop_duplicates()))
    want[("patients", "repeated_id")] = int(len(patients) - patients["patient_id"].nunique())
    versions = patients.assign(ti=patients["treatment_index"].astype(str),
                               si=patients["setting_index"].astype(str))
    n_versions = versions.groupby("patient_id")[["ti", "si"]].apply(
        lambda g: len(set(zip(g["ti"], g["si"]))))
    bad = set(n_versions[n_versions > 1].index)
    want[("patients", "disagreeing_rows")] = int(patients["patient_id"].isin(bad).sum())
    got = {(r["table_name"], r["problem"]): r["n_rows"]
           for r in jobs.record_quality_report(spark, folder).collect()}
    assert got == want


def test_unmatched_codes_exclude_matched_values_and_cover_the_rest(spark, folder):
    unmatched = _rows_of(jobs.unmatched_codes(spark, folder))
    matched = {(r["matched_value"]) for r in jobs.match_by_code(spark, folder).collect()}
    assert not {r["value"] for r in unmatched} & matched
    for table, value, start in (("rx_fills", "ndc_code", "fill_date"),
                                ("proc_claims", "hcpcs_code", "service_date")):
        t = _table(folder, table)
        t = t[t[start].notna()]
        counts = t[~t[value].isin(matched)][value].value_counts().to_dict()
        mine = {r["value"]: r["n_rows"] for r in unmatched if r["table_name"] == table}
        assert mine == counts
