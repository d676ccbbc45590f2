"""Hand-worked cases: one small patient history per test, results worked out by hand."""

from __future__ import annotations

from cases import chart, cohort, d, episodes, exposures, lines, n, ordered

from regimenflow.operators import cohort as cohort_ops
from regimenflow.operators import corrections, matching
from regimenflow.operators import episodes as ep_ops
from regimenflow.operators import lines as line_ops
from regimenflow.operators import regimens as reg_ops
from regimenflow.operators import setting as setting_ops
from regimenflow.settings import FixRule

RULE_COLUMNS = ("table_name string, upd_name string, code string, vocabulary string, "
                "col_name string, point boolean, grace_period int, category string, "
                "sub_category string")
RECORD_DDL = "patient_id bigint, value string, startdate date, enddate date"


def _rules(spark, rows):
    return spark.createDataFrame(
        [("t", drug, code, "V", "c", False, 10, "CAT", "SUB") for drug, code in rows],
        RULE_COLUMNS)


def _records(spark, values):
    return spark.createDataFrame([(1, v, d(0), d(0)) for v in values], RECORD_DDL)


def _matched(spark, codes, values):
    out = matching.match_by_code(_records(spark, values), _rules(spark, codes))
    return sorted(r["matched_value"] for r in out.collect())


# Sources and matching ------------------------------------------------------------

def test_literal_code_is_whole_value_and_case_sensitive(spark):
    assert _matched(spark, [("X", "J90")], ["J90", "J901", "j90"]) == ["J90"]


def test_percent_pattern_takes_longer_codes(spark):
    assert _matched(spark, [("X", "J90%")], ["J90", "J901", "j90"]) == ["J90", "J901"]


def test_dot_in_code_is_literal(spark):
    assert _matched(spark, [("X", "C50.1")], ["C5011", "C50.1"]) == ["C50.1"]


def test_pattern_is_anchored(spark):
    assert _matched(spark, [("X", "Brand#1_")], ["Brand#12", "Brand#1", "xBrand#12"]) == [
        "Brand#12"]


def test_alternation_pattern(spark):
    assert _matched(spark, [("X", "J(12|34)")], ["J12", "J34", "J1234", "J56"]) == [
        "J12", "J34"]


def test_one_record_may_match_several_drugs(spark):
    out = matching.match_by_code(_records(spark, ["J12"]),
                                 _rules(spark, [("A", "J12"), ("B", "J1_")]))
    assert sorted(r["upd_name"] for r in out.collect()) == ["A", "B"]


def test_description_match_ignores_case_and_finds_substrings(spark):
    rules = _rules(spark, [("Paclitaxel", "%PACLITAXEL%"), ("CISPLATIN", "%CISPLATIN%")])
    recs = _records(spark, ["nab-paclitaxel 100mg", "CISPLATIN + paclitaxel", "aspirin"])
    out = matching.match_by_description(recs, rules)
    assert ordered(out, "matched_value", "upd_name") == [
        ("CISPLATIN + paclitaxel", "CISPLATIN"), ("CISPLATIN + paclitaxel", "Paclitaxel"),
        ("nab-paclitaxel 100mg", "Paclitaxel")]


def test_grace_multipliers_by_class(spark):
    t = spark.createDataFrame(
        [("A", "IO", 21), ("B", "Non-IO", 21), ("C", "PARP", 30), ("D", "Targeted", 30)],
        "upd_name string, class string, days_sup int")
    got = ordered(matching.grace_periods(t), "upd_name", "grace_period")
    assert got == [("A", 84), ("B", 42), ("C", 90), ("D", 120)]


# Episodes -----------------------------------------------------------------------

def _episodes_of(spark, rows, index=0, running_max=False):
    exp = cohort_ops.restrict_to_cohort(exposures(spark, rows), cohort(spark, [(1, index, None)]))
    built = (ep_ops.build_episodes_running_max(exp) if running_max
             else ep_ops.build_episodes(exp))
    return [(r["drug_name"], n(r["episode_start_date"]), n(r["episode_end_date"]))
            for r in built.orderBy("drug_name", "episode_start_date").collect()]


def test_records_before_index_are_dropped_not_clipped(spark):
    assert _episodes_of(spark, [(1, "A", -1, 30, 0), (1, "A", 0, 30, 0)]) == [("A", 0, 30)]


def test_gap_equal_to_grace_does_not_split(spark):
    rows = [(1, "A", s, s, 42) for s in (0, 42, 85)]
    assert _episodes_of(spark, rows) == [("A", 0, 42), ("A", 85, 85)]


def test_nested_record_loses_days_by_default(spark):
    rows = [(1, "A", s, e, 10) for s, e in ((0, 100), (10, 20), (60, 70), (75, 130))]
    assert _episodes_of(spark, rows) == [("A", 0, 100)]
    assert _episodes_of(spark, rows, running_max=True) == [("A", 0, 130)]


def test_nested_record_bridges_a_gap_by_default(spark):
    rows = [(1, "A", s, e, 10) for s, e in ((0, 10), (100, 200), (110, 120))]
    assert _episodes_of(spark, rows) == [("A", 0, 200)]
    assert _episodes_of(spark, rows, running_max=True) == [("A", 0, 10), ("A", 100, 200)]


def test_episode_numbers_run_from_one(spark):
    rows = [(1, "A", s, s + 5, 3) for s in (0, 20, 40, 60)]
    exp = cohort_ops.restrict_to_cohort(exposures(spark, rows), cohort(spark, [(1, 0, None)]))
    nums = sorted(r["episode_num"] for r in ep_ops.build_episodes(exp).collect())
    assert nums == [1, 2, 3, 4]


# Regimens -----------------------------------------------------------------------

def _regimens_of(spark, rows):
    out = reg_ops.build_regimens(episodes(spark, rows))
    return [(r["product_name"], n(r["regimen_start_date"]), n(r["regimen_end_date"]))
            for r in out.orderBy("regimen_start_date").collect()]


def test_single_day_episode_never_reaches_a_regimen(spark):
    assert _regimens_of(spark, [(1, "A", 0, 60), (1, "B", 30, 30)]) == [("A", 0, 60)]


def test_short_regimens_are_dropped_without_touching_neighbours(spark):
    assert _regimens_of(spark, [(1, "A", 0, 60), (1, "B", 7, 60)]) == [("A,B", 7, 60)]
    assert _regimens_of(spark, [(1, "A", 0, 60), (1, "B", 8, 60)]) == [
        ("A", 0, 8), ("A,B", 8, 60)]


def test_drug_lists_follow_name_order_and_keep_repeats(spark):
    eps = spark.createDataFrame(
        [(1, "B", "C1", "S1", 1, d(0), d(30)), (1, "A", "C1", "S2", 1, d(0), d(30))],
        "patient_id bigint, drug_name string, category string, sub_category string, "
        "episode_num bigint, episode_start_date date, episode_end_date date")
    r = reg_ops.build_regimens(eps).first()
    assert (r["product_name"], r["category"], r["sub_category"], r["lvl"]) == (
        "A,B", "C1,C1", "S2,S1", 2)


# Lines --------------------------------------------------------------------------

def _lines_of(spark, regimens, containment="substring"):
    reg = spark.createDataFrame(
        [(1, d(s), d(e), name, "C", "S", 1) for name, s, e in regimens],
        "patient_id bigint, regimen_start_date date, regimen_end_date date, "
        "product_name string, category string, sub_category string, lvl bigint")
    out = line_ops.build_lines(reg, cohort(spark, [(1, 0, None)]), containment)
    return [(r["line_of_therapy"], r["line_name"], n(r["line_start"]), n(r["line_end"]),
             r["days_on_therapy"]) for r in out.orderBy("line_of_therapy").collect()]


def test_base_regimen_scan(spark):
    names = ["A,B", "A", "B", "A,B", "C", "A"]
    regs = [(name, 100 * i, 100 * i + 50) for i, name in enumerate(names)]
    based = line_ops.assign_base_regimen(spark.createDataFrame(
        [(1, d(s), d(e), name, "C", "S", 1) for name, s, e in regs],
        "patient_id bigint, regimen_start_date date, regimen_end_date date, "
        "product_name string, category string, sub_category string, lvl bigint"))
    got = [r["line_of_therapy"] for r in based.orderBy("regimen_start_date").collect()]
    assert got == [1, 1, 1, 1, 2, 3]


def test_gap_never_opens_a_line(spark):
    assert _lines_of(spark, [("A", 0, 30), ("A", 1000, 1030)]) == [(1, "A", 0, 1030, 60)]


def test_days_on_therapy_exclude_gaps(spark):
    eps = episodes(spark, [(1, "A", 0, 60), (1, "B", 20, 25)])
    out = line_ops.build_lines(reg_ops.build_regimens(eps), cohort(spark, [(1, 0, None)]))
    assert [(r["line_name"], n(r["line_start"]), n(r["line_end"]), r["days_on_therapy"])
            for r in out.collect()] == [("A", 0, 60, 55)]


def test_substring_containment_against_set_containment(spark):
    regs = [("NAB-PACLITAXEL", 0, 30), ("PACLITAXEL", 30, 60)]
    assert [r[0] for r in _lines_of(spark, regs)] == [1]
    assert [r[0] for r in _lines_of(spark, regs, "set")] == [1, 2]


def test_wildcards_in_names_are_literal_in_containment(spark):
    regs = [("A_B", 0, 30), ("AXB", 30, 60), ("A%", 60, 90), ("A%", 90, 120)]
    assert [r[1] for r in _lines_of(spark, regs)] == ["A_B", "AXB", "A%"]


# End to end ---------------------------------------------------------------------

def test_end_to_end_history(spark):
    doses = ([(1, "CARBOPLATIN", s, s, 42) for s in (-10, 0, 21, 42, 63, 400)]
             + [(1, "PEMBROLIZUMAB", s, s, 84) for s in (0, 21, 42, 63, 126, 189)]
             + [(1, "DOCETAXEL", s, s, 42) for s in (220, 241, 262)])
    coh = cohort(spark, [(1, 0, -30)])
    eps = ep_ops.build_episodes(cohort_ops.restrict_to_cohort(exposures(spark, doses), coh))
    assert ordered(eps.selectExpr("drug_name", "episode_start_date", "episode_end_date"),
                   "drug_name", "episode_start_date", "episode_end_date") == [
        ("CARBOPLATIN", d(0), d(63)), ("CARBOPLATIN", d(400), d(400)),
        ("DOCETAXEL", d(220), d(262)), ("PEMBROLIZUMAB", d(0), d(189))]
    regs = reg_ops.build_regimens(eps)
    assert ordered(regs, "regimen_start_date", "product_name") == [
        (d(0), "CARBOPLATIN,PEMBROLIZUMAB"), (d(63), "PEMBROLIZUMAB"), (d(220), "DOCETAXEL")]
    lns = line_ops.build_lines(regs, coh)
    labelled = setting_ops.classify_setting(lns, coh, 180, 90)
    got = [(r["line_of_therapy"], r["line_name"], n(r["line_start"]), n(r["line_end"]),
            r["days_on_therapy"], r["line_setting"])
           for r in labelled.orderBy("line_of_therapy").collect()]
    assert got == [(1, "CARBOPLATIN,PEMBROLIZUMAB", 0, 189, 189, "ADJUVANT"),
                   (2, "DOCETAXEL", 220, 262, 42, "ADVANCED")]


# Setting ------------------------------------------------------------------------

def test_adjuvant_window(spark):
    anchors = {1: -90, 2: -91, 3: 0, 4: None}
    lns = lines(spark, [(p, "A", 1, 0, 30) for p in anchors])
    coh = cohort(spark, [(p, 0, a) for p, a in anchors.items()])
    got = ordered(setting_ops.classify_setting(lns, coh, 180, 90), "patient_id", "line_setting")
    assert got == [(1, "ADJUVANT"), (2, "ADVANCED"), (3, "ADVANCED"), (4, "ADVANCED")]


def test_neoadjuvant_before_adjuvant(spark):
    rows = spark.createDataFrame(
        [(1, 1, 1, 1, d(0), d(-30), d(180)), (2, 2, 1, 1, d(0), d(-30), d(181))],
        "line_id bigint, patient_id bigint, line_of_therapy bigint, seq_n bigint, "
        "line_start date, setting_index date, treatment_index date")
    got = ordered(setting_ops.classify_supplied_lines(rows, 180, 90), "line_id", "line_setting")
    assert got == [(1, "NEO-ADJUVANT"), (2, "ADJUVANT")]


def test_default_setting_numbers_history(spark):
    lns = lines(spark, [(1, "A", 1, 0, 30), (1, "B", 2, 40, 70)])
    got = ordered(setting_ops.default_setting(lns), "line_name", "seq_n", "line_setting",
                  "setting_index")
    assert got == [("A", 1, "NA", None), ("B", 2, "NA", None)]


# Corrections --------------------------------------------------------------------

def _fixed(spark, names, max_days=None, dates=None):
    dates = dates or [(100 * i, 100 * i + 30) for i in range(len(names))]
    rows = [(i + 1, 1, name, i + 1, 1, s, e) for i, (name, (s, e)) in
            enumerate(zip(names, dates))]
    rule = FixRule(1, "chart_lines", "line_name", "A", "B", max_days)
    out = corrections.apply_fixes(chart(spark, rows), [rule])
    got = out.orderBy("line_id").collect()
    return [r["line_of_therapy"] for r in got], [r["seq_n"] for r in got]


ABC = [(0, 30), (40, 70), (100, 130)]


def test_merge_within_duration(spark):
    assert _fixed(spark, ["A", "B", "C"], None, ABC) == ([1, 1, 2], [1, 2, 1])
    assert _fixed(spark, ["A", "B", "C"], 30, ABC) == ([1, 1, 2], [1, 2, 1])
    assert _fixed(spark, ["A", "B", "C"], 29, ABC) == ([1, 2, 3], [1, 1, 1])


def test_last_line_never_merges_under_a_duration(spark):
    assert _fixed(spark, ["A", "B"], 999) == ([1, 2], [1, 1])


def test_merges_either_direction_and_do_not_chain(spark):
    assert _fixed(spark, ["B", "A"]) == ([1, 1], [1, 2])
    assert _fixed(spark, ["A", "B", "A"]) == ([1, 1, 2], [1, 2, 1])


def test_stepwise_compaction_can_undo_a_merge(spark):
    assert _fixed(spark, ["A", "B", "C", "A", "B"]) == ([1, 1, 2, 3, 4], [1, 2, 1, 1, 1])


def test_single_line_passes_through(spark):
    assert _fixed(spark, ["A"]) == ([1], [1])


def test_rule_items_match_as_trimmed_multisets(spark):
    rows = [(1, 1, "IO, IO", 1, 1, 0, 10), (2, 1, "IO,IO", 2, 1, 20, 30),
            (3, 1, "IO", 3, 1, 40, 50), (4, 1, None, 4, 1, 60, 70)]
    rule = FixRule(1, "chart_lines", "line_name", "IO,IO", "X", None)
    flags = ordered(chart(spark, rows).select(
        "line_id", corrections.match_regimen(chart(spark, rows), rule).alias("m")), "line_id", "m")
    assert flags == [(1, True), (2, True), (3, False), (4, False)]


def test_rule_wildcards_stay_within_one_item(spark):
    rows = [(1, 1, "CARBOPLATIN,PEMBRO", 1, 1, 0, 10), (2, 1, "PEMBRO,CISPLATIN", 2, 1, 20, 30),
            (3, 1, "CARBOPLATIN,X,PEMBRO", 3, 1, 40, 50)]
    rule = FixRule(1, "chart_lines", "line_name", "%PLATIN,PEMBRO", "Z", None)
    df = chart(spark, rows)
    got = ordered(df.select("line_id", corrections.match_regimen(df, rule).alias("m")),
                  "line_id", "m")
    assert got == [(1, True), (2, True), (3, False)]


def test_dense_compaction_keeps_ties(spark):
    rows = [(i + 1, 1, "X", lot, 1, 10 * i, 10 * i + 5) for i, lot in enumerate([1, 1, 3, 4, 4])]
    df = chart(spark, rows)
    step = ordered(corrections.compact_line_numbers(df), "line_id", "line_of_therapy")
    dense = ordered(corrections.compact_line_numbers(df, "dense"), "line_id", "line_of_therapy")
    assert [x[1] for x in step] == [1, 1, 2, 3, 4]
    assert [x[1] for x in dense] == [1, 1, 2, 3, 3]
