"""Small hand-built inputs for unit tests.

Dates are given as day numbers after 2020-01-01 so that gaps and grace
periods read directly off the test data. All rows are made up for the tests.
"""

from __future__ import annotations

import datetime

from regimenflow.columns import EPISODES_SCHEMA, EXPOSURES_SCHEMA, LINES_SCHEMA

DAY0 = datetime.date(2020, 1, 1)


def d(n):
    """The date ``n`` days after 2020-01-01, or None."""
    return None if n is None else DAY0 + datetime.timedelta(days=n)


def n(day):
    """Day number of a date, or None."""
    return None if day is None else (day - DAY0).days


def exposures(spark, rows):
    """Exposure rows from (patient, drug, start, end, grace[, category, sub_category])."""
    out = []
    for r in rows:
        pid, drug, start, end, grace = r[:5]
        cat, sub = (r[5], r[6]) if len(r) > 5 else ("CAT", "SUB")
        out.append((pid, drug, f"{drug}-code", d(start), d(end), grace, cat, sub))
    return spark.createDataFrame(out, EXPOSURES_SCHEMA)


def episodes(spark, rows):
    """Episode rows from (patient, drug, start, end)."""
    out = []
    counts = {}
    for pid, drug, start, end in rows:
        counts[(pid, drug)] = counts.get((pid, drug), 0) + 1
        out.append((pid, drug, "CAT", "SUB", counts[(pid, drug)], d(start), d(end)))
    return spark.createDataFrame(out, EPISODES_SCHEMA)


def cohort(spark, rows):
    """Cohort rows from (patient, treatment_index, setting_index) day numbers."""
    return spark.createDataFrame(
        [(p, d(t), d(s)) for p, t, s in rows],
        "patient_id bigint, treatment_index date, setting_index date")


def lines(spark, rows):
    """Derived line rows from (patient, name, line, start, end[, days])."""
    out = []
    for r in rows:
        pid, name, lot, start, end = r[:5]
        days = r[5] if len(r) > 5 else end - start
        out.append((pid, name, "CAT", "SUB", lot, d(start), d(end), days, d(0)))
    return spark.createDataFrame(out, LINES_SCHEMA)


CHART_DDL = ("line_id bigint, patient_id bigint, line_name string, category string, "
             "sub_category string, line_of_therapy bigint, seq_n bigint, line_start date, "
             "line_end date, setting_index date, line_setting string")


def chart(spark, rows):
    """Supplied line rows from (line_id, patient, name, line, seq, start, end)."""
    out = [(lid, pid, name, "CAT", "SUB", lot, seq, d(s), d(e), None, "ADVANCED")
           for lid, pid, name, lot, seq, s, e in rows]
    return spark.createDataFrame(out, CHART_DDL)


def ordered(df, *cols):
    """Rows of ``df`` as tuples of ``cols``, sorted."""
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
