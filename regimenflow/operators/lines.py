"""Lines of therapy: runs of regimens sharing a base regimen.

The base of a regimen is the earliest regimen that opened the current line
and still contains it. Per patient, in start order, a regimen keeps the
current base when the base contains it and otherwise becomes the base, so
dropping a drug or resuming a base drug continues the line, any other drug
opens a new one, and a gap in time never does.

The scan runs as a fold over each patient's regimens, sorted by start. A
patient's regimens are disjoint and at least eight days long, so the array
a fold holds is bounded by the length of the patient's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..columns import PATIENT
from ..functions.lists import contains_as_set, contains_in_order
from .cohort import patient_dates

CONTAINMENT = {"substring": contains_in_order, "set": contains_as_set}

_REGIMEN = T.StructType([
    T.StructField("regimen_start_date", T.DateType()),
    T.StructField("regimen_end_date", T.DateType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
])
_BASED = T.StructType(_REGIMEN.fields + [
    T.StructField("base_start", T.DateType()),
    T.StructField("base_end", T.DateType()),
    T.StructField("base_name", T.StringType()),
    T.StructField("base_category", T.StringType()),
    T.StructField("base_sub_category", T.StringType()),
    T.StructField("line_of_therapy", T.LongType()),
])
_STATE = T.StructType([
    T.StructField("base", _REGIMEN),
    T.StructField("line", T.LongType()),
    T.StructField("out", T.ArrayType(_BASED)),
])


def assign_base_regimen(regimens: DataFrame, containment: str = "substring") -> DataFrame:
    """Each regimen with its base regimen and line number."""
    contains = CONTAINMENT[containment]
    per_patient = regimens.groupBy(PATIENT).agg(F.array_sort(F.collect_list(
        F.struct(*[F.col(f.name) for f in _REGIMEN.fields]))).alias("_regs"))

    def step(acc, reg):
        base = acc["base"]

        def extended(keep):
            new_base = F.when(keep, base).otherwise(reg)
            line = F.when(keep, acc["line"]).otherwise(acc["line"] + F.lit(1))
            row = F.struct(
                reg["regimen_start_date"], reg["regimen_end_date"], reg["product_name"],
                reg["category"], reg["sub_category"],
                new_base["regimen_start_date"].alias("base_start"),
                new_base["regimen_end_date"].alias("base_end"),
                new_base["product_name"].alias("base_name"),
                new_base["category"].alias("base_category"),
                new_base["sub_category"].alias("base_sub_category"),
                line.alias("line_of_therapy"))
            return F.struct(new_base.alias("base"), line.alias("line"),
                            F.concat(acc["out"], F.array(row)).alias("out"))

        # An array of one lets Spark compare the two regimens once, not for every field that depends on it.
        keep = base.isNotNull() & contains(base["product_name"], reg["product_name"])
        return F.transform(F.array(keep), extended)[0]

    init = F.struct(F.lit(None).cast(_REGIMEN).alias("base"),
                    F.lit(0).cast("long").alias("line"),
                    F.array().cast(T.ArrayType(_BASED)).alias("out"))
    folded = per_patient.select(PATIENT, F.aggregate("_regs", init, step)["out"].alias("_out"))
    return folded.select(PATIENT, F.inline("_out"))


def number_lines(based: DataFrame) -> DataFrame:
    """Line number of each regimen (rising when a new base opens) and its length."""
    return based.select(
        PATIENT, "regimen_start_date", "regimen_end_date", "base_name", "line_of_therapy",
        F.datediff("regimen_end_date", "regimen_start_date").alias("regimen_days"))


def summarize_lines(based: DataFrame) -> DataFrame:
    """One row per line, named after its base; days on therapy exclude gaps."""
    return based.groupBy(PATIENT, "line_of_therapy", "base_name", "base_category",
                         "base_sub_category").agg(
        F.min("regimen_start_date").alias("line_start"),
        F.max("regimen_end_date").alias("line_end"),
        F.sum(F.datediff("regimen_end_date", "regimen_start_date")).cast("long")
        .alias("days_on_therapy"),
    ).select(
        PATIENT, F.col("base_name").alias("line_name"),
        F.col("base_category").alias("category"),
        F.col("base_sub_category").alias("sub_category"),
        "line_of_therapy", "line_start", "line_end", "days_on_therapy")


def build_lines(regimens: DataFrame, cohort: DataFrame,
                containment: str = "substring") -> DataFrame:
    """The lines stage, with each valid cohort patient's treatment index."""
    lines = summarize_lines(assign_base_regimen(regimens, containment))
    return lines.join(patient_dates(cohort, "treatment_index"), PATIENT)
