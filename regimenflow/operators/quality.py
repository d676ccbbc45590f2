"""Checks on settings and record tables before and around a run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..columns import patient_key
from ..settings import COHORT_ELEMENTS, FIX_COLUMNS
from .matching import GRACE_MULTIPLIERS

# Problems that make a run's results wrong or undefined; a run stops on them.
FATAL_PROBLEMS = ("unknown_class", "missing_days_sup", "repeated_treatment",
                  "comma_in_name", "repeated_fix_id", "unknown_fix_column",
                  "missing_cohort_element")

# Vocabularies that identify drugs by code.
CODE_VOCABULARIES = ("NDC", "HCPCS")


def _problems(df: DataFrame, table: str, kind: str, value) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(kind).alias("kind"),
                     F.col(value).cast("string").alias("value")
                     if isinstance(value, str) else value.cast("string").alias("value"))


def validate_settings(treatments: DataFrame, codes: DataFrame, catalog: DataFrame,
                      fix_rules: DataFrame | None,
                      cohort_settings: DataFrame | None) -> DataFrame:
    """One row per distinct settings problem: table_name, kind, value."""
    upper_name = F.upper("upd_name")
    parts = [
        _problems(treatments.where(~F.coalesce(
            F.col("class").isin(*GRACE_MULTIPLIERS), F.lit(False))),
            "treatments", "unknown_class", "upd_name"),
        _problems(treatments.where(F.col("days_sup").isNull()),
                  "treatments", "missing_days_sup", "upd_name"),
        _problems(treatments.groupBy(upper_name.alias("name")).count()
                  .where(F.col("count") > 1), "treatments", "repeated_treatment", "name"),
        _problems(treatments.where(F.col("upd_name").contains(",")),
                  "treatments", "comma_in_name", "upd_name"),
    ]
    names = treatments.select(upper_name.alias("drug_key"))
    coded = codes.where(F.col("vocabulary").isin(*CODE_VOCABULARIES)).select(
        F.upper("drug").alias("drug_key"))
    parts += [
        _problems(codes.join(names, F.upper(codes["drug"]) == names["drug_key"],
                             "left_anti"), "drug_codes", "code_without_treatment", "drug"),
        _problems(treatments.join(coded, upper_name == coded["drug_key"], "left_anti"),
                  "treatments", "treatment_without_code", "upd_name"),
        _problems(codes.groupBy("drug", "vocabulary", "code").count()
                  .where(F.col("count") > 1), "drug_codes", "repeated_code_row", "code"),
        _problems(codes.join(catalog.select("vocabulary"), "vocabulary", "left_anti"),
                  "drug_codes", "unknown_vocabulary", "vocabulary"),
    ]
    if fix_rules is not None:
        parts += [
            _problems(fix_rules.groupBy("fix_id").count().where(F.col("count") > 1),
                      "fix_rules", "repeated_fix_id", "fix_id"),
            _problems(fix_rules.where(~F.coalesce(
                F.col("column_name").isin(*FIX_COLUMNS), F.lit(False))),
                "fix_rules", "unknown_fix_column", "fix_id"),
        ]
    if cohort_settings is not None:
        spark = treatments.sparkSession
        wanted = spark.createDataFrame([(e,) for e in COHORT_ELEMENTS], "element string")
        parts.append(_problems(wanted.join(cohort_settings, "element", "left_anti"),
                               "cohort_settings", "missing_cohort_element", "element"))
    return reduce(DataFrame.unionByName, parts).distinct()


def _listed(counts: DataFrame, table: str) -> DataFrame:
    """One row of counts as a row for each problem, with 0 where nothing was counted."""
    return counts.select(F.inline(F.array(*(
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("problem"),
                 F.coalesce(F.col(c), F.lit(0)).cast("long").alias("n_rows")) for c in counts.columns))))


def _repeats(df: DataFrame) -> DataFrame:
    """Rows beyond the first copy, of whole rows and of the first column (the id).

    Rows are compared by two hashes. Nulls add nothing to a hash, so each
    column is hashed with whether it is null.
    """
    parts = [x for c in df.columns for x in (F.col(c).isNull(), F.col(c))]
    copies = (df.groupBy(F.col(df.columns[0]).alias("_id"), F.xxhash64(*parts).alias("_h"),
                         F.xxhash64(F.lit(1), *parts).alias("_g")).agg(F.count("*").alias("_n")))
    per_id = copies.groupBy("_id").agg(F.sum("_n").alias("_n"), F.count("*").alias("_versions"))
    return per_id.agg(F.sum(F.col("_n") - F.col("_versions")).alias("exact_repeat"),
                      F.sum(F.col("_n") - 1).alias("repeated_id"))


def record_quality_report(records: dict, specs: dict, patients: DataFrame,
                          cohort_rows: DataFrame, disagreeing: DataFrame) -> DataFrame:
    """Counts of quality problems per record table and in the cohort table.

    ``records`` maps table names to raw record tables and ``specs`` to
    their catalog entries. Every problem that applies to a table is listed,
    with 0 when no row shows it. Each record table is read twice: for its
    repeats, and for all other problems.
    """
    cohort_ids = cohort_rows.select(F.col("patient_id").alias("_pid")).distinct().withColumn("_known", F.lit(True))
    parts = []
    for name in sorted(records):
        df, spec = records[name], specs[name]
        start, value = F.expr(spec.start_col), F.expr(spec.col_name)
        end = start if spec.point else F.expr(spec.end_col)
        problems = {"null_start": start.isNull(), "end_before_start": end < start,
                    "value_with_space": value.rlike(r"^\s|\s$")}
        if not spec.point:
            problems["null_end"] = end.isNull()
        # Counts per patient first (combined map-side), so a patient holding a
        # large share of the rows reaches the cohort join as one row.
        per_patient = df.groupBy(patient_key(df, spec.id_col).alias("_pid")).agg(
            F.count("*").alias("_n"), *(F.count_if(test).alias(p) for p, test in problems.items()))
        counts = per_patient.join(cohort_ids, "_pid", "left").agg(
            *(F.sum(p).alias(p) for p in problems),
            F.sum(F.when(F.col("_known").isNull(), F.col("_n"))).alias("patient_not_in_cohort"))
        parts += [_listed(counts, name), _listed(_repeats(df), name)]
    parts.append(_listed(_repeats(patients), "patients"))
    parts.append(_listed(cohort_rows.agg(
        F.count_if(F.col("treatment_index").isNull()).alias("null_treatment_index")), "patients"))
    parts.append(_listed(disagreeing.where("patient_id is not null").agg(
        F.sum("n_rows").alias("disagreeing_rows")), "patients"))
    return reduce(DataFrame.unionByName, parts)


def unmatched_codes(records: dict, rules: DataFrame) -> DataFrame:
    """Claim code values that match no drug rule of their table, most frequent first.

    ``records`` maps table names to records in the common layout. Values are
    first reduced to (table, value) counts, then the distinct values are
    matched, so the rule join runs once per distinct value. ``near_match``
    tells whether the value, stripped of white space and hyphens and
    upper-cased, would match.
    """
    from .matching import match_by_code
    parts = []
    for name in sorted(records):
        recs = records[name]
        counts = recs.groupBy("value").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct("patient_id").alias("n_patients"))
        own = rules.where(F.col("table_name") == F.lit(name))
        probe = counts.select(F.lit(0).cast("bigint").alias("patient_id"), "value",
                              F.lit(None).cast("date").alias("startdate"),
                              F.lit(None).cast("date").alias("enddate"))
        hit = match_by_code(probe, own).select(F.col("matched_value").alias("value")).distinct()
        missing = counts.join(hit, "value", "left_anti")
        norm = missing.select("value", F.upper(F.regexp_replace("value", r"[\s-]", ""))
                              .alias("_norm"))
        near_probe = norm.select(F.lit(0).cast("bigint").alias("patient_id"),
                                 F.col("_norm").alias("value"),
                                 F.lit(None).cast("date").alias("startdate"),
                                 F.lit(None).cast("date").alias("enddate"))
        near = match_by_code(near_probe, own).select(
            F.col("matched_value").alias("_norm")).distinct().withColumn("_near", F.lit(True))
        flagged = norm.join(near, "_norm", "left").select(
            "value", F.coalesce("_near", F.lit(False)).alias("near_match"))
        parts.append(missing.join(flagged, "value").select(
            F.lit(name).alias("table_name"), "value", "n_rows", "n_patients", "near_match"))
    return reduce(DataFrame.unionByName, parts)
