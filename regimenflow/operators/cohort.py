"""Cohort selection and validation.

The cohort table should hold one row per patient. Patients whose rows
disagree on their index dates are quarantined; the valid cohort is every
other patient, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..columns import PATIENT, patient_key
from ..settings import CohortConfig


def select_cohort(patients: DataFrame, config: CohortConfig) -> DataFrame:
    """Every cohort row with its treatment index date, unfiltered."""
    return patients.select(
        patient_key(patients, config.patient_id).alias(PATIENT),
        F.expr(config.treatment_index).cast("date").alias("treatment_index"))


def select_setting_index(patients: DataFrame, config: CohortConfig) -> DataFrame:
    """Every cohort row with its setting anchor date (null when not configured)."""
    anchor = (F.expr(config.setting_index).cast("date") if config.setting_index
              else F.lit(None).cast("date"))
    return patients.select(
        patient_key(patients, config.patient_id).alias(PATIENT),
        anchor.alias("setting_index"))


def cohort_rows(patients: DataFrame, config: CohortConfig) -> DataFrame:
    """Cohort rows as patient_id, treatment_index, setting_index."""
    anchor = (F.expr(config.setting_index).cast("date") if config.setting_index
              else F.lit(None).cast("date"))
    return patients.select(
        patient_key(patients, config.patient_id).alias(PATIENT),
        F.expr(config.treatment_index).cast("date").alias("treatment_index"),
        anchor.alias("setting_index"))


def _versions(rows: DataFrame) -> DataFrame:
    # A struct with null fields is itself not null, and grouping treats
    # equal nulls as equal, so two null dates agree.
    return rows.groupBy(PATIENT).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("treatment_index", "setting_index")).alias("n_versions"),
        F.max("treatment_index").alias("treatment_index"),
        F.max("setting_index").alias("setting_index"))


def validate_cohort(rows: DataFrame) -> DataFrame:
    """Patients whose cohort rows disagree on their index dates."""
    return (_versions(rows).where(F.col("n_versions") > 1)
            .select(PATIENT, "n_rows", "n_versions"))


def valid_cohort(rows: DataFrame) -> DataFrame:
    """One row per patient whose rows agree, with its index dates."""
    return (_versions(rows).where(F.col("n_versions") == 1)
            .select(PATIENT, "treatment_index", "setting_index"))


def patient_dates(cohort: DataFrame, *dates: str) -> DataFrame:
    """These dates of the cohort, ready to be joined with a patient-keyed table.

    The cohort grows with the records, so it is dealt out by patient and never
    broadcast, which would send all of it through the driver.
    """
    return cohort.select(PATIENT, *dates).hint("shuffle_hash")


def restrict_to_cohort(exposures: DataFrame, cohort: DataFrame) -> DataFrame:
    """Exposures of cohort patients starting on or after the treatment index.

    Earlier records are dropped, not clipped; patients with a null index
    lose all records. The exposure columns are kept as given, so distinct
    drug intervals may be passed instead of full exposure rows.
    """
    index = patient_dates(cohort.where(F.col("treatment_index").isNotNull()), "treatment_index")
    return (exposures.join(index, PATIENT)
            .where(F.col("startdate") >= F.col("treatment_index"))
            .select(*exposures.columns))
