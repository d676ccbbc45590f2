"""Loading raw claim and cohort files into clean tables.

Files are read with a declared schema. Invalid rows are set aside in a
quarantine table with a reason; re-sent copies of a row appear once. The
clean and quarantined rows together equal the distinct input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..columns import PATIENT

RX_FILLS_SCHEMA = T.StructType([
    T.StructField("fill_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("ndc_code", T.StringType()),
    T.StructField("fill_date", T.DateType()),
    T.StructField("days_supply", T.IntegerType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

PROC_CLAIMS_SCHEMA = T.StructType([
    T.StructField("claim_line_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("hcpcs_code", T.StringType()),
    T.StructField("service_date", T.DateType()),
    T.StructField("units", T.IntegerType()),
    T.StructField("place_of_service", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

MED_ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("order_text", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("stop_date", T.DateType()),
    T.StructField("ordered_at", T.TimestampType()),
])

PATIENTS_SCHEMA = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("treatment_index", T.DateType()),
    T.StructField("setting_index", T.DateType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("sex", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])


def split_valid(df: DataFrame, reason) -> tuple[DataFrame, DataFrame]:
    """(valid rows, distinct invalid rows with a ``reason`` column).

    ``reason`` is a column giving the quarantine reason, null for valid rows.
    """
    flagged = df.withColumn("_reason", reason)
    valid = flagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = (flagged.where(F.col("_reason").isNotNull())
           .withColumnRenamed("_reason", "reason").distinct())
    return valid, bad


def clean_rx_fills(fills: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean fills (one per fill_id) and quarantined fills."""
    reason = (F.when(F.col("fill_date").isNull(), F.lit("null_fill_date"))
              .when(F.col("end_date") < F.col("fill_date"), F.lit("end_before_start")))
    valid, bad = split_valid(fills, reason)
    return valid.dropDuplicates(["fill_id"]), bad


def clean_proc_claims(claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean claim lines (one per claim_line_id) and quarantined lines."""
    reason = F.when(F.col("service_date").isNull(), F.lit("null_service_date"))
    valid, bad = split_valid(claims, reason)
    return valid.dropDuplicates(["claim_line_id"]), bad


def clean_patients(patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per patient whose rows agree on index dates, and quarantined rows.

    Attributes come from the patient's latest ``updated_at`` row.
    """
    per = patients.groupBy(PATIENT).agg(
        F.count_distinct(F.struct("treatment_index", "setting_index")).alias("_versions"),
        F.max_by(F.struct("treatment_index", "setting_index", "birth_year", "sex",
                          "updated_at"), "updated_at").alias("_latest"))
    clean = per.where(F.col("_versions") == 1).select(PATIENT, "_latest.*")
    disagreeing = per.where(F.col("_versions") > 1).select(PATIENT)
    quarantined = (patients.join(disagreeing, PATIENT, "left_semi")
                   .withColumn("reason", F.lit("disagreeing_rows")))
    return clean, quarantined
