"""Map record tables to the common (patient, value, start, end) layout.

Column names come from the source catalog and may be SQL expressions, so
they are applied with ``F.expr``. Records without a start are dropped, and
missing ends are kept. A point source (no end column) ends where it starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..columns import PATIENT, patient_key
from ..settings import SourceSpec


def _col(c: str | Column) -> Column:
    return F.expr(c) if isinstance(c, str) else c


def interval_records(df: DataFrame, id_col, value_col, start_col, end_col,
                     distinct: bool = True) -> DataFrame:
    """Interval source rows as patient_id, value, startdate, enddate."""
    out = df.select(
        patient_key(df, id_col).alias(PATIENT),
        _col(value_col).cast("string").alias("value"),
        _col(start_col).cast("date").alias("startdate"),
        _col(end_col).cast("date").alias("enddate"),
    ).where(F.col("startdate").isNotNull())
    return out.distinct() if distinct else out


def point_records(df: DataFrame, id_col, value_col, start_col,
                  distinct: bool = True) -> DataFrame:
    """Point source rows, with the end equal to the start."""
    start = _col(start_col).cast("date")
    out = df.select(
        patient_key(df, id_col).alias(PATIENT),
        _col(value_col).cast("string").alias("value"),
        start.alias("startdate"),
        start.alias("enddate"),
    ).where(F.col("startdate").isNotNull())
    return out.distinct() if distinct else out


def source_records(df: DataFrame, spec: SourceSpec,
                   distinct: bool = True) -> DataFrame:
    """Records of a cataloged source, read through its catalog entry."""
    if spec.point:
        return point_records(df, spec.id_col, spec.col_name, spec.start_col,
                             distinct)
    return interval_records(df, spec.id_col, spec.col_name, spec.start_col,
                            spec.end_col, distinct)
