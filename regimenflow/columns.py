"""Column names and schemas of the stage tables.

Each stage has a fixed layout so that a run can be resumed from any saved
stage; :func:`check_schema` guards that entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PATIENT = "patient_id"

# Drug key of exposures before and after the episodes stage.
EXPOSURE_KEY = [PATIENT, "upd_name", "category", "sub_category"]
EPISODE_KEY = [PATIENT, "drug_name", "category", "sub_category"]

EXPOSURE_COLUMNS = [
    PATIENT, "upd_name", "matched_value", "startdate", "enddate",
    "grace_period", "category", "sub_category",
]

RECORD_SCHEMA = T.StructType([
    T.StructField(PATIENT, T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("startdate", T.DateType()),
    T.StructField("enddate", T.DateType()),
])

EXPOSURES_SCHEMA = T.StructType([
    T.StructField(PATIENT, T.LongType()),
    T.StructField("upd_name", T.StringType()),
    T.StructField("matched_value", T.StringType()),
    T.StructField("startdate", T.DateType()),
    T.StructField("enddate", T.DateType()),
    T.StructField("grace_period", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
])

EPISODES_SCHEMA = T.StructType([
    T.StructField(PATIENT, T.LongType()),
    T.StructField("drug_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("episode_num", T.LongType()),
    T.StructField("episode_start_date", T.DateType()),
    T.StructField("episode_end_date", T.DateType()),
])

REGIMENS_SCHEMA = T.StructType([
    T.StructField(PATIENT, T.LongType()),
    T.StructField("regimen_start_date", T.DateType()),
    T.StructField("regimen_end_date", T.DateType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("lvl", T.LongType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField(PATIENT, T.LongType()),
    T.StructField("line_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("line_of_therapy", T.LongType()),
    T.StructField("line_start", T.DateType()),
    T.StructField("line_end", T.DateType()),
    T.StructField("days_on_therapy", T.LongType()),
    T.StructField("treatment_index", T.DateType()),
])

SETTING_SCHEMA = T.StructType([
    T.StructField(PATIENT, T.LongType()),
    T.StructField("line_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("line_of_therapy", T.LongType()),
    T.StructField("seq_n", T.LongType()),
    T.StructField("line_start", T.DateType()),
    T.StructField("line_end", T.DateType()),
    T.StructField("days_on_therapy", T.LongType()),
    T.StructField("setting_index", T.DateType()),
    T.StructField("line_setting", T.StringType()),
])

CORRECTED_COLUMNS = [
    PATIENT, "line_name", "category", "sub_category", "line_of_therapy",
    "seq_n", "line_start", "line_end", "setting_index", "line_setting",
]

STAGE_SCHEMAS = {
    "exposures": EXPOSURES_SCHEMA,
    "episodes": EPISODES_SCHEMA,
    "regimens": REGIMENS_SCHEMA,
    "lines": LINES_SCHEMA,
    "setting": SETTING_SCHEMA,
}


def patient_key(df: DataFrame, source: str | Column) -> Column:
    """The patient id that a column or SQL expression gives: numbers as bigint, others as text."""
    column = F.expr(source) if isinstance(source, str) else source
    number = isinstance(df.select(column).schema[0].dataType, T.NumericType)
    return column.cast("bigint" if number else "string")


class SchemaMismatch(ValueError):
    """A saved stage does not have the columns and types of its stage."""


def check_schema(df: DataFrame, stage: str) -> DataFrame:
    """Return ``df`` with exactly the stage columns, or raise.

    Every stage column must be present with a compatible type; extra columns
    (such as a run id) are dropped. Integer widths may differ, and patient
    ids may be text.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    expected = STAGE_SCHEMAS[stage]
    if isinstance(actual.get(PATIENT), T.StringType):
        expected = T.StructType([T.StructField(PATIENT, T.StringType()), *expected.fields[1:]])
    problems = []
    for field in expected.fields:
        got = actual.get(field.name)
        if got is None:
            problems.append(f"missing column {field.name}")
        elif not _compatible(got, field.dataType):
            problems.append(f"column {field.name} is {got.simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{stage} stage: " + "; ".join(problems))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name)
                       for f in expected.fields])


def _compatible(got: T.DataType, want: T.DataType) -> bool:
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(want, integral):
        return isinstance(got, integral)
    return type(got) is type(want)
