"""Incremental upkeep of saved tables when late records arrive.

Tables here grow by loads: each load is appended as a ``load_id=<id>``
partition and nothing already written is rewritten or deleted.

* Exposures are a set, kept in buckets of patients. A merge appends only rows
  not yet present and reads only the buckets of its own patients; a
  repeated merge of the same late rows appends nothing.
* Lines belong to patients: a refresh appends the recomputed lines of the
  patients touched by late records together with the list of those
  patients. A patient's current lines are those of the latest load that
  covers the patient, so other patients' rows are never rewritten.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import EXPOSURE_COLUMNS, EXPOSURES_SCHEMA, PATIENT
from ..operators.lines import build_lines
from ..operators.regimens import build_regimens
from ..sources.stages import new_run_id
from .pipeline import Run, run_pipeline

LOAD = "load_id"

#: Partition column of exposures, and the number of its values. Every load writes
#: a file per bucket that it touches, so more buckets suit large tables with small loads.
BUCKET = "patient_bucket"
BUCKETS = 64


def append_load(df: DataFrame, path: str, load_id: str) -> None:
    """Append ``df`` as load ``load_id`` of the table at ``path``."""
    df.write.mode("append").parquet(f"{path}/{LOAD}={load_id}")


def read_loads(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All loads of a table, with their ``load_id``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.option("basePath", path).parquet(path)


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64(PATIENT), F.lit(BUCKETS)).cast("int")


def create_exposures(spark: SparkSession, path: str, schema=EXPOSURES_SCHEMA) -> None:
    """An exposures table without rows at ``path``, unless there is one."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/{LOAD}=empty/{BUCKET}=-1")


def append_exposures(exposures: DataFrame, path: str, load_id: str) -> None:
    """Append exposures as load ``load_id``, in buckets of patients.

    The rows are dealt out so that small buckets share a task and a large one is split.
    """
    rows = exposures.select(*EXPOSURE_COLUMNS, _bucket().alias(BUCKET)).hint("rebalance", F.col(BUCKET))
    rows.write.mode("append").partitionBy(BUCKET).parquet(f"{path}/{LOAD}={load_id}")


def exposures_of(spark: SparkSession, path: str, patients: DataFrame) -> DataFrame:
    """Saved exposures of ``patients``, read from their buckets alone.

    At most ``BUCKETS`` numbers reach the driver. ``patients`` is read twice.
    """
    touched = [r[0] for r in patients.select(_bucket()).distinct().collect()]
    saved = read_loads(spark, path).where(F.col(BUCKET).isin(touched)).select(*EXPOSURE_COLUMNS)
    return saved.join(patients.select(PATIENT).distinct().hint("shuffle_hash"), PATIENT, "left_semi").select(*EXPOSURE_COLUMNS)


def read_exposures(spark: SparkSession, path: str) -> DataFrame:
    """All exposures merged so far."""
    return read_loads(spark, path).select(*EXPOSURE_COLUMNS)


def _null_safe_keys(left: DataFrame, right: DataFrame, cols) -> F.Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def merge_exposures(spark: SparkSession, path: str, new_exposures: DataFrame,
                    load_id: str, distinct: bool = False) -> DataFrame:
    """Merge exposures into the table at ``path``; return the patients that gained rows.

    Only rows absent from the table are appended. ``distinct`` tells that ``new_exposures``
    are distinct and persisted already; they are read several times.
    """
    incoming = new_exposures.select(*EXPOSURE_COLUMNS)
    if not distinct:
        incoming = incoming.distinct().persist()
    existing = exposures_of(spark, path, incoming)
    fresh = incoming.join(existing, _null_safe_keys(incoming, existing, EXPOSURE_COLUMNS),
                          "left_anti")
    append_exposures(fresh, path, load_id)
    if not distinct:
        incoming.unpersist()
    gained = read_loads(spark, path).where(F.col(LOAD) == load_id).select(PATIENT).distinct()
    append_load(gained, path + "_changes", load_id)
    return gained


def replace_patients(path: str, rows: DataFrame, patients: DataFrame, load_id: str) -> None:
    """Append new rows for ``patients``, superseding their earlier rows.

    The patient list is saved beside the table (``<path>_patients``), so a
    patient whose recomputation yields no rows ends up with none. Each call is
    saved under its time and ``load_id``, and counts only once its patient list
    is written. A load repeated after a failure thus replaces the failed one.
    """
    version = f"{new_run_id()}-{load_id}"
    append_load(rows, path, version)
    append_load(patients.select(PATIENT).distinct(), path + "_patients", version)


def refresh_lines(run: Run, path: str, patients: DataFrame, load_id: str,
                  exposures: str | None = None) -> None:
    """Recompute the lines of ``patients`` from all their records and replace them at ``path``.

    With ``exposures``, the path of a merged exposures table, only these patients'
    buckets of it are read in place of the record tables. ``patients`` is read
    several times, so give a saved table. The episodes are persisted until the lines are
    written, since regimens take first their dates and then their drugs from them.
    """
    touched = patients.select(PATIENT).distinct()
    if exposures is None:
        begun = run_pipeline(replace(run, only=touched), stop_after="episodes")
    else:
        begun = run_pipeline(run, start_at="exposures", stop_after="episodes",
                             saved=exposures_of(patients.sparkSession, exposures, touched))
    episodes = begun["episodes"].drop("episode_num").persist()  # regimens don't need the number
    replace_patients(path, build_lines(build_regimens(episodes), run.valid_cohort()), touched, load_id)
    episodes.unpersist()


def current_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of each patient from the latest load that covers the patient."""
    rows = read_loads(spark, path)
    covers = read_loads(spark, path + "_patients")
    latest = covers.groupBy(PATIENT).agg(F.max(LOAD).alias(LOAD))
    return rows.join(latest.hint("shuffle_hash"), [PATIENT, LOAD]).drop(LOAD)
