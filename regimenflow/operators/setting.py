"""Treatment setting of lines: neo-adjuvant, adjuvant or advanced.

A first line starting shortly before its anchor (the treatment index by
default) is neo-adjuvant; the first line in sequence starting shortly after
the setting anchor is adjuvant; everything else is advanced. A null anchor
fails its own test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..columns import PATIENT, SETTING_SCHEMA
from .cohort import patient_dates

NEOADJUVANT, ADJUVANT, ADVANCED, NO_SETTING = "NEO-ADJUVANT", "ADJUVANT", "ADVANCED", "NA"


def neoadjuvant(line_of_therapy: Column, line_start: Column, anchor: Column,
                before_days: int) -> Column:
    """First line starting before the anchor, at most ``before_days`` earlier."""
    return F.coalesce(
        (line_of_therapy == 1) & (line_start < anchor)
        & (F.datediff(anchor, line_start) <= F.lit(before_days)), F.lit(False))


def adjuvant(seq_n: Column, line_start: Column, setting_index: Column,
             after_days: int) -> Column:
    """First line in sequence starting after the anchor, at most ``after_days`` later."""
    return F.coalesce(
        (seq_n == 1) & (line_start > setting_index)
        & (F.datediff(line_start, setting_index) <= F.lit(after_days)), F.lit(False))


def setting_label(neo: Column, adj: Column) -> Column:
    return F.when(neo, F.lit(NEOADJUVANT)).when(adj, F.lit(ADJUVANT)).otherwise(F.lit(ADVANCED))


def _history_position() -> Column:
    order = Window.partitionBy(PATIENT).orderBy("line_start", "line_of_therapy")
    return F.row_number().over(order).cast("long")


def sequence_lines(lines: DataFrame, cohort: DataFrame) -> DataFrame:
    """Lines with the patient's setting anchor and position in history."""
    joined = lines.join(patient_dates(cohort, "setting_index"), PATIENT)
    return joined.withColumn("seq_n", _history_position())


def classify_setting(lines: DataFrame, cohort: DataFrame, before_days: int,
                     after_days: int, anchor: str = "treatment_index") -> DataFrame:
    """The setting stage: each line labelled, with ``seq_n`` and ``setting_index``.

    ``anchor`` names the date the neo-adjuvant test looks back from:
    ``treatment_index`` (the default) or ``setting_index``.
    """
    seq = sequence_lines(lines, cohort)
    neo = neoadjuvant(F.col("line_of_therapy"), F.col("line_start"), F.col(anchor),
                      before_days)
    adj = adjuvant(F.col("seq_n"), F.col("line_start"), F.col("setting_index"), after_days)
    labelled = seq.withColumn("line_setting", setting_label(neo, adj))
    return labelled.select(*[f.name for f in SETTING_SCHEMA.fields])


def default_setting(lines: DataFrame) -> DataFrame:
    """The setting stage when no anchor is configured: setting 'NA' for every line."""
    return lines.select(
        "*", F.lit(None).cast("date").alias("setting_index"),
        F.lit(NO_SETTING).alias("line_setting"),
        _history_position().alias("seq_n"))


def classify_supplied_lines(lines: DataFrame, before_days: int, after_days: int) -> DataFrame:
    """Setting of supplied lines from their own index dates and sequence numbers."""
    neo = neoadjuvant(F.col("line_of_therapy"), F.col("line_start"),
                      F.col("treatment_index"), before_days)
    adj = adjuvant(F.col("seq_n"), F.col("line_start"), F.col("setting_index"), after_days)
    return lines.select("line_id", PATIENT, setting_label(neo, adj).alias("line_setting"))
