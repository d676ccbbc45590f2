"""Keep lines of therapy current as records arrive.

All record tables are read as streams of files. Each micro-batch is matched to
drugs and merged into the exposures table. Then the patients found in it, and
only they, get their lines recomputed from all their exposures and replaced.

Both steps can be repeated: a merge adds only what is missing, and the latest
lines of a patient count. So after a restart, a batch delivered twice or a failure
between the steps, the lines equal those of a full run over the rows read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..columns import EXPOSURES_SCHEMA, PATIENT
from ..operators.matching import exposures_from_matches, match_source
from ..plans import incremental
from ..plans.pipeline import Run, require_valid_settings
from ..sources.records import source_records


def refresh_from_records(run: Run, records: DataFrame, exposures: str, lines: str, load_id: str) -> None:
    """Merge a batch of records and replace the lines of its patients.

    ``records`` has the common record columns and ``source``, the place of each
    row's entry in ``run.sources``. ``exposures`` and ``lines`` are the tables' paths.
    """
    records = records.persist()
    found = exposures_from_matches(reduce(DataFrame.unionByName, [
        match_source(records.where(F.col("source") == i).drop("source"), run.rules(), spec, run.aliases, run.similar)
        for i, spec in enumerate(run.sources)])).persist()
    incremental.merge_exposures(records.sparkSession, exposures, found, load_id, distinct=True)
    incremental.refresh_lines(run, lines, found.select(PATIENT), load_id, exposures)
    found.unpersist()
    records.unpersist()


def run_line_stream(run: Run, folders: dict[str, str], schemas: dict[str, T.StructType], exposures: str, lines: str,
                    checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Process every file now in the record tables' ``folders`` and stop (until called again).

    ``folders`` and ``schemas`` are given by table name. ``exposures`` and ``lines`` are
    tables that grow by loads (read the lines with ``incremental.current_rows``);
    ``checkpoint`` keeps the progress between calls. Settings and cohort
    are read once per call.
    """
    require_valid_settings(run)
    spark = run.treatments.sparkSession

    def stream(i, spec):
        reader = spark.readStream.schema(schemas[spec.table_name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        rows = source_records(reader.parquet(folders[spec.table_name]), spec, distinct=False)
        return rows.select(F.lit(i).alias("source"), "*")

    records = reduce(DataFrame.unionByName, [stream(i, spec) for i, spec in enumerate(run.sources)])
    patient = records.schema[PATIENT]
    incremental.create_exposures(spark, exposures, T.StructType([patient, *EXPOSURES_SCHEMA.fields[1:]]))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        refresh_from_records(run, batch, exposures, lines, f"batch-{batch_id:010d}")

    query = (records.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
