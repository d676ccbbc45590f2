"""Keep the exposures of a claim source current as new claim files arrive.

Claim files are read as a stream with a declared schema. Each micro-batch is
matched to drug codes and merged into the exposures table, which takes only
rows that it lacks. Records that end before they start are kept. So a re-sent or
late claim, or a batch repeated after a failure, adds nothing, and the stream
itself keeps no state beyond its progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.matching import match_source
from ..plans import incremental
from ..settings import SourceSpec
from ..sources.records import source_records


def run_exposure_stream(spark: SparkSession, source_dir: str, schema, rules: DataFrame,
                        spec: SourceSpec, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Process every file now in ``source_dir`` and stop (until called again).

    ``sink`` is a table of exposures that grows by loads; ``checkpoint`` keeps
    the query's progress between calls.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    incremental.create_exposures(spark, sink)

    def merge(batch: DataFrame, batch_id: int) -> None:
        matches = match_source(source_records(batch, spec, distinct=True), rules, spec)
        incremental.merge_exposures(batch.sparkSession, sink, matches, f"batch-{batch_id:010d}")

    query = (reader.parquet(source_dir).writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_exposure_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The exposures merged by the stream so far."""
    return incremental.read_exposures(spark, sink)
