"""Lines of therapy for several studies over the same records, published for analysts.

Studies differ in the drugs they know. The record tables are matched once,
against the drugs of all studies, and each study continues from its own
drugs' exposures. A study's catalog names are switched to the new run only when
all its tables are complete, so a run that stops leaves the rest as they were.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.stages import StageStore, new_run_id
from .pipeline import Run, run_pipeline

#: Endings of the published names, by stage.
PUBLISHED = {"exposures": "lot_data", "episodes": "episodes", "regimens": "regimens", "lines": "lines",
             "setting": "setting"}


def catalog_name(study: str) -> str:
    """The study's name in small letters, with ``_`` for all but letters and digits."""
    return re.sub(r"[^a-z0-9]", "_", study.lower())


def publish_studies(run: Run, root: str, studies: dict[str, Collection[str]], database: str | None = None) -> DataFrame:
    """Run each study and publish its stages as ``<name>_lot_data`` to ``<name>_setting``.

    ``studies`` gives each study's drugs by their names in the treatments table.
    Tables are saved under ``root``. Returns the setting-labelled lines of all studies with
    their ``study``. Faulty settings stop the run before anything is published.
    """
    names = {study: catalog_name(study) for study in studies}
    if len(set(names.values())) < len(names):
        raise ValueError(f"study names are too similar: {', '.join(sorted(names))}")
    spark, run_id = run.treatments.sparkSession, new_run_id()
    shared = StageStore(spark, root, "studies")
    run_pipeline(run, shared, run_id, stop_after="exposures")
    matched = shared.read("matched_records", run_id)
    prefix = f"{database}." if database else ""
    published = []
    for study, drugs in studies.items():
        store = StageStore(spark, root, f"study_{names[study]}")
        store.write(matched.where(F.col("upd_name").isin(*drugs)), "matched_records", run_id)
        run_pipeline(run, store, run_id, start_at="exposures", saved=store.read("exposures", run_id))
        store.finish(run_id, ["exposures", "rejected_records"], run.source)
        store.publish(run_id, {stage: f"{prefix}{names[study]}_{ending}" for stage, ending in PUBLISHED.items()})
        published.append(spark.table(f"{prefix}{names[study]}_setting").select(F.lit(study).alias("study"), "*"))
    return reduce(DataFrame.unionByName, published)
