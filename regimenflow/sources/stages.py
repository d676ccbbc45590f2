"""Stage tables saved per run, and the catalog names that point at them.

Each stage lives in ``<root>/<identifier>_<stage>`` and every run adds its rows
as a ``run_id=<id>`` folder; nothing written by an earlier run is changed. A run
counts once it is recorded as finished, with where its data came from and the
options that shaped it. Only finished runs are found as the latest, or published
under names that analysts query.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_COLUMN = "run_id"

RUNS_SCHEMA = "run_id string, source string, options map<string,string>, stages array<string>, finished_at timestamp"

#: Stages kept as rows of another stage: its name, and the condition that selects them.
PARTS = {"exposures": ("matched_records", "not end_before_start"),
         "rejected_records": ("matched_records", "end_before_start")}


def new_run_id() -> str:
    """A sortable, unique run id: UTC time, then a random suffix."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def default_stage_root(spark: SparkSession) -> str:
    """Shared folder for stage tables named by the session's settings.

    ``regimenflow.stage.root`` wins, then ``spark.checkpoint.dir``, then
    the SQL warehouse folder.
    """
    conf = spark.sparkContext.getConf()
    for key in ("regimenflow.stage.root", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None) or conf.get(key, None)
        if value:
            return value.rstrip("/") + ("/stages" if key == "spark.checkpoint.dir" else "")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/regimenflow"


class StageStore:
    """Save, find, reload and publish the stage tables of runs under one root folder."""

    def __init__(self, spark: SparkSession, root: str, identifier: str = "lot"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.identifier = identifier

    def path(self, stage: str, run_id: str | None = None) -> str:
        return f"{self.root}/{self.identifier}_{stage}" + (f"/{RUN_COLUMN}={run_id}" if run_id else "")

    def write(self, df: DataFrame, stage: str, run_id: str) -> DataFrame:
        """Save ``df`` as run ``run_id`` of ``stage`` and return the saved rows.

        The run's folder is written directly, so that a run without rows
        still leaves a file with the schema.
        """
        df.write.mode("append").parquet(self.path(stage, run_id))
        return self.spark.read.schema(df.schema).parquet(self.path(stage, run_id))

    def finish(self, run_id: str, stages: Iterable[str], source: str = "", options: dict[str, str] | None = None) -> None:
        """Record that all tables of run ``run_id`` are complete."""
        row = (run_id, source, dict(options or {}), sorted(stages), datetime.now(timezone.utc))
        self.spark.createDataFrame([row], RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("runs"))

    def save(self, df: DataFrame, stage: str, source: str = "") -> DataFrame:
        """Save ``df`` as a finished run of this stage alone."""
        run_id = new_run_id()
        saved = self.write(df, stage, run_id)
        self.finish(run_id, [stage], source)
        return saved

    def finished_runs(self) -> DataFrame:
        """One row per finished run: its id, source, options, stages and end time."""
        try:
            return self.spark.read.schema(RUNS_SCHEMA).parquet(self.path("runs"))
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], RUNS_SCHEMA)

    def latest_run(self, stage: str, source: str | None = None, options: dict[str, str] | None = None) -> str | None:
        """The latest finished run that saved ``stage``, with this source and these options if given."""
        runs = self.finished_runs().where(F.array_contains("stages", stage))
        if source is not None:
            runs = runs.where(F.col("source") == source)
        for name, value in (options or {}).items():
            runs = runs.where(F.col("options")[name] == value)
        return runs.agg(F.max(RUN_COLUMN)).first()[0]

    def read(self, stage: str, run_id: str | None = None) -> DataFrame:
        """Rows of one run of ``stage``: the given run, else the latest finished one."""
        run_id = run_id or self.latest_run(stage)
        if run_id is None:
            raise FileNotFoundError(f"no finished run of stage {stage}")
        whole, condition = PARTS.get(stage, (stage, None))
        rows = self.spark.read.parquet(self.path(whole, run_id))
        return rows.where(condition).drop("end_before_start") if condition else rows

    def publish(self, run_id: str, names: dict[str, str]) -> None:
        """Let each catalog name (by stage, ``names``) show the table of a finished run.

        A name is a view of the run's files, replaced in one step, so a query reads
        either the old run or the new one. Names are switched only when the
        run is recorded as finished with all these stages; else this raises
        and they stay as they were. A name already used for a table is refused.
        """
        done = self.finished_runs().where(F.col(RUN_COLUMN) == run_id).select(F.explode("stages")).distinct().collect()
        missing = sorted(set(names) - {r[0] for r in done})
        if missing:
            raise ValueError(f"run {run_id} has not finished stages {', '.join(missing)}")
        selects = {}
        for stage, name in names.items():
            whole, condition = PARTS.get(stage, (stage, None))
            columns = ", ".join(f"`{c}`" for c in self.read(stage, run_id).columns)
            path = self.path(whole, run_id).replace("`", "``")
            selects[name] = f"SELECT {columns} FROM parquet.`{path}`" + (f" WHERE {condition}" if condition else "")
        for name, select in selects.items():
            quoted = ".".join(f"`{part}`" for part in name.split("."))
            self.spark.sql(f"CREATE OR REPLACE VIEW {quoted} AS {select}")
