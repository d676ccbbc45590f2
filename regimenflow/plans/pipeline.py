"""The line-of-therapy run, from record tables to setting-labelled lines.

``exposures -> episodes -> regimens -> lines -> setting``. Each stage is a
DataFrame function; :func:`run_pipeline` chains them, validates settings
and the cohort first, saves every stage through a :class:`StageStore` and
continues from the saved table, so each stage is computed once and a
stopped run can resume from any saved stage.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..columns import EXPOSURE_COLUMNS, PATIENT, check_schema
from ..operators import cohort as cohort_ops
from ..operators import matching
from ..operators.episodes import (build_episodes, dedupe_episodes, drop_overlapped_episodes, drug_intervals,
                                  interval_spans)
from ..operators.lines import build_lines
from ..operators.regimens import build_regimens
from ..operators.setting import classify_setting, default_setting
from ..settings import (CohortConfig, SettingsError, SourceSpec, collect_bounded,
                        read_cohort_config, read_sources)
from ..sources.records import source_records
from ..sources.stages import PARTS, StageStore, new_run_id

SETTINGS_TABLES = ("treatments", "drug_codes", "source_catalog", "cohort_settings")
#: Records for each part in which repeated matches are dropped, at most. More records get more parts.
PART_RECORDS = 500_000
STAGES = ("exposures", "episodes", "regimens", "lines", "setting")


def local_copy(df: DataFrame) -> DataFrame:
    """A bounded settings table (or table derived from settings) as a local relation."""
    rows = collect_bounded(df, "settings table")
    return df.sparkSession.createDataFrame(rows, df.schema)


@dataclass
class Run:
    """Tables and settings of one run."""

    tables: object
    treatments: DataFrame
    drug_codes: DataFrame
    source_catalog: DataFrame
    sources: list[SourceSpec]
    cohort: CohortConfig
    #: Whether free-text codes, such as brand names, name drugs too.
    aliases: bool = True
    #: Whether codes are full SQL ``SIMILAR TO`` patterns, with classes and repeats.
    similar: bool = False
    #: Patients (``patient_id``) to whom the records are restricted, or None.
    only: DataFrame | None = None

    _rules: DataFrame | None = None
    _settings_checked: bool = False

    @classmethod
    def from_tables(cls, tables) -> "Run":
        """Read the settings tables once, as small local tables.

        Settings are bounded (see :func:`collect_bounded`), so every plan
        that joins them sees an in-memory relation that Spark broadcasts.
        """
        treatments, codes, catalog = (local_copy(tables.table(n))
                                      for n in ("treatments", "drug_codes", "source_catalog"))
        return cls(tables, treatments, codes, catalog, read_sources(catalog),
                   read_cohort_config(tables.table("cohort_settings")))

    def rules(self) -> DataFrame:
        """The match rules, computed once per run and held as a local table."""
        if self._rules is None:
            self._rules = local_copy(matching.match_rules(
                self.treatments, self.drug_codes, self.source_catalog))
        return self._rules

    def options(self) -> dict[str, str]:
        """What shapes the exposures of this run: a digest of the drug rules, and how they are matched."""
        listed = sorted(repr(tuple(r)) for r in self.rules().collect())
        return {"rules": hashlib.sha256("\n".join(listed).encode()).hexdigest(),
                "aliases": str(self.aliases), "similar": str(self.similar)}

    @property
    def source(self) -> str:
        """Where the tables come from."""
        return getattr(self.tables, "source", "")

    def source_table(self, spec: SourceSpec) -> DataFrame:
        return self.tables.table(spec.table_name, spec.database)

    def records(self, spec: SourceSpec, distinct: bool = False) -> DataFrame:
        records = source_records(self.source_table(spec), spec, distinct)
        return records if self.only is None else records.join(self.only.hint("shuffle_hash"), PATIENT, "left_semi")

    def patients(self) -> DataFrame:
        return self.tables.table(self.cohort.table, self.cohort.schema)

    def cohort_rows(self) -> DataFrame:
        return cohort_ops.cohort_rows(self.patients(), self.cohort)

    def valid_cohort(self) -> DataFrame:
        return cohort_ops.valid_cohort(self.cohort_rows())


def match_all_sources(run: Run, records: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every drug match over all cataloged sources, not yet de-duplicated.

    ``records`` may supply the record rows of some sources (for example
    only late-arriving rows); other sources are read from their tables.
    """
    rules = run.rules()
    parts = []
    for spec in run.sources:
        recs = (records or {}).get(spec.table_name)
        if recs is None:
            recs = run.records(spec)
        parts.append(matching.match_source(recs, rules, spec, run.aliases, run.similar))
    return reduce(DataFrame.unionByName, parts)


def extract_exposures(run: Run, records: dict[str, DataFrame] | None = None) -> DataFrame:
    """The exposures stage: distinct matches, excluding records ending before they start."""
    return matching.exposures_from_matches(match_all_sources(run, records))


def require_valid_settings(run: Run, fix_rules: DataFrame | None = None) -> None:
    """Raise when the settings hold a problem that makes results wrong."""
    from ..operators.quality import FATAL_PROBLEMS, validate_settings
    if run._settings_checked and fix_rules is None:
        return
    problems = validate_settings(run.treatments, run.drug_codes, run.source_catalog,
                                 fix_rules, run.tables.table("cohort_settings"))
    fatal = problems.where(F.col("kind").isin(*FATAL_PROBLEMS)).limit(50).collect()
    if fatal:
        listed = "; ".join(f"{r['table_name']}: {r['kind']} {r['value']}" for r in fatal)
        raise SettingsError(f"settings problems: {listed}")
    run._settings_checked = True


def setting_stage(lines: DataFrame, run: Run, valid: DataFrame,
                  anchor: str = "treatment_index") -> DataFrame:
    if run.cohort.setting_index is None:
        return default_setting(lines)
    return classify_setting(lines, valid, run.cohort.before_days, run.cohort.after_days,
                            anchor)


def run_pipeline(run: Run, store: StageStore | None = None, run_id: str | None = None,
                 start_at: str = "sources", saved: DataFrame | None = None,
                 containment: str = "substring",
                 stop_after: str = "setting", keep_spans: bool = False) -> dict[str, DataFrame]:
    """Run the stages from ``start_at`` to ``stop_after`` (the setting stage by default).

    ``start_at`` is ``sources`` or the name of a saved stage given as
    ``saved`` (``exposures``, ``episodes``, ``regimens`` or ``lines``), whose
    schema is checked before use. With a ``store``, every computed stage is
    written as run ``run_id`` and read back for the next stage; the run's
    quarantined cohort patients and rejected records are saved beside them.
    With ``keep_spans``, the episode spans, overlapping ones included, are a stage too (``episode_spans``).
    The run is recorded as finished when its last stage is complete. Returns the DataFrame of every stage computed.
    """
    if start_at != "sources" and start_at not in STAGES:
        raise ValueError(f"unknown stage {start_at}")
    require_valid_settings(run)
    run_id = run_id or new_run_id()
    out: dict[str, DataFrame] = {}

    def save(df: DataFrame, stage: str) -> DataFrame:
        out[stage] = store.write(df, stage, run_id) if store else df
        return out[stage]

    rows = run.cohort_rows()
    valid = cohort_ops.valid_cohort(rows)
    if store:
        save(cohort_ops.validate_cohort(rows), "quarantined_patients")
        valid = save(valid, "cohort")

    order = ["sources", *STAGES]
    begin = order.index(start_at)
    current = None if start_at == "sources" else check_schema(saved, start_at)
    if begin < 1:
        if store and run.similar:
            save(matching.invalid_codes(run.rules()), "invalid_codes")
        matches = match_all_sources(run)
        if store:
            flagged = matches.select(
                *EXPOSURE_COLUMNS,
                matching.end_before_start(matches).alias("end_before_start"))
            parts = -(-sum(run.source_table(s).count() for s in run.sources) // PART_RECORDS)
            if parts > int(flagged.sparkSession.conf.get("spark.sql.shuffle.partitions")):
                flagged = flagged.repartition(parts, *flagged.columns)
            flagged = save(flagged.distinct(), "matched_records")
            for stage in ("rejected_records", "exposures"):  # both are rows of the saved table
                current = out[stage] = flagged.where(PARTS[stage][1]).drop("end_before_start")
        else:
            save(matching.exposures_from_matches(matches), "exposures")
            # Drug intervals drop the repeats; to drop them here too would deal out all exposures once more.
            current = matching.exposures_from_matches(matches, distinct=False)
    end = order.index(stop_after)
    if begin < 2 <= end:
        # Exposures that aren't saved are not computed only to count them; the records are about as many.
        counted = [current] if store or begin else [run.source_table(s) for s in run.sources]
        intervals = drug_intervals(cohort_ops.restrict_to_cohort(current, valid), sum(df.count() for df in counted))
        if keep_spans:
            spans = save(interval_spans(intervals, distinct=True), "episode_spans")
            current = save(dedupe_episodes(drop_overlapped_episodes(spans)), "episodes")
        else:
            current = save(build_episodes(intervals, distinct=True), "episodes")
    if begin < 3 <= end:
        current = save(build_regimens(current), "regimens")
    if begin < 4 <= end:
        current = save(build_lines(current, valid, containment), "lines")
    if end == 5:
        save(setting_stage(current, run, valid), "setting")
    if store:
        store.finish(run_id, out, run.source, run.options() | {
            "containment": containment, "start_at": start_at})
    return out


def resume_pipeline(run: Run, store: StageStore, from_stage: str,
                    saved_run_id: str | None = None, run_id: str | None = None,
                    containment: str = "substring") -> dict[str, DataFrame]:
    """Finish a stopped run from its saved ``from_stage`` table.

    The saved table is that of run ``saved_run_id``, which may have stopped after
    that stage, else of the latest finished run over the same tables and
    drug rules. It is checked against the stage schema; later stages are computed from it
    alone, without reading the record tables, and saved as run ``run_id``.
    """
    saved_run_id = saved_run_id or store.latest_run(from_stage, run.source, run.options())
    if saved_run_id is None:
        raise FileNotFoundError(f"no finished run of stage {from_stage} over these tables and rules")
    saved = store.read(from_stage, saved_run_id)
    return run_pipeline(run, store, run_id, start_at=from_stage, saved=saved,
                        containment=containment)
