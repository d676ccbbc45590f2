"""Run settings: drug rules, source catalog, cohort definition, merge rules.

Settings are small, fixed-size tables maintained by analysts. The drug
tables stay DataFrames and are joined (broadcast after a size check); the
catalog, cohort definition and merge rules shape the plan itself, so they
are read into frozen dataclasses, refusing tables beyond a hard row bound.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Upper bound on rows of a settings table held by the driver and broadcast,
# far above the longest public code lists (about 100 MB at most).
MAX_SETTINGS_ROWS = 1_000_000

# Cohort settings elements that a run needs.
COHORT_ELEMENTS = ("Table", "Patient_ID", "Treatment_Index", "Setting_Index",
                   "Before_Index", "After_Index")

# Columns of a line table that a merge rule may compare.
FIX_COLUMNS = ("line_name", "category", "sub_category")

# Sentinel meaning "not supplied" in settings cells.
NOT_SUPPLIED = "N"


class SettingsError(ValueError):
    """Settings that would make a run fail or give undefined results."""


def collect_bounded(df: DataFrame, what: str, limit: int = MAX_SETTINGS_ROWS):
    """Collect a settings table, refusing one larger than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SettingsError(f"{what} has more than {limit} rows")
    return rows


@dataclass(frozen=True)
class SourceSpec:
    """How to read one record table, from a source catalog row."""

    database: str
    table_name: str
    start_col: str
    end_col: str | None
    vocabulary: str
    col_name: str
    id_col: str

    @property
    def point(self) -> bool:
        return self.end_col is None

    @property
    def free_text(self) -> bool:
        return self.vocabulary == "DESCRIPTION"


def read_sources(catalog: DataFrame) -> list[SourceSpec]:
    """Distinct catalog entries in table-name order; a table has one for each matched column."""
    specs = {}
    for r in collect_bounded(catalog.distinct(), "source_catalog"):
        end = None if r["end_col"] == NOT_SUPPLIED else r["end_col"]
        spec = SourceSpec(r["database"], r["table_name"], r["start_col"], end,
                          r["vocabulary"], r["col_name"], r["id_col"])
        key = (spec.table_name, spec.vocabulary, spec.col_name)
        if specs.setdefault(key, spec) != spec:
            raise SettingsError(f"source_catalog has two entries for {spec.vocabulary} codes "
                                f"in {spec.table_name}.{spec.col_name}")
    return [specs[k] for k in sorted(specs)]


@dataclass(frozen=True)
class CohortConfig:
    """Where the cohort lives and the setting windows, in days."""

    table: str
    patient_id: str
    treatment_index: str
    setting_index: str | None
    before_days: int
    after_days: int
    schema: str | None = None


def read_cohort_config(cohort_settings: DataFrame) -> CohortConfig:
    """Read the element/input pairs of the cohort settings table."""
    values = {r["element"]: r["input"]
              for r in collect_bounded(cohort_settings, "cohort_settings")}
    missing = [e for e in COHORT_ELEMENTS if e not in values]
    if missing:
        raise SettingsError(f"cohort settings lack {', '.join(missing)}")
    setting = values["Setting_Index"]
    return CohortConfig(
        table=values["Table"],
        patient_id=values["Patient_ID"],
        treatment_index=values["Treatment_Index"],
        setting_index=None if setting in (NOT_SUPPLIED, "", None) else setting,
        before_days=int(values["Before_Index"]),
        after_days=int(values["After_Index"]),
        schema=values.get("Table_Schema"),
    )


@dataclass(frozen=True)
class FixRule:
    """An analyst rule: merge consecutive lines holding either regimen."""

    fix_id: int
    table_name: str
    column: str
    first: str
    second: str
    duration: int | None


def read_fix_rules(fix_rules: DataFrame) -> list[FixRule]:
    """Merge rules in ascending ``fix_id``; ids must be unique and columns known."""
    rules = [FixRule(int(r["fix_id"]), r["table_name"], r["column_name"],
                     r["preceding_regimen"], r["regimen_fix"],
                     None if r["duration"] is None else int(r["duration"]))
             for r in collect_bounded(fix_rules, "fix_rules")]
    ids = [r.fix_id for r in rules]
    repeated = sorted({i for i in ids if ids.count(i) > 1})
    if repeated:
        raise SettingsError(f"fix_rules repeat fix_id {repeated}")
    unknown = sorted({r.column for r in rules if r.column not in FIX_COLUMNS})
    if unknown:
        raise SettingsError(f"fix_rules name unknown columns {unknown}")
    return sorted(rules, key=lambda r: r.fix_id)
