"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a ``SparkSession`` and the folder holding the record and
settings tables (``<folder>/<table>.parquet``) and returns a DataFrame.
Jobs that build a stage write it through a :class:`StageStore` under the
session's stage root (see :func:`default_stage_root`) and return the saved
rows.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import audit, cohort as cohort_ops
from .operators import corrections, episodes, lines, matching, quality, regimens, reports
from .operators import setting as setting_ops
from .plans.pipeline import Run, local_copy, run_pipeline
from .settings import read_cohort_config, read_fix_rules, read_sources
from .sources import ingest
from .sources.records import interval_records as _interval, point_records as _point
from .sources.stages import StageStore, default_stage_root, new_run_id
from .sources.tables import ParquetFolder


def _run(spark: SparkSession, folder: str) -> Run:
    return Run.from_tables(ParquetFolder(spark, folder))


def _store(spark: SparkSession) -> StageStore:
    return StageStore(spark, default_stage_root(spark))


def _spec(run: Run, table: str):
    return next(s for s in run.sources if s.table_name == table)


def _stages(run: Run, stop_after: str, containment: str = "substring", keep_spans: bool = False) -> dict:
    """Run the pipeline up to ``stop_after``, saving each stage, and return the saved stages.

    Reports read the saved tables, so every stage is computed once and the
    lineage of a report starts at a saved table.
    """
    spark = run.treatments.sparkSession
    return run_pipeline(run, _store(spark), stop_after=stop_after, containment=containment, keep_spans=keep_spans)


def _in_cohort(run: Run) -> DataFrame:
    st = _stages(run, "exposures")
    return cohort_ops.restrict_to_cohort(st["exposures"], st["cohort"])


def _cohort_intervals(run: Run) -> DataFrame:
    """Distinct drug intervals of the cohort, laid out by drug key."""
    st = _stages(run, "exposures")
    return episodes.drug_intervals(cohort_ops.restrict_to_cohort(st["exposures"], st["cohort"]), st["exposures"].count())


def _episodes(run: Run) -> DataFrame:
    return _stages(run, "episodes")["episodes"]


def _regimens(run: Run) -> DataFrame:
    return _stages(run, "regimens")["regimens"]


def _lines(run: Run, containment: str = "substring") -> DataFrame:
    return _stages(run, "lines", containment)["lines"]


def _setting(run: Run) -> DataFrame:
    return _stages(run, "setting")["setting"]


def _spans(run: Run) -> DataFrame:
    return episodes.interval_spans(_cohort_intervals(run), distinct=True)


def _fix_rules(spark: SparkSession, folder: str):
    return read_fix_rules(ParquetFolder(spark, folder).table("fix_rules"))


def _rule(spark: SparkSession, folder: str, fix_id: int):
    return next(r for r in _fix_rules(spark, folder) if r.fix_id == fix_id)


def _chart(spark: SparkSession, folder: str) -> DataFrame:
    return ParquetFolder(spark, folder).table("chart_lines")


# Drug rules -----------------------------------------------------------------

def drug_code_sets(spark, folder):
    """Distinct codes per upper-cased drug and vocabulary."""
    return matching.drug_code_sets(ParquetFolder(spark, folder).table("drug_codes"))


def drug_name_patterns(spark, folder):
    """Code sets plus a free-text name pattern for every treatment."""
    t = ParquetFolder(spark, folder)
    return matching.drug_name_patterns(t.table("treatments"), t.table("drug_codes"))


def grace_periods(spark, folder):
    """Grace period of every treatment from its supply days and class."""
    return matching.grace_periods(ParquetFolder(spark, folder).table("treatments"))


def match_rules(spark, folder):
    """Lookup of table, drug, code or pattern, grace period and categories."""
    return _run(spark, folder).rules()


# Sources and matching --------------------------------------------------------

def interval_records(spark, folder):
    """Pharmacy fills in the common (patient, value, start, end) layout."""
    run = _run(spark, folder)
    spec = _spec(run, "rx_fills")
    return _interval(run.source_table(spec), spec.id_col, spec.col_name, spec.start_col,
                     spec.end_col)


def point_records(spark, folder):
    """Administered-drug claims in the common layout, end equal to start."""
    run = _run(spark, folder)
    spec = _spec(run, "proc_claims")
    return _point(run.source_table(spec), spec.id_col, spec.col_name, spec.start_col)


def match_by_code(spark, folder):
    """Fills and claims matched to drugs by literal or pattern code."""
    run = _run(spark, folder)
    rules = run.rules()
    parts = [matching.match_source(run.records(s), rules, s, run.aliases, run.similar)
             for s in run.sources if not s.free_text]
    return reduce(DataFrame.unionByName, parts).distinct()


def match_by_description(spark, folder):
    """Medication orders whose text names a drug, ignoring case."""
    run = _run(spark, folder)
    rules = run.rules()
    parts = [matching.match_source(run.records(s), rules, s, run.aliases, run.similar)
             for s in run.sources if s.free_text]
    return reduce(DataFrame.unionByName, parts).distinct()


def extract_exposures(spark, folder):
    """The exposures stage, saved with the report of records ending before they start."""
    return _stages(_run(spark, folder), "exposures")["exposures"]


def _site_run(spark: SparkSession, folder: str) -> Run:
    """A run over the claims of a site network, whose patient ids are text.

    One claims table holds several code columns and free text, and brand names
    are given as free-text codes.
    """
    t = ParquetFolder(spark, folder)
    codes = t.table("drug_codes").unionByName(t.table("drug_aliases").select("drug", "vocabulary", "code"),
                                              allowMissingColumns=True)
    treatments, codes, catalog = map(local_copy, (t.table("treatments"), codes, t.table("site_catalog")))
    sources = read_sources(catalog)
    members = replace(read_cohort_config(t.table("cohort_settings")), table="site_members", schema=None,
                      patient_id=sources[0].id_col, treatment_index="treatment_index",
                      setting_index="setting_index")
    return Run(t, treatments, codes, catalog, sources, members, aliases=True)


def extract_site_exposures(spark, folder):
    """Exposures of a site network, found by code, drug name and brand name, saved."""
    return _stages(_site_run(spark, folder), "exposures")["exposures"]


def run_site_lines(spark, folder):
    """Setting-labelled lines of a site network, saving every stage."""
    return _setting(_site_run(spark, folder))


# Cohort ----------------------------------------------------------------------

def select_cohort(spark, folder):
    """Every cohort row with its treatment index."""
    run = _run(spark, folder)
    return cohort_ops.select_cohort(run.patients(), run.cohort)


def select_setting_index(spark, folder):
    """Every cohort row with its setting anchor date."""
    run = _run(spark, folder)
    return cohort_ops.select_setting_index(run.patients(), run.cohort)


def validate_cohort(spark, folder):
    """Cohort patients whose rows disagree on index dates."""
    return cohort_ops.validate_cohort(_run(spark, folder).cohort_rows())


def restrict_to_cohort(spark, folder):
    """Exposures of valid cohort patients on or after their treatment index."""
    return _in_cohort(_run(spark, folder))


# Episodes --------------------------------------------------------------------

def exposure_neighbors(spark, folder):
    """Neighbouring starts (start order) and ends (end order) of each drug interval."""
    return episodes.exposure_neighbors(_cohort_intervals(_run(spark, folder)), distinct=True)


def episode_boundaries(spark, folder):
    """Episode start and end flags of each drug interval."""
    return episodes.episode_boundaries(episodes.exposure_neighbors(
        _cohort_intervals(_run(spark, folder)), distinct=True))


def number_episodes(spark, folder):
    """Episode number of each drug interval."""
    return episodes.number_episodes(episodes.episode_boundaries(
        episodes.exposure_neighbors(_cohort_intervals(_run(spark, folder)), distinct=True)))


def episode_spans(spark, folder):
    """Earliest start and latest end of each numbered episode."""
    return _spans(_run(spark, folder))


def overlapping_episodes(spark, folder):
    """Episode spans with the spans of the same drug they overlap or touch."""
    return episodes.overlapping_episodes(_store(spark).save(_spans(_run(spark, folder)), "episode_spans", folder))


def drop_overlapped_episodes(spark, folder):
    """Episode spans left after deleting those overlapping an earlier span."""
    return episodes.drop_overlapped_episodes(_spans(_run(spark, folder)))


def dedupe_episodes(spark, folder):
    """Distinct kept spans renumbered 1..n per drug."""
    return episodes.dedupe_episodes(episodes.drop_overlapped_episodes(
        _spans(_run(spark, folder))))


def build_episodes(spark, folder):
    """The episodes stage, saved after validating settings and cohort."""
    return _episodes(_run(spark, folder))


def build_episodes_running_max(spark, folder):
    """Episodes as a true interval merge of each drug's intervals."""
    return episodes.build_episodes_running_max(_cohort_intervals(_run(spark, folder)), distinct=True)


# Regimens --------------------------------------------------------------------

def change_points(spark, folder):
    """Distinct episode start and end dates per patient."""
    return regimens.change_points(_episodes(_run(spark, folder)))


def timeline_segments(spark, folder):
    """Consecutive change points paired into segments."""
    return regimens.timeline_segments(regimens.change_points(_episodes(_run(spark, folder))))


def active_drugs(spark, folder):
    """Drugs active in each segment with their position."""
    eps = _episodes(_run(spark, folder))
    return regimens.active_drugs(regimens.timeline_segments(regimens.change_points(eps)), eps)


def combine_regimens(spark, folder):
    """One regimen row per treated segment, of any length."""
    eps = _episodes(_run(spark, folder))
    segs = regimens.timeline_segments(regimens.change_points(eps))
    return regimens.combine_regimens(regimens.active_drugs(segs, eps))


def filter_short_regimens(spark, folder):
    """Regimens of at least eight days."""
    return regimens.filter_short_regimens(combine_regimens(spark, folder))


def build_regimens(spark, folder):
    """The regimens stage, saved."""
    return _regimens(_run(spark, folder))


# Lines -----------------------------------------------------------------------

def assign_base_regimen(spark, folder):
    """Each regimen with its base regimen."""
    based = lines.assign_base_regimen(_regimens(_run(spark, folder)))
    return based.drop("category", "sub_category", "line_of_therapy")


def number_lines(spark, folder):
    """Line number and length of each regimen."""
    return lines.number_lines(lines.assign_base_regimen(_regimens(_run(spark, folder))))


def summarize_lines(spark, folder):
    """One row per line from the numbered regimens."""
    return lines.summarize_lines(lines.assign_base_regimen(_regimens(_run(spark, folder))))


def build_lines(spark, folder):
    """The lines stage, saved."""
    return _lines(_run(spark, folder))


def build_lines_set_containment(spark, folder):
    """Lines where containment means every drug is one of the base's drugs."""
    return _lines(_run(spark, folder), "set")


# Setting ---------------------------------------------------------------------

def sequence_lines(spark, folder):
    """Derived lines with setting anchor and position in history."""
    run = _run(spark, folder)
    st = _stages(run, "lines")
    seq = setting_ops.sequence_lines(st["lines"], st["cohort"])
    return seq.select("patient_id", "line_of_therapy", "line_name", "line_start", "line_end",
                      "setting_index", "seq_n")


def classify_setting(spark, folder):
    """The setting stage, saved."""
    return _setting(_run(spark, folder))


def classify_setting_by_setting_anchor(spark, folder):
    """Setting labels with the neo-adjuvant test against the setting anchor."""
    run = _run(spark, folder)
    st = _stages(run, "lines")
    return setting_ops.classify_setting(st["lines"], st["cohort"],
                                        run.cohort.before_days, run.cohort.after_days,
                                        anchor="setting_index")


def default_setting(spark, folder):
    """The setting stage when no anchor is configured."""
    return setting_ops.default_setting(_lines(_run(spark, folder)))


def flag_neoadjuvant(spark, folder):
    """Neo-adjuvant flag of supplied chart lines."""
    run, chart = _run(spark, folder), _chart(spark, folder)
    flag = setting_ops.neoadjuvant(F.col("line_of_therapy"), F.col("line_start"),
                                   F.col("treatment_index"), run.cohort.before_days)
    return chart.select("line_id", "patient_id", flag.alias("neoadjuvant"))


def flag_adjuvant(spark, folder):
    """Adjuvant flag of supplied chart lines."""
    run, chart = _run(spark, folder), _chart(spark, folder)
    flag = setting_ops.adjuvant(F.col("seq_n"), F.col("line_start"), F.col("setting_index"),
                                run.cohort.after_days)
    return chart.select("line_id", "patient_id", flag.alias("adjuvant"))


def classify_supplied_lines(spark, folder):
    """Setting of supplied chart lines from their own index dates."""
    run = _run(spark, folder)
    return setting_ops.classify_supplied_lines(_chart(spark, folder), run.cohort.before_days,
                                               run.cohort.after_days)


# Corrections -----------------------------------------------------------------

def match_regimen(spark, folder):
    """For every merge rule and chart line, whether the line holds either regimen."""
    chart = _chart(spark, folder)
    parts = [chart.select("line_id", F.lit(r.fix_id).cast("int").alias("fix_id"), "patient_id",
                          corrections.match_regimen(chart, r).alias("matched"))
             for r in _fix_rules(spark, folder)]
    return reduce(DataFrame.unionByName, parts)


def switch_intervals(spark, folder):
    """Switch interval of chart lines following a matching line (rule 1)."""
    out = corrections.switch_intervals(_chart(spark, folder), _rule(spark, folder, 1))
    return out.select("line_id", "patient_id", "follows_match", "switch_days")


_MERGED = ["line_id", "patient_id", "line_name", "line_of_therapy", "seq_n", "line_start",
           "line_end"]


def merge_lines(spark, folder):
    """Chart lines after merging with rule 4, which has no duration."""
    return corrections.merge_lines(_chart(spark, folder), _rule(spark, folder, 4)).select(*_MERGED)


def merge_lines_within(spark, folder):
    """Chart lines after merging with rule 1 within its duration (gap after the line)."""
    rule = _rule(spark, folder, 1)
    return corrections.merge_lines(_chart(spark, folder), rule, rule.duration).select(*_MERGED)


def merge_lines_within_previous_gap(spark, folder):
    """Chart lines after merging with rule 1 within its duration (gap before the line)."""
    rule = _rule(spark, folder, 1)
    return corrections.merge_lines(_chart(spark, folder), rule, rule.duration,
                                   gap_to="previous").select(*_MERGED)


def compact_line_numbers(spark, folder):
    """Chart line numbers with gaps closed step by step."""
    return corrections.compact_line_numbers(_chart(spark, folder)).select(
        "line_id", "patient_id", "line_of_therapy")


def compact_line_numbers_dense(spark, folder):
    """Chart line numbers with gaps closed, tied lines kept tied."""
    return corrections.compact_line_numbers(_chart(spark, folder), "dense").select(
        "line_id", "patient_id", "line_of_therapy")


def resequence_lines(spark, folder):
    """Chart lines with seq_n as the position within their line."""
    return corrections.resequence_lines(_chart(spark, folder)).select(
        "line_id", "patient_id", "line_of_therapy", "seq_n")


_CORRECTED_CHART = ["line_id", "patient_id", "line_name", "category", "sub_category",
                    "line_of_therapy", "seq_n", "line_start", "line_end", "setting_index",
                    "line_setting"]


def apply_fixes(spark, folder):
    """Chart lines after all merge rules, saved as a new table."""
    rules = _fix_rules(spark, folder)
    fixed = corrections.apply_fixes(_chart(spark, folder), rules).select(*_CORRECTED_CHART)
    return _store(spark).save(fixed, "chart_lines_corrected", folder)


def correct_derived_lines(spark, folder):
    """Setting-labelled derived lines after all merge rules, saved as a new table."""
    from .columns import CORRECTED_COLUMNS
    run = _run(spark, folder)
    rules = _fix_rules(spark, folder)
    fixed = corrections.apply_fixes(_setting(run), rules, tiebreak="line_start")
    return _store(spark).save(fixed.select(*CORRECTED_COLUMNS), "setting_corrected", folder)


# Whole runs ------------------------------------------------------------------

def run_lines_end_to_end(spark, folder):
    """The whole run, saving every stage; returns the setting stage."""
    return run_pipeline(_run(spark, folder), _store(spark))["setting"]


# Quality and ingest ----------------------------------------------------------

def validate_settings(spark, folder):
    """Every problem in the settings tables."""
    t = ParquetFolder(spark, folder)
    return quality.validate_settings(t.table("treatments"), t.table("drug_codes"),
                                     t.table("source_catalog"), t.table("fix_rules"),
                                     t.table("cohort_settings"))


def record_quality_report(spark, folder):
    """Counts of quality problems per record table and in the cohort."""
    run = _run(spark, folder)
    rows = run.cohort_rows()
    records = {s.table_name: run.source_table(s) for s in run.sources}
    specs = {s.table_name: s for s in run.sources}
    return quality.record_quality_report(records, specs, run.patients(), rows,
                                         cohort_ops.validate_cohort(rows))


def unmatched_codes(spark, folder):
    """Claim codes that match no drug rule, with near misses flagged."""
    run = _run(spark, folder)
    records = {s.table_name: run.records(s) for s in run.sources if not s.free_text}
    return quality.unmatched_codes(records, run.rules())


def _save_ingest(spark, folder, table, clean, bad):
    """Save the clean and the quarantined rows of a table as one run; return the clean ones."""
    store, run_id = _store(spark), new_run_id()
    stages = {f"{table}_quarantine": bad, f"{table}_clean": clean}
    for stage, rows in stages.items():
        saved = store.write(rows, stage, run_id)
    store.finish(run_id, stages, folder)
    return saved


def ingest_rx_fills(spark, folder):
    """Clean pharmacy fills table; invalid fills quarantined."""
    raw = spark.read.schema(ingest.RX_FILLS_SCHEMA).parquet(f"{folder}/rx_fills.parquet")
    clean, bad = ingest.clean_rx_fills(raw)
    return _save_ingest(spark, folder, "rx_fills", clean, bad)


def ingest_proc_claims(spark, folder):
    """Clean administered-drug claims table; rows without a service date quarantined."""
    raw = spark.read.schema(ingest.PROC_CLAIMS_SCHEMA).parquet(f"{folder}/proc_claims.parquet")
    clean, bad = ingest.clean_proc_claims(raw)
    return _save_ingest(spark, folder, "proc_claims", clean, bad)


def ingest_patients(spark, folder):
    """Cohort table with one row per patient; disagreeing patients quarantined."""
    raw = spark.read.schema(ingest.PATIENTS_SCHEMA).parquet(f"{folder}/patients.parquet")
    clean, bad = ingest.clean_patients(raw)
    return _save_ingest(spark, folder, "patients", clean, bad)


# Reports ---------------------------------------------------------------------

def regimen_frequency(spark, folder):
    """Patients and lines per line number and regimen."""
    return reports.regimen_frequency(_lines(_run(spark, folder)))


def line_duration_stats(spark, folder):
    """Days on therapy per line number."""
    return reports.line_duration_stats(_lines(_run(spark, folder)))


def line_transitions(spark, folder):
    """Patients moving from one line's regimen to the next."""
    return reports.line_transitions(_lines(_run(spark, folder)))


def time_to_next_treatment(spark, folder):
    """Time to the next line and treatment-free days of each line."""
    return reports.time_to_next_treatment(_lines(_run(spark, folder)))


def drug_exposure_summary(spark, folder):
    """Patients, episodes and episode days per drug."""
    return reports.drug_exposure_summary(_episodes(_run(spark, folder)))


def setting_distribution(spark, folder):
    """Lines per setting and line number."""
    run = _run(spark, folder)
    return reports.setting_distribution(_setting(run))


def patient_line_history(spark, folder):
    """Each treated patient's ordered lines."""
    return reports.patient_line_history(_lines(_run(spark, folder)))


def first_line_by_year(spark, folder):
    """First-line regimens per start year."""
    return reports.first_line_by_year(_lines(_run(spark, folder)))


def combination_share(spark, folder):
    """Combination lines per line number."""
    return reports.combination_share(_lines(_run(spark, folder)))


def approx_patients_per_regimen(spark, folder):
    """Estimated distinct patients per line number and regimen."""
    return reports.approx_patients_per_regimen(_lines(_run(spark, folder)))


def approx_days_quantiles(spark, folder):
    """Estimated quartiles of days on therapy per line number."""
    return reports.approx_days_quantiles(_lines(_run(spark, folder)))


def line_persistence(spark, folder):
    """First lines per regimen lasting at least 90, 180 and 365 days."""
    return reports.line_persistence(_lines(_run(spark, folder)))


def chart_concordance(spark, folder):
    """Charted against derived first line per patient."""
    return reports.chart_concordance(_chart(spark, folder), _lines(_run(spark, folder)))


def treatment_free_intervals(spark, folder):
    """Gaps between consecutive regimens, inside lines and between them."""
    return audit.treatment_free_intervals(number_lines(spark, folder))


def line_episode_detail(spark, folder):
    """Drug episodes inside each derived line, with days on each drug."""
    st = _stages(_run(spark, folder), "lines")
    return audit.line_episodes(st["lines"], st["episodes"])


def setting_by_anchor_window(spark, folder):
    """Lines per setting under shorter and longer setting windows."""
    run = _run(spark, folder)
    st = _stages(run, "lines")
    return audit.setting_by_window(st["lines"], st["cohort"], run.cohort.before_days, run.cohort.after_days)


def next_treatment_curve(spark, folder):
    """Share of lines not yet followed by another, per line number and day."""
    run = _run(spark, folder)
    contacts = reduce(DataFrame.unionByName,
                      [run.records(s).select("patient_id", "startdate") for s in run.sources])
    return audit.next_treatment_curve(_lines(run), contacts)


def grace_period_sensitivity(spark, folder, percents=(50, 100, 150, 200)):
    """Episodes and lines when all grace periods are scaled to each of ``percents``."""
    run = _run(spark, folder)
    courses = _store(spark).save(episodes.shortest_courses(_cohort_intervals(run), percents), "shortest_courses", folder)
    parts = []
    for percent in percents:
        store = StageStore(spark, default_stage_root(spark), f"lot_grace{percent}")
        found = store.save(episodes.dedupe_episodes(episodes.drop_overlapped_episodes(
            episodes.join_courses(courses, percent))), "episodes", folder)
        st = run_pipeline(run, store, start_at="episodes", saved=found, stop_after="lines")
        rows = (found.select("episode_num")
                .unionByName(st["lines"].select("patient_id", "days_on_therapy"), allowMissingColumns=True))
        parts.append(rows.agg(F.count("episode_num").alias("n_episodes"),
                              F.count("patient_id").alias("n_lines"),
                              F.count_distinct("patient_id").alias("n_patients"),
                              F.avg("days_on_therapy").alias("mean_days"))
                     .select(F.lit(percent).alias("grace_percent"), "*"))
    return reduce(DataFrame.unionByName, parts)


def chart_line_concordance(spark, folder):
    """Every charted line against the derived line it overlaps most."""
    return audit.chart_line_concordance(_chart(spark, folder), _lines(_run(spark, folder)))


def source_overlap(spark, folder):
    """Patient-days per drug found by code, by free text or both."""
    run = _run(spark, folder)
    rules = run.rules()
    code = [matching.match_source(run.records(s), rules, s, run.aliases, run.similar)
            for s in run.sources if not s.free_text]
    text = [matching.match_source(run.records(s), rules, s, run.aliases, run.similar) for s in run.sources if s.free_text]
    return reports.source_overlap(reduce(DataFrame.unionByName, code),
                                  reduce(DataFrame.unionByName, text))


def gap_distribution(spark, folder):
    """Gaps between consecutive records of each drug, bucketed."""
    return reports.gap_distribution(_cohort_intervals(_run(spark, folder)), distinct=True)


def cohort_attrition(spark, folder):
    """Rows and patients at each stage of a saved run."""
    run = _run(spark, folder)
    stages = _stages(run, "setting", keep_spans=True)
    records = [run.records(s, distinct=not s.free_text) for s in run.sources]
    counted = [
        ("records", reduce(DataFrame.unionByName, records)),
        ("exposures", stages["exposures"]),
        ("on_or_after_index", cohort_ops.restrict_to_cohort(stages["exposures"],
                                                            stages["cohort"])),
        ("episode_spans", stages["episode_spans"]),
        ("episodes", stages["episodes"]),
        ("regimens", stages["regimens"]),
        ("lines", stages["lines"]),
        ("adjuvant", stages["setting"].where(F.col("line_setting") == "ADJUVANT")),
        ("advanced", stages["setting"].where(F.col("line_setting") == "ADVANCED")),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count_distinct("patient_id").alias("n_patients"))
             .select(F.lit(i + 1).cast("int").alias("stage_order"), F.lit(name).alias("stage"),
                     "n_rows", "n_patients")
             for i, (name, df) in enumerate(counted)]
    return reduce(DataFrame.unionByName, parts)
