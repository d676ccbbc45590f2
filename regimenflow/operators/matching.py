"""Drug rules and matching of source records to drugs.

A drug is found in a record by code (whole-value, case-sensitive; the code
may be a pattern) or, in free-text sources, by its name appearing anywhere
in the text regardless of case. Each match becomes an exposure row carrying
the drug's grace period and categories.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..columns import EXPOSURE_COLUMNS, PATIENT
from ..functions.patterns import code_regex, fixed_beginning, is_code_pattern, is_similar_pattern, similar_regex
from ..settings import NOT_SUPPLIED, SourceSpec, collect_bounded

# Grace period as a multiple of days supply, per treatment class
# (class names are matched exactly and case-sensitively).
GRACE_MULTIPLIERS = {"IO": 4, "Non-IO": 2, "PARP": 3, "Targeted": 4}

# Vocabulary that marks free-text sources.
FREE_TEXT = "DESCRIPTION"

# Text written for a missing category or sub-category.
MISSING_CATEGORY = "NA"

# Attributes a match adds to a record.
_RULE_TYPE = T.StructType([
    T.StructField("upd_name", T.StringType()),
    T.StructField("grace_period", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
])

# Up to this many patterns or names are compiled into the plan and tested on every
# record. Those of a longer list are found by a fragment of theirs: the fixed beginning of
# a code, or the first letters of a name. Only distinct values with that fragment are tested.
COMPILED_RULES = 1_000
CODE_FRAGMENT = 8
NAME_FRAGMENT = 5


def drug_code_sets(codes: DataFrame) -> DataFrame:
    """Distinct (upper-cased drug, vocabulary, code) rows."""
    return codes.select(F.upper("drug").alias("drug"), "vocabulary", "code").distinct()


def drug_name_patterns(treatments: DataFrame, codes: DataFrame) -> DataFrame:
    """Code sets plus a ``%NAME%`` free-text pattern for every treatment."""
    name = F.upper("upd_name")
    patterns = treatments.select(
        name.alias("drug"), F.lit(FREE_TEXT).alias("vocabulary"),
        F.concat(F.lit("%"), name, F.lit("%")).alias("code"))
    return drug_code_sets(codes).unionByName(patterns).distinct()


def grace_period(klass, days_sup):
    """Grace days for a class and supply; any other class fails the job."""
    expr = None
    for name, mult in GRACE_MULTIPLIERS.items():
        cond = F.col(klass) == F.lit(name)
        value = (F.col(days_sup) * F.lit(mult)).cast("int")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    expr = expr.otherwise(F.raise_error(F.concat(
        F.lit("unknown treatment class: "), F.coalesce(F.col(klass), F.lit("NULL")))))
    return F.when(F.col(days_sup).isNull(), F.raise_error(F.concat(
        F.lit("missing days supply for treatment class "),
        F.coalesce(F.col(klass), F.lit("NULL"))))).otherwise(expr)


def grace_periods(treatments: DataFrame) -> DataFrame:
    """Each treatment with its grace period in days."""
    found = treatments.select(
        "upd_name", "class", "days_sup",
        grace_period("class", "days_sup").alias("grace_period"))
    # The filter keeps every row; it makes jobs that don't read the column check it too.
    return found.where(F.col("grace_period").isNotNull())


def treatment_attributes(treatments: DataFrame) -> DataFrame:
    """Treatments with grace period and 'NA' for missing categories."""
    return treatments.select(
        "upd_name",
        grace_period("class", "days_sup").alias("grace_period"),
        F.coalesce("category", F.lit(MISSING_CATEGORY)).alias("category"),
        F.coalesce("sub_category", F.lit(MISSING_CATEGORY)).alias("sub_category"))


def match_rules(treatments: DataFrame, codes: DataFrame,
                catalog: DataFrame) -> DataFrame:
    """Lookup of (table, drug, code) with grace period and categories."""
    patterns = drug_name_patterns(treatments, codes)
    attrs = treatment_attributes(treatments)
    sources = catalog.select(
        "table_name", "vocabulary", "col_name",
        (F.col("end_col") == F.lit(NOT_SUPPLIED)).alias("point")).distinct()
    rules = (patterns.join(attrs, patterns["drug"] == F.upper(attrs["upd_name"]))
             .join(sources, "vocabulary"))
    return rules.select(
        "table_name", "upd_name", "code", "vocabulary", "col_name", "point",
        "grace_period", "category", "sub_category").distinct()


def _exposure_rows(matched: DataFrame) -> DataFrame:
    return matched.select(
        PATIENT, "upd_name", F.col("value").alias("matched_value"), "startdate",
        "enddate", "grace_period", "category", "sub_category")


def _rule_struct(values: dict | None = None):
    """The drug attributes a match adds, as a struct (from columns or literal values)."""
    fields = []
    for c in ("upd_name", "grace_period", "category", "sub_category"):
        t = "int" if c == "grace_period" else "string"
        v = F.col(c) if values is None else F.lit(values[c])
        fields.append(v.cast(t).alias(c))
    return F.struct(*fields)


def _rule_key(r) -> tuple:
    return tuple("" if v is None else str(v) for v in r)


def _rules_of_values(records: DataFrame, listed: list[tuple], fragments: F.Column, fits: F.Column) -> DataFrame:
    """Each distinct ``value`` that a listed (fragment, needle, pattern, rule) fits, with its rules ``_fitted``.

    ``fragments`` are those of a value. The list is broadcast: it is bounded like all settings.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("fragment", "needle", "pattern")]
                          + [T.StructField("rule", _RULE_TYPE)])
    table = F.broadcast(records.sparkSession.createDataFrame(listed, schema))
    return (records.select("value").distinct().withColumn("fragment", F.explode(F.array_distinct(fragments)))
            .join(table, "fragment").where(fits)
            .groupBy("value").agg(F.collect_set("rule").alias("_fitted")))


def _name_fragment(name: str) -> str:
    """The first letters of a name, or of the longest fixed part of a free-text pattern."""
    return max(re.split("[%_]", name), key=len)[:NAME_FRAGMENT]


def _name_fragments(text: F.Column, lengths: set[int]) -> F.Column:
    """All runs of these lengths in ``text``."""
    return F.concat(*(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) if n else F.array(F.lit(""))
                      for n in sorted(lengths)))


def match_by_code(records: DataFrame, rules: DataFrame, similar: bool = False) -> DataFrame:
    """Records whose value equals a drug code, as exposure rows.

    The records are read once. The rules are a bounded settings table,
    collected once (a local table is read without a Spark job). Literal
    codes, grouped to one row per code, meet the records in a left hash
    join whose build side is broadcast: its size is bounded by the settings
    row limit. Pattern codes are compiled once into the projection as
    anchored regexes. A record collects the rules of its literal code and of
    every pattern it matches, and is exploded into one row per rule, so one
    record may match several drugs and unmatched records vanish. The result
    is not de-duplicated. With ``similar``, codes are full ``SIMILAR TO``
    patterns; invalid ones match nothing (see :func:`invalid_codes`).
    """
    spark = records.sparkSession
    code = F.col("code")
    rows = collect_bounded(
        rules.select("code", is_code_pattern(code).alias("_is_pattern"),
                     F.when(is_code_pattern(code), code_regex(code)).alias("_regex"),
                     *_RULE_TYPE.fieldNames()),
        "code rules")
    literal: dict[str, set] = {}
    patterns: set = set()
    for r in rows:
        rule = tuple(r[c] for c in _RULE_TYPE.fieldNames())
        is_pattern, regex = r["_is_pattern"], r["_regex"]
        if similar:
            is_pattern, regex = is_similar_pattern(r["code"]), similar_regex(r["code"])
        if is_pattern:
            if regex:
                patterns.add((regex, rule, fixed_beginning(r["code"], similar)[:CODE_FRAGMENT]))
        else:
            literal.setdefault(r["code"], set()).add(rule)
    literal_schema = T.StructType([T.StructField("_code", T.StringType()),
                                   T.StructField("_literal_rules", T.ArrayType(_RULE_TYPE))])
    literal_table = spark.createDataFrame(
        [(c, sorted(rs, key=_rule_key)) for c, rs in sorted(literal.items())], literal_schema)
    joined = records.join(F.broadcast(literal_table), records["value"] == F.col("_code"), "left")
    hits = F.coalesce(F.col("_literal_rules"), F.array().cast(T.ArrayType(_RULE_TYPE)))
    if len(patterns) > COMPILED_RULES:
        fitted = _rules_of_values(
            records, [(fixed, None, regex, rule) for regex, rule, fixed in patterns],
            F.array(*(F.left("value", F.lit(n)) for n in sorted({len(fixed) for _, _, fixed in patterns}))),
            F.rlike("value", "pattern"))
        joined = joined.join(fitted.withColumnRenamed("value", "_value"), F.col("value") == F.col("_value"), "left")
        hits = F.concat(hits, F.coalesce("_fitted", F.array().cast(T.ArrayType(_RULE_TYPE))))
    elif patterns:
        names = _RULE_TYPE.fieldNames()
        by_pattern = F.array_compact(F.array(*[
            F.when(F.col("value").startswith(fixed) & F.col("value").rlike(regex), _rule_struct(dict(zip(names, rule))))
            for regex, rule, fixed in sorted(patterns, key=lambda p: (p[0], _rule_key(p[1])))]))
        hits = F.concat(hits, by_pattern)
    matched = (joined.select(*records.columns, F.explode(hits).alias("rule"))
               .select(*records.columns, "rule.*"))
    return _exposure_rows(matched)


def invalid_codes(rules: DataFrame) -> DataFrame:
    """Codes of ``rules`` that are no valid ``SIMILAR TO`` pattern, with drug and vocabulary."""
    listed = rules.where(F.col("vocabulary") != FREE_TEXT).select("upd_name", "vocabulary", "code").distinct()
    bad = [tuple(r) for r in collect_bounded(listed, "code rules") if similar_regex(r["code"]) is None]
    return rules.sparkSession.createDataFrame(bad, listed.schema)


def match_by_description(records: DataFrame, rules: DataFrame,
                         aliases: bool = True) -> DataFrame:
    """Free-text records that contain a drug name, ignoring case.

    Other characters must be equal, so a no-break space does not match a
    space. A text naming two drugs matches both. The drug names are a
    bounded settings list: each becomes one ``contains`` test in the
    projection (no join), and a record collects the drugs it names. The
    lower-cased needles are computed by Spark, so case folding is the same
    as for the text. With ``aliases``, a text also matches a drug when it fits
    one of the drug's free-text codes as a whole (``_`` one character, ``%`` any
    run), ignoring case. The result is not de-duplicated.
    """
    names = _RULE_TYPE.fieldNames()
    rows = collect_bounded(
        rules.select(F.lower(F.upper("upd_name")).alias("needle"),
                     F.lower(F.upper("code")).alias("alias"), *names), "drug names")
    needles = sorted({(r["needle"], tuple(r[c] for c in names)) for r in rows},
                     key=lambda p: (p[0], _rule_key(p[1])))
    patterns = sorted({(r["alias"], tuple(r[c] for c in names)) for r in rows
                       if aliases and r["alias"] != f"%{r['needle']}%"},
                      key=lambda p: (p[0], _rule_key(p[1])))
    if not needles:
        return _exposure_rows(records.where(F.lit(False)).select(
            *records.columns, *[F.lit(None).cast(f.dataType).alias(f.name)
                                for f in _RULE_TYPE.fields]))
    text = F.lower(F.col("value"))
    if len(needles) + len(patterns) > COMPILED_RULES:
        listed = [(needle[:NAME_FRAGMENT], needle, None, rule) for needle, rule in needles]
        listed += [(_name_fragment(alias), None, alias.replace("\\", "\\\\"), rule) for alias, rule in patterns]
        fitted = _rules_of_values(records, listed, _name_fragments(text, {len(r[0]) for r in listed}),
                                  F.contains(text, "needle") | F.like(text, "pattern"))
        return _exposure_rows(records.join(fitted, "value")
                              .select(*records.columns, F.explode("_fitted").alias("rule"))
                              .select(*records.columns, "rule.*"))
    columns, records, text = records.columns, records.withColumn("_text", text), F.col("_text")  # lower-cased once
    tests = [(text.contains(F.lit(needle)), rule) for needle, rule in needles]
    tests += [(text.like(alias.replace("\\", "\\\\")), rule) for alias, rule in patterns]
    by_rule: dict = {}
    for test, rule in tests:
        by_rule[rule] = by_rule[rule] | test if rule in by_rule else test
    hits = F.array_compact(F.array(*[
        F.when(test, _rule_struct(dict(zip(names, rule)))) for rule, test in by_rule.items()]))
    matched = records.select(*columns, F.explode(hits).alias("rule")).select(*columns, "rule.*")
    return _exposure_rows(matched)


def match_source(records: DataFrame, rules: DataFrame, spec: SourceSpec,
                 aliases: bool = True, similar: bool = False) -> DataFrame:
    """Matches of one source's records against the rules for its table and column."""
    own = rules.where((F.col("table_name") == F.lit(spec.table_name))
                      & (F.col("vocabulary") == F.lit(spec.vocabulary))
                      & (F.col("col_name") == F.lit(spec.col_name)))
    if spec.free_text:
        return match_by_description(records, own, aliases)
    return match_by_code(records, own, similar)


def end_before_start(df: DataFrame) -> F.Column:
    return F.coalesce(F.col("enddate") < F.col("startdate"), F.lit(False))


def exposures_from_matches(matches: DataFrame, distinct: bool = True) -> DataFrame:
    """Distinct exposures, excluding records that end before they start.

    Without ``distinct``, repeats stay, for steps that drop them themselves.
    """
    exposures = matches.where(~end_before_start(matches)).select(*EXPOSURE_COLUMNS)
    return exposures.distinct() if distinct else exposures


def rejected_from_matches(matches: DataFrame) -> DataFrame:
    """Distinct matched records that end before they start (reported, not used)."""
    return matches.where(end_before_start(matches)).select(*EXPOSURE_COLUMNS).distinct()
