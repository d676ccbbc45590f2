"""Analyst merge rules applied to line tables.

A rule names a column (line name, category or sub-category) and two
regimens. Where a line holding either regimen directly follows another
such line, the later line is relabelled into the earlier line's number
(optionally only when the switch interval is short enough). Rows are
relabelled only: names and dates never change and no row is removed. After
each rule the line numbers are compacted and positions within lines are
renumbered.

Every step is a window over one patient's lines, so the whole rule chain
runs on a single partitioning by patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..columns import PATIENT
from ..functions.lists import list_items, split_rule_items
from ..functions.patterns import has_item_wildcards, item_regex
from ..settings import FIX_COLUMNS, FixRule

_UP_TO_HERE = (Window.unboundedPreceding, Window.currentRow)


def _without_one(items: Column, item: Column) -> Column:
    """``items`` without its first entry equal to ``item``."""
    place = F.array_position(items, item).cast("int")
    return F.when(place > 0, F.concat(F.slice(items, 1, place - 1),
                                      F.slice(items, place + 1, F.size(items)))).otherwise(items)


def _pairs_up(items: Column, wild: list[str]) -> Column:
    """Whether every item can be paired with a wildcard item of its own.

    Item by item, this keeps the sets of wildcard items (as bits of a number)
    that the items so far can have used. Equal wildcard items are used in order.
    """
    def grown(sets: Column, i: int) -> Column:
        bit, before = 1 << i, sum(1 << j for j in range(i) if wild[j] == wild[i])
        free = F.filter(sets, lambda s: s.bitwiseAND(F.lit(bit | before)) == F.lit(before))
        return F.transform(free, lambda s: s.bitwiseOR(F.lit(bit)).cast("long"))

    def use(sets: Column, item: Column) -> Column:
        none = F.array().cast("array<long>")
        return F.array_distinct(F.flatten(F.array(*(
            F.when(item.rlike(item_regex(pattern)), grown(sets, i)).otherwise(none) for i, pattern in enumerate(wild)))))

    return F.size(F.aggregate(items, F.array(F.lit(0).cast("long")), use)) > 0


def regimen_matches(value: Column, regimen: str) -> Column:
    """True when the comma list ``value`` holds the rule's items as a multiset.

    Items are trimmed and compared whole and case-sensitively; in rule
    items ``_`` matches one character and ``%`` any run. Null never matches.
    """
    items = split_rule_items(regimen)
    mine = list_items(value)
    if has_item_wildcards(items):
        wild = [i for i in items if has_item_wildcards([i])]
        literal = F.array(*[F.lit(i) for i in items if i not in wild]).cast("array<string>")
        rest = F.aggregate(literal, mine, _without_one)
        test = ((F.size(mine) == len(items)) & (F.size(rest) == len(wild))
                & _pairs_up(rest, wild))
    else:
        test = F.array_sort(mine) == F.array_sort(F.array(*[F.lit(i) for i in items]))
    return F.coalesce(test, F.lit(False))


def match_regimen(lines: DataFrame, rule: FixRule) -> Column:
    """Whether each line's rule column holds either of the rule's regimens."""
    if rule.column not in FIX_COLUMNS:
        raise ValueError(f"rule {rule.fix_id} names unknown column {rule.column}")
    value = F.col(rule.column)
    return regimen_matches(value, rule.first) | regimen_matches(value, rule.second)


def _line_order(tiebreak: str):
    return Window.partitionBy(PATIENT).orderBy("line_of_therapy", "seq_n", tiebreak)


def switch_intervals(lines: DataFrame, rule: FixRule, tiebreak: str = "line_id") -> DataFrame:
    """Lines with ``follows_match`` and the days from their end to the next start."""
    w = _line_order(tiebreak)
    flagged = lines.withColumn("_m", match_regimen(lines, rule))
    follows = F.col("_m") & F.coalesce(F.lag("_m").over(w), F.lit(False))
    gap = F.datediff(F.lead("line_start").over(w), F.col("line_end"))
    return (flagged.withColumn("follows_match", follows)
            .withColumn("switch_days", F.when(F.col("follows_match"), gap))
            .drop("_m"))


def merge_lines(lines: DataFrame, rule: FixRule, max_days: int | None = None,
                gap_to: str = "next", tiebreak: str = "line_id") -> DataFrame:
    """Relabel a matching line that follows a matching line into the previous line.

    It takes the previous line's original number and original ``seq_n`` + 1,
    so merges do not chain. With ``max_days`` the merge also needs the
    switch interval, the gap after the line (``gap_to="next"``) or before it
    (``"previous"``), to be known and at most ``max_days``.
    """
    w = _line_order(tiebreak)
    flagged = lines.withColumn("_m", match_regimen(lines, rule))
    follows = F.col("_m") & F.coalesce(F.lag("_m").over(w), F.lit(False))
    if max_days is None:
        merge = follows
    else:
        if gap_to == "next":
            gap = F.datediff(F.lead("line_start").over(w), F.col("line_end"))
        elif gap_to == "previous":
            gap = F.datediff(F.col("line_start"), F.lag("line_end").over(w))
        else:
            raise ValueError(f"unknown gap_to {gap_to}")
        merge = follows & F.coalesce(gap <= F.lit(int(max_days)), F.lit(False))
    marked = flagged.withColumn("_merge", merge)
    return (marked
            .withColumn("_lot", F.when(F.col("_merge"), F.lag("line_of_therapy").over(w))
                        .otherwise(F.col("line_of_therapy")))
            .withColumn("_seq", F.when(F.col("_merge"), F.lag("seq_n").over(w) + 1)
                        .otherwise(F.col("seq_n")))
            .drop("line_of_therapy", "seq_n", "_m", "_merge")
            .withColumnRenamed("_lot", "line_of_therapy")
            .withColumnRenamed("_seq", "seq_n")
            .select(*lines.columns))


def compact_line_numbers(lines: DataFrame, renumber: str = "stepwise",
                         tiebreak: str = "line_id") -> DataFrame:
    """Close gaps in each patient's line numbers, keeping the first number.

    ``stepwise``: with rows ordered by (line, start, tiebreak) and ``rn``
    their position, the new number is ``rn`` plus the least
    ``line - rn`` so far (1,1,3,4,4 -> 1,1,2,3,4). ``dense`` keeps tied lines
    tied (1,1,3,4,4 -> 1,1,2,3,3).
    """
    if renumber == "dense":
        rank = F.dense_rank().over(Window.partitionBy(PATIENT).orderBy("line_of_therapy"))
        low = F.min("line_of_therapy").over(Window.partitionBy(PATIENT))
        new = (rank + low - 1).cast("long")
    elif renumber == "stepwise":
        w = Window.partitionBy(PATIENT).orderBy("line_of_therapy", "line_start", tiebreak)
        lines = lines.withColumn("_rn", F.row_number().over(w))
        new = (F.col("_rn") + F.min(F.col("line_of_therapy") - F.col("_rn"))
               .over(w.rowsBetween(*_UP_TO_HERE))).cast("long")
    else:
        raise ValueError(f"unknown renumber {renumber}")
    cols = [new.alias("line_of_therapy") if c == "line_of_therapy" else F.col(c)
            for c in [c for c in lines.columns if c != "_rn"]]
    return lines.select(*cols)


def resequence_lines(lines: DataFrame, tiebreak: str = "line_id") -> DataFrame:
    """``seq_n`` as the position of each row within its line, by start."""
    w = Window.partitionBy(PATIENT, "line_of_therapy").orderBy("line_start", tiebreak)
    cols = [F.row_number().over(w).cast("long").alias("seq_n") if c == "seq_n" else F.col(c)
            for c in lines.columns]
    return lines.select(*cols)


def apply_fixes(lines: DataFrame, rules: list[FixRule], tiebreak: str = "line_id",
                renumber: str = "stepwise") -> DataFrame:
    """Apply rules in ascending ``fix_id``, each to the result of the last.

    Each rule merges (within its duration when it has one), then compacts
    line numbers and renumbers positions within lines.
    """
    out = lines
    for rule in sorted(rules, key=lambda r: r.fix_id):
        out = merge_lines(out, rule, rule.duration, tiebreak=tiebreak)
        out = compact_line_numbers(out, renumber, tiebreak)
        out = resequence_lines(out, tiebreak)
    return out
