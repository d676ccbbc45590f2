"""Repeated lines across documents, equal or nearly so.

Equal lines meet by their hash. Lines of ``MIN_WORDS`` words or more also count
as repeated if few words were added, left out or changed: one in ten words, at
least one. Only the earliest line stays.

An edit changes at most two of a line's pairs of neighbouring words. So if all pairs
stand in one order, the first few of two such lines have at least one in common. These are
a line's keys. Long words come first, since they are rare. Each line is compared with the
earliest line of every key. Those that this leaves open are compared with all earlier lines of
their keys or, where a key is common, with those that share one of their rarest
longer runs, which near lines always do. The edit distance
of the whole lines decides. All of it runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from regimenflow.llm.expressions import let, window_hashes, words
from regimenflow.llm.storage import broadcast_if_small, saved

#: Shorter lines are repeated only if they are equal.
MIN_WORDS = 10
#: Words of a line for each edit that it may be away from an earlier one.
WORDS_PER_EDIT = 10
#: Lines that share a key are all compared, up to this many. Those of commoner keys are compared by their rarest runs.
COMPARED_LINES = 50
#: Words of such a run.
RUN = 4
#: Hashes or line places that may be broadcast (about 40 MB); more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def _edits(n: Column) -> Column:
    """How many words a line of ``n`` words may be away from a line that is at least as long."""
    return F.greatest(F.lit(1), F.floor(n / WORDS_PER_EDIT).cast("int"))


def _keys(tokens: Column) -> Column:
    """The first pairs of neighbouring words, by falling length and then hash: one more than all edits can change."""
    def pair(i: Column) -> Column:
        one, two = F.get(tokens, i), F.get(tokens, i + 1)
        shorter = F.lit(255) - F.least(F.length(one) + F.length(two), F.lit(255))
        return F.shiftleft(shorter.cast("long"), 55) + F.shiftrightunsigned(F.xxhash64(one, two), 9)

    size = F.size(tokens)
    pairs = F.sort_array(F.array_distinct(F.transform(F.sequence(F.lit(0), size - 2), pair)))
    return F.when(size >= MIN_WORDS, F.slice(pairs, F.lit(1), 2 * _edits(size) + 1)).otherwise(
        F.array().cast("array<long>"))


def signs(tokens: Column) -> Column:
    """A string with one character for each word, chosen among a million by hash.

    The edit distance of two such strings is that of the words, unless two
    different words at one place share a character (one case in a million).
    """
    code = lambda word: F.lpad(F.hex(F.lit(0x10000) + F.pmod(F.xxhash64(word), F.lit(1 << 20))), 8, "0")
    return F.decode(F.unhex(F.array_join(F.transform(tokens, code), "")), "UTF-32")


def near(a: Column, b: Column) -> Column:
    """Whether two lines, given by their ``signs``, are few enough edits apart."""
    return F.call_function("levenshtein", a, b, _edits(F.least(F.length(a), F.length(b)))) >= 0


def _lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` and ``line`` of every line that has a word."""
    return (documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.col("line").rlike(r"[^\x20\x09-\x0D]")))


def first_lines(documents: DataFrame) -> DataFrame:
    """``key`` (two hashes), ``first`` (document and line number) and ``keys`` of every distinct line."""
    return (_lines(documents)
            .select(F.struct(F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g")).alias("key"),
                    F.struct("doc_id", "line_no").alias("first"),
                    let(words(F.col("line")), _keys).alias("keys"))
            .groupBy("key").agg(F.min("first").alias("first"), F.first("keys").alias("keys")))


def _rarest_runs(lines: DataFrame) -> DataFrame:
    """``first``, ``n`` (words) and ``run`` for the rarest runs of each line that other lines have too.

    An edit changes at most ``RUN`` runs. So of one run more than all allowed edits can
    change, taken in one order for all lines, near lines have at least one in common.
    """
    n = F.length("signs")
    runs = lines.select("first", n.alias("n"), F.explode(let(F.split("signs", ""), lambda x: F.array_distinct(
        window_hashes(x, range(RUN))))).alias("run"))
    counts = runs.groupBy("run").agg(F.count("*").alias("n_lines"))
    rank = F.row_number().over(Window.partitionBy("first").orderBy("n_lines", "run"))
    return (runs.join(counts, "run").withColumn("rank", rank)
            .where((F.col("rank") <= RUN * _edits(F.col("n")) + 1) & (F.col("n_lines") > 1)).select("first", "n", "run"))


def near_repeats(documents: DataFrame, firsts: DataFrame) -> DataFrame:
    """``first`` of every distinct line that is nearly equal to an earlier line."""
    keys = firsts.select("first", F.explode("keys").alias("key"))
    shared = saved(keys.groupBy("key").agg(F.min("first").alias("earlier"), F.max("first").alias("last"),
                                           F.count("*").alias("n")).where("earlier < last").drop("last"), "shared-keys")
    places = saved(keys.join(broadcast_if_small(shared, BROADCAST_ROWS), "key"), "near-places")
    lines = saved(_lines(documents)
                  .join(broadcast_if_small(places.select("first.*").distinct(), BROADCAST_ROWS), ["doc_id", "line_no"])
                  .select(F.struct("doc_id", "line_no").alias("first"), signs(words(F.col("line"))).alias("signs")),
                  "near-lines")

    def verified(pairs: DataFrame) -> DataFrame:
        return (pairs.where("earlier < first").select("first", "earlier").distinct().join(lines, "first")
                .join(lines.select(F.col("first").alias("earlier"), F.col("signs").alias("earlier_signs")), "earlier")
                .where(near(F.col("signs"), F.col("earlier_signs"))).select("first").distinct())

    found = saved(verified(places), "near-found")
    unsettled = saved(places.where("n > 2 and earlier < first")
                      .join(broadcast_if_small(found, BROADCAST_ROWS), "first", "left_anti").select("first", "key", "n"),
                      "unsettled-places")
    rare = (unsettled.where(F.col("n") <= COMPARED_LINES).select("first", "key")
            .join(places.select("key", F.col("first").alias("earlier")), "key").select("first", "earlier"))
    common = unsettled.where(F.col("n") > COMPARED_LINES)
    members = places.join(common.select("key").distinct(), "key", "left_semi").select("first").distinct()
    runs = saved(_rarest_runs(lines.join(members, "first", "left_semi")), "rarest-runs")
    close = F.abs(F.col("n") - F.col("earlier_n")) <= _edits(F.col("n"))
    pairs = (runs.join(common.select("first").distinct(), "first", "left_semi")
             .join(runs.select("run", F.col("first").alias("earlier"), F.col("n").alias("earlier_n")), "run")
             .where((F.col("earlier") < F.col("first")) & close).select("first", "earlier"))
    return found.unionByName(verified(rare.unionByName(pairs)))


def dedup_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without lines that repeat an earlier one; also the count ``n_removed_lines``.

    Earlier means a smaller ``doc_id``, then a smaller line number. A line goes
    if an earlier line is equal or near (see ``near``), even if that one went too.
    Lines without words stay. Null texts stay null. Rows that share a
    ``doc_id`` count as one document, so exact repeats of a row stay alike;
    rows without ``doc_id`` keep their lines.
    """
    owned = documents.where("doc_id is not null").select("doc_id", "text")
    firsts = saved(first_lines(owned), "first-lines")
    kept = (firsts.select("first").join(near_repeats(owned, firsts), "first", "left_anti")
            .groupBy("first.doc_id").agg(F.collect_list("first.line_no").alias("kept")))
    rows = documents.select(F.struct("*").alias("row"), "doc_id").join(kept, "doc_id", "left")
    old = F.col("row")["text"]
    lines = F.split(old, "\n")
    blank = F.filter(F.transform(lines, lambda x, k: F.when(~x.rlike(r"[^\x20\x09-\x0D]"), k)), lambda k: k.isNotNull())
    chosen = let(lines, lambda x: F.array_join(F.transform(
        F.sort_array(F.concat(F.coalesce("kept", F.array().cast("array<int>")), blank)),
        lambda k: F.get(x, k)), "\n"))
    rows = rows.select("row", F.when(F.col("doc_id").isNull() | old.isNull(), old).otherwise(chosen).alias("new"))
    removed = F.size(lines) - F.size(F.split("new", "\n"))
    return rows.select(*(F.col("new").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns),
                       F.when(old.isNull(), 0).when((F.col("new") == "") & (old != ""), F.size(lines))
                       .otherwise(removed).alias("n_removed_lines"))
