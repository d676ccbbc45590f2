"""Secrets in texts: fixed patterns, and strings that look random.

Two character Markov models say how likely a string is: one learned from values
that the fixed patterns found, the other from the texts' ordinary words. A long
string with a letter is reported when the first explains it better, whatever
characters it has. All of it runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from regimenflow.llm.expressions import let
from regimenflow.llm.storage import saved

#: Kind, pattern, the group whose length counts and its least length, in the order of the listing.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Strings that the models judge, and the name of what they find.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
RANDOM = "random"
#: Ordinary words are made of the same characters, so many, and are too short to be judged.
NO_WORD = r"[^A-Za-z0-9+/_=-]+"
ALPHABET = 67
WORD_CHARS = 15
#: Share of each model that takes all characters as equally likely: keys may hold any, and names join words freely.
EVEN_RANDOM, EVEN_ORDINARY = 0.5, 0.1
#: The mean log-likelihood ratio per character pair must be higher. Ordinary strings kept from the models stay below
#: -1, and random ones are nearly all above 0.
MIN_RATIO = 0.0
LETTERS = 128
MATCHES_TOGETHER = 256


def spans(kind: str, text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """``kind``, ``start``, ``end`` and ``value`` of each match, left to right, in code points.

    The pieces between the matches and the matches themselves add up to the places.
    """
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")

    def length(m: Column) -> Column:
        return F.length(m["before"]) + F.length(m["all"])

    def listed(part: Column, at: Column) -> Column:
        done = F.aggregate(part, F.struct(at.alias("at"), none.alias("spans")), lambda done, m: F.struct(
            (done["at"] + length(m)).alias("at"),
            F.when(F.length(m["value"]) >= least, F.concat(done["spans"], F.array(F.struct(
                F.lit(kind).alias("kind"), (done["at"] + F.length(m["before"])).alias("start"),
                (done["at"] + length(m)).alias("end"), m["value"].alias("value"))))).otherwise(done["spans"]).alias("spans")))
        return done["spans"]

    def placed(found: Column) -> Column:
        # Lists grow by copying, so matches are placed part by part.
        last = F.floor((F.size(found) - 1) / MATCHES_TOGETHER).cast("int")
        parts = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(found, i * MATCHES_TOGETHER + 1, F.lit(MATCHES_TOGETHER)))

        def from_starts(parts: Column) -> Column:
            starts = F.aggregate(parts, F.array(F.lit(0)), lambda starts, part: F.concat(starts, F.array(F.aggregate(
                part, F.element_at(starts, -1), lambda at, m: at + length(m)))))
            return F.flatten(F.zip_with(parts, F.slice(starts, F.lit(1), F.size(parts)), listed))
        return let(parts, from_starts)

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
    found = F.arrays_zip(between.alias("before"), matches.alias("all"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    return F.when(text.rlike(pattern), let(found, placed)).otherwise(none)


def find_spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, pattern matches ``base`` and the ``candidates`` for the models, of every row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(
        "doc_id",
        F.concat(*(spans(kind, text, pattern, group, least) for kind, pattern, group, least in PATTERNS)).alias("base"),
        spans(RANDOM, text, CANDIDATE).alias("candidates"))


def _pairs(value: Column) -> Column:
    """Numbers of the neighbouring character pairs of a string; other than ASCII characters count as one."""
    def code(k: Column) -> Column:
        return F.least(F.ascii(F.substring(value, k, F.lit(1))), F.lit(LETTERS - 1))
    places = F.when(F.length(value) > 1, F.sequence(F.lit(1), F.length(value) - 1)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(places, lambda k: code(k) * LETTERS + code(k + 1))


def pair_ratios(found: DataFrame, documents: DataFrame) -> DataFrame:
    """One row with the log ratios, random over ordinary, of all ``LETTERS``² transitions.

    The labelled samples are all values that the patterns found, against all
    words of up to ``WORD_CHARS`` characters. Each transition is relative to its
    first character.
    """
    random = found.select(F.explode("base.value").alias("value")).groupBy("value").agg(F.count("*").alias("n"))
    ordinary = (documents.select(F.explode(F.split("text", NO_WORD)).alias("value"))
                .where(F.length("value").between(2, WORD_CHARS)).groupBy("value").agg(F.count("*").alias("n")))
    counts = (random.select("value", F.col("n").alias("r"), F.lit(0).cast("long").alias("o"))
              .union(ordinary.select("value", F.lit(0).cast("long"), "n"))
              .select("r", "o", F.explode(_pairs(F.col("value"))).alias("pair"))
              .groupBy("pair").agg(F.sum("r").alias("r"), F.sum("o").alias("o")))
    first = F.floor(F.col("pair") / LETTERS)
    every = found.sparkSession.range(LETTERS * LETTERS).select(F.col("id").cast("int").alias("pair"))
    full = every.join(counts, "pair", "left").na.fill(0)
    sums = full.groupBy(first.alias("first")).agg(F.sum("r").alias("all_r"), F.sum("o").alias("all_o"))

    def likelihood(n: str, total: str, even: float) -> Column:
        seen = F.when(F.col(total) > 0, F.col(n) / F.col(total)).otherwise(1 / ALPHABET)
        return (1 - even) * seen + even / ALPHABET

    ratio = F.log(likelihood("r", "all_r", EVEN_RANDOM) / likelihood("o", "all_o", EVEN_ORDINARY))
    return (full.withColumn("first", first).join(sums, "first")
            .agg(F.sort_array(F.collect_list(F.struct("pair", ratio.alias("ratio")))).alias("rows"))
            .select(F.transform("rows", lambda r: r["ratio"]).alias("ratios")))


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (pattern matches) and ``spans`` (these and random strings) of every row.

    Both are arrays of ``kind``, ``start``, ``end`` (code points, end
    exclusive) and ``value``, by start and then in the order of the patterns.
    A random string that overlaps a pattern match is not listed again. Null
    and empty texts have no spans; repeated rows get equal results.
    """
    found = saved(find_spans(documents), "secret-spans")
    ratios = saved(pair_ratios(found, documents), "secret-ratios").scalar()
    kinds = F.array(*(F.lit(kind) for kind, *_ in PATTERNS), F.lit(RANDOM))

    def ordered(items: Column) -> Column:
        keyed = F.transform(items, lambda s: F.struct(
            s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("place"), s.alias("span")))
        return F.transform(F.sort_array(keyed), lambda x: x["span"])

    def likely(value: Column) -> Column:
        return let(_pairs(value), lambda pairs: F.aggregate(
            pairs, F.lit(0.0), lambda total, p: total + F.get(F.col("ratios"), p)) > MIN_RATIO * F.size(pairs))

    random = F.filter("candidates", lambda s: s["value"].rlike("[A-Za-z]")
                      & ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
                      & likely(s["value"]))
    return (found.withColumn("ratios", ratios)
            .select("doc_id", ordered(F.col("base")).alias("base"), ordered(F.concat("base", random)).alias("spans")))
