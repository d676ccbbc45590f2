"""Quality rules: plain text statistics, then likeness to trusted text.

Likeness is the mean log-likelihood ratio of a document's hashed word unigrams
and bigrams between two multinomials: one over trusted documents, one over the
whole corpus. Every document gets the same fixed threshold, so a rerun keeps
the same documents. All of it runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from regimenflow.llm.expressions import let, window_hashes, words
from regimenflow.llm.storage import saved

#: Hash buckets of the two multinomials; also the size of the ratio table.
BUCKETS = 1 << 16
#: Most trusted documents to learn from.
TRUSTED_ROWS = 20_000
#: A document is kept from this mean log-likelihood ratio per n-gram.
THRESHOLD = -0.15
#: Occurrences added to what is seen and to what is expected in trusted text, so that rare n-grams say little.
SMOOTHING = 3.0
#: Words in the windows whose repetition counts.
WINDOW = 8


def repeated_words(tokens: Column) -> Column:
    """Words covered by 8-word windows that occur twice or more in the document."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        hits = let(placed, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, k: F.get(p, k - 1)["h"].eqNullSafe(x["h"]) | F.get(p, k + 1)["h"].eqNullSafe(x["h"])),
            lambda x: x["i"])))
        return let(hits, lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.least(
                F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, x: total + x))
    return let(window_hashes(tokens, range(WINDOW)),
               lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def grams(tokens: Column) -> Column:
    """Hash buckets of the word unigrams and bigrams of ``tokens``, which ``let`` must bind."""
    def bucket(*parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")
    return F.concat(F.transform(tokens, lambda w: bucket(w)),
                    F.zip_with(tokens, F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))),
                               lambda a, b: bucket(a, b)))


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id``, the rule figures and the n-gram buckets of every row, in one pass over the texts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return documents.select(
        "doc_id",
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(words(F.col("text")), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            grams(w).alias("grams"))).alias("m")
    ).select("doc_id", "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words", "m.grams")


def log_ratios(measured: DataFrame, labels: DataFrame, trusted_rows: int = TRUSTED_ROWS) -> DataFrame:
    """One row with the array of ``BUCKETS`` log ratios, trusted over raw.

    The raw counts cover every document. The trusted side is the documents
    labelled ``quality = 1``, at most ``trusted_rows`` of them, chosen by the
    hash of their id; that bound is what allows its broadcast.
    """
    trusted = (labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_rows)
               .withColumn("trusted", F.lit(1)))
    counts = (measured.select("doc_id", "grams").join(F.broadcast(trusted), "doc_id", "left")
              .select("trusted", F.explode("grams").alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("good")))
    every = measured.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    summed = (every.join(counts, "bucket", "left").na.fill(0)
              .agg(F.sum("raw").alias("n_raw"), F.sum("good").alias("n_good"),
                   F.sort_array(F.collect_list(F.struct("bucket", "raw", "good"))).alias("rows")))
    return summed.select(F.transform("rows", lambda r: F.log(
        (r["good"] + SMOOTHING) / (r["raw"] * F.col("n_good") / F.greatest("n_raw", F.lit(1)) + SMOOTHING)
    )).alias("ratios"))


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rule figures, likeness and verdict of every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``likeness`` and
    ``kept``, one row per input row. A null or empty text has no words and
    fails the rules. Repeated rows each get their own, equal verdict. Without
    any trusted document nothing can be compared, and the rules alone decide.
    """
    measured = saved(measure(documents), "quality-measures")
    ratios = saved(log_ratios(measured, labels), "quality-ratios").scalar()
    likeness = let(F.col("ratios"), lambda r: F.aggregate(
        "grams", F.lit(0.0), lambda total, g: total + F.get(r, g))) / F.greatest(F.size("grams"), F.lit(1))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured.withColumn("ratios", ratios).withColumn("likeness", likeness)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= threshold))
            .drop("grams", "ratios"))
