"""Benchmark passages inside training documents, found by spaced seeds.

A seed is the hash of six words at fixed places within eight. Each mask leaves
two places out, so a changed word at such a place does not hide the passage.
Seeds of documents and benchmark items are joined, and at every alignment with
a hit the words are compared: a stretch that is long enough and mostly equal is
a leak, whatever stands around it. Items too short for a seed are looked up whole.
All of it runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from regimenflow.llm.expressions import let, words
from regimenflow.llm.storage import broadcast_if_small, saved

#: Word places of a seed within its window, one row per mask.
MASKS = ((0, 1, 3, 4, 6, 7), (0, 1, 2, 3, 6, 7))
#: Share of a stretch's words that must be equal: so many of so many.
EQUAL, OF = 4, 5
#: Words of the shortest stretch that is a leak, unless the two texts have fewer words side by side.
MIN_WORDS = 13
#: Benchmark seeds that may be broadcast (about 40 bytes each); more are joined by a shuffle.
BROADCAST_SEEDS = 1_000_000
SPAN = 1 + max(map(max, MASKS))
#: Items of fewer words are ordinary phrases and a leak only as a document's whole text.
PHRASE_WORDS = 4


def seeds(text: Column) -> Column:
    """``struct<mask, seed>`` arrays by word position, for lower-case words of ``text``."""
    def hashes(tokens: Column) -> Column:
        starts = F.when(F.size(tokens) >= SPAN, F.sequence(F.lit(0), F.size(tokens) - SPAN)).otherwise(
            F.array().cast("array<int>"))
        h = F.transform(tokens, lambda w: F.xxhash64(w))
        return let(h, lambda w: F.transform(starts, lambda i: F.struct(*(
            F.xxhash64(F.lit(k), *(F.get(w, i + p) for p in mask)).alias(f"m{k}")
            for k, mask in enumerate(MASKS)))))
    return let(words(F.lower(text)), hashes)


def _placed(df: DataFrame, key: str) -> DataFrame:
    """``key``, ``at`` (word position) and ``seed``, a row for every position and mask."""
    placed = df.select(key, F.posexplode(seeds(F.col("text"))).alias("at", "s"))
    return placed.select(key, "at", F.explode(F.array(*(f"s.m{k}" for k in range(len(MASKS))))).alias("seed"))


def _short_places(df: DataFrame, key: str, sizes: list[int], whole: bool) -> DataFrame:
    """``key``, ``at`` and ``seed`` of all runs of ``sizes`` words; if ``whole``, only of runs that are the text."""
    def runs(tokens: Column) -> Column:
        def of(size: int) -> Column:
            fits = F.size(tokens) == size if whole or size < PHRASE_WORDS else F.size(tokens) >= size
            return F.when(fits, F.transform(F.sequence(F.lit(0), F.size(tokens) - size), lambda i: F.struct(
                i.alias("at"), F.xxhash64(F.slice(tokens, i + 1, F.lit(size))).alias("seed")))).otherwise(
                    F.array().cast("array<struct<at:int,seed:bigint>>"))
        return F.concat(*map(of, sizes))
    return df.select(key, F.inline(let(words(F.lower("text")), runs)))


def like_stretch(same: Column) -> Column:
    """``n_equal`` and ``n_compared`` of the stretch with most equal words among those that are equal enough.

    ``same`` tells for each place whether the words are equal. A place's debt is
    ``EQUAL`` for each word so far less ``OF`` for each equal one; a stretch is
    equal enough if the debt at its end is no higher than at its start.
    ``starts`` holds the first place of each debt, so one pass finds the longest
    stretch up to each end.
    """
    place = lambda at, equal: F.struct(at.alias("at"), equal.alias("equal"))
    zero = place(F.lit(0), F.lit(0))

    def step(done: Column, equal: Column) -> Column:
        def grown(now: Column) -> Column:
            debt = EQUAL * now["at"] - OF * now["equal"]
            new = debt >= F.size(done["starts"])
            start = F.get(done["starts"], F.greatest(debt, F.lit(0)))
            best = F.greatest(done["best"], F.struct((now["equal"] - start["equal"]).alias("n_equal"),
                                                     (now["at"] - start["at"]).alias("n_compared")))
            starts = F.concat(done["starts"], F.array_repeat(now, debt + 1 - F.size(done["starts"])))
            return F.struct(now.alias("now"), F.when(new, starts).otherwise(done["starts"]).alias("starts"),
                            F.when(new, done["best"]).otherwise(best).alias("best"))
        return let(place(done["now"]["at"] + 1, done["now"]["equal"] + equal.cast("int")), grown)

    return F.aggregate(same, F.struct(zero.alias("now"), F.array(zero).alias("starts"), F.struct(
        F.lit(0).alias("n_equal"), F.lit(0).alias("n_compared")).alias("best")), step)["best"]


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``first_word``, ``n_equal``, ``n_compared``.

    One row per document and item, at the best place (most equal words, then
    the first). ``first_word`` is the document's word at which the item begins;
    it is negative if the item's own beginning is missing. The compared words
    are a stretch of the item, ``MIN_WORDS`` or more, of which at least four in
    five are equal; if item and document have fewer words side by side, all of
    these. Items of fewer than eight words must be there word for word, those of
    fewer than ``PHRASE_WORDS`` as the document's whole text. Null and wordless
    texts never match. Repeated rows count as one document.
    """
    documents, benchmark = documents.select("doc_id", "text"), benchmark.select("item_id", "text")
    items = broadcast_if_small(_placed(benchmark.where("item_id is not null"), "item_id")
                               .withColumnRenamed("at", "item_at").distinct(), BROADCAST_SEEDS)
    start = (F.col("at") - F.col("item_at")).alias("first_word")
    owned = documents.where("doc_id is not null")
    hits = _placed(owned, "doc_id").join(items, "seed").select("doc_id", "item_id", start)
    size = F.size(words(F.col("text")))
    sizes = [r[0] for r in benchmark.select(size).where(size.between(1, SPAN - 1)).distinct().collect()]
    if sizes:
        short = broadcast_if_small(_short_places(benchmark.where("item_id is not null"), "item_id", sizes, True)
                                   .withColumnRenamed("at", "item_at").distinct(), BROADCAST_SEEDS)
        hits = hits.unionByName(_short_places(owned, "doc_id", sizes, False).join(short, "seed")
                                .select("doc_id", "item_id", start))
    hits = saved(hits.distinct(), "leak-hits")
    item_words = benchmark.select("item_id", words(F.lower("text")).alias("item_words")).distinct()
    hit_ids = broadcast_if_small(hits.select("doc_id").distinct(), BROADCAST_SEEDS)
    doc_words = (documents.join(hit_ids, "doc_id", "left_semi")
                 .select("doc_id", words(F.lower("text")).alias("doc_words")).distinct())
    begin = F.greatest(F.lit(0), -F.col("first_word"))
    shared = F.least(F.size("item_words"), F.size("doc_words") - F.col("first_word")) - begin
    same = F.zip_with(F.slice("item_words", begin + 1, shared),
                      F.slice("doc_words", F.col("first_word") + begin + 1, shared), lambda a, b: a == b)
    best = let(like_stretch(same), lambda found: F.struct(
        (found["n_compared"] >= F.least(F.lit(MIN_WORDS), shared)).alias("leak"), found["n_equal"].alias("n_equal"),
        (-F.col("first_word")).alias("before"), found["n_compared"].alias("n_compared")))
    return (hits.join(item_words, "item_id").join(doc_words, "doc_id")
            .groupBy("doc_id", "item_id").agg(F.max(best).alias("best")).where("best.leak")
            .select("doc_id", "item_id", (-F.col("best.before")).alias("first_word"), "best.n_equal", "best.n_compared"))
