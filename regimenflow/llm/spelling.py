"""Group spelling variants: rare words that are one letter away from a much commoner word."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from regimenflow.llm.storage import broadcast_if_small, saved

#: Letters of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"
#: Words searched together: as many as have so many letters, but at least LEAST_TOGETHER.
BLOCK_LETTERS = 32_768
LEAST_TOGETHER = 64
#: Lengths and groups of words that may be broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 100_000
#: Words looked up at a time.
LOOKED_UP = 1_024


def count_words(docs: DataFrame, min_letters: int = 7, min_count: int = 2, text: str = "text") -> DataFrame:
    """``word`` and number ``n`` of all words of ``min_letters`` or more found ``min_count`` times or more.

    Words are runs of Latin-1 letters; only A-Z become small. A null text has none.
    """
    small = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    return (docs.select(F.explode(F.regexp_extract_all(small, F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0)))
                        .alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def _bits(flags: np.ndarray) -> np.ndarray:
    """Flags along the last axis as bitsets of 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    return np.pad(packed, [(0, 0)] * (flags.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


def near_words(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in ``words`` whose words differ by one inserted, deleted or replaced letter.

    The index has a bitset over all words for each position and letter. Many
    words are looked up at once, letter by letter. For each, ``same`` holds the
    words without an error so far. Three more sets hold those with one: a
    ``changed`` letter, or a letter that only the looked-up word (``extra``) or only
    the other (``missing``) has, after which positions are shifted by one.
    """
    sizes = np.array([len(w) for w in words])
    width = int(sizes.max()) + 1
    letters = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), "<u4")
    alphabet, codes = np.unique(letters, return_inverse=True)
    codes = codes.reshape(len(words), width)
    holds = np.stack([_bits(codes[:, i] == np.arange(len(alphabet))[:, None]) for i in range(width)])
    for size in np.unique(sizes):
        shorter, equal, longer = (_bits(sizes == size + k) for k in (-1, 0, 1))
        of_size = np.flatnonzero(sizes == size)
        for start in range(0, len(of_size), LOOKED_UP):
            rows = of_size[start:start + LOOKED_UP]
            same = np.full((len(rows), holds.shape[2]), ~np.uint64(0))
            changed, extra, missing = (np.zeros_like(same) for _ in range(3))
            for i in range(size):
                letter = codes[rows, i]
                here = holds[i, letter]
                missing = (missing | same) & holds[i + 1, letter]
                extra = (extra & holds[i - 1, letter] if i else extra) | same
                changed = (changed & here) | (same & ~here)
                same = same & here
            near = (changed & equal) | (extra & shorter) | ((missing | same) & longer)
            at, part = np.nonzero(near)
            bits = np.unpackbits(near[at, part].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            which, bit = np.nonzero(bits)
            yield rows[at[which]], part[which] * 64 + bit


def _near_in_cell(cell: pd.DataFrame) -> pd.DataFrame:
    cell = cell.drop_duplicates("word")
    words, counts = cell["word"].to_numpy(), cell["n"].to_numpy()
    parts = [pd.DataFrame({"word": words[a], "near": words[b], "near_n": counts[b]})
             for a, b in near_words(list(words))]
    return pd.concat(parts)


def _cells(words: DataFrame) -> DataFrame:
    """Copies of ``words`` in cells small enough to search, such that near words meet in a cell.

    Of two words one edit apart, the shorter with c letters, the first or the
    last c/2 letters are equal. So each word goes where words with the same
    beginning or the same end go, once with its own length as c and once with
    one less. Where too many words come together, they are dealt into
    tiles, and each pair of tiles is a cell.
    """
    size = F.length("word")
    ends = words.withColumn("c", F.explode(F.array(size, size - 1))).select(
        "word", "n", "c", F.explode(F.array(F.xxhash64(F.lit("first"), F.expr("left(word, c div 2)")),
                                            F.xxhash64(F.lit("last"), F.expr("right(word, c div 2)")))).alias("end"))
    room = F.greatest(F.lit(LEAST_TOGETHER), F.expr(f"{BLOCK_LETTERS} div greatest(c, 1)"))
    groups = ends.groupBy("c").agg(F.ceil(F.count("*") / room).alias("groups"))
    grouped = ends.join(broadcast_if_small(groups, BROADCAST_ROWS), "c").withColumn("group", F.pmod("end", "groups")).drop("end", "groups")
    tiles = grouped.groupBy("c", "group").agg(F.ceil(F.count("*") / (2 * room)).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int")
    return (grouped.join(broadcast_if_small(tiles, BROADCAST_ROWS), ["c", "group"]).withColumn("tile", tile)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .select("word", "n", "c", "group", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b")))


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The commoner form of each of ``words`` (``word``, ``n``), if it has one.

    Words are near if one inserted, deleted or replaced letter turns one into
    the other. ``form`` is the near word with the largest ``n`` (the first in
    code-point order of several) if that is at least ``ratio`` (2 or more) times the word's own,
    else null. ``root`` is where following forms ends: the word itself
    if it has none. ``n_near`` counts near words, ``form_n`` is the form's ``n``.
    Null words are left out, repeated words count together, other columns are
    dropped, and an empty table gives an empty result.
    """
    words = saved(words.where("word is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n")), "words")
    pairs = (_cells(words).groupBy("c", "group", "a", "b")
             .applyInPandas(_near_in_cell, "word string, near string, near_n long").distinct())
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"),
                                     F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    found = saved(words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("best.less")).alias("form_n")), "forms")

    # Each step at least doubles the count, so the longest chain is short.
    steps = found.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    chains = steps.select(F.col("root").alias("word"), F.col("next").alias("root"))
    while not chains.join(steps, "root", "left_semi").isEmpty():
        chains = saved(chains.join(steps, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(chains, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
