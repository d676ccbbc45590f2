"""Near-duplicate documents by SimHash fingerprints.

Each distinct 64-bit fingerprint is looked at once, whatever number of
documents shares it. Fingerprints within ``max_bits`` differing bits are found
by a self-join of binary tries: pairs of trie nodes are walked down together
with the number of bits in which they differ, and a pair is dropped as soon as
that number exceeds the budget. If two fingerprints differ in at most ``k``
bits, one of ``k + 1`` blocks of bits is equal in both. So there are ``k + 1``
tries, each with another block at its top, and no pair may differ within that
block. The nodes at a fixed depth of each trie are independent tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from regimenflow.llm.components import connected_components
from regimenflow.llm.storage import saved

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Node pairs that a task looks at together, to bound its memory.
FRONTIER = 1 << 18
#: Node pairs with at most this many leaf pairs are compared leaf by leaf.
LEAF_PAIRS = 16
#: Fingerprints that a task should get from each trie, on average.
TASK_PRINTS = 20_000
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; zero for a text without words."""
    tokens = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(tokens) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts[:n].tolist(), ends[-n:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and signed 64-bit ``print`` of every row."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))
    return documents.select("doc_id", of("text").alias("print"))


def trie_links(prints: np.ndarray, equal_bits: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted distinct ``prints`` that agree in the top ``equal_bits`` bits
    and differ in at most ``max_bits`` of the others."""
    zero = np.zeros(1, np.int64)
    todo = [(0, zero, zero + len(prints), zero, zero + len(prints), zero)]
    while todo:
        depth, alo, ahi, blo, bhi, errors = todo.pop()
        if len(alo) > FRONTIER:
            half = len(alo) // 2
            todo += [(depth, *(x[:half] for x in (alo, ahi, blo, bhi, errors))),
                     (depth, *(x[half:] for x in (alo, ahi, blo, bhi, errors)))]
            continue
        leaf = ((ahi - alo) * (bhi - blo) <= LEAF_PAIRS) | (depth == 64)
        if leaf.any():
            a, b, wide = alo[leaf], blo[leaf], (bhi - blo)[leaf]
            count = (ahi - alo)[leaf] * wide
            row = np.repeat(np.arange(len(a)), count)
            k = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            i, j = a[row] + k // wide[row], b[row] + k % wide[row]
            differ = prints[i] ^ prints[j]
            near = (i < j) & (np.bitwise_count(differ) <= max_bits)
            if equal_bits:
                near &= differ >> np.uint64(64 - equal_bits) == 0
            if near.any():
                yield i[near], j[near]
        alo, ahi, blo, bhi, errors = (x[~leaf] for x in (alo, ahi, blo, bhi, errors))
        if not len(alo):
            continue
        above, bit = np.uint64((1 << 64) - (1 << (64 - depth))), np.uint64(1 << (63 - depth))

        def middle(lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
            return np.clip(np.searchsorted(prints, prints[lo] & above | bit), lo, hi)

        am, bm, same = middle(alo, ahi), middle(blo, bhi), alo == blo
        moves = [(alo, am, blo, bm, errors, None), (am, ahi, bm, bhi, errors, None)]
        if depth >= equal_bits:
            moves += [(alo, am, bm, bhi, errors + 1, None), (am, ahi, blo, bm, errors + 1, ~same)]
        ways = []
        for a0, a1, b0, b1, e, also in moves:
            live = (a1 > a0) & (b1 > b0) & (e <= max_bits)
            ways.append([x[live if also is None else live & also] for x in (a0, a1, b0, b1, e)])
        todo.append((depth + 1, *(np.concatenate(x) for x in zip(*ways))))


def merge_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Give linked members the smallest label among them."""
    while (labels[i] != labels[j]).any():
        least = np.minimum(labels[i], labels[j])
        np.minimum.at(labels, labels[i], least)
        np.minimum.at(labels, labels[j], least)
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def near_links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between the ids of distinct prints, enough to connect each group.

    ``classes`` has ``print`` and ``id``. Within a task, a group of linked
    prints yields one link per member, never all its pairs.
    """
    edges = [64 * k // (max_bits + 1) for k in range(max_bits + 2)]
    total = classes.count()
    node_bits = min(edges[1], max(2, int(np.ceil(np.log2(max(1, total / TASK_PRINTS))))))

    def rotated(k: int):
        bits = F.col("print")
        if edges[k]:
            bits = F.shiftleft(bits, edges[k]).bitwiseOR(F.shiftrightunsigned(bits, 64 - edges[k]))
        return F.struct(F.lit(k).alias("trie"), bits.alias("bits"))

    def join(pdf: pd.DataFrame) -> pd.DataFrame:
        k = int(pdf["trie"].iloc[0])
        prints = pdf["bits"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(prints)
        prints, ids = prints[order], pdf["id"].to_numpy(np.int64)[order]
        labels = np.arange(len(prints))
        for i, j in trie_links(prints, edges[k + 1] - edges[k], max_bits):
            labels = merge_labels(labels, i, j)
        linked = labels != np.arange(len(prints))
        return pd.DataFrame({"a": ids[linked], "b": ids[labels[linked]]})

    tries = classes.select("id", F.inline(F.array(*(rotated(k) for k in range(max_bits + 1)))))
    return (tries.withColumn("node", F.shiftrightunsigned("bits", 64 - node_bits))
            .groupBy("trie", "node").applyInPandas(join, "a long, b long"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    A component is a set of documents connected by fingerprints that differ in
    at most ``max_bits`` bits; its id is its smallest ``doc_id``. Null and empty
    texts have fingerprint zero and link like any other. Repeated rows come out
    as often as they came in. Rows without ``doc_id`` get their fingerprint,
    and the component of their fingerprint if a row with an id has one.
    """
    prints = saved(fingerprints(documents, shingle_words), "prints")
    classes = saved(prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("id")), "print-classes")
    groups = connected_components(near_links(classes, max_bits))
    named = (classes.join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("print", F.coalesce("component", "id").alias("component_id")))
    return (prints.join(named, "print", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
