"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over all terms of the examples; a term counts more, the
more surely it is commoner in toxic examples than in others. The examples nearest by exact cosine
vote, weighted by their similarity, and the votes are calibrated on the examples
themselves. The commonest terms are a matrix, so that many texts are compared by one product.
For all other terms, the index lists their weights by example and the maximum in each block
of examples; blocks that can't hold a nearer neighbour are skipped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from regimenflow.llm.storage import saved

#: Most labelled documents to learn from.
EXAMPLES = 4_000
#: Weight of a term that tells nothing. Terms commoner in toxic examples add their chi-square over CHI_SQUARE_UNIT.
PLAIN_WEIGHT = 0.02
CHI_SQUARE_UNIT = 50
NEIGHBOURS = 25
BLOCK = 64
#: The terms that most examples hold; their weights are kept for every example.
COMMON_TERMS = 800
#: Texts compared by one matrix product.
TEXTS = 256
#: Weight of the examples' overall share of toxic ones beside the neighbours' votes.
PRIOR_WEIGHT = 0.01
EVIDENCE = 3
#: Letters, digits and all non-ASCII bytes belong to terms; capitals are lowered.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start`` to ``start + size - 1`` of all runs, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


class NearestExamples:
    """Block-max inverted index over the labelled examples.

    ``doc``, ``term`` and ``n`` say how often example ``doc`` (its place in ``ids``
    and ``toxic``) holds each term; ``factors`` weigh the terms.
    """

    def __init__(self, vocabulary: dict[bytes, int], factors: np.ndarray, doc: np.ndarray, term: np.ndarray,
                 n: np.ndarray, ids: np.ndarray, toxic: np.ndarray):
        self.vocabulary, self.factors = vocabulary, factors
        weight = (1 + np.log(n)) * factors[term]
        weight /= np.sqrt(np.bincount(doc, weight ** 2, len(ids)))[doc]
        strongest = np.lexsort((-weight, doc))
        lead = np.full(len(ids), -1)
        docs, first = np.unique(doc[strongest], return_index=True)
        lead[docs] = term[strongest][first]
        order = np.lexsort((ids, lead))  # like examples share a block
        self.ids, self.toxic = ids[order], toxic[order]
        place = np.argsort(order)[doc]

        blocks = max(1, -(-len(ids) // BLOCK))
        common = np.argsort(-np.bincount(term, minlength=len(factors)), kind="stable")[:COMMON_TERMS]
        self.rows = np.full(len(factors), -1)
        self.rows[common] = np.arange(len(common))
        rows, self.common = self.rows[term], np.zeros((len(common), blocks * BLOCK))
        self.common[rows[rows >= 0], place[rows >= 0]] = weight[rows >= 0]
        place, weight = place[rows < 0], weight[rows < 0]

        # Postings of the other terms by term and block, and each such list's start, size and largest weight.
        key = term[rows < 0] * blocks + place // BLOCK
        sort = np.argsort(key, kind="stable")
        self.places, self.weights = place[sort], weight[sort]
        lists, self.starts, self.sizes = np.unique(key[sort], return_index=True, return_counts=True)
        self.blocks = lists % blocks
        self.most = np.maximum.reduceat(self.weights, self.starts) if len(key) else self.weights
        self.term_sizes = np.bincount(lists // blocks, minlength=len(factors))
        self.term_starts = np.cumsum(self.term_sizes) - self.term_sizes

        self.share = float(toxic.mean()) if len(toxic) else 0.0
        self.raw, self.calibrated = np.array([0.0, 1.0]), np.array([0.0, 1.0])
        if len(ids):
            counts: list[dict[int, int]] = [{} for _ in ids]
            for d, t, k in zip(doc.tolist(), term.tolist(), n.tolist()):
                counts[d][t] = k
            votes = np.array([self.vote(found) for found in self.all_nearest([counts[k] for k in order], leave_out=True)])
            self.raw, self.calibrated = monotone(votes, self.toxic)

    def weigh(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of a vector of length 1."""
        used = np.fromiter(counts, np.int64, len(counts))
        weights = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * self.factors[used]
        return used, weights / (np.sqrt((weights ** 2).sum()) or 1.0)

    def nearest(self, counts: dict[int, int]) -> list[tuple[float, int]]:
        """The most similar examples, as (cosine, place); of equally similar ones the first."""
        return next(self.all_nearest([counts]))

    def all_nearest(self, counted: list[dict[int, int]], leave_out: bool = False) -> Iterator[list[tuple[float, int]]]:
        """``nearest`` of each text; with ``leave_out``, the texts are the examples, and none is its own neighbour."""
        for start in range(0, len(counted), TEXTS):
            vectors = [self.weigh(counts) for counts in counted[start:start + TEXTS]]
            held = np.zeros((len(vectors), len(self.common) + 1))  # the last column (-1) takes all other terms
            for row, (used, values) in zip(held, vectors):
                row[self.rows[used]] = values
            for k, (scores, vector) in enumerate(zip(held[:, :-1] @ self.common, vectors), start):
                if leave_out:
                    scores[k] = -np.inf
                yield self._completed(scores, *vector)

    def _completed(self, scores: np.ndarray, used: np.ndarray, values: np.ndarray) -> list[tuple[float, int]]:
        """The nearest examples, given the ``scores`` that the common terms add up to."""
        lists = _runs(self.term_starts[used], self.term_sizes[used])
        blocks, values = self.blocks[lists], np.repeat(values, self.term_sizes[used])
        in_blocks = scores.reshape(-1, BLOCK).max(1)
        bound = in_blocks + np.bincount(blocks, self.most[lists] * values, len(in_blocks))
        near = bound >= np.partition(scores, -NEIGHBOURS)[-NEIGHBOURS] - 1e-9
        lists, values = lists[near[blocks]], values[near[blocks]]
        sizes = self.sizes[lists]
        rows = _runs(self.starts[lists], sizes)
        scores += np.bincount(self.places[rows], self.weights[rows] * np.repeat(values, sizes), len(scores))
        scores = np.round(scores, 9)
        found = np.flatnonzero((scores > 0) & (scores >= np.partition(scores, -NEIGHBOURS)[-NEIGHBOURS]))
        best = found[np.lexsort((found, -scores[found]))[:NEIGHBOURS]]
        return list(zip(scores[best].tolist(), best.tolist()))

    def vote(self, found: list[tuple[float, int]]) -> float:
        weight = sum(s for s, _ in found)
        toxic = sum(s for s, place in found if self.toxic[place])
        return (toxic + PRIOR_WEIGHT * self.share * (len(found) > 0)) / (weight + PRIOR_WEIGHT)

    def counts(self, text: str | None) -> dict[int, int]:
        known = self.vocabulary
        return {known[t]: n for t, n in Counter(terms(text)).items() if t in known}

    def judge(self, texts: list[str | None]) -> Iterator[tuple[float, list[dict]]]:
        """Score and evidence of each text."""
        for start in range(0, len(texts), TEXTS):
            for found in self.all_nearest([self.counts(text) for text in texts[start:start + TEXTS]]):
                score = float(np.interp(self.vote(found), self.raw, self.calibrated))
                yield score, [{"doc_id": int(self.ids[p]), "similarity": s, "toxic": int(self.toxic[p])}
                              for s, p in found[:EVIDENCE]]


def monotone(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps from votes to the share of toxic examples (pooled neighbours that fall)."""
    pools: list[list[float]] = []
    for vote in np.unique(votes):
        same = toxic[votes == vote]
        pools.append([vote * len(same), float(same.sum()), len(same)])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    total = np.array(pools)
    return total[:, 0] / total[:, 2], (total[:, 1] + 0.01) / (total[:, 2] + 0.02)


def learn(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> NearestExamples:
    """Fit on at most ``examples`` labelled documents, chosen by the hash of their id.

    Terms and vectors come from the examples; how rare a term is comes from all documents.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(d, y, t, n) for d, y, text in zip(batch["doc_id"], batch["toxic"], batch["text"])
                    for t, n in (Counter(terms(text)) or {b"": 1}).items()]
            yield pd.DataFrame(rows, columns=["doc_id", "toxic", "term", "n"])

    counted = saved(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                    .mapInPandas(count, "doc_id long, toxic int, term binary, n long"), "labelled-terms").toArrow()
    ids, first, doc = np.unique(counted["doc_id"].to_numpy(), return_index=True, return_inverse=True)
    toxic = counted["toxic"].to_numpy()[first] == 1
    listed = counted["term"].combine_chunks().dictionary_encode()
    vocabulary = {t: k for k, t in enumerate(listed.dictionary.to_pylist())}
    term, n = listed.indices.to_numpy().astype(np.int64), counted["n"].to_numpy()
    del counted, listed
    # Repeated rows of a document count once; texts without terms have an empty one.
    _, once = np.unique(doc * (len(vocabulary) + 1) + term, return_index=True)
    once = once[term[once] != vocabulary.get(b"", -1)]
    doc, term, n = doc[once], term[once], n[once]

    known = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, rows = known.value, 0
        seen = np.zeros(len(places), np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen[[places[t] for t in set(terms(text)) if t in places]] += 1
            rows += len(batch)
        held = np.flatnonzero(seen)
        yield pd.DataFrame({"term": np.append(held, -1), "n": np.append(seen[held], rows)})

    found = (documents.select("text").mapInPandas(frequencies, "term int, n long")
             .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    frequency = np.zeros(len(vocabulary) + 1)  # the last entry (-1) counts all documents
    frequency[found["term"].to_numpy()] = found["n"].to_numpy()
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1

    bad, good = (np.bincount(term[toxic[doc] == side], minlength=len(vocabulary)).astype(float) for side in (True, False))
    all_bad, all_good = toxic.sum(), (~toxic).sum()
    chi_square = ((bad * all_good - good * all_bad) ** 2 * len(ids)
                  / np.maximum((bad + good) * (len(ids) - bad - good) * all_bad * all_good, 1))
    telling = np.where(bad * all_good > good * all_bad, chi_square / CHI_SQUARE_UNIT, 0)
    return NearestExamples(vocabulary, idf * (PLAIN_WEIGHT + telling), doc, term, n, ids, toxic)


def score_toxicity(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence`` (nearest examples) of every row.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) and is all that the model
    learns from. Null and empty texts and texts without a term of any example get the
    score of no evidence. Repeated rows get equal scores. Without labels every
    score is 0.
    """
    index = documents.sparkSession.sparkContext.broadcast(learn(documents, labels, examples))

    @F.pandas_udf("score double, evidence array<struct<doc_id:long,similarity:double,toxic:int>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        distinct = list(dict.fromkeys(texts))
        judged = dict(zip(distinct, index.value.judge(distinct)))
        return pd.DataFrame([judged[t] for t in texts], columns=["score", "evidence"])

    return documents.select("doc_id", of("text").alias("judged")).select("doc_id", "judged.*")
