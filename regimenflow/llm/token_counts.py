"""Exact token counts of texts and of all their prefixes.

A text's table holds the count of every prefix that ends with a word: the count
of the prefix before it plus the word's own tokens. Inside a word of any kind
(letters, digits, punctuation, white space), the same dynamic programming runs
by byte: the last token of a prefix is the one that ends it and may follow the
last token of the shorter prefix before it. So "how
many tokens are the first k characters" and "what fits into n tokens" are
look-ups, without encoding the text again.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import json
import re

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, functions as F

from regimenflow.llm.bpe import PATTERN, SPLIT

#: Distinct words and token pairs that a worker remembers.
REMEMBERED = 1 << 19
#: Characters of the longest word that is remembered.
REMEMBERED_CHARS = 64
CONTRACTION = re.compile("'[a-z]+")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class PrefixCounter:
    """Token counts under a byte-level BPE tokenizer file (``tokenizer.json`` text)."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        letters = byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
        tokens = [*(bytes([b]) for b in range(256)), *(spell(a + b) for a, b in merges)]
        self.ranks = {t: k for k, t in enumerate(dict.fromkeys(tokens))}
        self.longest = max(map(len, self.ranks))
        special = [re.escape(t["content"]) for t in model.get("added_tokens", [])]
        self.specials = re.compile(f"({'|'.join(special)})") if special else None
        self.library = tiktoken.Encoding("prefixes", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self.follows = functools.lru_cache(REMEMBERED)(self._follows)
        self.short_counts = functools.lru_cache(REMEMBERED)(self._counts)
        self.short_total = functools.lru_cache(REMEMBERED)(self._total)

    def counts(self, word: str) -> list[int]:
        return (self.short_counts if len(word) <= REMEMBERED_CHARS else self._counts)(word)

    def total(self, word: str) -> int:
        return (self.short_total if len(word) <= REMEMBERED_CHARS else self._total)(word)

    def _follows(self, left: bytes, right: bytes) -> bool:
        """Whether encoding ``left + right`` gives just these two tokens."""
        return self.library._encode_single_piece(left + right) == [self.ranks[left], self.ranks[right]]

    def _total(self, word: str) -> int:
        if self.specials and self.specials.fullmatch(word):
            return 1
        return len(self.library._encode_single_piece(word))

    def _counts(self, word: str) -> list[int]:
        """Token counts of all prefixes of one pre-token, by number of characters, from 0."""
        data = word.encode()
        counts, last = [0], [b""]
        for end in range(1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = data[start:end]
                if token in self.ranks and (not start or self.follows(last[start], token)):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        if len(data) == len(word):
            return counts
        return [counts[k] for k in itertools.accumulate((len(c.encode()) for c in word), initial=0)]

    def parts(self, text: str) -> list[str]:
        """Pre-tokens of a text; a special token's own string is one part."""
        if not self.specials or not self.specials.search(text):
            return SPLIT.findall(text)
        pieces = self.specials.split(text)
        return [p for k, piece in enumerate(pieces) for p in ([piece] if k % 2 else SPLIT.findall(piece))]

    def table(self, text: str) -> PrefixTable:
        return PrefixTable(self, text)


class PrefixTable:
    """Token counts of all prefixes of one text."""

    def __init__(self, counter: PrefixCounter, text: str):
        self.counter, self.text = counter, text
        self.parts = counter.parts(text)
        self.sums = list(itertools.accumulate(map(counter.total, self.parts), initial=0))
        self.inside: dict[int, list[int]] = {}

    @property
    def total(self) -> int:
        return self.sums[-1]

    @functools.cached_property
    def starts(self) -> list[int]:
        return list(itertools.accumulate(map(len, self.parts), initial=0))

    def within(self, k: int, chars: int | None = None) -> list[int]:
        """Tokens of the text up to each character of part ``k`` (to its first ``chars``).

        A part's beginning is a part too, with two exceptions that are split
        anew: a contraction or special token falls apart, and a first character
        of white space joins white space before it.
        """
        part, back = self.parts[k], max(k - 1, 0)
        counts = [self.sums[k] + n for n in self.counter.counts(part[:chars])[1:]]
        special = self.counter.specials and self.counter.specials.fullmatch(part)
        odd = len(part) - 1 if special or CONTRACTION.fullmatch(part) else int(
            k > 0 and part[0].isspace() and self.parts[back].isspace())
        for size in range(1, min(odd, len(counts)) + 1):
            tail = self.text[self.starts[back]:self.starts[k] + size]
            counts[size - 1] = self.sums[back] + sum(map(self.counter.total, self.counter.parts(tail)))
        if special and len(counts) == len(part):
            counts[-1] = self.sums[k + 1]
        return counts

    def at(self, size: int) -> int:
        """Tokens of the first ``size`` characters."""
        if size <= 0:
            return 0
        k = bisect.bisect_left(self.starts, size) - 1
        if k not in self.inside:
            self.inside[k] = self.within(k)
        return self.inside[k][size - self.starts[k] - 1]

    def fits(self, limit: int) -> int:
        """Characters of the longest prefix within ``limit`` tokens, up to the part that exceeds it."""
        if self.total <= limit:
            return len(self.text)
        for k in range(bisect.bisect_right(self.sums, limit) - 1, -1, -1):
            most = (limit - self.sums[k]) * self.counter.longest  # more characters need more tokens
            counts = self.within(k, max(1, most))
            for size in range(len(counts), 0, -1):
                if counts[size - 1] <= limit:
                    return self.starts[k] + size
        return 0


@functools.cache
def _counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Token figures of every row under a byte-level BPE ``tokenizer.json``.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` and
    ``n_chars_within``, the characters that fit into ``limit`` tokens. Null
    texts count as empty: no bytes, no tokens. The file is read by the driver
    and sent to the tasks; a tokenizer's size doesn't grow with the corpus.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("n_tokens long, n_chars_within long")
    def of(texts: pd.Series) -> pd.DataFrame:
        tables = (_counter(definition.value).table(t or "") for t in texts)
        return pd.DataFrame([(t.total, t.fits(limit)) for t in tables], columns=["n_tokens", "n_chars_within"])

    return (documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                             of("text").alias("counted"))
            .select("doc_id", "n_bytes", "counted.n_tokens",
                    (F.col("counted.n_tokens") > limit).alias("over_limit"), "counted.n_chars_within"))
