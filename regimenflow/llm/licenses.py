"""Licence notices and identifier tags in texts.

An Aho-Corasick automaton finds all notice phrases in one pass over a text's
words. Identifier tags (``SPDX-License-Identifier: ...``) carry an expression
such as ``MIT OR (Apache-2.0 AND GPL-2.0 WITH Classpath-exception-2.0)``; a
shunting-yard parser evaluates it to how restrictive the terms are.
"""

from __future__ import annotations

import functools
import re

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Notice phrases whose places are counted, as normalized words, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices that add labels.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
TAG_TEXT = re.compile(r"spdx-license-identifier:([^\n]*)", re.ASCII | re.IGNORECASE)
#: How restrictive a licence family is, from 0 (no terms) to 1 (no commercial use).
GRADES = {"mit": 0.1, "bsd": 0.1, "isc": 0.1, "apache-2": 0.2, "cc-by": 0.2, "mpl": 0.4, "epl": 0.4,
          "lgpl": 0.5, "cc-by-sa": 0.6, "gpl": 0.8, "agpl": 0.9, "cc-by-nc": 1.0, "proprietary": 1.0}
UNKNOWN_GRADE = 0.5
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
#: Digits, lower-case letters and all non-ASCII bytes belong to words; capitals are lowered.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))


def family(identifier: str) -> str:
    """Licence family of an identifier: the longest known prefix, else the identifier itself."""
    name = identifier.lower()
    known = [k for k in GRADES if name == k or name.startswith((k + "-", k + ".", k + "+"))]
    return max(known, key=len, default=name)


def _expression(text: str) -> list[str]:
    """The leading tokens of ``text`` that form a licence expression."""
    tokens: list[str] = []
    for token in re.findall(r"[()]|[\w.+-]*[\w+]", text, re.ASCII):
        operator = token.lower() in PRECEDENCE
        if tokens and not operator and token != ")" and tokens[-1] != "(" and tokens[-1].lower() not in PRECEDENCE:
            if len(tokens) > 2 and tokens[-2].lower() in ("or", "and") and family(tokens[-1]) not in GRADES:
                del tokens[-2:]
            break
        tokens.append(token)
    return tokens


def evaluate(expression: str) -> tuple[set[str], float | None]:
    """Licence families named in an expression, and how restrictive it is.

    With ``or`` the reader may choose the milder terms, with ``and`` the
    stricter ones hold, and a ``with`` exception halves the grade. A malformed
    expression names its licences but has no grade. The expression ends where a
    further name follows without an operator: what comes then is prose. An
    unknown name just before that end is prose too, if an operator led to it.
    """
    names: set[str] = set()
    values: list[float] = []
    waiting: list[str] = []
    exception = False

    def apply() -> None:
        right, left = values.pop(), values.pop()
        operator = waiting.pop()
        values.append(left / 2 if operator == "with" else min(left, right) if operator == "or" else max(left, right))

    try:
        for token in _expression(expression):
            word = token.lower()
            if word == "(":
                waiting.append(word)
            elif word == ")":
                while waiting[-1] != "(":
                    apply()
                waiting.pop()
            elif word in PRECEDENCE:
                while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[word]:
                    apply()
                waiting.append(word)
                exception = word == "with"
            else:
                if not exception:
                    names.add(family(word))
                values.append(GRADES.get(family(word), UNKNOWN_GRADE))
                exception = False
        while waiting:
            apply()
        return names, values[0] if len(values) == 1 else None
    except (IndexError, KeyError):
        return names, None


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*PHRASES, *NOTICES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str | None) -> tuple:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score`` of one text."""
    tokens = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
    line = f" {b' '.join(tokens).decode('utf-8', 'replace')} "
    places, base, labels, tagged = [], set(), set(), False
    at = word = 0
    for end, phrase in _automaton().iter(line):
        if phrase in PHRASES:
            start = end - len(phrase) - 1
            word += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
            at = start
            places.append(word)
            base.add(PHRASES[phrase])
        tagged |= phrase == TAG
        labels.add(PHRASES.get(phrase) or NOTICES.get(phrase))
    labels.discard(None)
    grades, named = [], set()
    if tagged:
        for expression in TAG_TEXT.findall(text):
            names, grade = evaluate(expression)
            named |= names
            grades.append(UNKNOWN_GRADE if grade is None else grade)
    if len(labels | named) > 1:
        labels.discard("proprietary")  # open licences reserve all other rights in the same words
    grades += [GRADES[x] for x in labels]
    labels |= named
    return (len(tokens), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), max(grades, default=0.0))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence findings of every row.

    ``n_words``; ``n_base`` places of the counted phrases, with the ``first_word``
    and ``last_word`` at which one starts (null without any); ``base_labels`` of
    those phrases; ``labels`` of all notices and tags; ``score``, how
    restrictive the strictest of them is (0 without any). Null and empty texts
    have no words and no labels; repeated rows get equal results.
    """
    kinds = ("n_words long, n_base long, first_word long, last_word long, "
             "base_labels string, labels string, score double")

    @F.pandas_udf(kinds)
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([scan(t) for t in texts], columns=[k.split()[0] for k in kinds.split(", ")])
        return rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return documents.select("doc_id", of("text").alias("found")).select("doc_id", "found.*")
