"""Spelling variants against edit distances computed for every pair."""

from __future__ import annotations

import random

from regimenflow.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(words, ratio=10):
    """(word, form, root, n, n_near, form_n) of a dictionary of counts."""
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= ratio * words[w]:
            form[w] = best
    out = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    return out


def made_up_words(letters, count, seed):
    """Random words, most of them a few edits away from an earlier one."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(20)]
    while len(words) < count:
        w = rng.choice(words)
        at = rng.randrange(len(w) + 1)
        words.append(rng.choice([w[:at] + rng.choice(letters) + w[at:], w[:at] + w[at + 1:],
                                 w[:at] + rng.choice(letters) + w[at + 1:]]) or "x")
    return {w: 10 ** rng.randint(0, 5) for w in words}


def test_equals_all_pairs(spark):
    words = made_up_words("abéß", 600, 1)
    found = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert set(map(tuple, found.collect())) == plain_groups(words)


def test_many_words_with_one_beginning_are_searched_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", 1)
    monkeypatch.setattr(spelling, "LEAST_TOGETHER", 8)
    words = {"commonstart" + w: n for w, n in made_up_words("abc", 700, 2).items()}
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    assert spelling._cells(df).select("a", "b").distinct().count() > 1
    assert set(map(tuple, spelling.group_variants(df).collect())) == plain_groups(words)


def test_chain_of_forms_leads_to_the_commonest(spark):
    words = {"abcdefg"[:7 - i] + "x" * i: 10 ** i for i in range(5)}
    found = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert {r["root"] for r in found.collect()} == {"abcxxxx"}


def test_words_of_texts(spark):
    long_word = "y" * 5_000
    docs = spark.createDataFrame(
        [(1, "Straßen, STRAßEN Ärzte-kammer ärztekammer"), (2, None), (3, ""), (4, f"{long_word} {long_word} ab1ab Ärztekammer")],
        "doc_id long, text string")
    assert {(r["word"], r["n"]) for r in spelling.count_words(docs).collect()} == {("straßen", 2), (long_word, 2)}
    assert {r["word"] for r in spelling.count_words(docs, 7, 1).collect()} == {
        "straßen", long_word, "ärztekammer", "Ärztekammer"}


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, 5, 1), ("twice", 1, 2), ("twice", 2, 3), ("z" * 3_000, 40, 1), ("z" * 2_999, 1, 1)],
                               "word string, n long, form int")
    assert {(r["word"][:5], r["n"], r["form_n"]) for r in spelling.group_variants(df).collect()} == {
        ("twice", 3, None), ("zzzzz", 40, None), ("zzzzz", 1, 40)}
    assert spelling.group_variants(df.limit(0)).isEmpty()
