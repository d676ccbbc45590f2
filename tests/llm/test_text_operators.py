"""Text operators against plain Python versions, on small rows made up for the tests."""

import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from regimenflow.llm import (bpe, decontamination, html_text, licenses, line_dedup, quality, secrets, simhash,
                             token_counts, toxicity)
from regimenflow.llm.components import connected_components

DOCS = "doc_id long, text string, source string, print string, ratios int"
PROSE = "the quick brown fox jumps over the lazy dog while seven wizards mix very strong potions in old pots".split()


def frame(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "x", 1) for i, t in enumerate(texts)], DOCS)


def prose(rng, n):
    return " ".join(rng.choice(PROSE) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base = [prose(rng, n) for n in (5, 40, 60, 80, 300)]
    return [None, "", " \t\n ", "one", *base, base[2], base[4], "word " * 20_000, "naïve 日本語 😀\n\nÉtude  x\t'll"]


def test_repeated_words_match_brute_force(spark, texts):
    def counted(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        hit = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(8)} if len(w) < 5000 else w
        return len(w), len(hit)
    texts = [*texts, "a b c d e f g h i " * 3, "x " * 9]
    got = {r["doc_id"]: (r["n_words"], r["n_repeat_words"]) for r in quality.measure(frame(spark, texts)).collect()}
    assert got == {i: counted(t) for i, t in enumerate(texts)}


def test_quality_keeps_trusted_style_and_drops_other(spark):
    rng = random.Random(2)
    rows = [prose(rng, 60) for _ in range(40)] + [re.sub(r"(\w+)", r"\1!!", prose(rng, 60).upper()) for _ in range(10)]
    labels = spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.score_quality(frame(spark, rows), labels).where("kept").collect()}
    assert kept == set(range(40))


def test_trie_links_match_all_pairs():
    import numpy as np
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = np.unique([int(s) ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, 7)))) for s in seeds
                        for _ in range(12)]).astype(np.uint64)
    want = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints))
            if int(prints[i] ^ prints[j]).bit_count() <= 4}
    got = {(int(a), int(b)) for i, j in simhash.trie_links(prints, 0, 4) for a, b in zip(i, j)}
    assert got == want


def test_near_duplicates_match_all_pairs(spark, texts):
    rng = random.Random(4)
    long = prose(rng, 400).split()
    copies = [" ".join([*long[:k], "changed", *long[k + 1:]]) for k in range(0, 400, 40)]
    texts = [*texts, *copies]
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4)
                 for i in range(len(texts))]
    assert {i: r["component_id"] for i, r in rows.items()} == dict(enumerate(group))
    assert all(rows[i]["fingerprint"] == f"{p:016x}" for i, p in enumerate(prints))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(201, 200)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {got[i] for i in range(1, 101)} == {0} and got[201] == 200


def test_leaks_are_found_with_changed_words(spark):
    rng = random.Random(5)
    item = prose(rng, 30).split()
    changed = [*item]
    changed[10] = changed[20] = "other"
    docs = frame(spark, [f"before {' '.join(item)} after", f"x y {' '.join(changed)}", prose(rng, 80), None, ""])
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["first_word"], r["n_equal"]) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(0, 7, 1, 30), (1, 7, 2, 28)}


def test_excerpts_of_items_are_found_inside_other_text(spark):
    rng = random.Random(9)
    item = prose(rng, 90).split()
    other = lambda n: " ".join(f"own{rng.randrange(10 ** 6)}" for _ in range(n))
    docs = frame(spark, [f"{other(30)} {' '.join(item[40:60])} {other(30)}",
                         f"{other(9)} {' '.join(item[5:25])} {other(40)} {' '.join(item[65:82])} {other(9)}",
                         f"{other(30)} {' '.join(item[40:49])} {other(30)}"])
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = {(r["doc_id"], r["first_word"], r["n_equal"]) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(0, -10, 20), (1, 4, 20)}


def test_short_items_are_found_whole(spark):
    items = ["Who wrote this old book", "the answer is", "one two three four five six seven", "", None,
             "a b c d e f g h"]
    texts = ["so who wrote this\nold book then", "who wrote this very old book", "the answer is", "the answer is here",
             "x one two three four five six seven one two three four five six seven", "a b c d e f g h", "", None]
    rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = {(i, k) for i, text in enumerate(texts) for k, item in enumerate(items) if text and item
            and (f" {item.lower()} " in f" {' '.join(text.split())} " if len(item.split()) > 3 else item == text)}
    got = [(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(frame(spark, texts), rows).collect()]
    assert len(got) == len(want) == 4 and set(got) == want


def test_like_stretch_matches_all_stretches(spark):
    rng = random.Random(10)
    rows = [[rng.random() < share for _ in range(rng.randrange(1, 40))] for share in (0.3, 0.6, 0.8, 0.9) for _ in range(25)]
    got = spark.createDataFrame([(r,) for r in rows], "same array<boolean>").select(
        "same", decontamination.like_stretch(F.col("same")).alias("best")).collect()
    for same, best in got:
        assert tuple(best) == max((sum(same[i:j]), j - i) for i in range(len(same) + 1) for j in range(i, len(same) + 1)
                                  if 5 * sum(same[i:j]) >= 4 * (j - i))


def test_lines_keep_the_earliest(spark):
    line = "this line has ten words and a few more of them"
    docs = frame(spark, [f"first\n{line}", f"{line.replace('ten', 'eleven')}\n\nown text", f"new\n{line} too\nfirst",
                         None, "", f"{line.replace('ten words', 'no letters')}", "a b c", "a b d"])
    got = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(docs).collect()}
    assert got == {0: f"first\n{line}", 1: "\nown text", 2: "new", 3: None, 4: "",
                   5: line.replace("ten words", "no letters"), 6: "a b c", 7: "a b d"}


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_longer_lines_may_be_more_words_apart(spark):
    rng = random.Random(14)
    lines = []
    for n in (9, 10, 19, 25, 39, 40, 41, 60, 90, 150):
        line = prose(rng, n).split()
        lines.append(line)
        for edits in (1, 2, 3, 6, 12):
            changed = [*line]
            at = n // 2 - edits // 2  # all in one place, so that a piece stays equal
            changed[at:at + edits - rng.randrange(2)] = [f"new{rng.randrange(10 ** 6)}" for _ in range(edits)]
            lines.append(changed)
    want = {i for i, line in enumerate(lines) if any(
        line == other or min(len(line), len(other)) >= 10
        and word_edits(line, other) <= max(1, min(len(line), len(other)) // 10) for other in lines[:i])}
    docs = frame(spark, [" ".join(line) for line in lines]).withColumn("kept", F.lit(1)).withColumn("row", F.lit(2))
    cut = line_dedup.dedup_lines(docs)
    assert cut.columns == [*docs.columns, "n_removed_lines"]
    assert {r["doc_id"] for r in cut.where("n_removed_lines = 1 and text = ''").collect()} == want


@pytest.mark.parametrize("compared", [0, 50])
def test_every_line_within_the_edit_bound_goes(spark, monkeypatch, compared):
    monkeypatch.setattr(line_dedup, "COMPARED_LINES", compared)
    rng = random.Random(15)
    lines = []
    for n in (10, 15, 19, 20, 21, 29, 30, 33, 40, 44, 58, 90, 99, 120):
        line = prose(rng, n).split()
        edits = max(1, n // 10)
        lines.append([f"other{k}" if k > 6 else word for k, word in enumerate(line)])  # the earliest with the same beginning
        lines.append(line)
        for kind in ("change", "add", "drop", "mix"):
            changed = [*line]
            for k in reversed(range(edits)):  # spread evenly, so that what stays equal is as short as can be
                at = (k + 1) * n // (edits + 1)
                what = rng.choice(("change", "add", "drop")) if kind == "mix" else kind
                changed[at:at + (what != "add")] = [f"new{rng.randrange(10 ** 6)}"] * (what != "drop")
            lines.append(changed)
    want = {i for i, line in enumerate(lines) if any(
        min(len(line), len(other)) >= 10
        and word_edits(line, other) <= max(1, min(len(line), len(other)) // 10) for other in lines[:i])}
    cut = line_dedup.dedup_lines(frame(spark, [" ".join(line) for line in lines]))
    assert {r["doc_id"] for r in cut.where("n_removed_lines = 1").collect()} == want


def test_secret_places(spark):
    # Credentials made up for the test.
    texts = ["é token: abcdef12 and PASSWORD='short' password: token: abcdef12", "AKIA" + "Q1" * 9, "0a" * 15, None, "",
             "nothing here"]
    want = []
    for text in texts:
        found = []
        for place, (kind, pattern, group, least) in enumerate(secrets.PATTERNS):
            found += [(m.start(), place, kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        want.append([(kind, start, end) for start, _, kind, end in sorted(found)])
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["base"]]
           for r in secrets.find_secrets(frame(spark, texts)).collect()}
    assert got == dict(enumerate(want))


def test_random_strings_need_no_digits(spark):
    # Keys made up for the test.
    rng = random.Random(13)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    keys = ["".join(rng.choices(letters, k=k)) for k in (16, 20, 24, 40) for _ in range(5)]
    keys += [key[:7] + "4" + key[8:] for key in keys]
    ordinary = ["strongpotionsoverthelazy", "thequickoverthelazydogs", "1234567812345678", "wizards-mix-the-strong-potions"]
    plain = [" ".join(rng.choices(PROSE, k=60)) for _ in range(30)]
    texts = [*(f"{' '.join(rng.choices(PROSE, k=20))} {value} end" for value in [*keys, *ordinary]), *plain]
    got = {r["doc_id"]: [s["value"] for s in r["spans"]] for r in secrets.find_secrets(frame(spark, texts)).collect()}
    assert got == {i: [keys[i]] if i < len(keys) else [] for i in range(len(texts))}


def test_bpe_puts_long_documents_together_whole(spark):
    ranks = bpe.token_ranks(os.environ["TOKENIZER_DIR"])
    long = ["", "one two", "a bc " * (bpe.SLICE_WORDS // 2 + 7), None, "three", "x y " * (bpe.SLICE_WORDS // 3), "end"]
    rows = bpe.decode(bpe.encode(frame(spark, long).coalesce(1), ranks), ranks).collect()
    assert {r["doc_id"]: bytes(r["bytes"]).decode() for r in rows} == {i: t or "" for i, t in enumerate(long)}


def test_license_expressions_and_notices():
    assert licenses.evaluate("MIT OR (Apache-2.0 AND GPL-2.0 WITH Classpath-exception-2.0)") == (
        {"mit", "apache-2", "gpl"}, 0.1)
    assert licenses.evaluate("MIT AND") == ({"mit"}, None)
    assert licenses.scan("x Under the MIT License, cc-by-nc")[:6] == (8, 2, 1, 5, "cc-by-nc,mit", "cc-by-nc,mit")
    assert licenses.scan(None) == (0, 0, None, None, "", "", 0.0)


def test_license_expression_ends_before_prose():
    def labels(text):
        return licenses.scan(text)[5]
    assert labels("SPDX-License-Identifier: MIT OR Apache-2.0. See the LICENSE file for details") == "apache-2,mit"
    assert labels("SPDX-License-Identifier: MIT and see the file") == "mit"
    assert labels("SPDX-License-Identifier: (MIT OR LicenseRef-Own)\nand more") == "licenseref-own,mit"
    assert labels("All rights reserved. Redistribution and use in source and binary forms is fine") == "bsd"
    assert labels("(c) me. All rights reserved.") == "proprietary"


def test_many_notices_in_one_text():
    began = time.monotonic()
    found = licenses.scan("so under the mit license now " * 100_000)
    assert found[:4] == (600_000, 100_000, 1, 599_995) and time.monotonic() - began < 20


def test_many_secrets_in_one_text(spark):
    # Made-up credentials.
    text = "é token=abcdef12 " * 3_000
    found = secrets.find_secrets(frame(spark, [text, "token=ab token=abcdefg"])).orderBy("doc_id").collect()
    assert [(s["start"], s["end"]) for s in found[0]["base"]] == [(17 * i + 2, 17 * i + 16) for i in range(3_000)]
    assert [(s["start"], s["end"]) for s in found[1]["base"]] == [(9, 22)]


def test_lost_tasks_make_the_same_blocks(spark, texts):
    blocks = bpe.split_blocks(frame(spark, texts).coalesce(1), 3)
    once, again = (sorted(map(repr, blocks.collect())) for _ in range(2))
    assert once == again


def test_bpe_round_trip_and_token_counts(spark, texts):
    import tiktoken
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    ranks = bpe.token_ranks(folder)
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(frame(spark, texts), ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert list(r["ids"]) == library.encode_ordinary(texts[r["doc_id"]] or "")
        assert bytes(r["bytes"]).decode() == (texts[r["doc_id"]] or "")

    path = os.path.join(folder, "byte_bpe_50k.json")
    exact = Tokenizer.from_file(path)
    size = lambda t: len(exact.encode(t, add_special_tokens=False).ids)
    counted = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(frame(spark, texts), path).collect()}
    assert counted == {i: size(t or "") for i, t in enumerate(texts)}
    with open(path, encoding="utf-8") as file:
        table = token_counts.PrefixCounter(file.read()).table(text := "I'll say  it's   odd\n\n 'll <|endoftext|> é😀  x")
    assert [table.at(k) for k in range(len(text) + 1)] == [size(text[:k]) for k in range(len(text) + 1)]


@pytest.fixture(scope="module")
def prefix_counter():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return token_counts.PrefixCounter(file.read())


def test_prefix_counts_inside_words_of_every_kind(prefix_counter):
    from tokenizers import Tokenizer
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(11)
    pieces = ["a", "\n", " ", "\t", "'ll", "'s", "I", "!?", "...", "é", "😀", "2027", "31415926535", "<|endoftext|>", "------", "日本"]
    for text in ["a\n\nb", "!!<|endoftext|>", *("".join(rng.choices(pieces, k=14)) for _ in range(150))]:
        sizes = [len(exact.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
        table = prefix_counter.table(text)
        assert [table.at(k) for k in range(len(text) + 1)] == sizes, text
        for limit in range(sizes[-1]):
            end = next(k for k in range(len(table.parts) + 1) if table.sums[k] > limit)
            assert table.fits(limit) == max(k for k in range(table.starts[end] + 1) if sizes[k] <= limit), (text, limit)


def test_limit_inside_a_long_word_is_looked_up(prefix_counter, monkeypatch):
    class Counting:
        encoded = 0

        def _encode_single_piece(self, piece, library=prefix_counter.library):
            Counting.encoded += len(piece)
            return library._encode_single_piece(piece)

    rng = random.Random(12)
    monkeypatch.setattr(prefix_counter, "library", Counting())
    for text in ("".join(rng.choices("0123456789", k=20_000)), "".join(rng.choices("!?.,;-", k=20_000)), "\n\t " * 7_000):
        Counting.encoded = 0
        table = prefix_counter.table(text)
        size = table.fits(100)
        assert table.at(size) <= 100 < table.at(size + 1)
        assert Counting.encoded < 20 * len(text)


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(6)
    rows = [prose(rng, 40) + (" you nasty fool" if i % 5 == 0 else "") for i in range(200)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(frame(spark, rows), labels).collect()}
    assert all((got[i] >= 0.3) == (i < 200 and i % 5 == 0) for i in got)


def test_block_bounds_lose_no_neighbour():
    import numpy as np
    rng = np.random.default_rng(7)
    counts = np.where(rng.random((300, 30)) < 0.2, rng.integers(1, 4, (300, 30)), 0)
    counts[100:] = counts[100:] * (counts[100:] > 1)
    factors = rng.random(30) + 0.1
    doc, term = np.nonzero(counts)
    index = toxicity.NearestExamples({}, factors, doc, term, counts[doc, term], np.arange(300), rng.random(300) < 0.3)
    dense = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * factors
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    for k in range(60):
        scores = np.sort(np.round(dense @ dense[k], 9))[::-1][:toxicity.NEIGHBOURS]
        found = index.nearest({int(t): int(counts[k, t]) for t in np.flatnonzero(counts[k])})
        assert np.allclose([s for s, _ in found], scores[scores > 0])


def test_common_and_rare_terms_both_count():
    import numpy as np
    rng = np.random.default_rng(8)
    counts = (rng.random((300, 3_000)) < np.where(np.arange(3_000) < 50, 0.3, 0.01)).astype(int)
    doc, term = np.nonzero(counts)
    index = toxicity.NearestExamples({}, np.ones(3_000), doc, term, counts[doc, term], np.arange(300), rng.random(300) < 0.3)
    assert 0 < len(index.weights) < len(doc)  # some terms are in the matrix, some in the lists
    dense = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    texts = [dict.fromkeys(np.flatnonzero(row).tolist(), 1) for row in counts]
    for k, found in enumerate(index.all_nearest(texts)):
        scores = np.sort(np.round(dense @ dense[k], 9))[::-1][:toxicity.NEIGHBOURS]
        assert np.allclose([s for s, _ in found], scores[scores > 0])
        assert found == index.nearest(texts[k]) and found[0][0] == 1


def test_copy_of_a_toxic_example_is_toxic(spark):
    rng = random.Random(9)
    rows = [prose(rng, 40) for _ in range(60)] + ["a very special rant " + prose(rng, 20)]
    labels = spark.createDataFrame([(i, int(i == 60)) for i in range(61)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(frame(spark, rows + [rows[60]]), labels).where("doc_id = 61").first()
    assert scored["evidence"][0]["doc_id"] == 60 and abs(scored["evidence"][0]["similarity"] - 1) < 1e-6


def test_pages(spark):
    side = '<div class="sidebar"><p>Popular things, all of them here.</p></div>'
    rng = random.Random(8)
    pages = [f"<html><body><nav><a href=/>Home</a></nav>{side}<article><h1>T {i}</h1><p>{prose(rng, 30)}."
             f"<p>a &amp; b<br>c</article><footer>&copy; x</footer>" for i in range(30)]
    rows = spark.createDataFrame([(i, "u", h) for i, h in enumerate([*pages, None, ""])], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(rows).collect()}
    assert got[30] == got[31] == ""
    for i, page in enumerate(pages):
        assert got[i] == f"T {i}\n{re.search('<p>([^<]*)<p>a', page)[1]}\na & b c"


def test_deeply_nested_pages_take_linear_time():
    began = time.monotonic()
    page = html_text.Page("<h1>a<b>" * 50_000)
    assert len(page.blocks()) == 50_000 and time.monotonic() - began < 10


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    ranks = {bytes([b]): b for b in range(256)}
    for result in (quality.score_quality(docs, labels), simhash.near_duplicates(docs), secrets.find_secrets(docs),
                   decontamination.find_leaks(docs, items), line_dedup.dedup_lines(docs), licenses.scan_licenses(docs),
                   toxicity.score_toxicity(docs, labels), bpe.decode(bpe.encode(docs, ranks), ranks)):
        assert result.count() == 0
