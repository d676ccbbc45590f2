"""Main text of web pages.

A page becomes a tree of block elements. Gradient-boosted trees judge each
element by its text density, links, attribute names, depth and siblings. The
choice is then made for the whole tree at once: an element can only be kept
inside kept elements, and a subtree is kept if its judgements together speak
for it. The trees are trained on pages whose authors marked the article.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Most pages to learn from, and the longest of them in characters.
TRAINING_PAGES = 100
TRAINING_CHARS = 100_000
ROUNDS = 40
DEPTH = 3
RATE = 0.3
CUTS = 12

BLOCKS = frozenset("""address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section table tbody td tfoot th thead
    tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNREAD = frozenset("head script style noscript template svg canvas iframe object button select textarea title option".split())
#: Elements that an opening tag ends, if they are open within the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("html body ul ol dl table div section article aside main nav form td th".split())
#: Words in tag names, classes, ids and roles that speak for or against main text.
FOR = frozenset("article main content story post entry body text".split())
AGAINST = frozenset("""ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments
    complementary contentinfo cookie cookies disqus footer form header masthead menu modal nav navbar navigation
    newsletter notice notification pager pagination popup promo promoted related reply replies respond share sharing
    sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split())
FEATURES = ("chars", "words", "link share", "marks per word", "chars per block", "depth", "place", "siblings",
            "share of parent", "speaks for", "speaks against", "outer for", "outer against", "paragraph", "heading", "list")


class Page(HTMLParser):
    """Block elements of a page in document order, each with its parent's number, and their text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.names, self.pieces = [-1], ["root"], [set()], []
        self.open: list[tuple[str, int]] = [("root", 0)]
        self.open_tags = Counter()
        self.unread = self.links = self.run = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            self.run += tag == "hr"
            if tag == "br":
                self.handle_data(" ")
            return
        if tag in BLOCKS:
            self._end({"p"}, HOLDERS)
        if tag in ENDS:
            self._end(ENDS[tag], HOLDERS - ENDS[tag])
        self.unread += tag in UNREAD
        self.links += tag == "a"
        number = self.open[-1][1]
        if tag in BLOCKS:
            values = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role") and tag not in ("html", "body"))
            self.parents.append(number)
            self.tags.append(tag)
            self.names.append({tag, *re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", values).lower())})
            number = len(self.tags) - 1
            self.run += 1
        self.open.append((tag, number))
        self.open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, frozenset() if tag in BLOCKS else BLOCKS)

    def _end(self, tags: set, within: frozenset) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` lies deeper."""
        if not any(self.open_tags[tag] for tag in tags):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                for tag, _ in self.open[k:]:
                    self.open_tags[tag] -= 1
                    self.unread -= tag in UNREAD
                    self.links -= tag == "a"
                    self.run += tag in BLOCKS
                del self.open[k:]
                return
            if self.open[k][0] in within:
                return

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.pieces.append((self.open[-1][1], self.run, self.links > 0, data))

    def blocks(self) -> list[tuple[int, str, int]]:
        """Element, text and linked characters of each unbroken run of text."""
        found: list[list] = []
        run = -1
        for number, at, linked, data in self.pieces:
            if at != run or found[-1][0] != number:
                found.append([number, [], 0])
                run = at
            found[-1][1].append(data)
            found[-1][2] += linked * len(data.strip())
        texts = ((number, " ".join("".join(parts).split()), linked) for number, parts, linked in found)
        return [x for x in texts if x[1]]


def features(page: Page, blocks: list[tuple[int, str, int]]) -> np.ndarray:
    """One row of ``FEATURES`` for each element."""
    n = len(page.tags)
    chars, tokens, linked, marks, runs, depth = np.zeros((6, n))
    for number, text, links in blocks:
        for column, value in ((chars, len(text)), (tokens, text.count(" ") + 1), (linked, links),
                              (marks, sum(map(text.count, ".,;:!?"))), (runs, 1)):
            column[number] += value
    parents = page.parents
    for k in range(n - 1, 0, -1):
        for column in (chars, tokens, linked, marks, runs):
            column[parents[k]] += column[k]
    children = np.zeros(n)
    place = np.zeros(n)
    good = np.array([len(x & FOR) > 0 for x in page.names], float)
    bad = np.array([len(x & AGAINST) > 0 for x in page.names], float)
    outer_good, outer_bad = np.zeros(n), np.zeros(n)
    for k in range(1, n):
        p = parents[k]
        place[k] = children[p]
        children[p] += 1
        depth[k] = depth[p] + 1
        outer_good[k] = max(outer_good[p], good[p] * (page.tags[p] != "body"))
        outer_bad[k] = max(outer_bad[p], bad[p])
    up = np.maximum(parents, 0)
    tag = np.array(page.tags)
    return np.column_stack([
        np.log1p(chars), np.log1p(tokens), linked / np.maximum(chars, 1), marks / np.maximum(tokens, 1),
        np.log1p(chars / np.maximum(runs, 1)), depth, place / np.maximum(children[up], 1), children[up],
        chars / np.maximum(chars[up], 1), good * (tag != "body"), bad, outer_good, outer_bad, tag == "p",
        np.char.startswith(tag, "h") & (np.char.str_len(tag) == 2), np.isin(tag, ["li", "ul", "ol", "dl", "table"])])


class BoostedTrees:
    """Gradient-boosted regression trees for two classes, of fixed depth."""

    def __init__(self, rows: np.ndarray, wanted: np.ndarray):
        self.base = float(np.log((wanted.sum() + 1) / (len(wanted) - wanted.sum() + 1)))
        self.trees: list[tuple] = []
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, CUTS + 2)[1:-1])) for c in rows.T] if len(rows) else []
        below = [(k, cut, rows[:, k] <= cut) for k, column in enumerate(cuts) for cut in [*column, 0.0, 0.5]]
        scores = np.full(len(rows), self.base)
        for _ in range(ROUNDS if len(rows) else 0):
            chance = 1 / (1 + np.exp(-scores))
            tree = self._grow(below, wanted - chance, chance * (1 - chance), np.ones(len(rows), bool), DEPTH)
            self.trees.append(tree)
            scores += self._apply(tree, rows)

    def _grow(self, below: list, slope: np.ndarray, curve: np.ndarray, here: np.ndarray, depth: int) -> tuple:
        gain = lambda side: slope[side].sum() ** 2 / (curve[side].sum() + 1.0)
        if depth and here.sum() > 20:
            best = max(below, key=lambda s: gain(here & s[2]) + gain(here & ~s[2]))
            if gain(here & best[2]) + gain(here & ~best[2]) > gain(here) + 1e-6:
                return (best[0], best[1], self._grow(below, slope, curve, here & best[2], depth - 1),
                        self._grow(below, slope, curve, here & ~best[2], depth - 1))
        return (RATE * slope[here].sum() / (curve[here].sum() + 1.0),)

    def _apply(self, tree: tuple, rows: np.ndarray) -> np.ndarray:
        if len(tree) == 1:
            return np.full(len(rows), tree[0])
        return np.where(rows[:, tree[0]] <= tree[1], self._apply(tree[2], rows), self._apply(tree[3], rows))

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return self.base + sum((self._apply(tree, rows) for tree in self.trees), np.zeros(len(rows)))


def choose(page: Page, odds: np.ndarray) -> np.ndarray:
    """Which elements to keep: the choice of greatest total log-odds in which kept elements have kept parents."""
    worth = odds.copy()
    for k in range(len(worth) - 1, 0, -1):
        worth[page.parents[k]] += max(worth[k], 0.0)
    keep = np.zeros(len(worth), bool)
    for k, parent in enumerate(page.parents):
        keep[k] = page.tags[k] in ("root", "html", "body") or keep[parent] and worth[k] > 0
    return keep


def unmarked(html: str) -> str:
    """The page without its authors' marks: sections become plain ``div`` elements named by their role."""
    names = {"article": "", "main": "", "nav": "menu", "footer": "footer", "aside": "sidebar", "header": "header"}
    def plain(tag: re.Match) -> str:
        name = names[tag[2].lower()]
        return "</div>" if tag[1] else f'<div class="{name}">' if name else "<div>"
    return re.sub(r"<(/?)(article|main|nav|footer|aside|header)\b[^>]*>", plain, html, flags=re.IGNORECASE)


def dressed(html: str, rng: np.random.Generator) -> str:
    """The page with links in its prose and side matter in and around its article.

    The side matter repeats the article's own paragraphs, so its names and
    place give it away, not its style.
    """
    article = re.search(r"<(article|main)\b[^>]*>(.*)</\1>", html, re.DOTALL | re.IGNORECASE)
    prose = re.findall(r"<p>[^<]+", article[2]) if article else []
    if not prose:
        return html
    names = sorted(AGAINST)

    def side() -> str:
        some = "".join(f"{prose[k]}</p>" for k in rng.integers(0, len(prose), rng.integers(1, 4)))
        title = "<h2>More</h2>" if rng.random() < 0.5 else ""
        return f'<div class="{names[rng.integers(0, len(names))]}">{title}{some}</div>'

    def linked(text: re.Match) -> str:
        return re.sub(r"\w+", lambda w: f"<a>{w[0]}</a>" if rng.random() < 0.05 else w[0], text[0])

    parts = re.split(r"(?=<p>)", re.sub(r"(?<=<p>)[^<&]+", linked, article[2]))
    parts.insert(int(rng.integers(1, len(parts) + 1)), side())
    begin, end = article.span(2)
    before, after = html[:article.start()], html[article.end():]
    return f"{before}{side()}{html[article.start():begin]}{''.join(parts)}{html[end:article.end()]}{side()}{after}"


def train(pages: list[str]) -> BoostedTrees:
    """Learn from pages that mark their article; each is also shown dressed up and without the marks."""
    rows, wanted = [np.zeros((0, len(FEATURES)))], [np.zeros(0)]
    rng = np.random.default_rng(0)
    for html in [x for page in pages for x in (page, dressed(page, rng))]:
        page = Page(html)
        inside = [False]
        for k in range(1, len(page.tags)):
            inside.append((inside[page.parents[k]] or page.tags[k] in ("article", "main")) and not page.names[k] & AGAINST)
        if not any(inside):
            continue
        for seen in (page, Page(unmarked(html))):
            found = features(seen, seen.blocks())
            if len(found) == len(inside):
                part = np.array([t not in ("root", "html", "head", "body") for t in page.tags])
                rows.append(found[part])
                wanted.append(np.array(inside, float)[part])
    return BoostedTrees(np.concatenate(rows), np.concatenate(wanted))


def main_text(page: Page, blocks: list[tuple[int, str, int]], odds: np.ndarray) -> str:
    keep = choose(page, odds)
    return "\n".join(text for number, text, _ in blocks if keep[number])


def extract_text(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row.

    Blocks are joined by line breaks in page order; white space within a block
    becomes one space. Null and empty pages, and pages without main text, give
    an empty text. Repeated rows get equal texts. The model is learned from at
    most ``training_pages`` pages of at most ``TRAINING_CHARS`` characters,
    chosen by hash before any page is fetched; without any marked page, nothing speaks against an element
    and all text is kept.
    """
    marked = pages.where(F.length("html") <= TRAINING_CHARS).where(F.lower("html").rlike("<(article|main)[ >]"))
    name = F.xxhash64("html")
    chosen = [row[0] for row in marked.select(name.alias("name")).distinct().orderBy("name").limit(training_pages).collect()]
    sample = pages.where(name.isin(chosen)).select("html").distinct().orderBy(name, "html").limit(training_pages)
    model = pages.sparkSession.sparkContext.broadcast(train([row[0] for row in sample.collect()]))

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        read = [Page(t or "") for t in texts]
        blocks = [p.blocks() for p in read]
        sizes = np.cumsum([len(p.tags) for p in read])[:-1]
        odds = model.value.log_odds(np.concatenate([features(p, b) for p, b in zip(read, blocks)]))
        return pd.Series([main_text(p, b, o) for p, b, o in zip(read, blocks, np.split(odds, sizes))])

    return pages.select("page_id", "url", of("html").alias("text"))
