"""The main text of web pages, separated from what surrounds it by a minimum cut.

A page is read as a row of text blocks.  What a block costs as boilerplate or as content has two
parts: marks in the markup (an article element, a navigation bar, a class named "sidebar") and
the look of the text (length, links, sentences).  How much the look tells is learned from the
table itself: blocks whose markup names their role teach the classifier that judges the others.

These costs are the capacities from each block to the two ends of a flow network.  Blocks that
follow one another, or share a parent element, are tied the more strongly the closer they stand in
the document tree.  The cheapest cut keeps whole passages together, so a short paragraph
between long ones stays and a long advert between menus goes.

Defined results for odd input: null and empty pages, and pages without main text, give an empty
text; broken markup is read as browsers read it as far as its blocks go; equal pages get equal
texts; a tie between content and boilerplate is boilerplate; a page of any length is read whole,
one at a time; other columns are carried along and never read.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html import unescape
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, a tag with its attributes, or another declaration; broken ones reach to the end.
TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([A-Za-z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)|[!?/][^>]*(?:>|\Z))""", re.S)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I)
#: Elements whose content is no markup.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("iframe", "noscript", "script", "style", "textarea", "title")}

#: Elements that start a block of their own.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split())
BREAKS = frozenset(["br", "hr"])
#: Elements whose text is not shown, or belongs to a control.
UNSEEN = frozenset("button object option select svg template".split())
#: An element that starts inside one of these, directly, ends it.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

#: Elements and words of class and id attributes that name a role.  Nothing inside ``NEVER`` is
#: main text; inside ``ASIDE`` it can be, if an article starts there.
NEVER = frozenset("""ad ads advert advertisement adverts aside comment comments disqus footer menu nav promo sponsor
    sponsored""".split())
ASIDE = frozenset("""alert banner breadcrumb breadcrumbs consent cookie cookies dialog form header login modal navbar navigation
    newsletter notice notices overlay pagination popup related search share sharing sidebar signup social subscribe teaser
    toolbar widget widgets""".split())
CONTENT = frozenset("article content entry main post story".split())

#: Costs of a block that a mark settles: a named role, and a word that only hints at content.
NAMED, HINTED = 6.0, 3.0
#: Cost of parting two blocks that are siblings; it falls with the square of their distance.
TIE = 1.0

#: Weights of the look before anything is learned: constant, doublings of length, share of
#: linked text, sentence end.
FIRST_GUESS = np.array([-2.0, 0.6, -4.0, 1.0])


class Element:
    __slots__ = ("tag", "mark", "final", "last")

    def __init__(self, tag: str, mark: float = 0.0, final: bool = False):
        self.tag, self.mark, self.final, self.last = tag, mark, final, -1


class Reader:
    """Splits one page into ``texts`` with their ``looks`` (length, links, sentence end), ``marks``
    and ``ties`` (earlier block, block, strength)."""

    def __init__(self, html: str):
        self.texts, self.looks, self.marks, self.ties = [], [], [], []
        self.open, self.count = [Element("")], Counter()
        self.parts, self.linked, self.links, self.unseen = [], 0, 0, None
        self.depth_before = self.lowest = 0
        at = 0
        while found := TAG.search(html, at):
            self.read_text(html[at:found.start()])
            at, tag = found.end(), (found[2] or "").lower()
            if found[1]:
                self.end_tag(tag)
            elif tag in RAW:
                end = RAW[tag].search(html, at)
                at = end.start() if end else len(html)
            elif tag:
                self.start_tag(tag, found[3])
        self.read_text(html[at:])
        self.end_block()

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            i, text, depth = len(self.texts), " ".join(words), len(self.open)
            self.texts.append(text)
            self.looks.append((min(len(words), 1023).bit_length(), round(4 * min(1, self.linked / len(text))), text[-1] in ".!?…:;\"'”»"))
            self.marks.append(self.open[-1].mark)
            parent = self.open[-2 if depth > 1 else -1]
            if i:
                apart = max(1, self.depth_before + depth - 2 * min(self.lowest, depth))
                self.ties.append((i - 1, i, 4 * TIE / apart ** 2))
                if 0 <= parent.last < i - 1:
                    self.ties.append((parent.last, i, TIE))
            parent.last = i
            self.depth_before = self.lowest = depth
        self.parts, self.linked = [], 0

    def leave(self) -> None:
        self.count[self.open.pop().tag] -= 1
        self.lowest = min(self.lowest, len(self.open))

    def start_tag(self, tag: str, attributes: str) -> None:
        if self.unseen:
            return
        if tag in UNSEEN:
            self.unseen = tag
        elif tag == "a":
            self.links += 1
        elif tag in BREAKS:
            self.end_block()
        elif tag in BLOCKS:
            self.end_block()
            while self.open[-1].tag in ENDS.get(tag, ()) or self.open[-1].tag == "p":
                self.leave()
            self.links = 0
            self.open.append(role(self.open[-1], tag, attributes))
            self.count[tag] += 1

    def end_tag(self, tag: str) -> None:
        if self.unseen:
            self.unseen = None if tag == self.unseen else self.unseen
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif self.count[tag]:
            self.end_block()
            while self.open[-1].tag != tag:
                self.leave()
            self.leave()

    def read_text(self, text: str) -> None:
        if text and not self.unseen:
            self.parts.append(unescape(text))
            if self.links:
                self.linked += len(self.parts[-1])


def role(parent: Element, tag: str, attributes: str) -> Element:
    """The element ``tag`` inside ``parent``, with the mark that its own names or its parent give."""
    if parent.final or tag in ("html", "body"):
        return Element(tag, parent.mark, parent.final)
    words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", " ".join(NAMES.findall(attributes)))} if attributes else set()
    content = not words.isdisjoint(CONTENT)
    if tag in ("article", "main"):
        return Element(tag, -NAMED, True) if not content and not words.isdisjoint(NEVER) else Element(tag, NAMED)
    if tag in NEVER or not words.isdisjoint(NEVER):
        return Element(tag, -NAMED, True)
    if tag == "header" and parent.mark > 0 or content and not words.isdisjoint(ASIDE):
        return Element(tag, parent.mark)
    if tag in ASIDE or not words.isdisjoint(ASIDE):
        return Element(tag, -NAMED)
    return Element(tag, max(parent.mark, HINTED) if content else parent.mark)


def keep_blocks(costs: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which blocks are content in the cheapest cut.  A positive cost is saved by keeping a block, a
    negative one by dropping it, and each tie is paid if it parts two blocks.

    A block whose cost outweighs all its ties is settled at once and passes its ties on as costs,
    which changes no cheapest cut.  Only what is left goes through the flow network."""
    near: list[dict[int, float]] = [{} for _ in costs]
    for a, b, strength in ties:
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + strength
    costs, keep = list(costs), [None] * len(costs)
    waiting = deque(range(len(costs)))
    while waiting:
        i = waiting.popleft()
        if keep[i] is None and abs(costs[i]) >= sum(near[i].values()):
            keep[i] = costs[i] > 0
            for j, strength in near[i].items():
                del near[j][i]
                costs[j] += strength if keep[i] else -strength
                waiting.append(j)
            near[i] = {}
    rest = [i for i, k in enumerate(keep) if k is None]
    if rest:
        kept = source_side(costs, near, rest)
        for i in rest:
            keep[i] = i in kept
    return keep


def source_side(spare: list[float], room: list[dict[int, float]], nodes: list[int]) -> set[int]:
    """Maximum flow from nodes with a positive ``spare`` to those with a negative one along
    ``room`` (capacities by neighbour), by shortest paths; both are used up.  Returns the nodes
    that can still be reached from a positive one: the content side of the minimum cut."""
    least = 1e-9
    while True:
        steps = {i: 0 for i in nodes if spare[i] < -least}
        queue = deque(steps)
        while queue:
            i = queue.popleft()
            for j in room[i]:
                if j not in steps and room[j][i] > least:
                    steps[j] = steps[i] + 1
                    queue.append(j)
        starts = [i for i in nodes if spare[i] > least and i in steps]
        if not starts:
            break
        onward = {i: iter(room[i]) for i in steps}
        for start in starts:
            path = [start]
            while path and spare[start] > least:
                i = path[-1]
                if spare[i] < -least:
                    flow = min(spare[start], -spare[i], *(room[a][b] for a, b in zip(path, path[1:])))
                    spare[start] -= flow
                    spare[i] += flow
                    for a, b in zip(path, path[1:]):
                        room[a][b] -= flow
                        room[b][a] += flow
                    onward |= {a: chain([b], onward[a]) for a, b in zip(path, path[1:]) if room[a][b] > least}
                    path = [start]
                    continue
                for j in onward[i]:
                    if room[i][j] > least and steps.get(j, -1) == steps[i] - 1:
                        path.append(j)
                        break
                else:
                    path.pop()
    reached = {i for i in nodes if spare[i] > least}
    queue = deque(reached)
    while queue:
        i = queue.popleft()
        for j, free in room[i].items():
            if free > least and j not in reached:
                reached.add(j)
                queue.append(j)
    return reached


def look_inputs(looks: list[tuple[int, int, bool]]) -> np.ndarray:
    return np.array([(1, length, links / 4, sentence) for length, links, sentence in looks], float).reshape(-1, 4)


def learn_looks(pages: DataFrame, strength: float = 1.0) -> np.ndarray:
    """Weights of the look: a logistic regression over the blocks of all ``pages`` (html) whose
    markup names their role, drawn towards the first guess, which stays without blocks of both
    roles.  Spark counts the blocks by look and role: the driver sees a few hundred counts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for batch in batches:
            for html in batch["html"]:
                page = Reader(html or "")
                seen.update((*look, mark > 0) for look, mark in zip(page.looks, page.marks) if abs(mark) == NAMED)
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["length", "links", "sentence", "content", "n"])

    cells = (pages.select("html").mapInPandas(count, "length int, links int, sentence boolean, content boolean, n long")
             .groupBy("length", "links", "sentence", "content").agg(F.sum("n").alias("n"))
             .orderBy("length", "links", "sentence", "content").toPandas())
    x = look_inputs(list(zip(cells["length"], cells["links"], cells["sentence"])))
    content, n = cells["content"].to_numpy(bool), cells["n"].to_numpy(float)
    if content.all() or not content.any():
        return FIRST_GUESS
    # Both roles weigh the same, however many blocks either has.
    for side in (content, ~content):
        n[side] *= 100 / max(100, n[side].sum())
    weights = FIRST_GUESS.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (n * (content - p)) - strength * (weights - FIRST_GUESS)
        weights += np.linalg.solve((x.T * (n * p * (1 - p))) @ x + strength * np.eye(4), slope)
    return weights


def main_text(html: str | None, weights: np.ndarray) -> str:
    page = Reader(html or "")
    costs = look_inputs(page.looks) @ weights + np.array(page.marks)
    return " ".join(text for text, keep in zip(page.texts, keep_blocks(costs.tolist(), page.ties)) if keep)


def extractor(weights: np.ndarray):
    """A column function: the main text of a column of pages."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(html, weights) for html in pages], dtype=object)
    return extract


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with their main text as the column ``text``, which it replaces if there is one."""
    weights = learn_looks(pages.select(F.col(html).alias("html")))
    return pages.withColumn(text, extractor(weights)(F.col(html)))
