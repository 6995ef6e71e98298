"""Main text of web pages: the best-scoring contiguous region of a page.

A page is read as a sequence of words and tags. Tags cost a little; words earn
or cost what labelled pages say about the element that they stand in. Labelled
pages are those whose authors marked the content with ``article`` or ``main``.
One linear scan finds the region with the highest sum.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled pages that weights are learned from, at most.
SAMPLE_PAGES = 2000

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|select|title|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][^\s/<>]*)(?P<rest>(?:[^<>"']|"[^"<]*"|'[^'<]*')*+)(?:>|\Z)
    |<[!?][^<>]*>?
    |(?P<text>[^<]+|<)""", re.S | re.I | re.X)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPLIT = re.compile(r"[^a-z]+")

# Elements that hold other elements; only these give words their context.
_HOLDERS = frozenset("article aside body details dialog div dl fieldset figure footer form header html main menu nav ol section table ul".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
                    "sub sup time tt u var wbr".split())
_CONTENT = frozenset("article main content post entry story".split())
_OTHER = frozenset("ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments cookie cookies dialog footer form "
                   "header menu nav navbar navigation newsletter notice popup promo related share sidebar social sponsored subscribe".split())

# Elements by which authors mark the content; everything in them is content but adverts and the like.
_MARKS = frozenset(("article", "main"))

# The context of adverts and the like inside content: left out, but the region goes on after them.
_SKIPPED = "-"


@dataclass(frozen=True)
class PageWeights:
    """What a word earns by its context, at least ``marked`` inside ``article`` or ``main``, and what a tag costs."""

    contexts: dict[str, float] = field(default_factory=dict)
    tag: float = -0.25
    marked: float = 4.0

    def word(self, context: str, marked: bool = False) -> float:
        """Contexts that were not learned go by the names of the element."""
        if context == _SKIPPED:
            return 0.0
        if marked:
            return max(self.marked, self.word(context))
        if context not in self.contexts:
            names = set(_SPLIT.split(context))
            return -4.0 if names & _OTHER else 4.0 if names & _CONTENT else 1.0
        return self.contexts[context]


def read_page(page: str) -> list[tuple[tuple[str, bool], str | None, bool]]:
    """The page as ((context, whether inside marked content), text or None for a tag, whether a new block begins)."""
    found, holders = [], [("", ("", False))]
    for token in _TOKEN.finditer(page):
        if text := token["text"]:
            found.append((holders[-1][1], html.unescape(text), False))
        elif name := (token["name"] or "").lower():
            if name == "br":
                found.append((holders[-1][1], " ", False))
            elif name in _HOLDERS and token["end"]:
                depth = next((i for i in range(len(holders) - 1, 0, -1) if holders[i][0] == name), len(holders))
                del holders[depth:]
            elif name in _HOLDERS:
                own = " ".join([name, *(part.lower() for match in _NAMED.findall(token["rest"]) for part in match if part)])
                # Plain boxes belong to what they stand in, and everything inside a menu or an advert is part of it.
                within, marked = holders[-1][1]
                plain = own in ("div", "section", "ul", "ol", "table", "dl", "figure")
                around = set(_SPLIT.split(within))
                if within and (plain or within == _SKIPPED or around & _OTHER):
                    own = within
                elif (marked or around & _CONTENT) and set(_SPLIT.split(own)) & _OTHER:
                    own = _SKIPPED
                marked = (marked or name in _MARKS) and own != _SKIPPED and not set(_SPLIT.split(own)) & _OTHER
                holders.append((name, (own, marked)))
            found.append((holders[-1][1], None, name not in _INLINE))
    return found


def main_text(page: str, weights: PageWeights) -> str:
    """Blocks of the best region, one per line, white space reduced to single blanks."""
    parts = read_page(page)
    total = best = 0.0
    start, region = 0, (0, 0)
    worth = {place: weights.word(*place) for place in {place for place, _, _ in parts}}
    for place, (context, text, _) in enumerate(parts):
        total += weights.tag if text is None else worth[context] * len(text.split())
        if total <= 0:
            total, start = 0.0, place + 1
        elif total > best:
            best, region = total, (start, place + 1)
    blocks = [[]]
    for context, text, breaks in parts[slice(*region)]:
        if breaks:
            blocks.append([])
        elif text is not None and worth[context] > 0:
            blocks[-1].append(text)
    return "\n".join(filter(None, (" ".join("".join(block).split()) for block in blocks)))


def _observe(page: str) -> tuple[dict[str, int], int]:
    """For a labelled page: +1 or -1 for each context inside or outside the content, and the longest run of tags inside."""
    words, longest, run = Counter(), 0, None
    for (context, marked), text, _ in read_page(page):
        if context == _SKIPPED:
            continue
        names = set(_SPLIT.split(context))
        inside = marked or bool(names & _MARKS) and not names & _OTHER
        if text is not None and text.strip():
            words[context] += 1 if inside else -1
            longest, run = max(longest, run or 0) if inside else longest, 0 if inside else None
        elif text is None and run is not None:
            run += 1
    return {context: 1 if balance > 0 else -1 for context, balance in words.items()}, longest


def fit_page_weights(pages: DataFrame, page: str = "html", sample_pages: int = SAMPLE_PAGES) -> PageWeights:
    """Learn from at most ``sample_pages`` pages with an ``article`` or ``main`` element, chosen by a hash of the page.

    A word earns the log odds that its context is content. The tag cost is such
    that no run of tags inside labelled content outweighs one word of it.
    """
    hashed = F.xxhash64(page)
    labelled = pages.where(F.col(page).rlike(r"(?i)<(article|main)\b")).select(hashed.alias("hash"), page)
    chosen = labelled.select("hash").distinct().orderBy("hash").limit(sample_pages)

    @F.arrow_udf("struct<contexts:map<string,int>,run:int>")
    def observe(values: pa.Array) -> pa.Array:
        seen = [_observe(value) for value in values.to_pylist()]
        return pa.array([{"contexts": list(contexts.items()), "run": run} for contexts, run in seen],
                        pa.struct([("contexts", pa.map_(pa.string(), pa.int32())), ("run", pa.int32())]))

    seen = labelled.join(F.broadcast(chosen), "hash").select(observe(F.col(page)).alias("seen"))
    rows = seen.select(F.explode("seen.contexts").alias("context", "side"), "seen.run").groupBy("context").agg(
        F.sum(F.when(F.col("side") > 0, 1).otherwise(0)).alias("inside"), F.count("*").alias("all"), F.max("run").alias("run")).collect()
    odds = {row["context"]: float(np.clip(np.log((row["inside"] + 0.5) / (row["all"] - row["inside"] + 0.5)), -6, 6)) for row in rows}
    earned = min((value for value in odds.values() if value > 0), default=1.0)
    return PageWeights(odds, -earned / (2 + max((row["run"] for row in rows), default=6)), earned)


def main_text_column(page: Column, weights: PageWeights) -> Column:
    """The main text of a page; empty for null, empty and textless pages."""
    @F.arrow_udf("string")
    def extract(values: pa.Array) -> pa.Array:
        return pa.array([main_text(value or "", weights) for value in values.to_pylist()], pa.string())

    return extract(page)
