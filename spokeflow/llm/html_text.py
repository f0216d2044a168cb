"""Main text of web pages, by a consensus of each host's pages on where it stands.

Each page scores its containers by the text they hold outside of links.  From the best
one it moves up to those around it that add more text than links, so that headings, leads
and paragraphs beside it belong to the article, and votes for the path of the last:
tags and classes from the root, without numbers.  The
votes are added up for each host in Spark.  Then every page is read again, and the
text is taken from the containers on the path that won on its host; a page without
that path uses its own best container.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.rows import add_columns
from spokeflow.session import output_path

# Quoted values may hold "<", but no match runs far beyond one, so that broken markup takes no longer than other text.
_QUOTED = "|".join(rf"{q}[^{q}<]*+(?:<[^{q}]{{0,2000}}+)?+{q}" for q in "\"'")
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^<>]*+>.*?(?:</\1\s*+>|\Z)"
    rf"|<(/?)([a-z][^\s/<>]*+)((?:[^<>\"']++|{_QUOTED})*+)>|<[!?/][^<>]*+>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_CLASS = re.compile(r"\bclass\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

#: Elements that hold others and can hold the main text.
CONTAINERS = frozenset("html body main article section div td table tbody tr center blockquote nav header footer aside form menu dialog ul ol dl".split())
#: Elements whose text runs on in the text around them.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that are never part of the main text.
CHROME = frozenset("nav header footer aside form menu dialog head button select".split())
#: Words of a class, id or role that mark menus, notices, adverts and the like.
CHROME_NAMES = frozenset(
    "ad ads banner consent footer gdpr header masthead menu modal nav navbar notice notices pagination popup related"
    " share sharing sidebar social subscribe toolbar topbar widget".split()
)
CHROME_STARTS = ("advert", "breadcrumb", "cookie", "navigation", "newsletter", "promo", "sponsor")
#: Those that mark comments, which can be longer than the article.
COMMENT_NAMES = frozenset("disqus discussion discussions replies reply respond".split())
#: First words that make a name say something else than what the element is.
_OTHER_MEANING = frozenset("category has hide is no not show tag with without".split())
_PLACES = frozenset("bottom left main page right site top".split())
#: What a header belongs to if it holds the heading of the article.
_OF_ARTICLE = frozenset("article content entry page post story".split())


@cache
def kind_of_name(name: str) -> str:
    """``comments``, ``chrome`` or nothing, by the first and the last word of a class, id or role."""
    words = re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()
    words = re.findall(r"[a-z]+", words)
    if not words or words[0] in _OTHER_MEANING or words[0] in _OF_ARTICLE and words[-1] == "header":
        return ""
    first = words[1] if words[0] in _PLACES and len(words) > 1 else words[0]
    for word in (first, words[-1]):
        if word.startswith("comment") or word in COMMENT_NAMES:
            return "comments"
        if word in CHROME_NAMES or word.startswith(CHROME_STARTS) or word.endswith("nav"):
            return "chrome"
    return ""


#: Text outside of an element named like a menu or notice, against the text in it, if the article is outside.
LEAST_SHARE = 0.1
#: Containers within each other, as browsers limit them too.
DEEPEST = 512


class Page:
    """The containers of a page, and its text in pieces, each with its container."""

    def __init__(self, source: str):
        self.parents, self.paths = [-1], [""]
        self.chrome, self.wrappers = [False], [False]  #: not main text; named like that
        self.pieces: list[tuple[int, bool, str]] = []  #: container, whether in a link, text
        open_tags, open_nodes, link, at = [""], [0], False, 0
        for m in _TOKEN.finditer(source):
            if m.start() > at:
                self.pieces.append((open_nodes[-1], link, source[at : m.start()]))
            at = m.end()
            tag = (m[3] or "").lower()
            if not tag or tag in INLINE:
                link = not m[2] if tag == "a" else link
                continue
            self.pieces.append((open_nodes[-1], link, " "))
            if tag not in CONTAINERS and tag not in CHROME:
                continue
            if m[2]:
                if tag in open_tags:
                    while open_tags.pop() != tag:
                        open_nodes.pop()
                    open_nodes.pop()
            elif not m[4].endswith("/"):
                if len(open_tags) < DEEPEST:  # deeper ones belong to the last
                    self._open(tag, m[4], open_nodes[-1])
                    open_nodes.append(len(self.parents) - 1)
                else:
                    open_nodes.append(open_nodes[-1])
                open_tags.append(tag)
                link = False
        self.pieces.append((open_nodes[-1], link, source[at:]))
        if True in self.wrappers:
            self._judge_wrappers()

    def _open(self, tag: str, attributes: str, parent: int) -> None:
        kinds = {kind_of_name(n) for m in _NAMES.finditer(attributes) for n in m[1].strip("\"'").split()} if attributes else ()
        found = _CLASS.search(attributes) if attributes else None
        classes = sorted({re.sub(r"\d+", "#", c) for c in found[1].strip("\"'").lower().split()}) if found else []
        self.parents.append(parent)
        self.paths.append(f"{self.paths[parent]}/{'.'.join([tag, *classes])}")
        named = tag not in ("html", "body")
        heading = tag == "header" and ("/article" in self.paths[parent] or "/main" in self.paths[parent])
        self.chrome.append(self.chrome[parent] or tag in CHROME and tag != "form" and not heading or named and "comments" in kinds)
        self.wrappers.append(tag == "form" or named and "chrome" in kinds)

    def _judge_wrappers(self) -> None:
        """An element that holds the article is no menu or notice, whatever its name; all others so named are.

        The article is an ``article`` or ``main`` element.  Without one, an element holds the
        article if next to no text stands outside of all that are so named.
        """
        held = [0] * len(self.parents)
        for node, link, text in self.pieces:
            if not link and not self.chrome[node] and not text.isspace():
                held[node] += len(text) - text.count(" ")
        own = held.copy()
        for node in range(len(held) - 1, 0, -1):
            held[self.parents[node]] += held[node]
        cores = [n for n, p in enumerate(self.paths) if held[n] and p.rpartition("/")[2].split(".")[0] in ("article", "main")]
        outer = [0] * len(held)  # the outermost element so named around each
        for node in range(1, len(held)):
            outer[node] = outer[self.parents[node]] or (node if self.wrappers[node] else 0)
        if cores and all(outer[n] for n in cores):
            for node in cores:
                while node > 0:
                    self.wrappers[node] = False
                    node = self.parents[node]
        while not cores:
            free = sum(n for n, around in zip(own, outer) if not around)
            largest = max((n for n in range(len(held)) if outer[n] == n and n), key=held.__getitem__, default=0)
            if not largest or LEAST_SHARE * held[largest] <= free:
                break
            self.wrappers[largest] = False
            for node in range(largest, len(held)):
                if outer[node] == largest:
                    outer[node] = 0 if node == largest else outer[self.parents[node]] or (node if self.wrappers[node] else 0)
        for node in range(1, len(held)):
            self.chrome[node] |= self.chrome[self.parents[node]] or self.wrappers[node]

    def best_path(self) -> tuple[str, float]:
        """Path of the container of the main text, and the score of the best one in it."""
        plain, links = [0] * len(self.parents), [0] * len(self.parents)
        for node, link, text in self.pieces:
            if not self.chrome[node] and not text.isspace():
                (links if link else plain)[node] += len(text) - text.count(" ")
        score = [float(n) for n in plain]
        for node in range(len(score) - 1, 0, -1):
            if self.paths[node].rpartition("/")[2].split(".")[0] in ("article", "main"):
                score[node] *= 2
            score[self.parents[node]] += 0.6 * score[node]
            plain[self.parents[node]] += plain[node]
            links[self.parents[node]] += links[node]
        best = whole = above = max(range(len(score)), key=score.__getitem__)
        while above:
            above = self.parents[above]
            if plain[above] - plain[whole] > links[above] - links[whole]:
                whole = above
        return self.paths[whole], score[best]

    def text(self, path: str | None) -> str:
        """Text of the containers on a path, or of the page's own best one."""
        if path not in self.paths:
            path = self.best_path()[0]
        inside = [p == path for p in self.paths]
        for node in range(1, len(inside)):
            inside[node] |= inside[self.parents[node]]
        found = "".join(text for node, _, text in self.pieces if inside[node] and not self.chrome[node])
        return " ".join(html.unescape(found).split())


def host_of(url: Column) -> Column:
    """Host of an address, with A-Z lower-cased; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [Page(source or "").best_path() for source in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array([p for p, _ in found], pa.string()), pa.array([s > 0 for _, s in found], pa.bool_())], names=["host", "path", "full"])


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", keep_html: bool = True) -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page.

    Blocks are joined by one space, like white space inside them; character references
    are decoded.  Null and empty pages, and pages without main text, give an empty text.
    Pages without a host vote together.  ``text`` replaces a column of that name.
    """
    spark = pages.sparkSession
    hosted = pages.withColumn("_host", host_of(F.col(url_col)))
    votes = hosted.select(F.col("_host").alias("host"), F.col(html_col).alias("html")).mapInArrow(_votes, "host string, path string, full boolean").where("full")
    counted = votes.groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages"))
    winners = counted.groupBy(F.col("host").alias("_host")).agg(F.max(F.struct("pages", "path"))["path"].alias("_path"))
    path = output_path(spark, "host-paths")
    winners.write.parquet(path)  # a stored table has a known size: Spark broadcasts it only while it is small

    def compute(batches):
        for batch in batches:
            yield [[Page(source or "").text(p) for source, p in zip(batch.column(html_col).to_pylist(), batch.column("_path").to_pylist(), strict=True)]]

    known = hosted.join(spark.read.schema("_host string, _path string").parquet(path), "_host", "left")
    return add_columns(known, "text string", compute, drop=("_host", "_path", *(() if keep_html else (html_col,))))


def pages_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of all pages, with its length."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages, keep_html=False).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
