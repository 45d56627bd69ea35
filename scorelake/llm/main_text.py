"""Extract a page's main text with boosted trees over its DOM.

Pages with telling markup label themselves: what lies in an article or main element
is text, what lies in a menu, footer, advert and the like is not.  Boosted trees learn
from these how either looks, by position, density, links and siblings too, so that they
can judge pages without such markup.  A last pass over each page's tree makes the
choices consistent: whole subtrees are kept or dropped unless a part clearly differs.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorelake.llm.common import read_table, stored
from scorelake.session import work_path

# Pages whose elements the trees learn from.
TRAINING_PAGES = 1000
TREES, DEPTH = 15, 4
# What it takes, in characters times log-odds, to treat a part unlike the whole.
SPLIT_COST = 15.0

UNSEEN = {"script", "style", "noscript", "template", "title", "textarea", "select", "datalist", "option", "button", "svg",
          "annotation", "annotation-xml", "iframe", "object", "head"}
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr "
             "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot "
             "mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# A new element of the first kind ends an open one of the second.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
        "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
SCOPES = {"ul", "ol", "dl", "table", "body", "article", "main", "section", "div"}

AROUND_TAGS = {"nav", "footer", "aside", "header", "form", "menu", "dialog"}
AROUND_WORDS = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                   "copyright disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter "
                   "notice pagination popup promo promoted related replies reply respond search share sharing sidebar "
                   "signup social sponsor sponsored subscribe toolbar widget".split())
TEXT_TAGS = {"article", "main"}
TEXT_WORDS = set("article articlebody content entry main post story".split())

# Whether a part is a paragraph, a list or a table says nothing about its being main text, so
# headings alone are told from the rest.
FEATURES = ["around", "in_around", "text", "in_text", "depth", "place", "siblings", "alike", "before", "chars", "density",
            "links", "sentences", "heading"]
MARKS = 4  # the first features, which markup gives away


class Element:
    __slots__ = ("tag", "words", "parent", "parts", "tags", "linked", "chars")

    def __init__(self, tag: str, words: frozenset, parent: Element | None):
        self.tag, self.words, self.parent = tag, words, parent
        self.parts: list[Element | str] = []  # child elements and blocks of text, in order
        self.tags = self.linked = self.chars = 0


class Page(HTMLParser):
    """Builds the tree of block elements; a text run between them is a block."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("body", frozenset(), None)
        self.run: list[str] = []
        self.unseen, self.links = [], 0
        self.feed(html)
        self.close()
        self.end_run()

    def end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        self.run = []
        if text:
            self.at.parts.append(text)
            self.at.chars += len(text)

    def end(self, tags: set[str], within: set[str]) -> None:
        """Close the nearest open element of ``tags`` that isn't beyond ``within``."""
        at = self.at
        while at.parent and at.tag not in tags:
            if at.tag in within:
                return
            at = at.parent
        if at.parent:
            self.end_run()
            self.at = at.parent

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self.unseen = []
        if self.unseen:
            if tag in UNSEEN and tag not in VOID:
                self.unseen.append(tag)
            return
        if tag in UNSEEN:
            self.unseen.append(tag)
        elif tag in INLINE:
            self.at.tags += 1
            self.links += tag == "a"
            if tag == "br":
                self.run.append(" ")
        elif tag not in ("html", "body"):
            self.end_run()
            self.links = 0
            self.end(ENDS.get(tag, {"p"} | (HEADINGS if tag in HEADINGS else set())), SCOPES)
            if tag not in VOID:
                said = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
                words = frozenset(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", said).lower()))
                self.at.parts.append(new := Element(tag, words, self.at))
                self.at = new

    def handle_startendtag(self, tag, attrs):
        if tag in UNSEEN:
            return
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.unseen:
            if tag in self.unseen:
                del self.unseen[len(self.unseen) - 1 - self.unseen[::-1].index(tag):]
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE and tag not in ("html", "body"):
            self.end({tag}, set())

    def handle_data(self, data):
        if not self.unseen:
            self.run.append(data)
            if self.links:
                self.at.linked += len(data)


def around_text(e: Element, in_text: bool = False) -> bool:
    """Whether an element's own markup says that it lies around the main text."""
    return e.tag in AROUND_TAGS and not (e.tag == "header" and in_text) or bool(e.words & AROUND_WORDS)


def page_elements(html: str) -> tuple[list[Element], np.ndarray]:
    """The elements of a page, parents first, and a row of ``FEATURES`` for each."""
    elements = [Page(html).root]
    for e in elements:
        elements += [part for part in e.parts if isinstance(part, Element)]
    total = {id(e): [e.chars, e.linked, e.tags + 1, sum(p.count(". ") + p.endswith((".", "!", "?")) for p in e.parts
                                                     if isinstance(p, str))] for e in elements}
    for e in reversed(elements):
        if e.parent:
            for k, n in enumerate(total[id(e)]):
                total[id(e.parent)][k] += n
    whole = max(1, total[id(elements[0])][0])
    rows, known = [], {id(elements[0]): (0, 0, 0, 0, 0, 1, 1)}
    for e in elements:
        depth, in_around, in_text, start, place, kin, alike = known[id(e)]
        around = around_text(e, in_text)
        text = e.tag in TEXT_TAGS or bool(e.words & TEXT_WORDS)
        tags_below = Counter(p.tag for p in e.parts if isinstance(p, Element))
        below, at, k = tags_below.total(), start, 0
        for part in e.parts:
            if isinstance(part, Element):
                known[id(part)] = (depth + 1, in_around or around, in_text or text, at, k / below, below,
                                   tags_below[part.tag] / below)
                at, k = at + total[id(part)][0], k + 1
            else:
                at += len(part)
        chars, linked, tags, sentences = total[id(e)]
        rows.append((around, in_around, text, in_text, depth, place, kin, alike, start / whole, np.log1p(chars), chars / tags,
                     linked / max(1, chars), 100 * sentences / max(1, chars), e.tag in HEADINGS))
    return elements, np.array(rows, float)


def main_blocks(elements: list[Element], odds: np.ndarray) -> list[str]:
    """The blocks to keep, given each element's log-odds of being main text.

    Bottom up, each subtree is worth most if kept whole, dropped whole, or split,
    which has its price between parts that look alike: none is due where telling markup
    sets a part off.  A choice for the whole settles all below it."""
    odds_of = {id(e): o for e, o in zip(elements, odds)}
    keep, best, choice = {}, {}, {}
    for e in reversed(elements):
        own = odds_of[id(e)] * e.chars
        children = [id(p) for p in e.parts if isinstance(p, Element)]
        keep[id(e)] = own + sum(keep[c] for c in children)
        set_off = any(around_text(p) for p in e.parts if isinstance(p, Element))
        split = max(0.0, own) + sum(best[c] for c in children) - (0 if set_off else SPLIT_COST)
        best[id(e)], choice[id(e)] = max((keep[id(e)], "keep"), (0.0, "drop"), (split, "split"))

    blocks, open_ = [], [(elements[0], choice[id(elements[0])])]
    while open_:
        part, how = open_.pop()
        if isinstance(part, str):
            blocks.append(part)
        elif how == "keep":
            open_ += [(p, how) for p in reversed(part.parts)]
        elif how == "split":
            open_ += [(p, choice[id(p)]) if isinstance(p, Element) else (p, "") for p in reversed(part.parts)
                      if isinstance(p, Element) or odds_of[id(part)] > 0]
    return blocks


def page_text(html: str | None, trees: Trees | None) -> str:
    """A page's main text.  Where no part looks like it, as on very short pages, it is what
    no markup sets off."""
    elements, rows = page_elements(html or "")
    if trees is None:
        return "\n".join(main_blocks(elements, np.ones(len(rows))))
    return "\n".join(main_blocks(elements, trees.log_odds(rows))
                     or main_blocks(elements, np.where(rows[:, :2].any(axis=1), -1.0, 1.0)))


class Trees:
    """A fitted ensemble as arrays, for use within tasks."""

    def __init__(self, nodes: pd.DataFrame, weights: dict[int, float]):
        shape = nodes["treeID"].max() + 1, nodes["id"].max() + 1
        at = nodes["treeID"], nodes["id"]
        self.weights = np.array([weights[k] for k in range(shape[0])])
        for name in ("leftChild", "rightChild", "featureIndex", "threshold", "prediction"):
            table = np.zeros(shape, float if name in ("threshold", "prediction") else int)
            table[at] = nodes[name].fillna(0)
            setattr(self, name, table)

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        tree, node = np.arange(len(self.weights)), np.zeros((len(rows), len(self.weights)), int)
        while True:
            left = self.leftChild[tree, node]
            if (left <= 0).all():
                return 2 * (self.prediction[tree, node] * self.weights).sum(axis=1)
            low = np.take_along_axis(rows, self.featureIndex[tree, node], 1) <= self.threshold[tree, node]
            node = np.where(left <= 0, node, np.where(low, left, self.rightChild[tree, node]))


def learn_trees(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> Trees | None:
    """Fit the trees on elements of at most ``training_pages`` pages (page_id, html),
    chosen by hash.  Each labelled element counts once as it is, once without what its
    markup says, and once with everything else taken from another element, so that
    telling markup decides whatever it holds.  What lies around the text also counts as if
    it stood within an article, as readers' comments do.  None if the pages don't show
    both kinds."""
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks, looks, labels = [], [], []
            for html in batch["html"]:
                elements, found = page_elements(html)
                for e, row in zip(elements, found):
                    around, text = row[0] or row[1], row[2] or row[3]
                    if e.parent and row[9] > 0 and (around or text):
                        labels.append(float(not around))
                        marks.append(row[:MARKS])
                        looks.append(row[MARKS:])
            rows = []
            others = np.random.default_rng(len(labels)).permutation(len(labels))
            for label, mark, look, other in zip(labels, marks, looks, others):
                within = np.maximum(mark, [0, 0, 0, 1])
                for said, seen in ((mark, look), (0 * mark, look), (mark, looks[other]), (within, look), (within, looks[other])):
                    rows.append((label, [*said.tolist(), *seen.tolist()]))
            yield pd.DataFrame(rows, columns=["label", "row"])

    spark = pages.sparkSession
    chosen = (pages.where("html is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id")
              .limit(training_pages))
    rows = stored(pages.join(F.broadcast(chosen), "page_id", "left_semi").select("html")
                  .mapInPandas(label, "label double, row array<double>"), "elements")
    if rows.select("label").distinct().count() < 2:
        return None
    path = work_path(spark, "text", f"trees-{uuid.uuid4().hex}")
    GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=5, featuresCol="features").fit(
        rows.select("label", array_to_vector("row").alias("features")).coalesce(4)).write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.leftChild", "nodeData.rightChild", "nodeData.prediction",
        "nodeData.split.featureIndex", F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")).toPandas()
    weights = {row[0]: row[2] for row in spark.read.parquet(f"{path}/treesMetadata").collect()}
    return Trees(nodes, weights)


def extract_main_text(pages: DataFrame, trees: Trees | None) -> DataFrame:
    """Pages (page_id, url, html, ...) with ``html`` replaced by ``text``: the main text, a
    line per block, character references decoded, white space within a block turned
    into single spaces.  NULL and empty pages, and those without main text, give an
    empty text.  Without trees all visible text is kept."""
    def extract(texts: pd.Series) -> pd.Series:
        return texts.map(lambda html: page_text(html, trees))

    return pages.drop("text").withColumn("html", F.pandas_udf(extract, "string")("html")).withColumnRenamed("html", "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    texts = extract_main_text(pages, learn_trees(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
