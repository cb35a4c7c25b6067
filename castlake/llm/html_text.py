"""Main text of web pages, by a probabilistic model over the page's element tree.

Every block element is either content or boilerplate. How likely each is depends on the
element itself (tag, words in its class and id, text and links) and on its parent, as a page
keeps its article together. Messages passed up and then down the tree give the exact
probability of every element. The weights of elements and of parent-child pairs are trained
on labelled pages, for which the same messages give the gradient.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.llm.batches import document_batches

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
                 r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*\"[^\"]*(?:\"|\Z)|=\s*'[^']*(?:'|\Z)|=)*+)(?:>|\Z)", re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements that end a line of text. All others belong to the block around them.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split())
# Elements whose content is never text of the page.
HIDDEN = frozenset("""button datalist head iframe noscript object script select style svg template
    textarea title video audio canvas""".split())
# Those that hold no elements: without an end tag they reach to the end of the page.
RAW_TEXT = frozenset("iframe script style textarea title".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends open elements of these kinds, up to the nearest block of another kind.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
        "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
FEATURES = 1 << 12


@dataclass
class Tree:
    """Block elements of one or more pages. A parent comes before its children."""

    parents: list[int]
    features: list[list[int]]
    texts: list[tuple[int, int, str]]       # page, element, text of one line
    labels: list[int]


def _feature(kind: str, value: str) -> int:
    return crc32(f"{kind} {value}".encode()) % FEATURES


@lru_cache(maxsize=100_000)
def _element_features(tag: str, attributes: str) -> tuple[int, ...]:
    names = " ".join("".join(m) for m in NAMED.findall(attributes))
    words = {part.lower() for part in NAME_PART.findall(names)}
    return (_feature("tag", tag), *(_feature("name", word) for word in sorted(words)))


def read_page(tree: Tree, page: int, html: str) -> None:
    """Add a page's elements and lines of text to the tree. Missing end tags are tolerated."""
    top = len(tree.parents)
    tree.parents.append(-1)
    tree.features.append([_feature("tag", "page")])
    tree.labels.append(0)
    stack: list[tuple[str, int]] = [("page", top)]
    line: list[str] = []
    linked = at = hidden = 0
    link = False

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(line)).split())
        if text:
            node = stack[-1][1]
            tree.texts.append((page, node, text))
            tree.features[node] += [_feature("long", str(min(len(text).bit_length(), 9))),
                                    _feature("links", str(min(4 * linked // len(text), 4)))]
        line.clear()
        linked = 0

    while at < len(html):
        found = TAG.search(html, at)
        text = html[at:found.start() if found else len(html)]
        line.append(text)
        linked += len(text) * link
        if not found:
            break
        at = max(found.end(), at + 1)
        end, tag = found[1], (found[2] or "").lower()
        if tag == "a":
            link = not end
        elif tag == "br":
            line.append(" ")
        elif tag in HIDDEN and not end and not found[3].endswith("/"):
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
            if close or tag in RAW_TEXT:
                at = close.end() if close else len(html)
        elif tag in BLOCKS:
            flush()
            link = False
            names = [name for name, _ in stack]
            if end:
                if tag in names:
                    del stack[len(names) - 1 - names[::-1].index(tag):]
                continue
            while stack[-1][0] in ENDS.get(tag, {"p"}):
                stack.pop()
            if tag not in EMPTY:
                node = len(tree.parents)
                tree.parents.append(stack[-1][1])
                tree.features.append(list(_element_features(tag, found[3])))
                mark = re.search(r"data-main=\"?([01])", found[3])
                tree.labels.append(int(mark[1]) if mark else tree.labels[stack[-1][1]])
                stack.append((tag, node))
    flush()


@dataclass(frozen=True)
class TreeModel:
    """Log weights: of each feature for content, and of (parent, child) label pairs."""

    features: np.ndarray
    pairs: np.ndarray

    def marginals(self, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each element is content, and of each label pair with its parent."""
        parents, (flat, owner) = np.array(tree.parents), _flat(tree)
        own = np.zeros((len(parents), 2))
        own[:, 1] = np.bincount(owner, self.features[flat], len(parents))
        levels = _levels(parents)
        up = own.copy()
        sent = np.zeros_like(own)
        for level in levels[:0:-1]:
            sent[level] = np.logaddexp(*(up[level, y, None] + self.pairs[:, y] for y in (0, 1)))
            np.add.at(up, parents[level], sent[level])
        belief, pairs = up.copy(), np.zeros((len(parents), 2, 2))
        for level in levels[1:]:
            above = belief[parents[level]] - sent[level]         # all but what this child said
            pairs[level] = above[:, :, None] + self.pairs + up[level][:, None, :]
            belief[level] = np.logaddexp(pairs[level][:, 0], pairs[level][:, 1])
        pairs = np.exp(pairs - np.logaddexp.reduce(belief, axis=1)[:, None, None])
        return 1 / (1 + np.exp(belief[:, 0] - belief[:, 1])), pairs


def _flat(tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    sizes = [len(f) for f in tree.features]
    return np.array([x for f in tree.features for x in f]), np.repeat(np.arange(len(sizes)), sizes)


def _levels(parents: np.ndarray) -> list[np.ndarray]:
    """Elements by their distance from the top of their page."""
    depth = np.zeros(len(parents), dtype=np.int64)
    for i, parent in enumerate(parents.tolist()):
        if parent >= 0:
            depth[i] = depth[parent] + 1
    order = np.argsort(depth, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)


def train(pages: list[str], rounds: int = 300, rate: float = 0.5, decay: float = 1e-3) -> TreeModel:
    """Fit the model to pages whose elements say ``data-main="1"`` where an article begins
    and ``data-main="0"`` where something else does, inside it or out."""
    tree = Tree([], [], [], [])
    for i, page in enumerate(pages):
        read_page(tree, i, page)
    labels, parents, (flat, owner) = np.array(tree.labels), np.array(tree.parents), _flat(tree)
    child = parents >= 0
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[parents[child]], labels[child]), 1)
    features, pairs = np.zeros(FEATURES), np.zeros((2, 2))
    squares = [np.full(FEATURES, 1e-8), np.full((2, 2), 1e-8)]
    for _ in range(rounds):
        content, both = TreeModel(features, pairs).marginals(tree)
        steps = (np.bincount(flat, (labels - content)[owner], FEATURES) / len(pages) - decay * features,
                 (seen - both[child].sum(axis=0)) / len(pages) - decay * pairs)
        for weight, step, square in zip((features, pairs), steps, squares, strict=True):
            square += step ** 2
            weight += rate * step / np.sqrt(square)
    return TreeModel(features, pairs)


# What the made-up training pages are put together from: tag and class of each element.
ARTICLES = ["article", "main", "div content", "div article-body", "div post entry", "section story",
            "div main", "article post", "div text"]
OTHERS = ["nav", "div menu", "ul nav-list", "header", "div site-header", "footer", "div footer", "aside",
          "div sidebar", "div widget", "div cookie-notice", "div notice", "div banner", "div ad", "div ads",
          "div advert", "div sponsored promo", "form", "div newsletter-signup", "div login", "section comments",
          "div comment-list", "div reader-comments", "div related", "div share social", "div breadcrumbs",
          "div popup modal", "div disclaimer", "div tags", "div pagination"]


def training_pages(count: int = 400, seed: int = 1) -> list[str]:
    """Labelled pages made up for training: an article among, and around, other elements.

    Long and short texts, with and without links, occur in both kinds, so that the model
    relies on what elements are called and on where they lie.
    """
    draw = random.Random(seed)

    def text(most: int) -> str:
        return " ".join("word" for _ in range(draw.randint(1, most))) + "."

    def element(kind: str, label: int, inside: str) -> str:
        tag, _, name = kind.partition(" ")
        return f'<{tag} class="{name}" data-main="{label}">{inside}</{tag}>'

    def other() -> str:
        form = draw.choice(["{}", "<p>{}</p>", "<p>{}</p><p>{}</p>", "<ul><li><a>{}</a></li><li><a>{}</a></li></ul>",
                            "<h3>{}</h3><div><p>{}</p></div>", "<div>{}</div>"])
        return element(draw.choice(OTHERS), 0, form.format(text(40), text(40)))

    pages = []
    for _ in range(count):
        parts = [draw.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<h2>{}</h2>", "<ul><li>{}</li></ul>",
                              "<blockquote>{}</blockquote>", "<div><p>{}</p></div>", "<p><a>{}</a></p>"])
                 .format(text(60)) for _ in range(draw.randint(1, 7))]
        parts += [other() for _ in range(draw.randint(0, 2))]
        draw.shuffle(parts)
        article = element(draw.choice(ARTICLES), 1, f"<h1>{text(8)}</h1>" + "".join(parts))
        around = [other() for _ in range(draw.randint(1, 5))]
        around.insert(draw.randint(0, len(around)), article)
        body = "".join(around)
        pages.append(f"<html><body>{f'<div>{body}</div>' if draw.random() < 0.4 else body}</body></html>")
    return pages


@lru_cache(maxsize=1)
def default_model() -> TreeModel:
    """The model trained on the made-up pages."""
    return train(training_pages())


def extract_main_text(pages: DataFrame, model: TreeModel, html: str = "html",
                      text: str = "text") -> DataFrame:
    """Add ``text``: the lines of each page that are more likely content than not.

    Character references are decoded, white space within a line becomes one space, and
    lines are joined by newlines in page order. Null and empty pages, and pages without
    content, give an empty text. Broken markup is read as far as it goes. Other columns pass
    through; one already named ``text`` is replaced. Nothing is shuffled.
    """
    document_batches(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(model)
    pages = pages.drop(text) if text != html else pages

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(batch.schema.get_field_index(html))
            out: list[str] = []
            for first in range(0, len(values), 200):
                tree = Tree([], [], [], [])
                part = values.slice(first, 200).to_pylist()
                for i, page in enumerate(part):
                    read_page(tree, i, page or "")
                content = shared.value.marginals(tree)[0] > 0.5
                lines: list[list[str]] = [[] for _ in part]
                for i, node, line in tree.texts:
                    if content[node]:
                        lines[i].append(line)
                out += ["\n".join(x) for x in lines]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.string())],
                                             names=[*batch.schema.names, text])

    return pages.mapInArrow(extract, pages.withColumn(text, F.lit(None).cast("string")).schema)
