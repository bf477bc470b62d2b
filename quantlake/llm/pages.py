"""Main text of web pages, by a linear-chain conditional random field over text blocks.

Each block is part of the article or not. What speaks for either are the elements
around it and the shape of its text, and neighbouring blocks tend to agree, most of all
within one container. The model is trained on labelled pages, by default on written
examples and on layouts built here, and the best labelling of a page is found by the
Viterbi algorithm.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.llm.blocks import Block, read_blocks
from quantlake.llm.example_pages import PAGES

#: Containers of articles and of everything else, as tag and class, in the layouts to learn from.
ARTICLES = ["article", "article post", "main", "main content", "div content", "div article-body", "div post-content",
            "div entry-content", "section story", "div main", "td content", "div text", "div page-body"]
AROUND = ["nav", "nav menu", "div menu", "div navigation", "div breadcrumbs", "header", "div header", "div masthead",
          "div topbar", "footer", "div footer", "div copyright", "aside", "aside sidebar", "div sidebar", "div widget",
          "div cookie-notice", "div cookie-consent", "div notice", "div alert", "div popup", "div modal", "div gdpr",
          "div toolbar", "div pagination", "div search", "div login", "div disclaimer"]
WITHIN = ["div ad", "div ads", "div advert", "div advertisement", "div banner", "div sponsored", "div promo", "aside",
          "form", "form subscribe", "div newsletter", "div signup", "div share", "div social", "div related",
          "div recommended", "div comments", "section comments", "ol comment-list", "div comment", "div reply",
          "div replies", "div discussion", "div respond", "div disqus_thread", "div fb-comments", "div thread", "div responses", "div tags", "nav", "footer", "div notice", "div cookie-banner"]
PARTS = ["p"] * 12 + ["h2", "h3", "blockquote", "pre", "li", "td", "div", "figcaption"]


#: Elements that lay out text inside a container; those of the second set are containers if they have a name.
LAYING_OUT = set("p h1 h2 h3 h4 h5 h6 dt dd blockquote pre figcaption".split())
LISTING = set("ul ol li dl figure table thead tbody tr td th".split())
#: Marks a block whose container is that of the block before it.
BESIDE = "beside"


def _container(block: Block) -> object:
    return next((element for element in reversed(block.around)
                 if element[0] not in LAYING_OUT and (element[1] or element[0] not in LISTING)), None)


def features(blocks: list[Block]) -> list[set[str]]:
    """What each block shows: surrounding tags and names, the shape of its text, and whether it goes on in a container.

    A form around most of a page's text only serves the site's software and tells nothing.
    """
    forms = Counter()
    for block in blocks:
        forms.update({id(element): len(block.text) for element in block.around if element[0] == "form"})
    half = sum(len(b.text) for b in blocks) / 2
    found, before = [], None
    for block in blocks:
        around = [e for e in block.around if forms[id(e)] <= half]
        shown = {f"in {tag}" for tag, _ in around} | {f"named {n}" for _, names in around for n in names}
        size = len(block.text)
        shown |= {f"length {min(9, size.bit_length())}", f"linked {round(4 * min(1, block.linked / size))}",
                  f"ends {block.text[-1] in '.!?:;…'}", "always"}
        if "©" in block.text:
            shown.add("copyright")
        if before is not None and _container(block) is _container(before):
            shown.add(BESIDE)
        found.append(shown)
        before = block
    return found


class Field:
    """A two-label chain: the weight of each feature, and ``steps[b][i][j]`` from label i to the next label j.

    ``b`` tells whether the next block is in the same container.
    """

    def __init__(self, weight: dict[str, float], steps: list[list[list[float]]]) -> None:
        self.weight, self.steps = weight, steps

    def scores(self, shown: list[set[str]]) -> list[float]:
        """How much each block by itself speaks for being article text."""
        return [sum(self.weight.get(n, 0.0) for n in names) for names in shown]

    def decode(self, shown: list[set[str]]) -> list[bool]:
        """The most probable labelling (Viterbi)."""
        out, in_, back = 0.0, 0.0, []
        for n, score in enumerate(self.scores(shown)):
            if n:
                (oo, oi), (io, ii) = self.steps[BESIDE in shown[n]]
                back.append((in_ + io > out + oo, in_ + ii >= out + oi))
                out, in_ = max(out + oo, in_ + io), max(out + oi, in_ + ii)
            in_ += score
        labels = [in_ > out]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1][:len(shown)]


def train(pages: list[tuple[list[set[str]], list[bool]]], rounds: int = 200, penalty: float = 0.0005) -> Field:
    """Fit by gradient ascent on the likelihood of the labels, all pages at once."""
    pages = [p for p in pages if p[0]]
    index = {n: i for i, n in enumerate(sorted({n for shown, _ in pages for names in shown for n in names}))}
    longest, wide = max(len(s) for s, _ in pages), max(len(n) for s, _ in pages for n in s)
    none = len(index)  # pads short pages and short feature lists
    ids = np.full((len(pages), longest, wide), none)
    gold, real, beside = np.zeros((3, len(pages), longest), np.int64)
    real = real.astype(bool)
    for p, (shown, labels) in enumerate(pages):
        real[p, :len(shown)], gold[p, :len(shown)] = True, labels
        for b, names in enumerate(shown):
            ids[p, b, :len(names)], beside[p, b] = [index[n] for n in names], BESIDE in names
    pairs = real[:, 1:] & real[:, :-1]
    kind = beside[:, 1:]
    seen = np.array([[[(pairs & (kind == k) & (gold[:, :-1] == i) & (gold[:, 1:] == j)).sum() for j in (0, 1)]
                      for i in (0, 1)] for k in (0, 1)])
    weights = np.zeros(none + 9)  # features, the padding, steps
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for turn in range(1, rounds + 1):
        local = np.zeros((*real.shape, 2))
        local[..., 1] = weights[ids].sum(axis=2)
        steps = weights[-8:].reshape(2, 2, 2)[beside]  # into each block
        ahead, behind = local.copy(), np.zeros_like(local)
        for b in range(1, longest):
            ahead[:, b] += np.logaddexp(ahead[:, b - 1, :1] + steps[:, b, 0], ahead[:, b - 1, 1:] + steps[:, b, 1])
        for b in range(longest - 2, -1, -1):
            after = behind[:, b + 1] + local[:, b + 1]
            after = np.logaddexp(after[:, :1] + steps[:, b + 1, :, 0], after[:, 1:] + steps[:, b + 1, :, 1])
            behind[:, b] = np.where(real[:, b + 1, None], after, 0)
        total = np.logaddexp(*np.moveaxis(ahead + behind, 2, 0))
        chance = np.exp(ahead[..., 1] + behind[..., 1] - total)
        joint = np.exp(ahead[:, :-1, :, None] + steps[:, 1:] + (local + behind)[:, 1:, None, :] - total[:, 1:, None, None])
        gradient = np.bincount(ids.ravel(), np.repeat(((gold - chance) * real).ravel(), wide), minlength=len(weights))
        gradient[-8:] = np.concatenate([(seen[k] - joint[pairs & (kind == k)].sum(axis=0)).ravel() for k in (0, 1)])
        gradient = gradient / len(pages) - penalty * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        weights += 0.1 * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
        weights[none] = 0
    return Field(dict(zip(index, weights.tolist(), strict=False)), weights[-8:].reshape(2, 2, 2).tolist())


def labelled_page(rng: random.Random) -> tuple[list[Block], list[bool]]:
    """A page of a random layout, and which of its blocks are article text.

    Texts are placeholders; article and other texts differ in shape only by tendency.
    """
    def text(low: int, high: int) -> str:
        return " ".join("x" * rng.randint(1, 9) for _ in range(rng.randint(low, high))) + rng.choice(["", ".", ".", "."])

    def wrap(container: str, inner: str) -> str:
        tag, _, name = container.partition(" ")
        return f"<{tag} {rng.choice(['class', 'id'])}='{name}'>{inner}</{tag}>" if name else f"<{tag}>{inner}</{tag}>"

    def nonsense() -> str:
        """A class name that tells nothing."""
        return "".join(rng.choices("bcdfghjkmnpqrtvwxz", k=6))

    def other(container: str) -> str:
        kind = rng.random()
        if kind < 0.4:
            items = "".join(f"<li><a>{text(1, 3)}</a></li>" for _ in range(rng.randint(1, 6)))
            return wrap(container, f"<ul>{items}</ul>")
        return wrap(container, text(1, 12) if kind < 0.7 else
                    "".join(f"<p>{text(1, 60)}</p>" for _ in range(rng.randint(1, 3))))

    body = [f"<h1>{'@' + text(2, 12)}</h1>"] * (rng.random() < 0.8)
    for _ in range(rng.randint(1, 14)):
        part = rng.choice(PARTS)
        if part == "li":
            body.append("<ul>" + "".join(f"<li>@{text(1, 20)}</li>" for _ in range(rng.randint(1, 5))) + "</ul>")
        else:
            body.append(f"<{part}>@{text(1, 90)}</{part}>")
        if rng.random() < 0.12:
            body.append(other(rng.choice(WITHIN)))
    if rng.random() < 0.3:
        body.append(other(rng.choice(WITHIN)))
    article = "".join(body)
    if rng.random() < 0.93:
        article = wrap(rng.choice(ARTICLES) if rng.random() < 0.7 else f"div {nonsense()}", article)
    if rng.random() < 0.3:
        article = wrap(rng.choice(["div wrapper", "div container", "main", "div page", "section"]),
                       article + other(rng.choice(AROUND + WITHIN)))
    page = "".join(other(rng.choice(AROUND)) for _ in range(rng.randint(0, 4))) + article
    page += "".join(other(rng.choice(AROUND + WITHIN)) for _ in range(rng.randint(0, 3)))
    if rng.random() < 0.1:
        page = wrap(f"form {nonsense()}", page)
    return marked_page(f"<html><body>{page}</body></html>")


def marked_page(page: str) -> tuple[list[Block], list[bool]]:
    """The blocks of a page, and which of them are marked as article text by a leading ``@``."""
    blocks = read_blocks(page)
    return [b._replace(text=b.text.lstrip("@")) for b in blocks], [b.text[0] == "@" for b in blocks]


def default_field(examples: dict[str, str] = PAGES, pages: int = 500, repeat: int = 5, seed: int = 17) -> Field:
    """Trained on written examples, each ``repeat`` times, and on ``pages`` random layouts."""
    rng = random.Random(seed)
    marked = [marked_page(page) for page in examples.values()] * repeat + [labelled_page(rng) for _ in range(pages)]
    return train([(features(blocks), labels) for blocks, labels in marked])


def main_text(page: str | None, field: Field) -> str:
    """Article blocks of a page, joined by line feeds; empty if there are none."""
    blocks = read_blocks(page)
    if not blocks:
        return ""
    return "\n".join(b.text for b, inside in zip(blocks, field.decode(features(blocks)), strict=True) if inside)


def extract_main_text(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """Columns ``page_id``, ``url`` and ``text``, the article without the page around it.

    NULL and empty pages, and pages without an article, have an empty text. Repeated
    rows stay; columns other than ``page_id``, ``url`` and ``html`` are ignored.
    """
    field = field or default_field()

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page, field) for page in batch], dtype=object)

    return pages.select("page_id", "url", run("html").alias("text"))
