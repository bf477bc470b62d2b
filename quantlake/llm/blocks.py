"""The text blocks of an HTML page in page order, with the elements around each."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

#: A value runs to its closing quote only if it starts with one; elsewhere a quote is an ordinary character.
VALUE = r"""(?:"[^"]*"|'[^']*'|[^\s>]*)"""
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^=>]++|=\s*+{VALUE})*+)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(rf"([^\s/=>]+)(?:\s*=\s*({VALUE}))?")
DESCRIBING = {"class", "id", "role"}
WORDS = re.compile(r"[a-z]+")
#: Elements whose content is never page text.
UNSEEN = {"script", "style", "title", "noscript", "template", "svg", "textarea", "select", "iframe", "object"}
#: Elements inside a line of text; they neither end a block nor describe it.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp "
             "small span strike strong sub sup time tt u var wbr".split())
EMPTY = {"area", "base", "col", "embed", "hr", "link", "meta", "param", "source", "track"}
#: Open elements that a new one of the same set ends.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]


class Block(NamedTuple):
    """``around``: tag and class, id and role words of each open element, outermost first."""

    text: str
    around: tuple[tuple[str, tuple[str, ...]], ...]
    linked: int


def _describe(tag: str, attributes: str) -> tuple[str, tuple[str, ...]]:
    names = " ".join(v for n, v in ATTRIBUTE.findall(attributes) if n.lower() in DESCRIBING) if "=" in attributes else ""
    return tag, tuple(dict.fromkeys(w.rstrip("s") for w in WORDS.findall(names.lower())))


def read_blocks(page: str | None) -> list[Block]:
    """Blocks that hold text: character references decoded, white space runs turned into one space."""
    page, blocks, around = page or "", [], []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        if text := " ".join("".join(parts).split()):
            blocks.append(Block(text, tuple(around), linked))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(html.unescape(text))
            linked += len(text) * in_link

    while match := MARKUP.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        closing, tag, attributes = match.groups()
        tag = (tag or "").lower()
        if tag in UNSEEN and not closing:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                parts.append(" ")
        elif tag:
            end_block()
            in_link = False
            if closing:
                depth = next((i for i in range(len(around) - 1, -1, -1) if around[i][0] == tag), None)
                if depth is not None:
                    del around[depth:]
            elif tag not in EMPTY:
                if around and (around[-1][0] == "p" or any({tag, around[-1][0]} <= s for s in SIBLINGS)):
                    around.pop()
                around.append(_describe(tag, attributes))
    add(page[at:])
    end_block()
    return blocks
