"""HTML pages as sequences of text blocks with the path of elements around them."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

#: Elements that only format text inside a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
#: Elements that never close.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
HIDDEN = frozenset("script style noscript template svg math iframe object canvas title select textarea".split())

_TAG = re.compile(r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([A-Za-z][A-Za-z0-9:-]*)"
                  r"((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z)))", re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")


@dataclass
class Block:
    text: str
    path: tuple[str, ...]   # elements around the block and words of their class, id and role
    linked: float           # share of the text inside links


def blocks(page: str) -> list[Block]:
    """The non-empty text blocks of a page, in order.

    References are decoded and white space inside a block becomes one space.
    Elements may be unclosed, wrongly nested or cut off at the end of the page.
    """
    found: list[Block] = []
    open_elements: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            path = tuple(word for _, words in open_elements for word in words)
            found.append(Block(text, path, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    while True:
        tag = _TAG.search(page, at)
        text = page[at: tag.start() if tag else len(page)]
        if text:
            parts.append(text)
            linked += in_link * len(text)
        if tag is None:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in HIDDEN:
            if not closing and not tag[3].endswith("/>"):
                end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
        elif name in INLINE:
            if name == "a":
                in_link = not closing
            elif name == "br":
                parts.append(" ")
        else:
            close()
            in_link = False
            if closing:
                opened = next((i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i][0] == name), None)
                if opened is not None:
                    del open_elements[opened:]
            elif name not in VOID:
                if name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and open_elements and open_elements[-1][0] in (name, "p"):
                    open_elements.pop()
                names = " ".join(x for m in _NAMES.findall(tag[3]) for x in m)
                open_elements.append((name, (name, *(w.lower() for w in _WORDS.findall(names)))))
    close()
    return found
