"""A small, forgiving HTML reader: the tree of block elements and the text blocks in page order."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|title|template|noscript|textarea|svg|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)(?:>|\Z)"
    r"|</?[a-zA-Z][^>]*(?:>|\Z)",
    re.S | re.I)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr br img ruby rt rp nobr".split())
# What a start tag ends besides inline elements, and where that stops.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}


@dataclass
class Node:
    """A block element: its place in the tree, its name parts and what its subtree holds."""

    tag: str
    parent: int
    names: list[str] = field(default_factory=list)
    label: str | None = None
    chars: int = 0
    linked: int = 0


def read_page(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements, parents first, and text blocks as (element number, text).

    A block is the text between two edges of block elements.  Character
    references are decoded; white space becomes single spaces.
    """
    nodes, blocks = [Node("html", -1)], []
    stack: list[tuple[str, int]] = []  # open elements with the block element they are or lie in
    opened: Counter[str] = Counter()  # how often each tag is in the stack, to search only for what is there
    parts: list[str] = []
    links = linked = 0
    here = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            blocks.append((here, text))
            nodes[here].chars += len(text)
            nodes[here].linked += min(linked, len(text))
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        text = unescape(text)
        parts.append(text)
        linked += len(text) * bool(links)

    def pop_to(depth: int) -> None:
        nonlocal here, links
        if any(tag not in INLINE for tag, _ in stack[depth:]):
            flush()
        links -= sum(tag == "a" for tag, _ in stack[depth:])
        opened.subtract(tag for tag, _ in stack[depth:])
        del stack[depth:]
        here = stack[-1][1] if stack else 0

    at = 0
    for token in TOKEN.finditer(html):
        if token.start() > at:
            add(html[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if token["end"]:
            if opened[tag]:
                pop_to(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag))
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag not in VOID:
                links += tag == "a"
                opened[tag] += 1
                stack.append((tag, here))
            continue
        flush()
        if tag in VOID or tag in ("html", "body"):
            continue
        ends, stop = CLOSES.get(tag, ({"p"}, {"td", "th", "li", "button", "object"}))
        for depth in range(len(stack) - 1, -1, -1) if any(opened[end] for end in ends) else ():
            if stack[depth][0] in stop:
                break
            if stack[depth][0] in ends:
                pop_to(depth)
                break
        attributes = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(token["attrs"])} if "=" in token["attrs"] else {}
        named = " ".join(attributes.get(k, "") for k in ("class", "id", "role"))
        nodes.append(Node(tag, here, [n.lower() for n in NAME_PART.findall(named)], attributes.get("data-label")))
        here = len(nodes) - 1
        opened[tag] += 1
        stack.append((tag, here))
    add(html[at:])
    flush()
    # Children come after their parents, so each passes on the whole of its subtree.
    for node in reversed(nodes[1:]):
        nodes[node.parent].chars += node.chars
        nodes[node.parent].linked += node.linked
    return nodes, blocks
