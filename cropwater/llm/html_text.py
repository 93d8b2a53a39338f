"""Main text of web pages by belief propagation over the tree of their elements."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import exp, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwater.llm.dom import Node, read_page
from cropwater.llm.labelled_pages import LABELLED_PAGES

SMOOTHING = 0.5
EXTRACTED = "struct<text: string, blocks: int, kept_blocks: int>"


def features(node: Node) -> list[str]:
    """What an element shows of itself: its tag, its name parts, and how much of its text is linked.

    How long a text is doesn't count: articles can be short, and notices long.
    """
    linked = node.linked / node.chars if node.chars else 0.0
    return [f"tag {node.tag}", f"linked {round(4 * linked)}", *(f"name {name}" for name in set(node.names))]


@dataclass
class TreeModel:
    """Log odds of main text: of each feature, and of a child given its parent's state."""

    evidence: dict[str, float]
    root: tuple[float, float]
    child: tuple[tuple[float, float], tuple[float, float]]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """The probability of each element to be main text, given the whole tree.

        Messages run from the leaves to the root and back (sum-product).  Each
        is a pair of weights for furniture and main text, scaled to sum to one.
        """
        own = []
        for node in nodes:
            odds = sum(self.evidence.get(feature, 0.0) for feature in features(node))
            own.append((1.0, exp(max(-30.0, min(30.0, odds)))))
        below, sent = [list(weights) for weights in own], [(1.0, 1.0)] * len(nodes)
        (to0, to1), (from0, from1) = self.child
        for i in range(len(nodes) - 1, 0, -1):
            zero, one = below[i]
            up = (to0 * zero + to1 * one, from0 * zero + from1 * one)
            total = up[0] + up[1]
            sent[i] = (up[0] / total, up[1] / total)
            parent = below[nodes[i].parent]
            parent[0] *= sent[i][0]
            parent[1] *= sent[i][1]
            scale = parent[0] + parent[1]
            parent[0] /= scale
            parent[1] /= scale
        belief = [(self.root[0] * below[0][0], self.root[1] * below[0][1])] if nodes else []
        for i in range(1, len(nodes)):
            above = belief[nodes[i].parent]
            zero, one = above[0] / max(sent[i][0], 1e-300), above[1] / max(sent[i][1], 1e-300)
            state = ((zero * to0 + one * from0) * below[i][0], (zero * to1 + one * from1) * below[i][1])
            total = state[0] + state[1]
            belief.append((state[0] / total, state[1] / total))
        return [one / (zero + one) for zero, one in belief]


def train(pages: Iterable[str]) -> TreeModel:
    """Count features and parent-child pairs on pages labelled by ``data-label`` attributes."""
    seen = {False: Counter(), True: Counter()}
    states, pairs, roots = Counter(), Counter(), Counter()
    for page in pages:
        nodes, _ = read_page(page)
        labels: list[bool] = []
        for node in nodes:
            inherited = labels[node.parent] if labels else "<body data-label=\"content\"" in page
            labels.append(inherited if node.label is None else node.label == "content")
            states[labels[-1]] += 1
            seen[labels[-1]].update(features(node))
            if node.parent >= 0:
                pairs[labels[node.parent], labels[-1]] += 1
            else:
                roots[labels[-1]] += 1
    share = lambda count, total: (count + SMOOTHING) / (total + 2 * SMOOTHING)
    evidence = {feature: log(share(seen[True][feature], states[True]) / share(seen[False][feature], states[False]))
                for feature in seen[False].keys() | seen[True].keys()}
    into = [share(pairs[parent, True], pairs[parent, False] + pairs[parent, True]) for parent in (False, True)]
    start = share(roots[True], roots.total())
    return TreeModel(evidence, (1 - start, start), ((1 - into[0], into[0]), (1 - into[1], into[1])))


def main_text(html: str, model: TreeModel) -> tuple[str, int, int]:
    """The text of the blocks whose element is main text, and how many blocks there are and stay."""
    nodes, blocks = read_page(html)
    chance = model.marginals(nodes)
    kept = [text for node, text in blocks if chance[node] > 0.5]
    return " ".join(kept), len(blocks), len(kept)


def extract_text(pages: DataFrame, labelled: Iterable[str] = LABELLED_PAGES) -> DataFrame:
    """Main text of every page from its whole html.

    Returns ``page_id``, ``url``, ``text`` (empty if a page has none),
    ``n_chars``, and the number of text ``blocks`` and ``kept_blocks``, a row
    for every row of ``pages``.  Null html counts as empty.  Broken markup is
    read as far as it makes sense.
    """
    model = train(labelled)

    @F.pandas_udf(EXTRACTED)
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for pages in batches:
            yield pd.DataFrame([main_text(html or "", model) for html in pages], columns=["text", "blocks", "kept_blocks"])

    return (pages.select("page_id", "url", extract("html").alias("x")).select("page_id", "url", "x.*")
            .withColumn("n_chars", F.length("text").cast("long"))
            .select("page_id", "url", "text", "n_chars", "blocks", "kept_blocks"))
