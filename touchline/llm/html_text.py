"""Main text of web pages by a linear-chain conditional random field over their blocks.

A page is read as a sequence of leaf blocks: runs of text with no block element inside.  Each
block has features of its ancestors (tags, and words of their classes and ids) and of its text.
The field weighs them together with whether neighbours belong to the article; Viterbi decoding
gives the most probable labelling of a page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.page_samples import labelled_pages
from touchline.llm.text_arrays import map_text

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+>|[^<>]*+>)|[^<]++|<""", re.DOTALL
)
_NAME = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_NAME_WORD = re.compile(r"[a-z]+")
#: Elements whose content is no text of the page; it ends at their own end tag only.
_OPAQUE = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "xmp", "svg", "select"}
_OPAQUE_END = {tag: re.compile(rf"</{tag}(?![a-z0-9])[^>]*>?", re.IGNORECASE) for tag in _OPAQUE}
#: Elements that run on within a block of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr img input br".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_SAME = frozenset("li dt dd tr td th option".split())


@dataclass
class Block:
    text: str
    features: frozenset[str]
    own: tuple[str, ...]


def blocks(html: str) -> Iterator[Block]:
    """Leaf blocks with text, in page order; white space within is one space each."""
    outer: frozenset[str] = frozenset()
    stack: list[tuple[str, frozenset[str]]] = [("", outer)]
    parts: list[str] = []
    linked, in_link, position = 0, False, 0

    def finished() -> Iterator[Block]:
        nonlocal linked
        if text := " ".join("".join(parts).split()):
            yield Block(text, stack[-1][1], _text_features(text, linked, stack[-1][0]))
        parts.clear()
        linked = 0

    while match := _TOKEN.match(html, position):
        position = match.end()
        closing, tag, rest = match.groups()
        if tag is None:
            if html[match.start()] != "<" or position - match.start() == 1:
                piece = unescape(match[0])
                parts.append(piece)
                linked += len(piece) if in_link else 0
            continue
        tag = tag.lower()
        if tag in _INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                parts.append(" ")
            continue
        yield from finished()
        if closing:
            if any(tag == name for name, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag in _OPAQUE:
            end = _OPAQUE_END[tag].search(html, position)
            position = end.end() if end else len(html)
            continue
        if tag in _VOID:
            continue
        if stack[-1][0] == "p" or tag in _CLOSED_BY_SAME and stack[-1][0] == tag:
            stack.pop()
        above = stack[-1][1]
        new = {f"in {tag}"}
        for names in _NAME.findall(rest):
            new.update(f"named {word}" for word in _NAME_WORD.findall("".join(names).lower()))
        stack.append((tag, above if new <= above else above | new))
    yield from finished()


def _text_features(text: str, linked: int, tag: str) -> tuple[str, ...]:
    words = text.count(" ") + 1
    share = linked / len(text)
    return (
        f"tag {tag}",
        f"words {min(words.bit_length(), 7)}",
        "all link" if share > 0.8 else "some link" if share > 0 else "no link",
        "sentence" if text[-1] in ".!?…:\"”" else "no sentence",
        "copyright" if "©" in text or text[:9].lower() == "copyright" else "no copyright",
    )


@dataclass
class BlockField:
    """Weights of a two-label field: for "article" against "other"."""

    weights: dict[str, float]
    moves: np.ndarray  # [label before, label]
    ends: np.ndarray  # [first or last, label]
    cached: dict[frozenset[str], float] = field(default_factory=dict)

    def _score(self, block: Block) -> float:
        if (above := self.cached.get(block.features)) is None:
            above = sum(self.weights.get(f, 0.0) for f in block.features)
            if len(self.cached) < 100_000:
                self.cached[block.features] = above
        return above + sum(self.weights.get(f, 0.0) for f in block.own)

    def main_blocks(self, page: list[Block]) -> list[str]:
        """Texts of the blocks that the most probable labelling gives to the article."""
        if not page:
            return []
        (stay_out, enter), (leave, stay_in) = self.moves.tolist()
        (first_out, first_in), (last_out, last_in) = self.ends.tolist()
        out, inside, back = first_out, first_in + self._score(page[0]), []
        for block in page[1:]:
            back.append((inside + leave > out + stay_out, inside + stay_in > out + enter))
            out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in) + self._score(block)
        label = inside + last_in > out + last_out
        labels = [label]
        for step in reversed(back):
            labels.append(label := step[label])
        return [b.text for b, keep in zip(page, reversed(labels)) if keep]


def train_field(pages: list[tuple[str, set[str]]], epochs: int = 6, rate: float = 0.3, decay: float = 1e-4) -> BlockField:
    """Fit a field to pages with the texts of their article by stochastic gradient ascent.

    The gradient of a page's log-likelihood is the difference between the features of the true
    labelling and those expected under the field, from the forward-backward algorithm.
    """
    index: dict[str, int] = {}
    data = []
    for html, kept in pages:
        page = list(blocks(html))
        rows = [np.array([index.setdefault(f, len(index)) for f in (*b.features, *b.own)]) for b in page]
        data.append((rows, np.array([int(b.text in kept) for b in page])))
    weights, moves, ends = np.zeros(len(index)), np.zeros((2, 2)), np.zeros((2, 2))
    squares, move_squares, end_squares = np.full(len(index), 1e-2), np.full((2, 2), 1e-2), np.full((2, 2), 1e-2)
    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(data)):
            rows, truth = data[i]
            n = len(rows)
            scores = np.zeros((n, 2))
            scores[:, 1] = [weights[row].sum() for row in rows]
            scores[0] += ends[0]
            scores[-1] += ends[1]
            ahead, behind = np.empty((n, 2)), np.zeros((n, 2))
            ahead[0] = scores[0]
            for t in range(1, n):
                ahead[t] = np.logaddexp(*(ahead[t - 1][:, None] + moves)) + scores[t]
            for t in range(n - 2, -1, -1):
                behind[t] = np.logaddexp(*(moves + scores[t + 1] + behind[t + 1]).T)
            total = np.logaddexp(*ahead[-1])
            chance = np.exp(ahead + behind - total)
            pairs = np.exp(ahead[:-1, :, None] + moves + (scores + behind)[1:, None, :] - total)
            move_gradient = -pairs.sum(axis=0)
            np.add.at(move_gradient, (truth[:-1], truth[1:]), 1)
            end_gradient = np.eye(2)[truth[[0, -1]]] - chance[[0, -1]]
            gradient = np.zeros(len(index))
            for row, error in zip(rows, truth - chance[:, 1]):
                gradient[row] += error
            for value, change, square in (
                (weights, gradient - decay * weights, squares), (moves, move_gradient, move_squares), (ends, end_gradient, end_squares)
            ):
                square += change**2
                value += rate * change / np.sqrt(square)
    return BlockField(dict(zip(index, weights.tolist())), moves, ends)


def extract_text(pages: DataFrame, model: BlockField | None = None, keep: list[str] | None = None) -> DataFrame:
    """``pages`` with the main ``text`` of each whole ``html``, its blocks joined by newlines.

    Without a ``model``, one is trained on the labelled sample pages.  Character references are
    decoded and white space within a block becomes one space.  The text of a null or empty page,
    or of one without an article, is empty.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or train_field(labelled_pages(1000)))

    def prepare():
        def work(part: pa.RecordBatch) -> list:
            return [["\n".join(shared.value.main_blocks(list(blocks(h or "")))) for h in part.column("html").to_pylist()]]

        return work

    return map_text(pages, {"text": "string"}, prepare, text="html", keep=keep)
