"""Deterministic automata over bytes, compiled from several regular expressions at once.

Supports literals, classes, groups, alternation, ``?``, ``*``, ``+``, ``{n,m}`` and ``(?i:...)``
for ASCII letters.  Expressions become one nondeterministic automaton, subset construction makes
it deterministic, and partition refinement merges equivalent states.
"""

from __future__ import annotations

import re
from collections import defaultdict
from re import _constants as op
from re import _parser

Node = list[tuple[frozenset[int] | None, int]]  # moves; None: without reading a byte


def _byte_set(code: int, fold: bool) -> frozenset[int]:
    if code > 127:
        raise ValueError("only ASCII characters can be named in a rule")
    return frozenset({code, ord(chr(code).swapcase())} if fold and chr(code).isalpha() else {code})


def _class(items: list, fold: bool) -> frozenset[int]:
    chosen: set[int] = set()
    for kind, value in items:
        if kind is op.LITERAL:
            chosen |= _byte_set(value, fold)
        elif kind is op.RANGE:
            for code in range(value[0], value[1] + 1):
                chosen |= _byte_set(code, fold)
        elif kind is not op.NEGATE:
            raise ValueError(f"{kind} is not supported")
    return frozenset(range(256)) - chosen if items[0][0] is op.NEGATE else frozenset(chosen)


class _Nfa:
    def __init__(self) -> None:
        self.nodes: list[Node] = []

    def node(self) -> int:
        self.nodes.append([])
        return len(self.nodes) - 1

    def add(self, tree, start: int, fold: bool, backwards: bool) -> int:
        """Append an expression's parts after ``start``; returns where it ends."""
        for kind, value in reversed(list(tree)) if backwards else tree:
            if kind is op.LITERAL or kind is op.IN:
                end = self.node()
                self.nodes[start].append((_byte_set(value, fold) if kind is op.LITERAL else _class(value, fold), end))
            elif kind is op.SUBPATTERN:
                end = self.add(value[3], start, fold or bool(value[1] & re.IGNORECASE), backwards)
            elif kind is op.BRANCH:
                end = self.node()
                for branch in value[1]:
                    self.nodes[self.add(branch, start, fold, backwards)].append((None, end))
            elif kind is op.MAX_REPEAT:
                least, most, part = value
                for _ in range(least):
                    start = self.add(part, start, fold, backwards)
                end = self.node()
                self.nodes[start].append((None, end))
                if most is op.MAXREPEAT:
                    self.nodes[self.add(part, end, fold, backwards)].append((None, end))
                else:
                    for _ in range(most - least):
                        start = self.add(part, start, fold, backwards)
                        self.nodes[start].append((None, end))
            else:
                raise ValueError(f"{kind} is not supported")
            start = end
        return start

    def reach(self, nodes: set[int]) -> frozenset[int]:
        """``nodes`` with all that follow without reading a byte."""
        todo, seen = list(nodes), set(nodes)
        while todo:
            for needed, to in self.nodes[todo.pop()]:
                if needed is None and to not in seen:
                    seen.add(to)
                    todo.append(to)
        return frozenset(seen)


class ByteAutomaton:
    """A minimal automaton whose states tell which expressions end at the last byte read.

    ``search`` finds matches that start anywhere; otherwise they start where reading starts.
    ``moves[state + byte]`` is the next state (states are multiples of 256).  States from
    ``accepting`` on end an expression; ``ended[state]`` lists which.  From state ``dead``, if
    there is one, nothing can match any more.
    """

    def __init__(self, expressions: list[str], search: bool = True, backwards: bool = False):
        nfa = _Nfa()
        start = nfa.node()
        ends = {nfa.add(_parser.parse(x), start, False, backwards): i for i, x in enumerate(expressions)}
        root = nfa.reach({start})
        sets = {needed for node in nfa.nodes for needed, _ in node if needed is not None}
        classes: dict[tuple[bool, ...], list[int]] = defaultdict(list)
        for byte in range(256):
            classes[tuple(byte in s for s in sets)].append(byte)
        letters = list(classes.values())
        numbers, todo, table, final = {root: 0}, [root], [], []
        for state in todo:  # grows while it is read
            final.append(tuple(sorted(ends[n] for n in state if n in ends)))
            row = []
            for letter in letters:
                after = {to for n in state for needed, to in nfa.nodes[n] if needed is not None and letter[0] in needed}
                following = nfa.reach(after | ({start} if search else set()))
                if following not in numbers:
                    numbers[following] = len(numbers)
                    todo.append(following)
                row.append(numbers[following])
            table.append(row)
        group = {f: i for i, f in enumerate(sorted(set(final)))}
        part = [group[f] for f in final]
        while True:  # split groups until all states of one move to the same groups
            marks = [(part[s], *(part[t] for t in table[s])) for s in range(len(table))]
            seen = {m: i for i, m in enumerate(dict.fromkeys(marks))}
            finer = [seen[m] for m in marks]
            if len(seen) == len(set(part)):
                break
            part = finer
        sample = {p: s for s, p in reversed(list(enumerate(part)))}
        order = sorted(sample, key=lambda p: bool(final[sample[p]]))
        place = {p: i * 256 for i, p in enumerate(order)}
        self.start = place[part[0]]
        self.accepting = sum(not final[sample[p]] for p in order) * 256
        self.ended = {place[p]: final[sample[p]] for p in order}
        self.moves = [0] * (256 * len(order))
        self.dead = -1
        for p in order:
            for letter, to in zip(letters, table[sample[p]]):
                for byte in letter:
                    self.moves[place[p] + byte] = place[part[to]]
            if not final[sample[p]] and all(part[t] == p for t in table[sample[p]]):
                self.dead = place[p]
