"""Secrets in texts, found by one automaton for all rules in one pass over the bytes.

A rule is a head (an expression) and a tail: the longest run of certain characters after it.
The combined automaton reports where a tail begins.  A second automaton reads the head
backwards from there to find where the match starts.  Matches of one rule never overlap; the
leftmost wins, even if its tail then proves too short to be a secret.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.byte_automaton import ByteAutomaton
from touchline.llm.text_arrays import map_text


@dataclass(frozen=True)
class Rule:
    """``least``: characters a tail needs to count.  ``report``: how many of them the combined
    automaton waits for; more than one only where no match can start inside a shorter tail."""

    kind: str
    head: str
    tail: str
    least: int
    report: int = 1

    @cached_property
    def tail_bytes(self) -> bytes:
        automaton = ByteAutomaton([self.tail], search=False)
        return bytes(b for b in range(256) if automaton.moves[automaton.start + b] >= automaton.accepting)


ASSIGN = Rule(
    "assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]", 12
)
ACCESS = Rule("access", "AKIA", "[A-Z0-9]", 14)
HEX = Rule("hex", "", "[0-9a-f]", 16, report=16)
BASE_RULES = (ASSIGN, ACCESS, HEX)
#: Formats that services publish for their own credentials.
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY", "-", 5),
    Rule("github", r"gh[opsur]_", "[A-Za-z0-9]", 36),
    Rule("slack", r"xox[abprs]-", "[A-Za-z0-9-]", 10),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ", "[A-Za-z0-9_.-]", 20),
)
RULES = BASE_RULES + SERVICE_RULES


class SecretScanner:
    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.combined = ByteAutomaton([f"(?:{r.head}){r.tail}{{{r.report}}}" for r in rules])
        self.heads = [ByteAutomaton([r.head], search=False, backwards=True) if r.head else None for r in rules]
        self.tails = [r.tail_bytes for r in rules]

    def _head_start(self, rule: int, data: bytes, end: int, floor: int) -> int:
        """The leftmost start, from ``floor`` on, of a head that ends at ``end``; -1 if none."""
        head = self.heads[rule]
        if head is None:
            return end if end >= floor else -1
        state, found, moves = head.start, -1, head.moves
        for at in range(end - 1, floor - 1, -1):
            state = moves[state + data[at]]
            if state >= head.accepting:
                found = at
            elif state == head.dead:
                break
        return found

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, end, rule) of all secrets in byte offsets, by start and then rule."""
        found = []
        resume = [0] * len(self.rules)
        moves, accepting, state = self.combined.moves, self.combined.accepting, self.combined.start
        for at, byte in enumerate(data):
            state = moves[state + byte]
            if state >= accepting:
                for rule in self.combined.ended[state]:
                    tail = at + 1 - self.rules[rule].report
                    if tail < resume[rule]:
                        continue
                    start = self._head_start(rule, data, tail, resume[rule])
                    if start < 0:
                        continue
                    end, chars = at + 1, self.tails[rule]
                    while end < len(data) and data[end] in chars:
                        end += 1
                    resume[rule] = end
                    if end - tail >= self.rules[rule].least:
                        found.append((start, end, rule))
        return sorted(found, key=lambda x: (x[0], x[2]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the secrets of each whole text: ``secret_kinds``, ``secret_starts``, ``secret_ends``.

    The three arrays run side by side, by start and then by the order of ``rules``; offsets are
    in characters, ends exclusive.  Null and empty texts have no secrets.
    """

    def prepare():
        scanner = SecretScanner(rules)

        def work(part: pa.RecordBatch) -> list:
            kinds, starts, ends = [], [], []
            for text in part.column("text").to_pylist():
                data = (text or "").encode()
                found = scanner.scan(data)
                if found and len(data) > len(text):
                    found = [(len(data[:a].decode()), len(data[:b].decode()), r) for a, b, r in found]
                kinds.append([scanner.rules[r].kind for _, _, r in found])
                starts.append([a for a, _, _ in found])
                ends.append([b for _, b, _ in found])
            return [kinds, starts, ends]

        return work

    return map_text(
        docs, {"secret_kinds": "array<string>", "secret_starts": "array<long>", "secret_ends": "array<long>"}, prepare, keep=keep
    )


def span_text(kinds: tuple[str, ...] | None = None) -> Column:
    """Found secrets as ``kind:start:end``, comma-joined; only those of ``kinds``, if given."""
    spans = F.arrays_zip("secret_kinds", "secret_starts", "secret_ends")
    if kinds is not None:
        spans = F.filter(spans, lambda s: s["secret_kinds"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["secret_kinds"], s["secret_starts"], s["secret_ends"])), ",")


def number_of(kind: str) -> Column:
    """How many secrets of one kind were found."""
    return F.size(F.filter("secret_kinds", lambda k: k == kind)).cast("long")
