"""Secrets in texts, found by one automaton for all rules.

The rules' regular expressions are compiled together: parsed into one
nondeterministic automaton, made deterministic by subset construction and
minimised by partition refinement. The result is a transition array over byte
classes that reads a text once, byte by byte, whatever the number of rules.

The combined automaton tells where the shortest match of some rule ends. There
the rule's own arrays, compiled the same way, find the match: the reversed one
runs back to its start, the forward one on to its longest end. Matches of one
rule do not overlap; the next one starts where the last ended. A rule may then
ask for a least length, which drops a short match but not the text it took up.

Rules are byte patterns with literals, ``[...]`` classes, ``(...|...)``,
``? * +`` and ``{m}``. Their matches must be decided in order of their starts,
as those of patterns without a keyword inside another keyword are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``value`` is the pattern's last part, whose length (or the whole match's) is checked."""

    kind: str
    lead: str
    value: str
    least: int
    least_of_value: bool = False
    any_case_lead: bool = False


ASSIGN = Rule(
    "assign",
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    r"[A-Za-z0-9+/_.=-]",
    12,
    least_of_value=True,
    any_case_lead=True,
)
ACCESS = Rule("access", "AKIA", "[A-Z0-9]", 18)
HEX = Rule("hex", "", "[0-9a-f]", 16)
#: Formats of widespread services: private key blocks, source hosting tokens, signed web tokens.
KEY_BLOCK = Rule("key_block", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY", "-", 5)
HOST_TOKEN = Rule("host_token", "(ghp|gho|ghs|ghr|ghu)_", "[A-Za-z0-9]", 40)
WEB_TOKEN = Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", 40)

BASE_RULES = (ASSIGN, ACCESS, HEX)
RULES = (*BASE_RULES, KEY_BLOCK, HOST_TOKEN, WEB_TOKEN)


class _Nfa:
    """States with byte-set edges and empty edges, built from pattern text."""

    def __init__(self) -> None:
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.empty.append([])
        return len(self.edges) - 1

    def add(self, pattern: str, any_case: bool = False) -> tuple[int, int]:
        """Start and end state of a pattern."""
        self.text, self.at, self.any_case = pattern, 0, any_case
        return self._choice()

    def _peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def _take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def _choice(self) -> tuple[int, int]:
        start, end = self.state(), self.state()
        while True:
            a, b = self._sequence()
            self.empty[start].append(a)
            self.empty[b].append(end)
            if self._peek() != "|":
                return start, end
            self.at += 1

    def _sequence(self) -> tuple[int, int]:
        start = end = self.state()
        while self._peek() not in ("", "|", ")"):
            begun = self.at
            a, b = self._atom()
            mark = self._peek()
            if mark and mark in "?*+":
                self.at += 1
                if mark in "?*":
                    self.empty[a].append(b)
                if mark in "*+":
                    self.empty[b].append(a)
            elif mark == "{":
                close = self.text.index("}", self.at)
                times, after = int(self.text[self.at + 1 : close]), close + 1
                for _ in range(times - 1):
                    self.at = begun
                    c, d = self._atom()
                    self.empty[b].append(c)
                    b = d
                self.at = after
            self.empty[end].append(a)
            end = b
        return start, end

    def _atom(self) -> tuple[int, int]:
        c = self._take()
        if c == "(":
            a, b = self._choice()
            self._take()
            return a, b
        allowed = self._set() if c == "[" else {self._literal(c)}
        if self.any_case:
            allowed |= {x ^ 32 for x in allowed if chr(x).isalpha()}
        a, b = self.state(), self.state()
        self.edges[a].append((frozenset(allowed), b))
        return a, b

    def _literal(self, c: str) -> int:
        if c != "\\":
            return ord(c)
        c = self._take()
        if c == "x":
            self.at += 2
            return int(self.text[self.at - 2 : self.at], 16)
        return ord(c)

    def _set(self) -> set[int]:
        allowed: set[int] = set()
        while self._peek() != "]":
            low = self._literal(self._take())
            if self._peek() == "-" and self.text[self.at + 1] != "]":
                self.at += 1
                allowed |= set(range(low, self._literal(self._take()) + 1))
            else:
                allowed.add(low)
        self.at += 1
        return allowed

    def reversed(self) -> _Nfa:
        back = _Nfa()
        for _ in self.edges:
            back.state()
        for a, out in enumerate(self.edges):
            for allowed, b in out:
                back.edges[b].append((allowed, a))
        for a, out in enumerate(self.empty):
            for b in out:
                back.empty[b].append(a)
        return back


@dataclass(frozen=True)
class Automaton:
    """Minimal deterministic automaton.

    ``rows[state][class]`` is the next state, ``classes`` maps bytes to classes,
    ``accepts[state]`` holds the marks of the patterns that end in the state.
    State 0 is the start; ``dead`` is the state without a way to a match, or -1.
    """

    rows: tuple[tuple[int, ...], ...]
    classes: bytes
    accepts: tuple[frozenset, ...]
    dead: int


def compile_automaton(nfa: _Nfa, starts: list[int], ends: dict[int, object], search: bool) -> Automaton:
    """Subset construction and minimisation. ``search``: matches may start at every byte."""
    sets = {allowed for out in nfa.edges for allowed, _ in out}
    kinds: dict[tuple[bool, ...], int] = {}
    classes = bytes(kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256))
    sample = [classes.index(k) for k in range(len(kinds))]

    def closed(states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for b in nfa.empty[todo.pop()]:
                if b not in seen:
                    seen.add(b)
                    todo.append(b)
        return frozenset(seen)

    first = closed(set(starts))
    number, order, table = {first: 0}, [first], []
    for current in order:
        row = []
        for byte in sample:
            target = closed({b for a in current for allowed, b in nfa.edges[a] if byte in allowed} | (set(starts) if search else set()))
            if target not in number:
                number[target] = len(order)
                order.append(target)
            row.append(number[target])
        table.append(row)
    accepts = [frozenset(ends[s] for s in current if s in ends) for current in order]
    # Refine the split by accepted patterns until equal states lead to equal states.
    marks: dict = {}
    block = [marks.setdefault(a, len(marks)) for a in accepts]
    while True:
        seen: dict = {}
        finer = [seen.setdefault((block[s], *(block[t] for t in row)), len(seen)) for s, row in enumerate(table)]
        if len(seen) == len(set(block)):
            break
        block = finer
    least: dict[int, int] = {}
    for s, b in enumerate(block):
        least.setdefault(b, s)
    kept = sorted(least.values())
    rank = {block[s]: k for k, s in enumerate(kept)}
    rows = tuple(tuple(rank[block[t]] for t in table[s]) for s in kept)
    final = tuple(accepts[s] for s in kept)
    dead = next((s for s, row in enumerate(rows) if not final[s] and set(row) == {s}), -1)
    return Automaton(rows, classes, final, dead)


class Scanner:
    """The compiled rules. Build once per process with :func:`scanner`."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        together, starts, ends = _Nfa(), [], {}
        self.forward, self.backward, self.leads = [], [], []
        for k, rule in enumerate(rules):
            a, b = self._pattern(together, rule, self._shortest(rule))
            starts.append(a)
            ends[b] = k
            alone = _Nfa()
            a, b = self._pattern(alone, rule, rule.value + "+")
            self.forward.append(compile_automaton(alone, [a], {b: k}, search=False))
            self.backward.append(compile_automaton(alone.reversed(), [b], {a: k}, search=False))
            lead = _Nfa()
            a, b = lead.add(rule.lead, rule.any_case_lead)
            self.leads.append(compile_automaton(lead, [a], {b: k}, search=False))
        automaton = compile_automaton(together, starts, ends, search=True)
        self.classes, self.accepts = automaton.classes, automaton.accepts
        # Rows hold the next row itself, so that a step is a single lookup; the last field is the state.
        self.rows = [[*row, s] for s, row in enumerate(automaton.rows)]
        for row in self.rows:
            row[:-1] = [self.rows[t] for t in row[:-1]]
        self.hits = [bool(a) for a in self.accepts]

    @staticmethod
    def _shortest(rule: Rule) -> str:
        """Without a lead, short runs are everywhere: wait for the least length."""
        return rule.value if rule.lead else f"{rule.value}{{{rule.least}}}"

    @staticmethod
    def _pattern(nfa: _Nfa, rule: Rule, value: str) -> tuple[int, int]:
        a, b = nfa.add(rule.lead, rule.any_case_lead)
        c, d = nfa.add(value)
        nfa.empty[b].append(c)
        return a, d

    @staticmethod
    def _longest(automaton: Automaton, data: bytes) -> int:
        """Length of the longest prefix of ``data`` that the automaton accepts, or -1."""
        state, best = 0, 0 if automaton.accepts[0] else -1
        for n, byte in enumerate(data, 1):
            state = automaton.rows[state][automaton.classes[byte]]
            if state == automaton.dead:
                break
            if automaton.accepts[state]:
                best = n
        return best

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """Matches in UTF-8 bytes as (start, end, rule number), by start, then rule."""
        found, free = [], [0] * len(self.rules)
        row, hits = self.rows[0], self.hits
        for at, byte in enumerate(data.translate(self.classes)):
            row = row[byte]
            if hits[row[-1]]:
                for k in self.accepts[row[-1]]:
                    if at >= free[k]:
                        back = self._longest(self.backward[k], data[free[k] : at + 1][::-1])
                        if back > 0:
                            start = at + 1 - back
                            end = start + self._longest(self.forward[k], memoryview(data)[start:])
                            free[k] = end
                            if self._long_enough(k, data, start, end):
                                found.append((start, end, k))
        return sorted(found, key=lambda m: (m[0], m[2]))

    def _long_enough(self, k: int, data: bytes, start: int, end: int) -> bool:
        rule = self.rules[k]
        skipped = self._longest(self.leads[k], memoryview(data)[start:end]) if rule.least_of_value else 0
        return end - start - skipped >= rule.least

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) of every match in a text, in code points."""
        data = (text or "").encode("utf-8", "replace")
        matches = self.scan(data)
        if len(data) == len(text or ""):
            return [(self.rules[k].kind, a, b) for a, b, k in matches]
        out, seen, chars = [], 0, 0
        for a, b, k in matches:
            chars += len(data[seen:a].decode("utf-8", "replace"))
            seen = a
            out.append((self.rules[k].kind, chars, chars + b - a))
        return out


@lru_cache(maxsize=8)
def scanner(rules: tuple[Rule, ...] = RULES) -> Scanner:
    return Scanner(rules)


SPANS = "array<struct<kind: string, start: long, end: long>>"


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, spans (kind, start, end in code points) for every row; null texts have none."""

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scan = scanner(rules)
        for batch in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in scan.spans(t)] for t in batch], dtype=object)

    return docs.select(F.col(doc_id).alias("doc_id"), spans(F.col(text)).alias("spans"))


def masked(text: str | None, rules: tuple[Rule, ...] = RULES) -> str | None:
    """The text with each secret replaced by ``[kind]``; overlapping ones by the first."""
    if not text:
        return text
    out, end = [], 0
    for kind, a, b in scanner(rules).spans(text):
        if a >= end:
            out += [text[end:a], f"[{kind}]"]
        elif b <= end:
            continue
        end = max(end, b)
    return "".join([*out, text[end:]])


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with the secrets in its texts replaced by their kind; all rows and columns stay."""

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([masked(t, rules) for t in batch], dtype=object)

    return docs.withColumn(text, mask(F.col(text)))


def listed(spans, kinds: tuple[str, ...] | None = None):
    """Spans column as comma-joined ``kind:start:end``, of the given kinds only."""
    chosen = spans if kinds is None else F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
