"""Credentials in texts: fixed patterns, and formats learned by grammar inference.

The patterns find assigned secrets, access keys and long hexadecimal strings.
Beyond them, a probabilistic automaton is inferred for each format of a table
of labelled credentials: the examples form a prefix tree, and states whose
endings are statistically alike are merged. Every other long run of credential
characters is scored by each automaton; it counts as a credential if it is as
likely under a format as that format's own examples. In settings and addresses
a credential is joined to a name or path, so the pieces of a run are scored too.
"""

from __future__ import annotations

import math
import random
import re
import string
import sys
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The fixed patterns in the order in which spans with the same start are listed, and the least
#: number of characters of the last group, or of the match.
PATTERNS = (
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    ("access", r"AKIA[A-Z0-9]+", 16),
    ("hex", r"[0-9a-f]+", 32),
)
LEARNED = "format"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Runs to score; a run that is no credential is searched for the next kind: what "=" joins, then "/" and "+" too.
RUNS = tuple(re.compile(r) for r in (CANDIDATE, r"[A-Za-z0-9+/_-]{20,}={0,2}", r"[A-Za-z0-9_-]{20,}"))
#: Holds wherever a pattern or CANDIDATE can match; most texts fail this one fast scan.
HINT = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}|" + CANDIDATE

_UPPER, _ANY = string.ascii_uppercase, string.ascii_letters + string.digits
#: Credential formats: a fixed beginning, then so many characters of an alphabet.
FORMATS = {
    "code host token": ("ghp_", _ANY, 36),
    "chat bot token": ("xoxb-", _ANY + "-", 51),
    "map service key": ("AIza", _ANY + "_-", 35),
    "payment key": ("sk_live_", _ANY, 24),
    "temporary access key": ("ASIA", _UPPER + string.digits, 16),
    "package registry token": ("npm_", _ANY, 36),
}
EXAMPLES = 600
#: Confidence of the test that keeps two states apart, and the share of its own examples a format may miss.
ALPHA = 0.01
MISSED = 0.01


def labelled_credentials(seed: int = 0) -> dict[str, list[str]]:
    """Invented examples of each format in FORMATS."""
    rng = random.Random(seed)
    return {
        name: [begin + "".join(rng.choices(alphabet, k=size)) for _ in range(EXAMPLES)]
        for name, (begin, alphabet, size) in FORMATS.items()
    }


class Automaton:
    """A probabilistic automaton inferred from examples by merging states of their prefix tree."""

    def __init__(self, examples: list[str]) -> None:
        self._next: list[dict[str, int]] = [{}]
        self._counts: list[dict[str, int]] = [{}]
        for text in examples:
            state = 0
            for c in [*text, ""]:  # "" stands for the end
                self._counts[state][c] = self._counts[state].get(c, 0) + 1
                if c:
                    if c not in self._next[state]:
                        self._next[state][c] = len(self._next)
                        self._next.append({})
                        self._counts.append({})
                    state = self._next[state][c]
        self._merge_states()
        scores = sorted(map(self.likelihood, examples))
        self.least = scores[int(MISSED * len(scores))]

    def _merge_states(self) -> None:
        """Settles states outwards from the root: each joins the first settled state it is like, or settles itself."""
        settled = [0]
        while edge := next(
            ((s, c) for s in settled for c in sorted(self._next[s]) if self._next[s][c] not in settled), None
        ):
            parent, c = edge
            state = self._next[parent][c]
            twin = next((s for s in settled if self._alike(s, state)), None)
            if twin is None:
                settled.append(state)
            else:
                self._next[parent][c] = twin
                self._fold(twin, state)

    def _alike(self, a: int, b: int) -> bool:
        """Whether no character's share differs by more than the Hoeffding bound, here or further on."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self._counts[a].values()), sum(self._counts[b].values())
            bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (n**-0.5 + m**-0.5)
            for c in self._counts[a].keys() | self._counts[b].keys():
                if abs(self._counts[a].get(c, 0) / n - self._counts[b].get(c, 0) / m) > bound:
                    return False
            pairs += [(self._next[a][c], after) for c, after in self._next[b].items() if c in self._next[a]]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Adds the subtree of ``state`` to ``into``."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            for c, n in self._counts[state].items():
                self._counts[into][c] = self._counts[into].get(c, 0) + n
            for c, after in self._next[state].items():
                if c in self._next[into]:
                    pairs.append((self._next[into][c], after))
                else:
                    self._next[into][c] = after

    def likelihood(self, text: str) -> float:
        """Mean logarithm of the probability of each character and the end; minus infinity if impossible."""
        state, total = 0, 0.0
        for c in [*text, ""]:
            n = self._counts[state].get(c, 0)
            if not n:
                return -math.inf
            total += math.log(n / sum(self._counts[state].values()))
            if c:
                state = self._next[state][c]
        return total / (len(text) + 1)


def _learned_spans(
    text: str, formats: dict[str, Automaton], taken: list[tuple[int, int]], start: int, stop: int, level: int = 0
) -> Iterator[tuple[int, int]]:
    """Largest runs or pieces of runs from ``start`` to ``stop`` that fit a format and overlap nothing in ``taken``.

    The spans in ``taken`` are in order and apart, so the last one that begins before a run's end tells.
    """
    for m in RUNS[level].finditer(text, start, stop):
        last = bisect_left(taken, (m.end(), 0)) - 1
        free = last < 0 or taken[last][1] <= m.start()
        if free and any(f.likelihood(m[0]) >= f.least for f in formats.values()):
            yield m.span()
        elif level + 1 < len(RUNS):
            yield from _learned_spans(text, formats, taken, *m.span(), level + 1)


def find_credentials(text: str, formats: dict[str, Automaton]) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every credential by start, in characters.

    Spans of one pattern never overlap; those of different patterns may.
    Learned spans are taken only outside all others.
    """
    spans = []
    for rank, (kind, pattern, least) in enumerate(PATTERNS):
        flags = re.ASCII | (re.IGNORECASE if kind == "assign" else 0)
        for m in re.finditer(pattern, text, flags):
            if len(m[m.lastindex or 0]) >= least:
                spans.append((m.start(), rank, kind, m.end()))
    taken: list[tuple[int, int]] = []
    for start, end in sorted((start, end) for start, _, _, end in spans):
        if taken and start < taken[-1][1]:
            taken[-1] = (taken[-1][0], max(end, taken[-1][1]))
        else:
            taken.append((start, end))
    for start, end in _learned_spans(text, formats, taken, 0, len(text)):
        spans.append((start, len(PATTERNS), LEARNED, end))
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def credentials(text: Column, labelled: dict[str, list[str]] | None = None) -> Column:
    """Spans of each whole text as ``array<struct<kind, start, end>>``; NULL and empty texts have none.

    ``labelled`` gives examples per format to learn from, by default invented ones.
    """
    formats = {name: Automaton(examples) for name, examples in (labelled or labelled_credentials()).items()}
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            likely = pc.fill_null(pc.match_substring_regex(texts, HINT), False).to_pylist()
            found = [find_credentials(t.as_py(), formats) if hint else [] for t, hint in zip(texts, likely, strict=True)]
            yield pa.array([[dict(zip(("kind", "start", "end"), x, strict=True)) for x in f] for f in found], pa.list_(span))

    return find(text)
