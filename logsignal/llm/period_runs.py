"""Stretches of words that repeat with a period, found from minimizers at several scales.

A run is a maximal stretch of words in which words a fixed distance apart, the
period, are identical, at least twice as long as its smallest period and at
least ``least`` words long: a looping generator, a list of near-empty entries, a
paragraph pasted twice in a row.

Periods below ``DIRECT`` are read off by comparing the words with themselves
shifted by every such lag. For longer ones there is a scale for every power of
two. At scale Q, for periods from Q to 2Q, each window of Q/4 neighbouring
shingles of Q/2 words elects the shingle with the smallest hash, its minimizer.
The windows of a run's first period return one period later, so their minimizers
do too, and every two equal minimizers at such a distance are a seed, extended
in both directions and compared word by word.

Text with a short period would elect its few shingles again and again. Such
shingles lie in runs found at smaller scales. They are elected only where a
window has no other, and only from the last windows of such a run they look for
partners: a longer period whose first round has a short period itself must begin
there. Every shingle then has few partners and no run is missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST = 12
#: Shorter periods than this are found by comparing at every lag; a power of two of at least 32.
DIRECT = 32
#: Words whose documents are searched together.
TOGETHER = 1 << 18
WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUNS = "array<struct<start: long, length: long, period: long>>"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class _Runs:
    """Runs found so far in one sequence, by place: of equal stretches the smallest period counts."""

    def __init__(self):
        self.period: dict[tuple[int, int], int] = {}

    def add(self, start: int, length: int, period: int) -> None:
        self.period.setdefault((start, length), period)

    def rows(self) -> np.ndarray:
        return np.array([(s, n, p) for (s, n), p in self.period.items()], np.int64).reshape(-1, 3)


def _direct(words: np.ndarray, lag: int, least: int, runs: _Runs) -> None:
    """Add all runs in which words ``lag`` apart are equal."""
    need = max(least, 2 * lag) - lag
    at = np.flatnonzero(words[lag:] == words[:-lag])
    if len(at) < need or not (at[need - 1 :] - at[: len(at) - need + 1] == need - 1).any():
        return
    breaks = np.flatnonzero(np.diff(at) != 1)
    first, last = at[np.append(0, breaks + 1)], at[np.append(breaks, len(at) - 1)]
    for start, end in zip(first.tolist(), last.tolist()):
        if end - start + 1 >= need:
            runs.add(start, end - start + 1 + lag, lag)


def _agree(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from places ``a`` and ``b`` on are equal, going in direction ``step``."""
    n, size = 0, 64
    while True:
        room = min(size, len(words) - max(a, b) if step > 0 else min(a, b) + 1)
        if room <= 0:
            return n
        x, y = (words[p : p + room] if step > 0 else words[p + 1 - room : p + 1][::-1] for p in (a, b))
        different = x != y
        if different.any():
            return n + int(different.argmax())
        n, a, b, size = n + room, a + step * room, b + step * room, size * 2


def _seeds(hashes: np.ndarray, known: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal minimizers that lie from ``scale`` to twice as far apart.

    ``hashes`` holds the hash of each shingle of scale/2 words, ``known`` the runs
    (start, length, period) found so far.
    """
    n, shingle, window = len(hashes), scale // 2, scale // 4
    short = known[(known[:, 2] <= shingle // 2) & (known[:, 1] >= shingle)]
    inside = np.zeros(n + 1, np.int64)
    np.add.at(inside, short[:, 0], 1)
    np.add.at(inside, np.minimum(short[:, 0] + short[:, 1] - shingle + 1, n), -1)
    periodic = np.cumsum(inside[:-1]) > 0
    bits = np.uint64(n.bit_length())
    place = np.arange(n, dtype=np.uint64)
    key = (hashes >> np.uint64(1) | periodic.astype(np.uint64) << np.uint64(63)) >> bits << bits | place
    width = 1
    while width < window:
        key = np.minimum(key[:-width], key[width:])
        width *= 2
    elected = (key & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    asks = ~periodic[elected]
    reach = window + shingle - 1
    for start, length, period in short[short[:, 1] >= reach].tolist():
        end = start + length - reach
        asks[max(start, end - period + 1) : end + 1] = True
    right = elected[np.append(True, elected[1:] != elected[:-1])] if n else elected
    left = np.unique(elected[asks])
    _, codes = np.unique(np.concatenate([hashes[left], hashes[right]]), return_inverse=True)
    of_left, of_right = codes[: len(left)] * (2 * n), codes[len(left) :] * (2 * n)
    ordered = np.sort(of_right + right)
    low = np.searchsorted(ordered, of_left + np.minimum(left + scale, 2 * n - 1))
    count = np.searchsorted(ordered, of_left + np.minimum(left + 2 * scale, 2 * n - 1)) - low
    a = np.repeat(left, count)
    nth = np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
    return a, ordered[np.repeat(low, count) + nth] % (2 * n)


def find_runs(words: np.ndarray, longest: int | None = None, least: int = LEAST) -> np.ndarray:
    """Runs (start, length, period) of a sequence of word numbers, by start and period.

    ``longest`` bounds the length of a run, if the caller knows one.
    """
    words = np.asarray(words, np.int64)
    longest = min(len(words), longest or len(words))
    runs, shortest = _Runs(), min(least, DIRECT // 2)
    for lag in range(1, min(DIRECT, longest // 2 + 1)):
        _direct(words, lag, shortest, runs)
    scale = DIRECT
    if 2 * scale <= longest:
        sums = np.append(np.uint64(0), np.cumsum(_mixed(words.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(words)), dtype=np.uint64))
        back = _powers(_INVERSE, len(words))
    while 2 * scale <= longest:
        shingle = scale // 2
        hashes = _mixed((sums[shingle:] - sums[:-shingle]) * back[: len(words) - shingle + 1])
        a, b = _seeds(hashes, runs.rows(), scale)
        order = np.lexsort((a, b - a))
        lag_before, end = 0, -1
        for x, lag in zip(a[order].tolist(), (b - a)[order].tolist()):
            if lag == lag_before and x < end:
                continue
            start = x + 1 - _agree(words, x, x + lag, -1)
            lag_before, end = lag, x + _agree(words, x, x + lag, 1)
            if end - start >= lag:
                runs.add(start, end - start + lag, lag)
        scale *= 2
    found = runs.rows()
    found = found[found[:, 1] >= least]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _search(texts: list[list[str]], least: int) -> Iterator[tuple[np.ndarray, str]]:
    """Runs and shortened text of each document, given as its words; all are searched as one sequence."""
    numbers: dict[str, int] = {}
    parts, starts, at = [], [], 0
    for k, words in enumerate(texts):
        starts.append(at)
        # A number of its own after each document keeps runs apart.
        parts += [[numbers.setdefault(w, len(numbers)) for w in words], [-1 - k]]
        at += len(words) + 1
    sequence = np.fromiter(chain.from_iterable(parts), np.int64, at)
    found = find_runs(sequence, max(map(len, texts), default=0), least)
    dropped = np.zeros(at + 1, np.int64)
    np.add.at(dropped, found[:, 0] + found[:, 2], 1)
    np.add.at(dropped, found[:, 0] + found[:, 1], -1)
    dropped = np.cumsum(dropped) > 0
    edges = np.searchsorted(found[:, 0], [*starts, at])
    for k, words in enumerate(texts):
        own = found[edges[k] : edges[k + 1]] - [starts[k], 0, 0]
        gone = dropped[starts[k] : starts[k] + len(words)]
        yield own, " ".join([w for w, g in zip(words, gone.tolist()) if not g] if len(own) else words)


def collapse_runs(docs: DataFrame, least: int = LEAST, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, runs, collapsed.

    ``runs`` lists start, length and period of every run of at least ``least``
    words, in words numbered from 0 and split at ASCII white space, by start and
    period. ``collapsed`` holds the words, joined by one space, that stand in no run
    after its first period. Null, empty and blank texts have no runs and
    collapse to the empty text; repeated rows are reported as often as they
    occur, and other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def done() -> pd.DataFrame:
            found = list(_search(texts, least))
            runs = [[dict(zip(("start", "length", "period"), r)) for r in own.tolist()] for own, _ in found]
            return pd.DataFrame({"doc_id": pd.Series(ids, dtype=object), "runs": runs, "collapsed": [c for _, c in found]})

        ids, texts, size = [], [], 0
        for batch in batches:
            for key, content in zip(batch["doc_id"].astype(object), batch["text"]):
                ids.append(None if pd.isna(key) else key)
                texts.append(WORD.findall(content or ""))
                size += len(texts[-1])
                if size >= TOGETHER or len(texts) >= 2000:
                    yield done()
                    ids, texts, size = [], [], 0
        if ids:
            yield done()

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInPandas(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame, least: int = LEAST, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first is reported, then the one with the smaller
    period; a document without runs has nulls there. ``exponent_milli`` is how
    often the period fits into the run, in thousandths.
    """
    found = collapse_runs(docs, least, doc_id, text)
    longest = F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("start"), r["period"].alias("period"))))
    rows = found.withColumn("longest", F.get(longest, F.lit(0)))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    length, period = -F.col("longest.n"), F.col("longest.period")
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
