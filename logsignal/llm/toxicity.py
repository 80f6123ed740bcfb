"""Toxicity scores for texts whose insults may be disguised.

Writing ``1d1ot``, ``i d i o t`` or ``idiiiot`` is treated as a noisy channel:
a word was written, and each letter may have been swapped for a look-alike,
set apart by separators or repeated. A disguised token spans a lattice of
possible letters, and a Viterbi search takes the path that is likeliest under a
character trigram model of the corpus and the channel's costs. Tokens made of
letters only, without a letter three times in a row, have one path and are read
as they stand.

Two disguises are settled by the lexicon, as letters alone do not tell them from
ordinary writing: symbols at the end of a token, which may be letters or
punctuation (``idio+``), and doubled letters (``idiiot``).

Three steps:

1. :func:`count_trigrams` counts letter trigrams over all documents.
2. :func:`fit` reads a bounded sample of labelled documents and keeps the words
   and word beginnings that occur in toxic documents far more often than chance
   allows, with their log likelihood ratios.
3. :func:`score_texts` restores each whole text and adds up the evidence of its
   distinct words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import exp, log

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsignal.llm.simhash_dedup import shingles
from logsignal.runtime import save_table

#: Letters a look-alike may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
#: What the symbols that also end sentences may stand for at the end of a word.
ENDINGS = [str.maketrans("$!|+", letters) for letters in ("siit", "silt")]
#: Symbols at the end of a word that are read as letters at most.
LONGEST_ENDING = 8
SEPARATORS = " .-_*~,"
#: Log costs of the channel: a swapped letter, a dropped separator, a shortened run, a symbol read as a gap.
SWAP, DROP, SHORTEN, GAP = log(0.2), log(0.3), log(0.3), log(0.05)

#: Labelled documents a model is fitted on at most, drawn by a hash of their id.
TRAINING_ROWS = 20_000
#: Entries a model keeps at most, strongest evidence first.
LEXICON_SIZE = 20_000
PREFIXES = (3, 4, 5, 6)
#: Letters of a word's beginning from which it is still looked up with doubled letters shortened.
LEAST_SHORTENED = 5
#: Likelihood ratio from which an entry counts as evidence.
LEAST_RATIO = 60.0
#: Hashes by which copies among the labelled documents are recognised.
SKETCH_HASHES = 8
#: Words and trigram scores a task remembers before it starts afresh.
MEMO = 200_000
#: Characters counted at a time, which bounds the memory of very long texts.
COUNT_BLOCK = 1 << 20


def _letter_classes() -> tuple[np.ndarray, dict[str, int]]:
    """Class of each code point below 0x181 (0: no letter, all above too), and of each lower-case letter."""
    letters = [chr(c) for c in range(0x180) if chr(c).isalpha() and len(chr(c).lower()) == 1 and chr(c).lower() == chr(c)]
    classes = {c: k + 1 for k, c in enumerate(letters)}
    table = np.zeros(0x181, np.int64)
    for c in range(0x180):
        table[c] = classes.get(chr(c).lower(), 0)
    return table, classes


CLASS_OF, CLASSES = _letter_classes()
N_CLASSES = len(CLASSES) + 1


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(N_CLASSES**3, np.int64)
    for batch in batches:
        for text in batch.iloc[:, 0]:
            for start in range(0, len(text or ""), COUNT_BLOCK):
                points = np.frombuffer(f" {text[max(0, start - 2) : start + COUNT_BLOCK]} ".encode("utf-32-le", "replace"), "<u4")
                c = CLASS_OF[np.minimum(points, 0x180)]
                grams = (c[:-2] * N_CLASSES + c[1:-1]) * N_CLASSES + c[2:]
                np.add.at(counts, grams, 1)
    seen = np.flatnonzero(counts)
    yield pd.DataFrame({"gram": seen, "n": counts[seen]})


def count_trigrams(docs: DataFrame, text: str = "text") -> dict[int, int]:
    """Letter trigram counts of all texts; their number is bounded by the alphabet."""
    partial = docs.select(F.col(text).alias("text")).mapInPandas(_count_batches, "gram long, n long")
    return {r["gram"]: r["n"] for r in partial.groupBy("gram").agg(F.sum("n").alias("n")).collect()}


@dataclass
class Restorer:
    """Reads tokens as words, undoing disguises under a letter trigram model."""

    trigrams: dict[int, int]
    _bigrams: Counter = field(default_factory=Counter)
    _firsts: Counter = field(default_factory=Counter)
    _scores: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        for gram, n in self.trigrams.items():
            self._firsts[gram // N_CLASSES] += n
            self._bigrams[gram % N_CLASSES**2] += n
        self._middles = Counter()
        for pair, n in self._bigrams.items():
            self._middles[pair // N_CLASSES] += n

    def _score(self, a: int, b: int, c: int) -> float:
        """Log probability of letter c after a and b, smoothed by the one after b alone."""
        key = (a * N_CLASSES + b) * N_CLASSES + c
        if key not in self._scores:
            if len(self._scores) > MEMO:
                self._scores.clear()
            after_b = (self._bigrams[b * N_CLASSES + c] + 0.5) / (self._middles[b] + 0.5 * N_CLASSES)
            self._scores[key] = log((self.trigrams.get(key, 0) + 5 * after_b) / (self._firsts[key // N_CLASSES] + 5))
        return self._scores[key]

    def _readings(self, symbol: str, run: int) -> list[tuple[str, float]]:
        """What a run of one symbol may stand for, with the channel's log cost; a space is a gap."""
        if symbol in CLASSES:
            return [(symbol, 0.0)] if run == 1 else [(symbol, SHORTEN * (run > 1)), (2 * symbol, SHORTEN * (run > 2))]
        out = [(" ", GAP if symbol != " " else SHORTEN)]
        if symbol in SEPARATORS:
            out.append(("", DROP))
        return out + [(letter, SWAP + SHORTEN * (run > 1)) for letter in LOOKALIKES.get(symbol, "")]

    def decode(self, token: str) -> str:
        """Likeliest letters behind a lower-case token, with spaces where it falls apart into words."""
        paths = {(0, 0): (0.0, None)}
        for run in re.finditer(r"(.)\1*", token, re.DOTALL):
            step: dict = {}
            for (a, b), (cost, back) in paths.items():
                for letters, channel in self._readings(run[1], len(run[0])):
                    x, y, total = a, b, cost + channel
                    for c in letters:
                        k = CLASSES.get(c, 0)
                        total, x, y = total + self._score(x, y, k), y, k
                    if (x, y) not in step or total > step[x, y][0]:
                        step[x, y] = (total, (letters, back))
            paths = step
        ends = [(cost + self._score(a, b, 0), back) for (a, b), (cost, back) in paths.items()]
        back = max(ends, key=lambda end: end[0])[1]
        letters = []
        while back:
            letters.append(back[0])
            back = back[1]
        return "".join(reversed(letters))

    def words(self, token: str) -> list[str]:
        """The words a white-space-free token is read as, lower-case."""
        token = token.lower().lstrip("\"'([{<*#-_.").rstrip("\"')]}>*#-_.,;:!?$%&|+~=/")
        if token.isalpha():
            return [token] if not re.search(r"(.)\1\1", token) else self.decode(token).split()
        return self.decode(token).split() if any(c.isalpha() for c in token) else []

    def endings(self, token: str) -> list[str]:
        """Words a token may be if symbols at its end are letters, each marked with an equals sign."""
        token = token.lower()
        core = token.rstrip("\"'([{<)]}>*#-_.,;:!?$%&|+~=/")
        symbols = re.match(r"[$!|+]*", token[len(core) :])[0]
        words = self.words(core) if symbols else []
        if not words:
            return []
        symbols = re.sub(r"(.)\1+", r"\1\1", symbols)[:LONGEST_ENDING]
        return list({f"={words[-1]}{symbols[:n].translate(letters)}" for letters in ENDINGS for n in range(1, len(symbols) + 1)})


#: Three or more letters set apart by up to three spaces each.
SPELLED = re.compile(r"(?<!\S)(?:\S {1,3}){2,}\S(?!\S)")


def restore(text: str, restorer: Restorer) -> str:
    """The text as lower-case words with disguises undone."""
    spelled = (w for run in SPELLED.findall(text) for w in restorer.decode(run.lower()).split())
    return " ".join([*(w for token in text.split() for w in restorer.words(token)), *spelled])


def entries(word: str) -> list[str]:
    """Lexicon entries a word can match: itself, and its beginnings marked with a dash.

    A word that is only one way to read a token's ending matches as a whole.
    """
    if word.startswith("="):
        return [word[1:]]
    return [word, *(f"{word[:n]}-" for n in PREFIXES if len(word) > n)]


def distinct_words(text: str | None, restorer: Restorer, memo: dict[str, list[str]]) -> set[str]:
    """Distinct restored words of a whole text; ``memo`` holds the readings of tokens."""
    found: set[str] = set()
    for token in set((text or "").split()):
        words = memo.get(token)
        if words is None:
            if len(memo) > MEMO:
                memo.clear()
            words = memo[token] = restorer.words(token) + restorer.endings(token)
        found.update(words)
    for run in set(SPELLED.findall(text or "")):
        found.update(restorer.decode(run.lower()).split())
    return found


def letter_runs(word: str) -> tuple[str, list[int]]:
    """The word with every run of a letter as one letter, and the lengths of the runs."""
    runs = [m[0] for m in re.finditer(r"(.)\1*", word)]
    return "".join(r[0] for r in runs), [len(r) for r in runs]


@dataclass
class ToxicityModel:
    trigrams: dict[int, int]
    lexicon: dict[str, float]
    prior: float
    #: Ordinary words that are a lexicon entry but for a doubled letter.
    ordinary: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        self._shortened: dict[str, list[tuple[list[int], float]]] = {}
        for entry, weight in self.lexicon.items():
            letters, runs = letter_runs(entry)
            if not entry.endswith("-") or len(letters) > LEAST_SHORTENED:
                self._shortened.setdefault(letters, []).append((runs[: len(letters.rstrip("-"))], weight))

    def without_doubling(self, word: str) -> float:
        """Evidence of the entries that become the word, or its beginning, if letters are doubled."""
        letters, runs = letter_runs(word)
        if len(letters) == len(word):
            return 0.0
        starts = [f"{letters[:n]}-" for n in range(LEAST_SHORTENED, max(PREFIXES) + 1) if len(letters) > n]
        found = (x for e in [letters, *starts] for x in self._shortened.get(e, ()))
        return max((weight for least, weight in found if all(a >= b for a, b in zip(runs, least))), default=0.0)

    def weight(self, word: str) -> float:
        known = max(self.lexicon.get(e, 0.0) for e in entries(word))
        return known if known or word.startswith("=") or word in self.ordinary else self.without_doubling(word)

    def scores(self, texts: Iterable[str | None], restorer: Restorer, memo: dict, weights: dict) -> list[float]:
        out = []
        for text in texts:
            total = self.prior
            for word in distinct_words(text, restorer, memo):
                weight = weights.get(word)
                if weight is None:
                    if len(weights) > MEMO:
                        weights.clear()
                    weight = weights[word] = self.weight(word)
                total += weight
            out.append(1 / (1 + exp(-max(-30.0, min(30.0, total)))))
        return out


def _entry_counts(texts: DataFrame, trigrams: dict[int, int], only: frozenset[str] | None) -> DataFrame:
    """entry, n: documents of ``texts`` with each lexicon entry, of ``only`` those if given."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer, memo = Restorer(trigrams), {}
        for batch in batches:
            seen: Counter = Counter()
            for text in batch["text"]:
                found = {e for w in distinct_words(text, restorer, memo) for e in entries(w)}
                seen.update(found if only is None else found & only)
            yield pd.DataFrame({"entry": list(seen), "n": list(seen.values())}).astype({"entry": object, "n": "int64"})

    return texts.select("text").mapInPandas(count, "entry string, n long").groupBy("entry").agg(F.sum("n").alias("n"))


def _sketches(texts: pd.Series) -> pd.Series:
    """The smallest hashes of each text's five-word shingles under SKETCH_HASHES permutations."""
    odd = np.random.default_rng(5).integers(1 << 62, size=(SKETCH_HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = []
    for text in texts:
        words = (text or "").encode("utf-8", "replace").lower().split()
        hashes = np.fromiter((xxhash.xxh64_intdigest(s) for s in shingles(words, 5)), np.uint64)
        out.append((hashes * odd).min(axis=1).view(np.int64) if len(hashes) else [])
    return pd.Series(out, dtype=object)


def without_copies(sample: DataFrame) -> DataFrame:
    """``sample`` (doc_id, y, text) without documents that share passages with one of smaller id.

    Copies of one document repeat all its words, which would pass for evidence.
    """
    sketch = F.pandas_udf(_sketches, "array<long>")
    sketches = save_table(sample.select("doc_id", "y", F.posexplode(sketch("text")).alias("k", "h")), "sketches")
    first = sketches.groupBy("y", "k", "h").agg(F.min("doc_id").alias("first"))
    copies = sketches.join(first, ["y", "k", "h"]).where("doc_id > first").select("doc_id").distinct()
    return sample.join(copies, "doc_id", "left_anti")


def fit(
    docs: DataFrame,
    labels: DataFrame,
    trigrams: dict[int, int],
    label: str = "toxic",
    training_rows: int = TRAINING_ROWS,
) -> ToxicityModel:
    """Learn the lexicon from at most ``training_rows`` labelled documents.

    ``docs`` holds doc_id and text, ``labels`` doc_id and ``label`` (0 or 1;
    others are ignored). The sample's ids are few enough to be broadcast, so no
    text is shuffled. Copies count once. An entry is kept if its share of toxic documents is too
    large for chance, given how many entries were looked at.
    """
    drawn = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).alias("y"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
    )
    sample = save_table(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "labelled-texts")
    sizes = {r["y"]: r["count"] for r in sample.groupBy("y").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    prior = log((bad + 0.5) / (good + 0.5)) if bad + good else 0.0
    if not bad or not good:
        return ToxicityModel(trigrams, {}, prior)
    sample = save_table(without_copies(sample), "distinct-labelled-texts")
    sizes = {r["y"]: r["count"] for r in sample.groupBy("y").count().collect()}
    bad, good = sizes[1], sizes[0]
    toxic = save_table(_entry_counts(sample.where("y = 1"), trigrams, None), "toxic-entries")
    tested = toxic.count()
    often = toxic.where(F.col("n") >= 3).orderBy(F.desc("n"), "entry").limit(10 * LEXICON_SIZE).collect()
    in_toxic = {r["entry"]: r["n"] for r in often}
    in_clean = {r["entry"]: r["n"] for r in _entry_counts(sample.where("y = 0"), trigrams, frozenset(in_toxic)).collect()}
    share = bad / (bad + good)
    kept = []
    for entry, n1 in in_toxic.items():
        n0 = in_clean.get(entry, 0)
        ratio = log((n1 + 0.5) / (bad + 1)) - log((n0 + 0.5) / (good + 1))
        surprise = n1 * log(n1 / (n1 + n0) / share) + (n0 * log(n0 / (n1 + n0) / (1 - share)) if n0 else 0.0)
        if ratio >= log(LEAST_RATIO) and surprise > log(2 * tested):
            kept.append((surprise, entry, ratio))
    model = ToxicityModel(trigrams, {e: r for _, e, r in sorted(kept, reverse=True)[:LEXICON_SIZE]}, prior)
    clean_words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    doubled = sample.where("y = 0").select(F.explode(F.filter(clean_words, lambda w: w.rlike(r"(.)\1"))).alias("word"))
    usual = doubled.groupBy("word").count().where("count > 1").collect()
    model.ordinary = frozenset(r["word"] for r in usual if model.without_doubling(r["word"]))
    return model


def score_texts(model: ToxicityModel, text: Column) -> Column:
    """Probability that each text is toxic; null and empty texts get the prior."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer, memo, weights = Restorer(model.trigrams), {}, {}
        for batch in batches:
            yield pd.Series(model.scores(batch, restorer, memo, weights), dtype="float64")

    return score(text)
