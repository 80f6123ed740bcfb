"""Small document tables for the corpus operator tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, digest string, count int, line string"


def documents(spark, texts, first_id: int = 1):
    """Documents numbered from ``first_id``, with extra columns named like some the operators use themselves."""
    rows = [(first_id + k, t, "x", k, None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def with_odd_rows(spark, texts):
    """``texts`` plus a null, an empty, a blank and a very long text, a repeated row and a row without id."""
    long_text = "very long text of many words " * 20_000
    rows = [(k + 1, t, "x", k, None) for k, t in enumerate([*texts, None, "", " \n\t ", long_text])]
    return spark.createDataFrame([*rows, rows[0], (None, texts[1], None, None, None)], SCHEMA)


def prose(seed: int, words: int) -> str:
    """Made-up words of two to four syllables."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ta", "ri", "mo", "len", "su", "ver", "ka", "ni"]) for _ in range(r.randint(2, 4))) for _ in range(words))


def components(ids, links):
    """Smallest reachable id of each id, by union-find."""
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}
