"""Keep every page session's vector of transition lapses current while its events stream in.

The vocabulary of transitions is fixed before the stream starts. The state of a
session is its timeline: time, hit id and page of each hit, in order. A hit goes
to its place by time, however late it comes, and there replaces one transition by
two; only the totals of these transitions change. After each batch, every
session it touched gets a new row in the update log, and the newest row per session is the
result: what the batch job computes from all hits at once, whatever the order of
arrival.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from logsignal.operators import page_sessions as ps
from logsignal.plans.page_jobs import SPLIT_AT
from logsignal.sources.tables import read_table, table_path
from logsignal.streaming.common import append_updates, latest_rows, run_until_caught_up, saved_once, state_folder, stream_folder

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
OUTPUT = "session_key string, first long, n int, features array<double>"


class Timeline:
    """A session's hits in order and the total lapse and number of its vocabulary transitions.

    Pages that no vocabulary transition names are all kept as -1.
    """

    def __init__(self, vocabulary: dict[tuple[int, int], int], saved: str | None = None):
        self.vocabulary = vocabulary
        self.hits, totals = json.loads(saved) if saved else ([], {})
        self.hits = [tuple(h) for h in self.hits]
        self.totals = {int(k): v for k, v in totals.items()}

    def saved(self) -> str:
        return json.dumps([self.hits, self.totals])

    def _count(self, before: tuple, after: tuple, times: int) -> None:
        at = self.vocabulary.get((before[2], after[2]))
        if at is not None:
            lapse, n = self.totals.get(at, (0, 0))
            self.totals[at] = (lapse + times * (after[0] - before[0]), n + times)

    def add(self, hit: tuple[int, int, int]) -> None:
        """Insert (time, hit id, page); a hit that is already there changes nothing."""
        at = bisect_left(self.hits, hit[:2])
        if at < len(self.hits) and self.hits[at][:2] == hit[:2]:
            return
        before, after = self.hits[at - 1 : at], self.hits[at : at + 1]
        if before and after:
            self._count(before[0], after[0], -1)
        if before:
            self._count(before[0], hit, 1)
        if after:
            self._count(hit, after[0], 1)
        self.hits.insert(at, hit)

    def features(self, size: int) -> list[float]:
        """Mean lapse in seconds of each vocabulary transition, 0 for those the session lacks."""
        means = {at: lapse / n / 1e6 for at, (lapse, n) in self.totals.items() if n}
        return [means.get(at, 0.0) for at in range(size)]


class SessionVectors(StatefulProcessor):
    """Emits session_key, time of the first hit, number of hits and features of every session with new hits."""

    def __init__(self, vocabulary: list[tuple[str, str]], size: int):
        pages = {page: k for k, page in enumerate(sorted({p for pair in vocabulary for p in pair}))}
        self.pages, self.size = pages, size
        self.vocabulary = {(pages[a], pages[b]): k for k, (a, b) in enumerate(vocabulary)}

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("timeline", "value string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        timeline = Timeline(self.vocabulary, self.state.get()[0] if self.state.exists() else None)
        for batch in rows:
            for at, hit_id, page in zip(batch["at"].tolist(), batch["hit_id"].tolist(), batch["page"]):
                timeline.add((at, hit_id, self.pages.get(page, -1)))
        self.state.update((timeline.saved(),))
        yield pd.DataFrame({"session_key": [key[0]], "first": [timeline.hits[0][0]], "n": [len(timeline.hits)], "features": [timeline.features(self.size)]})

    def close(self) -> None:
        pass


def microseconds(ts: Column) -> Column:
    """Microseconds from 1970 to a time without time zone."""
    return F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), ts)


def stream_vectors(spark: SparkSession, source: str, vocabulary: DataFrame, base: str, max_files: int | None = None, split_at: str = SPLIT_AT) -> DataFrame:
    """session_key, dataset, features of every session with at least two hits, after all files at ``source``.

    ``vocabulary`` holds position, unigram and next; it has a fixed number of rows.
    """
    pairs = [(r["unigram"], r["next"]) for r in vocabulary.orderBy("position").collect()]
    hits = stream_folder(spark, source, spark.read.parquet(source).schema, max_files)
    kept = hits.where(F.col("session_key").isNotNull() & F.col("page").isNotNull())
    kept = kept.select("session_key", microseconds(F.col("ts")).alias("at"), "hit_id", "page")
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        vectors = kept.groupBy("session_key").transformWithStateInPandas(SessionVectors(pairs, ps.VOCABULARY_SIZE), OUTPUT, "Update", "None")
        run_until_caught_up(vectors.writeStream.outputMode("update").foreachBatch(append_updates(f"{base}/updates")), f"{base}/checkpoint")
    finally:
        spark.conf.unset(PROVIDER) if before is None else spark.conf.set(PROVIDER, before)
    newest = latest_rows(spark, f"{base}/updates", ["session_key"], OUTPUT).where("n > 1")
    split = microseconds(F.to_timestamp_ntz(F.lit(split_at)))
    return newest.select("session_key", F.when(F.col("first") < split, "baseline").otherwise("test").alias("dataset"), "features")


def stream_session_vectors(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Fix the vocabulary on the whole table, then keep the session vectors current from the event stream."""
    base = state_folder(spark, "stream-session-vectors", state)
    transitions = ps.dated_transitions(read_table(spark, tables_dir, "page_hits"), SPLIT_AT)
    vocabulary = saved_once(ps.transition_vocabulary(transitions), f"{base}/vocabulary")
    return stream_vectors(spark, table_path(tables_dir, "page_hits"), vocabulary, base)
