"""Watching a stream of page responses for fetch runs that fall silent.

A run is silent since t if nothing came from it for a given time after its
response of t, and nothing up to t had ended its feed. The stream's present is
the latest fetch time seen. A timer per run reports a silence as soon as it is
long enough, while it lasts. Responses may come in any order: a late one takes
back or corrects what was reported without it.

Each run's state is one row per stretch of as many minutes as make a silence,
in which there were responses. Two responses of one stretch have no silence
between them, so the stretch's first and last time are all that is needed, and
a repeated response changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tierlake.sources.feeds import with_outcome

STRETCH = "run_id bigint, stretch bigint, first bigint, last bigint, max_page int, ended bigint"
REPORT = "run_id bigint, silent_since_us bigint, max_page int, stands boolean"
#: No response has ended the run.
NEVER = 2**63 - 1

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state with the RocksDB provider."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def _merged(stretches: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    return stretches.groupby(keys, as_index=False).agg(
        {"first": "min", "last": "max", "max_page": "max", "ended": "min"}
    )


def silences(stretches: pd.DataFrame, quiet: int, present: int) -> dict[int, int]:
    """When a run fell silent, with its greatest page up to then, from its
    stretches in order of time. All times are in microseconds."""
    following = stretches["first"].shift(-1, fill_value=NEVER)
    since = stretches["last"]
    silent = (following - since > quiet) & (since + quiet < present) & (since < stretches["ended"].min())
    return dict(zip(since[silent].tolist(), stretches["max_page"].cummax()[silent].tolist()))


class SilenceWatch(StatefulProcessor):
    """Reports the silences of each run, and again what changes about them."""

    def __init__(self, quiet: int):
        self.quiet = quiet

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.stretches = handle.getMapState("stretches", "stretch bigint", "first bigint, last bigint, max_page int, ended bigint")
        self.reported = handle.getMapState("reported", "since bigint", "max_page int")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = _merged(pd.concat(rows), ["stretch"])
        for stretch, first, last, page, ended in new[["stretch", "first", "last", "max_page", "ended"]].itertuples(index=False):
            at = (int(stretch),)
            old = self.stretches.getValue(at) if self.stretches.containsKey(at) else (first, last, page, ended)
            self.stretches.updateValue(
                at, (int(min(first, old[0])), int(max(last, old[1])), int(max(page, old[2])), int(min(ended, old[3])))
            )
        yield from self._changes(key, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._changes(key, timerValues)

    def _changes(self, key, timer_values) -> Iterator[pd.DataFrame]:
        known = sorted((*at, *facts) for at, facts in self.stretches.iterator())
        run = pd.DataFrame(known, columns=["stretch", "first", "last", "max_page", "ended"])
        present = timer_values.getCurrentWatermarkInMs()
        found = silences(run, self.quiet, present)
        before = {since: page for (since,), (page,) in self.reported.iterator()}
        changes = [(key[0], since, page, True) for since, page in found.items() if before.get(since) != page]
        changes += [(key[0], since, page, False) for since, page in before.items() if since not in found]
        for _, since, page, stands in changes:
            if stands:
                self.reported.updateValue((since,), (page,))
            else:
                self.reported.removeKey((since,))
        due = int(run["last"].max()) + self.quiet + 1
        if due > present:
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(due)
        if changes:
            yield pd.DataFrame(changes, columns=["run_id", "silent_since_us", "max_page", "stands"])

    def close(self) -> None:
        pass


def stalled_runs(stream: DataFrame, quiet: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Silences of fetch runs longer than `quiet`: run_id, silent_since,
    max_page (the greatest fetched up to then) and stands, which is false where
    late responses take an earlier report back.

    Start the stream within `state_on_disk`.
    """
    width = quiet // timedelta(microseconds=1)
    at = F.unix_micros("fetched_at")
    facts = with_outcome(stream.select("run_id", "page", "status", "body", "fetched_at")).select(
        "run_id",
        F.floor(at / width).cast("bigint").alias("stretch"),
        at.alias("first"),
        at.alias("last"),
        F.col("page").cast("int").alias("max_page"),
        F.when(F.col("outcome") == "end", at).otherwise(NEVER).alias("ended"),
        # Watermarks count in milliseconds. On a clock that runs a thousand
        # times as fast, these are the microseconds of fetch times.
        F.timestamp_micros(at * 1000).alias("clock"),
    )

    def combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _merged(batch, ["run_id", "stretch"])

    # Without its clock no row counts as late, so none is dropped.
    timed = facts.withWatermark("clock", "0 seconds").drop("clock")
    return (
        timed.mapInPandas(combined, STRETCH)
        .groupBy("run_id")
        .transformWithStateInPandas(SilenceWatch(width), REPORT, outputMode="Update", timeMode="EventTime")
        .select("run_id", F.timestamp_micros("silent_since_us").alias("silent_since"), "max_page", "stands")
    )
