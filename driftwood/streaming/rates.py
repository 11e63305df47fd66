"""Watching streams while they run: figures of consumer groups, and the speed of the queries themselves."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from driftwood.operators import polls as P
from driftwood.sources.lake import write_state


class Rate(NamedTuple):
    """One batch of a running query; rows a second as it arrived and as it was worked off."""

    query: str | None
    batch_id: int
    rows: int
    arriving: float
    processed: float


class RateListener(StreamingQueryListener):
    """Calls ``report`` after each batch of every query of the session.

    Add it with ``spark.streams.addListener`` before the queries start.
    """

    def __init__(self, report: Callable[[Rate], None]):
        self.report = report

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        self.report(Rate(p.name, p.batchId, p.numInputRows, p.inputRowsPerSecond, p.processedRowsPerSecond))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def keep_figures(figures: DataFrame, sink: str, checkpoint: str, finish: Callable[[DataFrame], DataFrame] = lambda df: df,
                 trigger: dict | None = None) -> StreamingQuery:
    """Write the groups of a streaming aggregation anew after each batch, as the next version of ``sink``.

    ``finish`` is applied to the whole table before. A version counts once it is complete
    (:func:`driftwood.sources.lake.read_state` reads the last one), so a stop while one is
    written leaves the figures before it readable.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_state(batch.sparkSession, sink, finish(batch))

    writer = figures.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def running_counts(polls: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Received messages per consumer group, kept up to date as polls arrive."""
    return keep_figures(P.running_counts(polls), sink, checkpoint, trigger=trigger)


def hourly_rates(polls: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """What each group got in each hour, and all it had received by then, kept up to date as polls arrive.

    Late polls count in their own hour, and in the totals from there on.
    """
    return keep_figures(P.hourly_results(polls), sink, checkpoint, P.with_totals, trigger)
