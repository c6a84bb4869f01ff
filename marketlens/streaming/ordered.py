"""Feeds folded in event-time order, one micro-batch after another, on the batch jobs.

Spark holds each event as an entry of its own until the watermark has passed
it.  So a micro-batch hands on only events that are older than all still to
come, and the batch job can run on them as on any table, busy keys split as
usual.  What it changes (a status, a stock, a balance) is stored with the
micro-batch, and the next one starts from there.

Each micro-batch has a folder under the sink with the events it got, the state
it changed and, written last, its outcomes.  A micro-batch that is run again
after a stop keeps what was finished, so outcomes are neither lost nor repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.sources.snapshot import finished_attempt, subfolders, write_once
from marketlens.streaming.common import read_feed

RELEASE_SPAN = "10 minutes"  # events are handed on in spans of this length
MERGE_EVERY = 16  # micro-batches between two that store the whole state


def ordered_events(spark: SparkSession, feed: str, schema: T.StructType, delay: str,
                   max_files_per_trigger: int | None) -> DataFrame:
    """The events of a feed once each, handed on when no earlier one can arrive any more."""
    events = read_feed(spark, feed, schema, "ts", delay, max_files_per_trigger)
    held = events.groupBy(F.window("_event_time", RELEASE_SPAN), "event_id").agg(
        F.min(F.struct(*[f for f in schema.fieldNames() if f != "event_id"])).alias("_e"))
    return held.select("event_id", "_e.*")


def _folder(sink: str, batch: int) -> str:
    return f"{sink.rstrip('/')}/batch-{batch:09d}"


class StoredState:
    """Tables of changed rows by key, as the micro-batches before ``batch`` left them."""

    def __init__(self, spark: SparkSession, sink: str, batch: int) -> None:
        self._spark, self._sink, self._batch = spark, sink, batch

    def read(self, name: str, schema: str) -> DataFrame:
        """The newest row of each key; the key is the first column of ``schema``."""
        first = max(self._batch - 1, 0) // MERGE_EVERY * MERGE_EVERY
        found = [(k, finished_attempt(self._spark, f"{_folder(self._sink, k)}/{name}")) for k in range(first, self._batch)]
        parts = [self._spark.read.schema(schema).parquet(path).withColumn("_batch", F.lit(k)) for k, path in found if path]
        if not parts:
            return self._spark.createDataFrame([], schema)
        rows = reduce(DataFrame.unionByName, parts)
        key, *values = [c for c in rows.columns if c != "_batch"]
        return rows.groupBy(key).agg(*[F.max_by(c, "_batch").alias(c) for c in values])

    def write(self, name: str, schema: str, changed: DataFrame) -> None:
        """Store the ``changed`` rows, now and then together with all unchanged ones."""
        if self._batch % MERGE_EVERY == 0:
            earlier = self.read(name, schema)
            changed = changed.select(earlier.columns)
            changed = changed.unionByName(earlier.join(changed, earlier.columns[0], "left_anti"))
        write_once(self._spark, f"{_folder(self._sink, self._batch)}/{name}", changed)


Fold = Callable[[DataFrame, StoredState], tuple[DataFrame, dict[str, DataFrame]]]


def start_ordered(events: DataFrame, fold: Fold, state: dict[str, str], sink: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Run ``fold`` on each micro-batch of :func:`ordered_events`.

    ``fold`` takes the events and the stored state, and returns outcomes and
    the changed rows of each table named in ``state`` (name to schema).
    """
    spark = events.sparkSession

    def run(batch: DataFrame, number: int) -> None:
        # written first: the events are read several times, and a stream is computed anew each time
        path = write_once(batch.sparkSession, f"{_folder(sink, number)}/events", batch)
        own = spark.read.schema(batch.schema).parquet(path)
        stored = StoredState(spark, sink, number)
        if own.isEmpty():
            if number % MERGE_EVERY == 0:
                for name, schema in state.items():
                    stored.write(name, schema, spark.createDataFrame([], schema))
            return
        outcomes, changed = fold(own, stored)
        for name, schema in state.items():
            stored.write(name, schema, changed[name])
        write_once(spark, f"{_folder(sink, number)}/outcomes", outcomes)

    writer = events.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(run)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_outcomes(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """Outcomes of all finished micro-batches under ``sink``."""
    found: Sequence[str | None] = [finished_attempt(spark, f"{folder}/outcomes") for folder in subfolders(spark, sink)]
    paths = [path for path in found if path]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
