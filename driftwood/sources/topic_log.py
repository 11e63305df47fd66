"""Topics kept as files, read from chosen offsets in batches of bounded size.

A *topic log* is a folder of Parquet files in which the messages of a topic
partition lie in order of their offsets. Beside them, ``_ranges`` says which
offsets of which partition each file holds. The data source ``topic_log`` reads
such a folder as a table or as a stream whose progress is one offset for each
partition, so a reader can start anywhere, take a bounded number of messages at
a time, and go on where it stopped without remembering single messages.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from driftwood.operators.messages import ENVELOPE_COLUMNS, MESSAGE_KEY
from driftwood.sources.streams import path_exists

ENVELOPE_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
_ARROW_SCHEMA = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
                           ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC"))])
# Offsets of each partition of a topic, by its number as text, as JSON keeps it.
Offsets = dict[str, int]


def append_messages(messages: DataFrame, root: str) -> None:
    """Add ``messages`` to the topic log at ``root``, each ``(topic, partition, offset)`` once.

    Offsets only grow in a log: a message at or before the last stored offset of
    its partition is a repeated delivery and is left out. Files of a stopped run
    are not in ``_ranges`` and are never read.
    """
    spark, folder = messages.sparkSession, f"{root}/{uuid.uuid4().hex}"
    if path_exists(spark, f"{root}/_ranges"):
        stored = spark.read.parquet(f"{root}/_ranges").groupBy("topic", "partition").agg(F.max("last").alias("_stored"))
        messages = (messages.join(stored, ["topic", "partition"], "left")
                    .where(F.col("_stored").isNull() | (F.col("offset") > F.col("_stored"))))
    # Copies of a message share a range, so that dropping them takes no other shuffle.
    (messages.select(*ENVELOPE_COLUMNS).repartitionByRange(*MESSAGE_KEY).dropDuplicates(MESSAGE_KEY)
     .sortWithinPartitions(*MESSAGE_KEY).write.parquet(folder))
    (spark.read.schema(ENVELOPE_SCHEMA).parquet(folder).groupBy(F.col("_metadata.file_path").alias("file"), "topic", "partition")
     .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
     .coalesce(1).write.mode("append").parquet(f"{root}/_ranges"))


@dataclass
class FileRanges(InputPartition):
    """What one task reads: of one file, for each partition, offsets from one up to before another."""

    file: str
    topic: str
    ranges: list[tuple[int, int, int]]


class _Log:
    """The files of one topic, as the ranges on record say."""

    def __init__(self, options: dict[str, str]):
        self.root, self.topic, self.starting = options["path"], options["topic"], options.get("startingoffsets", "earliest")
        self.at_once = int(options.get("maxmessagesperbatch", 0))

    def ranges(self) -> dict[str, list[tuple[int, int, str]]]:
        """For each partition, ``first, end, file`` in order; ``end`` is the offset after the last."""
        fs, path = pyarrow.fs.FileSystem.from_uri(f"{self.root}/_ranges")
        table = ds.dataset(path, format="parquet", filesystem=fs).to_table(filter=pc.field("topic") == self.topic)
        found = defaultdict(list)
        for row in table.to_pylist():
            found[str(row["partition"])].append((row["first"], row["last"] + 1, row["file"]))
        return {partition: sorted(files) for partition, files in found.items()}

    def start(self) -> Offsets:
        ranges = self.ranges()
        if self.starting == "latest":
            return {p: files[-1][1] for p, files in ranges.items()}
        chosen = {} if self.starting == "earliest" else json.loads(self.starting)
        return {p: int(chosen.get(p, files[0][0])) for p, files in ranges.items()}

    def tasks(self, start: Offsets, end: Offsets) -> list[FileRanges]:
        wanted = defaultdict(list)
        for partition, files in self.ranges().items():
            for first, last, file in files:
                # A partition that did not exist at the start is read from its beginning.
                low, high = max(first, start.get(partition, first)), min(last, end.get(partition, first))
                if low < high:
                    wanted[file].append((int(partition), low, high))
        return [FileRanges(file, self.topic, ranges) for file, ranges in wanted.items()]


def next_offsets(at: Offsets, ranges: dict[str, list[tuple[int, int, str]]], at_once: int) -> Offsets:
    """Where a batch of at most ``at_once`` messages (0: all) ends that begins at ``at``.

    Partitions take part in proportion to what they have left. Stretches between files are skipped.
    """
    begins, left = {}, {}
    for partition, files in ranges.items():
        ahead = [(max(first, at.get(partition, first)), end) for first, end, _ in files if end > at.get(partition, first)]
        begins[partition] = ahead[0][0] if ahead else at.get(partition, files[-1][1])
        # A batch ends within one file's offsets, as what lies behind a gap is not counted.
        left[partition] = ahead[0][1] - ahead[0][0] if ahead and at_once else ahead[-1][1] - begins[partition] if ahead else 0
    total = sum(left.values())
    if not at_once or total <= at_once:
        taken = left
    else:
        taken = {p: n * at_once // total for p, n in left.items()}
        spare = at_once - sum(taken.values())
        for partition in sorted(left, key=lambda p: taken[p] - left[p])[:spare]:
            taken[partition] += 1
    return at | {p: begins[p] + n for p, n in taken.items() if n}


def read_ranges(task: FileRanges) -> Iterator[pa.RecordBatch]:
    fs, path = pyarrow.fs.FileSystem.from_uri(task.file)
    wanted = pc.scalar(False)
    for partition, low, high in task.ranges:
        wanted |= (pc.field("partition") == partition) & (pc.field("offset") >= low) & (pc.field("offset") < high)
    data = ds.dataset(path, format="parquet", filesystem=fs, schema=_ARROW_SCHEMA)
    for batch in data.to_batches(filter=(pc.field("topic") == task.topic) & wanted):
        if batch.num_rows:
            yield batch


class _TableReader(DataSourceReader):
    def __init__(self, log: _Log):
        self.log = log

    def partitions(self) -> list[FileRanges]:
        return self.log.tasks(self.log.start(), next_offsets({}, self.log.ranges(), 0))

    def read(self, partition: FileRanges) -> Iterator[pa.RecordBatch]:
        return read_ranges(partition)


class _StreamReader(DataSourceStreamReader):
    """Spark asks for the latest offset without saying where it is, so the reader keeps count."""

    def __init__(self, log: _Log):
        self.log, self.at = log, None

    def initialOffset(self) -> Offsets:
        return self.log.start()

    def latestOffset(self) -> Offsets:
        self.at = next_offsets(self.log.start() if self.at is None else self.at, self.log.ranges(), self.log.at_once)
        return self.at

    def partitions(self, start: Offsets, end: Offsets) -> list[FileRanges]:
        # Also called when a query is started again, with the offsets that it had reached.
        self.at = end
        return self.log.tasks(start, end)

    def read(self, partition: FileRanges) -> Iterator[pa.RecordBatch]:
        return read_ranges(partition)


class TopicLog(DataSource):
    """Format ``topic_log``. Options:

    ``path``, ``topic``; ``startingOffsets``: ``earliest``, ``latest`` or JSON such as
    ``{"0": 120}`` (partitions that it leaves out begin at their earliest message);
    ``maxMessagesPerBatch``: what a stream takes at once, at most. A stream with the trigger
    ``availableNow`` takes one batch; :func:`run_to_end` takes them all.
    """

    @classmethod
    def name(cls) -> str:
        return "topic_log"

    def schema(self) -> str:
        return ENVELOPE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _TableReader(_Log(dict(self.options)))

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(_Log(dict(self.options)))


def stream_topic(spark: SparkSession, root: str, topic: str, starting_offsets: str | dict[int, int] = "earliest",
                 messages_at_once: int = 0) -> DataFrame:
    """A topic of the log at ``root`` as a stream of envelopes, each message once."""
    spark.dataSource.register(TopicLog)
    starting = starting_offsets if isinstance(starting_offsets, str) else json.dumps(starting_offsets)
    return (spark.readStream.format("topic_log").option("path", root).option("topic", topic)
            .option("startingOffsets", starting).option("maxMessagesPerBatch", messages_at_once).load())


def run_to_end(query: StreamingQuery) -> None:
    """Let a query take batch after batch until the log has no more, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
