"""Stream sources and idempotent sinks.

Sources: a Parquet table read as a file stream (new files become new
micro-batches), or a Kafka topic when the Kafka connector is deployed.

Sinks: :func:`write_batch` writes one micro-batch into its own
``sink_epoch=<n>`` folder with overwrite. A retried batch rewrites the same
folder, so ``foreachBatch`` handlers built on it are exactly-once even though
``foreachBatch`` itself only promises at-least-once delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from driftwood.sources.tables import table_path

# Folder key under which each micro-batch of a sink is written.
EPOCH_COLUMN = "sink_epoch"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stream_parquet(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or a single Parquet file) as a file stream.

    A single file is read through its folder with a file-name filter, since
    a file stream must watch a folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One table of a tables folder as a file stream."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    return stream_parquet(spark, path, schema, max_files_per_trigger)


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                 extra: dict[str, str] | None = None) -> DataFrame:
    """A Kafka topic as a stream of envelopes (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in (extra or {}).items():
        reader = reader.option(k, v)
    return (reader.load()
            .selectExpr("key", "value", "topic", "partition", "offset", "timestamp"))


def write_batch(df: DataFrame, path: str, batch_id: int, compression: str | None = None) -> None:
    """Write one micro-batch to ``path/sink_epoch=<batch_id>``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(f"{path}/{EPOCH_COLUMN}={batch_id}")


def read_sink(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Everything written to a sink folder, without the ``sink_epoch`` column.

    An empty DataFrame of ``schema`` when nothing has been written yet.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    return df.drop(EPOCH_COLUMN) if EPOCH_COLUMN in df.columns else df


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
