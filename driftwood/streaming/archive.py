"""A Parquet archive of messages in ``<topic>/yyyy/MM/dd`` folders."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftwood.functions.timeutil import utc_date
from driftwood.operators import messages as M
from driftwood.sources.streams import path_exists
from driftwood.streaming.consumers import dedupe_stream, start

FOLDERS = ["_topic", "_year", "_month", "_day"]
MOVES_AT_ONCE = 16
# Folders of the archive's own; no topic can have such a name.
PROGRESS, STAGED = "_~progress", "_~staged"


def _publish_files(spark: SparkSession, staged: str, root: str, prefix: str) -> None:
    """Move staged files into their topic's day folders; those that an earlier attempt moved are gone from ``staged``."""
    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.hadoop.fs.Path(staged)
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def move(path: str) -> None:
        *folders, name = path.split("/")[-len(FOLDERS) - 1:]
        folder = jvm.org.apache.hadoop.fs.Path("/".join([root, *(f.partition("=")[2] for f in folders)]))
        fs.mkdirs(folder)
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(folder, prefix + name)):
            raise OSError(f"could not move {path} to {folder}")

    files, found = fs.listFiles(source, True), []
    while files.hasNext():
        path = files.next().getPath()
        if path.getName().endswith(".parquet"):
            found.append(path.toString())
    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(move, found))


def archive_by_day(stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Store each message of all topics once, in the folder of its own UTC day.

    Progress is kept under ``root``, so another run on the same archive adds
    only what is new. A batch is written to a folder beside it first. Once
    complete it is never written again, only moved, so a stop at any point
    neither loses nor repeats a message.
    """
    day = utc_date(F.col("timestamp"))
    parts = [F.col("topic"), *[F.date_format(day, p) for p in ("yyyy", "MM", "dd")]]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, staged = batch.sparkSession, f"{root}/{STAGED}/{batch_id}"
        if not path_exists(spark, f"{staged}/_SUCCESS"):
            rows = batch.select(*M.ENVELOPE_COLUMNS, *[p.alias(f) for p, f in zip(parts, FOLDERS)])
            # Gathers small days into few files and still splits large ones.
            rows.hint("rebalance", *FOLDERS).write.mode("overwrite").partitionBy(*FOLDERS).parquet(staged)
        _publish_files(spark, staged, root, f"batch-{batch_id}-")

    return start(dedupe_stream(stream), handle, f"{root}/{PROGRESS}", trigger)


def read_archive(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The archived messages, each with ``path``, the folder it lies in."""
    root_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = root_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # Spark passes over folders that begin with "_", as some topics do, unless they are named.
    topics = [f.getPath().toString() for f in fs.listStatus(root_path) if f.getPath().getName() not in (PROGRESS, STAGED)]
    if not topics:
        return spark.createDataFrame([], f"{schema}, path string")
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*topics)
    folder = F.slice(F.split(F.col("_metadata.file_path"), "/"), -len(FOLDERS) - 1, len(FOLDERS))
    return rows.select("*", F.array_join(folder, "/").alias("path"))
