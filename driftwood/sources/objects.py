"""Listing and deleting objects of a bucket (or any file system pyarrow can open).

Listing goes down level by level: tasks list folders with ``pyarrow.fs``, and the
folders they find are dealt out again for the next round, so a deep or lopsided
tree keeps all tasks busy. Unlike Spark's ``binaryFile`` source this lists every
object, empty ones and names starting with ``_`` or ``.`` included.

Deleting runs on executors over a saved manifest. A delete of an object
that is already gone counts as done, so a retried task or a rerun is
harmless, and keys with a ``..`` segment are refused rather than resolved.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.sources.work_tables import written

# Executors run the listing and deleting functions below; ship this module
# with them so that they need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "key string, size bigint, modified_at timestamp"
# Entries of one folder that a task passes on at once.
ENTRIES_AT_ONCE = 10_000
AUDIT_SCHEMA = "key string, size bigint, status string"


def _fs(root: str):
    from pyarrow import fs
    filesystem, base = fs.FileSystem.from_uri(root)
    return filesystem, base.rstrip("/")


def _list_folders(root: str, prefix: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What lies directly in each ``folder``; folders themselves come with an empty size."""
    from pyarrow import fs
    filesystem, base = _fs(root)
    for b in batches:
        for folder in b.column("folder").to_pylist():
            infos = filesystem.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/"), allow_not_found=True))
            for first in range(0, len(infos), ENTRIES_AT_ONCE):
                entries = [(i.path[len(base) + 1:], i) for i in infos[first:first + ENTRIES_AT_ONCE]]
                # A folder counts if objects below it can have the prefix.
                entries = [(key, i) for key, i in entries if key.startswith(prefix)
                           or (i.type == fs.FileType.Directory and prefix.startswith(f"{key}/"))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key for key, _ in entries], pa.string()),
                     pa.array([i.size if i.type == fs.FileType.File else None for _, i in entries], pa.int64()),
                     pa.array([i.mtime for _, i in entries], pa.timestamp("us", "UTC"))],
                    names=["key", "size", "modified_at"])


def list_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Every object under ``root`` whose key starts with ``prefix`` (plain text).

    The prefix is text, not a folder: ``logs`` also lists ``logs2/...``. A store
    gives the entries of one folder in order only, so one task reads them; they are
    stored in pieces, which later steps share out.
    """
    found, folders = [], spark.createDataFrame([(prefix.rpartition("/")[0],)], "folder string")
    while True:
        tasks = folders.repartition(4 * spark.sparkContext.defaultParallelism, "folder")
        entries = written(tasks.mapInArrow(lambda batches: _list_folders(root, prefix, batches), LISTING_SCHEMA), "listing")
        found.append(entries.where("size IS NOT NULL"))
        folders = entries.where("size IS NULL").select(F.col("key").alias("folder"))
        if folders.isEmpty():
            return reduce(DataFrame.unionByName, found)


def _delete_one(filesystem, path: str) -> None:
    """Delete an object. One that is gone is fine; a folder marker goes with its folder, once that is empty."""
    from pyarrow import fs
    if not path.endswith("/"):
        try:
            filesystem.delete_file(path)
        except FileNotFoundError:
            pass
    elif (filesystem.get_file_info(path.rstrip("/")).type == fs.FileType.Directory
          and not filesystem.get_file_info(fs.FileSelector(path.rstrip("/")))):
        filesystem.delete_dir(path.rstrip("/"))


def _delete(root: str, dry_run: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filesystem, base = _fs(root)
    for b in batches:
        keys = b.column("key").to_pylist()
        sizes = b.column("size").to_pylist()
        status = []
        for key in keys:
            if ".." in key.split("/"):
                status.append("refused")
            elif dry_run:
                status.append("would_delete")
            else:
                _delete_one(filesystem, f"{base}/{key}")
                status.append("deleted")
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), pa.array(sizes, pa.int64()), pa.array(status, pa.string())],
            names=["key", "size", "status"])


def delete_objects(spark: SparkSession, manifest_path: str, root: str, audit_path: str,
                   dry_run: bool = True) -> DataFrame:
    """Delete (or, by default, only plan to delete) every object of a saved manifest.

    The manifest must already be saved at ``manifest_path``, so what is
    deleted is fixed before anything is deleted. The audit table is written
    once to ``audit_path`` and returned; reading it never repeats deletes.
    """
    # A manifest is a small file even for very many objects; deleting them is worth many tasks.
    manifest = (spark.read.parquet(manifest_path).select("key", "size")
                .repartition(4 * spark.sparkContext.defaultParallelism, "key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _delete(root, dry_run, batches)

    manifest.mapInArrow(run, AUDIT_SCHEMA).write.mode("errorifexists").parquet(audit_path)
    return spark.read.parquet(audit_path)


def _move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyarrow import fs
    for b in batches:
        for source, target in zip(b.column("source").to_pylist(), b.column("target").to_pylist(), strict=True):
            filesystem, old = fs.FileSystem.from_uri(source)
            new = fs.FileSystem.from_uri(target)[1]
            # An earlier attempt may have moved it, or never have put it there.
            if filesystem.get_file_info(old).type == fs.FileType.File:
                filesystem.create_dir(new.rpartition("/")[0], recursive=True)
                filesystem.move(old, new)
        yield b


def move_files(files: DataFrame) -> None:
    """Move each ``source`` to its ``target``, in many tasks; files that are not there (any more) are passed over."""
    files = files.select("source", "target")
    tasks = 4 * files.sparkSession.sparkContext.defaultParallelism
    files.repartition(tasks, "source").mapInArrow(_move, files.schema).write.format("noop").mode("overwrite").save()
