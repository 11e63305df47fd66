"""Tables that a job writes for itself: later steps read them instead of computing them again."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame

from driftwood.session import new_work_dir

# Makes Spark delete a query's shuffle files when the query ends, not when the driver next collects garbage.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The folder of each table that this process has written.
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table in a fresh folder on shared storage.

    Work that follows reads the files: an executor that is lost costs its own
    tasks only, and an expensive step is never run twice. Once the files are
    there, the shuffles that led to them are of no more use and are deleted.
    """
    path, conf = new_work_dir(df.sparkSession, label), df.sparkSession.conf
    before = conf.get(RELEASE_SHUFFLES)
    conf.set(RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(RELEASE_SHUFFLES, before)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables made by :func:`written`, once all that is computed from them is written too."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
