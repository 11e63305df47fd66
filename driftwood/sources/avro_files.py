"""Avro container files through Spark's built-in Avro file source.

Every file carries its writer schema, so readers need nothing else. The
source is addressed by its short name ``avro`` when the Avro module is
registered, and by its implementing class otherwise.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def _missing_source(err: Exception) -> bool:
    text = str(err)
    return "Failed to find data source" in text or "DATA_SOURCE_NOT_FOUND" in text


def _with_avro_format(action):
    """Run ``action(format_name)`` with the first Avro source name that resolves."""
    for name in AVRO_FORMATS:
        try:
            return action(name)
        except Exception as err:
            if name != AVRO_FORMATS[-1] and _missing_source(err):
                continue
            raise


def write_avro_files(df: DataFrame, path: str, schema: dict, mode: str = "errorifexists") -> None:
    """Write ``df`` as Avro container files with ``schema`` embedded."""
    _with_avro_format(lambda fmt: df.write.format(fmt).option("avroSchema", json.dumps(schema))
                      .mode(mode).save(path))


def read_avro_files(spark: SparkSession, path: str, schema: dict | None = None) -> DataFrame:
    """Read Avro container files, optionally presenting them under a reader schema."""
    def load(fmt: str) -> DataFrame:
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.option("avroSchema", json.dumps(schema))
        return reader.load(path)

    return _with_avro_format(load)
