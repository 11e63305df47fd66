"""Batch jobs that build message payloads from record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import messages as M
from driftwood.operators.avro import encode_records, registry_schemas
from driftwood.operators.payloads import encode_json, format_text_messages, nest_attributes, page_popularity
from driftwood.plans.stream_jobs import CLICK_RECORD, CLICK_SCHEMA_ID, click_records
from driftwood.session import new_work_dir
from driftwood.sources.avro_files import read_avro_files, write_avro_files
from driftwood.sources.tables import read_table

PURCHASE_JSON_FIELDS = ("username", "currency", "amount")


def format_text_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'iteration <n>' payloads, numbering the distinct purchases by id from 0."""
    return format_text_messages(read_table(spark, tables_dir, "purchases"), "purchase_id", "iteration {n}")


def encode_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase row as one JSON object (username, currency, amount)."""
    return encode_json(read_table(spark, tables_dir, "purchases"), PURCHASE_JSON_FIELDS).select("purchase_id", "value")


def nest_attributes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click's map from page to (element, content)."""
    return nest_attributes(read_table(spark, tables_dir, "click_attributes"))


def click_page_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per (page, element) among the attribute maps."""
    return page_popularity(read_table(spark, tables_dir, "click_attributes"))


def route_partitions_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """A partition out of ``n`` for every purchase, by a stable hash of its username."""
    purchases = read_table(spark, tables_dir, "purchases").select("purchase_id", "username")
    return M.route_partitions(purchases, "username", n)


def _click_schema(spark: SparkSession, tables_dir: str) -> dict:
    registry = read_table(spark, tables_dir, "schema_versions")
    return registry_schemas(registry, [CLICK_SCHEMA_ID])[CLICK_SCHEMA_ID]


def encoded_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clicks with their attribute maps, encoded as framed Avro under schema 1."""
    clicks = read_table(spark, tables_dir, "click_events").dropDuplicates(["click_id"])
    maps = nest_attributes(read_table(spark, tables_dir, "click_attributes"))
    return encode_records(click_records(clicks, maps), CLICK_RECORD, _click_schema(spark, tables_dir),
                          CLICK_SCHEMA_ID)


def encode_avro_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoded_clicks(spark, tables_dir).select("click_id", "payload", "error")


def write_avro_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete click records written as Avro container files with schema 1, read back."""
    path = new_work_dir(spark, "avro_archive")
    records = encoded_clicks(spark, tables_dir).where(F.col("error").isNull()).select(*CLICK_RECORD)
    write_avro_files(records, path, _click_schema(spark, tables_dir))
    return read_avro_files(spark, path)


# ------------------------------------------------------------ reference SQL (DuckDB)

FORMAT_TEXT_MESSAGES_SQL = """
SELECT purchase_id, row_number() OVER (ORDER BY purchase_id) - 1 AS n,
       encode('iteration ' || CAST(row_number() OVER (ORDER BY purchase_id) - 1 AS VARCHAR)) AS value
FROM (SELECT DISTINCT purchase_id FROM purchases)
"""

ROUTE_PARTITIONS_SQL = """
SELECT purchase_id, username,
       CAST(('x' || substr(md5(username), 1, 8))::BIT::BIGINT % 3 AS INTEGER) AS "partition"
FROM purchases
"""
