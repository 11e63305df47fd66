"""Visits, percentiles, schema checks, archives and exports on small rows and against other jobs."""

import datetime as dt
import io
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from driftwood.operators import extract_files
from driftwood.operators.messages import click_sessions
from driftwood.operators.sequence import exact_percentiles
from driftwood.plans import lake_jobs, message_reports, stream_jobs
from driftwood.sources.record_state import apply_history
from driftwood.sources.streams import run_available, stream_parquet
from driftwood.streaming.archive import archive_by_day, read_archive

KEY = ["topic", "partition", "offset"]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_half_an_hour_stays_in_a_visit_and_more_does_not(spark):
    start = dt.datetime(2024, 3, 1, 10, 20)
    minutes = [0, 30, 60, 60, 90.0001, 500]
    clicks = spark.createDataFrame([("a", start + dt.timedelta(minutes=m)) for m in reversed(minutes)] + [("b", start)],
                                   "user string, timestamp timestamp")
    found = {(r.user, (r.session_start - start).seconds // 60, r.n_clicks) for r in click_sessions(clicks).collect()}
    assert found == {("a", 0, 4), ("a", 90, 1), ("a", 500, 1), ("b", 0, 1)}


def test_visits_hold_all_clicks_with_a_user(spark, sf001):
    visits = message_reports.click_sessions(spark, sf001)
    assert visits.agg(F.sum("n_clicks")).first()[0] == message_reports.click_users(spark, sf001).count()


@pytest.mark.parametrize("width", [1, 3, 1 << 20])
def test_percentiles_by_rank(spark, width):
    groups = {"a": list(range(-20, 20)), "b": [7] * 9 + [8], "c": [5]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v long")
    expected = {(g, sorted(v)[-(-len(v) * 50 // 100) - 1], sorted(v)[-(-len(v) * 95 // 100) - 1]) for g, v in groups.items()}
    assert {tuple(r) for r in exact_percentiles(df, ["g"], "v", [50, 95], width).collect()} == expected


def record(*fields, **more):
    return {"type": "record", "name": "R", "fields": list(fields), **more}


def field(name, kind, **more):
    return {"name": name, "type": kind, **more}


COLOURS = {"type": "enum", "name": "C", "symbols": ["red", "blue"]}
NODE = record(field("next", ["null", "R"]))


def parquet_file(**columns):
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def test_columns_of_extract_files(spark):
    number, text = parquet_file(a=pa.array([1], pa.int64())), parquet_file(a=pa.array([], pa.string()), b=pa.array([], pa.date32()))
    files = [("x/2021/02/30/1.parquet", number), ("x/2021/02/30/2.parquet", text), ("x/2021/03/01/1.parquet", number),
             ("x/2021/03/01/2.parquet", number[:-5]), ("x/2021/03/01/3.parquet", b""), ("x/2021/03/01/_4.parquet", text),
             ("x/2021/3/1/1.parquet", text), ("1.parquet", text), ("x/2021/03/01/5.parquet", b"PAR1" * 4)]
    columns = extract_files.file_columns(spark.createDataFrame(files, "file_path string, content binary"))
    assert rows(extract_files.schema_drift(columns)) == [
        ("2021/02/30", "a", "BIGINT", 1, 2, True), ("2021/02/30", "a", "STRING", 1, 1, True),
        ("2021/02/30", "b", "DATE", 1, 1, False), ("2021/03/01", "a", "BIGINT", 1, 2, True)]
    assert [r.file_path[-9:] for r in extract_files.unreadable_files(columns).orderBy("file_path").collect()] == [
        "2.parquet", "3.parquet", "5.parquet"]


def test_column_types_are_those_that_spark_reads(spark, scratch):
    everything = spark.sql("SELECT 1 i, 2L l, 1.5D d, 1.25BD m, 'x' s, X'00' b, true t, current_date() day, current_timestamp() at, "
                           "localtimestamp() here, array(1) a, map('k', 1) e, struct(1 AS f) r")
    for kind in ("INT96", "TIMESTAMP_MICROS"):
        spark.conf.set("spark.sql.parquet.outputTimestampType", kind)
        everything.write.parquet(f"{scratch}/{kind}")
    spark.conf.unset("spark.sql.parquet.outputTimestampType")
    files = spark.read.format("binaryFile").load([f"{scratch}/INT96", f"{scratch}/TIMESTAMP_MICROS"]).where("path LIKE '%.parquet'")
    found = extract_files.schema_drift(extract_files.file_columns(
        files.select(F.concat(F.lit("x/2021/01/01/"), F.element_at(F.split("path", "/"), -1)).alias("file_path"), "content")))
    assert {r.column_name: r.column_type for r in found.collect()} == {
        f.name: f.dataType.simpleString().upper() for f in everything.schema}
    assert found.where("conflicts OR n_files != 2").isEmpty()


def test_days_can_be_applied_again_and_in_any_order(spark, sf001, scratch):
    extract = spark.read.parquet(f"{sf001}/lake_rows.parquet")
    early = extract.where("file_path < 's3://raw-lake-0001.example/ledger_export/2020/06'")
    for part in (extract.subtract(early), early, early):
        history = apply_history(spark, f"{scratch}/state", part)
    assert rows(history) == rows(lake_jobs.record_history(spark, sf001))


def test_archive_keeps_each_message_once_in_its_day(spark, sf001, scratch):
    messages = spark.read.parquet(f"{sf001}/messages.parquet").withColumn(
        "topic", F.when(F.col("topic") == "iterations", "_schemas").otherwise(F.col("topic")))
    landing = f"{scratch}/landing"
    for _ in range(2):  # the second run finds every message again
        messages.write.mode("append").parquet(landing)
        run_available(archive_by_day(stream_parquet(spark, landing, messages.schema), f"{scratch}/archive"))
    found = read_archive(spark, f"{scratch}/archive", stream_jobs.ENVELOPE_SCHEMA)
    expected = messages.distinct().withColumn("path", F.concat_ws("/", "topic", F.date_format("timestamp", "yyyy/MM/dd")))
    assert found.count() == expected.count()
    assert expected.select(*found.columns).exceptAll(found).isEmpty()


def test_rejected_and_accepted_messages_add_up(spark, sf001):
    report = stream_jobs.quarantine_report(spark, sf001)
    rejected = {r.consumer: r.n for r in report.groupBy("consumer").agg(F.sum("n_messages").alias("n")).collect()}
    messages = spark.read.parquet(f"{sf001}/messages.parquet").select(*KEY).distinct()
    for job, topic in ((stream_jobs.consume_json_clicks, "clicks.json"), (stream_jobs.consume_avro_clicks, "clicks.avro"),
                       (stream_jobs.consume_purchases, "purchases")):
        assert job(spark, sf001).count() + rejected[job.__name__] == messages.where(F.col("topic") == topic).count()
