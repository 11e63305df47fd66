"""Jobs on small tables that the tests write."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from driftwood.operators.messages import decode_json_fields, validate_purchases
from driftwood.operators.payloads import nest_attributes
from driftwood.operators.polls import OFFSETS_PER_RANGE, consumer_group_lag
from driftwood.operators.tables import NewColumn, profile_columns
from driftwood.plans import message_reports, table_jobs
from driftwood.session import new_name
from driftwood.sources.collections import load_collections, read_collections
from driftwood.sources.keyed_state import PARTS, part_folders, read_keyed
from driftwood.sources.lake import read_state
from driftwood.sources.message_table import create_message_table, expire_table
from driftwood.sources.streams import read_sink, run_available, stream_parquet
from driftwood.streaming import rates
from driftwood.streaming.consumers import consume_in_batches


def test_repeated_keys_and_amounts_with_a_fraction(spark):
    # These payloads are made up for the test.
    texts = ['{"email":"a","email":"b","uri":"u"}', '{"username":"x","currency":"eur","amount":100}',
             '{"username":"x","currency":"eur","amount":100.0}']
    df = spark.createDataFrame([(t.encode(),) for t in texts], "value binary")
    first = decode_json_fields(df, ["email", "uri"]).collect()[0]
    assert (first.email, first.uri) == ("b", "u")
    assert [r.reason for r in validate_purchases(df).collect()] == ["bad_username", None, "bad_amount"]


class Stopped(Exception):
    pass


@pytest.mark.parametrize("statement", range(1, 5))
def test_migration_can_be_stopped_and_run_again(spark, monkeypatch, statement):
    name, columns = new_name("widened"), table_jobs.LEGACY_NEW_COLUMNS
    spark.createDataFrame([(i, i, i, i, i, i, i, i) for i in range(5)], [f"field_{i}" for i in range(1, 9)]).write.saveAsTable(name)
    left, run = [statement], type(spark).sql

    def stopping(self, text, *args, **kwargs):
        if name in text:
            left[0] -= 1
            if not left[0]:
                raise Stopped
        return run(self, text, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stopping)
    with pytest.raises(Stopped):
        table_jobs.migrate_table(spark, name, columns)
    monkeypatch.undo()
    widened = table_jobs.migrate_table(spark, name, columns)
    assert widened.count() == 5 and len(widened.columns) == 8 + len(columns)
    assert [t.name for t in spark.catalog.listTables() if t.name.startswith(name)] == [name]


def test_users_are_counted_on_the_day_of_the_envelope(spark, sf001):
    days = {r.day for r in message_reports.approx_distinct_users_per_topic_day(spark, sf001).collect()}
    assert min(days) >= dt.date(2024, 3, 1) and max(days) <= dt.date(2024, 3, 31)


def test_a_widened_table_is_stored_like_the_original(spark):
    name = new_name("orders")
    spark.sql(f"CREATE TABLE {name} (id int, note string, day date) USING orc PARTITIONED BY (day) "
              "COMMENT 'it''s kept' TBLPROPERTIES ('team' = 'sales')")
    spark.sql(f"INSERT INTO {name} VALUES (1, 'a', DATE'2024-01-01'), (2, 'b', DATE'2024-01-02')")
    table_jobs.migrate_table(spark, name, [NewColumn("amount", "bigint", -1, "id")])
    widened = table_jobs.migrate_table(spark, name, [NewColumn("currency", "string", "EUR", "amount")])
    assert widened.columns == ["id", "amount", "currency", "note", "day"]
    assert sorted(tuple(r)[:4] for r in widened.collect()) == [(1, -1, "EUR", "a"), (2, -1, "EUR", "b")]
    about = json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])
    assert about["provider"] == "orc" and about["partition_columns"] == ["day"]
    assert about["table_properties"]["team"] == "sales" and about["comment"] == "it's kept"


def test_only_the_day_of_the_cutoff_is_rewritten(spark, scratch):
    times = [dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc) for day in (1, 2, 3, 4) for hour in (0, 11, 12, 23)]
    messages = spark.createDataFrame([(None, b"m", "t", 0, i, at) for i, at in enumerate(times)],
                                     "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    name = new_name("messages")
    create_message_table(messages, name, scratch)

    def left():
        table = spark.table(name)
        return sorted(r.offset for r in table.collect()), set(table.inputFiles())

    before = left()[1]
    assert expire_table(spark, name, times[10], scratch) == [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    offsets, files = left()
    assert offsets == list(range(10, 16))
    assert [f for f in files if "day=2024-03-04" in f] == [f for f in before if "day=2024-03-04" in f]
    expire_table(spark, name, times[12], scratch)
    assert left() == (list(range(12, 16)), {f for f in before if "day=2024-03-04" in f})


def test_rates_are_reported_and_whole_versions_are_kept(spark, scratch):
    polls = spark.createDataFrame([("g", 3600 * h, b"m" if h % 2 else None, None) for h in range(6)],
                                  "group_id string, at long, value binary, error string")
    polls = polls.select("group_id", F.timestamp_seconds("at").alias("polled_at"), "value", "error")
    reports = []
    listener = rates.RateListener(reports.append)
    spark.streams.addListener(listener)
    try:
        for run in range(2):  # the second run goes on with the figures of the first
            polls.write.mode("append").parquet(f"{scratch}/polls")
            run_available(rates.hourly_rates(stream_parquet(spark, f"{scratch}/polls", polls.schema), f"{scratch}/sink", f"{scratch}/progress"))
            hours = sorted((r.n_messages, r.n_empty, r.total_messages) for r in read_state(spark, f"{scratch}/sink").collect())
            n = run + 1
            assert hours == sorted((n * (h % 2), n * (1 - h % 2), n * ((h + 1) // 2)) for h in range(6))
        os.makedirs(f"{scratch}/sink/v=99")  # a version whose writing was stopped
        assert read_state(spark, f"{scratch}/sink").count() == 6
        for _ in range(50):
            if sum(r.rows for r in reports) >= 12:
                break
            time.sleep(0.2)
        assert sum(r.rows for r in reports) == 12
    finally:
        spark.streams.removeListener(listener)


def test_handler_gets_at_most_ten_messages(spark, scratch):
    landing, calls = os.path.join(scratch, "landing"), os.path.join(scratch, "calls")
    os.makedirs(calls)
    rows = spark.range(37).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    rows.write.parquet(landing)

    def note(messages):
        with open(os.path.join(calls, str(messages["batch_id"].iloc[0])), "w") as file:
            file.write(str(len(messages)))

    run_available(consume_in_batches(stream_parquet(spark, landing, rows.schema), f"{scratch}/sink", f"{scratch}/ck", handler=note))
    sizes = [int(open(os.path.join(calls, n)).read()) for n in os.listdir(calls)]
    assert sorted(sizes) == [7, 10, 10, 10]
    assert read_sink(spark, f"{scratch}/sink", rows.schema).count() == 37


def test_loading_again_replaces_changed_documents(spark, scratch):
    # These documents are made up for the test.
    def load(*lines):
        tables = load_collections(spark, spark.createDataFrame(lines, "collection string, doc_id string, body string"),
                                  f"{scratch}/store", ["a", "b"])
        return {(r.collection, r.doc_id): r.doc for r in read_collections(spark, tables).select(
            "collection", "doc_id", F.to_json("doc").alias("doc")).collect()}

    first = [("a", "1", '{"x":1}'), ("a", "2", '{"x":2}'), ("a", "3", "[]")]
    assert load(*first) == load(*first) == {("a", "1"): '{"x":1}', ("a", "2"): '{"x":2}'}
    assert load(("a", "2", '{"x":5}'), ("b", "2", "{}")) == {
        ("a", "1"): '{"x":1}', ("a", "2"): '{"x":5}', ("b", "2"): "{}"}
    assert [r.doc_id for r in read_state(spark, f"{scratch}/store/quarantine").collect()] == ["3"]


def test_one_changed_document_rewrites_one_part(spark, scratch):
    # These documents are made up for the test.
    def load(lines):
        tables = load_collections(spark, spark.createDataFrame(lines, "collection string, doc_id string, body string"), f"{scratch}/store", [])
        assert read_collections(spark, tables).count() == 80
        return {tuple(r) for r in part_folders(spark, f"{scratch}/store/documents").collect()}

    first = load([(name, str(i), "{}") for name in ("it's a \\ name", "b") for i in range(40)])
    second = load([("b", "7", '{"new":true}')])
    assert len(first) == len(second) == 2 * PARTS and len(first - second) == 1
    stored = read_keyed(spark, f"{scratch}/store/documents")
    assert stored.count() == 80 and stored.where("to_json(doc) <> '{}'").count() == 1


def test_lag_over_several_ranges_of_offsets(spark):
    offsets = [0, 5, 6, OFFSETS_PER_RANGE + 1, 3 * OFFSETS_PER_RANGE]
    messages = spark.createDataFrame([("t", 0, o) for o in offsets * 2], "topic string, partition int, offset long")
    polls = spark.createDataFrame([("g", "t", 0, 5), ("g", "t", 0, 0), ("h", "t", 0, offsets[-1]), ("i", "u", 0, 1)],
                                  "group_id string, topic string, partition int, offset long")
    assert {(r.group_id, r.end_offset, r.lag) for r in consumer_group_lag(polls, messages).collect()} == {
        ("g", offsets[-1], 3), ("h", offsets[-1], 0), ("i", None, 0)}


def test_last_attribute_of_a_page_wins(spark):
    rows = [(1, "p", 1, "a", "x"), (1, "p", 2, "b", None), (1, "p", 2, "b", None), (1, "q", 1, "c", "y"), (2, None, 1, "d", "z")]
    attrs = spark.createDataFrame(rows, "click_id long, page string, attr_seq int, element string, content string")
    maps = {r.click_id: {k: tuple(v) for k, v in r.attributes.items()} for r in nest_attributes(attrs).collect()}
    assert maps == {1: {"p": ("b", None), "q": ("c", "y")}, 2: {}}


def test_profile_of_columns(spark):
    table = spark.createDataFrame([(1, None), (1, "a"), (None, "b")], "n int, s string")
    assert [tuple(r) for r in profile_columns(table).orderBy("position").collect()] == [("n", 1, 3, 1, 1), ("s", 2, 3, 1, 2)]
    assert [tuple(r)[2:] for r in profile_columns(table.limit(0)).collect()] == [(0, 0, 0)] * 2
